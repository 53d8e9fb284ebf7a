"""Triggers, checkpoint ownership and work folders shared by the streaming jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderflow.sources import fs

AVAILABLE_NOW = "available_now"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``available_now`` processes the backlog and stops; otherwise ``trigger`` is a
    processing-time interval such as ``"10 seconds"``."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


class CheckpointMismatchError(RuntimeError):
    """A checkpoint is already bound to a different sink."""


def bind_checkpoint(spark: SparkSession, checkpoint: str, sink: str) -> None:
    """Record which sink a checkpoint belongs to and refuse to pair it with another.

    A fresh checkpoint pointed at an existing sink, or an old one at a new sink, would skip
    or repeat batches silently, so the pairing is written once and checked on every start.
    """
    marker = f"{checkpoint.rstrip('/')}/sink.txt"
    if fs.exists(spark, marker):
        bound = fs.read_text(spark, marker)
        if bound != sink:
            raise CheckpointMismatchError(f"checkpoint {checkpoint} belongs to {bound}, not {sink}")
        return
    fs.mkdirs(spark, checkpoint)
    fs.write_text(spark, marker, sink)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh temporary folder, which is then set as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="orderflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    fs.mkdirs(spark, path)
    return path


def distinguish_case(spark: SparkSession) -> None:
    """Treat names that differ in case as different columns, as JSON does."""
    spark.conf.set("spark.sql.caseSensitive", "true")


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def bound_file_listing(spark: SparkSession) -> None:
    """Bound the tasks Spark uses to list a batch's new files.

    A file-source micro-batch lists its new files again when it is planned; Spark's default
    runs one task per path (up to 10,000), so a backlog of many small landed files spends
    most of its time scheduling tiny listing tasks. Unless the session sets the option, use
    a few tasks per core instead.
    """
    if spark.conf.get(LISTING_PARALLELISM, None) is None:
        spark.conf.set(LISTING_PARALLELISM, str(max(8, 4 * spark.sparkContext.defaultParallelism)))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    De-duplication remembers every key it has seen, so its state grows with the data; the
    RocksDB provider keeps it on local disk with only a cache in memory. The provider is
    recorded in each checkpoint when a query first starts. A micro-batch stores what it changed;
    whole snapshots follow in the background.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    if spark.conf.get(STATE_CHANGELOG, None) is None:
        spark.conf.set(STATE_CHANGELOG, "true")


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Start a query whose state stays small with one state partition per core.

    Every micro-batch opens and commits each partition of its state, empty ones too, which takes longer
    than adding up a few groups. A query keeps the number that its checkpoint began with. The
    session's own number of shuffle partitions wins when it has one.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)
