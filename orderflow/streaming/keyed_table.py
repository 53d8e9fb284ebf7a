"""A keyed table on plain Parquet, maintained by upserts from a stream.

Each micro-batch writes its changed rows (complete new values, never increments) to its
own folder ``batch=<id>``. A reader takes, per key, the row of the highest batch, so an
upsert costs only the size of the batch. Spark's commit protocol makes a folder visible
only when its write job commits (``_SUCCESS``); a replayed batch whose folder is already
committed is not written again, so a crash between the write and the stream's commit
repeats nothing.

``compact`` folds all batches into a snapshot; readers start from the newest committed
snapshot and apply only later batches, so read cost stays bounded on a long-running stream.
``replace`` writes a snapshot from a rebuilt DataFrame, which atomically supersedes every
earlier batch (a backfill). Snapshots have numbers of their own and name the last batch they
cover, ``snapshot=<number>_through=<batch>``: the stream's next batch always counts.

``repair`` adds what the stream can't see, such as rows it dropped as late. An overwritten total would
be lost when the stream next writes that key, so corrections are kept apart, as differences that
readers add to whatever the stream's total is by then. A replacement voids earlier corrections.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderflow.functions.casts import money_decimal
from orderflow.operators.joins import null_safe_condition
from orderflow.sources import fs
from orderflow.streaming.batches import BATCH

SNAPSHOT = re.compile(r"snapshot=(\d+)_through=(-?\d+)")
CORRECTION = re.compile(r"correction=(\d+)")
VOID = re.compile(r"corrections_void_through=(\d+)")
#: What a snapshot covers that was written before any batch.
NO_BATCH = -1


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def _dir(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def _committed(self, folder: str) -> bool:
        return fs.exists(self.spark, f"{folder}/_SUCCESS")

    def _batches(self) -> list[int]:
        """Ids of the batch folders, committed or not."""
        names = fs.list_names(self.spark, self.path, dirs_only=True)
        return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{BATCH}="))

    def _snapshots(self) -> list[tuple[int, int, str]]:
        """(last batch covered, number, folder) of the snapshots, newest last."""
        names = fs.list_names(self.spark, self.path, dirs_only=True)
        return sorted((int(m[2]), int(m[1]), f"{self.path}/{m[0]}") for n in names if (m := SNAPSHOT.fullmatch(n)))

    def committed_batches(self) -> list[int]:
        return [b for b in self._batches() if self._committed(self._dir(b))]

    def snapshots(self) -> list[int]:
        """The last batch that each committed snapshot covers."""
        return [through for through, _, folder in self._snapshots() if self._committed(folder)]

    def last_batch(self) -> int:
        """The newest committed batch, probing from the newest folder down."""
        return next((b for b in reversed(self._batches()) if self._committed(self._dir(b))), NO_BATCH)

    def exists(self) -> bool:
        return self.last_batch() != NO_BATCH or bool(self.snapshots())

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Store one batch of changed rows; empty batches write and create nothing.

        The batch is evaluated in full once (a stateful stream commits its state only when
        every partition is processed) and cached for the write. A replayed batch whose
        folder is already committed is not written again; files of an attempt that never
        committed are left in place, and repeating identical rows is harmless because a
        reader keeps one row per key. Returns True when rows were written.
        """
        df = df.persist()
        try:
            rows = df.count()
            if rows == 0 or fs.exists(self.spark, f"{self._dir(batch_id)}/_SUCCESS"):
                return False
            df.write.mode("append").parquet(self._dir(batch_id))
            return True
        finally:
            df.unpersist()

    def load_batches(self, versions: DataFrame) -> None:
        """Store the rows of many batches at once, as when a table is restored from a log.

        ``versions`` has the table's columns and ``batch``. Batches that are stored already stay as they
        are; each new one appears with one rename.
        """
        staged = f"{self.path}/_staging/load-{uuid.uuid4().hex}"
        versions.hint("rebalance", BATCH).write.partitionBy(BATCH).parquet(staged)
        for name in fs.list_names(self.spark, staged, dirs_only=True):
            if not fs.exists(self.spark, f"{self.path}/{name}"):
                fs.write_text(self.spark, f"{staged}/{name}/_SUCCESS", "")
                fs.publish(self.spark, f"{staged}/{name}", f"{self.path}/{name}")

    def stored_versions(self) -> int:
        """Rows in the batches that no snapshot covers yet."""
        covered = max(self.snapshots(), default=NO_BATCH)
        new = [self._dir(b) for b in self.committed_batches() if b > covered]
        return self.spark.read.parquet(*new).count() if new else 0

    def fingerprint(self) -> tuple[int, int]:
        """Rows and a checksum of the table as readers see it, whatever files it is stored in."""
        state = self.read()
        if state is None:
            return 0, 0
        row = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in sorted(state.columns)])
        return tuple(state.agg(F.count(F.lit(1)), F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0))).first())

    def replace(self, df: DataFrame, through: int | None = None) -> None:
        """Make ``df`` the whole table as of batch ``through``, by default the newest; later
        batches still apply, earlier corrections don't."""
        self._fold(df, through)
        done = self._corrections()
        if done:
            fs.mkdirs(self.spark, f"{self.path}/corrections_void_through={done[-1]}")

    def _fold(self, df: DataFrame, through: int | None = None) -> None:
        number = max((n for _, n, _ in self._snapshots()), default=-1) + 1
        through = self.last_batch() if through is None else through
        df.write.parquet(f"{self.path}/snapshot={number}_through={through}")

    def _corrections(self) -> list[int]:
        """Numbers of the corrections in force."""
        names = fs.list_names(self.spark, self.path, dirs_only=True)
        void = max((int(m[1]) for n in names if (m := VOID.fullmatch(n))), default=-1)
        return sorted(i for n in names if (m := CORRECTION.fullmatch(n)) and (i := int(m[1])) > void)

    def repair(self, truth: DataFrame, count: str, totals: list[str]) -> DataFrame:
        """Correct the keys whose ``count`` differs from the one in ``truth``.

        ``truth`` has the table's columns and the full totals of every key. Returns the repaired keys:
        their columns as in ``truth``, with ``old_count`` and ``old_<total>`` as read before. Other keys
        stay as they are, and a second repair finds nothing to do.
        """
        now = self.read()
        if now is None:
            now = truth.limit(0)
        old = now.select(*self.keys, F.col(count).alias("old_count"), *[F.col(c).alias(f"old_{c}") for c in totals])
        found = truth.join(old, null_safe_condition(truth, old, self.keys), "left").select(
            *[truth[c] for c in truth.columns], F.coalesce("old_count", F.lit(0)).cast("long").alias("old_count"), *[f"old_{c}" for c in totals])
        number = max((int(m[1]) for n in fs.list_names(self.spark, self.path) if (m := CORRECTION.fullmatch(n))), default=-1) + 1
        staged = f"{self.path}/_staging/correction-{uuid.uuid4().hex}"
        found.where(F.col(count) != F.col("old_count")).write.parquet(staged)
        found = self.spark.read.schema(found.schema).parquet(staged)
        if found.isEmpty():
            return found
        fs.publish(self.spark, staged, f"{self.path}/correction={number}")
        return self.spark.read.schema(found.schema).parquet(f"{self.path}/correction={number}")

    def _correct(self, state: DataFrame) -> DataFrame:
        """Add the differences of all corrections in force."""
        numbers = self._corrections()
        if not numbers:
            return state
        found = self.spark.read.parquet(*[f"{self.path}/correction={n}" for n in numbers])
        totals = [c for c in state.columns if f"old_{c}" in found.columns]
        count = next(c for c in state.columns if c not in (*self.keys, *totals) and state.schema[c].dataType == LongType())
        zero = F.lit(0).cast("decimal(38,10)")
        more = found.select(*self.keys, (F.col(count) - F.col("old_count")).alias(count), *[
            F.when(F.col(c).isNotNull(), money_decimal(F.col(c)) - F.coalesce(money_decimal(F.col(f"old_{c}")), zero)).cast("decimal(38,10)").alias(c)
            for c in totals], *[c for c in state.columns if c not in (*self.keys, count, *totals)])
        both = state.withColumns({c: money_decimal(F.col(c)) for c in totals}).unionByName(more)
        added = both.groupBy(*self.keys).agg(*[
            F.sum(c).cast(state.schema[c].dataType).alias(c) if c in (count, *totals) else F.max(c).alias(c)
            for c in state.columns if c not in self.keys])
        return added.select(*state.columns)

    def read(self, upto_batch: int | None = None) -> DataFrame | None:
        """The table's state (latest row per key, null keys matching) with its corrections, or the
        stream's own totals as of a batch."""
        state = self._totals(upto_batch)
        return state if state is None or upto_batch is not None else self._correct(state)

    def read_state(self, through: int) -> DataFrame | None:
        """The stream's totals as of batch ``through`` with all corrections made so far."""
        state = self._totals(through)
        return None if state is None else self._correct(state)

    def _totals(self, upto_batch: int | None = None) -> DataFrame | None:
        """The latest row that the stream wrote for each key.

        Only the newest committed snapshot and the batch folders after it are read (and
        probed for their commit marker), so read cost follows the batches since the last
        compaction, not the table's whole history.
        """
        def within(i: int) -> bool:
            return upto_batch is None or i <= upto_batch

        base = next((s for s in reversed(self._snapshots()) if within(s[0]) and self._committed(s[2])), None)
        batches = [b for b in self._batches() if within(b) and (base is None or b > base[0]) and self._committed(self._dir(b))]
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(base[2]).withColumn(BATCH, F.lit(base[0])))
        if batches:
            parts.append(self.spark.read.option("basePath", self.path).option("mergeSchema", "true")
                         .parquet(*[self._dir(b) for b in batches]))
        if not parts:
            return None
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        values = [c for c in df.columns if c not in (*self.keys, BATCH)]
        latest = df.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self) -> None:
        """Fold all committed batches into a snapshot.

        Older folders are kept (readers skip them); removing folders older than the
        newest snapshot is left to a retention job.
        """
        last = self.last_batch()
        if last > max(self.snapshots(), default=NO_BATCH):
            self._fold(self._totals(), last)
