"""Bronze ingestion: every new JSON-lines file in the landing folder, once.

The stream reads raw lines with Spark's text file source, which remembers the files it
has taken in its checkpoint, or follows a log of arrivals, which spares listing a folder of
many small files. Each micro-batch infers the types of its lines, grows the
stored schema (new top-level and nested fields are added; a stored field keeps its type,
so files written earlier stay readable), parses the lines with the grown schema
and appends them, with lineage and the raw line, to the bronze table. New fields
therefore become columns without stopping the stream; rows written earlier read as null
in them. A new field becomes a column once it has a value other than null or ``{}``, and
one named like a column that the table adds itself stays in the raw line only. Field names
that differ in case are different columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from orderflow.functions.json_lines import is_blank
from orderflow.plans.orders import FIXED_SCHEMA, LINEAGE, parse_bronze
from orderflow.sources import fs
from orderflow.sources.arrivals import ARRIVAL, arrived_lines
from orderflow.sources.schema_inference import infer_schema, merge_schemas
from orderflow.sources.schema_store import SchemaStore
from orderflow.streaming.batches import ANY_AGE, BATCH, append_batch, folder_of, is_published, read_batches
from orderflow.streaming.control import (
    AVAILABLE_NOW, bind_checkpoint, bound_file_listing, distinguish_case, with_trigger,
)

# Columns that the table adds to the fields of a line.
STORED = [*LINEAGE, "_landed_at"]

# Landed files are small (a few lines each). Spark charges each file the open cost when it
# packs files into read tasks; with its 4 MB default a batch of many small files becomes
# thousands of tasks and as many output files. Charging 64 KB packs about 2,000 small
# files per task instead. The session's own setting wins when it has one.
DEFAULT_OPEN_COST_BYTES = 64 * 1024
OPEN_COST = "spark.sql.files.openCostInBytes"


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def relative_path(file_path: Column, root: str) -> Column:
    """A file's path relative to the landing root, whatever URI form either is written in
    (``file:/x``, ``file:///x``, ``s3a://bucket/x`` or a bare path)."""
    local = F.regexp_replace(file_path, _SCHEME, "")
    local = F.coalesce(F.try_url_decode(local), local)
    root_local = re.sub(_SCHEME, "", root).rstrip("/").lstrip("/")
    return F.regexp_replace(local, "^/*" + re.escape(root_local) + "/", "")


def read_landing(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None,
                 arrivals: str | None = None) -> DataFrame:
    """The landing folder as a stream of lines: ``body``, ``_source_file``, ``_landed_at``.

    Files are taken in modification-time order; line breaks may be LF, CR or CRLF. With ``arrivals``,
    the folder of a log of arrivals, the files are those that it names, in the order of its parts;
    ``max_files_per_trigger`` then counts parts.
    """
    if arrivals:
        log = spark.readStream.schema(ARRIVAL).option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            log = log.option("maxFilesPerTrigger", max_files_per_trigger)
        return arrived_lines(log.parquet(arrivals), landing_path)
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(landing_path)
    return lines.select(
        F.col("value").alias("body"),
        relative_path(F.col("_metadata.file_path"), landing_path).alias("_source_file"),
        F.col("_metadata.file_modification_time").alias("_landed_at"),
    )


def parse_landing_stream(spark: SparkSession, landing_path: str, schema: StructType = FIXED_SCHEMA,
                         arrivals: str | None = None) -> DataFrame:
    """Landed lines parsed with a fixed schema, blank lines dropped, the raw line kept."""
    bound_file_listing(spark)
    lines = read_landing(spark, landing_path, arrivals=arrivals)
    return parse_bronze(lines, schema, source_file=F.col("_source_file")).drop("_source_file", "_ingest_ts")


class BronzeIngest:
    """Landing folder to the bronze table, with schema inference and growth per batch.

    ``seed`` fixes the types of known fields (for example prices as double text); it is
    the starting schema when the store is empty.
    """

    def __init__(self, spark: SparkSession, landing: str, schema_store: str, checkpoint: str, table: str,
                 seed: StructType = FIXED_SCHEMA, max_files_per_trigger: int | None = None,
                 open_cost_bytes: int = DEFAULT_OPEN_COST_BYTES, arrivals: str | None = None):
        self.spark = spark
        self.landing = landing
        self.store = SchemaStore(spark, schema_store)
        self.checkpoint = checkpoint
        self.table = table.rstrip("/")
        self.seed = seed
        self.max_files_per_trigger = max_files_per_trigger
        self.open_cost_bytes = open_cost_bytes
        self.arrivals = arrivals

    def schema(self) -> StructType:
        return self.store.latest() or self.seed

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch that is already published is skipped before anything is read; the
        # bronze query holds no state, so the batch need not be consumed.
        if is_published(self.spark, self.table, batch_id):
            return
        lines = batch.where(~is_blank(F.col("body"))).persist()
        try:
            # Inference is the first pass over the batch and fills the cache for the write.
            # Stored types never change, so every earlier batch stays readable.
            found = infer_schema(lines, untyped=False)
            new = StructType([f for f in found if f.name not in (*STORED, BATCH)])
            grown = merge_schemas(self.schema(), new, widen=False)
            if not len(found) and lines.isEmpty():
                return
            self.store.save(grown)
            rows = parse_bronze(lines, grown, source_file=F.col("_source_file"), carry=[F.col("_landed_at")])
            append_batch(rows.select(*grown.names, *STORED), self.table, batch_id)
        finally:
            lines.unpersist()

    def start(self, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
        distinguish_case(self.spark)
        fs.mkdirs(self.spark, folder_of(self.spark, self.table))
        fs.mkdirs(self.spark, self.landing)
        if self.arrivals:
            fs.mkdirs(self.spark, self.arrivals)
        bind_checkpoint(self.spark, self.checkpoint, self.table)
        bound_file_listing(self.spark)
        if self.spark.conf.get(OPEN_COST, None) is None:
            self.spark.conf.set(OPEN_COST, str(self.open_cost_bytes))
        if self.store.latest() is None:
            self.store.save(self.seed)
        stream = read_landing(self.spark, self.landing, self.max_files_per_trigger, self.arrivals)
        writer = stream.writeStream.foreachBatch(self._write).option("checkpointLocation", self.checkpoint)
        return with_trigger(writer, trigger).queryName(f"bronze_{abs(hash(self.table))}").start()


def bronze_schema(stored: StructType) -> StructType:
    """The schema the bronze folder is read with: stored fields, lineage and batch id."""
    return StructType(
        stored.fields
        + [StructField("_raw", StringType()), StructField("_source_file", StringType()),
           StructField("_ingest_ts", TimestampType()), StructField("_landed_at", TimestampType()),
           StructField(BATCH, IntegerType())]
    )


def read_bronze(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The committed bronze rows, with columns added by later batches null in earlier ones."""
    distinguish_case(spark)
    return spark.read.schema(bronze_schema(schema)).parquet(table).drop(BATCH, "_landed_at")


def read_bronze_stream(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The bronze table's appended rows as a stream, each row once, with the batch that
    brought them and their file's landing time."""
    distinguish_case(spark)
    return read_batches(spark, table, bronze_schema(schema))
