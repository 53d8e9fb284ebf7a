"""Gold aggregation streams: silver to keyed aggregate tables.

Each aggregate is its own streaming query over the silver stream, in update mode, so every
micro-batch emits the new totals of the groups it changed; ``foreachBatch`` stores them in
a ``KeyedTable``, where they replace the previous row of the same key (null matching
null). The windowed revenue uses a watermark, so its state for a window is evicted once
the window closes and later rows for it are dropped as late. The running totals carry no
watermark: event time is not in their key, so every row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from orderflow.functions.windows import flatten_window
from orderflow.plans.orders import WATERMARK_DELAY, WINDOW, product_aggs, region_aggs, revenue_aggs
from orderflow.sources import fs
from orderflow.streaming.batches import BATCH, folder_of, read_batches
from orderflow.streaming.control import AVAILABLE_NOW, bind_checkpoint, small_state, use_rocksdb_state, with_trigger
from orderflow.streaming.keyed_table import KeyedTable


def read_silver_stream(spark: SparkSession, silver: str, schema: StructType, columns: list[str]) -> DataFrame:
    """The silver table's appended rows as a stream, narrowed to the columns an aggregate needs."""
    # The batch folders' column must be named from the start: an empty table doesn't show it yet.
    schema = StructType([*schema, StructField(BATCH, IntegerType())])
    return read_batches(spark, silver, schema).select(*columns)


def windowed_revenue(silver: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW) -> DataFrame:
    grouped = silver.withWatermark("order_timestamp", delay).groupBy(
        F.window("order_timestamp", size).alias("window"), "category").agg(*revenue_aggs())
    return grouped.select(*flatten_window("window"), "category", "revenue", "order_count")


def running_totals(silver: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    return silver.groupBy(*keys).agg(*aggs)


GOLD_TABLES = {
    "revenue_by_category_5min": ["window_start", "category"],
    "orders_by_region": ["region"],
    "top_products": ["product_name", "category"],
}


# Fold a keyed table's batch folders into a snapshot after this many batches.
COMPACT_EVERY = 50


def upsert_sink(table: KeyedTable, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function storing each batch's changed totals in ``table`` and
    compacting it every ``compact_every`` batches (idempotent, so safe under replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact()
    return write


def start_keyed(df: DataFrame, table: KeyedTable, checkpoint: str, trigger: str,
                compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    bind_checkpoint(df.sparkSession, checkpoint, table.path)
    use_rocksdb_state(df.sparkSession)
    writer = df.writeStream.outputMode("update").foreachBatch(upsert_sink(table, compact_every)).option(
        "checkpointLocation", checkpoint)
    with small_state(df.sparkSession):
        return with_trigger(writer, trigger).start()


class GoldAggregates:
    """The three gold streams over one silver table, each with its own checkpoint."""

    def __init__(self, spark: SparkSession, silver: str, silver_schema: StructType, tables: dict[str, str],
                 checkpoint_root: str):
        self.spark = spark
        self.silver = silver
        self.silver_schema = silver_schema
        self.tables = tables
        self.checkpoint_root = checkpoint_root.rstrip("/")

    def table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, self.tables[name], GOLD_TABLES[name])

    def start(self, trigger: str = AVAILABLE_NOW) -> list[StreamingQuery]:
        fs.mkdirs(self.spark, folder_of(self.spark, self.silver))
        def s(cols: list[str]) -> DataFrame:
            return read_silver_stream(self.spark, self.silver, self.silver_schema, cols)

        plans = {
            "revenue_by_category_5min": windowed_revenue(s(["order_id", "category", "total_amount", "order_timestamp"])),
            "orders_by_region": running_totals(s(["order_id", "region", "total_amount"]), ["region"], region_aggs()),
            "top_products": running_totals(s(["product_name", "category", "total_amount", "quantity"]),
                                           ["product_name", "category"], product_aggs()),
        }
        return [start_keyed(df, self.table(name), f"{self.checkpoint_root}/{name}", trigger)
                for name, df in plans.items()]
