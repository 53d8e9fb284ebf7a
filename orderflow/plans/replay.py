"""The scheduled job, replayed from its run log.

The job runs three dependent tasks (bronze_ingest, silver_refine, gold_aggregate); each
successful attempt processes its whole backlog as one micro-batch and stops, and failed,
timed-out or skipped attempts commit nothing. Given the run log, every landed line is
assigned to the bronze attempt that ingested it, the silver attempt that refined it and
the gold attempt that aggregated it. From those assignments this module derives what the
streaming tables held after each attempt: appended rows per batch, watermarks, rows
dropped as late, the keyed gold tables and their change logs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.casts import money_decimal
from orderflow.functions.json_lines import is_blank
from orderflow.operators.aggregate import group_totals
from orderflow.operators.dedupe import keep_first
from orderflow.operators.joins import broadcast_if_small
from orderflow.operators.lateness import batch_watermarks, flag_late
from orderflow.operators.quality import split_valid
from orderflow.operators.schedule import assign_next_attempt, succeeded_attempts, task_chain
from orderflow.operators.serve import ranked, top_k
from orderflow.plans.orders import (
    CARRIED,
    FIRST_COPY,
    ORDER_RULES,
    WATERMARK_DELAY,
    WINDOW,
    OrderLayers,
    bronze_columns,
    cast_orders,
    product_aggs,
    refine,
    region_aggs,
    revenue_aggs,
)
from orderflow.streaming.control import work_root

TASKS = ["bronze_ingest", "silver_refine", "gold_aggregate"]
BRONZE, SILVER, GOLD = (f"{t}_attempt_id" for t in TASKS)
BRONZE_AT, SILVER_AT, GOLD_AT = (f"{t}_started_at" for t in TASKS)
BATCH_COLS = [BRONZE, BRONZE_AT, SILVER, SILVER_AT, GOLD, GOLD_AT]

# Silver columns the gold reports read.
GOLD_COLUMNS = ["order_timestamp", "category", "region", "product_name", "total_amount", "quantity", GOLD, GOLD_AT]


class ScheduledRun:
    """The tables of the scheduled pipeline, derived from the landed lines and the run log."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.layers = OrderLayers(spark, base_dir)
        self.job_runs = self.layers.table("job_runs")
        self._silver: DataFrame | None = None

    # -- attempts and assignments --------------------------------------------------

    def attempts(self, task: str) -> DataFrame:
        prefix = task
        return succeeded_attempts(self.job_runs, task).select(
            F.col("attempt_id").alias(f"{prefix}_attempt_id"), F.col("started_at").alias(f"{prefix}_started_at")
        )

    def chain(self) -> DataFrame:
        return broadcast_if_small(task_chain(self.job_runs, TASKS))

    def assigned(self, df: DataFrame, time_col: str = "landed_at") -> DataFrame:
        """``df`` with the bronze, silver and gold attempts that took each row."""
        bronze = succeeded_attempts(self.job_runs, "bronze_ingest")
        with_bronze = assign_next_attempt(df, time_col, bronze, "bronze_ingest").drop(BRONZE_AT)
        return with_bronze.join(self.chain(), BRONZE, "left")

    def files(self) -> DataFrame:
        """Landed files with the attempts that took them; files no bronze attempt took keep
        null attempt columns."""
        files = self.layers.table("landing_files")
        bronze = succeeded_attempts(self.job_runs, "bronze_ingest")
        with_bronze = assign_next_attempt(files, "landed_at", bronze, "bronze_ingest")
        return with_bronze.join(self.chain().drop(BRONZE_AT), BRONZE, "left")

    def bronze(self) -> DataFrame:
        """Bronze rows as ingested: rows of files taken by a bronze attempt, stamped with
        that attempt's start as ingest time. Lines are parsed before they meet their files and
        attempts, so only the columns that the consumer reads are moved."""
        rows = self.assigned(self.layers.bronze(), "_landed_at").where(F.col(BRONZE).isNotNull())
        return rows.withColumn("_ingest_ts", F.col(BRONZE_AT)).select(*bronze_columns(self.layers.schema), *CARRIED, *BATCH_COLS)

    def refined(self, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
        """(silver, quarantine) over the bronze rows read by silver attempts; ``columns``
        narrows silver to what the consumer reads."""
        cast = cast_orders(self.bronze()).where(F.col(SILVER).isNotNull())
        return refine(cast, columns=columns)

    def silver(self) -> DataFrame:
        """Silver narrowed to the columns the gold reports read.

        Silver's own row count, the per-batch watermarks and the rows they judge all come from this
        frame, so it is materialised once with a reliable checkpoint (in the cluster's checkpoint
        folder) instead of running the parse and de-duplication for each of them.
        """
        if self._silver is None:
            work_root(self.spark)
            self._silver = self.refined(columns=GOLD_COLUMNS)[0].select("order_id", *GOLD_COLUMNS).checkpoint()
        return self._silver

    def gold_input(self) -> DataFrame:
        """Silver rows taken by gold attempts, with their window."""
        w = F.window("order_timestamp", WINDOW)
        return self.silver().where(F.col(GOLD).isNotNull()).withColumns({"window_start": w.start, "window_end": w.end})

    def watermarks(self) -> DataFrame:
        """Per successful gold attempt: latest event time taken and the watermark it used."""
        gold = self.attempts("gold_aggregate")
        return batch_watermarks(self.gold_input(), gold, GOLD, GOLD_AT, "order_timestamp", WATERMARK_DELAY)

    def windowed_rows(self) -> DataFrame:
        """Gold input rows with their batch watermark and whether they were dropped as late."""
        return flag_late(self.gold_input(), self.watermarks(), GOLD, "window_end")

    def windowed_table(self) -> DataFrame:
        """The keyed windowed revenue table after all batches: totals over counted rows."""
        counted = self.windowed_rows().where(~F.col("is_late"))
        return counted.groupBy("window_start", "window_end", "category").agg(*revenue_aggs())

    # -- per-attempt reports -----------------------------------------------------------

    def rows_per_attempt(self, task: str, rows: DataFrame, name: str) -> DataFrame:
        prefix = task
        counts = rows.groupBy(f"{prefix}_attempt_id").agg(F.count(F.lit(1)).alias(name))
        out = self.attempts(task).join(counts, f"{prefix}_attempt_id", "left")
        return out.select(F.col(f"{prefix}_attempt_id").alias("attempt_id"),
                          F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))


def _run(spark: SparkSession, base_dir: str) -> ScheduledRun:
    return ScheduledRun(spark, base_dir)


def append_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each successful bronze attempt appended (0 when no file had landed)."""
    run = _run(spark, base_dir)
    return run.rows_per_attempt("bronze_ingest", run.bronze(), "rows_appended")


def read_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze rows each successful silver attempt read from the bronze stream."""
    run = _run(spark, base_dir)
    return run.rows_per_attempt("silver_refine", run.bronze().where(F.col(SILVER).isNotNull()), "bronze_rows")


def ingest_backlog_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per successful bronze attempt: files and non-blank lines taken, and the longest wait."""
    run = _run(spark, base_dir)
    files = run.files().groupBy(BRONZE).agg(
        F.count(F.lit(1)).alias("files_taken"), F.min("landed_at").alias("oldest"))
    lines = run.assigned(run.layers.lines()).where(~is_blank(F.col("body"))) \
        .groupBy(BRONZE).agg(F.count(F.lit(1)).alias("lines_taken"))
    out = run.attempts("bronze_ingest").join(files, BRONZE, "left").join(lines, BRONZE, "left")
    wait = (F.unix_micros(BRONZE_AT) - F.unix_micros("oldest")) / F.lit(1_000_000.0)
    return out.select(
        F.col(BRONZE).alias("attempt_id"), F.col(BRONZE_AT).alias("started_at"),
        F.coalesce("files_taken", F.lit(0)).cast("bigint").alias("files_taken"),
        F.coalesce("lines_taken", F.lit(0)).cast("bigint").alias("lines_taken"),
        wait.alias("max_wait_seconds"),
    )


def latest_ingested(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The twenty most recently ingested bronze rows."""
    bronze = _run(spark, base_dir).bronze().select("_ingest_ts", "_source_file", "_raw", "order_id")
    return top_k(bronze, k, [F.col("_ingest_ts").desc(), F.col("_source_file").desc(), F.col("_raw").desc()])


def gold_category_revenue_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed 5-minute revenue table the watermarked stream leaves after every batch."""
    return _run(spark, base_dir).windowed_table().select(
        "window_start", "window_end", "category", "revenue", "order_count")


def gold_region_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed region totals after every gold batch (no row is ever late here)."""
    return group_totals(_run(spark, base_dir).gold_input(), ["region"], region_aggs())


def gold_product_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed product totals after every gold batch, keyed on (product_name, category)."""
    return group_totals(_run(spark, base_dir).gold_input(), ["product_name", "category"], product_aggs())


def revenue_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every windowed revenue row, newest window first."""
    table = gold_category_revenue_stream(spark, base_dir)
    return ranked(table, [F.col("window_start").desc(), F.col("category").asc_nulls_last()])


def stream_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per successful gold attempt: the watermark it used and the latest event time it took."""
    wm = _run(spark, base_dir).watermarks()
    return wm.select(F.col(GOLD).alias("attempt_id"), "watermark", "batch_max_event")


def stream_late_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gold batch: rows taken, rows too late for their window, windows updated."""
    run = _run(spark, base_dir)
    rows = run.windowed_rows()
    per_key = rows.where(~F.col("is_late")).groupBy(GOLD, "window_start", "category").agg(F.lit(1).alias("k"))
    windows = per_key.groupBy(GOLD).agg(F.count(F.lit(1)).alias("windows_updated"))
    counts = rows.groupBy(GOLD).agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("is_late").alias("rows_late"))
    out = run.attempts("gold_aggregate").join(counts, GOLD, "left").join(windows, GOLD, "left")
    return out.select(
        F.col(GOLD).alias("attempt_id"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_in", "rows_late", "windows_updated")],
    )


def late_rows_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every silver order the windowed stream dropped as late, with its batch and watermark."""
    rows = _run(spark, base_dir).windowed_rows().where("is_late")
    return rows.select("order_id", "order_timestamp", "category", "window_start",
                       F.col(GOLD).alias("attempt_id"), "watermark")


def stream_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gold batch and region it touched: the region's cumulative totals so far."""
    rows = _run(spark, base_dir).gold_input()
    per = rows.groupBy(GOLD, GOLD_AT, "region").agg(
        F.count("order_id").alias("n"), F.try_sum(money_decimal(F.col("total_amount"))).alias("amount"),
        F.count("total_amount").alias("n_amount"),
    )
    upto = Window.partitionBy("region").orderBy(GOLD_AT, GOLD).rowsBetween(Window.unboundedPreceding, 0)
    revenue = F.when(F.sum("n_amount").over(upto) > 0, F.sum("amount").over(upto).cast("double"))
    return per.select(F.col(GOLD).alias("attempt_id"), "region",
                      F.sum("n").over(upto).cast("bigint").alias("order_count"), revenue.alias("total_revenue"))


def stream_append_closed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows an append-mode stream has emitted: those closed by the final watermark."""
    run = _run(spark, base_dir)
    table = run.windowed_table()
    final_wm = run.gold_input().select(
        F.date_trunc("millisecond", F.max("order_timestamp")) - F.expr(f"INTERVAL {WATERMARK_DELAY}")
    ).scalar()
    return table.where(F.col("window_end") <= final_wm).select(
        "window_start", "window_end", "category", "revenue", "order_count")


def create_on_first_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first gold attempt that emitted windows, and the rows of the table it created."""
    rows = _run(spark, base_dir).windowed_rows().where(~F.col("is_late"))
    keys = rows.groupBy(GOLD, GOLD_AT, "window_start", "category").agg(F.lit(1).alias("k"))
    per = keys.groupBy(GOLD, GOLD_AT).agg(F.count(F.lit(1)).alias("created_rows"))
    return top_k(per, 1, [F.col(GOLD_AT).asc(), F.col(GOLD).asc()]).select(
        F.col(GOLD).alias("attempt_id"), F.col("created_rows").cast("bigint").alias("created_rows"))


def upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gold batch with rows: product keys it changed and the keyed table's size after it."""
    rows = _run(spark, base_dir).gold_input()
    pairs = rows.groupBy(GOLD, GOLD_AT, "product_name", "category").agg(F.lit(1).alias("k"))
    changed = pairs.groupBy(GOLD, GOLD_AT).agg(F.count(F.lit(1)).alias("keys_changed"))
    first_seen = pairs.groupBy("product_name", "category").agg(
        F.min_by(F.struct(GOLD_AT, GOLD), F.struct(GOLD_AT, GOLD)).alias("b"))
    new_keys = first_seen.groupBy(F.col(f"b.{GOLD}").alias(GOLD)).agg(F.count(F.lit(1)).alias("new_keys"))
    per = changed.join(new_keys, GOLD, "left")
    upto = Window.partitionBy(F.lit(0)).orderBy(GOLD_AT, GOLD).rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        F.col(GOLD).alias("attempt_id"), F.col("keys_changed").cast("bigint").alias("keys_changed"),
        F.sum(F.coalesce("new_keys", F.lit(0))).over(upto).cast("bigint").alias("table_rows"),
    )


DEFAULT_AS_OF = datetime(2024, 5, 9, 12, 0, 0)


def read_table_snapshot(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Region totals as committed by the last successful gold attempt started before ``as_of``."""
    run = _run(spark, base_dir)
    cut = F.lit(as_of).cast("timestamp")
    last = run.attempts("gold_aggregate").where(F.col(GOLD_AT) < cut).select(F.max(GOLD_AT)).scalar()
    rows = run.gold_input().where(F.col(GOLD_AT) <= last)
    return group_totals(rows, ["region"], region_aggs())


def stream_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order among the valid rows read by silver attempts: the kept copy's file
    and status, and how many other valid copies were dropped."""
    run = _run(spark, base_dir)
    cast = cast_orders(run.bronze()).where(F.col(SILVER).isNotNull())
    valid, _ = split_valid(cast, ORDER_RULES)
    kept = keep_first(valid.select("order_id", "_source_file", "order_status", *FIRST_COPY), ["order_id"],
                      FIRST_COPY, copies="dropped_copies")
    return kept.select("order_id", F.col("_source_file").alias("kept_source_file"),
                       F.col("order_status").alias("kept_order_status"),
                       F.col("dropped_copies").cast("bigint").alias("dropped_copies"))


def running_vs_windowed_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: running totals over all silver against the watermarked windowed table."""
    run = _run(spark, base_dir)
    running = group_totals(run.layers.silver(["category", "total_amount"]), ["category"], [
        F.count("order_id").alias("running_orders"),
        F.try_sum(money_decimal(F.col("total_amount"))).alias("running_amount")])
    windowed = run.windowed_table().groupBy("category").agg(
        F.sum("order_count").alias("windowed_orders"),
        F.try_sum(money_decimal(F.col("revenue"))).alias("windowed_amount"))
    out = running.join(windowed, running["category"].eqNullSafe(windowed["category"]), "left")
    w_orders = F.coalesce(windowed["windowed_orders"], F.lit(0)).cast("bigint")
    return out.select(
        running["category"], F.col("running_orders").cast("bigint").alias("running_orders"),
        F.col("running_amount").cast("double").alias("running_revenue"),
        w_orders.alias("windowed_orders"), F.col("windowed_amount").cast("double").alias("windowed_revenue"),
        (F.col("running_orders") - w_orders).cast("bigint").alias("dropped_orders"),
    )


def scheduled_job_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the six tables after the last attempt of the scheduled job."""
    run = _run(spark, base_dir)
    _, quarantine = run.refined()
    gold = run.gold_input()
    counts = [
        ("bronze", run.bronze()),
        ("silver", run.silver()),
        ("quarantine", quarantine),
        ("revenue_by_category_5min", run.windowed_table()),
        ("orders_by_region", gold.select("region").distinct()),
        ("top_products", gold.select("product_name", "category").distinct()),
    ]
    return table_counts(counts)


def table_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named table with its row count, as a single union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out




def layer_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per successful gold attempt: the files whose rows it aggregated and how long the
    longest-waiting of them took from landing to the start of the bronze, silver and gold
    attempts that carried it, in seconds.

    Shows whether the schedule keeps data fresh: a late or retried run shows up as a
    jump in every layer after it.
    """
    run = _run(spark, base_dir)
    files = run.files().where(F.col(GOLD).isNotNull())

    def wait(at: str):
        return F.max((F.unix_micros(at) - F.unix_micros("landed_at")) / F.lit(1_000_000.0))

    per = files.groupBy(GOLD).agg(
        F.count(F.lit(1)).alias("files"),
        wait(BRONZE_AT).alias("max_seconds_to_bronze"),
        wait(SILVER_AT).alias("max_seconds_to_silver"),
        wait(GOLD_AT).alias("max_seconds_to_gold"),
    )
    return per.select(F.col(GOLD).alias("attempt_id"), F.col("files").cast("bigint").alias("files"),
                      "max_seconds_to_bronze", "max_seconds_to_silver", "max_seconds_to_gold")
