"""Jobs on the stored tables: the dashboard and the repair of windows that miss late orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.casts import money_decimal, money_sum
from orderflow.operators.aggregate import group_totals, window_totals
from orderflow.operators.quality import FAILED_RULES
from orderflow.plans.orders import WINDOW, product_aggs, region_aggs, revenue_aggs
from orderflow.plans.replay import DEFAULT_AS_OF, GOLD_AT, ScheduledRun
from orderflow.streaming.batches import BATCH, append_batch
from orderflow.streaming.control import new_work_dir
from orderflow.streaming.dashboard import Dashboard
from orderflow.streaming.gold import GOLD_TABLES
from orderflow.streaming.keyed_table import KeyedTable


def dashboard_refresh(spark: SparkSession, base_dir: str, now: datetime | None = None, tables_root: str | None = None) -> DataFrame:
    """All five dashboard tiles, read from the tables as the scheduled job leaves them.

    The tables are stored first; the refresh itself reads no landed line.
    """
    root = tables_root or new_work_dir(spark, "dashboard")
    run = ScheduledRun(spark, base_dir)
    _, quarantine = run.refined()
    append_batch(run.silver().select("order_id", "order_timestamp"), f"{root}/silver", 0)
    append_batch(quarantine.select("order_id", "order_timestamp", FAILED_RULES), f"{root}/quarantine", 0)
    rows = run.gold_input()
    stored = {
        "revenue_by_category_5min": run.windowed_table(),
        "orders_by_region": group_totals(rows, ["region"], region_aggs()),
        "top_products": group_totals(rows, ["product_name", "category"], product_aggs()),
    }
    for name, df in stored.items():
        KeyedTable(spark, f"{root}/{name}", GOLD_TABLES[name]).write_batch(df, 0)
    board = Dashboard(spark, f"{root}/silver", f"{root}/quarantine", {name: f"{root}/{name}" for name in stored}, f"{root}/dashboard")
    board.refresh()
    return board.tiles(now)


def late_window_repair(spark: SparkSession, base_dir: str, tables_root: str | None = None) -> DataFrame:
    """Correct the windowed revenue table for orders that came too late for their window.

    Windows whose stored count differs from silver's are recomputed from silver; the others stay
    untouched. Returns the repaired windows with their totals before (null revenue and 0 orders
    for a window that had none) and after.
    """
    root = tables_root or new_work_dir(spark, "late-windows")
    name = "revenue_by_category_5min"
    run, table = ScheduledRun(spark, base_dir), KeyedTable(spark, f"{root}/{name}", GOLD_TABLES[name])
    table.write_batch(run.windowed_table(), 0)
    whole = window_totals(run.gold_input().drop("window_start", "window_end"), "order_timestamp", WINDOW, ["category"], revenue_aggs())
    return table.repair(whole, "order_count", ["revenue"]).select(
        "window_start", "window_end", "category", "old_revenue", F.col("old_count").alias("old_order_count"), "revenue", "order_count")


def amount_sum() -> Column:
    return F.try_sum(money_decimal(F.col("total_amount")))


def batch_versions(rows: DataFrame, keys: list[str], totals: dict[str, tuple[Column, str]]) -> DataFrame:
    """Each key's new totals after every gold batch that counted a row for it.

    ``totals`` maps a column to its sum within a batch and its type. Batches are numbered by the
    microsecond in which they started.
    """
    per = rows.groupBy(F.unix_micros(GOLD_AT).alias(BATCH), *keys).agg(*[total.alias(name) for name, (total, _) in totals.items()])
    so_far = Window.partitionBy(*keys).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, 0)
    return per.select(BATCH, *keys, *[F.sum(name).over(so_far).cast(kind).alias(name) for name, (_, kind) in totals.items()])


def keyed_table_compaction(spark: SparkSession, base_dir: str, compact_at: datetime = DEFAULT_AS_OF, tables_root: str | None = None) -> DataFrame:
    """Fold the versions that the gold tables hold at ``compact_at`` into snapshots, then let later batches follow.

    Returns, for each table, the versions folded, the snapshot's rows, and the rows and revenue after
    all batches. A snapshot that reads differently from the versions it replaces is an error.
    """
    root = tables_root or new_work_dir(spark, "compaction")
    run = ScheduledRun(spark, base_dir)
    orders, amount = (F.count("order_id"), "bigint"), (amount_sum(), "double")
    versions = {
        "revenue_by_category_5min": batch_versions(run.windowed_rows().where(~F.col("is_late")), ["window_start", "window_end", "category"],
                                                   {"revenue": amount, "order_count": orders}),
        "orders_by_region": batch_versions(run.gold_input(), ["region"], {"order_count": orders, "total_revenue": amount}),
        "top_products": batch_versions(run.gold_input(), ["product_name", "category"],
                                       {"total_revenue": amount, "total_units_sold": (F.sum("quantity"), "bigint")}),
    }
    early = F.col(BATCH) < F.unix_micros(F.lit(compact_at).cast("timestamp"))
    found = []
    for name, rows in versions.items():
        table = KeyedTable(spark, f"{root}/{name}", GOLD_TABLES[name])
        table.load_batches(rows.where(early))
        folded, before = table.stored_versions(), table.fingerprint()
        table.compact()
        if table.fingerprint() != before:
            raise RuntimeError(f"the snapshot of {name} differs from the versions it replaces")
        table.load_batches(rows.where(~early))
        state, revenue = table.read(), "revenue" if name == "revenue_by_category_5min" else "total_revenue"
        if state is None:
            found.append((name, folded, before[0], 0, None))
        else:
            found.append((name, folded, before[0], *state.agg(F.count(F.lit(1)), money_sum(F.col(revenue))).first()))
    return spark.createDataFrame(found, "table_name string, versions_folded bigint, snapshot_rows bigint, final_rows bigint, final_revenue double")
