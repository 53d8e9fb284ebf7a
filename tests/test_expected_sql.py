"""The core jobs against SQL of their expected results, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from orderflow.plans import expected_sql as ref
from orderflow.plans import replay, reports

TABLES = ("order_feed", "landing_files", "job_runs")


def duck(base_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(params=["sf0.001", "odd"])
def base_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


CASES = [
    ("silver", reports.silver_refine,
     ["order_id", "customer_name", "product_name", "category", "quantity", "unit_price", "total_amount", "region",
      "payment_method", "order_status", "order_timestamp", "_raw", "_source_file"], ref.SILVER_ROWS_SQL),
    ("quarantine", reports.quarantine_invalid,
     ["order_id", "customer_name", "quantity", "order_timestamp", "_raw", "_source_file"], ref.QUARANTINE_ROWS_SQL),
    ("cast", reports.cast_types, ["_raw", "order_timestamp", "quantity", "unit_price", "total_amount"],
     ref.CAST_TYPES_SQL),
    ("windows", reports.revenue_by_category_5min, None, ref.REVENUE_BY_CATEGORY_5MIN_SQL),
    ("regions", reports.orders_by_region, None, ref.ORDERS_BY_REGION_SQL),
    ("products", reports.product_totals, None, ref.PRODUCT_TOTALS_SQL),
    ("corrupt", reports.corrupt_line_quarantine, None, ref.CORRUPT_LINES_SQL),
    ("quarantined", reports.quarantined_records, None, ref.QUARANTINED_RECORDS_SQL),
    ("watermarks", replay.stream_watermark, None, ref.STREAM_WATERMARK_SQL),
    ("windowed_replay", replay.gold_category_revenue_stream, None, ref.GOLD_WINDOWED_REPLAY_SQL),
    ("appended", replay.append_stream, None, ref.APPEND_STREAM_SQL),
    ("flatten", reports.flatten_window, None, ref.FLATTEN_WINDOW_SQL),
    ("recent", reports.filter_recent, None, ref.FILTER_RECENT_SQL),
    ("last5", reports.orders_last_5_min, None, ref.ORDERS_LAST_5_MIN_SQL),
    ("top", reports.top_products, None, ref.TOP_PRODUCTS_SQL),
    ("ranking", reports.region_ranking, None, ref.REGION_RANKING_SQL),
    ("by_rule", reports.quarantine_by_rule, None, ref.QUARANTINE_BY_RULE_SQL),
    ("skew", reports.clock_skew_orders, None, ref.CLOCK_SKEW_SQL),
    ("duplicates", reports.duplicate_deliveries, None, ref.DUPLICATE_DELIVERIES_SQL),
    ("reconcile", reports.layer_reconciliation, None, ref.LAYER_RECONCILIATION_SQL),
    ("producers", reports.producer_quality_summary, None, ref.PRODUCER_QUALITY_SQL),
    ("read_stream", replay.read_table_stream, None, ref.READ_TABLE_STREAM_SQL),
    ("region_stream", replay.gold_region_totals_stream, None, ref.GOLD_REGION_TOTALS_SQL),
    ("late_data", replay.stream_late_data, None, ref.STREAM_LATE_DATA_SQL),
    ("late_rows", replay.late_rows_dropped, None, ref.LATE_ROWS_DROPPED_SQL),
    ("closed_windows", replay.stream_append_closed_windows, None, ref.STREAM_APPEND_CLOSED_WINDOWS_SQL),
    ("product_stream", replay.gold_product_totals_stream, None, ref.GOLD_PRODUCT_TOTALS_SQL),
    ("backlog", replay.ingest_backlog_per_run, None, ref.INGEST_BACKLOG_SQL),
    ("upsert_stream", replay.upsert_stream, None, ref.UPSERT_STREAM_SQL),
    ("running_totals", replay.stream_running_totals, None, ref.STREAM_RUNNING_TOTALS_SQL),
    ("first_batch", replay.create_on_first_batch, None, ref.CREATE_ON_FIRST_BATCH_SQL),
    ("snapshot", replay.read_table_snapshot, None, ref.READ_TABLE_SNAPSHOT_SQL),
    ("stream_dedupe", replay.stream_dedupe, None, ref.STREAM_DEDUPE_SQL),
    ("gap", replay.running_vs_windowed_gap, None, ref.RUNNING_VS_WINDOWED_SQL),
    ("metrics", reports.expectation_metrics, None, ref.EXPECTATION_METRICS_SQL),
    ("by_file", reports.rule_failures_by_file, None, ref.RULE_FAILURES_BY_FILE_SQL),
    ("validate", reports.validate_rows, None, ref.VALIDATE_ROWS_SQL),
    ("latency", replay.layer_latency, None, ref.LAYER_LATENCY_SQL),
    ("conflicts", reports.product_category_conflicts, None, ref.PRODUCT_CATEGORY_CONFLICTS_SQL),
    ("variants", reports.value_variants, None, ref.VALUE_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,job,cols,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, base_dir, name, job, cols, sql):
    df = job(spark, base_dir)
    if cols:
        df = df.select(*cols)
    got = norm(tuple(r) for r in df.collect())
    want = norm(duck(base_dir, sql))
    assert len(got) == len(want)
    assert got == want
