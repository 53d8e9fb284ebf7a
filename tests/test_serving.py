"""Dashboard tiles and repaired windows over stored tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.plans import replay, reports, serving
from orderflow.streaming.gold import GOLD_TABLES
from orderflow.streaming.keyed_table import KeyedTable

WINDOWS = "window_start timestamp, window_end timestamp, category string, revenue double, order_count bigint"


def at(minute):
    return datetime(2024, 1, 1, 10) + timedelta(minutes=minute)


def window(minute, category, revenue, count):
    return at(minute), at(minute + 5), category, revenue, count


def rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def test_repaired_windows_outlast_the_next_batch(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["window_start", "category"])
    table.write_batch(spark.createDataFrame([window(0, "a", 0.1, 1), window(5, None, 2.0, 2), window(10, "b", None, 1)], WINDOWS), 0)
    truth = [window(0, "a", 0.3, 2), window(5, None, 2.0, 2), window(10, "b", None, 2), window(15, "c", 7.5, 1)]
    truth = spark.createDataFrame(truth, WINDOWS)
    found = table.repair(truth, "order_count", ["revenue"])
    assert {(r.category, r.old_count, r.old_revenue) for r in found.collect()} == {("a", 1, 0.1), ("b", 1, None), ("c", 0, None)}
    assert rows(table.read()) == rows(truth)
    assert table.repair(truth, "order_count", ["revenue"]).count() == 0
    # The stream goes on with totals that lack the late order.
    table.write_batch(spark.createDataFrame([window(0, "a", 1.1, 2)], WINDOWS), 1)
    assert {(r.revenue, r.order_count) for r in table.read().where("category = 'a'").collect()} == {(1.3, 3)}
    table.compact()
    assert {(r.revenue, r.order_count) for r in table.read().where("category = 'a'").collect()} == {(1.3, 3)}
    table.replace(truth)
    assert rows(table.read()) == rows(truth)


def test_late_windows_of_the_scheduled_job(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    found = serving.late_window_repair(spark, base, scratch).collect()
    late = {(r.window_start, r.category): r.n for r in replay.late_rows_dropped(spark, base).groupBy("window_start", "category").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert found and {(r.window_start, r.category): r.order_count - r.old_order_count for r in found} == late


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_tiles_equal_the_reports(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    tiles = serving.dashboard_refresh(spark, base).persist()
    timeline = tiles.where("tile = 'revenue_timeline'").orderBy("position").select("window_start", "window_end", "category", "revenue", "records")
    assert [tuple(r) for r in timeline.collect()] == [tuple(r) for r in replay.revenue_timeline(spark, base).collect()]
    products = tiles.where("tile = 'top_products'").orderBy("position").select("product_name", "category", "revenue", "total_units_sold")
    assert products.count() == 10
    assert tiles.where("tile = 'quarantined_records'").first().records <= reports.quarantined_records(spark, base).first()[0]


def test_compaction_changes_no_read(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    got = {r.table_name: r for r in serving.keyed_table_compaction(spark, folder, tables_root=scratch).collect()}
    whole = {"revenue_by_category_5min": replay.gold_category_revenue_stream, "orders_by_region": replay.gold_region_totals_stream,
             "top_products": replay.gold_product_totals_stream}
    for name, query in whole.items():
        table, expected = KeyedTable(spark, f"{scratch}/{name}", GOLD_TABLES[name]), query(spark, folder)
        columns = expected.columns
        assert rows(table.read().select(columns)) == rows(expected)
        assert got[name].final_rows == expected.count() >= got[name].snapshot_rows > 0
        assert got[name].versions_folded >= got[name].snapshot_rows
        money = columns[[c.endswith("revenue") for c in columns].index(True)]
        assert got[name].final_revenue == pytest.approx(sum(r[money] or 0 for r in expected.collect()))
        # A folded batch that comes again, and a second fold, change nothing.
        first = table.committed_batches()[0]
        table.load_batches(table.read(first).selectExpr("*", f"{first}L AS batch"))
        before = table.fingerprint()
        table.compact()
        assert table.fingerprint() == before and table.stored_versions() == 0


def test_versions_count_each_batch_that_changed_a_key(spark):
    changes = [(at(1), "a", 1.0), (at(1), "a", None), (at(2), None, None), (at(3), "a", 2.5), (at(4), None, 4.0)]
    changes = spark.createDataFrame(changes, f"{replay.GOLD_AT} timestamp, region string, total_amount double")
    versions = serving.batch_versions(changes, ["region"], {"n": (F.count(F.lit(1)), "bigint"), "amount": (serving.amount_sum(), "double")})
    assert [tuple(r)[1:] for r in versions.orderBy("batch").collect()] == [("a", 2, 1.0), (None, 1, None), ("a", 3, 3.5), (None, 2, 4.0)]
