"""Reports over three small files made up for the tests, against results written by hand."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.plans import replay, reports, serving
from orderflow.streaming.control import new_work_dir

START = datetime(2024, 1, 1, 8)


def at(minutes):
    return START + timedelta(minutes=minutes)


def line(oid, **over):
    return json.dumps({"order_id": oid, "customer_name": "Ann", "product_name": "Kettle", "category": "Kitchen", "quantity": 2, "unit_price": 1.5,
                       "total_amount": 3, "region": "N", "order_timestamp": "2024-01-01T08:00:00Z"} | over)


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_work_dir(spark, "test")
    files = {
        "a.json": (0, [line("1"), line("2", region=None), "{broken"]),
        "b.json": (70, [line("3", Region="north", coupon={"code": "X"}), " "]),
        "c.json": (200, [line("1", order_status="shipped"), line("4", total_amount=4, quantity=0), line("5", total_amount=7)]),
    }
    lines = [(i * 10 + k, i, k, body) for i, (_, bodies) in enumerate(files.values()) for k, body in enumerate(bodies, 1)]
    spark.createDataFrame(lines, "line_id long, file_id long, line_no int, body string").write.parquet(f"{folder}/order_feed.parquet")
    landed = [(i, name, at(minute), 1, "p") for i, (name, (minute, _)) in enumerate(files.items())]
    spark.createDataFrame(landed, "file_id long, file_name string, landed_at timestamp, size_bytes long, producer string").write.parquet(f"{folder}/landing_files.parquet")
    runs = [(10 * k + t, k, task, 1, at(60 * k + t), at(60 * k + t), at(60 * k + t + 1), "SUCCEEDED", "schedule")
            for k in (1, 2) for t, task in enumerate(replay.TASKS)]
    spark.createDataFrame(runs, "attempt_id long, run_id long, task string, attempt int, scheduled_for timestamp, started_at timestamp, "
                                "ended_at timestamp, status string, trigger string").write.parquet(f"{folder}/job_runs.parquet")
    return folder


def test_lineage_by_file(spark, tables):
    assert {tuple(r) for r in reports.add_lineage(spark, tables).collect()} == {("a.json", 3, 1), ("b.json", 1, 1), ("c.json", 3, 1)}


def test_latest_rows_come_from_the_last_run(spark, tables):
    found = [(r._ingest_ts, r._source_file, r.order_id) for r in replay.latest_ingested(spark, tables, k=3).collect()]
    # c.json landed after the last run.
    assert found[0] == (at(120), "b.json", "3") and [f[:2] for f in found[1:]] == [(at(60), "a.json")] * 2


def test_new_fields_widen_the_table_and_names_keep_their_case(spark, tables):
    found = {r.column_name: (r.non_null_rows, r.first_non_null_landed_at) for r in reports.append_merge_schema(spark, tables).collect()}
    assert found["region"] == (5, at(0)) and found["Region"] == (1, at(70)) and found["coupon"] == (1, at(70))
    assert found["order_status"] == (1, at(200)) and found["gift_message"] == (0, None)


def test_fields_are_dated_by_their_first_file(spark, tables):
    found = {r.column_path: r.first_file for r in reports.evolve_schema_report(spark, tables).collect()}
    assert (found["order_id"], found["coupon"], found["coupon.code"], found["order_status"]) == ("a.json", "b.json", "b.json", "c.json")


def test_merged_regions_equal_all_orders(spark, tables):
    for cutoff in (at(-1), at(100), at(999)):
        assert {tuple(r) for r in reports.upsert_regions(spark, tables, cutoff).select("region", "order_count", "total_revenue").collect()} == {
            ("N", 3, 13.0), (None, 1, 3.0)}


def test_scheduled_rows_are_parsed_before_they_meet_their_files(spark, tables):
    rows = replay.ScheduledRun(spark, tables).bronze().groupBy("category").count()
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("from_json")


def test_rule_counts_are_taken_while_silver_is_written(spark, tables, monkeypatch):
    read, want = [], sorted(map(tuple, reports.expectation_metrics(spark, tables).collect()))
    deduped = reports.declarative_deduped

    def counted(layers):
        df = deduped(layers)
        lines = spark.sparkContext.accumulator(0)
        read.append(lines)
        return df.where(F.udf(lambda _: lines.add(1) or True, "boolean")("_raw"))

    monkeypatch.setattr(reports, "declarative_deduped", counted)
    root = new_work_dir(spark, "test")
    reports.rule_driven_medallion(spark, tables, root)
    assert sorted(map(tuple, spark.read.parquet(f"{root}/expectation_metrics").collect())) == want
    assert read[0].value == want[0][1] + want[0][2]


@pytest.mark.parametrize("query", [replay.scheduled_job_run, serving.dashboard_refresh])
def test_silver_is_refined_once_for_all_tables(spark, tables, monkeypatch, query):
    orders = replay.ScheduledRun(spark, tables).refined(columns=[])[0].count()
    refined, refine = spark.sparkContext.accumulator(0), replay.refine

    def counted(*args, **options):
        silver, failing = refine(*args, **options)
        return silver.where(F.udf(lambda _: refined.add(1) or True, "boolean")("_line_id")), failing

    monkeypatch.setattr(replay, "refine", counted)
    query(spark, tables).collect()
    assert refined.value == orders > 0
