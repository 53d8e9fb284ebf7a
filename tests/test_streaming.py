"""Real Structured Streaming runs on small landing folders written by the tests."""

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.plans.orders import FIXED_SCHEMA
from orderflow.sources import fs
from orderflow.streaming.bronze import BronzeIngest, read_bronze
from orderflow.streaming.control import AVAILABLE_NOW, SHUFFLE_PARTITIONS, CheckpointMismatchError, bind_checkpoint
from orderflow.streaming.gold import read_silver_stream, running_totals, start_keyed, windowed_revenue
from orderflow.streaming.keyed_table import KeyedTable


def _write_file(root, name, lines, mtime):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    ts = mtime.timestamp()
    os.utime(path, (ts, ts))


def _order(oid, minute, **over):
    rec = {"order_id": oid, "customer_name": "Ann", "product_name": "Kettle", "category": "Kitchen",
           "quantity": 1, "unit_price": 5.0, "total_amount": 5.0, "region": "North",
           "payment_method": "card", "order_status": "placed",
           "order_timestamp": (datetime(2024, 1, 1, 10, 0) + timedelta(minutes=minute)).isoformat() + "+00:00"}
    rec.update(over)
    return json.dumps(rec)


@pytest.mark.parametrize("compact_every", [0, 1])
def test_late_rows_follow_previous_batch_watermark(spark, scratch, compact_every):
    silver_dir, table_dir = f"{scratch}/silver", f"{scratch}/gold"
    schema = "order_id string, category string, total_amount double, order_timestamp timestamp"
    table = KeyedTable(spark, table_dir, ["window_start", "category"])

    def t(m):
        return datetime(2024, 1, 1, 10, 0) + timedelta(minutes=m)

    deliveries = [[t(1), t(31)], [t(2)], [t(3), t(16), t(20), t(32)]]
    fs.mkdirs(spark, silver_dir)
    for i, times in enumerate(deliveries):
        rows = [(f"o{i}{j}", "k", 1.0, ts) for j, ts in enumerate(times)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(silver_dir)
        stream = read_silver_stream(spark, silver_dir, spark.createDataFrame([], schema).schema,
                                    ["order_id", "category", "total_amount", "order_timestamp"])
        start_keyed(windowed_revenue(stream), table, f"{scratch}/ck", AVAILABLE_NOW,
                    compact_every=compact_every).awaitTermination()
    got = {r.window_start: r.order_count for r in table.read().collect()}
    assert got == {t(0): 1, t(20): 1, t(30): 2}
    assert bool(table.snapshots()) == bool(compact_every)


@pytest.mark.parametrize("own", [None, "3"])
def test_totals_keep_one_state_partition_per_core(spark, scratch, own):
    silver = spark.createDataFrame([("a", "North"), ("b", "South")], "order_id string, region string")
    silver.write.parquet(f"{scratch}/silver")
    stream = read_silver_stream(spark, f"{scratch}/silver", silver.schema, ["order_id", "region"])
    table = KeyedTable(spark, f"{scratch}/gold", ["region"])
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, own) if own else spark.conf.unset(SHUFFLE_PARTITIONS)
    try:
        start_keyed(running_totals(stream, ["region"], [F.count("order_id").alias("orders")]), table, f"{scratch}/ck",
                    AVAILABLE_NOW).awaitTermination()
        assert spark.conf.get(SHUFFLE_PARTITIONS, None) == own
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    parts = [n for n in fs.list_names(spark, f"{scratch}/ck/state/0", dirs_only=True) if n.isdigit()]
    assert len(parts) == int(own or spark.sparkContext.defaultParallelism)
    assert {r.region: r.orders for r in table.read().collect()} == {"North": 1, "South": 1}


def test_keyed_table_replay_and_snapshots(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    assert not table.write_batch(spark.createDataFrame([], "k string, v int"), 0)
    assert not table.exists()
    assert table.write_batch(df, 1)
    assert not table.write_batch(spark.createDataFrame([("a", 99)], "k string, v int"), 1)
    table.write_batch(spark.createDataFrame([("a", 3), (None, 4)], "k string, v int"), 2)
    state = {r.k: r.v for r in table.read().collect()}
    assert state == {"a": 3, None: 4}
    assert {r.k: r.v for r in table.read(upto_batch=1).collect()} == {"a": 1, None: 2}
    table.compact()
    assert table.snapshots() == [2]
    assert {r.k: r.v for r in table.read().collect()} == state
    table.write_batch(spark.createDataFrame([("b", 7)], "k string, v int"), 3)
    assert {r.k: r.v for r in table.read().collect()} == {"a": 3, None: 4, "b": 7}
    assert {r.k: r.v for r in table.read(upto_batch=1).collect()} == {"a": 1, None: 2}
    table.replace(spark.createDataFrame([("z", 0)], "k string, v int"))
    assert {r.k: r.v for r in table.read().collect()} == {"z": 0}
    table.write_batch(spark.createDataFrame([("z", 5)], "k string, v int"), 4)
    assert {r.k: r.v for r in table.read().collect()} == {"z": 5}


def test_checkpoint_refuses_other_sink(spark, scratch):
    bind_checkpoint(spark, f"{scratch}/ck", f"{scratch}/sink-a")
    bind_checkpoint(spark, f"{scratch}/ck", f"{scratch}/sink-a")
    with pytest.raises(CheckpointMismatchError):
        bind_checkpoint(spark, f"{scratch}/ck", f"{scratch}/sink-b")


def test_schema_grows_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    job = BronzeIngest(spark, landing, f"{scratch}/schema", f"{scratch}/ck", f"{scratch}/bronze", seed=FIXED_SCHEMA)
    base = datetime(2024, 1, 1, 12)
    # Made-up files: growth of top-level and nested fields, a wrong-typed value, a broken
    # line, an empty file and a blank line.
    files = [
        [_order("a", 0), _order("b", 4)],
        [_order("c", 5, coupon="X1")],
        [json.dumps({k: v for k, v in json.loads(_order("d", 6, shipping={"days": 2})).items() if k != "region"})],
        [_order("e", 7, quantity="many")],
        ["{broken"],
        [],
        ["   "],
    ]
    for i, lines in enumerate(files):
        _write_file(landing, f"d/f{i}.json", lines, base + timedelta(minutes=i))
        job.start(AVAILABLE_NOW).awaitTermination()
    job.start(AVAILABLE_NOW).awaitTermination()
    schema = job.schema()
    assert schema.names[:11] == FIXED_SCHEMA.names
    assert set(schema.names[11:]) == {"coupon", "shipping"}
    rows = {r._source_file: r for r in read_bronze(spark, f"{scratch}/bronze", schema).collect()}
    assert set(rows) == {"d/f0.json", "d/f1.json", "d/f2.json", "d/f3.json", "d/f4.json"}
    assert rows["d/f1.json"].coupon == "X1"
    assert rows["d/f2.json"].shipping.days == 2 and rows["d/f2.json"].region is None
    assert rows["d/f3.json"].quantity == "many"
    assert rows["d/f4.json"].order_id is None and rows["d/f4.json"]._raw == "{broken"
    assert len(read_bronze(spark, f"{scratch}/bronze", schema).collect()) == 6


def test_stored_types_never_change(spark, scratch):
    landing = f"{scratch}/landing"
    job = BronzeIngest(spark, landing, f"{scratch}/schema", f"{scratch}/ck", f"{scratch}/bronze", seed=FIXED_SCHEMA)
    base = datetime(2024, 1, 1, 12)
    # Made-up lines: a field first seen as an integer, later a fraction and a string.
    _write_file(landing, "d/a.json", [json.dumps({"order_id": "a", "n": 1, "s": {"d": 1}})], base)
    job.start(AVAILABLE_NOW).awaitTermination()
    _write_file(landing, "d/b.json", [json.dumps({"order_id": "b", "n": 2.5, "s": {"d": "two", "e": True}}),
                                      json.dumps({"order_id": "c", "n": "3", "m": "x"})], base + timedelta(minutes=1))
    job.start(AVAILABLE_NOW).awaitTermination()
    schema = job.schema()
    assert schema["n"].dataType.simpleString() == "bigint"
    assert schema["s"].dataType.simpleString() == "struct<d:bigint,e:boolean>"
    rows = {r.order_id: r for r in read_bronze(spark, f"{scratch}/bronze", schema).collect()}
    assert (rows["a"].n, rows["b"].n, rows["c"].n, rows["c"].m) == (1, None, None, "x")
    assert rows["b"].s.e is True and rows["b"].s.d is None
    assert '"n": 2.5' in rows["b"]._raw


def test_unusual_fields_do_not_stop_ingestion(spark, scratch):
    job = BronzeIngest(spark, f"{scratch}/landing", f"{scratch}/schema", f"{scratch}/ck", f"{scratch}/bronze")
    # Made-up lines: another case, an empty object, names the table uses, and a field that is null at first.
    lines = ['{"region":"N","Region":"S"}', '{"x":{}}', '{"_raw":1,"batch":2,"_landed_at":"now"}', '{"later":null}', '{"later":{"days":2}}']
    for i, line in enumerate(lines):
        _write_file(f"{scratch}/landing", f"{i}.json", [line], datetime(2024, 1, 1, 0, i))
        job.start(AVAILABLE_NOW).awaitTermination()
    rows = {r._source_file: r for r in read_bronze(spark, f"{scratch}/bronze", job.schema()).collect()}
    assert [rows[f"{i}.json"]._raw for i in range(len(lines))] == lines
    assert (rows["0.json"]["region"], rows["0.json"]["Region"]) == ("N", "S")
    assert rows["4.json"].later.days == 2 and rows["3.json"].later is None
    assert job.schema().names == [*FIXED_SCHEMA.names, "Region", "later"]
