"""Repaired lines and status updates over small tables made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest

from orderflow.plans import corrections
from orderflow.plans.corrections import current_orders, quarantine_replay


def _line(oid, **over):
    return json.dumps({"order_id": oid, "customer_name": "Ann", "quantity": 1, "total_amount": 2.5, "order_status": "placed",
                       "order_timestamp": "2024-01-01T10:00:00+00:00"} | over)


@pytest.fixture(scope="module")
def tables(spark):
    from orderflow.streaming.control import new_work_dir

    folder, start = new_work_dir(spark, "test"), datetime(2024, 1, 1)
    bad = _line("x", quantity=-1)
    bodies = [_line("a"), bad, "{broken", bad, bad, " ", _line("a", order_status="shipped"), _line("a"), bad]
    spark.createDataFrame([(i, i, 1, b) for i, b in enumerate(bodies)], "line_id long, file_id long, line_no int, body string").write.parquet(f"{folder}/order_feed.parquet")
    files = [(i, f"{i}.json", start + timedelta(minutes=i), 1, "p") for i in range(len(bodies))]
    spark.createDataFrame(files, "file_id long, file_name string, landed_at timestamp, size_bytes long, producer string").write.parquet(f"{folder}/landing_files.parquet")
    repairs = [(0, 0, _line("q")), (1, 1, _line("b")), (2, 1, _line("c")), (3, 2, _line("a")), (4, 3, _line("c")), (5, 4, ""),
               (6, 5, _line("d")), (7, 99, _line("e")), (8, 8, _line("f", quantity=None, customer_name=None))]
    spark.createDataFrame([(r, line, start, b) for r, line, b in repairs], "repair_id long, line_id long, submitted_at timestamp, body string").write.parquet(f"{folder}/line_repairs.parquet")
    return folder


def test_repairs_are_accepted_once(spark, tables, scratch):
    got = {r.repair_id: (r.outcome, r.failed_rules) for r in quarantine_replay(spark, tables, scratch).collect()}
    rules = ["valid_order_id", "valid_customer", "valid_quantity", "valid_timestamp"]
    assert got == {0: ("not_quarantined", []), 1: ("superseded", []), 2: ("accepted", []), 3: ("duplicate", []), 4: ("duplicate", []),
                   5: ("still_failing", rules), 6: ("not_quarantined", []), 7: ("not_quarantined", []), 8: ("still_failing", rules[1:3])}
    again = quarantine_replay(spark, tables, scratch)
    assert again.where("outcome = 'accepted'").count() == 0
    assert [r.order_id for r in spark.read.parquet(f"{scratch}/silver_repairs").collect()] == ["c"]


def test_a_replay_that_broke_off_is_finished_by_the_next(spark, tables, scratch, monkeypatch):
    def stop(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as broken:
        broken.setattr(corrections, "_store_outcomes", stop)
        with pytest.raises(RuntimeError):
            quarantine_replay(spark, tables, scratch)
    assert quarantine_replay(spark, tables, scratch).where("outcome = 'accepted'").count() == 0
    assert [r.order_id for r in spark.read.parquet(f"{scratch}/silver_repairs").collect()] == ["c"]


def test_old_copies_undo_no_update(spark, tables):
    start = datetime(2024, 1, 1)
    assert [tuple(r) for r in current_orders(spark, tables).collect()] == [("a", "shipped", 2.5, 2, start, start + timedelta(minutes=6))]
