"""Audit queries on small made-up landing tables, checked against plain Python."""

import json
from datetime import datetime, timedelta

import pytest

from orderflow.plans import reports


def _body(oid, status, minute=0):
    return json.dumps({"order_id": oid, "customer_name": "Ann", "product_name": "Kettle", "category": "Kitchen",
                       "quantity": 1, "unit_price": 5.0, "total_amount": 5.0, "region": "North",
                       "payment_method": "card", "order_status": status,
                       "order_timestamp": f"2024-01-01T10:{minute:02d}:00+00:00"})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up files: an exact re-delivery, a status update, an empty file, junk and a blank line.
    base = datetime(2024, 1, 1, 10)
    files = [
        ("f1.json", [_body("a", "placed"), _body("b", "placed", 1)]),
        ("f2.json", [_body("c", "placed", 2), "<html>502</html>", "  "]),
        ("f1_redelivered.json", [_body("a", "placed"), _body("b", "placed", 1)]),
        ("f3.json", [_body("a", "shipped"), _body("c", "Placed", 2)]),
        ("empty1.json", []),
        ("empty2.json", []),
        ("f4.json", [_body("b", "placed", 1), _body("a", "placed")]),
    ]
    feed, landed = [], []
    for i, (name, lines) in enumerate(files):
        landed.append((i, name, base + timedelta(minutes=5 * i), sum(len(x) + 1 for x in lines), "p" + str(i % 2)))
        feed += [(len(feed) + 1, i, n + 1, body) for n, body in enumerate(lines)]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(feed, "line_id long, file_id long, line_no int, body string").write.parquet(
        f"{root}/order_feed.parquet")
    spark.createDataFrame(landed, "file_id long, file_name string, landed_at timestamp, size_bytes long, producer string"
                          ).write.parquet(f"{root}/landing_files.parquet")
    return root


def test_redelivered_files(spark, tables):
    rows = [(r.file_name, r.original_file, r.delay_seconds, r.lines)
            for r in reports.redelivered_files(spark, tables).collect()]
    # f4 holds the same lines in another order, so it is not a copy; empty files are not compared.
    assert rows == [("f1_redelivered.json", "f1.json", 600.0, 2)]


def test_order_status_transitions(spark, tables):
    got = {(r.first_status, r.latest_status): r.orders for r in reports.order_status_transitions(spark, tables).collect()}
    assert got == {("placed", "Placed"): 1}


def test_layer_reconciliation_laws(spark, tables):
    row = reports.layer_reconciliation(spark, tables).collect()
    assert len(row) == 1
    r = row[0]
    assert r.bronze_rows == r.feed_lines - r.blank_lines
    assert r.bronze_rows == r.silver_rows + r.quarantine_rows + r.duplicate_rows
    assert (r.feed_lines, r.blank_lines, r.silver_rows, r.quarantine_rows) == (11, 1, 3, 1)


def test_producer_summary_and_corrupt_lines(spark, tables):
    per = {r.producer: r for r in reports.producer_quality_summary(spark, tables).collect()}
    assert per["p0"].files == 4 and per["p1"].files == 3
    assert per["p1"].corrupt_lines == 1 and per["p1"].blank_lines == 1
    corrupt = [(r.file_name, r.line_no, r.raw) for r in reports.corrupt_line_quarantine(spark, tables).collect()]
    assert corrupt == [("f2.json", 2, "<html>502</html>")]


def test_duplicate_deliveries(spark, tables):
    rows = {r.order_id: (r.copies, r.files, r.statuses) for r in reports.duplicate_deliveries(spark, tables).collect()}
    assert rows == {"a": (4, 4, 2), "b": (3, 3, 1), "c": (2, 2, 2)}
