"""Validation, quarantine and aggregation edges on hand-written order rows."""

from datetime import datetime

import pytest

from orderflow.operators.aggregate import group_totals, window_totals
from orderflow.operators.dedupe import keep_first
from orderflow.operators.quality import definitely_invalid, expect_or_drop, rule_metrics, split_valid, validate
from orderflow.plans.orders import (
    DECLARATIVE_RULES, FIRST_COPY, ORDER_RULES, product_aggs, refine, region_aggs, revenue_aggs,
)

SCHEMA = ("order_id string, customer_name string, product_name string, category string, quantity int, "
          "unit_price double, total_amount double, region string, payment_method string, order_status string, "
          "order_timestamp timestamp, _landed_at timestamp, _line_id bigint")


def t(h, m, s=0, us=0):
    return datetime(2024, 1, 1, h, m, s, us)


# Made-up orders covering duplicates, window edges, offsets, nulls and bad values.
ROWS = [
    ("a", "Ann", "Kettle", "Kitchen", 2, 5.0, 20.0, "North", "card", "PLACED", t(10, 0)),
    ("a", "Ann", "Kettle", "Kitchen", 2, 5.0, 20.0, "North", "card", "PLACED", t(10, 0)),
    ("b", "Bo", "Kettle", "Kitchen", 1, 5.0, 10.0, "South", "card", "CANCELLED", t(10, 4, 59, 999999)),
    ("c", "Cy", "Lamp", "Decor", 3, 5.0, 15.0, "North", "card", "PLACED", t(10, 5)),
    ("d", None, "Lamp", "Decor", -1, 5.0, 10.0, "North", "card", "PLACED", t(10, 1)),
    (None, "Di", "Lamp", "Decor", 1, 5.0, 5.0, "North", "card", "PLACED", t(10, 1)),
    ("e", "Ed", "Lamp", "Decor", 0, 5.0, 0.0, "North", "card", "PLACED", t(10, 1)),
    ("f", "Fay", "Lamp", "Decor", None, 5.0, 5.0, "North", "card", "PLACED", t(10, 1)),
    ("g", "Gus", "Lamp", "Decor", 1, 5.0, 5.0, "South", "card", "PLACED", None),
    ("h", "Hal", "Lamp", "Kitchen", 1, 5.0, None, None, "card", "PLACED", t(10, 6)),
    ("i", None, "Kettle", "Kitchen", 1, 5.0, 10.0, "South", "card", "PLACED", t(10, 7)),
    ("i", "Ivy", "Kettle", "Kitchen", 1, 5.0, 10.0, "South", "card", "PLACED", t(10, 7)),
]


@pytest.fixture()
def orders(spark):
    rows = [r + (datetime(2024, 1, 1, 12, 0, i), i) for i, r in enumerate(ROWS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_split_routes_every_row_once(orders):
    silver, quarantine = refine(orders)
    assert sorted(r.order_id for r in silver.collect()) == ["a", "b", "c", "h", "i"]
    q = {(r.order_id, r.customer_name): r._failed_rules for r in quarantine.collect()}
    assert q == {
        ("d", None): ["valid_customer", "valid_quantity"],
        (None, "Di"): ["valid_order_id"],
        ("e", "Ed"): ["valid_quantity"],
        ("f", "Fay"): ["valid_quantity"],
        ("g", "Gus"): ["valid_timestamp"],
        ("i", None): ["valid_customer"],
    }
    valid, invalid = split_valid(orders, ORDER_RULES)
    assert valid.count() + invalid.count() == orders.count()


def test_literal_quarantine_loses_null_quantity(orders):
    literal = {r.order_id for r in definitely_invalid(orders, ORDER_RULES).collect()}
    assert "f" not in literal
    assert literal == {"d", None, "e", "g", "i"}


def test_validate_never_null(orders):
    rows = validate(orders, ORDER_RULES).collect()
    assert all(r.is_valid is not None for r in rows)
    assert sum(r.is_valid for r in rows) == 6


def test_gold_aggregates(orders):
    silver, _ = refine(orders)
    windows = {(r.window_start, r.category): (r.revenue, r.order_count)
               for r in window_totals(silver, "order_timestamp", "5 minutes", ["category"], revenue_aggs()).collect()}
    assert windows == {(t(10, 0), "Kitchen"): (30.0, 2), (t(10, 5), "Decor"): (15.0, 1),
                       (t(10, 5), "Kitchen"): (10.0, 2)}
    regions = {r.region: (r.order_count, r.total_revenue) for r in group_totals(silver, ["region"], region_aggs()).collect()}
    assert regions == {"North": (2, 35.0), "South": (2, 20.0), None: (1, None)}
    products = {(r.product_name, r.category): (r.total_revenue, r.total_units_sold)
                for r in group_totals(silver, ["product_name", "category"], product_aggs()).collect()}
    assert products == {("Kettle", "Kitchen"): (40.0, 4), ("Lamp", "Decor"): (15.0, 3), ("Lamp", "Kitchen"): (None, 1)}


def test_declarative_variant_dedupes_first(orders, spark):
    # Row "i" without a customer lands before the good copy, so it hides it.
    deduped = keep_first(orders, ["order_id"], FIRST_COPY)
    kept = {r.order_id for r in expect_or_drop(deduped, DECLARATIVE_RULES).collect()}
    assert kept == {"a", "b", "c", "g", "h"}
    metrics = {r.rule_name: (r.failed_rows, r.passed_rows) for r in rule_metrics(deduped, DECLARATIVE_RULES).collect()}
    assert metrics == {"valid_order_id": (1, 9), "valid_customer": (2, 8), "valid_quantity": (3, 7)}


def test_keep_first_counts_copies_and_reduces_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(200)] + [("cold", 5, "only"), (None, 3, "n1"), (None, 1, "n0")]
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    out = {r.k: (r.v, r.copies) for r in keep_first(df, ["k"], ["pos"], copies="copies").collect()}
    assert out == {"hot": ("v0", 199), "cold": ("only", 0), None: ("n0", 1)}
    plan = keep_first(df, ["k"], ["pos"])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
