"""Physical plan shape of the main jobs: JVM-only, one JSON parse per line, top-k without a full sort."""

import os

import pytest

from orderflow.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [reports.silver_refine, reports.quarantine_invalid, reports.revenue_by_category_5min,
                                 reports.orders_by_region, reports.schema_drift_report, reports.redelivered_files])
def test_no_python_on_the_data_path(spark, base, job):
    plan = _plan(job(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_json_parsed_once_per_line(spark, base):
    plan = _plan(reports.silver_refine(spark, base))
    assert plan.count("from_json(") == 1


def test_top_products_is_a_top_k(spark, base):
    plan = _plan(reports.top_products(spark, base))
    assert "TakeOrderedAndProject" in plan


def test_gold_aggregates_combine_map_side(spark, base):
    plan = _plan(reports.orders_by_region(spark, base))
    assert "partial_count" in plan and "partial_try_sum" in plan
    assert "partial_min_by" in plan
