import pytest

from orderflow.operators.upsert import DuplicateKeyError, upsert


def _rows(df):
    return sorted(((r.k, r.v) for r in df.collect()), key=lambda x: (x[0] is None, x[0] or ""))


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")


@pytest.fixture()
def source(spark):
    return spark.createDataFrame([("b", 5), ("c", 6), (None, 7)], "k string, v int")


def test_null_safe_upsert(target, source):
    assert _rows(upsert(target, source, ["k"])) == [("a", 1), ("b", 5), ("c", 6), (None, 7)]


def test_plain_equality_keeps_stale_null(target, source):
    assert _rows(upsert(target, source, ["k"], null_safe=False)) == [("a", 1), ("b", 5), ("c", 6), (None, 3), (None, 7)]


def test_upsert_is_idempotent(target, source):
    once = upsert(target, source, ["k"])
    assert _rows(upsert(once, source, ["k"])) == _rows(once)


def test_empty_source_and_missing_target(spark, target, source):
    empty = spark.createDataFrame([], "k string, v int")
    assert _rows(upsert(target, empty, ["k"])) == _rows(target)
    assert _rows(upsert(None, source, ["k"])) == _rows(source)


def test_duplicate_source_keys_rejected(spark, target):
    dup = spark.createDataFrame([("b", 5), ("b", 6)], "k string, v int")
    with pytest.raises(DuplicateKeyError):
        upsert(target, dup, ["k"])
    nulls = spark.createDataFrame([(None, 5), (None, 6)], "k string, v int")
    with pytest.raises(DuplicateKeyError):
        upsert(target, nulls, ["k"])
