from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderflow.functions.casts import money_sum, parse_event_time, to_double, to_int_toward_zero
from orderflow.functions.json_lines import is_blank, is_json_object, parse_object, strip_trailing_cr


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_event_time_shapes(spark):
    cases = {
        "2024-01-01T10:00:00+00:00": datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01T10:04:59.999999+00:00": datetime(2024, 1, 1, 10, 4, 59, 999999),
        "2024-01-01T15:35:00+05:30": datetime(2024, 1, 1, 10, 5, 0),
        "2024-01-01T10:00:00.5Z": datetime(2024, 1, 1, 10, 0, 0, 500000),
        "2024-01-01 10:00:00": datetime(2024, 1, 1, 10, 0, 0),
        "2024-01-01T05:00:00-05:00": datetime(2024, 1, 1, 10, 0, 0),
        "2024-02-30T10:00:00+00:00": None,
        "2024-01-01T10:00:00.1234567Z": None,
        "not-a-timestamp": None,
        "n/a": None,
        "": None,
        "31/12/2023 23:59": None,
        None: None,
    }
    df = _one_col(spark, list(cases)).select("v", parse_event_time(F.col("v")).alias("t"))
    got = {r.v: r.t for r in df.collect()}
    assert got == cases


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = _one_col(spark, ["2024-01-01 10:00:00"]).select(F.unix_micros(parse_event_time(F.col("v"))).alias("u"))
        assert df.first().u == 1704103200 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quantity_truncates_and_nulls(spark):
    cases = {"1": 1, "-1": -1, "0": 0, "2.5": 2, "-2.7": -2, "3.0": 3, "+4": 4, "1e2": 100, "3000000904": None,
             "2147483647": 2147483647, "2147483648": None, "many": None, "1 pc": None, "?": None, "": None, None: None}
    df = _one_col(spark, list(cases)).select("v", to_int_toward_zero(F.col("v")).alias("q"))
    assert {r.v: r.q for r in df.collect()} == cases


def test_prices_to_double(spark):
    cases = {"12.50": 12.5, "3": 3.0, "358.304": 358.304, "-1.5": -1.5, "abc": None, "": None, None: None}
    df = _one_col(spark, list(cases)).select("v", to_double(F.col("v")).alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_line_helpers(spark):
    # Made-up landed lines, including the broken shapes a feed produces.
    lines = {
        '{"a": 1}': (False, True, "{\"a\": 1}"),
        '{"a": 1}\r': (False, True, "{\"a\": 1}"),
        '  {"a": 1}  ': (False, True, '  {"a": 1}  '),
        '{"a": 1, "b": "cut': (False, False, '{"a": 1, "b": "cut'),
        "<html><body>502 Bad Gateway</body></html>": (False, False, "<html><body>502 Bad Gateway</body></html>"),
        "null,": (False, False, "null,"),
        "{broken": (False, False, "{broken"),
        "[1, 2]": (False, False, "[1, 2]"),
        '{"a": 1} trailing': (False, False, '{"a": 1} trailing'),
        "": (True, False, ""),
        "   ": (True, False, "   "),
        "\t": (True, False, "\t"),
    }
    df = _one_col(spark, list(lines)).select(
        "v", is_blank(F.col("v")).alias("blank"), is_json_object(F.col("v")).alias("obj"),
        strip_trailing_cr(F.col("v")).alias("raw"))
    got = {r.v: (r.blank, r.obj and not r.blank, r.raw) for r in df.collect()}
    assert got == lines


def test_parse_object_keeps_number_text(spark):
    df = _one_col(spark, ['{"q": 2.0, "p": 3000000904, "s": "3", "n": null}', "{broken"])
    out = df.select(parse_object(F.col("v"), "q string, p string, s string, n string, x string").alias("j")).collect()
    assert out[0].j.asDict() == {"q": "2.0", "p": "3000000904", "s": "3", "n": None, "x": None}
    assert out[1].j is None


def test_money_sum_is_exact_and_skips_nulls(spark):
    df = spark.createDataFrame([(k, v) for k, v in [("a", 0.1), ("a", 0.2), ("a", None), ("b", None)]],
                               "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(money_sum(F.col("v")).alias("s")).collect()}
    assert got == {"a": 0.3, "b": None}


def test_numbers_keep_their_text_and_nothing_may_follow_an_object(spark):
    lines = ['{"a":1.10}', '{"a":1e3}', '{"a":12345678901234567.89}', '{"a":"x: 1.10, "}', '{"a":1,"a":2}', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{}']
    df = spark.createDataFrame(list(enumerate(lines)), "i int, v string")
    rows = df.select(parse_object(F.col("v"), "a string").alias("p"), is_json_object(F.col("v")).alias("whole")).orderBy("i").collect()
    assert [r.p and r.p.a for r in rows] == ["1.10", "1e3", "12345678901234567.89", "x: 1.10, ", "2", None, None, None]
    assert [r.whole for r in rows] == [True] * 5 + [False] * 3


@pytest.mark.parametrize("body, whole", [
    ('{"a":1}', True), (' {"a":[1,[2]]} ', True), ('{"a":"]"}', True), ('{"a":1}]', False), ('{"a":1}],[2', False),
    ('{"a":1}],{"b":2}', False), ('{"a":1},2],[3', False), ('{"a":1},{"b":2}', False), ('[{"a":1}]', False), ('{"a":1', False),
])
def test_only_one_complete_object_counts(spark, body, whole):
    from orderflow.functions.json_lines import is_json_object

    assert spark.createDataFrame([(body,)], "body string").select(is_json_object(F.col("body"))).first()[0] is whole
