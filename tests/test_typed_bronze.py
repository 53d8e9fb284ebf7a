"""Typed bronze against a plain reading of every line."""

import json
from datetime import datetime, timedelta

from orderflow.plans.corrections import typed_bronze_rescue
from orderflow.sources.feed import landed_lines, read_table
from orderflow.streaming.typed_bronze import TypedBronze, misfit


class Number(str):
    """A number as written."""


def kind(value):
    kinds = {Number: "number", str: "string", bool: "boolean", dict: "object", list: "array"}
    return kinds[type(value)]


def plain_misfits(lines):
    """(line_id, column, its kind, the value's kind, text) by reading one line after another."""
    kinds, found = {}, set()
    for _, line_id, body in sorted(lines):
        try:
            value = json.loads(body, parse_int=Number, parse_float=Number)
        except ValueError:
            continue
        for name, v in value.items() if isinstance(value, dict) else ():
            if v is not None and kind(v) != kinds.setdefault(name, kind(v)):
                text = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
                found.add((line_id, name, kinds[name], kind(v), text))
    return found


def test_every_value_that_does_not_fit_is_listed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = landed_lines(read_table(spark, folder, "order_feed"), read_table(spark, folder, "landing_files"))
    expected = plain_misfits([tuple(r) for r in lines.select("landed_at", "line_id", "body").collect()])
    got = [tuple(r) for r in typed_bronze_rescue(spark, folder).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_batches_keep_kinds_and_both_forms(spark, scratch):
    # Lines made up for the test.
    bodies = ['{"a": 1, "n": null, "o": {"x": 1}}', '{"a": "1", "A": true, "n": [1], "o": []}', '{"a": 1.50e1, "a.b": "dot", "n": " N ", "A": 2e0}',
              "{broken", "[1]", "", "{}", '{"a": 1, "a": "last"}']
    start = datetime(2024, 1, 1)
    lines = [(start + timedelta(minutes=i), i, b) for i, b in enumerate(bodies)]
    feed = spark.createDataFrame(lines, "landed_at timestamp, line_id long, body string").selectExpr("*", "1 AS kind")
    whole, parts = TypedBronze(spark, f"{scratch}/whole"), TypedBronze(spark, f"{scratch}/parts")
    whole.append(feed, 0)
    for batch, part in enumerate(["line_id = 0", "line_id IN (1, 2)", "line_id > 2", "line_id > 99"]):
        parts.append(feed.where(part), batch)
        parts.append(feed, batch)  # stored already
    expected = {(1, "a", "number", "string", "1"), (1, "o", "object", "array", "[]"), (2, "n", "array", "string", " N "),
                (2, "A", "boolean", "number", "2e0"), (7, "a", "number", "string", "last")}
    for table in (whole, parts):
        assert {tuple(r) for r in table.misfits().collect()} == expected
        both = table.read().select("_line_id", "fields.a", misfit("a")).collect()
        assert {tuple(r) for r in both} == {(0, 1.0, None), (1, None, "1"), (2, 15.0, None), (6, None, None), (7, None, "last")}
        assert table.read().selectExpr("fields.`a.b`").where("`a.b` = 'dot'").count() == 1
    empty = TypedBronze(spark, f"{scratch}/empty")
    empty.append(feed.limit(0), 0)
    assert empty.misfits().count() == 0
