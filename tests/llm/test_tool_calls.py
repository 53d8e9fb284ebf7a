import json

import pytest

from orderflow.llm.tool_calls import call_order, canonical, link_calls, order_chain, parse, violations

CALLS = "conv_id long, turn long, call_id string, name string, arguments string"
SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False,
          "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}, "k": {"type": "array", "items": {"enum": [1, 2]}}}}


@pytest.fixture(scope="module")
def linked(spark):
    # Calls made up for the tests.
    use = lambda source: json.dumps({"q": {"$result": source}})
    calls = [(1, 9, "a", "find", '{"q": "x", "n": 2.0}'), (1, 2, "b", "find", use("a")), (1, 1, "c", "find", use("b")),
             (1, 3, "p", "find", use("r")), (1, 4, "r", "find", use("p")), (1, 5, "s", "find", use("elsewhere")),
             (2, 1, "a", "other", "{"), (2, 2, None, None, None), (None, 1, "a", "find", '{"q":"ü"}'), (2, 1, "a", "other", "{")]
    results = [(1, "a", "found"), (1, "b", "x"), (1, "b", "y"), (2, "lost", "z"), (None, "a", "here"), (3, None, None)]
    rows = link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, content string"),
                      spark.createDataFrame([("find", json.dumps(SCHEMA))], "name string, parameters string")).collect()
    assert len(rows) == 13
    return {(r.conv_id, r.call_id): r for r in rows if r.problems != ["further result"]} | {"further": [r for r in rows if r.problems == ["further result"]]}


def test_calls_follow_the_results_they_use(linked):
    assert [linked[1, c].step for c in "abcs"] == [0, 1, 2, 0]
    assert linked[1, "p"].step is None and "waits for its own result" in linked[1, "p"].problems


def test_results_are_linked_by_conversation_and_id(linked):
    assert linked[1, "a"].problems == []
    assert linked[1, "a"].message == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"found"}'
    assert linked[1, "b"].problems == ["several results"] and json.loads(linked[1, "b"].message)["result"] == "x"
    assert [(r.call_id, r.message) for r in linked["further"]] == [("b", '{"id":"b","result":"y"}')]
    assert json.loads(linked[None, "a"].message)["result"] == "here"
    assert linked[2, "lost"].problems == linked[3, None].problems == ["result without a call"]


def test_broken_calls_are_kept_with_their_problems(linked):
    assert linked[2, "a"].problems == ["no result", "unknown tool", "arguments are not JSON"]
    assert json.loads(linked[2, "a"].message)["arguments"] == "{"
    assert linked[2, None].problems == ["no result", "unknown tool", "arguments are not JSON"]


def test_schema_violations_and_canonical_form():
    assert violations({"q": 1, "n": 0, "k": [1, 3], "z": None}, SCHEMA) == [
        "arguments.k[1]: not one of the allowed values", "arguments.n: out of bounds", "arguments.q: not of type string", "arguments.z: unknown"]
    assert violations({"n": True}, SCHEMA) == ["arguments.q: missing", "arguments.n: not of type integer"]
    assert canonical(parse('{"b": 1e0, "a": [1.50, "é"]}')) == '{"a":[1.5,"é"],"b":1}'
    with pytest.raises(ValueError):
        parse('{"a": NaN}')
    with pytest.raises(OverflowError):
        parse("1e999")


@pytest.mark.parametrize("value, schema, found", [
    (1, True, []),
    (1, False, ["arguments: not allowed"]),
    (1, 7, ["arguments: its schema is broken"]),
    ({"a": 1}, {"properties": {"a": True}}, []),
    (1, {"type": "whole"}, ['arguments: schema names the unknown type "whole"']),
    ("a", {"pattern": "b"}, ["arguments: schema keyword pattern is not checked"]),
    (1, {"minimum": "2"}, ["arguments: schema keyword minimum is broken"]),
    (1, {"anyOf": [{"type": "string"}, {"minimum": 2}]}, ["arguments: fits none of the schemas of anyOf"]),
    (3, {"anyOf": [{"type": "string"}, {"minimum": 2}]}, []),
    (3, {"oneOf": [{"type": "integer"}, {"minimum": 2}]}, ["arguments: fits several of the schemas of oneOf"]),
    (True, {"enum": [1]}, ["arguments: not one of the allowed values"]),
    (None, {"const": 0}, ["arguments: not the only allowed value"]),
    ("abc", {"maxLength": 2}, ["arguments: too short or too long"]),
    ({"a": "x"}, {"additionalProperties": {"type": "integer"}}, ["arguments.a: not of type integer"]),
    (1e300, {"type": "integer", "exclusiveMaximum": 1e300}, ["arguments: out of bounds"]),
])
def test_schemas_of_any_form(value, schema, found):
    assert violations(value, schema) == found


def test_no_row_stops_the_others(spark):
    # Arguments and schemas made up for the tests.
    odd = {"large": ("1e999", "arguments hold a number that is too large"), "half": ('"\\ud83d"', "arguments hold half a character"),
           "deep": ("[" * 100_000 + "]" * 100_000, "arguments are nested too deeply"), "null": (None, "arguments are not JSON"),
           "long": (json.dumps("x" * 2_000_000), None)}
    schemas = {"broken": ("{", "the tool's schema is not JSON"), "true": ("true", None), "kind": ('{"type":"odd"}', 'arguments: schema names the unknown type "odd"')}
    calls = [(1, 1, k, "true", text) for k, (text, _) in odd.items()] + [(1, 1, k, k, "1") for k in schemas]
    calls = spark.createDataFrame(calls, CALLS).selectExpr("*", "1 AS content", "2 AS step", "3 AS several")
    results = spark.createDataFrame([(1, k, "r") for k in [*odd, *schemas]], "conv_id long, call_id string, content string").selectExpr("*", "4 AS turn")
    tools = spark.createDataFrame([(k, text) for k, (text, _) in schemas.items()], "name string, parameters string")
    got = {r.call_id: r.problems for r in link_calls(calls, results, tools).collect()}
    assert got == {k: [problem] if problem else [] for k, (_, problem) in (odd | schemas).items()}
    assert link_calls(calls.limit(0), results.limit(0), tools.limit(0)).count() == 0


def test_long_chains_are_ordered_together_or_by_joins(spark):
    chain = [(i, i - 1) for i in range(1, 200)]
    assert order_chain([(str(a), str(b)) for a, b in chain]) == [(str(a), a) for a, _ in chain]
    # 5 waits for 4 and 1; 6 and 7 wait for each other, and 8 for 7.
    uses = {1: [], 2: [1], 4: [2], 5: [4, 1], 6: [7], 7: [6], 8: [7]}
    calls = spark.createDataFrame([(1, str(c), json.dumps([{"$result": str(s)} for s in sources])) for c, sources in uses.items()],
                                  "conv_id long, call_id string, arguments string")
    expected = {"2": 1, "4": 2, "5": 3, "6": None, "7": None, "8": None}
    assert {r.call_id: r.step for r in call_order(calls).collect()} == expected
    assert {r.call_id: r.step for r in call_order(calls, max_uses=2).collect()} == expected
