"""Linking tool calls with their results for chat training data.

A call's arguments may use the result of another call, written as ``{"$result": "<call id>"}``.
Calls are joined with their results by identifier, put in an order in which every result exists
before it is used, checked against the tools' schemas, and written as canonical JSON.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import bound_text_batches, materialize
from orderflow.operators.joins import broadcast_if_small

USES = r'\{\s*"\$result"\s*:\s*"([^"\\]+)"\s*\}'
#: Conversations with more uses of results than this are ordered by joins instead of in one task.
MAX_USES = 10_000

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}
SCHEMA = (dict, bool)
#: The keywords of a schema that are checked, with the JSON types their own values may have.
KEYWORDS = {
    "type": (str, list), "enum": list, "const": object, "anyOf": list, "allOf": list, "oneOf": list,
    "minimum": (int, float), "maximum": (int, float), "exclusiveMinimum": (int, float), "exclusiveMaximum": (int, float),
    "minLength": int, "maxLength": int, "minItems": int, "maxItems": int, "items": SCHEMA,
    "properties": dict, "required": list, "additionalProperties": SCHEMA,
}
#: Keywords that only describe.
NOTES = {"title", "description", "default", "examples", "format", "deprecated", "$schema", "$id", "$comment"}


def _number(text: str) -> int | float:
    """Whole numbers in one form however they were written: 2.0 and 2e0 are 2."""
    value = float(text)
    if math.isinf(value):
        raise OverflowError(f"{text} is too large")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def parse(text: str | None):
    """JSON in canonical numbers; raises ``ValueError`` for what isn't JSON and ``OverflowError``
    for a number that no double can hold."""
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    return json.loads(text or "", parse_float=_number, parse_constant=refuse)


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _is_a(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def violations(value, schema: dict | bool, at: str = "arguments") -> list[str]:
    """Where ``value`` breaks a JSON schema. The result of another call may stand for any value.

    What the schema asks for in keywords that aren't in ``KEYWORDS``, or in a form that no schema
    has, is named too: such a value counts as unchecked, not as right.
    """
    if schema is True or (isinstance(value, dict) and value.keys() == {"$result"}):
        return []
    if schema is False:
        return [f"{at}: not allowed"]
    if not isinstance(schema, dict):
        return [f"{at}: its schema is broken"]
    found = [f"{at}: schema keyword {k} is not checked" for k in sorted(schema.keys() - KEYWORDS.keys() - NOTES)]
    broken = sorted(k for k in schema.keys() & KEYWORDS.keys() if not isinstance(schema[k], KEYWORDS[k]))
    found += [f"{at}: schema keyword {k} is broken" for k in broken]
    rules = {k: v for k, v in schema.items() if k in KEYWORDS and k not in broken}

    kinds = rules.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    strange = [k for k in kinds if not isinstance(k, str) or k not in TYPES]
    if strange:
        found.append(f"{at}: schema names the unknown type {canonical(strange[0])}")
    elif kinds and not any(_is_a(value, k) for k in kinds):
        return [*found, f"{at}: not of type {' or '.join(kinds)}"]
    if canonical(value) not in [canonical(v) for v in rules.get("enum", [value])]:
        found.append(f"{at}: not one of the allowed values")
    if "const" in rules and canonical(value) != canonical(rules["const"]):
        found.append(f"{at}: not the only allowed value")
    for part in rules.get("allOf", []):
        found += violations(value, part, at)
    for choice in ("anyOf", "oneOf"):
        if choice in rules:
            fitting = sum(not violations(value, part, at) for part in rules[choice])
            if fitting == 0 or (choice == "oneOf" and fitting > 1):
                found.append(f"{at}: fits {'none' if fitting == 0 else 'several'} of the schemas of {choice}")

    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if (not rules.get("minimum", value) <= value <= rules.get("maximum", value)
                or value <= rules.get("exclusiveMinimum", -math.inf) or value >= rules.get("exclusiveMaximum", math.inf)):
            found.append(f"{at}: out of bounds")
    for kind, unit in ((str, "Length"), (list, "Items")):
        if isinstance(value, kind) and not rules.get(f"min{unit}", 0) <= len(value) <= rules.get(f"max{unit}", math.inf):
            found.append(f"{at}: too short or too long")
    if isinstance(value, list):
        for i, item in enumerate(value):
            found += violations(item, rules.get("items", True), f"{at}[{i}]")
    if isinstance(value, dict):
        known, others = rules.get("properties", {}), rules.get("additionalProperties", True)
        found += [f"{at}.{k}: missing" for k in rules.get("required", []) if isinstance(k, str) and k not in value]
        for k in sorted(value):
            if k in known or others is not False:
                found += violations(value[k], known.get(k, others), f"{at}.{k}")
            else:
                found.append(f"{at}.{k}: unknown")
    return found


def order_chain(uses: list[tuple[str, str]]) -> list[tuple[str, int | None]]:
    """(call, step) from distinct pairs (call, call whose result it uses); see ``call_order``."""
    missing, users = Counter(call for call, _ in uses), defaultdict(list)
    for call, source in uses:
        users[source].append(call)
    steps, step, ready = dict.fromkeys(missing), 0, [s for s in users if s not in missing]
    while ready:
        step += 1
        now = []
        for call in (c for source in ready for c in users[source]):
            missing[call] -= 1
            if missing[call] == 0:
                steps[call] = step
                now.append(call)
        ready = now
    return list(steps.items())


def call_order(calls: DataFrame, max_uses: int = MAX_USES) -> DataFrame:
    """(conv_id, call_id, step) for calls that use results: 1 if all of these come from calls that
    use none, else one more than the latest. Calls that wait for each other have no step.

    A conversation's links (identifiers only) are ordered together, however long its chains are. One
    with more than ``max_uses`` links stays spread over the cluster and takes a few joins for each
    link of its longest chain.
    """
    uses = calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(USES), F.lit(1)))).alias("source"))
    ids = calls.select("conv_id", F.col("call_id").alias("source")).distinct()
    uses = materialize(uses.distinct().join(ids, ["conv_id", "source"], "left_semi"), "uses")
    large = uses.groupBy("conv_id").count().where(F.col("count") > max_uses)
    chain = F.udf(order_chain, "array<struct<call_id: string, step: int>>", useArrow=True)
    links = uses.join(large, "conv_id", "left_anti").groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "source")).alias("uses"))
    ordered = links.select("conv_id", F.inline(chain("uses")))
    return ordered.union(_order_by_joins(materialize(uses.join(large, "conv_id", "left_semi"), "large-conversations")))


def _order_by_joins(waiting: DataFrame) -> DataFrame:
    """Each round settles one more link of the longest chain, and only open calls take part."""
    settled, step = waiting.select("conv_id", "call_id", F.lit(None).cast("int").alias("step")).limit(0), 0
    while waiting.take(1):
        step += 1
        open_calls = waiting.select("conv_id", F.col("call_id").alias("source")).distinct()
        blocked = waiting.join(open_calls, ["conv_id", "source"], "left_semi").select("conv_id", "call_id").distinct()
        ready = waiting.select("conv_id", "call_id").distinct().join(blocked, ["conv_id", "call_id"], "left_anti")
        ready = materialize(ready.withColumn("step", F.lit(step)), "ready-calls")
        if not ready.take(1):
            return settled.union(waiting.select("conv_id", "call_id", F.lit(None).cast("int").alias("step")).distinct())
        settled = settled.union(ready)
        waiting = materialize(waiting.join(ready, ["conv_id", "call_id"], "left_anti"), "waiting-calls")
    return settled


def _join_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls with their first result in text order, then each further result in a row of its own.

    ``kind`` tells a ``call`` from a ``further`` result of a call and a ``lost`` one without a call.
    """
    results = results.select(F.col("conv_id").alias("r_conv"), F.col("call_id").alias("r_call"), F.make_valid_utf8("content").alias("content"))
    answer = F.struct(F.col("content").isNull(), F.col("content"))
    first = results.groupBy("r_conv", "r_call").agg(F.min(answer).alias("first"), (F.min(answer) != F.max(answer)).alias("several"))
    first = first.select("r_conv", "r_call", F.col("first.content").alias("content"), "several")
    same = F.col("conv_id").eqNullSafe(F.col("r_conv")) & (F.col("call_id") == F.col("r_call"))
    linked = calls.withColumn("kind", F.lit("call")).join(first, same, "full").withColumns({
        "kind": F.coalesce("kind", F.lit("lost")), "conv_id": F.coalesce("conv_id", "r_conv"), "call_id": F.coalesce("call_id", "r_call")})

    several = first.where("several").select(F.col("r_conv").alias("conv_id"), F.col("r_call").alias("call_id"), F.col("content").alias("told"))
    key = F.col("conv_id").eqNullSafe(F.col("r_conv")) & F.col("call_id").eqNullSafe(F.col("r_call"))
    more = results.join(several, key).where(~F.col("content").eqNullSafe(F.col("told"))).select("conv_id", "call_id", "content").distinct()
    called = calls.where(F.col("call_id").isNotNull()).select(F.col("conv_id").alias("r_conv"), F.col("call_id").alias("r_call")).distinct()
    more = more.join(called.withColumn("called", F.lit(True)), same, "left").withColumn("kind", F.when(F.col("called"), "further").otherwise("lost"))
    return linked.drop("r_conv", "r_call").unionByName(more.drop("r_conv", "r_call", "called"), allowMissingColumns=True)


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, with its result, and per further result or result without a call.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON); ``results`` has conv_id,
    call_id and content; ``tools`` has name and parameters (a JSON schema). Returns conv_id, turn,
    call_id, ``step`` (sorted by it, then by turn, calls follow the results they use; null for calls
    in a circle), ``problems`` and ``message``, the linked call as canonical JSON.

    Repeated calls each get the result. Of several different results the least text goes to the
    call and each other one gets a row; results repeated word for word count once. A call without
    an id has no result. Arguments that are null, broken or can't be written as JSON stay in the
    message as text, and their problem is named, as is one of the tool's schema. Nothing is dropped.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", F.make_valid_utf8("arguments").alias("arguments"))
    schemas = tools.groupBy("name").agg(F.max("parameters").alias("parameters"))
    linked = _join_results(calls, results).join(broadcast_if_small(schemas), "name", "left")
    steps = call_order(calls.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())).withColumn("ordered", F.lit(True))
    linked = linked.join(steps, ["conv_id", "call_id"], "left").withColumn("step", F.when(F.col("ordered"), F.col("step")).otherwise(0))

    rows = linked.select(F.struct("conv_id", "turn", "call_id", "step").alias("row"), "call_id", "name", "arguments", "content", "several",
                         "kind", "parameters", F.col("step").isNull().alias("circle"))

    def write(batches):
        for batch in batches:
            found = [_message(r) for r in batch.drop_columns(["row"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.list_(pa.string())),
                                              pa.array([f[1] for f in found], pa.string())], ["row", "problems", "message"])

    bound_text_batches(calls.sparkSession)
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(write, f"row {kind}, problems array<string>, message string").select("row.*", "problems", "message")


@lru_cache(maxsize=1024)
def _schema(text: str) -> dict | bool | None:
    """A tool's schema; None if it is not JSON."""
    try:
        return parse(text)
    except (ValueError, OverflowError, RecursionError):
        return None


def _check_arguments(text: str | None, schema: dict | bool | None) -> tuple[object, list[str]]:
    """The arguments, as text if they can't be written as JSON, and their problems."""
    try:
        value = parse(text)
        canonical(value).encode()
        problems = violations(value, schema)
        "".join(problems).encode()
        return value, problems
    except UnicodeEncodeError:
        return text, ["arguments hold half a character"]
    except OverflowError:
        return text, ["arguments hold a number that is too large"]
    except RecursionError:
        return text, ["arguments are nested too deeply"]
    except ValueError:
        return text, ["arguments are not JSON"]


def _message(row: dict) -> tuple[list[str], str]:
    message = {"id": row["call_id"], "result": row["content"]}
    if row["kind"] != "call":
        return ["further result" if row["kind"] == "further" else "result without a call"], canonical(message)
    problems = []
    if row["several"] is None:
        problems.append("no result")
    elif row["several"]:
        problems.append("several results")
    if row["circle"]:
        problems.append("waits for its own result")
    schema = True
    if row["parameters"] is None:
        problems.append("unknown tool")
    else:
        schema = _schema(row["parameters"])
        if schema is None:
            problems.append("the tool's schema is not JSON")
            schema = True
    arguments, found = _check_arguments(row["arguments"], schema)
    return problems + found, canonical(message | {"name": row["name"], "arguments": arguments})
