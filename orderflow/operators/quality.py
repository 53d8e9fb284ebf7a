"""Named data-quality rules.

A rule set is an ordered mapping of rule name to a boolean Column (or a SQL predicate
string). Rules are evaluated once per row; the outcomes route rows to the clean table or to
quarantine, or drop them, and can be counted per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RuleSet = Mapping[str, Column | str]

FAILED_RULES = "_failed_rules"


def _as_column(rule: Column | str) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def passes(rule: Column | str) -> Column:
    """True only when the rule is definitely true; a null outcome counts as a failure."""
    return F.coalesce(_as_column(rule), F.lit(False))


def failed_rules(rules: RuleSet) -> Column:
    """Array of the names of the rules a row fails, in rule order; empty when it passes."""
    flags = [F.when(~passes(r), F.lit(name)) for name, r in rules.items()]
    return F.array_compact(F.array(*flags))


def with_failed_rules(df: DataFrame, rules: RuleSet, name: str = FAILED_RULES) -> DataFrame:
    """Add the failed-rule array, computed once per row."""
    return df.withColumn(name, failed_rules(rules))


def validate(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Per row: ``is_valid`` (never null) and ``failed_rules``."""
    checked = with_failed_rules(df, rules, "failed_rules")
    return checked.withColumn("is_valid", F.size("failed_rules") == 0)


def split_valid(df: DataFrame, rules: RuleSet) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, rows failing at least one with ``_failed_rules``).

    Every input row lands in exactly one of the two, because a null rule outcome fails.
    """
    checked = with_failed_rules(df, rules)
    valid = checked.where(F.size(FAILED_RULES) == 0).drop(FAILED_RULES)
    invalid = checked.where(F.size(FAILED_RULES) > 0)
    return valid, invalid


def all_rules(rules: RuleSet) -> Column:
    """Conjunction of the rules in SQL three-valued logic."""
    return reduce(lambda a, b: a & b, [_as_column(r) for r in rules.values()])


def definitely_invalid(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows whose conjunction is false; rows where it is null pass neither side."""
    return df.where(~all_rules(rules))


def expect_or_drop(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep rows for which every rule is true; a null outcome drops the row."""
    return df.where(reduce(lambda a, b: a & b, [passes(r) for r in rules.values()]))


def rule_metrics(df: DataFrame, rules: RuleSet, by: Sequence[str] = ()) -> DataFrame:
    """One row per rule (and group of the columns ``by``) with ``failed_rows`` and ``passed_rows``,
    from one aggregation."""
    aggs = [F.count_if(~passes(r)).alias(f"f{i}") for i, r in enumerate(rules.values())]
    totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    per_rule = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("rule_name"), F.col(f"f{i}").alias("failed_rows"))
            for i, name in enumerate(rules)
        ])
    )
    return totals.select(*by, F.col("rows"), per_rule.alias("r")).select(
        *by,
        "r.rule_name",
        F.col("r.failed_rows").cast("bigint").alias("failed_rows"),
        (F.col("rows") - F.col("r.failed_rows")).cast("bigint").alias("passed_rows"),
    )
