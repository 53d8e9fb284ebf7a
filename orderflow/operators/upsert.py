"""Keyed upsert (merge) of DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.operators.joins import null_safe_condition


class DuplicateKeyError(ValueError):
    """The source of an upsert holds two rows with one key."""


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` when a key occurs twice (null matching null)."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source holds several rows for key {dup[0].asDict()}")


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: list[str],
    *,
    null_safe: bool = True,
    check_unique: bool = True,
) -> DataFrame:
    """Replace target rows whose key matches a source row and insert the other source rows.

    With ``null_safe`` a null key matches a null key; plain equality leaves a stale row for
    every null key. A missing target yields the source. The anti join shuffles both sides on
    the key, and adaptive execution broadcasts the source when it is small.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    if target is None:
        return source
    src_keys = source.select(*keys)
    if null_safe:
        cond = null_safe_condition(target, src_keys, keys)
    else:
        cond = [target[k] == src_keys[k] for k in keys]
    kept = target.join(src_keys, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns))
