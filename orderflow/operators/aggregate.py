"""Grouped totals: event-time windows and all-time running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.windows import flatten_window


def window_totals(
    df: DataFrame, ts: str, size: str, keys: list[str], aggs: list[Column]
) -> DataFrame:
    """Aggregates per epoch-aligned tumbling window of ``ts`` and ``keys``.

    Output columns: ``window_start``, ``window_end``, the keys, then the aggregates. Rows
    with a null time fall in no window. Partial aggregation runs before the shuffle.
    """
    grouped = df.groupBy(F.window(ts, size).alias("window"), *keys).agg(*aggs)
    names = [c for c in grouped.columns if c not in ("window", *keys)]
    return grouped.select(*flatten_window("window"), *keys, *names)


def group_totals(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregates per key; null is a group of its own."""
    return df.groupBy(*keys).agg(*aggs)
