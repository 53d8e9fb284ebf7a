"""Vectors as whole numbers, so that sums and distances are exact however the rows are dealt."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def largest_component(dims: int) -> int:
    """Below this size, a squared distance between vectors of ``dims`` components fits in 63 bits."""
    return math.isqrt((1 << 62) // max(1, dims)) // 2


def fits(vector: Column, scale: int, dims: int) -> Column:
    """Has ``dims`` components, none of them null, non-finite or too large for exact distances."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < largest_component(dims)))
    return F.coalesce((F.size(vector) == dims) & fine, F.lit(False))


def scaled_floor(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, in double precision before rounding down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).try_cast("int"))


def group_means(sums: DataFrame, keys: list[str]) -> dict[tuple, list[int]]:
    """Per key, the componentwise ``floor(sum / count)`` of its vectors, exactly.

    ``sums`` has partial results: the keys, ``n`` (vectors) and ``total`` (array of their sums).
    Only one small vector per key reaches the driver.
    """
    each = sums.select(*keys, "n", F.posexplode("total").alias("component", "part"))
    added = each.groupBy(*keys, "component").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("part"))
    means: dict[tuple, dict[int, int]] = {}
    for row in added.collect():
        means.setdefault(tuple(row[k] for k in keys), {})[row.component] = int(row.part) // row.n
    return {key: [own[i] for i in range(len(own))] for key, own in means.items()}


def grouped_sums(group: np.ndarray, rows: np.ndarray, groups: int, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """How many rows each group has and what their components add up to, in 64-bit integers."""
    weights = np.ones(len(rows), np.int64) if weights is None else weights
    n, total = np.zeros(groups, np.int64), np.zeros((groups, rows.shape[1]), np.int64)
    order = np.argsort(group, kind="stable")
    used, start = np.unique(group[order], return_index=True)
    if len(used):
        n[used] = np.add.reduceat(weights[order], start)
        total[used] = np.add.reduceat((rows * weights[:, None])[order], start)
    return n, total
