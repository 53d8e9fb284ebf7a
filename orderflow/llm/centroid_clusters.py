"""k-means clusters of vectors, exact to the integer, with most distances never computed.

A few pivots span a simplex. A vector's distances to them, measured once, place it as the apex of
a larger simplex; two apexes bound the distance between their vectors from below and above. In every
round these bounds rule out most centroids, and the rest are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize, with_row
from orderflow.llm.integer_vectors import fits, group_means, grouped_sums, scaled_floor
from orderflow.llm.vector_dedup import matrix

#: A pivot must stand out of the others' span by this share of the largest distance between pivots.
LEAST_ALTITUDE = 0.05
#: Share of the squared distances that rounding of apex coordinates stays far below.
SLACK = 1e-6


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors, (rows, others)."""
    return np.stack([((rows - other) ** 2).sum(axis=1) for other in others], axis=1)


class Simplex:
    """The simplex of some of the candidates, and where vectors stand above it."""

    def __init__(self, candidates: np.ndarray) -> None:
        self.pivots, self.corners = candidates[:1], np.zeros((1, 0))
        widest = np.sqrt(squared_distances(candidates, self.pivots).max(initial=0))
        while len(self.pivots) < len(candidates):
            apexes = self.apexes(candidates)
            tallest = apexes[:, -1].argmax()
            if apexes[tallest, -1] <= LEAST_ALTITUDE * widest:
                return
            self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apexes[tallest]])
            self.pivots = np.vstack([self.pivots, candidates[tallest]])

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates that only depend on the distances to the pivots: the foot within the
        pivots' span and, last, the altitude above it."""
        squares = squared_distances(rows, self.pivots).astype(np.float64)
        base = self.corners[1:]
        known = (base ** 2).sum(axis=1) + squares[:, :1] - squares[:, 1:]
        foot = np.linalg.solve(2 * base, known.T).T if len(base) else known
        return np.column_stack([foot, np.sqrt(np.maximum(squares[:, 0] - (foot ** 2).sum(axis=1), 0))])


def nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (of equally near ones the first) and its exact squared distance."""
    feet = np.stack([((apexes[:, :-1] - top[:-1]) ** 2).sum(axis=1) for top in tops], axis=1)
    low = feet + (apexes[:, -1:] - tops[:, -1]) ** 2
    high = feet + (apexes[:, -1:] + tops[:, -1]) ** 2
    spare = SLACK * ((apexes ** 2).sum(axis=1) + (tops ** 2).sum(axis=1).max()) + 1
    possible = low <= (high.min(axis=1) + spare)[:, None]
    best, least = np.zeros(len(rows), np.int32), np.full(len(rows), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        own = np.flatnonzero(possible[:, number])
        exact = ((rows[own] - centroid) ** 2).sum(axis=1)
        nearer = exact < least[own]
        best[own[nearer]], least[own[nearer]] = number, exact[nearer]
    return best, least


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
                    keep: list[str] | None = None, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` of k-means.

    Components become ``floor(scale * x)``. Centroids start as the vectors whose ids have the
    smallest SHA-256 behind ``<seed>:``; means are rounded down and a centroid without vectors
    stays. Returns the struct ``row`` (the columns in ``keep``, all by default), ``cluster`` and
    ``distance`` (squared), and the centroids.

    Vectors are left out that are null, don't have ``dims`` components, or hold null, non-finite or
    huge ones (from about 130,000 at the defaults). Repeated rows count as often as they occur. With
    fewer vectors than clusters, each starts its own; with none, the result is empty.
    """
    keep = vectors.columns if keep is None else keep
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")).cast("binary"), 256)
    usable = vectors.where(fits(F.col(vector), scale, dims)).select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), scaled_floor(F.col(vector), scale).alias("whole"), order.alias("order"))
    first = usable.select("whole", "order").orderBy(F.col("order").asc_nulls_last(), "whole").limit(clusters).collect()
    centroids = np.array([r.whole for r in first], np.int64).reshape(len(first), dims)
    if not len(first):
        return usable.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    simplex = Simplex(centroids)

    def place(batches):
        for batch in batches:
            if len(batch):
                apexes = pa.array(list(simplex.apexes(matrix(batch.column(1)).astype(np.int64))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), apexes], ["row", "whole", "apex"])

    placed = usable.select("row", "whole").mapInArrow(place, with_row(usable, "whole array<int>, apex array<double>"))
    placed = materialize(placed, "vector-apexes")

    def add_up(centroids, tops):
        def run(batches):
            n, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                if len(batch):
                    rows = matrix(batch.column(0)).astype(np.int64)
                    more = grouped_sums(nearest(rows, matrix(batch.column(1)), centroids, tops)[0], rows, len(centroids))
                    n, total = n + more[0], total + more[1]
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                             ["cluster", "n", "total"])
        return run

    for _ in range(rounds):
        sums = placed.select("whole", "apex").mapInArrow(add_up(centroids, simplex.apexes(centroids)), "cluster int, n long, total array<long>")
        centroids = centroids.copy()
        for (number,), mean in group_means(sums, ["cluster"]).items():
            centroids[number] = mean
    tops = simplex.apexes(centroids)

    def assign(batches):
        for batch in batches:
            if len(batch):
                found = nearest(matrix(batch.column(1)).astype(np.int64), matrix(batch.column(2)), centroids, tops)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], ["row", "cluster", "distance"])

    return materialize(placed.mapInArrow(assign, with_row(usable, "cluster int, distance long")), "clusters"), centroids.tolist()
