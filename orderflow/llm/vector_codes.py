"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

To fit the codebooks, all distinct parts are kept in lexicographic order, which is the order in which
a depth-first walk meets the leaves of their trie. A node adds one dimension to the distances (to all
entries at once) that its parent has summed up, so parts that begin alike share that work; each
leaf picks its entry and counts as often as its part occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize, with_row
from orderflow.llm.integer_vectors import fits, group_means, grouped_sums, scaled_floor
from orderflow.llm.vector_dedup import matrix

#: Leaves that the walk visits at a time; bounds its memory.
LEAVES = 1 << 12


def walk_trie(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (of equally near ones the first) and the squared distance for each part.

    ``parts`` are whole numbers in lexicographic order. The path down to the last leaf is kept, so
    the next leaves go on from the nodes that they share with it.
    """
    best, least = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    path: list[np.ndarray] = []
    for start in range(0, len(parts), LEAVES):
        rows = parts[max(0, start - 1):start + LEAVES]  # with the last leaf before them
        seen = int(start > 0)
        opens = np.zeros(len(rows), bool)  # whether a leaf is the first one below its node
        opens[0] = not seen
        node, above, now = np.zeros(len(rows), np.int64), np.zeros((1, len(entries)), np.int64), []
        for depth in range(parts.shape[1]):
            opens[1:] |= rows[1:, depth] != rows[:-1, depth]
            first = np.flatnonzero(opens)
            sums = above[node[first]] + (rows[first, depth][:, None] - entries[:, depth]) ** 2
            above = np.concatenate([path[depth], sums]) if seen else sums
            node = np.cumsum(opens) - 1 + seen
            now.append(above[-1:])
        path = now
        sums = above[node[seen:]]
        best[start:start + LEAVES] = sums.argmin(axis=1)
        least[start:start + LEAVES] = sums.min(axis=1)
    return best, least


def encode_parts(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``walk_trie``, for parts in any order."""
    order = np.lexsort(parts.T[::-1])
    best, least = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    best[order], least[order] = walk_trie(parts[order], entries)
    return best, least


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, keep: list[str] | None = None,
                   vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Fit a codebook for each of ``parts`` consecutive parts of the vectors and encode all of them.

    Components become ``floor(scale * x)``. Codebooks start as the parts of the vectors with the
    smallest ids and are refined in ``rounds``; means are rounded down, and an entry that no part is
    nearest to stays. Returns the struct ``row`` (the columns in ``keep``, all by default), ``codes``
    (an entry number for each part) and ``error`` (squared distance), and the codebooks by part,
    entry and component.

    Vectors are left out that are null or hold null, non-finite or huge components, and those that
    don't have the most common length that ``parts`` divides. Repeated rows count as often as they
    occur. Without vectors, the result and the codebooks are empty.
    """
    keep = vectors.columns if keep is None else keep
    lengths = vectors.groupBy(F.size(vector).alias("dims")).count().where((F.col("dims") > 0) & (F.col("dims") % parts == 0))
    common = lengths.orderBy(F.col("count").desc(), "dims").first()
    dims = common.dims if common else parts
    width = dims // parts
    usable = vectors.where(fits(F.col(vector), scale, dims)).select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), scaled_floor(F.col(vector), scale).alias("whole"), F.col(vec_id).alias("order"))
    first = usable.select("whole", "order").orderBy(F.col("order").asc_nulls_last(), "whole").limit(entries).collect()
    books = np.array([r.whole for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if not len(first):
        return usable.select("row", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), books

    cut = F.posexplode(F.array(*[F.slice("whole", i * width + 1, width) for i in range(parts)])).alias("place", "part")
    distinct = usable.select(cut).groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
    distinct = materialize(distinct.repartitionByRange("place", "part").sortWithinPartitions("place", "part"), "vector-parts")

    def add_up(books):
        def run(batches):
            n, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                places, weights = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                for place in np.unique(places):
                    own = places == place
                    rows = matrix(batch.column(1).filter(pa.array(own))).astype(np.int64)
                    more = grouped_sums(walk_trie(rows, books[place])[0], rows, books.shape[1], weights[own])
                    n[place] += more[0]
                    total[place] += more[1]
            place, entry = np.nonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(n[place, entry]),
                 pa.array(list(total[place, entry]), pa.list_(pa.int64()))], ["place", "entry", "n", "total"])
        return run

    for _ in range(rounds):
        sums = distinct.mapInArrow(add_up(books), "place int, entry int, n long, total array<long>")
        books = books.copy()
        for (place, entry), mean in group_means(sums, ["place", "entry"]).items():
            books[place, entry] = mean

    def encode(batches):
        for batch in batches:
            if len(batch):
                whole = matrix(batch.column(1)).astype(np.int64).reshape(len(batch), parts, width)
                codes, errors = zip(*[encode_parts(whole[:, i], books[i]) for i in range(parts)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(list(np.stack(codes, axis=1).astype(np.int32)), pa.list_(pa.int32())), pa.array(sum(errors))],
                    ["row", "codes", "error"])

    return materialize(usable.select("row", "whole").mapInArrow(encode, with_row(usable, "codes array<int>, error long")), "vector-codes"), books
