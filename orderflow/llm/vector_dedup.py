"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation, learnt so that signs lose as little as possible, turns vectors into balanced binary
codes. The code is cut into keys, one for each table: vectors that are nearly parallel agree in
all bits of at least one key, and those that meet in a table are compared by their original values.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize
from orderflow.llm.components import connected_components
from orderflow.operators.joins import broadcast_if_small

CELL_VECTORS = 1024
BUCKET_VECTORS = 256
FIT_PAIRS = 4096
MOST_TABLES = 4096


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow of their squares."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """The rotation of centred vectors that brings them closest to the corners of a cube."""
    turn = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(sample @ turn >= 0, 1.0, -1.0).T @ sample)
        turn = (left @ right).T
    return turn


def bit_agreement(sample: np.ndarray, centre: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """How likely a bit is the same for two vectors at ``cosine``, for pairs made from a sample:
    (2, pairs), with the second vector off in any direction and towards another vector."""
    own = sample[rng.permutation(len(sample))[:FIT_PAIRS]]
    out = []
    for drift in (rng.normal(size=own.shape), np.roll(own, 1, axis=0) - centre):
        drift = drift - (drift * own).sum(axis=1, keepdims=True) * own
        drift /= np.maximum(np.linalg.norm(drift, axis=1, keepdims=True), 1e-12)
        a, b = own - centre, cosine * own + math.sqrt(max(0.0, 1 - cosine ** 2)) * drift - centre
        sizes = np.maximum(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1e-12)
        out.append(1 - np.arccos(np.clip((a * b).sum(axis=1) / sizes, -1, 1)) / math.pi)
    return np.stack(out)


def tables_needed(meet: np.ndarray, miss: float) -> float:
    """The least number of tables with which at most a share ``miss`` of either kind of pairs
    meets in none; infinite if it is above ``MOST_TABLES``."""
    missed = lambda tables: ((1 - meet) ** tables).mean(axis=1).max()
    low, high = 1, MOST_TABLES
    if missed(high) > miss:
        return math.inf
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if missed(middle) <= miss else (middle + 1, high)
    return low


class HammingKeys:
    """Codes of vectors with one dimension, cut into one key for each table.

    ``width`` bits make a key, so that a bucket holds about ``BUCKET_VECTORS`` of ``count``
    vectors, or more where that spares many tables. There are as many tables as it takes for two
    vectors at the least cosine to meet in none of them with a probability of ``miss``; closer
    ones meet more often. Codes are those of centred vectors, so their angles are what counts:
    these are wider than the vectors' own if all vectors share a direction.
    """

    def __init__(self, sample: np.ndarray, count: int, min_cosine: float, miss: float, seed: int = 3) -> None:
        rng, dims = np.random.default_rng(seed), sample.shape[1]
        self.centre = sample.mean(axis=0) if len(sample) > 1 else np.zeros(dims)
        widest = max(1, round(math.log2(max(2.0, count / BUCKET_VECTORS))))
        agree = bit_agreement(sample, self.centre, min_cosine, rng)
        # With a width of 0, one table compares all vectors.
        choices = [(tables_needed(agree ** width, miss), width) for width in range(widest, -1, -1)]
        self.tables, self.width = min(choices, key=lambda c: c[0] * (BUCKET_VECTORS + count / 2 ** c[1]))
        turns = max(1, math.ceil(self.tables * self.width / dims))
        turn = np.concatenate([learn_rotation(sample - self.centre, rng) for _ in range(turns)], axis=1)
        # Bits of one rotation are dealt to the tables in random order.
        self.turn = turn[:, rng.permutation(turn.shape[1])[:self.tables * self.width]]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        bits = ((vectors - self.centre) @ self.turn >= 0).reshape(len(vectors), self.tables, self.width)
        return bits @ (1 << np.arange(self.width))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column whose values all have one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def least_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    label = np.arange(len(linked), dtype=np.int32)
    while True:
        near = np.where(linked, label[None], len(linked)).min(axis=1).astype(np.int32)
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9, miss: float = 0.002, fit_values: int = 1 << 21,
                 vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """How many others each vector links with, and the least id that links reach.

    Vectors link if their cosine is at least ``min_cosine``. Returns (vec_id, n_links,
    component_id) per row. Vectors that are null or zero or hold null or non-finite components
    link with nothing, nor do those of different dimensions with each other, nor rows without an
    id. Repeated rows are vectors of their own. The rotation is fitted on a random sample of
    about ``fit_values`` components; every vector is indexed.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    compared = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    # Equal vectors are one class: compared once, counted as often as they occur.
    classes = rows.where(compared).groupBy("vector").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes.withColumn("class", F.monotonically_increasing_id()).withColumn("dims", F.size("vector")), "vectors")

    found = [_compare(classes, r.dims, r["count"], min_cosine, miss, fit_values) for r in classes.groupBy("dims").count().collect()]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    cells = found[0]
    for more in found[1:]:
        cells = cells.union(more)
    cells = materialize(cells, "vector-links")
    links = cells.groupBy("class").agg(F.sum("links").alias("links"))
    component = connected_components(cells.select(F.col("class").alias("a"), F.col("root").alias("b")).distinct())
    known = (classes.join(links, "class", "left").join(component.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").select(
        F.col("vector").alias("known"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, compared & (F.col("vector") == F.col("known")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _compare(classes: DataFrame, dims: int, count: int, min_cosine: float, miss: float, fit_values: int) -> DataFrame:
    """(class, links, root) for classes of one dimension: per bucket, the linked vectors that no
    earlier table has counted, and a class it is connected with."""
    own = classes.where(F.col("dims") == dims)
    share = min(1.0, fit_values / dims / count)
    sample = own.where(F.pmod(F.xxhash64("class"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").toArrow()
    keys_of = HammingKeys(unit_rows(matrix(sample["vector"])) if len(sample) else np.zeros((1, dims)), count, min_cosine, miss)

    def encode(batches):
        for batch in batches:
            if len(batch):
                keys = keys_of(unit_rows(matrix(batch.column(2)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int32()))],
                                                 ["class", "copies", "vector", "keys"])

    kind = classes.schema["vector"].dataType.simpleString()
    coded = materialize(own.select("class", "copies", "vector").mapInArrow(
        encode, f"class long, copies long, vector {kind}, keys array<int>"), "codes")
    sizes = coded.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count()
    sizes = sizes.where(F.col("count") > CELL_VECTORS).select("table", "key", F.ceil(F.col("count") / CELL_VECTORS).cast("int").alias("blocks"))
    # A bucket too large for one task is dealt into blocks; each pair of blocks is compared by itself.
    members = coded.select("*", F.posexplode("keys").alias("table", "key"))
    members = members.join(broadcast_if_small(materialize(sizes, "large-buckets")), ["table", "key"], "left")
    members = members.withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    members = members.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = members.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("class")
        ids, copies, block = (cell[c].to_numpy() for c in ("class", "copies", "block"))
        unit, keys, table = unit_rows(matrix(cell["vector"])), matrix(cell["keys"]), cell["table"][0].as_py()
        linked = unit @ unit.T >= min_cosine
        np.fill_diagonal(linked, False)
        if cell["i"][0].as_py() != cell["j"][0].as_py():
            linked &= block[:, None] != block[None]
        root = least_reachable(linked)
        a, b = np.nonzero(linked)
        new = np.ones(len(a), bool)
        for earlier in keys.T[:table]:
            new &= earlier[a] != earlier[b]
        links = np.bincount(a[new], copies[b[new]], len(ids)).astype(np.int64)
        some = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"class": ids[some], "links": links[some], "root": ids[root[some]]})

    return cells.select("class", "copies", "vector", "keys", "table", "key", "block", "i", "j").groupBy(
        "table", "key", "i", "j").applyInArrow(compare, "class long, links long, root long")
