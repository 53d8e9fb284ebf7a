"""Exact near-duplicate join of documents on the Jaccard distance of their word shingles.

Jaccard distance is a metric. Around a pivot document, those within the threshold link to it and
so belong together; by the triangle inequality only documents within twice the threshold can link
to any of them. So each pivot settles its region, compares the region's members with the boundary
documents in that window alone, and the join goes on among the documents outside the region.

Pivots say nothing about texts that share no shingle: these are all at distance 1 from each
other. The first regions are therefore opened by min-hash signatures, which put any two documents
that may link into one region.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import map_texts, materialize
from orderflow.llm.components import connected_components
from orderflow.llm.shingles import mix, shingle_set, text_bytes
from orderflow.operators.joins import broadcast_if_small

#: 48 signatures of 5 minima each: two sets with similarity 0.85 share none of them with a
#: probability of (1 - 0.85 ** 5) ** 48 = 6e-13, and with similarity 0.8 of 5e-9.
BANDS, ROWS = 48, 5
CELL_SHINGLES = 1 << 21
_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit number per band, equal for two sets if their ``ROWS`` minima are."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(low, (short[at:at + 256, None] * _FACTOR + _SHIFT).min(axis=0), out=low)
    low = low.astype(np.uint64).reshape(BANDS, ROWS)
    code = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        code = mix(code + low[:, i])
    return code.view(np.int64)


class Links:
    """Sets joined by links, each named by its least member."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def link(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)


def link_sets(sets: list[np.ndarray], percent: int) -> Links:
    """Link all sets that are connected by pairs with at least ``percent`` % similarity."""
    size = np.array([len(s) for s in sets])
    start = np.concatenate([[0], np.cumsum(size)])
    values = np.concatenate(sets)
    links = Links(len(sets))
    window = 2 * percent - 100  # similarity at twice the distance

    def shared(pivot: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of intersection and union; sets of too different a size count as disjoint."""
        small, large = np.minimum(size[others], size[pivot]), np.maximum(size[others], size[pivot])
        near = np.flatnonzero(100 * small >= window * large)
        both = np.zeros(len(others), np.int64)
        if len(near):
            own = others[near]
            parts = np.concatenate([values[start[k]:start[k + 1]] for k in own])
            p = values[start[pivot]:start[pivot + 1]]
            hit = p[np.minimum(np.searchsorted(p, parts), len(p) - 1)] == parts
            both[near] = np.add.reduceat(hit, np.concatenate([[0], np.cumsum(size[own])[:-1]]), dtype=np.int64)
        return both, size[others] + size[pivot] - both

    rest = np.arange(len(sets))
    while len(rest) > 1:
        pivot, others = rest[0], rest[1:]
        both, union = shared(pivot, others)
        inside = 100 * both >= percent * union
        region, edge = others[inside], others[~inside & (100 * both >= window * union)]
        for k in region:
            links.link(pivot, k)
        few, many = sorted((region, edge), key=len)
        for k in few if len(many) else []:
            both, union = shared(k, many)
            for j in many[100 * both >= percent * union]:
                links.link(k, j)
        rest = others[~inside]
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents link when the sets of their ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` per cent (80 or more: below, signatures would miss pairs).
    Returns (doc_id, n_shingles, component_id), where ``component_id`` is the least id reachable
    by links. Texts that are null or have no words link with nothing. A row without an id isn't
    compared and has a null component. Rows that share an id share its component.
    """
    def sketch(texts: pa.Array, rows: pa.StructArray) -> list[pa.Array]:
        count, one, two, bands = [], [], [], []
        for value in texts:
            found = shingle_set(text_bytes(value), words)
            count.append(len(found))
            one.append(int(found.sum().view(np.int64)) if len(found) else 0)
            two.append(int(mix(found).sum().view(np.int64)) if len(found) else 0)
            bands.append(signatures(found) if len(found) else np.zeros(0, np.int64))
        return [pa.array(count, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                pa.array(bands, pa.list_(pa.int64()))]

    found = map_texts(docs, sketch, "n_shingles long, set_a long, set_b long, bands array<long>", [doc_id], text)
    sets = materialize(found.select(F.col("row").getField(doc_id).alias("doc_id"), "n_shingles", "set_a", "set_b", "bands"), "shingles")

    # Equal sets are one class, compared once and linked through its least id.
    some = sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    key = ["set_a", "set_b", "n_shingles"]
    classes = some.groupBy(*key).agg(F.min("doc_id").alias("least"))
    same = some.select("doc_id", *key).join(classes, key).select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    first = materialize(some.join(classes.withColumnRenamed("least", "doc_id"), [*key, "doc_id"])
                        .select("doc_id", "n_shingles", F.explode("bands").alias("band")), "bands")
    opened = first.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("most")).where("b < most")
    candidates = first.join(opened, "band").select(F.col("doc_id").alias("a"), "b").where("a != b").distinct()
    regions = connected_components(candidates)

    verified = _join_regions(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                             regions.join(first.select("doc_id", "n_shingles").distinct(), F.col("node") == F.col("doc_id"))
                             .select("doc_id", F.col("component").alias("region"), "n_shingles"), words, percent)
    components = connected_components(materialize(verified.union(same), "links"))
    return sets.join(components, sets.doc_id == components.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _join_regions(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each region.

    A region with more shingles than a task should hold is dealt into blocks, and each pair of
    blocks is joined by itself.
    """
    members = materialize(members, "regions")
    size = members.groupBy("region").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("blocks"))
    members = members.join(size, "region").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    cells = members.select("doc_id", "region", "block", other.alias("other")).select(
        "doc_id", "region", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    texts = docs.join(broadcast_if_small(cells), "doc_id").select("region", "i", "j", "doc_id", F.col("text").cast("binary").alias("text"))

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        ids = cell["doc_id"].to_pylist()
        found = [shingle_set(text_bytes(t), words) for t in cell["text"]]
        ids, found = [i for i, s in zip(ids, found) if len(s)], [s for s in found if len(s)]
        links = link_sets(found, percent)
        pairs = [(ids[k], ids[links.root(k)]) for k in range(len(ids)) if links.root(k) != k]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    return texts.groupBy("region", "i", "j").applyInArrow(run, "a long, b long")
