import hashlib
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import centroid_clusters, queries, vector_codes
from orderflow.llm.centroid_clusters import Simplex, cluster_vectors, nearest, squared_distances
from orderflow.llm.vector_codes import encode_vectors, walk_trie

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [1.0] * 7, [None] + [1.0] * 15, [NAN] + [1.0] * 15, [INF] + [1.0] * 15, [1e300] * 16]


def vectors(n=300, dims=16, seed=4):
    """Clustered vectors, some repeated and some that share their first parts."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(6, dims))[rng.integers(0, 6, n)] + rng.normal(size=(n, dims)) * 0.4
    rows[: n // 5, : dims // 2] = rows[0, : dims // 2]
    return np.concatenate([rows, np.repeat(rows[:1], n // 3, axis=0)])


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else list(map(lambda x: None if x is None else float(x), v)), i % 3 or None, "x") for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<double>, label int, row string")


def plain_clusters(rows, clusters, rounds, scale):
    """k-means in plain Python integers."""
    whole = {i: [int(np.floor(x * scale)) for x in v] for i, v in enumerate(rows)}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in first]
    closest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        found = {i: closest(v)[1] for i, v in whole.items()}
        centroids = [[sum(x) // len(own) for x in zip(*own)] if (own := [whole[i] for i in whole if found[i] == k]) else c
                     for k, c in enumerate(centroids)]
    return {i: closest(v) for i, v in whole.items()}, centroids


@pytest.mark.parametrize("clusters", [1, 5])
def test_clusters_equal_plain_k_means(spark, clusters):
    rows = vectors()
    found, centroids = cluster_vectors(frame(spark, [*rows, *ODD]), clusters, rounds=4, dims=16, scale=1024)
    expected, plain = plain_clusters(rows, clusters, 4, 1024)
    assert {r["row"].vec_id: (r.distance, r.cluster) for r in found.collect()} == expected
    assert centroids == plain


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(2)
    rows = rng.integers(-900, 900, (500, 12))
    centres = np.concatenate([rows[:5], rows[:1]])  # a repeated pivot spans nothing
    simplex = Simplex(centres)
    assert len(simplex.pivots) == 5
    others = rng.integers(-900, 900, (7, 12))
    a, b = simplex.apexes(rows), simplex.apexes(others)
    exact = np.sqrt(squared_distances(rows, others))
    feet = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(axis=2)
    assert (np.sqrt(feet + (a[:, None, -1] - b[None, :, -1]) ** 2) <= exact + 1e-6).all()
    assert (np.sqrt(feet + (a[:, None, -1] + b[None, :, -1]) ** 2) >= exact - 1e-6).all()
    best, least = nearest(rows, a, others, b)
    assert (best == exact.argmin(axis=1)).all() and (least == squared_distances(rows, others).min(axis=1)).all()


def test_the_walk_equals_all_comparisons(monkeypatch):
    rng = np.random.default_rng(1)
    parts = np.unique(rng.integers(0, 4, (900, 5)), axis=0)
    entries = rng.integers(0, 4, (6, 5))
    squares = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for leaves in (1, 7, 4096):
        monkeypatch.setattr(vector_codes, "LEAVES", leaves)
        best, least = walk_trie(parts, entries)
        assert (best == squares.argmin(axis=1)).all() and (least == squares.min(axis=1)).all()


def plain_codes(rows, parts, entries, rounds, scale):
    whole = np.floor(np.asarray(rows) * scale).astype(int).reshape(len(rows), parts, -1)
    codes, errors, books = [], 0, []
    for i in range(parts):
        own, book = whole[:, i], whole[:entries, i].copy()
        for last in [*range(rounds), None]:
            squares = ((own[:, None] - book) ** 2).sum(axis=2)
            best = squares.argmin(axis=1)
            if last is not None:
                for k in set(best):
                    book[k] = own[best == k].sum(axis=0) // Counter(best)[k]
        codes.append(best)
        errors = errors + squares.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, np.array(books)


def test_codes_equal_plain_codebooks(spark):
    rows = vectors()
    found, books = encode_vectors(frame(spark, [*rows, *ODD]), parts=4, entries=8, rounds=3)
    codes, errors, plain = plain_codes(rows, 4, 8, 3, 4096)
    assert {r["row"].vec_id: (r.codes, r.error) for r in found.collect()} == {i: (codes[i].tolist(), errors[i]) for i in range(len(rows))}
    assert (books == plain).all()


def test_few_and_no_vectors(spark):
    for rows in ([], ODD, [*ODD, [1.0] * 16, [0.5] * 16]):
        clustered, _ = cluster_vectors(frame(spark, rows), dims=16)
        encoded, _ = encode_vectors(frame(spark, rows))
        assert clustered.count() == encoded.count() == (2 if len(rows) > len(ODD) else 0)
        assert all(r.distance == 0 for r in clustered.collect()) and all(r.error == 0 for r in encoded.collect())


def test_jobs_report_losses_and_fingerprints(spark, scratch):
    rows = vectors(dims=64)
    frame(spark, [*rows, *ODD]).write.parquet(f"{scratch}/embeddings.parquet")
    expected, centroids = plain_clusters(rows, 8, 10, 1024)
    print_of = lambda numbers: hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    found = queries.vector_clusters(spark, scratch).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
    for r in found:
        assert r.cluster_inertia == sum(d for d, k in expected.values() if k == r.cluster)
        assert r.inertia == sum(d for d, _ in expected.values()) and r.centroid_sha256 == print_of(centroids[r.cluster])
    codes, errors, books = plain_codes(rows, 8, 16, 6, 4096)
    found = queries.compressed_vectors(spark, scratch).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(len(rows))}
    for r in found:
        assert r.label_error == sum(int(e) for i, e in enumerate(errors) if i % 3 == r.vec_id % 3)
        assert r.codebooks_sha256 == print_of(books.ravel())
