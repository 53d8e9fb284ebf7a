import numpy as np
import pytest

from orderflow.llm import vector_dedup
from orderflow.llm.vector_dedup import HammingKeys, near_vectors, unit_rows


def brute_force(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    while True:
        new = np.minimum(label, np.where(linked, label[None], len(label)).min(axis=1))
        if (new == label).all():
            return linked.sum(axis=1), label
        label = new


@pytest.mark.parametrize("cell", [1024, 40])
def test_recall_against_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", cell)
    monkeypatch.setattr(vector_dedup, "BUCKET_VECTORS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(150, 32))
    vectors = np.concatenate([centres, centres[rng.integers(0, 30, 500)] + rng.normal(size=(500, 32)) * 0.33, np.repeat(centres[:1], 60, axis=0)])
    links, label = brute_force(vectors, 0.9)
    rows = near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    got = {r.vec_id: r for r in rows}
    assert len(rows) == len(vectors) and links.sum() > 1000
    assert all(got[i].n_links <= links[i] for i in got)
    assert sum(r.n_links for r in rows) >= 0.98 * links.sum()
    assert np.mean([got[i].component_id == label[i] for i in got]) >= 0.98


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 1.0, 1.0]]
    good = [[1.0, 0.0], [2.0, 0.0], [2.0, 0.0], [1e300, 1e299], [-1.0, 0.0]]
    rows = [*enumerate(odd + good), (None, [1.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, vector string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    assert got == {**{i: (0, i) for i in range(7)}, 7: (3, 7), 8: (3, 7), 9: (3, 7), 10: (3, 7), 11: (0, 11), None: (0, None)}
    assert near_vectors(frame.limit(0)).count() == 0


def test_pairs_meet_although_all_vectors_share_a_direction():
    rng = np.random.default_rng(8)
    shared = np.eye(64)[0] * 0.8
    own = unit_rows(shared + 0.6 * unit_rows(rng.normal(size=(4000, 64)) * (np.arange(64) > 0)))
    drift = rng.normal(size=own.shape)
    drift = unit_rows(drift - (drift * own).sum(axis=1, keepdims=True) * own)
    keys_of = HammingKeys(own, 100_000, 0.9, 0.002)
    met = (keys_of(own) == keys_of(0.9 * own + np.sqrt(1 - 0.9 ** 2) * drift)).any(axis=1)
    assert met.mean() >= 0.99
