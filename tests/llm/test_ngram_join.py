import random

import pytest
from pyspark.sql import functions as F

from orderflow.llm import ngram_join
from orderflow.llm.components import connected_components


def shingles(text, size):
    words = (text or "").lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def components(nodes, links):
    up = {n: n for n in nodes}

    def root(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def near_copies(rng, count, words):
    """Texts made up of random words, with copies that drift away from each other."""
    word = lambda: f"W{rng.randrange(3000)}"
    texts = []
    for _ in range(count):
        text = [word() for _ in range(rng.choice(words))]
        for _ in range(rng.choice([1, 1, 2, 8])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 60)):
                text[rng.randrange(len(text))] = word()
    return texts


@pytest.mark.parametrize("cell", [1 << 21, 300])
def test_groups_match_a_comparison_of_all_pairs(make_docs, monkeypatch, cell):
    monkeypatch.setattr(ngram_join, "CELL_SHINGLES", cell)
    texts = [*near_copies(random.Random(7), 40, [1, 3, 6, 40, 150]), None, "", "  "]
    sets = [shingles(t, 4) for t in texts]
    links = [(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    want = components(range(len(texts)), links)
    rows = ngram_join.near_duplicates(make_docs(texts), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in want}


def test_odd_rows(odd_docs):
    rows = ngram_join.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.component_id == r.doc_id for r in rows)
    assert ngram_join.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)]
    loose = [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)]
    edges = [*chain, *star, *loose, (5, 5)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long").orderBy(F.rand(2))).collect()
    edges.remove((5, 5))
    want = components({n for e in edges if e[0] != e[1] for n in e}, [e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in rows} == want and len(rows) == len(want)
