import math
import random
from collections import Counter

import numpy as np
import pytest

from orderflow.llm.context_mixing import (
    END, GATES, OWN_RATE, PRIOR, STEPS, TABLES, Learner, Mixer, WordCode, balanced_code, log_odds, score_texts, tokens,
)

# Syllables made up for the tests: each half of the texts uses its own.
SOUNDS = [["ba", "lo", "mi", "ta", "ne"], ["ür", "sch", "ik", "vo", "zz"]]


def texts(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        word = lambda: "".join(rng.choice(SOUNDS[i % 2]) for _ in range(rng.choice([1, 1, 2, 4])))
        out.append(" ".join(word() for _ in range(rng.randint(5, 60))))
    return out


@pytest.mark.parametrize("coded_words", [1 << 18, 50])
def test_frequencies_are_exact_and_the_model_is_better(make_docs, coded_words):
    all_texts = [*texts(300, 1), None, "", "New words: İstanbul " + "y" * 5000]
    docs = make_docs(all_texts)
    docs = docs.withColumn("learn", docs.doc_id % 3 != 0)
    counts = Counter(t for i, text in enumerate(all_texts) if i % 3 for t in tokens(text and text.encode()))
    total, distinct = sum(counts.values()), len(counts)
    rows = score_texts(docs, "learn", keep=["doc_id"], coded_words=coded_words).collect()
    assert sorted(r["row"].doc_id for r in rows) == list(range(len(all_texts)))
    for r in rows:
        text = all_texts[r["row"].doc_id]
        own = [*(text or "").encode().lower().split(), END]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held_out = [r for r in rows if r["row"].doc_id % 3 == 0 and r["row"].doc_id < 300]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_odd_rows_and_nothing_to_learn_from(spark, odd_docs):
    from pyspark.sql import functions as F

    for learn in (True, False):
        rows = score_texts(odd_docs.withColumn("learn", F.lit(learn)), "learn").collect()
        assert len(rows) == odd_docs.count() and all(math.isfinite(r.score) for r in rows)
    assert score_texts(odd_docs.limit(0).withColumn("learn", F.lit(True)), "learn").count() == 0


def test_held_out_texts_score_better_than_by_frequency_alone(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    rows = score_texts(docs.withColumn("learn", docs.doc_id % 5 != 1), "learn", keep=["doc_id"]).where("row.doc_id % 5 = 1").collect()
    assert len(rows) == 2000 and sum(r.score for r in rows) > 0.98 * sum(r.base_score for r in rows)


def test_the_order_of_known_words_counts(make_docs):
    # Sentences made up for the test: every word is known, only their order differs.
    plain = "one two three four five six seven eight"
    docs = make_docs([plain] * 50 + ["eight three six one four seven two five"])
    rows = {r["row"].doc_id: r for r in score_texts(docs.withColumn("learn", docs.doc_id < 50), "learn", keep=["doc_id"]).collect()}
    assert rows[0].base_score == pytest.approx(rows[50].base_score) and rows[0].n_known == rows[50].n_known
    assert rows[0].score > rows[50].score + 3


def test_scores_equal_a_plain_walk_through_the_bits():
    rng = np.random.default_rng(3)
    words = [b"ab", b"c", b"ba", b"new", "ö".encode(), END]
    code = WordCode(words[:3] + [END], np.array([5, 3, 2, 2]), 4)
    weights = rng.uniform(0.1, 0.5, (TABLES + 1, GATES)).astype(np.float32)
    learner = Learner(code)
    batch = [[words[i] for i in rng.integers(0, 5, n)] + [END] for n in (3, 200, 0)]
    learner.learn(batch)
    counts = learner.counts.reshape(TABLES, -1, 2).astype(np.int64)
    scores = Mixer(code, np.stack([log_odds(c) for c in counts]), weights).score(batch)
    for text, score in zip(batch, scores):
        total, own = 0.0, np.zeros(TABLES + 1)
        for _, slots, gate, odds, bit in code.stretches([text]):
            slopes = np.zeros(TABLES + 1)
            for i in range(len(bit)):
                seen = [counts[k, slots[k][i]] for k in range(TABLES)]
                votes = [odds[i], *(math.log(ones + PRIOR) - math.log(zeros + PRIOR) for zeros, ones in seen)]
                steps = [sum(n.sum() >= step for step in STEPS) for n in seen]
                g = gate[i] + steps[0] + steps[1] * (len(STEPS) + 1)
                one = 1 / (1 + math.exp(-sum(v * (w + o) for v, w, o in zip(votes, weights[:, g], own))))
                total += math.log10(one if bit[i] else 1 - one)
                slopes += (bit[i] - one) * np.array(votes)
            own += OWN_RATE * slopes / len(bit)
        assert score == pytest.approx(total, rel=1e-3)


def test_every_symbol_has_its_own_code():
    rng = np.random.default_rng(6)
    for n in (2, 3, 300):
        weights = rng.integers(1, 1000, n).astype(float)
        size, node, side, odds = balanced_code(weights)
        paths = np.split(np.arange(len(node)), np.cumsum(size)[:-1])
        assert len({tuple(zip(node[p], side[p])) for p in paths}) == n
        # The frequency votes alone give back the frequencies.
        for weight, p in zip(weights, paths):
            one = 1 / (1 + np.exp(-odds[node[p]]))
            assert np.where(side[p], one, 1 - one).prod() == pytest.approx(weight / weights.sum())
