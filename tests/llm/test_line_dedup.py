import random
from collections import Counter

from pyspark.sql import functions as F

from orderflow.llm.line_dedup import drop_repeated_lines


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def test_common_lines_go_everywhere(make_docs):
    rng = random.Random(1)
    lines = ["Cookies", "cookies ", "ÄB", "äb", "", " ", "x", "terms\t", "a", "b"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.choice([1, 3, 200]))) for _ in range(40)] + [None, ""]
    docs = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    for min_docs in (3, 30):
        rows = drop_repeated_lines(make_docs(texts), min_docs=min_docs).select("row.*", "kept_text", "n_lines", "n_dropped").collect()
        assert len(rows) == len(texts)
        for r in rows:
            own = (texts[r.doc_id] or "").split("\n")
            kept = [line for line in own if not key(line) or docs[key(line)] < min_docs]
            assert (r.kept_text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))


def test_first_place_can_stay(make_docs):
    docs = make_docs(["same\nown 0", "same\nsame\nown 1", "same", "same\nown 1"])
    found = drop_repeated_lines(docs, min_docs=3, keep_first=True).orderBy("row.doc_id")
    assert [r.kept_text for r in found.collect()] == ["same\nown 0", "own 1", "", "own 1"]


def test_odd_rows(odd_docs):
    rows = drop_repeated_lines(odd_docs, min_docs=2).select("row.doc_id", "row.text", "kept_text").collect()
    assert len(rows) == odd_docs.count()
    assert [r.kept_text for r in rows if r.doc_id is None] == ["no id"]
    assert drop_repeated_lines(odd_docs.limit(0)).count() == 0


def test_runs_without_python(make_docs):
    found = drop_repeated_lines(make_docs(["a\nb"]))
    plan = found.select(F.col("kept_text"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
