import random
import re

from orderflow.llm.decontaminate import covered_words, find_items

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def expected(text, items, window):
    words, hit, found = WORD.findall((text or "").lower()), set(), set()
    for item, item_text in items:
        own = WORD.findall((item_text or "").lower())
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_spans_and_items_match_a_direct_search(spark, make_docs):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("ab c, D e.".split(" ")) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 4, 5, 9]))) for i in range(12)] + [(50, None), (51, "?!"), (52, "a a"), (52, "a a")]
    texts = [text(rng.randrange(40)) for _ in range(60)] + [None, "", "!"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (200_000, 15):
        found = find_items(make_docs(texts), benchmark, window=4, block_words=block_words)
        got = {r[0]: (r[1], r[2], r[3]) for r in found.select("row.doc_id", "n_words", covered_words(found.spans), "items").collect()}
        assert got == {i: expected(t, items, 4) for i, t in enumerate(texts)}


def test_long_spans_are_cut_from_the_text(spark, make_docs):
    items = spark.createDataFrame([(1, "the quick brown fox jumps"), (2, "tiny")], "item_id long, text string")
    found = find_items(make_docs(["So, The QUICK brown-fox jumps! A tiny end.", None]), items, window=4, max_span=3)
    assert [r.clean_text for r in found.orderBy("row.doc_id").collect()] == ["So, ! A tiny end.", None]


def test_odd_rows_and_an_empty_benchmark(spark, odd_docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    rows = find_items(odd_docs, empty).collect()
    assert len(rows) == odd_docs.count() and not any(r["items"] or r.spans for r in rows)
    assert find_items(odd_docs.limit(0), empty).count() == 0
