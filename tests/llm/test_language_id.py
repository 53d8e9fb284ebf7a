import random

from orderflow.llm.language_id import codewords, identify

# Syllables made up for the tests.
SOUNDS = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["sch", "ung", "ein", "ö"], "cc": ["qui", "eux", "ç", "oi"],
          "dd": ["th", "ing", "w", "ea"], "ee": ["zz", "yk", "rr", "ov"], "ff": ["ña", "ció", "ll", "ue"]}


def texts(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    word = lambda: "".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 4)))
    return [" ".join(word() for _ in range(rng.randint(8, 40))) for _ in range(n)]


def test_unseen_texts_are_recognised(spark):
    train = spark.createDataFrame([(t, k) for k in SOUNDS for t in texts(k, 40, 1)] + [(None, "aa"), ("x", None)], "text string, lang string")
    new = spark.createDataFrame([(t, k) for k in SOUNDS for t in texts(k, 20, 2)], "text string, truth string")
    rows = identify(new, train).select("row.truth", "lang_pred", "score").collect()
    assert sum(r.truth == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark, odd_docs):
    train = spark.createDataFrame([("one word", "en"), ("un mot", "fr")], "text string, lang string")
    rows = identify(odd_docs, train).select("row.text", "lang_pred", "score").collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert {r.lang_pred for r in identify(odd_docs, train.limit(0)).collect()} == {"und"}


def test_codewords_differ_in_several_bits():
    for classes in (2, 3, 5, 12, 40):
        code = codewords(classes)
        apart = [(code[i] != code[j]).sum() for i in range(classes) for j in range(i)]
        assert min(apart) >= (1 if classes == 2 else 2) and (abs(code.sum(axis=0)) < classes).all()
