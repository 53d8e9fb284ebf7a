"""Finding credentials in texts, and sorting out what only looks like one.

Findings are long runs of letters, digits and the marks that keys use if they hold a digit, strings
that begin as known kinds of keys do, and whatever is assigned to a password, token or key. A random
forest, trained on findings that people have judged, tells keys from checksums, numbers and
names by how the string is made up, where it was found and which words stand beside it. What words
look like is learnt from the texts themselves: which words are common, and which letters follow which.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import materialize

#: A value after the name of a secret: up to the closing quote, or to white space without the marks before it.
ASSIGNED = (r"(?<=[=:]\s{0,3}[\"'`]?)(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|key)[\"'`]?\s{0,3}[=:]{1,2}\s{0,3}[\"'`]?)"
            r"(?:(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|(?<=`)[^`\n]+(?=`)|(?<![\"'`])[^\s\"'`=:][^\s\"'`]*(?<![,;.)\]}]))")
KNOWN = (r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{20,}|github_pat_\w{20,}|glpat-[\w\-]{16,}|"
         r"xox[abprs]-[A-Za-z0-9\-]{10,}|sk[-_][\w\-]{16,}|AIza[\w\-]{30,})(?![A-Za-z0-9+/_\-])")
RUN = ASSIGNED + "|" + KNOWN + r"|(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}"
AROUND = 60
MARK = "\u0001"
LETTERS = 26
NUMBERS = ("length", "digits", "capitals", "distinct", "changes", "transitions", "hexadecimal", "dictionary", "assigned", "quoted", "path_depth")
NAMES = ("word_before", "second_before", "word_after", "path_end")


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(doc_id, path, finding, value, before, after): every finding, numbered from 0 in each
    text, and up to 60 characters on both sides. A null text has none. The control character U+0001,
    which marks findings here, reads as U+FFFD.
    """
    marked = F.regexp_replace(F.translate(F.col(text), MARK, "\ufffd"), F.lit(RUN), F.lit(f"{MARK}$0{MARK}"))
    # Bound to a name by a one-element array, so that the pattern runs once over each text.
    found = F.flatten(F.transform(F.array(F.split(marked, MARK, -1)), lambda parts: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i % 2 == 1),
        lambda i: F.struct(parts[i].alias("value"), F.right(parts[i - 1], F.lit(AROUND)).alias("before"),
                           F.left(parts[i + 1], F.lit(AROUND)).alias("after")))))
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"), F.posexplode(found).alias("finding", "f"))
    return rows.select("doc_id", "path", "finding", "f.*")


@dataclass(frozen=True)
class Language:
    """What words look like: the common ones, and for each pair of letters how far the second is
    likelier after the first than any letter (in powers of two)."""

    words: DataFrame
    pairs: list[float]


def learn_language(docs: DataFrame, text: str = "text", min_count: int = 20) -> Language:
    """Learn from all words of the letters a to z, of 3 to 20 letters, that occur ``min_count`` times.

    The pairs are a table of 26 by 26 letters, whatever the corpus.
    """
    words = docs.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word")).where(F.length("word").between(3, 20))
    words = materialize(words.groupBy("word").count().where(F.col("count") >= min_count), "words")
    letters = F.transform(F.split("word", ""), lambda c: F.ascii(c) - ord("a"))
    pair = F.explode(F.transform(F.array(letters), lambda c: F.zip_with(
        F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c) - 1), lambda x, y: x * LETTERS + y))[0])
    counts = {r.pair: r["n"] for r in words.select("count", pair.alias("pair")).groupBy("pair").agg(F.sum("count").alias("n")).collect()}
    after = [sum(counts.get(x * LETTERS + y, 0) for y in range(LETTERS)) for x in range(LETTERS)]
    return Language(words, [math.log2((counts.get(i, 0) + 0.5) * LETTERS / (after[i // LETTERS] + 0.5 * LETTERS)) for i in range(LETTERS**2)])


def _share(value: Column, unwanted: str) -> Column:
    """Share of a string that is left without the characters or words of a pattern."""
    return F.length(F.regexp_replace(value, unwanted, "")) / F.length(value)


def _transitions(value: Column, pairs: list[float]) -> Column:
    """How usual a string's letters are after each other, on average; 0 for fewer than two."""
    letters = F.regexp_replace(F.lower(value), "[^a-z]", "")
    table = F.array(*[F.lit(p) for p in pairs])
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(so_far, letter):
        code = F.ascii(letter) - ord("a")
        usual = F.when(so_far["last"] >= 0, F.get(table, so_far["last"] * LETTERS + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (so_far["sum"] + usual).alias("sum"))

    total = F.aggregate(F.split(letters, ""), start, step, lambda end: end["sum"])
    return F.when(F.length(letters) > 1, total / (F.length(letters) - 1)).otherwise(0.0)


def _with_known_letters(findings: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``known``: how many of a value's letters belong to common words, capitals starting new ones."""
    parts = findings.select("value").distinct().select("value", F.explode(F.regexp_extract_all("value", F.lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), F.lit(0))).alias("word"))
    known = parts.withColumn("word", F.lower("word")).join(words.select("word"), "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))
    return findings.join(known, "value", "left").select(*findings.columns, F.coalesce("known", F.lit(0)).alias("known"))


def describe(findings: DataFrame, language: Language) -> DataFrame:
    """``findings`` with the traits that the forest looks at."""
    findings = _with_known_letters(findings, language.words)
    value, before = F.col("value"), F.col("before")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9")
    word = lambda side, pattern: F.lower(F.regexp_extract(side, pattern, 1))
    traits = {
        "length": F.length(value), "digits": _share(value, "[^0-9]"), "capitals": _share(value, "[^A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "changes": (F.length(kinds) - 1) / F.length(value), "hexadecimal": value.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "dictionary": F.col("known") / F.length(value), "transitions": _transitions(value, language.pairs),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike("[\"'`]$"), "path_depth": F.size(F.split(F.coalesce("path", F.lit("")), "/")),
        "word_before": word(before, r"(\p{L}+)\P{L}*$"), "second_before": word(before, r"(\p{L}+)\P{L}+\p{L}+\P{L}*$"),
        "word_after": word(F.col("after"), r"^\P{L}*(\p{L}+)"), "path_end": word(F.coalesce("path", F.lit("")), r"([^/.]*)$"),
    }
    return findings.withColumns({k: v.cast("string" if k in NAMES else "double") for k, v in traits.items()})


def train_filter(judged: DataFrame, language: Language, label: str = "is_secret", fit_rows: int = 50_000, trees: int = 40) -> PipelineModel | None:
    """Fit the forest on judged findings: at most about ``fit_rows`` / 2 random rows of each verdict,
    weighted so that rare secrets stay as rare as they are.

    Rows without a judgement aren't used. Returns None if there aren't findings of both kinds.
    """
    known = judged.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    rows, secrets = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if secrets in (0, rows):
        return None
    share = F.when(F.col("label") == 1, min(1.0, fit_rows / 2 / secrets)).otherwise(min(1.0, fit_rows / 2 / (rows - secrets)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", "finding"), F.lit(1 << 20)) < share * (1 << 20)).withColumn("weight", 1 / share)
    hashed = FeatureHasher(inputCols=list(NAMES), outputCol="names", numFeatures=256)
    joined = VectorAssembler(inputCols=[*NUMBERS, "names"], outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1, featureSubsetStrategy="onethird", weightCol="weight")
    return Pipeline(stages=[hashed, joined, forest]).fit(describe(drawn, language))


def judge(findings: DataFrame, model: PipelineModel | None, language: Language) -> DataFrame:
    """``findings`` with ``probability`` and ``is_secret``; without a model, all count as secrets."""
    if model is None:
        return findings.withColumns({"probability": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    chance = vector_to_array("probability")[1]
    return model.transform(describe(findings, language)).select(*findings.columns, chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
