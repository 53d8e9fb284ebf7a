"""Language identification with error-correcting output codes.

Each language gets a binary codeword. One binary classifier over hashed byte n-grams per
position predicts that bit for a text; the codeword with the least weighted loss wins, so a few
wrong bits don't change the answer, and two codewords about as close flag an ambiguous text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import map_texts, materialize

UNDETERMINED = "und"
ORDERS = (2, 3, 4)
BUCKET_BITS = 16
SLICE_BYTES = 1 << 18
RESULT = "lang_pred string, score double, ambiguous boolean"

#: ASCII letters lower-cased, other ASCII bytes as one separator, bytes of other characters kept.
_CLASSES = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def gram_sums(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the sum of ``weights`` rows over all its n-grams, and the number of n-grams."""
    data, starts, ends = _buffer(texts)
    sums, count = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
    for order, at, grams in _grams(data):
        lo = np.clip(starts, at, at + len(grams)) - at
        hi = np.clip(ends - order + 1, at, at + len(grams)) - at
        own = np.flatnonzero(hi > lo)
        if len(own):
            # A last zero row lets a text's n-grams end where the slice ends.
            values = np.concatenate([weights[grams], np.zeros((1, weights.shape[1]), weights.dtype)])
            edges = np.column_stack([lo[own], hi[own]]).ravel()
            sums[own] += np.add.reduceat(values, edges, axis=0)[::2]
            count[own] += hi[own] - lo[own]
    return sums, count


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a binary array without copying them, and where each text starts and ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data, offsets[:-1], offsets[1:]


def _grams(data: np.ndarray):
    """(n, first position, hashed n-grams from there on), slice by slice."""
    for at in range(0, len(data), SLICE_BYTES):
        part = _CLASSES[data[at:at + SLICE_BYTES + max(ORDERS) - 1]]
        for order in ORDERS:
            size = min(SLICE_BYTES, len(part) - order + 1)
            if size > 0:
                code = np.full(size, order, np.uint32)
                for i in range(order):
                    code = code * np.uint32(0x9E3779B1) + part[i:i + size]
                code ^= code >> np.uint32(15)
                yield order, at, (code * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A -1/+1 codeword per class: every possible split of up to five classes, else the best of
    many random codes by the least distance between two codewords."""
    if classes <= 5:
        splits = [s for k in range(1, classes) for s in combinations(range(classes), k) if 0 in s]
        return np.array([[1 if c in s else -1 for s in splits] for c in range(classes)]).reshape(classes, len(splits))
    rng, best, most = np.random.default_rng(seed), None, -1
    bits = int(np.ceil(10 * np.log2(classes)))
    for _ in range(100):
        code = rng.choice([-1, 1], (classes, bits))
        code[0] *= np.where(np.abs(code.sum(axis=0)) == classes, -1, 1)  # no constant bit
        apart = (bits - (code @ code.T + np.diag(np.full(classes, -bits * 2)))).min() // 2
        if apart > most:
            best, most = code, apart
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # n-gram bucket x bit
    centre: np.ndarray
    spread: np.ndarray
    trust: np.ndarray  # language x bit: how reliably the classifier gets this bit for that language

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, its share among all codewords, and whether a second is close."""
        sums, count = gram_sums(texts, self.weights)
        margin = (sums / np.maximum(count, 1)[:, None] - self.centre) / self.spread
        loss = np.logaddexp(0, -margin[:, None, :] * self.code[None])
        near = np.exp(-self.code.shape[1] * (loss * self.trust[None]).sum(axis=2))
        share = near / near.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        score = share[np.arange(len(best)), best]
        return best, score, score < 0.6


def train(docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 2_000,
          smoothing: float = 0.5) -> LanguageModel | None:
    """Fit the bit classifiers on about ``docs_per_language`` random documents of each language.

    Rows without text or language are not used. Returns None when nothing is left to learn from.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 20)) / float(1 << 20)
    sample = materialize(known.where(draw < share[F.col(lang)]).select(
        F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text")).repartition("lang"), "languages")

    def count_grams(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = counts.setdefault(own, np.zeros(1 << BUCKET_BITS))
                for _, _, grams in _grams(np.frombuffer(value.as_buffer(), np.uint8)):
                    total += np.bincount(grams, minlength=1 << BUCKET_BITS)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(counts), pa.string()),
                                          "counts": pa.array([c.astype(np.float32).tobytes() for c in counts.values()], pa.binary())})

    totals = {k: np.zeros(1 << BUCKET_BITS) for k in languages}
    for row in sample.mapInArrow(count_grams, "lang string, counts binary").toLocalIterator():
        totals[row.lang] += np.frombuffer(row.counts, np.float32)
    counts = np.array([totals[k] for k in languages]) + smoothing
    likely = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code.T > 0).astype(float), (code.T < 0).astype(float)
    weights = (np.log((ones @ likely) / ones.sum(axis=1, keepdims=True))
               - np.log((zeros @ likely) / zeros.sum(axis=1, keepdims=True))).T.astype(np.float32)

    def margins(batches):
        for batch in batches:
            sums, count = gram_sums(batch.column(1), weights)
            rows = (sums / np.maximum(count, 1)[:, None]).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["lang", "margin"])

    bits = code.shape[1]
    centre, spread, trust = np.zeros(bits), np.ones(bits), np.full(code.shape, 1 / max(bits, 1))
    if bits:
        rows = sample.mapInArrow(margins, "lang string, margin array<double>").toPandas()
        own = np.array([languages.index(x) for x in rows["lang"]])
        seen = np.array(rows["margin"].tolist()).reshape(len(rows), bits)
        mean = np.array([seen[own == k].mean(axis=0) if (own == k).any() else code[k] for k in range(len(languages))])
        high, low = (np.where(code == side, mean, 0).sum(axis=0) / (code == side).sum(axis=0) for side in (1, -1))
        centre, spread = (high + low) / 2, np.maximum((high - low) / 8, 1e-6)
        right = np.array([((seen[own == k] - centre) * code[k] > 0).mean(axis=0) if (own == k).any() else np.ones(bits)
                          for k in range(len(languages))]) + 1e-3
        trust = right / right.sum(axis=1, keepdims=True)
    return LanguageModel(languages, code, weights, centre, spread, trust)


def identify(docs: DataFrame, training: DataFrame, keep: list[str] | None = None, text: str = "text",
             lang: str = "lang", docs_per_language: int = 2_000) -> DataFrame:
    """Predict the language of every whole text from its n-grams alone.

    Returns the struct ``row`` (the columns in ``keep``, all by default), ``lang_pred``,
    ``score`` (0 to 1) and ``ambiguous``. A null text, one without any letter, and every text
    when ``training`` has no labelled one, get ``und`` with score 0.
    """
    model = train(training, text, lang, docs_per_language)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array, rows: pa.StructArray) -> list[pa.Array]:
        model = shared.value
        if model is None:
            n = len(texts)
            return [pa.array([UNDETERMINED] * n), pa.array([0.0] * n), pa.array([True] * n)]
        best, score, close = model.predict(texts)
        return [pa.array([model.languages[k] for k in best], pa.string()), pa.array(score), pa.array(close)]

    keep = docs.columns if keep is None else keep
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(text).alias("text"),
                         has_letter(F.col(text)).alias("has_letter"))
    found = map_texts(marked, compute, RESULT, ["doc", "has_letter"])
    usable = F.col("row.has_letter")
    return found.select(F.col("row.doc").alias("row"),
                        F.when(usable, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(usable, F.col("score")).otherwise(0.0).alias("score"),
                        F.when(usable, F.col("ambiguous")).otherwise(True).alias("ambiguous"))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
