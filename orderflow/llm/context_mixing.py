"""Scoring texts with a language model made of mixed bit predictors.

A text is a row of yes-or-no decisions. Frequent words have a short binary code each; the others are
spelled, letter by letter, in codes of their own. Several predictors say how likely the next bit is:
the frequency of what the code still leaves open, and two tables of counts, found by hashes of the
code so far and its context: the word before and its ending, or the letters before in a spelled word. A gated
logistic mixer weighs their votes; the gate depends on how often the contexts were met.

One pass over the training texts learns counts and weights: each task goes through its texts in order,
predicts before it counts and moves the weights after every stretch. Counts are added up over tasks,
weights averaged. Within a text, its own corrections of the weights go on from there, so they adapt to
the text while its score doesn't depend on any other. All tables have one stated size at every input.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import bound_text_batches, map_texts, materialize
from orderflow.llm.shingles import mix

#: The token that ends a text. White space never occurs in words: this can't be one.
END = b"\n"
SPACE = 32
#: Words with a code of their own at most. The dictionary is held by every worker.
CODED_WORDS = 1 << 18
SLOT_BITS = 22
TABLES = 2
#: Symbols of a text between two adaptations, and texts that are read side by side.
STRETCH, TEXTS = 64, 32
PRIOR = 0.15
#: Least counts of each step of the gates.
STEPS = (1, 2, 4, 16)
GATES = 2 * (len(STEPS) + 1) ** 2
LEARNING_RATE, OWN_RATE = 0.02, 2.0
#: Of the frequency and of each table, for words' codes and for letters.
FIRST_WEIGHTS = np.repeat(np.array([[0.8, 0.2], *[[0.3, 0.7]] * TABLES], np.float32), GATES // 2, axis=1)
#: Text that a learning task should see at least: each starts with empty tables.
TASK_BYTES = 1 << 25
BLOCK = 1 << 16
COUNTED_WORDS = 300_000
WEIGHTS = -1

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.random.default_rng(1).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
_LOGS = np.log(np.arange(4096) + PRIOR).astype(np.float32)
_LEVELS = np.digitize(np.arange(STEPS[-1] + 1), STEPS)
_SIGNS = np.array([-1, 1], np.float32)


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


def balanced_code(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A binary code in which heavy symbols are short: their sorted list is halved by weight until
    single ones are left.

    Returns each symbol's length; for all symbols one after the other, the halvings that lead to it
    and its side in each; and by halving the log-odds of the second side.
    """
    order = np.argsort(-weights, kind="stable")
    total = np.concatenate([[0.0], np.cumsum(weights[order])])
    start, end = np.zeros(1, np.int64), np.array([len(weights)])
    found, odds = [], []
    while True:
        start, end = start[end - start > 1], end[end - start > 1]
        if not len(start):
            break
        middle = np.clip(np.searchsorted(total, (total[start] + total[end]) / 2), start + 1, end - 1)
        sizes = end - start
        member = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
        number = sum(map(len, odds)) + np.arange(len(start))
        found.append((order[member], np.repeat(number, sizes), member >= np.repeat(middle, sizes)))
        odds.append(np.log((total[end] - total[middle]) / (total[middle] - total[start])))
        start, end = np.stack([start, middle], axis=1).ravel(), np.stack([middle, end], axis=1).ravel()
    symbol, node, side = (np.concatenate(x) for x in zip(*found))
    path = np.argsort(symbol, kind="stable")
    return np.bincount(symbol, minlength=len(weights)), node[path], side[path], np.concatenate(odds)


class WordCode:
    """Turns words into symbols and symbols into decisions. Symbol 0 announces a spelled word."""

    def __init__(self, words: list[bytes], counts: np.ndarray, spelled: int) -> None:
        self.made_from = (words, counts, spelled)
        self.symbols = {word: i for i, word in enumerate(words, 1)}
        letters = np.bincount(np.frombuffer(b" ".join(words) + b" ", np.uint8), minlength=256) + 1.0
        own = balanced_code(np.concatenate([[spelled + 1.0], np.maximum(counts, 1.0), [1.0]]))  # the last is never used
        spell = balanced_code(letters)
        self.first_letter = len(words) + 2
        self.ending = np.array([0, *[int.from_bytes(w[-2:]) for w in words]], np.uint64)
        self.size = np.concatenate([own[0], spell[0]])
        self.start = np.cumsum(self.size) - self.size
        node = np.concatenate([own[1], spell[1] + len(own[3])])
        self.node, self.bit = node.astype(np.uint64) * _ODD, np.concatenate([own[2], spell[2]]).astype(np.uint8)
        self.odds = np.concatenate([own[3], spell[3]]).astype(np.float32)[node]

    def __reduce__(self):
        # Workers build the code anew: its tables take thirty times the room of the words.
        return WordCode, self.made_from

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts' symbols, their contexts by table, which of them are letters, and their text."""
        sizes = np.array([len(t) for t in texts])
        words = [w for t in texts for w in t]
        known = np.fromiter(map(self.symbols.get, words, repeat(0)), np.int64, len(words))
        spelled = np.flatnonzero(known == 0)
        letters = np.frombuffer(b"".join([words[i] + b" " for i in spelled]), np.uint8).astype(np.uint64)
        ends = np.flatnonzero(letters == SPACE)
        lengths = np.diff(ends, prepend=-1)
        begin = np.repeat(ends + 1 - lengths, lengths)
        place = np.arange(len(letters)) - begin
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * _PLACES[place & 63], dtype=np.uint64)])
        so_far = sums[:-1] - sums[begin]

        word = mix(known.astype(np.uint64))
        word[spelled] = mix(so_far[ends] + np.uint64(3))
        first = np.cumsum(sizes) - sizes
        last = np.concatenate([np.zeros(1, np.uint64), word[:-1]])
        last[first] = 0
        ending = self.ending.take(known)
        ending[spelled] = letters[ends - 1] + np.where(lengths > 2, letters[ends - 2], 0).astype(np.uint64) * np.uint64(256)
        ending = np.concatenate([np.zeros(1, np.uint64), ending[:-1]])
        ending[first] = 0

        count = np.ones(len(words), np.int64)
        count[spelled] += lengths
        opens = np.cumsum(count) - count
        spell = np.ones(count.sum(), bool)
        spell[opens] = False
        symbol, context = np.empty(len(spell), np.int64), np.empty((TABLES, len(spell)), np.uint64)
        symbol[opens], symbol[spell] = known, letters.astype(np.int64) + self.first_letter
        context[0, opens], context[1, opens] = last, mix(ending + np.uint64(1 << 33))
        three = sum(np.where(place > k, np.roll(letters, k + 1), 0).astype(np.uint64) << np.uint64(8 * k) for k in range(3))
        context[0, spell], context[1, spell] = mix(so_far + np.uint64(7)), mix(three + np.uint64(1 << 32))
        return symbol, context, spell, np.repeat(np.repeat(np.arange(len(texts)), sizes), count)

    def stretches(self, texts: list[list[bytes]]):
        """The decisions of all texts, a stretch of each text at a time: their text, slots by table,
        gate before counts are known, frequency vote and bit."""
        symbol, context, spell, text = self.read(texts)
        stretch = (np.arange(len(symbol)) - np.searchsorted(text, np.arange(len(texts)))[text]) // STRETCH
        order = np.argsort(stretch, kind="stable")
        size, start = self.size.take(symbol), self.start.take(symbol)
        for own in np.split(order, np.cumsum(np.bincount(stretch))[:-1]):
            n = size.take(own)
            path = np.arange(n.sum()) + np.repeat(start.take(own) - np.cumsum(n) + n, n)
            own = np.repeat(own, n)
            slots, node = [], self.node.take(path)
            for table in context:
                slot = table.take(own)
                slot += node
                slot *= _ODD
                slot >>= np.uint64(64 - SLOT_BITS)
                slots.append(slot.view(np.int64))
            yield text.take(own), slots, spell.take(own) * (GATES // 2), self.odds.take(path), self.bit.take(path)


def mixed(votes: list[np.ndarray], weights: list[np.ndarray], bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely the mixer thought the wrong bit, and by how much it should have said more."""
    total = votes[0] * weights[0]
    for vote, weight in zip(votes[1:], weights[1:]):
        total += vote * weight
    sign = _SIGNS.take(bit)
    wrong = 1 / (1 + np.exp(np.clip(total * sign, -12, 12)))
    return wrong, wrong * sign


class Learner:
    """Counts and weights as one task learns them from its texts."""

    def __init__(self, code: WordCode) -> None:
        self.code = code
        self.counts = np.zeros((TABLES, 2 << SLOT_BITS), np.uint32)  # zeros and ones of every slot
        self.weights = FIRST_WEIGHTS.copy()
        self.squares, self.met = np.full((TABLES + 1, GATES), 1e-3), np.zeros(GATES)

    def learn(self, texts: list[list[bytes]]) -> None:
        for _, slots, gate, odds, bit in self.code.stretches(texts):
            votes = [odds]
            for k, slot in enumerate(slots):
                seen = self.counts[k].view(np.uint64).take(slot)
                zeros, ones = (seen & np.uint64(0xFFFFFFFF)).view(np.int64), (seen >> np.uint64(32)).view(np.int64)
                votes.append(_LOGS.take(ones, mode="clip") - _LOGS.take(zeros, mode="clip"))
                gate += _LEVELS.take(zeros + ones, mode="clip") * (len(STEPS) + 1) ** k
            _, more = mixed(votes, [w.take(gate) for w in self.weights], bit)
            for k, vote in enumerate(votes):
                slope = np.bincount(gate, more * vote, GATES)
                self.squares[k] += slope * slope
                self.weights[k] += (LEARNING_RATE * slope / np.sqrt(self.squares[k])).astype(np.float32)
            self.met += np.bincount(gate, minlength=GATES)
            for counts, slot in zip(self.counts, slots):
                np.add.at(counts, slot * 2 + bit, np.uint32(1))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """The votes of slots with these zeros and ones; the last three bits tell how often they were met."""
    votes = (np.log(counts[:, 1] + PRIOR) - np.log(counts[:, 0] + PRIOR)).astype(np.float32)
    return (votes.view(np.uint32) & ~np.uint32(7)) | _LEVELS.take(counts.sum(axis=1), mode="clip").astype(np.uint32)


class Mixer:
    """The learnt model. Scores texts, each by itself."""

    def __init__(self, code: WordCode, votes: np.ndarray, weights: np.ndarray) -> None:
        self.code, self.votes, self.weights = code, votes, weights

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """log10 of each text's probability."""
        total = np.zeros(len(texts))
        own = np.zeros((TABLES + 1, len(texts)), np.float32)
        for text, slots, gate, odds, bit in self.code.stretches(texts):
            votes = [odds]
            for k, slot in enumerate(slots):
                seen = self.votes[k].take(slot)
                gate += (seen & np.uint32(7)) * np.uint32((len(STEPS) + 1) ** k)
                votes.append(seen.view(np.float32))
            wrong, more = mixed(votes, [w.take(gate) + o.take(text) for w, o in zip(self.weights, own)], bit)
            total += np.bincount(text, np.log1p(-wrong), len(texts))
            size = np.maximum(np.bincount(text, minlength=len(texts)), 1)
            for k, vote in enumerate(votes):
                own[k] += OWN_RATE * np.bincount(text, more * vote, len(texts)) / size
        return total / np.log(10)


def count_words(docs: DataFrame, learn: str, text: str) -> DataFrame:
    """(word, n, learned): occurrences in all texts and in training texts."""
    def run(batches):
        counts = [Counter(), Counter()]
        for batch in batches:
            for learned, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[learned].update(tokens(value))
            if sum(map(len, counts)) > COUNTED_WORDS:
                yield from _counted(counts)
                counts = [Counter(), Counter()]
        yield from _counted(counts)

    bound_text_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(learn), F.lit(False)).alias("learn"), F.col(text).cast("binary").alias("text"))
    counted = rows.mapInArrow(run, "word binary, learn boolean, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("learn"), F.col("n")).otherwise(0)).alias("learned"))


def _counted(counts: list[Counter]):
    for learned, own in enumerate(counts):
        yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.binary()), pa.array(np.full(len(own), bool(learned))),
                                          pa.array(list(own.values()), pa.int64())], ["word", "learn", "n"])


def _block(block: int, values: np.ndarray, codec: str | None = None) -> pa.RecordBatch:
    data = pa.compress(values.tobytes(), codec, asbytes=True) if codec else values.tobytes()
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([data], pa.binary())], ["block", "data"])


def train(texts: DataFrame, code: WordCode) -> Mixer:
    """Learn a mixer from all ``texts`` (one binary column), with a task for each core if there is enough text."""
    shared = texts.sparkSession.sparkContext.broadcast(code)
    schema, blocks = "block int, data binary", (2 << SLOT_BITS) // BLOCK

    def learn(batches):
        own = Learner(shared.value)
        for batch in batches:
            plain = batch.column(0).to_pylist()
            for at in range(0, len(plain), TEXTS):
                own.learn([tokens(t) for t in plain[at:at + TEXTS]])
        for number, counts in enumerate(own.counts.reshape(-1, BLOCK)):
            if counts.any():
                yield _block(number, counts, "zstd")
        yield _block(WEIGHTS, np.vstack([own.weights * own.met, own.met]))

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                more = np.frombuffer(data) if number == WEIGHTS else np.frombuffer(pa.decompress(data, 4 * BLOCK, "zstd"), np.uint32).astype(np.int64)
                total[number] = total.get(number, 0) + more
        for number, own in total.items():
            yield _block(number, own if number == WEIGHTS else log_odds(own.reshape(-1, 2)))

    votes = np.tile(log_odds(np.zeros((1, 2), np.int64)), (TABLES * blocks, BLOCK // 2))
    weights = FIRST_WEIGHTS.copy()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = min(texts.sparkSession.sparkContext.defaultParallelism, 1 + size // TASK_BYTES)
    found = texts.coalesce(tasks).mapInArrow(learn, schema)
    for row in found.repartition("block").mapInArrow(add, schema).toLocalIterator():
        if row.block == WEIGHTS:
            *sums, met = np.frombuffer(row.data).reshape(-1, GATES)
            weights = np.where(met > 0, sums / np.maximum(met, 1), weights).astype(np.float32)
        else:
            votes[row.block] = np.frombuffer(row.data, np.uint32)
    shared.destroy()
    return Mixer(code, votes.reshape(TABLES, -1), weights)


def score_texts(docs: DataFrame, learn: str, keep: list[str] | None = None, text: str = "text",
                coded_words: int = CODED_WORDS) -> DataFrame:
    """Score every whole text, learning from those where the column ``learn`` is true.

    Returns the struct ``row`` (the columns in ``keep``, all by default), ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (by smoothed word frequencies), ``score`` (by the
    model; both log10 probabilities) and ``bits_per_byte``. A null text is empty: it has the end
    token only. Repeated rows are scored, and learnt from, as often as they occur.

    The ``coded_words`` most frequent words are looked up where they are met. The others are
    spelled by the model and joined for their frequency; none of them can burden one task.
    """
    keep = docs.columns if keep is None else keep
    vocabulary = materialize(count_words(docs, learn, text), "vocabulary")
    seen = F.col("learned") > 0
    total, distinct = vocabulary.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(seen)).first()
    base = F.log10((F.col("learned") + 0.5) / (total + 0.5 * (distinct + 1)))
    scored = vocabulary.select("word", "n", "learned", seen.cast("long").alias("known"), base.alias("base"))
    parts = ["known", "base"]
    head = scored.orderBy(F.col("n").desc()).limit(coded_words + 1).toArrow()
    # Words as frequent as the first one beyond the limit are left to the join, all of them.
    least = head["n"].to_numpy().min() + 1 if len(head) > coded_words else 0
    head = head.filter(pa.array(head["n"].to_numpy() >= least))
    places = {w: i for i, w in enumerate(head["word"].to_pylist())}
    values = np.vstack([np.column_stack([head[c].to_numpy() for c in parts]), np.zeros(len(parts))])

    # A word met once in training is spelled: that is how the model learns to expect new ones.
    # Among new texts' words, those met once are about as many as those met twice were here.
    learned = head["learned"].to_numpy()
    own = np.flatnonzero(learned > 1)
    words = head["word"].take(pa.array(own)).to_pylist()
    code = WordCode(words, learned[own], total - int(learned[own].sum()) + 2 * int((learned == 2).sum()))
    texts = docs.where(F.col(learn)).select(F.col(text).cast("binary").alias("text"))
    mixer = train(texts, code)
    shared = docs.sparkSession.sparkContext.broadcast((places, values, mixer))

    def look_up(texts: pa.Array, rows: pa.StructArray) -> list[pa.Array]:
        places, values, mixer = shared.value
        sums, ends, words, times = np.zeros((len(texts), len(parts))), [0], [], []
        split = [tokens(value) for value in texts.to_pylist()]
        for i, own in enumerate(split):
            at = np.fromiter(map(places.get, own, repeat(-1)), np.int64, len(own))
            sums[i] = values[at].sum(axis=0)
            rare = Counter([own[k] for k in np.flatnonzero(at < 0)])
            words += rare
            times += rare.values()
            ends.append(len(words))
        rest = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
        return [pa.array([len(t) for t in split], pa.int64()), pa.array(list(sums), pa.list_(pa.float64())),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest),
                pa.array([s for at in range(0, len(split), TEXTS) for s in mixer.score(split[at:at + TEXTS])], pa.float64())]

    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(text).alias("text"),
                         F.monotonically_increasing_id().alias("key"),
                         F.octet_length(F.coalesce(F.col(text), F.lit(""))).alias("bytes"))
    found = materialize(map_texts(marked, look_up, "n_tokens long, sums array<double>, rest array<struct<word: binary, times: long>>, score double",
                                  ["doc", "key", "bytes"]), "text-scores")
    rest = found.select("row.key", F.explode("rest").alias("w")).select("key", "w.word", "w.times")
    rest = rest.join(scored.where(F.col("n") < int(least)).drop("n", "learned"), "word").groupBy("key").agg(
        *[F.sum(F.col("times") * F.col(c)).alias(c) for c in parts])
    rows = found.select("row", F.col("row.key").alias("key"), "n_tokens", "sums", "score").join(rest, "key", "left")
    rows = rows.select("row", "n_tokens", "score", *[(F.col("sums")[i] + F.coalesce(c, F.lit(0.0))).alias(c) for i, c in enumerate(parts)])
    return rows.select(
        F.col("row.doc").alias("row"), "n_tokens", F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("row.bytes", F.lit(1))).alias("bits_per_byte"))
