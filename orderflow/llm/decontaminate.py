"""Finding benchmark passages in training documents with a generalised suffix automaton.

The automaton of all benchmark items accepts every run of item words. A document's words are
streamed through it once; the length of the longest matching run ending at each word tells
whether the word closes a window of an item.
"""

from __future__ import annotations

import math
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import map_texts, materialize

#: Words are runs of ASCII letters and digits and of any non-ASCII characters. In UTF-8 every
#: byte of a non-ASCII character is above 0x7F, so the bytes can be split without decoding.
_FOLD = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(128)).lower() + bytes(range(128, 256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

RESULT = "n_words long, spans array<int>, items array<string>, clean_text string"


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items, for windows of ``window`` words.

    An item with fewer words is one window of its own length; one without words has none.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set] = {}
        tokens = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)])
                  for item, text in items]
        for item, ids in tokens:
            last = 0
            for w in ids:
                last = self._extend(last, w)
            if 0 < len(ids) < window:
                ends.setdefault(last, set()).add(item)
        self.shortest = min([window, *(len(ids) for _, ids in tokens if ids)])
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        # The suffix state that holds the last `window` words, and the longest short item that
        # ends in a state, are inherited along suffix links.
        self.anchor, self.short = [0] * len(self.link), [0] * len(self.link)
        for s in order:
            up = self.link[s]
            if self.length[s] >= window:
                self.anchor[s] = self.anchor[up] if self.length[up] >= window else s
            self.short[s] = s if s in ends else self.short[up]
        self.items_at = ends
        for item, ids in tokens:
            state = 0
            for i, w in enumerate(ids):
                state = self.next[state][w]
                if i + 1 >= window:
                    self.items_at.setdefault(self.anchor[state], set()).add(item)

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, p: int, w: int) -> int:
        """The state reached from ``p`` by ``w`` that holds no longer run than ``p`` and ``w``."""
        q = self.next[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._new(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new = self._new(self.length[last] + 1, {}, 0)
        p = last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w)
        return new

    def find(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word spans [start, end) covered by windows, in order of their ends, and their items."""
        ids = np.fromiter(map(self.vocabulary.get, tokens, repeat(-1)), np.int64, len(tokens))
        # A window lies within a run of words that items use; shorter runs can't hold one.
        gaps = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
        spans, items = [], set()
        for k in np.flatnonzero(np.diff(gaps) > self.shortest):
            state = length = 0
            for i in range(int(gaps[k]) + 1, int(gaps[k + 1])):
                w = int(ids[i])
                while state and w not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if w in self.next[state]:
                    state = self.next[state][w]
                    length += 1
                if length >= self.window:
                    spans.append((i + 1 - self.window, i + 1))
                    items |= self.items_at[self.anchor[state]]
                short = self.short[state]
                if short == state and length < self.length[state]:
                    short = self.short[self.link[state]]
                if short:
                    spans.append((i + 1 - self.length[short], i + 1))
                while short:
                    items |= self.items_at[short]
                    short = self.short[self.link[short]]
        return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*out, text[at:]])


def covered_words(spans: Column) -> Column:
    """Number of words within spans given as alternating starts and ends."""
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """A twentieth or more of a document's words stand in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def find_items(docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = 200_000,
               keep: list[str] | None = None, max_span: int | None = None, text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Annotate each document with the benchmark passages it holds.

    Returns the struct ``row`` (the columns in ``keep``, all by default) with ``n_words``,
    ``spans`` (starts and ends of covered word runs, alternating), ``items`` (ids whose windows
    occur, as strings; an item without id marks words only) and ``clean_text``, the text without
    the spans of over ``max_span`` words (null if ``max_span`` is not given). A null text has no
    words.

    The automaton that each worker holds covers at most about ``block_words`` item words. A
    larger benchmark is taken in several passes over the documents, whose spans add up.
    """
    keep = docs.columns if keep is None else keep
    separators = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    n_words = F.size(F.split(F.coalesce(F.col(item_text), F.lit("")), separators))
    blocks = max(1, math.ceil((items.agg(F.sum(n_words)).first()[0] or 0) / block_words))
    part = F.pmod(F.xxhash64(F.col(item_id), F.col(item_text)), F.lit(blocks))
    chosen = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary"), part.alias("block"))

    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(text).alias("text"),
                         F.lit(None).cast("array<int>").alias("spans"),
                         F.lit(None).cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = [(r[0], bytes(r[1] or b"")) for r in chosen.where(F.col("block") == block).collect()]
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(rows, window))
        last = block == blocks - 1
        found = map_texts(source, _matcher(automaton, max_span if last else None), RESULT,
                          ["doc", "spans", "items", *(() if last else ("text",))])
        if not last:
            source = materialize(found.select("row.doc", "row.text", "spans", "items"), "passages")
    return found.select(F.col("row.doc").alias("row"), "n_words", "spans", "items", "clean_text")


def _matcher(automaton, max_span: int | None):
    """Adds one automaton's spans and items to those that earlier passes left in the row."""
    def compute(texts: pa.Array, rows: pa.StructArray) -> list[pa.Array]:
        n_words, spans, items, clean = [], [], [], []
        for value, old, ids in zip(texts.to_pylist(), rows.field("spans").to_pylist(), rows.field("items").to_pylist()):
            tokens = words(value)
            found, new = automaton.value.find(tokens)
            old = old or []
            merged = merge_spans([*zip(old[::2], old[1::2]), *found])
            n_words.append(len(tokens))
            spans.append([x for span in merged for x in span])
            items.append(sorted({*(ids or []), *(new - {None})}))
            long = [s for s in merged if max_span is not None and s[1] - s[0] > max_span]
            clean.append(None if value is None or max_span is None else cut_words(value, long).decode())
        return [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
                pa.array(items, pa.list_(pa.string())), pa.array(clean, pa.string())]

    return compute
