"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

A solution is a set of sequences, and whole sequences are what gets inherited: a child takes the
well-filled sequences of one parent, drops those of the other that share a document with them,
and puts the displaced documents where they fit best. Islands of documents evolve side by side
in Spark tasks. Their well-filled sequences settle; the documents of the others migrate to new,
fewer islands, so that at the end only one island may hold a sequence that could be fuller.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import map_texts, materialize
from orderflow.llm.shingles import find_words

CACHE_WORDS = 2_000_000
#: After a letter and before white space, one of these is always a token of its own.
_MARK = re.compile(rb"(?<=[A-Za-z])[,.;:!?](?=\s|\Z)")


class WordIds:
    """Token ids of texts, put together from those of their words.

    The tokenizer never joins text across white space, so a text's ids are those of its pieces
    in order; most pieces are met again and again. Known pieces are found by their hash.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.codes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, pieces: list[bytes]) -> None:
        """Add pieces in the order of their hashes."""
        found = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        found = [x.ids for x in found]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, at, codes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers."""
        # Hashes take A-Z for a-z, as the tokenizer does but for the names of special tokens.
        special = [i for i, t in enumerate(texts) if b"<|" in t]
        plain = [b"" if b"<|" in t else _MARK.sub(rb" \g<0>", t) for t in texts]
        whole = b"\n".join(plain)
        codes, start, end = find_words(np.frombuffer(whole, np.uint8))
        kinds, first, own = np.unique(codes, return_index=True, return_inverse=True)
        new = ~np.isin(kinds, self.codes, assume_unique=True)
        if new.any():
            if len(self.codes) > CACHE_WORDS:
                self._forget()
                new[:] = True
            self._learn(kinds[new], [whole[start[i]:end[i]] for i in first[new]])
        place = np.searchsorted(self.codes, kinds)
        sizes = self.sizes[place][own]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[place][own] - ends[:-1], sizes) + np.arange(ends[-1])]
        borders = np.cumsum([0, *(len(t) + 1 for t in plain)])
        cuts = ends[np.searchsorted(start, borders)]
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in special:
            out[i] = np.array(self.tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, np.uint32)
        return out


_word_ids: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """One cache for each worker process, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path]


def tokenize(docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1, with_ids: bool = False,
             keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Cut each document's token ids, followed by ``end_id``, into pieces of ``max_tokens``.

    A null text is empty. Returns a row per piece: the struct ``row``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, if asked for, the ``ids`` as little-endian 32-bit integers.
    """
    end, step = np.array([end_id], "<u4").tobytes(), 4 * max_tokens

    def compute(texts: pa.Array, rows: pa.StructArray) -> list[pa.Array]:
        out = []
        for found in word_ids(tokenizer).encode([t or b"" for t in texts.to_pylist()]):
            ids = found.astype("<u4").tobytes() + end
            parts = [ids[at:at + step] for at in range(0, len(ids), step)]
            out.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p), "ids": p if with_ids else None} for p in parts])
        kind = pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]))
        return [pa.array(out, kind)]

    found = map_texts(docs, compute, "pieces array<struct<length: long, ids_crc32: long, ids: binary>>",
                      docs.columns if keep is None else keep, text)
    rows = found.select("row", F.posexplode("pieces").alias("piece", "p"))
    return rows.select("row", "piece", (F.col("piece").cast("long") * max_tokens).alias("start"), "p.length",
                       "p.ids_crc32", *(["p.ids"] if with_ids else []))


class Bins:
    """Bins under construction; finds the fullest one that still takes a document."""

    def __init__(self, capacity: int, bins: list[list[int]], sizes: list[int]) -> None:
        self.capacity, self.sizes, self.bins = capacity, sizes, [list(b) for b in bins]
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set if a bin with r tokens of room exists
        for k, own in enumerate(self.bins):
            self._put(k, capacity - sum(sizes[i] for i in own))

    def _put(self, k: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(k)
        self.rooms |= 1 << room

    def add(self, item: int) -> None:
        size = self.sizes[item]
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = self.by_room[room]
            k = own.pop()
            if not own:
                self.rooms ^= 1 << room
        else:
            room, k = self.capacity, len(self.bins)
            self.bins.append([])
        self.bins[k].append(item)
        self._put(k, room - size)


def best_fit(sizes: list[int], capacity: int, items: list[int], bins: list[list[int]] = ()) -> list[list[int]]:
    """Add ``items`` to ``bins`` in the order given, each where the least room is left over."""
    out = Bins(capacity, bins, sizes)
    for i in items:
        out.add(i)
    return out.bins


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> float:
    """Mean squared fill: prefers few bins, and among as many bins the more unequal ones."""
    return sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins) / max(len(bins), 1)


def crossover(first: list[list[int]], second: list[list[int]], sizes: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """Inject well-filled bins of ``second`` into ``first`` and re-place what they displace."""
    full = [b for b in second if sum(sizes[i] for i in b) >= 0.995 * capacity and rng.random() < 0.5]
    taken = {i for b in full for i in b}
    whole, displaced = [], []
    for b in first:
        if taken.isdisjoint(b):
            whole.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    # A few of the emptiest bins are opened again, or the displaced would only refill their own.
    whole.sort(key=lambda b: sum(sizes[i] for i in b))
    opened = max(1, len(whole) // 50)
    displaced += [i for b in whole[:opened] for i in b]
    displaced.sort(key=sizes.__getitem__, reverse=True)
    return best_fit(sizes, capacity, displaced, full + whole[opened:])


def evolve(sizes: list[int], capacity: int, generations: int = 6, islands: int = 2, seed: int = 0) -> list[list[int]]:
    """Pack one island's documents: ``islands`` small populations that exchange their best."""
    rng, order = random.Random(seed), sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
    least = max(math.ceil(sum(sizes) / capacity), sum(s > capacity / 2 for s in sizes))
    groups = []
    for island in range(islands):
        shuffled = sorted(order, key=lambda i: -sizes[i] * rng.uniform(0.9, 1.0))
        groups.append([best_fit(sizes, capacity, order), best_fit(sizes, capacity, shuffled)])
    score = lambda bins: (-len(bins), fitness(bins, sizes, capacity))
    for _ in range(generations):
        if min(len(b) for g in groups for b in g) == least:
            break
        for g in groups:
            child = crossover(g[0], g[1], sizes, capacity, rng)
            g[:] = sorted([*g, child], key=score, reverse=True)[:2]
        best = [g[0] for g in groups]
        for k, g in enumerate(groups):
            g[1] = best[k - 1] if len(groups) > 1 else g[1]
    return max((g[0] for g in groups), key=score)


def pack(pieces: DataFrame, max_tokens: int = 4096, island_size: int = 8_192, well_filled: float = 0.998) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``max_tokens``.

    Full pieces are sequences of their own. Each round splits the open pieces into islands of
    about ``island_size``; it settles sequences filled to ``well_filled`` and sends the rest on.
    The last round, when one island takes all or the rest stops shrinking, settles everything.
    """
    table = materialize(pieces.withColumn("__key", F.monotonically_increasing_id()), "pieces")
    columns = table.columns[:-1]
    full = F.col("length") >= max_tokens
    settled = [table.where(full).select(*columns, F.col("__key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    rest, before, level = table.where(~full).select(F.col("__key").alias("key"), "length"), None, 0
    placed = []
    while True:
        count = rest.count()
        islands = math.ceil(count / island_size)
        last = islands <= 1 or (before is not None and count > 0.8 * before)
        level += 1
        done = materialize(_one_round(rest, max(islands, 1), max_tokens, 0 if last else well_filled, level), "packed")
        placed.append(done.where("sequence_id is not null"))
        if last:
            break
        rest, before = done.where("sequence_id is null").select("key", "length"), count
    where = placed[0]
    for more in placed[1:]:
        where = where.union(more)
    joined = table.join(where.select(F.col("key").alias("__key"), "sequence_id", "offset"), "__key")
    return joined.select(*columns, "sequence_id", "offset").union(settled[0])


def _one_round(rest: DataFrame, islands: int, capacity: int, well_filled: float, level: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        sizes, island = table["length"].to_pylist(), table["island"][0].as_py()
        sequence, offset = [None] * len(sizes), [None] * len(sizes)
        bins = evolve(sizes, capacity, seed=island)
        for k, own in enumerate(bins):
            if sum(sizes[i] for i in own) >= well_filled * capacity:
                at = 0
                for i in own:
                    # Negative, so that they never meet the ids of full pieces.
                    sequence[i], offset[i] = -((level << 56) + (island << 24) + k) - 1, at
                    at += sizes[i]
        return pa.table({"key": table["key"], "length": table["length"],
                         "sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())})

    island = F.pmod(F.xxhash64("key", F.lit(level)), F.lit(islands))
    return rest.withColumn("island", island).groupBy("island").applyInArrow(
        run, "key long, length long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 4096) -> DataFrame:
    """Tokenise documents and say where in which sequence each of their pieces stands."""
    return pack(tokenize(docs, tokenizer, max_tokens, keep=["doc_id"]), max_tokens).select(
        "row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
