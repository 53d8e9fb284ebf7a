import math
import os
import random

import numpy as np
from tokenizers import Tokenizer

from orderflow.llm.packing import WordIds, best_fit, crossover, evolve, pack, tokenize
from orderflow.llm.shingles import find_words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cached_ids_equal_the_tokenizer_s():
    texts = ["Hello, World! It's 3.5% of <|endoftext|> and <|ENDOFTEXT|>.", "naïve É́ Ünï,, a.b.  x y 東京!", "don't?! (no) é.", ""]
    cache, own = WordIds(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for batch in (texts[:2], texts, texts[::-1]):
        ids = cache.encode([t.encode() for t in batch])
        assert [x.tolist() for x in ids] == [own.encode(t, add_special_tokens=False).ids for t in batch]


def test_pieces_fill_sequences_without_gaps(odd_docs):
    own = Tokenizer.from_file(TOKENIZER)
    for docs in (odd_docs, odd_docs.limit(0)):
        pieces = tokenize(docs, TOKENIZER, max_tokens=64, with_ids=True)
        rows = pack(pieces, max_tokens=64).select("row.doc_id", "row.text", "piece", "start", "length", "ids", "sequence_id", "offset").collect()
        sequences, texts = {}, {}
        for r in rows:
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
            texts.setdefault(r.text, []).append((r.piece, bytes(r.ids)))
        for own_pieces in sequences.values():
            ends = 0
            for offset, length in sorted(own_pieces):
                assert offset == ends
                ends += length
            assert ends <= 64
        for text, parts in texts.items():
            if text != "one":  # repeated row
                ids = np.frombuffer(b"".join(p for _, p in sorted(parts)), "<u4").tolist()
                assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 1]


def test_islands_reach_the_bound(spark):
    rng = random.Random(2)
    sizes = [min(99, int(rng.expovariate(1 / 30)) + 1) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "id long, length long")
    packed = pack(pieces, max_tokens=100, island_size=500)
    assert packed.count() == 3000 and packed.select("id").distinct().count() == 3000
    assert packed.select("sequence_id").distinct().count() <= math.ceil(sum(sizes) / 100) + 2


def test_crossover_keeps_every_document_once():
    rng = random.Random(3)
    sizes = [rng.randint(1, 60) for _ in range(200)]
    first = best_fit(sizes, 100, list(range(200)))
    second = best_fit(sizes, 100, sorted(range(200), key=lambda i: -sizes[i]))
    for bins in (crossover(first, second, sizes, 100, rng), evolve(sizes, 100)):
        assert sorted(i for b in bins for i in b) == list(range(200))
        assert all(sum(sizes[i] for i in b) <= 100 for b in bins)


def test_a_word_longer_than_a_slice_stays_whole():
    # Made-up text without white space, in characters of three bytes.
    text = "東京" * 200_000
    for whole in (text, f"a {text} b {text}"):
        data = whole.encode()
        codes, start, end = find_words(np.frombuffer(data, np.uint8))
        assert [data[a:b].decode() for a, b in zip(start, end)] == whole.split()
        assert len(set(codes.tolist())) == len(set(whole.split()))
    own = Tokenizer.from_file(TOKENIZER)
    assert WordIds(TOKENIZER).encode([text.encode()])[0].tolist() == own.encode(text, add_special_tokens=False).ids
