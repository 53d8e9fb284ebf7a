"""Word shingles of whole texts as hashes, computed over Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(11)
#: A random 64-bit value for each byte; A-Z share those of a-z. White space ends words.
VALUES = _rng.integers(1, 1 << 63, 256, np.uint64)
VALUES[65:91] = VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit over the whole 64-bit number."""
    x = x ^ (x >> np.uint64(33))
    x = x * _M1
    x = x ^ (x >> np.uint64(33))
    x = x * _M2
    return x ^ (x >> np.uint64(33))


def _powers(base: int) -> np.ndarray:
    factors = np.full(SLICE_BYTES + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


UP, DOWN = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def _long_word(text: np.ndarray, start: int) -> tuple[np.ndarray, int]:
    """Hash and end of a word that is longer than a slice."""
    total, at = np.zeros(1, np.uint64), start
    while at < len(text):
        part = text[at:at + SLICE_BYTES]
        space = _SPACE[part]
        size = int(np.argmax(space)) if space.any() else len(part)
        total += (VALUES[part[:size]] * UP[:size]).sum(dtype=np.uint64) * np.array([pow(BASE, at - start, 1 << 64)], np.uint64)
        at += size
        if size < len(part):
            break
    return mix(total + np.uint64(at - start)), at


def find_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word; a word is a run of non-white-space bytes."""
    out, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while at < len(text):
        part = text[at:at + SLICE_BYTES]
        space = _SPACE[part]
        if at + len(part) < len(text):  # cut at white space
            if not space.any():
                code, end = _long_word(text, at)
                out.append((code, np.array([at]), np.array([end])))
                at = end
                continue
            cut = len(part) - int(np.argmax(space[::-1]))
            part, space = part[:cut], space[:cut]
        edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
        start, end = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[part] * UP[:len(part)], dtype=np.uint64)])
        code = mix((total[end] - total[start]) * DOWN[start] + (end - start).astype(np.uint64))
        out.append((code, start + at, end + at))
        at += len(part)
    return tuple(np.concatenate(x) for x in zip(*out))


def shingle_set(text: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    words = find_words(text)[0]
    if not len(words):
        return words
    size = min(size, len(words))
    code = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        code = code * np.uint64(BASE) + words[i:len(words) - size + 1 + i]
    return np.unique(mix(code + np.uint64(size)))


def text_bytes(value: pa.Scalar) -> np.ndarray:
    """A binary value's bytes without a copy; none for null."""
    return np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid else np.zeros(0, np.uint8)
