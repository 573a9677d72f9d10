"""Texts of an Arrow column as one byte array: words, word hashes and shingles without a loop per word.

A word is a run of bytes other than space and U+0009 to U+000D.  Letters A to Z count as a to z.
Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93
_WORD = (1 << 64) - 1

_solid = np.ones(256, bool)
_solid[[32, *range(9, 14)]] = False
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_codes = mix(np.arange(1, 257, dtype=np.uint64))[_lower]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the n + 1 offsets between them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each; a longer text is a range of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, and text number of every word."""
    solid = _solid[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edge = offsets[offsets < len(data)]
    first[edge] = solid[edge]
    edge = offsets[offsets > 0] - 1
    last[edge] = solid[edge]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


class Hasher:
    """Word hashes of byte arrays; keeps the powers that they all need."""

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, np.uint64)

    def words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per word, from a running sum of byte codes times powers of an odd base."""
        n = len(data) + 1
        if len(self._up) < n:
            n = max(n, CHUNK_BYTES + 1)
            self._up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE, np.uint64)], dtype=np.uint64)
            down = np.uint64(pow(_BASE, -1, 1 << 64))
            self._down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, down, np.uint64)], dtype=np.uint64)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_codes[data] * self._up[: len(data)], out=total[1:])
        return mix((total[end] - total[start]) * self._down[start])


def shingle_hashes(words: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of texts with ``count`` words each, and n + 1 offsets.

    A text of one to four words has one shingle, its whole word sequence; one without words has none.
    """
    number = np.where(count >= SHINGLE, count - SHINGLE + 1, (count > 0).astype(count.dtype))
    offsets = np.r_[0, np.cumsum(number)]
    first = np.r_[0, np.cumsum(count)][:-1]
    at = np.repeat(first - offsets[:-1], number) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(count, SHINGLE), number)
    padded = np.r_[words, np.zeros(SHINGLE, np.uint64)]
    h = length.astype(np.uint64)
    for k in range(SHINGLE):
        part = padded[at + k] * np.uint64(pow(_STEP, k + 1, 1 << 64))
        h = h + np.where(length > k, part, np.uint64(0))
    return mix(h), offsets


def shingle_sets(column: pa.Array, hasher: Hasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text in turn."""
    data, offsets = utf8(column)
    for lo, hi in chunks(offsets):
        part = data[offsets[lo] : offsets[hi]]
        own = offsets[lo : hi + 1] - offsets[lo]
        start, end, text = word_spans(part, own)
        hashes, at = shingle_hashes(hasher.words(part, start, end), np.bincount(text, minlength=hi - lo))
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            s = np.sort(hashes[a:b])
            yield s[np.r_[True, s[1:] != s[:-1]]] if len(s) > 1 else s
