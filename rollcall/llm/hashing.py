"""Hashes of the words and character n-grams of many texts at once, in numpy.

A text's bytes are summed with position weights ``BASE**i`` (modulo 2**64). The hash of any
stretch of bytes is then the difference of two running sums, shifted back to position 0 by the
inverse of ``BASE``, so that equal stretches hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
SPACE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
_VALUE = np.random.default_rng(1).integers(1, 2**64, 256, dtype=np.uint64)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]  # ASCII letters in either case


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of at most ``max_bytes``; a longer text comes alone. Nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


class HashedTexts:
    """Running hash sums over the bytes of a slice of texts, letters A-Z counting as a-z."""

    _power = _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, texts: pa.Array) -> None:
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        data = texts.buffers()[2]
        size = int(offsets[-1] - offsets[0])
        self.bytes = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        if size >= len(HashedTexts._power):
            for name, factor in (("_power", BASE), ("_inverse", pow(BASE, -1, 2**64))):
                factors = np.full(size + 1, factor, np.uint64)
                factors[0] = 1
                setattr(HashedTexts, name, np.cumprod(factors, dtype=np.uint64))
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUE[self.bytes] * self._power[:size], out=self.sums[1:])
        self.solid = ~SPACE[self.bytes]

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to its end."""
        return (self.sums[ends] - self.sums[starts]) * self._inverse[starts]

    def _word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends: runs without white space, within one text."""
        size = len(self.bytes)
        edge = np.zeros(size + 1, bool)
        edge[self.offsets] = True
        begins, finishes = edge[:size].copy(), edge[1:].copy()
        begins[1:] |= ~self.solid[:-1]
        finishes[:-1] |= ~self.solid[1:]
        return np.flatnonzero(self.solid & begins), np.flatnonzero(self.solid & finishes) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words, and each text's first word among them, followed by the number of
        all words."""
        starts, ends = self._word_bounds()
        return mix(self.stretches(starts, ends)), np.searchsorted(starts, self.offsets)

    def blank_repeats(self) -> None:
        """Treat each word that repeats the word before it as white space."""
        starts, ends = self._word_bounds()
        words = self.stretches(starts, ends)
        again = np.flatnonzero(words[1:] == words[:-1]) + 1
        steps = np.zeros(len(self.bytes) + 1, np.int8)
        steps[starts[again]] += 1
        steps[ends[again]] -= 1
        self.solid &= np.cumsum(steps[:-1], dtype=np.int8) == 0

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all stretches of ``n`` bytes with white space at their ends at most, and each
        text's first one among them, followed by the number of all."""
        size = len(self.bytes)
        if size < n:
            return np.zeros(0, np.uint64), np.zeros(len(self.offsets), np.int64)
        gaps = np.concatenate([[0], np.cumsum(~self.solid, dtype=np.int32)])
        inner = gaps[n - 1 : size] == gaps[1 : size - n + 2]
        first = np.zeros(size + 1, np.int32)
        first[self.offsets[1:-1]] = 1
        text = np.cumsum(first[:size], dtype=np.int32)
        starts = np.flatnonzero(inner & (text[: size - n + 1] == text[n - 1 :]))
        return self.stretches(starts, starts + n), np.searchsorted(starts, self.offsets)
