"""Counting and finding characters by class, with a wavelet matrix over a text's bytes.

Every byte has a class, a small number. The matrix keeps one row of bits for each bit of the classes;
below a row, bytes are dealt by their bit, those with 0 first. How many bytes of a class stand before
a place (its rank) is then read off with one lookup a row, and the place where a count is reached is
found by bisection on ranks.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Bytes of a UTF-8 text by what starts there: nothing (later bytes of a character), a character
#: only, a word, a line whose first character is white space, or a line and a word.
REST, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
CLASS_BITS = 3

#: Units that a text can be counted in, and the classes of bytes at which one starts.
UNITS = {"character": (CHARACTER, WORD, LINE, LINE_AND_WORD), "word": (WORD, LINE_AND_WORD), "line": (LINE, LINE_AND_WORD)}

_BYTE = np.arange(256)
_SPACE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 texts that stand one after the other from ``offsets`` on."""
    space, first = _SPACE[data], np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[: len(data)]
    after_space, after_break = first.copy(), first.copy()
    after_space[1:] |= space[:-1]
    after_break[1:] |= data[:-1] == 0x0A
    word = after_space & ~space
    classes = np.where(word, WORD, CHARACTER)
    classes[after_break] = np.where(word[after_break], LINE_AND_WORD, LINE)
    classes[(data & 0xC0) == 0x80] = REST
    return classes.astype(np.uint8)


class _Bits:
    """A row of bits that counts the ones before any place: 64 bits a word, and a sum for each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.sums = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.sums[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks over a sequence of classes below ``2**bits``."""

    def __init__(self, classes: np.ndarray, bits: int = CLASS_BITS) -> None:
        self.length, self.rows, self.zeros = len(classes), [], []
        for bit in range(bits - 1, -1, -1):
            ones = (classes >> bit & 1).astype(bool)
            self.rows.append(_Bits(ones))
            self.zeros.append(self.length - int(np.count_nonzero(ones)))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, places: np.ndarray) -> np.ndarray:
        """How many entries of class ``kind`` stand before each place."""
        start, places = np.zeros(1, np.int64), np.asarray(places, np.int64)
        for row, zeros, bit in zip(self.rows, self.zeros, range(len(self.rows) - 1, -1, -1)):
            if kind >> bit & 1:
                start, places = zeros + row.ones(start), zeros + row.ones(places)
            else:
                start, places = start - row.ones(start), places - row.ones(places)
        return places - start

    def count(self, kinds: Iterable[int], places: np.ndarray) -> np.ndarray:
        """How many entries of any of ``kinds`` stand before each place."""
        return sum(self.rank(kind, places) for kind in kinds)

    def last_with(self, kinds: Iterable[int], counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The last places between ``low`` and ``high`` with no more than ``counts`` entries of
        ``kinds`` before them."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.count(kinds, middle) <= counts
            low, high = np.where(open_ & fits, middle, low), np.where(open_ & ~fits, middle - 1, high)
        return low
