"""An index of word codes that finds and locates phrases by backward search.

The index keeps the Burrows-Wheeler transform of a shard's words in a wavelet
matrix, whose ranks step from the occurrences of a phrase to those of the
phrase with one more word in front. Only every ``STEP``-th suffix keeps its
place; from any other, the same steps lead back to one that does.
"""

from __future__ import annotations

import numpy as np

#: Words between two suffixes whose places are kept.
STEP = 16


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Places of all suffixes in lexicographic order; the last code must occur once, as the least.

    Suffixes are first sorted by as many codes as fit into 62 bits. Those that
    agree are sorted again by the ranks that follow, twice as far each time.
    """
    n = len(codes)
    bits = max(1, int(codes.max()).bit_length())
    reach = max(1, 62 // bits)
    wide = np.concatenate([codes.astype(np.int64), np.zeros(reach, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(reach):
        key = (key << bits) | wide[i:i + n]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n, np.int64)
    starts = np.flatnonzero(new)
    group = np.repeat(starts, np.diff(np.append(starts, n)))
    rank[order] = group
    open_ = np.flatnonzero(~new | ~np.append(new[1:], True))
    while len(open_):
        at, own = order[open_], group[open_]
        key = own * (n + 1) + rank[np.minimum(at + reach, n - 1)] + 1
        turn = np.argsort(key)
        at, key = at[turn], key[turn]
        order[open_] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        starts = np.flatnonzero(new)
        group[open_] = np.repeat(open_[starts], np.diff(np.append(starts, len(at))))
        rank[at] = group[open_]
        open_ = open_[~new | ~np.append(new[1:], True)]
        reach *= 2
    return order


class _Bits:
    """A row of bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def ones(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)

    def at(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class PhraseIndex:
    """An index of ``codes``, which are 1 or more."""

    def __init__(self, codes: np.ndarray, step: int = STEP) -> None:
        codes = np.append(codes, 0)
        order = suffix_order(codes)
        kept = order % step == 0
        self.kept, self.places = _Bits(kept), order[kept]
        last = codes[order - 1]
        size = int(codes.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=size))])
        self.levels = []
        for level in reversed(range(max(1, (size - 1).bit_length()))):
            one = (last >> level & 1).astype(bool)
            zeros = last[~one]
            self.levels.append((level, _Bits(one), len(zeros)))
            last = np.concatenate([zeros, last[one]])
        self.start = np.zeros(size, np.int64)
        self.start = self._down(np.arange(size), np.zeros(size, np.int64))

    def _down(self, codes: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Where place ``i`` stands among equal codes at the bottom of the matrix."""
        for level, bits, zeros in self.levels:
            ones = bits.ones(i)
            i = np.where(codes >> level & 1, zeros + ones, i - ones)
        return i

    def _before(self, i: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one word earlier than row ``i``."""
        code = np.zeros_like(i)
        for _, bits, zeros in self.levels:
            one, ones = bits.at(i), bits.ones(i)
            code = code << 1 | one
            i = np.where(one, zeros + ones, i - ones)
        return self.first[code] + i - self.start[code]

    def search(self, codes: np.ndarray, starts: np.ndarray, length: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of ``length`` codes at ``starts``: number of the phrase and place, per occurrence."""
        phrase = np.arange(len(starts))
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self.first[-1])
        for i in reversed(range(length)):
            code = codes[starts[phrase] + i]
            known = code < len(self.start)
            phrase, code, low, high = phrase[known], code[known], low[known], high[known]
            shift = self.first[code] - self.start[code]
            low, high = shift + self._down(code, low), shift + self._down(code, high)
            some = low < high
            phrase, low, high = phrase[some], low[some], high[some]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(phrase, count), self._locate(row)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Places of the suffixes in ``rows``."""
        out = np.zeros(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            kept = self.kept.at(rows) == 1
            out[left[kept]] = self.places[self.kept.ones(rows[kept])] + steps
            left, rows = left[~kept], self._before(rows[~kept])
            steps += 1
        return out
