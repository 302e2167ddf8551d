"""An FM-index over sequences of numbers, searched for many patterns at once.

The Burrows-Wheeler transform lies in a wavelet matrix: one bit per symbol and
level, in 64-bit words with a running count.  Suffixes are sorted by their first
``depth`` symbols, which is enough for matches of up to that length.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit string with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
        self.words = packed
        self.before = np.zeros(len(packed), dtype=np.int32)
        np.cumsum(np.bitwise_count(packed[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, low = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << low) - np.uint64(1)))


class FmIndex:
    """``symbols``: numbers from 1; 0 ends each text, and no pattern holds it."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.suffixes, self.rank, self.ranked = self._sorted(symbols, depth)
        last = np.roll(symbols, 1)[self.suffixes]
        most = int(symbols.max(initial=1))
        self.levels, self.zeros = [], []
        for level in reversed(range(most.bit_length())):
            ones = (last >> level & 1).astype(bool)
            self.levels.append((level, _Bits(ones)))
            self.zeros.append(len(ones) - int(ones.sum()))
            last = np.concatenate([last[~ones], last[ones]])
        counts = np.bincount(symbols, minlength=most + 1)
        every = np.arange(most + 1)
        self.shift = np.cumsum(counts) - counts - self._trace(every, np.zeros(most + 1, dtype=np.int64))

    @staticmethod
    def _sorted(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Suffixes in order, and each place's rank by its first ``ranked`` symbols, at least half of ``depth``."""
        rank, known, n = symbols.astype(np.int64), 1, len(symbols)
        before = rank, known
        while True:
            key = rank << 32
            if known < depth:
                key[:n - known] |= rank[known:] + 1
            order = np.argsort(key, kind="stable")
            if known >= depth:
                return order, *before
            ordered = key[order]
            new = np.zeros(n, dtype=np.int64)
            new[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
            before = rank, known
            rank, known = new, 2 * known

    def _trace(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for (level, bits), zeros in zip(self.levels, self.zeros):
            ones = bits.ones(at)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A bound of each pattern's suffix range after one more symbol to its left."""
        return self.shift[symbols] + self._trace(symbols, at)

    def groups(self, length: int) -> np.ndarray:
        """For each suffix, in order, the number of its group: those with the same first symbols."""
        later = np.minimum(self.suffixes + length - self.ranked, len(self.rank) - 1)
        first, last = self.rank[self.suffixes], self.rank[later]
        return np.cumsum(np.append(False, (first[1:] != first[:-1]) | (last[1:] != last[:-1])))

    def windows(self, text: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                length: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes' groups, and the group of each window of ``length`` symbols.

        ``counts`` windows begin from each start on; all of them must occur in the index.

        Matching statistics from right to left: the last window of a run takes a full backward search.
        Each further one takes one step, to a match one symbol longer than needed, and gives up its
        last symbol by going to the group of that match.
        """
        group = self.groups(length)
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        out, ends = np.empty(counts.sum(), dtype=np.int64), np.cumsum(counts)
        low = np.zeros(len(starts), dtype=np.int64)
        for i in reversed(range(length)):
            low = self.extend(text[starts + counts - 1 + i], low)
        out[ends - 1] = group[low]
        runs = np.arange(len(starts))
        for step in range(1, int(counts.max(initial=0))):
            runs = runs[counts[runs] > step]
            at = first[out[ends[runs] - step]]
            out[ends[runs] - 1 - step] = group[self.extend(text[starts[runs] + counts[runs] - 1 - step], at)]
        return group, out
