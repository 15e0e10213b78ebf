"""A full-text index over integer symbols: count and locate many patterns at once.

The Burrows-Wheeler transform of the text is kept in a wavelet matrix, whose
ranks drive backward search.  Positions of occurrences come from a sample of
the suffix array.  All methods work on whole arrays of patterns or rows.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 32


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling.  Zeros are separators, each smaller than the next zero."""
    n = len(text)
    zeros = np.cumsum(text == 0)
    rank = np.where(text == 0, zeros - 1, text.astype(np.int64) + zeros[-1])
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (max(int(rank.max()), n) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if new.max() == n - 1:
            return order
        rank, width = new, width * 2


class FMIndex:
    """Index of ``text``, whose symbols are positive and whose runs end with a zero."""

    def __init__(self, text: np.ndarray) -> None:
        self.n = len(text)
        order = suffix_array(text)
        last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))])
        self.sampled = (last == 0) | (order % SAMPLE_EVERY == 0)
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.bits = max(int(text.max()).bit_length(), 1)
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (last >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(self.n - int(self.ones[-1][-1]))
            last = np.concatenate([last[bit == 0], last[bit == 1]])

    def _before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Suffixes that begin with ``symbol`` followed by one of the first ``row`` suffixes, and all smaller ones."""
        first = np.zeros_like(row)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            bit = ((symbol >> level) & 1).astype(bool)
            row = np.where(bit, zeros + ones[row], row - ones[row])
            first = np.where(bit, zeros + ones[first], first - ones[first])
        return self.smaller[symbol] + row - first

    def _preceding(self, row: np.ndarray) -> np.ndarray:
        """The symbol before each suffix."""
        symbol = np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[row + 1] - ones[row]
            symbol = symbol * 2 + bit
            row = np.where(bit == 1, zeros + ones[row], row - ones[row])
        return symbol

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``low:high`` of the suffixes that begin with each pattern (right-aligned in its array row)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n)
        width = patterns.shape[1]
        for k in range(1, width + 1):
            live = np.flatnonzero((lengths >= k) & (low < high))
            symbol = patterns[live, width - k]
            known = symbol < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = self._before(symbol, low[live]), self._before(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the text of the suffixes in ``rows``: step back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        live = np.flatnonzero(~self.sampled[rows])
        while len(live):
            rows[live] = self._before(self._preceding(rows[live]), rows[live])
            steps[live] += 1
            live = live[~self.sampled[rows[live]]]
        return self.samples[self.sample_rank[rows]] + steps
