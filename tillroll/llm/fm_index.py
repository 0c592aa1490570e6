"""A word-level FM-index over one shard of texts, built and searched with numpy.

The index holds the Burrows-Wheeler transform of the shard's words as a wavelet
matrix, the first row of each word, and every ``SAMPLE``-th suffix position.
Many phrases are searched at once: each step takes one more word from the end
of every phrase still found and narrows its range of suffixes.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.text import Spans

SAMPLE = 16
FIRST_WORD = 2


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Sorts by the first few words, then doubles the compared length, each time
    sorting only the suffixes that are still tied.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max() + 1).bit_length())
    length = max(1, 62 // bits)
    padded = np.zeros(n + length, np.int64)
    padded[:n] = symbols + 1
    key = np.zeros(n, np.int64)
    for step in range(length):
        key <<= bits
        key |= padded[step:step + n]
    order = np.argsort(key)
    ordered = key[order]
    fresh = np.ones(n, bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    group = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank[order] = group
    alone = fresh & np.append(fresh[1:], True)
    tied = np.flatnonzero(~alone)
    while len(tied):
        at = order[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + length, n)] + 1
        sort = np.argsort(key)
        at, key = at[sort], key[sort]
        order[tied] = at
        fresh = np.ones(len(tied), bool)
        fresh[1:] = key[1:] != key[:-1]
        group = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        rank[at] = group
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        length *= 2
    return order


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.shifts = range(bits - 1, -1, -1)
        self.ones, self.zeros = [], []
        for shift in self.shifts:
            high = ((symbols >> shift) & 1).astype(bool)
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(high, dtype=np.int32, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(symbols) - int(ones[-1]))
            symbols = np.concatenate([symbols[~high], symbols[high]])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where each position lies among its symbol's places in the last level."""
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            before = ones[positions]
            positions = np.where((symbols >> shift) & 1, zeros + before, positions - before)
        return positions

    def symbols_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(positions), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            before = ones[positions]
            bit = ones[positions + 1] - before
            symbols = symbols * 2 + bit
            positions = np.where(bit, zeros + before, positions - before)
        return symbols


class FMIndex:
    """Finds phrases of words, given by their hashes, in the texts of one shard."""

    def __init__(self, words: Spans, hashes: np.ndarray):
        # Each text is followed by a separator (1), which no phrase contains, and
        # the shard ends with a symbol of its own (0), so that steps back are exact.
        self.words, ids = np.unique(hashes, return_inverse=True)
        self.texts = words.offsets[:-1] + np.arange(len(words.counts))
        symbols = np.ones(len(hashes) + len(words.counts) + 1, np.int32)
        symbols[np.arange(len(hashes)) + words.owners()] = ids + FIRST_WORD
        symbols[-1] = 0
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.first = np.searchsorted(symbols[order], np.arange(len(self.words) + FIRST_WORD + 1))
        self.tree = WaveletMatrix(before, int(len(self.words) + FIRST_WORD).bit_length())
        sampled = order % SAMPLE == 0
        self.samples_before = np.append(0, np.cumsum(sampled))
        self.samples = order[sampled]

    def _step(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        start = self.tree.descend(symbols, np.zeros_like(positions))
        return self.first[symbols] + self.tree.descend(symbols, positions) - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences as (phrase, position); ``phrases`` are hashes aligned to the right."""
        if not len(self.words) or not len(phrases):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.words, phrases), len(self.words) - 1)
        used = np.arange(phrases.shape[1]) >= phrases.shape[1] - lengths[:, None]
        live = np.flatnonzero(((self.words[at] == phrases) | ~used).all(axis=1))
        symbols = at + FIRST_WORD
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        for column in range(phrases.shape[1] - 1, -1, -1):
            active = live[used[live, column]]
            if not len(active):
                break
            low[active] = self._step(symbols[active, column], low[active])
            high[active] = self._step(symbols[active, column], high[active])
            live = live[low[live] < high[live]]
        counts = high[live] - low[live]
        rows = np.arange(counts.sum()) + np.repeat(low[live] - np.append(0, np.cumsum(counts)[:-1]), counts)
        return np.repeat(live, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk back through the text to the nearest sampled one."""
        positions = np.zeros(len(rows), np.int64)
        open_rows, steps = np.arange(len(rows)), 0
        while len(open_rows):
            sample = self.samples_before[rows[open_rows]]
            known = self.samples_before[rows[open_rows] + 1] > sample
            positions[open_rows[known]] = self.samples[sample[known]] + steps
            open_rows = open_rows[~known]
            rows[open_rows] = self._step(self.tree.symbols_at(rows[open_rows]), rows[open_rows])
            steps += 1
        return positions

    def word_of(self, positions: np.ndarray) -> np.ndarray:
        """The shard's word number of positions, which also count separators."""
        return positions - np.searchsorted(self.texts, positions, "right") + 1
