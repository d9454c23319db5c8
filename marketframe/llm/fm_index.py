"""A compressed full-text index over sequences of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts any symbol before any position, from one bit per symbol and level.

    The levels are laid out as a wavelet matrix: each level keeps one bit of
    every symbol, in packed words with running counts, and hands the symbols on
    with the zeros first.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in range(int(symbols.max()).bit_length() - 1, -1, -1):
            bits = (symbols >> shift) & 1
            packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
            packed[:(len(bits) + 7) // 8] = np.packbits(bits.astype(np.uint8), bitorder="little")
            words = packed.view(np.uint64)
            counts = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)].astype(np.int32)
            self.levels.append((shift, words, counts, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where each position ends up below its symbol; differences count the symbol between two positions."""
        for shift, words, counts, zeros in self.levels:
            word, bit = positions >> 6, (positions & 63).astype(np.uint64)
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            ones = counts[word] + np.bitwise_count(below)
            positions = np.where((symbols >> shift) & 1, zeros + ones, positions - ones)
        return positions


class FmIndex:
    """Index of a text of non-negative numbers for patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.suffixes = text, order_suffixes(text, depth)
        self.tree = WaveletTree(text[self.suffixes - 1])
        smaller = np.r_[0, np.cumsum(np.bincount(text))][:-1]
        symbols = np.arange(len(smaller))
        self.base = smaller - self.tree.descend(symbols, np.zeros(len(symbols), np.int64))

    def matches(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranges in ``suffixes`` that begin like the text at each start, for ``length`` symbols.

        The search reads each pattern backwards and narrows its range symbol by
        symbol.  A pattern that is down to one occurrence is not searched on: its
        matching statistic, the longest stretch found elsewhere, is below
        ``length``.  For such patterns the range is empty.
        """
        low, high = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        a, b = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text))
        for back in range(length - 1, -1, -1):
            symbols = self.text[starts[active] + back]
            base = self.base[symbols]
            a, b = base + self.tree.descend(symbols, a), base + self.tree.descend(symbols, b)
            several = b - a > 1
            active, a, b = active[several], a[several], b[several]
        low[active], high[active] = a, b
        return low, high


def order_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` symbols at least."""
    bits = int(text.max() + 1).bit_length()
    reach = max(min(62 // bits, depth), 1)
    padded = np.r_[text, np.zeros(reach, text.dtype)]
    key = np.zeros(len(text), np.int64)
    for i in range(reach):
        key = key << bits | padded[i:i + len(text)]
    while True:
        order = np.argsort(key)
        if reach >= depth:
            return order
        rank = np.zeros(len(text) + reach, np.int64)
        rank[order] = np.r_[1, np.cumsum(np.diff(key[order]) != 0) + 1]
        key = rank[:len(text)] << 32 | rank[reach:]
        reach *= 2
