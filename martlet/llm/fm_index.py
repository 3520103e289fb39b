"""A full-text index of a sequence of symbols: suffix array, wavelet tree, backward search."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, by prefix doubling.

    Symbol 0 parts passages; every 0 counts as a symbol of its own, smaller than the
    next, so comparisons end there."""
    n = len(symbols)
    parts = symbols == 0
    rank = np.where(parts, np.cumsum(parts) - 1, symbols + int(parts.sum())).astype(np.int64)
    reach = 1
    while True:
        later = np.zeros(n, np.int64)
        later[: n - reach] = rank[reach:] + 1
        key = rank * (int(later.max(initial=0)) + 1) + later
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all() or reach >= n:
            return order
        reach = min(2 * reach, n)


class WaveletTree:
    """Counts a symbol within any prefix of a sequence in one step per bit of the alphabet.

    Each level keeps one bit of every symbol, with the symbols of zero bits moved to the front."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before each ``end``."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Finds phrases in ``symbols``, passages of symbols from 1 with a 0 after each.

    Every ``sample``-th suffix position is kept, and those at the start of a passage."""

    def __init__(self, symbols: np.ndarray, largest: int, sample: int = 8):
        order = suffix_array(symbols)
        self.size = len(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last, largest)
        self.first = np.searchsorted(np.sort(symbols), np.arange(largest + 2))
        begins = np.ones(self.size, bool)
        begins[1:] = symbols[:-1] == 0
        self.sampled = (order % sample == 0) | begins[order]
        self.positions = order[self.sampled]
        self.number = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence.

        A row of ``phrases`` holds a phrase flush right, with -1 before it."""
        left, right = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            going = alive[symbol >= 0]
            symbol = symbol[symbol >= 0]
            left[going] = self.first[symbol] + self.tree.rank(symbol, left[going])
            right[going] = self.first[symbol] + self.tree.rank(symbol, right[going])
            alive = going[left[going] < right[going]]
        count = np.maximum(right - left, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.repeat(left - (np.cumsum(count) - count), count) + np.arange(len(phrase))
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Step back through the text to the next sampled position."""
        steps = np.zeros(len(row), np.int64)
        while len(going := np.flatnonzero(~self.sampled[row])):
            symbol = self.last[row[going]]
            row[going] = self.first[symbol] + self.tree.rank(symbol, row[going])
            steps[going] += 1
        return self.positions[self.number[row]] + steps
