"""FM-index over sequences of word numbers: find and locate phrases by backward search."""

from __future__ import annotations

import numpy as np

#: Every so many words of a stretch the suffix position is kept.
SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by prefix doubling.

    Zeros separate stretches; each counts as a symbol of its own, by position, so
    that no comparison goes beyond it. The last symbol must be zero.
    """
    n = len(symbols)
    breaks = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(breaks)
    rank[breaks] = np.arange(len(breaks))
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (max(int(rank.max()), n) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        steps = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = steps
        if steps[-1] == n - 1:
            return order
        width *= 2


class WaveletRanks:
    """How often a symbol occurs before a place, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self._levels = []
        for digit in reversed(range(max(int(largest).bit_length(), 1))):
            ones = (symbols >> digit) & 1 == 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int64)
            self._levels.append((digit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for digit, ones, zeros in self._levels:
            one = (symbol >> digit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - start


class FMIndex:
    """Index of stretches of positive symbols; every stretch is followed by a zero."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        order = suffix_array(symbols)
        self._last = symbols[order - 1].astype(np.int64)
        self._ranks = WaveletRanks(self._last, largest)
        counts = np.bincount(symbols, minlength=largest + 1)
        self._first = np.cumsum(counts) - counts
        # Starts of stretches are always sampled: no walk back crosses a separator.
        places = np.arange(len(symbols))
        after_break = np.concatenate([[True], symbols[:-1] == 0])
        starts = np.maximum.accumulate(np.where(after_break, places, 0))
        self._sampled = np.where((places - starts) % SAMPLE_EVERY == 0, places, -1)[order]

    def _step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._first[symbol] + self._ranks.rank(symbol, place)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases: one per row, read up to its length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self._last), np.int64)
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((lengths > column) & (low < high))
            symbol = phrases[active, column]
            low[active], high[active] = self._step(symbol, low[active]), self._step(symbol, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk back to a sampled one and add the steps."""
        found = np.full(len(rows), -1, np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            known = self._sampled[rows]
            done = known >= 0
            found[pending[done]] = known[done] + steps
            pending, rows = pending[~done], rows[~done]
            rows = self._step(self._last[rows], rows)
            steps += 1
        return found
