"""A full-text index of a sequence of symbols that finds phrases by backward search.

The index holds the sequence's Burrows-Wheeler transform as a wavelet matrix,
whose rank queries narrow a phrase's interval of suffixes one symbol at a
time, for all phrases at once. Text positions are kept for every eighth place
and for the start of each stretch; the others are reached by walking back.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes; each 0 ends a stretch and differs from all others."""
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols.astype(np.int64) + breaks.sum())
    width = 1
    while True:
        ahead = np.zeros(len(rank), dtype=np.int64)
        ahead[:-width] = rank[width:] + 1
        ahead[breaks] = 0
        pair = rank * (int(rank.max(initial=0)) + 2) + ahead
        order = np.argsort(pair, kind="stable")
        new = np.ones(len(order), dtype=np.int64)
        new[1:] = pair[order[1:]] != pair[order[:-1]]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all() or width >= len(rank):
            return order
        width *= 2


class PhraseIndex:
    """Finds where phrases of positive symbols occur in ``symbols``, which ends with a 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self._before = symbols[order - 1]
        top = int(symbols.max(initial=0))
        self._smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self._levels: list[tuple[int, np.ndarray, int]] = []
        column = self._before
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (column >> bit) & 1
            zeros_before = np.concatenate([[0], np.cumsum(1 - ones)]).astype(np.int32)
            self._levels.append((bit, zeros_before, int(zeros_before[-1])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self._start = self._walk(np.arange(top + 1), np.zeros(top + 1, dtype=np.int64))
        sampled = (order % SAMPLE_EVERY == 0) | (self._before == 0)
        self._position = np.where(sampled, order, -1)

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros_before, zeros in self._levels:
            left = zeros_before[at]
            at = np.where((symbol >> bit) & 1, zeros + at - left, left)
        return at

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes begin that put ``symbol`` before the suffixes from ``at`` on."""
        return self._smaller[symbol] + self._walk(symbol, at) - self._start[symbol]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of every occurrence; row k of ``phrases`` has ``lengths[k]`` symbols."""
        known = (phrases < len(self._start)) | (np.arange(phrases.shape[1]) >= lengths[:, None])
        alive = np.flatnonzero(known.all(axis=1))
        low = np.zeros(len(alive), dtype=np.int64)
        high = np.full(len(alive), len(self._before), dtype=np.int64)
        found = []
        for done in range(phrases.shape[1] + 1):
            ended = lengths[alive] == done
            found.append((alive[ended], low[ended], high[ended]))
            alive, low, high = alive[~ended], low[~ended], high[~ended]
            if not len(alive):
                break
            symbol = phrases[alive, lengths[alive] - 1 - done]
            low, high = self._step(symbol, low), self._step(symbol, high)
            left = low < high
            alive, low, high = alive[left], low[left], high[left]
        number, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(number, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        position, steps = np.empty(len(rows), dtype=np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            known = self._position[rows]
            done = known >= 0
            position[waiting[done]] = known[done] + steps
            waiting, rows = waiting[~done], rows[~done]
            rows = self._step(self._before[rows], rows)
            steps += 1
        return position
