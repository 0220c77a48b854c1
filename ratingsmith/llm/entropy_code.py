"""Range asymmetric numeral systems over interleaved lanes of token ids.

One frequency table, the same for all blocks, gives every id a share of
``2 ** SCALE_BITS`` slots. The ids of a block are dealt to its lanes in turn.
All lanes are encoded together, backwards, into one stream of 32-bit words.
The lanes' states at every ``CHECKPOINT_STEPS`` steps are kept with the place
in the stream, so that a decoder can start at any of them.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
LANES = 4096
CHECKPOINT_STEPS = 512

_LOW = np.uint64(1 << 31)
_SHIFT = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Slots for each id: at least one each, in proportion to ``counts``, ``2 ** SCALE_BITS`` in all."""
    total, size = 1 << SCALE_BITS, len(counts)
    if size > total // 2:
        raise ValueError(f"{size} ids do not fit a table of {total} slots")
    share = counts.astype(np.float64) / max(1, counts.sum())
    slots = 1 + np.floor(share * (total - size)).astype(np.int64)
    slots[np.argmax(slots)] += total - slots.sum()
    return slots


class LaneCoder:
    """Encodes and decodes blocks of ids with one frequency table."""

    def __init__(self, slots: np.ndarray):
        self._size = slots.astype(np.uint64)
        self._first = np.concatenate([[0], np.cumsum(slots)[:-1]]).astype(np.uint64)
        self._owner = np.repeat(np.arange(len(slots), dtype=np.uint32), slots)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, lane states at each checkpoint and the word offsets where those start."""
        lanes = lanes_of(len(ids))
        steps = -(-len(ids) // lanes)
        state = np.full(lanes, _LOW, dtype=np.uint64)
        size, first = self._size[ids], self._first[ids]
        bound = size << np.uint64(63 - SCALE_BITS)
        words: list[np.ndarray] = []
        states, offsets, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            row = slice(step * lanes, min((step + 1) * lanes, len(ids)))
            x, f = state[: row.stop - row.start], size[row]
            full = x >= bound[row]
            if full.any():
                words.append(x[full].astype(np.uint32))
                written += len(words[-1])
                x = np.where(full, x >> _SHIFT, x)
            whole = x // f
            state[: len(x)] = (whole << _SCALE) + (x - whole * f) + first[row]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state.copy())
                offsets.append(written)
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, dtype=np.uint32)
        return stream, np.array(states[::-1]), written - np.array(offsets[::-1], dtype=np.int64)

    def decode(
        self, n: int, words: np.ndarray, states: np.ndarray, offsets: np.ndarray, part: int | None = None
    ) -> np.ndarray:
        """The block's ``n`` ids, or only those from checkpoint ``part`` to the next."""
        lanes = lanes_of(n)
        steps = -(-n // lanes)
        begin = 0 if part is None else part * CHECKPOINT_STEPS
        end = steps if part is None else min(steps, begin + CHECKPOINT_STEPS)
        at = int(offsets[part or 0]) if n else 0
        state = states[part or 0].copy() if n else np.zeros(0, dtype=np.uint64)
        out = np.empty(min(end * lanes, n) - begin * lanes, dtype=np.uint32)
        for step in range(begin, end):
            width = min(lanes, n - step * lanes)
            x = state[:width]
            slot = x & _MASK
            found = self._owner[slot]
            out[(step - begin) * lanes :][:width] = found
            x = self._size[found] * (x >> _SCALE) + slot - self._first[found]
            low = np.flatnonzero(x < _LOW)
            if len(low):
                x[low] = (x[low] << _SHIFT) | words[at : at + len(low)]
                at += len(low)
            state[:width] = x
        return out


def lanes_of(n: int) -> int:
    """Lanes of a block of ``n`` ids: fewer for a short block, whose states would outweigh it."""
    return max(1, min(LANES, n // 256))
