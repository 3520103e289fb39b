"""Simple-8b coding of unsigned integers: 60 data bits and a 4-bit selector per 64-bit word.

The selector says how many values a word holds and how wide each is.  Values of
more than 60 bits are escapes: the word then holds a position in a list of
whole values.  Every block of ``BLOCK`` values starts a word of its own, so all
blocks are coded and decoded at once with array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
# Values per word and bits per value, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
_PAD = int(COUNTS.max())
_PAYLOAD = np.uint64((1 << 60) - 1)


def _selectors(grid: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs the most values from there on."""
    limits = np.array([1 << int(b) for b in BITS], np.uint64)
    width = np.searchsorted(limits, grid.ravel(), side="right").astype(np.uint8).reshape(grid.shape)
    best = np.full(grid.shape, ESCAPE, np.uint8)
    widest, span = width, 1  # widest value class among the next `span` places
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        while span * 2 <= count:
            widest = np.maximum(widest, _ahead(widest, span))
            span *= 2
        window = np.maximum(widest, _ahead(widest, count - span)) if count > span else widest
        best[window <= selector] = selector
    return best


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[:, : values.shape[1] - by] = values[:, by:]
    return out


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the escaped values."""
    n_blocks = -(-len(values) // BLOCK)
    if not n_blocks:
        return np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.uint64)
    grid = np.zeros((n_blocks, BLOCK + _PAD), np.uint64)
    flat = np.zeros(n_blocks * BLOCK, np.uint64)
    flat[: len(values)] = values
    grid[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)
    length = np.full(n_blocks, BLOCK)
    length[-1] = len(values) - (n_blocks - 1) * BLOCK

    best = _selectors(grid)
    step = np.ones(16, np.int64)
    step[: len(COUNTS)] = COUNTS
    block, at, taken = np.arange(n_blocks), np.zeros(n_blocks, np.int64), []
    while len(block):  # one word of every unfinished block a turn
        selector = best[block, at]
        taken.append((block, at, selector))
        at = at + step[selector]
        left = at < length[block]
        block, at = block[left], at[left]
    block = np.concatenate([t[0] for t in taken])
    turn = np.repeat(np.arange(len(taken)), [len(t[0]) for t in taken])
    per_block = np.bincount(block, minlength=n_blocks)
    starts = np.cumsum(per_block) - per_block
    place = starts[block] + turn
    source = block * grid.shape[1] + np.concatenate([t[1] for t in taken])
    selector = np.concatenate([t[2] for t in taken])

    words, cells = np.zeros(len(block), np.uint64), grid.ravel()
    for s in np.unique(selector[selector != ESCAPE]):
        own = selector == s
        shifts = (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
        packed = np.bitwise_or.reduce(cells[source[own][:, None] + np.arange(COUNTS[s])] << shifts, axis=1)
        words[place[own]] = packed | (np.uint64(s) << np.uint64(60))
    own = np.flatnonzero(selector == ESCAPE)
    words[place[own]] = np.arange(len(own), dtype=np.uint64) | (np.uint64(ESCAPE) << np.uint64(60))
    return words, starts.astype(np.int32), cells[source[own]]


def decode(words: np.ndarray, starts: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`encode` was given."""
    if not n:
        return np.empty(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    step = np.ones(16, np.int64)
    step[: len(COUNTS)] = COUNTS
    before = np.cumsum(step[selector]) - step[selector]
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
    row = BLOCK + _PAD
    place = block * row + before - before[starts][block]
    out = np.zeros(len(starts) * row, np.uint64)
    for s in np.unique(selector):
        own = selector == s
        data = words[own] & _PAYLOAD
        if s == ESCAPE:
            out[place[own]] = escapes[data.astype(np.int64)]
            continue
        shifts = (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        out[place[own][:, None] + np.arange(COUNTS[s])] = (data[:, None] >> shifts) & mask
    return out.reshape(-1, row)[:, :BLOCK].ravel()[:n]
