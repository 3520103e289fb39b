"""Words of whole Arrow batches as 64-bit hashes, found with array operations."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that part words, in UTF-8; every byte of a non-ASCII letter belongs to a word.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Hashing takes about 30 bytes of memory for each of text; runs of this size keep that low.
SHORT_RUN = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several texts: where text i's words begin (``edges[i]``), and each
    word's hash and place in ``data``, the texts' bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray
    data: np.ndarray
    text_edges: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that scatters them (splitmix64)."""
    z = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def return_freed_memory() -> None:
    """Hand freed memory back to the system, where the C library can (glibc).

    It otherwise stays with a Python worker, which lives on through later steps."""
    if os.name == "posix":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def runs_of_texts(texts: pa.Array, most: int = 1 << 22) -> Iterator[pa.Array]:
    """Slices of about ``most`` bytes; a longer text is a slice of its own.  What their use freed is handed back at the end."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // most
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(texts)]]) if len(texts) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        yield texts.slice(int(a), int(b - a))
    return_freed_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; None has none."""
    held = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(held.buffers()[1], np.int64)[held.offset: held.offset + len(held) + 1]
    buffer = held.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Lower-case A-Z, unless told not to, and cut at ``separators``."""
    data, text_edges = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    word = inside[data]
    before, after = np.zeros(len(word), bool), np.zeros(len(word), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    own = text_edges[:-1][np.diff(text_edges) > 0]
    before[own] = False
    after[own[1:] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    lengths = ends - starts
    if len(starts):
        place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        factors = mixed(np.arange(int(lengths.max())))
        terms = (data[word].astype(np.uint64) + np.uint64(1)) * factors[place]
        hashes = mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths))
    else:
        hashes = np.empty(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, text_edges), data, text_edges)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, and the text of each.

    A text of fewer words, but not none, has one shingle: all its words."""
    n = np.diff(words.edges)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    first = words.edges[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    out = np.zeros(len(text), np.uint64)
    for i in range(size):
        there = i < n[text]
        step = mixed(out + np.uint64(i + 1))
        out = np.where(there, step ^ words.hashes[np.where(there, first + i, 0)], out) if len(text) else out
        out = np.where(there, mixed(out), out)
    return out, text


def distinct_by_text(values: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and where each text's begin."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(n_texts + 1))
