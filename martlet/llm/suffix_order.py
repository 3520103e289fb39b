"""Equal 50-byte strings among many passages, found by induced suffix sorting in blocks on disk.

A block of passages becomes one text.  Its seeds, the suffixes that are smaller than both
neighbours, are sorted; the order of all others follows from theirs: a queue per first byte is
read in ascending order and hands the suffix one byte longer to its own queue, then the same
in descending order.  Equal strings are then neighbours.  Blocks that do not fit in memory at once
leave sorted runs of strings on disk, which a priority queue merges.
"""

from __future__ import annotations

import heapq
import tempfile
from collections.abc import Iterator
from itertools import groupby

import numpy as np

_RUN_ROWS = 1 << 14


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as a number that sorts like them."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded.tobytes(), strides=(1,))


def _hand_out(queues: list[list[np.ndarray]], text: np.ndarray, suffixes: np.ndarray) -> None:
    """Append suffixes to the queues of their first bytes, in order."""
    if len(suffixes):
        first = text[suffixes]
        order = np.argsort(first, kind="stable")
        first, suffixes = first[order], suffixes[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for byte, part in zip(first[np.concatenate([[0], cuts])].tolist(), np.split(suffixes, cuts)):
            queues[byte].append(part)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes of ``text``, sorted by their first ``depth`` bytes at least.

    ``text`` ends in its only smallest byte, 0, which may also part passages within it;
    suffixes that begin with 0 are left out."""
    n = len(text)
    ends = np.flatnonzero(text[1:] != text[:-1])
    rising = np.ones(n, bool)
    rising[:ends[-1] + 1] = np.repeat(text[ends] < text[ends + 1], np.diff(ends, prepend=-1))
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    words = _words(np.concatenate([text, np.zeros(depth, np.uint8)]))
    keys = [words[seeds + i].astype(np.uint64) for i in range(0, depth, 8)]
    seeds = seeds[np.lexsort(keys[::-1])]
    cut = np.searchsorted(text[seeds], np.arange(257))

    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(256):
        done = 0
        while done < len(falling[byte]):
            before = falling[byte][done] - 1
            done += 1
            before = before[before >= 0]
            _hand_out(falling, text, before[~rising[before]])
        before = seeds[cut[byte]: cut[byte + 1]] - 1
        _hand_out(falling, text, before[~rising[before]])
    upward: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(255, 0, -1):
        done = 0
        while done < len(upward[byte]):
            before = upward[byte][done] - 1
            done += 1
            before = before[before >= 0]
            _hand_out(upward, text, before[rising[before] & (text[before] > 0)])
        for part in reversed(falling[byte]):
            before = part[::-1] - 1
            before = before[before >= 0]
            _hand_out(upward, text, before[rising[before] & (text[before] > 0)])
    parts = [np.empty(0, np.int64)]
    for byte in range(1, 256):
        parts += falling[byte]
        parts += [part[::-1] for part in reversed(upward[byte])]
    return np.concatenate(parts)


class _Block:
    """Passages whose strings are sorted: the class of each string, and per class its smallest owner."""

    def __init__(self, passages: list[bytes], owners: np.ndarray, length: int):
        size = np.array([len(p) for p in passages])
        # UTF-8 has no byte above 0xF4, so adding 1 keeps 0 free to part passages.
        text = np.frombuffer(b"\xff".join(passages) + b"\xff", np.uint8) + np.uint8(1)
        begins = np.cumsum(size + 1) - size - 1
        passage = np.repeat(np.arange(len(size)), size + 1)
        self.count = np.maximum(size - length + 1, 0)
        order = suffix_order(text, length)
        order = order[order - begins[passage[order]] < self.count[passage[order]]]
        words, new = _words(text), np.ones(len(order), bool)
        new[1:] = False
        for i in [*range(0, length - 8, 8), length - 8]:
            word = words[order + i]
            new[1:] |= word[1:] != word[:-1]
        first = np.flatnonzero(new)
        self.smallest = np.minimum.reduceat(owners[passage[order]], first) if len(first) else np.empty(0, np.int64)
        kind = np.zeros(len(text), np.int64)
        kind[order] = np.cumsum(new) - 1
        string = np.repeat(begins - (np.cumsum(self.count) - self.count), self.count) + np.arange(self.count.sum())
        self.kind = kind[string]
        self._text, self._first, self._length = text, order[first], length

    def write(self) -> tempfile._TemporaryFileWrapper:
        """Sorted strings and their smallest owners, on disk."""
        file = tempfile.TemporaryFile()
        for a in range(0, len(self._first), _RUN_ROWS):
            part = self._first[a: a + _RUN_ROWS]
            rows = np.empty(len(part), [("string", f"V{self._length}"), ("owner", np.int64)])
            rows["string"] = np.ascontiguousarray(
                self._text[part[:, None] + np.arange(self._length)]).view(f"V{self._length}")[:, 0]
            rows["owner"] = self.smallest[a: a + _RUN_ROWS]
            file.write(rows.tobytes())
        return file


def _read(file, length: int, number: int) -> Iterator[tuple[bytes, int, int]]:
    kind = np.dtype([("string", f"V{length}"), ("owner", np.int64)])
    file.seek(0)
    while data := file.read(kind.itemsize * _RUN_ROWS):
        rows = np.frombuffer(data, kind)
        for string, owner in zip(rows["string"].tolist(), rows["owner"].tolist()):
            yield bytes(string), owner, number


def smallest_owners(blocks: Iterator[tuple[list[bytes], np.ndarray]], length: int) -> Iterator[
        tuple[np.ndarray, np.ndarray]]:
    """For each block of (passages, owners): the number of strings of ``length`` bytes in every passage,
    and for each string the smallest owner of an equal one in any block.

    One block is held in memory at a time; files are the task's own and vanish with it."""
    runs, kinds, held = [], [], None
    for passages, owners in blocks:
        if held is not None:
            runs.append(held.write())
            kinds.append(_spilled(held))
        held = _Block(passages, owners, length)
    if held is None:
        return
    if not runs:
        yield held.count, held.smallest[held.kind]
        return
    runs.append(held.write())
    kinds.append(_spilled(held))
    held = None
    merged = [tempfile.TemporaryFile() for _ in runs]
    for _, equal in groupby(heapq.merge(*(_read(f, length, i) for i, f in enumerate(runs))), key=lambda r: r[0]):
        rows = list(equal)
        least = min(r[1] for r in rows).to_bytes(8, "little", signed=True)
        for row in rows:
            merged[row[2]].write(least)
    for result, file in zip(merged, kinds):
        result.seek(0)
        file.seek(0)
        count, kind = np.load(file), np.load(file)
        yield count, np.frombuffer(result.read(), np.int64)[kind]


def _spilled(block: _Block):
    file = tempfile.TemporaryFile()
    np.save(file, block.count)
    np.save(file, block.kind)
    return file
