"""Removal of repeated strings against plain Python.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from martlet.llm import repeats
from martlet.llm.suffix_order import smallest_owners, suffix_order
from martlet.session import checkpoint_dir

DOCS = "doc_id long, text string, lang string, ranges int, out string"


def plain(rows, length=50):
    held: dict[bytes, int] = {}
    texts = [(d, (t or "").encode()) for d, t in rows]
    for doc, data in texts:
        for i in range(len(data) - length + 1 if doc is not None else 0):
            string = data[i: i + length]
            held[string] = min(held.get(string, doc), doc)
    out = []
    for doc, data in texts:
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - length + 1 if doc is not None else 0):
            if held[data[i: i + length]] < doc:
                gone[i + 1: i + 1 + length] = True
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        out.append((doc, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return out


def sample():
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("ab é漢\x00", k=n))
    shared = [prose(n) for n in (30, 49, 50, 51, 90, 400)]
    texts = [prose(rng.randint(0, 80)) + rng.choice(shared) + prose(rng.randint(0, 60)) + rng.choice(shared)
             for _ in range(60)]
    texts += ["", None, "a" * 49, "a" * 50, "a" * 51, "a" * 500, "ab" * 200, "b" + "a" * 300, texts[3], texts[3],
              "x" * 100 + texts[5], texts[7][:-1]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows + [(5, texts[9]), (5, texts[5]), (None, texts[5]), (-3, texts[20])]


@pytest.mark.parametrize("block", [1 << 22, 1 << 9])
def test_removes_what_earlier_documents_hold(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    rows = sample()
    docs = spark.createDataFrame([(d, t, "en", 1, "x") for d, t in rows], DOCS)
    got = [tuple(r) for r in repeats.remove_repeats(docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, bytes(r[4]), r[2])
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=order) == sorted(plain(rows), key=order)


def test_only_covered_ranges_stay_stored(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    docs = spark.createDataFrame([(d, t, "en", 1, "x") for d, t in sample()], DOCS)
    assert repeats.remove_repeats(docs).count() == len(sample())
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before] == ["covered-ranges"]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 5, 200):
        text = np.append(rng.integers(1, letters + 1, 700), 0).astype(np.uint8)
        text[[100, 350]] = 0
        data = text.tobytes()
        got = suffix_order(text, 50).tolist()
        assert sorted(got) == np.flatnonzero(text).tolist()
        assert [data[i: i + 50] for i in got] == sorted(data[i: i + 50] for i in got)


def test_blocks_agree_with_one_block():
    rng = random.Random(2)
    passages = [bytes(rng.choices(b"ab", k=rng.randint(1, 40))) for _ in range(300)]
    owners = np.array([rng.randint(-50, 50) for _ in passages])
    whole = list(smallest_owners(iter([(passages, owners)]), 8))
    parts = list(smallest_owners(iter([(passages[a: a + 70], owners[a: a + 70]) for a in range(0, 300, 70)]), 8))
    for i in (0, 1):
        assert np.concatenate([p[i] for p in parts]).tolist() == whole[0][i].tolist()
