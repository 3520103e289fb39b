"""Repetition rules against plain counting.  All texts are made up for the tests."""

import random
import re

import numpy as np

from martlet.llm import repetition

SPACE = r"\x20\x09-\x0D"


def plain(text):
    words = re.findall(f"[^{SPACE}]+", text or "")
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(f"[^{SPACE}]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_longest_repeats_equal_plain_search():
    rng = np.random.default_rng(4)
    for size, letters in ((0, 1), (1, 1), (40, 1), (60, 2), (200, 3), (200, 30)):
        text = rng.integers(0, letters, size)
        want = [max((next((k for k in range(size) if max(i, j) + k == size or text[i + k] != text[j + k]), 0)
                     for j in range(size) if j != i), default=0) for i in range(size)]
        assert repetition.longest_repeats(text).tolist() == want


def test_rules_equal_plain_counts(spark):
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \n\t", "one", "a " * 3000, "é ü\n\né ü\n é ü", "x\x0by \x1c z", "A a A a A a A a A a", "#1 $2 | <b> 漢字",
             f"{passage} {' '.join(f'q{i}' for i in range(900))} {passage}", passage, passage]
    texts += [" ".join(rng.choice(["a", "b", "c\n", "dé", "#"]) for _ in range(rng.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "mine", "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, found string, n_words string")
    rows = repetition.quality_rules(docs).select("doc_id", "found", "n_words", "rules").collect()
    assert {(r["found"], r["n_words"]) for r in rows} == {("mine", "own")}
    for r in rows:
        rules, text = r["rules"], texts[r["doc_id"]] or ""
        assert (rules["n_words"], rules["word_chars"], rules["n_symbols"], rules["n_dup_lines"], rules["n_repeat_words"],
                rules["base_failed"]) == plain(text)
        inside = [len(re.findall(f"[^{SPACE}]+", text[s["start"]:s["end"]])) for s in rules["repeats"]]
        assert sum(inside) == rules["n_repeat_words"] and all(n >= 5 for n in inside)
    verdict = {r["doc_id"]: r["rules"]["kept"] for r in rows}
    # A long passage that stands twice is too much even in a long text; equal documents don't matter.
    assert (verdict[9], verdict[10], verdict[11]) == (False, True, True)
    assert repetition.quality_rules(docs.where("doc_id < 0")).count() == 0
