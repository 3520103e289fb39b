"""Reports on whole tables against plain Python, on small tables that are made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest

from martlet.llm import decontamination, sharding, top_scores

DOCS = "doc_id long, text string, source string"


def saved(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_report(spark, scratch):
    rng = random.Random(11)
    # Few different words, so that windows also meet by chance and overlap.
    items = [(i, " ".join(rng.choices("ab", k=n))) for i, n in enumerate([13, 20, 3, 14, 0, 40])] + [(9, None), (10, "é É")]
    texts = [" ".join(rng.choices(["a", "B", "a,"], k=rng.randint(0, 300))) for _ in range(60)]
    texts += [None, "", "x " * 500 + items[1][1], items[5][1].upper(), "É é", "é É"]
    saved(spark, scratch, "documents", [(i, t, "web") for i, t in enumerate(texts)], DOCS)
    saved(spark, scratch, "benchmark", items, "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for j in range(max(1, len(w) - 12) if w else 0):
                window = w[j: j + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at: at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own))
    rows = decontamination.contamination_report(spark, scratch).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == expected


@pytest.mark.parametrize("n", [0, 300])
def test_sharded_corpus(spark, scratch, n):
    texts = [None, "", "é漢", "same", "same"] * (n // 5)
    saved(spark, scratch, "documents", [(i, t, "web") for i, t in enumerate(texts)], DOCS)
    rows = sharding.sharded_corpus(spark, scratch, 4).toPandas()
    assert sorted(rows.doc_id) == list(range(n))
    for r in rows.itertuples():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data)) and r.grown_shard in (r.shard, 4)
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_numbering_keeps_columns_with_its_own_names(spark):
    rows = spark.createDataFrame([(i % 2, i, -i, str(i)) for i in range(40)], "g int, part int, n int, before string")
    found = sharding.number_within(rows.repartition(4), "g", "slot").toPandas()
    assert set(found.columns) == {*rows.columns, "slot"}
    assert sorted(found.part) == list(range(40)) and (found.part == -found.n).all()
    assert all(sorted(own.slot) == list(range(20)) for _, own in found.groupby("g"))


def test_nearest_embeddings(spark, scratch):
    rng = random.Random(12)
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(4)]) for i in range(220)]
    vectors += [(250, None), (300, [0.1, None, 0.2, 0.3]), (350, [float("inf")] * 4)]
    saved(spark, scratch, "embeddings", vectors, "vec_id long, embedding array<double>")
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors[:220]}
    expected = set()
    for q in range(0, 220, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_scores.nearest_embeddings(spark, scratch).collect()} == expected
