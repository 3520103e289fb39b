"""Operators for training data against plain Python, on small rows with nulls, repeats and odd texts.

All texts and personal data here are made up for the tests.
"""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from martlet.llm import (decontamination, packing, paragraphs, private_data, quality, sharding, similarity,
                         simple8b, token_files, top_scores)
from martlet.llm.tables import connected_components, likely_matching, without_matches
from martlet.llm.tokens import BYTE_VOCABULARY, WORD_VOCABULARY, WordEncoder, default_tokenizer, read_definition
from martlet.llm.words import runs_of_texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", None, " ", "  a  b ", "a\n\nb c\n", "it's 'tis, x", "naïve İstanbul ΑΣ ς", "\x00 a b", "漢字 かな",
       "a\x1cb \x1c c", "<|endoftext|> x", "Hello, World. 3.14", "word " * 3000, "a", "a"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.mark.parametrize("name, spaces", [(WORD_VOCABULARY, False), (BYTE_VOCABULARY, True)])
def test_word_encoder_equals_whole_texts(name, spaces):
    encoder = WordEncoder(read_definition(default_tokenizer(name)), spaces)
    ids, counts = encoder.encode(ODD)
    whole = [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in ODD], add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]
    texts = ["a <|endoftext|>b c", "x<|endoftext|> y"]
    special = encoder.tokenizer.token_to_id("<|endoftext|>")
    for as_text in (False, True):
        ids, _ = WordEncoder(read_definition(default_tokenizer(name)), spaces, specials_as_text=as_text).encode(texts)
        assert (ids == special).sum() == (0 if as_text or special is None else 2)


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 5000):
        values = rng.integers(0, 1 << 63, n, dtype=np.uint64) >> rng.integers(0, 63, n).astype(np.uint64)
        values[::7] = np.uint64(2**64 - 1)
        assert (simple8b.decode(*simple8b.encode(values), n) == values).all()


def test_token_files_hold_the_corpus_in_order(spark, scratch):
    tokenizer = default_tokenizer(WORD_VOCABULARY)
    token_files.write_token_files(table(spark, ODD), scratch + "/ids", tokenizer)
    rows = token_files.read_token_files(spark, scratch + "/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(ODD)))
    start = 0
    for row in rows:
        assert row["start"] == start and row["ids"][-4:] == b"\x01\x00\x00\x00"
        start += len(row["ids"]) // 4


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(2)
    lengths = [rng.choice([1, 5, 33, 60, 100]) for _ in range(500)]
    packed = packing.pack_best_fit(spark.createDataFrame([(n,) for n in lengths], "length int"), 100).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 100
    one_by_one = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(one_by_one) if room >= n]
        if fits:
            one_by_one[min(fits, key=lambda i: one_by_one[i])] -= n
        else:
            one_by_one.append(100 - n)
    assert packed.sequence_id.nunique() == len(one_by_one)
    with pytest.raises(Exception, match="length"):
        packing.pack_best_fit(spark.createDataFrame([(0,)], "length int"), 100).collect()


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(4000)
    rows = keys.select(sharding.rendezvous_shard(keys.id, [1.0, 2.0, 1.0]).alias("a"),
                       sharding.rendezvous_shard(keys.id, [1.0, 2.0, 1.0, 1.0]).alias("b")).toPandas()
    assert set(rows.b[rows.a != rows.b]) == {3}
    assert abs((rows.a == 1).mean() - 0.5) < 0.05


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["vertex"]: r["component"] for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)}


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = ODD[:6]
    for _ in range(8):
        base = prose(rng, rng.randint(4, 120)).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())[2:6]
            texts.append(" ".join(copy))
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    rows = similarity.similar_groups(table(spark, texts), 3, 90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == \
        {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_paragraphs_across_documents(spark):
    rng = random.Random(4)
    shared, own = prose(rng, 60), [prose(rng, 60) for _ in range(4)]
    near = shared.replace(shared.split()[30], "other", 1)
    docs = table(spark, [f"{own[0]}\n{shared}", f"{near}\n{own[1]}", f"{own[2]}\n{own[2]}", own[3], None, ""])
    rows = {(r["doc_id"], r["paragraph"], r["kept_doc_id"], r["removed"])
            for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert rows == {(0, 1, 0, False), (1, 0, 0, True)}


def test_short_lines_and_blocks_of_them(spark):
    rng = random.Random(6)
    own = [prose(rng, 30) for _ in range(6)]
    footer, line = "All rights reserved.", prose(rng, 12)
    block = [prose(rng, 15) for _ in range(5)]
    near = [*block[:2], " ".join([*block[2].split()[:7], "other", *block[2].split()[8:]]), *block[3:]]
    texts = [f"{own[0]}\n{footer}\n{own[1]}\n{line}", f"{line} more\n{own[2]}\n{footer.upper()}",
             "\n".join([own[3], *block]), "\n".join([own[4], *near, own[5]]), f"{near[2]}\n\n{own[5][:40]}"]
    docs = table(spark, texts)
    rows = {(r["doc_id"], r["paragraph"], r["n_words"], r["kept_doc_id"], r["kept_paragraph"], r["removed"])
            for r in paragraphs.repeated_paragraphs(docs).collect()}
    # The block of document 3 goes whole, so its changed line stays in document 4.
    assert rows == {(0, 1, 3, 0, 1, False), (1, 2, 3, 0, 1, True), (0, 3, 12, 0, 3, False), (1, 0, 13, 0, 3, True),
                    (2, 1, 75, 2, 1, False), (3, 1, 75, 2, 1, True)}
    left = [r["text"] for r in paragraphs.without_repeats(docs).orderBy("doc_id").collect()]
    assert left == [texts[0], own[2], texts[2], f"{own[4]}\n{own[5]}", texts[4]]


def test_passages_inside_different_lines(spark):
    rng = random.Random(7)
    own = [prose(rng, 90) for _ in range(6)]
    shared, brief = prose(rng, 60).split(), prose(rng, 49)
    texts = [f"é {own[0]} {' '.join(shared)} {own[1]} {brief}",
             f"x\n{own[2]} {' '.join(shared[:25])}\n{' '.join(shared[25:])} {own[3]}", f"{own[4]} {brief} {own[5]}"]
    docs = table(spark, texts)
    rows = {(r["doc_id"], r["paragraph"], texts[r["doc_id"]][r["start"]:r["end"]].replace("\n", " "), r["n_words"],
             r["kept_doc_id"], r["kept_paragraph"], r["removed"]) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert rows == {(0, 0, " ".join(shared), 60, 0, 0, False), (1, 1, " ".join(shared), 60, 0, 0, True)}


def test_contamination(spark):
    rng = random.Random(5)
    item, short = prose(rng, 30), "only four Words here"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (1, item)], "item_id long, text string")
    docs = table(spark, [f"{prose(rng, 9)} {item.upper()}!", prose(rng, 400) + " " + short, prose(rng, 50), None, ""])
    rows = docs.select("doc_id", decontamination.find_phrases(
        docs.text, decontamination.phrases_of(items)).alias("f")).select("doc_id", "f.*").orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == \
        [(39, 30, ["1"]), (404, 4, ["2"]), (50, 0, []), (0, 0, []), (0, 0, [])]
    assert [r["doc_id"] for r in decontamination.clean_documents(docs, items).orderBy("doc_id").collect()] == [1, 2, 3, 4]


def test_top_scores_with_ties_and_unusable_vectors(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(60)] + [(60, None), (61, [float("nan"), 1.0]), (62, [1.0])]
    vectors = top_scores.whole_vectors(spark.createDataFrame(rows, "v long, e array<float>"), "v", "e")
    found = top_scores.top_scores(vectors, vectors.where("vec_id = 50"), 4).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [2, 5, 8, 11]
    assert found[0]["score"] == 256 * 256 * 5


def test_private_data(spark):
    text = "Mail jo.1@mail.example.org or +1 (555) 010-9999, host 10.0.0.1, card 4111 1111 1111 1111. Not 999.1.1.1"
    kinds = [k for k, _, _ in private_data.exact_spans(text)]
    assert kinds == ["email", "phone", "ip", "card"]
    field = private_data.trained_field()
    unseen = private_data.spelled_examples(200, seed=5)
    assert sum(field.best(t) == s for t, s in unseen) > 190
    masked = private_data.mask_private_data(table(spark, [text, None, ""])).orderBy("doc_id").collect()
    assert masked[0]["text"].startswith("Mail <EMAIL> or <PHONE>, host <IP>, card <CARD>.")
    assert (masked[1]["text"], masked[2]["text"]) == (None, "")


def test_quality_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    scores = quality.scored_corpus(spark, root).where("held_out")
    labels = spark.read.parquet(root + "/labels.parquet")
    right = scores.join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert right > 0.95


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    assert similarity.similar_groups(none).count() == 0
    assert paragraphs.repeated_paragraphs(none).count() == 0
    pieces = packing.token_pieces(none, default_tokenizer(BYTE_VOCABULARY), 64)
    assert packing.pack_best_fit(pieces, 64).count() == 0
    assert private_data.mask_private_data(none).count() == 0


class Direct:
    """Stands for a table and hands back the function that its batches would go through."""

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


def test_paragraphs_of_many_texts_take_little_memory(spark):
    text = prose(random.Random(8), 20_000)
    batch = pa.record_batch({"doc_id": range(40), "text_id": range(40), "text": [text] * 40})
    scan = paragraphs._paragraph_table(Direct(), 5, *paragraphs.tuned_bands(0.8))
    tracemalloc.start()
    assert sum(len(rows) for rows in scan(iter([batch]))) == 40
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_preparing_quality_features_takes_little_memory():
    texts = [prose(random.Random(i), 20_000) for i in range(5)] * 24
    batch = pa.RecordBatch.from_pydict({"text": texts, "n_chars": [float(len(t)) for t in texts],
                                        "label": pa.array([0, 1] * 60, pa.int32())})
    tracemalloc.start()
    assert sum(len(rows) for rows in quality._prepared(iter([batch]))) == 120
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_tokenizing_remembers_a_bounded_number_of_words():
    rng = random.Random(9)
    texts = [prose(rng, 100_000) for _ in range(4)]
    cut = packing.token_pieces(Direct(), default_tokenizer(BYTE_VOCABULARY), 1024, remembered=1_001)
    held = set(WordEncoder._by_definition)
    assert sum(len(rows) for rows in cut(iter([pa.record_batch({"doc_id": range(4), "text": texts})]))) > 4
    (encoder,) = [WordEncoder._by_definition[k] for k in set(WordEncoder._by_definition) - held]
    assert len(encoder.index) <= len(set(texts[3].split())) + 1


def test_freed_memory_is_returned_after_a_batch():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    blocks = [np.ones(12_000) for _ in range(2_000)]
    kept = blocks[::100]  # the C library can't shrink its heap by itself below these
    del blocks
    before = resident()
    assert len(list(runs_of_texts(pa.array(["a"])))) == 1
    assert resident() < before - 100 and len(kept) == 20


def test_rows_without_matches_mostly_skip_the_join(spark):
    rows = spark.range(20_000).selectExpr("id % 5000 as a", "if(id % 7 = 0, null, cast(id % 3 as int)) as b", "id")
    others = spark.range(0, 5_000, 50).selectExpr("id as a", "if(id % 100 = 0, null, 1) as b")
    left = without_matches(rows, others, ["a", "b"])
    expected = rows.join(others, ["a", "b"], "left_anti").select("a", "b", "id")
    assert left.exceptAll(expected).count() == expected.exceptAll(left).count() == 0
    assert 0 < left.count() < 20_000
    assert rows.where(likely_matching(rows, others, ["a", "b"])).count() < 1_000
