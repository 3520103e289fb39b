"""Repeated paragraphs: MinHash bands find likely pairs, exact Jaccard similarity decides.

Long passages that documents share inside different paragraphs are found exactly, word for word."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.repeats import _least
from martlet.llm.similarity import family_links, member_sets
from martlet.llm.tables import (Steps, connected_components, fresh_name, likely_among, likely_matching,
                                likely_repeated, quoted, read_table, stored, without_matches)
from martlet.llm.words import SHORT_RUN, SPACES, mixed, runs_of_texts, shingles, split_words

SHORT_LINE = 20
PASSAGE = 50
_PIECE = 5
PARAGRAPH = ("doc_id long, text_id long, paragraph int, lines int, block int, start int, end int, n_words int, "
             "hash_a long, hash_b long, bands array<long>, passages array<long>")
WINDOW = ("doc_id long, text_id long, at int, paragraph int, start int, end int, hash_a long, hash_b long")


def tuned_bands(similarity: float, recall: float = 0.995, most: int = 72) -> tuple[int, int]:
    """Bands and hashes per band: the most selective bands that still meet ``recall``.

    Two sets of that similarity share a band of r hashes with chance ``similarity ** r``."""
    fits = [(math.ceil(math.log(1 - recall) / math.log(1 - similarity ** r)), r) for r in range(1, 16)]
    return max((f for f in fits if f[0] * f[1] <= most), key=lambda f: f[1])


def _blocks(count: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of every run of neighbouring short lines, given each line's words and text."""
    short = (count > 0) & (count < SHORT_LINE)
    goes_on = short[1:] & short[:-1] & (text[1:] == text[:-1])
    first = np.flatnonzero(short & ~np.concatenate([[False], goes_on]))
    last = np.flatnonzero(short & ~np.concatenate([goes_on, [False]]))
    return first[last > first], last[last > first]


def _run_hashes(word: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of the ``size`` words from every place on."""
    n = max(len(word) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(factor) + word[i: i + n]
    return mixed(total)


def _passage_keys(word: np.ndarray) -> np.ndarray:
    """The smallest hash among the pieces of every passage; equal passages have equal keys."""
    if len(word) < PASSAGE:
        return np.empty(0, np.uint64)
    return _least(_run_hashes(word, _PIECE, 0x9E3779B97F4A7C15), PASSAGE - _PIECE + 1)


def _paragraph_table(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Every line with words, and every block of short lines; ``block`` is the first line of a line's block,
    ``passages`` holds the keys of the passages that begin in a line."""
    seeds = mixed(np.arange(bands * rows)) | np.uint64(1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in runs_of_texts(batch.column(2), SHORT_RUN):
                ids = [batch.column(i).slice(done, len(run)) for i in (0, 1)]
                done += len(run)
                lines, place = [], []
                for i, text in enumerate(run.to_pylist()):
                    at = 0
                    for number, line in enumerate(text.split("\n") if text else ()):
                        lines.append(line)
                        place.append((i, number, at, at + len(line)))
                        at += len(line) + 1
                if not lines:
                    continue
                split, place = split_words(pa.array(lines, pa.string()), SPACES), np.array(place)
                first, last = _blocks(np.diff(split.edges), place[:, 0])
                block = np.full(len(lines), -1)
                for a, b in zip(first.tolist(), last.tolist()):
                    block[a: b + 1] = place[a, 1]
                single = np.flatnonzero(np.diff(split.edges))
                if not len(single):
                    continue
                key = _passage_keys(split.hashes)
                line = np.repeat(np.arange(len(lines)), np.diff(split.edges))
                new = place[line[:len(key)], 0] == place[line[len(line) - len(key):], 0]
                new[1:] &= (key[1:] != key[:-1]) | (line[1:len(key)] != line[:len(key)][:-1])
                begun = np.append(np.bincount(line[:len(key)][new], minlength=len(lines))[single], np.zeros(len(first), int))
                block = np.concatenate([block[single], np.full(len(first), -1)])
                first, last = np.concatenate([single, first]), np.concatenate([single, last])
                count = split.edges[last + 1] - split.edges[first]
                begin = np.cumsum(count) - count
                order = np.arange(count.sum()) - np.repeat(begin, count)
                word = split.hashes[np.repeat(split.edges[first], count) + order]
                # Equal paragraphs have equal sequences of words.
                a, b = (np.add.reduceat(mixed(word ^ mixed(order + s)), begin) for s in (1, 1 << 40))
                value, owner = shingles(split._replace(hashes=word, edges=np.append(begin, len(word))), words)
                long = count >= words
                value, owner = value[long[owner]], owner[long[owner]]
                keys = np.zeros((bands, long.sum()), np.uint64)
                if long.any():
                    low = np.searchsorted(owner, np.flatnonzero(long))
                    for r in range(rows):
                        keys = mixed(keys ^ np.stack([np.minimum.reduceat(value * s, low) for s in seeds[r::rows]]))
                keys = mixed(keys + np.arange(bands, dtype=np.uint64)[:, None])
                text = pa.array(place[first, 0])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[0].take(text), "text_id": ids[1].take(text),
                    "paragraph": pa.array(place[first, 1], pa.int32()), "lines": pa.array(last - first + 1, pa.int32()),
                    "block": pa.array(block, pa.int32(), mask=block < 0),
                    "start": pa.array(place[first, 2], pa.int32()), "end": pa.array(place[last, 3], pa.int32()),
                    "n_words": pa.array(count, pa.int32()), "hash_a": a.view(np.int64), "hash_b": b.view(np.int64),
                    "bands": pa.ListArray.from_arrays(np.append(0, np.cumsum(long * bands)).astype(np.int32),
                                                      keys.T.ravel().view(np.int64)),
                    "passages": pa.ListArray.from_arrays(np.append(0, np.cumsum(begun)).astype(np.int32),
                                                         key[new].view(np.int64))})

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(scan, PARAGRAPH)


def _equal(held: DataFrame) -> DataFrame:
    """Paragraphs with the same words reduced to the first one."""
    return (held.groupBy("hash_a", "hash_b")
            .agg(F.min(F.struct("doc_id", "paragraph", "vertex")).alias("first"), F.max("doc_id").alias("last_doc"))
            .select("hash_a", "hash_b", "first.*", "last_doc"))


def _judged(held: DataFrame, linked: DataFrame) -> DataFrame:
    """The paragraphs of clusters that span documents, with the one that stays."""
    named = stored(_equal(held).join(linked, ["hash_a", "hash_b"], "left")
                   .withColumn("component", F.coalesce("component", "vertex")), "named-paragraphs")
    clusters = stored(named.groupBy("component").agg(
        F.min(F.struct("doc_id", "paragraph", "vertex")).alias("kept"), F.max("last_doc").alias("last_doc"))
        .where("kept.doc_id <> last_doc"), "clusters")
    kept = stored(named.select("hash_a", "hash_b", "component").join(clusters, "component")
                  .select("hash_a", "hash_b", "kept"), "kept-paragraphs")
    equal = ["hash_a", "hash_b"]
    return held.where(likely_matching(held, kept, equal)).join(kept, equal).select(
        "doc_id", "text_id", "paragraph", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.paragraph").alias("kept_paragraph"), (F.col("vertex") != F.col("kept.vertex")).alias("removed"))


def _windows(texts: DataFrame) -> DataFrame:
    """Every passage of ``text`` whose key is among ``keys`` and which no range of ``gone`` touches."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_id, text_id, text, keys, gone = (c[i] for c in batch.columns)
                split = split_words(pa.array([text.as_py()], pa.string()), SPACES)
                key = _passage_keys(split.hashes)
                char = np.append(0, np.cumsum(split.data & 0xC0 != 0x80))
                start, end = char[split.starts], char[split.ends]
                cut = np.zeros(len(start) + 1, int)
                for r in gone.as_py() or ():
                    a, b = np.searchsorted(start, [r["start"], r["end"]])
                    cut[a + 1: b + 1] = 1
                cut = np.cumsum(cut)
                at = np.flatnonzero(np.isin(key, np.array(keys.as_py(), np.int64).view(np.uint64))
                                    & (cut[len(cut) - len(key):] == cut[:len(key)]))
                a, b = (_run_hashes(split.hashes, PASSAGE, f)[at] for f in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9))
                paragraph = np.cumsum(split.data == 10)[split.starts[at]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_id.as_py()] * len(at), pa.int64()),
                    "text_id": pa.array([text_id.as_py()] * len(at), pa.int64()), "at": pa.array(at, pa.int32()),
                    "paragraph": pa.array(paragraph, pa.int32()), "start": pa.array(start[at], pa.int32()),
                    "end": pa.array(end[at + PASSAGE - 1], pa.int32()),
                    "hash_a": a.view(np.int64), "hash_b": b.view(np.int64)})

    return texts.select("doc_id", "text_id", "text", "keys", "gone").mapInArrow(scan, WINDOW)


def _repeated_passages(docs: DataFrame, lines: DataFrame, found: DataFrame, steps: Steps) -> DataFrame:
    """Passages that several documents hold in what is left of them without the removed paragraphs of ``found``.

    Passages may begin and end anywhere and span lines.  Only documents that share a key are read again.
    The tables of ``steps``, which ``lines`` reads, are removed when their keys are stored."""
    own = ["doc_id", "text_id"]
    removed = found.where("removed")
    keys = stored(without_matches(lines.select(*own, "paragraph", "passages"), removed.select(*own, "paragraph"),
                                  [*own, "paragraph"])
                  .select(*own, F.explode(F.array_distinct("passages")).alias("key")), "passage-keys")
    steps.remove()
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    gone = removed.groupBy(*own).agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    wanted = stored(keys.join(shared, "key").groupBy(*own).agg(F.collect_set("key").alias("keys"))
                    .join(gone, own, "left"), "shared-keys")
    texts = (likely_among(docs, "doc_id", wanted.select("doc_id")).withColumn("text_id", F.xxhash64("text"))
             .join(wanted, own))
    # Most passages that share a key with another document still differ from all others.
    windows = likely_repeated(stored(_windows(texts), "passages"), "hash_a")
    first = (windows.groupBy("hash_a", "hash_b")
             .agg(F.min(F.struct("doc_id", "at", "paragraph")).alias("kept"), F.max("doc_id").alias("last_doc"))
             .where("kept.doc_id < last_doc"))
    hits = (windows.join(first, ["hash_a", "hash_b"])
            .select(*own, "at", "paragraph", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.paragraph").alias("kept_paragraph")))
    # Passages that follow each other word by word make one longer passage.
    order = Window.partitionBy(*own, "kept_doc_id").orderBy("at")
    return (hits.withColumn("run", F.col("at") - F.dense_rank().over(order)).groupBy(*own, "kept_doc_id", "run")
            .agg(F.min("paragraph").alias("paragraph"), F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("at") - F.min("at") + PASSAGE).alias("n_words"),
                 F.min_by("kept_paragraph", "at").alias("kept_paragraph"))
            .withColumn("removed", F.col("doc_id") != F.col("kept_doc_id")).select(found.columns))


def repeated_paragraphs(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Paragraphs that several documents hold, alike or nearly so.

    ``docs`` needs ``doc_id`` and ``text``.  Paragraphs are lines with words, A-Z in lower case, and blocks:
    runs of neighbouring lines of fewer than 20 words.  Paragraphs link when they have the same words, or
    ``words`` words or more and share ``percent`` % of their runs of that many; links form clusters.  One
    row per paragraph of a cluster that spans documents: its place in code points, the paragraph that
    stays (``kept_doc_id``, ``kept_paragraph``, the first of the smallest doc_id) and ``removed``, false
    for that one only.  ``paragraph`` is the number of its first line.  Blocks are judged first; the
    lines of a removed block take no further part, so no line goes for a copy that goes too.
    Rows without an id take no part.

    In what is left, passages of 50 words or more that several documents hold word for word are found too,
    wherever they begin and end; each is a row of its own.  They stay in the document with the smallest id.

    Equal paragraphs are reduced to one before banding.  Bands only propose pairs, missing
    one in 200 at the limit; every family of paragraphs they connect is then joined exactly.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    steps = Steps(docs.sparkSession)
    bands, rows = tuned_bands(percent / 100)
    held = steps.stored(_paragraph_table(docs, words, bands, rows)
                        .withColumn("vertex", F.monotonically_increasing_id()), "paragraphs")
    equal = steps.stored(_equal(held), "equal-paragraphs")
    copies = steps.stored(held.select("vertex").join(equal.select("vertex"), "vertex", "left_anti"), "copies")
    keys = without_matches(likely_repeated(held.select("vertex", F.explode("bands").alias("key")), "key"),
                           copies, ["vertex"])
    met = keys.withColumn("first", F.min("vertex").over(Window.partitionBy("key"))).where("vertex <> first")
    members = connected_components(met.select("vertex", "first").distinct(), "vertex", "first")
    places = steps.stored(members.join(held.select("vertex", "doc_id", "text_id", "start", "end"), "vertex"),
                          "member-places")
    texts = (places.join(likely_among(docs, "doc_id", places.select("doc_id"))
                         .withColumn("text_id", F.xxhash64("text")), ["doc_id", "text_id"])
             .select("component", "vertex", F.expr("substring(text, start + 1, end - start)").alias("text")))
    families = steps.stored(member_sets(texts, words).dropDuplicates(["doc"]), "paragraph-sets")
    groups = connected_components(family_links(families, percent))
    linked = steps.stored(equal.join(groups, "vertex").select("hash_a", "hash_b", "component"), "linked-paragraphs")
    blocks = steps.stored(_judged(held.where("lines > 1"), linked), "repeated-blocks")
    gone = blocks.where("removed").select("doc_id", "text_id", F.col("paragraph").alias("block"))
    lines = without_matches(held.where("lines = 1"), gone, ["doc_id", "text_id", "block"])
    found = stored(blocks.union(_judged(lines, linked)), "repeated-paragraphs")
    return found.union(_repeated_passages(docs, lines, found, steps)).drop("text_id")


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The texts without their ranges; a line that goes whole takes its line break along."""
    out = []
    for text, own in zip(texts.to_pylist(), ranges.to_pylist()):
        if text is not None and own:
            lines, at, merged = [], 0, []
            for a, b in sorted((r["start"], r["end"]) for r in own):
                if merged and a <= merged[-1][1]:
                    a, b = merged[-1][0], max(b, merged.pop()[1])
                merged.append((a, b))
            own = merged
            for line in text.split("\n"):
                end, kept, done, whole = at + len(line), [], at, False
                while own and own[0][1] < at:
                    own.pop(0)
                for a, b in own:
                    if a > end:
                        break
                    whole |= a <= at and b >= end
                    kept.append(text[done:max(a, done)])
                    done = max(done, min(b, end))
                if not whole:
                    lines.append("".join(kept) + text[done:end])
                at = end + 1
            text = "\n".join(lines)
        out.append(text)
    return pa.array(out, pa.string())


def without_repeats(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Cut repeated paragraphs and passages from the texts but for the one that stays; other columns are unchanged.

    Needs distinct ids.  A paragraph goes with the line break after it."""
    found = repeated_paragraphs(docs, words, percent).where("removed")
    name = fresh_name(docs, "gone")
    gone = (found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(name))
            .withColumnRenamed("doc_id", name + "_id"))
    return (docs.join(gone, quoted("doc_id") == F.col(name + "_id"), "left")
            .withColumn("text", F.arrow_udf(_cut, "string")("text", name)).drop(name, name + "_id"))


def repeated_corpus_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs that several documents of ``documents`` share, and which of them to remove."""
    return repeated_paragraphs(read_table(spark, root, "documents"))
