"""Benchmark passages in training documents, found with an FM-index per shard of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.fm_index import FMIndex
from martlet.llm.tables import fresh_name, quoted, read_table, stored
from martlet.llm.words import NON_ALPHANUMERIC, runs_of_texts, split_words

WINDOW = 13
PHRASE_BLOCK = 1 << 18
_RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                   ("words", _RANGES), ("spans", _RANGES)])
_FOUND_DDL = ("struct<n_words:long,n_hit:long,items:array<string>,words:array<struct<start:int,end:int>>,"
              "spans:array<struct<start:int,end:int>>>")


def phrases_of(items: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every ``window`` consecutive words of each item, as word hashes; all words of a shorter one.

    Items without words give none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, done = batch.column(0).to_pylist(), 0
            for run in runs_of_texts(batch.column(1)):
                words = split_words(run, NON_ALPHANUMERIC)
                for i, (a, b) in enumerate(zip(words.edges[:-1], words.edges[1:])):
                    if b > a:
                        own = words.hashes[a:b].view(np.int64)
                        views = np.lib.stride_tricks.sliding_window_view(own, min(window, len(own)))
                        yield pa.RecordBatch.from_pydict({
                            "item": pa.array([names[done + i]] * len(views), pa.string()),
                            "phrase": pa.array(list(views), pa.list_(pa.int64()))})
                done += len(run)

    return items.select(quoted(id_col).cast("string"), quoted(text_col)).mapInArrow(
        cut, "item string, phrase array<long>").distinct()


class _Phrases:
    """One block of phrases as symbols of a common alphabet, and the items of each."""

    def __init__(self, rows: list, window: int):
        phrases: dict[tuple, list] = {}
        for row in rows:
            phrases.setdefault(tuple(row["phrase"]), []).append(row["item"])
        self.items = list(phrases.values())
        self.lengths = np.array([len(p) for p in phrases], np.int64)
        flat = np.array([w for p in phrases for w in p], np.int64)
        self.vocabulary, symbol = np.unique(flat.view(np.uint64), return_inverse=True)
        self.symbols = np.full((len(phrases), window), -1, np.int64)
        column = np.arange(window)
        self.symbols[column >= window - self.lengths[:, None]] = symbol + 1

    def occurrences(self, hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and first word of every occurrence in a shard.

        Only passages of words that phrases use, as long as the shortest phrase, are indexed:
        no phrase can occur elsewhere."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbol = np.where(self.vocabulary[place] == hashes, place + 1, 0)
        begins = np.zeros(len(symbol) + 1, bool)
        begins[edges] = True
        begins = begins[:-1] | (symbol == 0)
        begins[1:] |= symbol[:-1] == 0
        passage = np.cumsum(begins)
        long = (np.bincount(passage, symbol > 0) >= self.lengths.min())[passage] & (symbol > 0)
        word = np.flatnonzero(long)
        if not len(word):
            return np.empty(0, np.int64), word
        ends = np.flatnonzero(np.diff(passage[word], append=-1)) + 1
        text = np.insert(symbol[word], ends, 0)
        phrase, position = FMIndex(text, len(self.vocabulary)).search(self.symbols)
        return phrase, np.insert(word, ends, -1)[position]


def _merged(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end places of the runs of True, cut at ``edges``."""
    parted = np.zeros(len(inside) + 1, bool)
    parted[edges] = True
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    return (np.flatnonzero(inside & (~before | parted[:-1])),
            np.flatnonzero(inside & (~after | parted[1:])) + 1)


def _scan(texts: pa.Array, phrases: _Phrases, earlier: list | None) -> pa.Array:
    rows, done = [], 0
    for run in runs_of_texts(texts):
        words = split_words(run, NON_ALPHANUMERIC)
        phrase, word = phrases.occurrences(words.hashes, words.edges)
        depth = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(depth, word, 1)
        np.add.at(depth, word + phrases.lengths[phrase], -1)
        items: dict[int, set] = {}
        text = np.searchsorted(words.edges, word, side="right") - 1
        for i, p in np.unique(np.stack([text, phrase]), axis=1).T.tolist():
            items.setdefault(i, set()).update(phrases.items[p])
        for i, old in enumerate(earlier[done: done + len(run)] if earlier else ()):
            items.setdefault(i, set()).update(old["items"])
            for r in old["words"]:
                depth[words.edges[i] + r["start"]] += 1
                depth[words.edges[i] + r["end"]] -= 1
        hit = np.cumsum(depth[:-1]) > 0
        first, end = _merged(hit, words.edges)
        owner = np.searchsorted(words.edges, first, side="right") - 1
        if len(first):  # bytes to code points
            point = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            base = point[words.text_edges[owner]]
            spans = np.stack([point[words.starts[first]] - base, point[words.ends[end - 1]] - base], axis=1).tolist()
        by_text: dict[int, list[int]] = {}
        for r, i in enumerate(owner.tolist()):
            by_text.setdefault(i, []).append(r)
        total = np.concatenate([[0], np.cumsum(hit)])[words.edges]
        for i in range(len(run)):
            own, a = by_text.get(i, []), words.edges[i]
            rows.append({
                "n_words": int(words.edges[i + 1] - a), "n_hit": int(total[i + 1] - total[i]),
                "items": sorted(x for x in items.get(i, ()) if x is not None),
                "words": [{"start": int(first[r] - a), "end": int(end[r] - a)} for r in own],
                "spans": [dict(zip(("start", "end"), spans[r])) for r in own]})
        done += len(run)
    return pa.array(rows, FOUND)


def find_phrases(text: Column, phrases: DataFrame, window: int = WINDOW) -> Column:
    """What occurs of ``phrases`` in a text: its number of words, how many lie in an occurrence,
    the items that occur, and the merged occurrences as word ranges and as code-point ranges.

    NULL and empty texts have no words.  An item without an id counts for the words only.  Phrases
    go to the tasks in blocks of about 262,144; further blocks add to what earlier ones found.
    """
    sc = phrases.sparkSession.sparkContext
    held = stored(phrases, "phrases")
    n_blocks = max(1, -(-held.count() // PHRASE_BLOCK))
    found = None
    for number in range(n_blocks):
        rows = held.where(F.pmod(F.xxhash64("phrase", "item"), F.lit(n_blocks)) == number).collect()
        if rows or (found is None and number == n_blocks - 1):
            found = _finder(sc.broadcast(_Phrases(rows, window) if rows else None), found)(text, found)
    return found


def _finder(block, earlier: Column | None):
    def scan(texts: pa.Array, old: pa.Array | None = None) -> pa.Array:
        if block.value is None:
            return pa.array([{"n_words": int(n), "n_hit": 0, "items": [], "words": [], "spans": []}
                             for run in runs_of_texts(texts)
                             for n in np.diff(split_words(run, NON_ALPHANUMERIC).edges)], FOUND)
        return _scan(texts, block.value, old.to_pylist() if old is not None else None)

    if earlier is None:
        @F.arrow_udf(_FOUND_DDL)
        def first(texts: pa.Array) -> pa.Array:
            return scan(texts)
        return lambda text, _: first(text)

    @F.arrow_udf(_FOUND_DDL)
    def further(texts: pa.Array, old: pa.Array) -> pa.Array:
        return scan(texts, old)
    return further


def is_contaminated(found: Column) -> Column:
    """A twentieth of the words or more lie in benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    name = fresh_name(docs, "found")
    return (docs.withColumn(name, find_phrases(quoted("text"), phrases_of(benchmark)))
            .where(~is_contaminated(quoted(name))).drop(name))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document in ``documents`` are passages of ``benchmark``, and of which items."""
    found = read_table(spark, root, "documents").select(
        "doc_id", find_phrases(F.col("text"), phrases_of(read_table(spark, root, "benchmark"))).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"), "found.spans")
