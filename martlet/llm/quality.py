"""Document quality from a factorisation machine over words and structure.

The score is ``w0 + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j])`` over pairs of
features i < j.  The pair term equals half of ``sum(v[i] x[i])**2 - sum(v[i]**2 x[i]**2)``
per factor, so scoring takes time linear in a document's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import fresh_name, quoted, read_table
from martlet.llm.words import SHORT_RUN, SPACES, runs_of_texts, split_words, text_bytes

BUCKETS = 4096
STRUCTURE = ("constant-length", "words", "word length", "letters", "digits", "capitals", "marks",
             "symbols", "lines", "distinct words", "repeated neighbours", "stated length")
FEATURES = BUCKETS + len(STRUCTURE)

_KIND = np.full(256, 4)  # symbols
_KIND[np.frombuffer(b" \t\n\r\v\f", np.uint8)] = 5
_KIND[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 3
_KIND[48:58] = 1
_KIND[65:91] = 2
_KIND[97:123] = 0
_KIND[128:] = 0


class Rows(NamedTuple):
    """Sparse feature rows: row i holds places ``edges[i]`` to ``edges[i + 1]``."""

    feature: np.ndarray
    value: np.ndarray
    edges: np.ndarray


def features(texts: pa.Array, stated: np.ndarray) -> Rows:
    """Words hashed into buckets, by share of the text, and twelve figures of its structure.

    ``stated`` is the length that the document's metadata gives, 0 for none.  An empty
    text has only constant figures.
    """
    words = split_words(texts, SPACES)
    n = len(texts)
    count = np.diff(words.edges)
    doc = np.repeat(np.arange(n), count)
    bucket = (words.hashes >> np.uint64(52)).astype(np.int64)
    cell, times = np.unique(doc * BUCKETS + bucket, return_counts=True)
    doc_of, feature = cell // BUCKETS, cell % BUCKETS
    norm = np.sqrt(np.bincount(doc_of, times.astype(float) ** 2, minlength=n))
    value = times / np.maximum(norm, 1)[doc_of]

    raw, edges = text_bytes(texts)
    size = np.diff(edges)
    of = np.repeat(np.arange(n), size)
    kinds = np.bincount(of * 6 + _KIND[raw], minlength=6 * n).reshape(n, 6) / np.maximum(size, 1)[:, None]
    lines = np.bincount(of[raw == 10], minlength=n)
    same = np.zeros(len(doc))
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    some = np.maximum(count, 1)
    shape = np.stack([
        np.log1p(size) / 10, np.log1p(count) / 10, np.minimum(size / some, 20) / 20,
        kinds[:, 0], kinds[:, 1] * 5, kinds[:, 2] * 5, kinds[:, 3] * 5, kinds[:, 4] * 5,
        np.minimum(lines / some * 10, 1), np.bincount(doc_of, minlength=n) / some,
        np.bincount(doc, same, minlength=n) / some, np.log1p(stated) / 10], axis=1)
    feature = np.concatenate([feature, np.tile(np.arange(BUCKETS, FEATURES), n)])
    value = np.concatenate([value, shape.ravel()])
    doc_of = np.concatenate([doc_of, np.repeat(np.arange(n), len(STRUCTURE))])
    order = np.argsort(doc_of, kind="stable")
    return Rows(feature[order], value[order], np.searchsorted(doc_of[order], np.arange(n + 1)))


class FactorisationMachine:
    """Weights of a two-class factorisation machine, fitted by Adam on log loss."""

    def __init__(self, factors: int = 6, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.bias = np.zeros(1)
        self.linear = np.zeros(FEATURES)
        self.pairs = rng.normal(0, 0.05, (FEATURES, factors))

    def _parts(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = self.pairs[rows.feature] * rows.value[:, None]
        sums = np.add.reduceat(own, rows.edges[:-1], axis=0)
        squares = np.add.reduceat(own ** 2, rows.edges[:-1], axis=0)
        line = np.add.reduceat(self.linear[rows.feature] * rows.value, rows.edges[:-1])
        return self.bias + line + 0.5 * (sums ** 2 - squares).sum(axis=1), own, sums

    def score(self, rows: Rows) -> np.ndarray:
        if len(rows.edges) < 2:
            return np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self._parts(rows)[0], -30, 30)))

    def fit(self, rows: Rows, label: np.ndarray, epochs: int = 12, batch: int = 256,
            rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
        """Both classes weigh the same, whatever their shares."""
        rng = np.random.default_rng(seed)
        share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
        held = [self.bias, self.linear, self.pairs]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in held]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for at in range(0, len(order), batch):
                rowset = order[at: at + batch]
                size = np.diff(rows.edges)[rowset]
                place = np.arange(size.sum()) + np.repeat(rows.edges[rowset] - (np.cumsum(size) - size), size)
                some = Rows(rows.feature[place], rows.value[place], np.concatenate([[0], np.cumsum(size)]))
                raw, own, sums = self._parts(some)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rowset]) * weight[rowset] / len(rowset)
                each = np.repeat(error, size)
                slope = (each * some.value)[:, None]
                by_pair = slope * (np.repeat(sums, size, axis=0) - own)
                grads = [np.array([error.sum()]),
                         np.bincount(some.feature, slope[:, 0], FEATURES) + decay * self.linear,
                         np.stack([np.bincount(some.feature, g, FEATURES) for g in by_pair.T], axis=1)
                         + decay * self.pairs]
                step += 1
                for p, g, (mean, square) in zip(held, grads, moments):
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """True for a fixed fifth of the documents, which training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label and features of every text, a short run of texts at a time."""
    for batch in batches:
        done, lengths = 0, _numbers(batch.column(1))
        for run in runs_of_texts(batch.column(0), SHORT_RUN):
            rows = features(run, lengths[done: done + len(run)])
            cut = rows.edges.astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "label": batch.column(2).slice(done, len(run)),
                "feature": pa.ListArray.from_arrays(pa.array(cut), pa.array(rows.feature.astype(np.int32))),
                "value": pa.ListArray.from_arrays(pa.array(cut), pa.array(rows.value.astype(np.float32)))})
            done += len(run)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                sample: int = 8000) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth.

    The sample takes the lowest hashes of doc_id, so it is the same in every run; its
    features (at most 4,108 figures a document) go to Spark's driver.  Several labels of one
    document count as their majority, ties as 0.  With labels of one class only, or none,
    every score is near that class's share.
    """
    chosen = (labels.select("doc_id", quoted(label_col).cast("double").alias("label"))
              .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((F.avg("label") > 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    table = (docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
             .select("text", F.col("n_chars").cast("double"), "label").limit(sample)
             .mapInArrow(_prepared, "label int, feature array<int>, value array<float>").toArrow().combine_chunks())
    machine = FactorisationMachine()
    if not len(table):
        return machine
    feature = table["feature"].combine_chunks()
    edges = np.concatenate([[0], np.cumsum(feature.value_lengths().to_numpy())])
    rows = Rows(feature.flatten().to_numpy().astype(np.int64),
                table["value"].combine_chunks().flatten().to_numpy().astype(float), edges)
    return machine.fit(rows, table["label"].to_numpy().astype(float))


def _numbers(column: pa.Array) -> np.ndarray:
    values = np.nan_to_num(column.to_numpy(zero_copy_only=False).astype(float), nan=0, posinf=0, neginf=0)
    return np.maximum(values, 0)


def quality_score(machine: FactorisationMachine, text: Column, stated_length: Column) -> Column:
    """The chance, 0 to 1, that a text is of label 1; NULL counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array, stated: pa.Array) -> pa.Array:
        out, done, lengths = [np.empty(0)], 0, _numbers(stated)
        for run in runs_of_texts(texts, SHORT_RUN):
            out.append(machine.score(features(run, lengths[done: done + len(run)])))
            done += len(run)
        return pa.array(np.concatenate(out))

    return score(text, stated_length.cast("double"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns unchanged."""
    machine, name = fit_quality(docs, labels), fresh_name(docs, "score")
    return (docs.withColumn(name, quality_score(machine, quoted("text"), quoted("n_chars")))
            .where(quoted(name) >= threshold).drop(name))


def scored_corpus(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document in ``documents``, learned from ``labels``."""
    docs = read_table(spark, root, "documents")
    machine = fit_quality(docs, read_table(spark, root, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality_score(machine, F.col("text"), F.col("n_chars")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
