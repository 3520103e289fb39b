"""Exact top-k inner products by a three-phase uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import quoted, read_table

QUERY_BLOCK = 4096
_CELLS = 1 << 22  # scores held at once


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` with every component x as floor(scale * x).

    Rows without an id or a vector, and vectors with a missing or non-finite component, are left out."""
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (df.select(quoted(id_col).cast("long").alias("vec_id"), quoted(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(usable)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))


class _Block:
    """Queries of one block by dimension."""

    def __init__(self, rows: list):
        self.ids = np.array([r["vec_id"] for r in rows], np.int64)
        sizes = np.array([len(r["vector"]) for r in rows], np.int64)
        self.by_size = {int(d): (np.flatnonzero(sizes == d),
                                 np.array([r["vector"] for r in rows if len(r["vector"]) == d]).reshape(-1, d))
                        for d in np.unique(sizes)}

    def meetings(self, batch: pa.RecordBatch):
        """(query numbers, query vectors, ids, vectors) of one dimension, a bounded number at a time."""
        ids, column = batch.column(0).to_numpy(), batch.column(1)
        sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
        first = np.cumsum(sizes) - sizes
        for d, (numbers, queries) in self.by_size.items():
            own = np.flatnonzero(sizes == d)
            step = max(1, _CELLS // len(numbers))
            for at in range(0, len(own), step):
                some = own[at: at + step]
                yield numbers, queries, ids[some], flat[first[some][:, None] + np.arange(d)]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-scoring vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both frames come from :func:`whole_vectors`.  A query meets all vectors of its own
    dimension but those with its id; equal scores go by the smaller id.  A repeated query
    id is one query.  Scores are exact while they stay below 2**53.

    Queries go in blocks of about 4,096, the only thing sent to every task.  For a block,

    1. every partition lists its ``k`` best scores for each query;
    2. the k-th best of all lists is a cutoff no answer can miss; with it, a partition
       drops the vectors whose first components and length already rule them out;
    3. it scores the remaining components of the others exactly and sends those at or above the
       cutoff, ``k`` at most, from which the answer is ranked.
    """
    spark = vectors.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    answers = None
    for number in range(n_blocks):
        block = _Block(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == number).collect())
        if len(block.ids):
            found = _search(vectors, block, k)
            answers = found if answers is None else answers.union(found)
    return answers if answers is not None else spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score long")


def _search(vectors: DataFrame, block: _Block, k: int) -> DataFrame:
    held = vectors.sparkSession.sparkContext.broadcast(block)

    def local_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = held.value
        best = np.full((len(block.ids), k), -np.inf)
        for batch in batches:
            for numbers, queries, ids, rows in block.meetings(batch):
                scores = queries @ rows.T
                scores[block.ids[numbers][:, None] == ids] = -np.inf
                scores = np.concatenate([best[numbers], scores], axis=1)
                best[numbers] = -np.partition(-scores, k - 1, axis=1)[:, :k]
        query, place = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_pydict({"query": pa.array(query, pa.int64()), "score": best[query, place]})

    lists = vectors.mapInArrow(local_lists, "query long, score double")
    kth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    cutoffs = np.full(len(block.ids), -np.inf)
    for row in lists.withColumn("rank", kth).where(F.col("rank") <= k).where(F.col("rank") == k).collect():
        cutoffs[row["query"]] = row["score"]
    cutoff = vectors.sparkSession.sparkContext.broadcast(cutoffs)

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = held.value
        for batch in batches:
            for numbers, queries, ids, rows in block.meetings(batch):
                half = rows.shape[1] // 2
                least = cutoff.value[numbers]
                known = queries[:, :half] @ rows[:, :half].T
                rest = np.linalg.norm(queries[:, half:], axis=1)[:, None] * np.linalg.norm(rows[:, half:], axis=1)
                query, row = np.nonzero((known + rest + 1 >= least[:, None]) & (block.ids[numbers][:, None] != ids))
                for at in range(0, len(query), _CELLS // 64):
                    q, r = query[at: at + _CELLS // 64], row[at: at + _CELLS // 64]
                    score = known[q, r] + np.einsum("ij,ij->i", queries[q, half:], rows[r, half:])
                    enough = score >= least[q]
                    q, r, score = q[enough], r[enough], score[enough]
                    order = np.lexsort((ids[r], -score, q))  # the best k of a query suffice
                    q, r, score = q[order], r[order], score[order]
                    place = np.arange(len(q)) - np.searchsorted(q, q)
                    q, r, score = q[place < k], r[place < k], score[place < k]
                    yield pa.RecordBatch.from_pydict({
                        "query_id": block.ids[numbers[q]], "vec_id": ids[r], "score": score.astype(np.int64)})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (vectors.mapInArrow(sufficient, "query_id long, vec_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best matches in ``embeddings`` of every vector whose id is divisible by ``every``."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return top_scores(vectors, vectors.where(F.col("vec_id") % every == 0), k)
