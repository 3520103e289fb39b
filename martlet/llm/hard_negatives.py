"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors and rows are dealt into blocks, and every pair of blocks is one group of a join: a blocked
matrix product with bounded tasks, in which neither side is broadcast or passes the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.residues import inner_products
from martlet.llm.tables import quoted, stored

_CELLS = 1 << 20  # scores held at once
LOWEST = np.iinfo(np.int64).min


def _usable(rows: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    picked = rows.select(quoted(id_col).cast("long").alias("vec_id"), quoted(label_col).alias("label"),
                         quoted(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (picked.where("vec_id is not null and label is not null and vector is not null").where(~odd)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
            .withColumns({"row": F.monotonically_increasing_id(), "size": F.size("vector"),
                          "anchor": F.coalesce("anchor", F.lit(False))}))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def _deal(anchors: DataFrame, rows: DataFrame, keys: list[str], counts: DataFrame, block: int):
    """Both sides with the blocks they meet in: an anchor goes to every block of rows with
    its ``keys``, a row to every block of anchors.  Blocks hold about ``block`` rows."""
    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / block).cast("int")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("row"), blocks(count)).cast("int")

    sized = counts.where("anchors > 0")
    a = (anchors.join(sized, keys).withColumn("a", own("anchors"))
         .withColumn("b", F.explode(F.sequence(F.lit(0), blocks("rows") - 1))).drop("anchors", "rows"))
    b = (rows.join(sized, keys).withColumn("b", own("rows"))
         .withColumn("a", F.explode(F.sequence(F.lit(0), blocks("anchors") - 1))).drop("anchors", "rows"))
    a = a.select([F.col(c).alias(c) for c in a.columns])  # both sides may come from one table
    return a.groupBy(*keys, "a", "b"), b.groupBy(*keys, "a", "b")


def _scores(anchors: pa.Table, rows: pa.Table):
    """(numbers of some anchors, their scores with all rows), a bounded number at a time."""
    left, right = _matrix(anchors), _matrix(rows)
    step = max(1, _CELLS // max(1, len(right)))
    for at in range(0, len(left), step):
        yield np.arange(at, min(at + step, len(left))), inner_products(left[at: at + step], right)


def _first(score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` best scores in each row above LOWEST, the best first; ties by column."""
    kept = min(count, score.shape[1])
    least = np.partition(score, score.shape[1] - kept, axis=1)[:, [-kept]] if kept else score[:, :0]
    row, column = np.nonzero((score >= least) & (score > LOWEST)) if kept else (np.empty(0, int), np.empty(0, int))
    order = np.lexsort((column, -score[row, column], row))
    row, column = row[order], column[order]
    near = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[near], column[near]


def _by_id(rows: pa.Table) -> pa.Table:
    return rows.sort_by("vec_id")


def _nearest_of_label(count: int) -> Callable:
    def nearest(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            rows = _by_id(rows)
            ids, numbers = rows.column("vec_id").to_numpy(), rows.column("row").to_numpy()
            own = anchors.column("row").to_numpy()
            for some, score in _scores(anchors, rows):
                score[own[some][:, None] == numbers] = LOWEST
                a, r = _first(score, count)
                found.append(pa.table({"row": own[some[a]], "positive_id": ids[r], "positive_score": score[a, r]}))
        return pa.concat_tables(found) if found else pa.table(
            {"row": pa.array([], pa.int64()), "positive_id": pa.array([], pa.int64()),
             "positive_score": pa.array([], pa.int64())})

    return nearest


_NEGATIVES = "row long, place int, negative_id long, negative_score long"


def _within_windows(count: int, low: int, high: int) -> Callable:
    def within(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [pa.table({"row": pa.array([], pa.int64()), "place": pa.array([], pa.int32()),
                           "negative_id": pa.array([], pa.int64()), "negative_score": pa.array([], pa.int64())})]
        if len(anchors) and len(rows):
            rows = _by_id(rows)
            ids, own = rows.column("vec_id").to_numpy(), anchors.column("row").to_numpy()
            # Labels of any type, as numbers common to both sides.
            labels = pa.chunked_array([*anchors.column("label").chunks, *rows.column("label").chunks]) \
                .combine_chunks().dictionary_encode().indices.to_numpy()
            own_label, label = labels[:len(anchors)], labels[len(anchors):]
            positives = anchors.column("positives").to_pylist()
            for some, score in _scores(anchors, rows):
                score[own_label[some][:, None] == label] = LOWEST
                for place in range(max(len(positives[i]) for i in some)):
                    has = np.array([i for i in some if len(positives[i]) > place])
                    # Bounds in whole scores, from Python's integers, which don't overflow.
                    goals = [positives[i][place] for i in has.tolist()]
                    least = np.array([-(-low * goal // 100) for goal in goals])[:, None]
                    most = np.array([high * goal // 100 for goal in goals])[:, None]
                    part = score[has - some[0]]
                    fits = (part >= least) & (part <= most) & (part > LOWEST)
                    a, r = _first(np.where(fits, part, LOWEST), count)
                    found.append(pa.table({"row": own[has[a]], "place": np.full(len(a), place, np.int32),
                                           "negative_id": ids[r], "negative_score": part[a, r]}))
        return pa.concat_tables(found)

    return within


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: int = 256, block: int = 4096) -> DataFrame:
    """The best-scoring rows of other labels within a window under each of an anchor's positives.

    Scores are inner products of components floor(``scale`` * x).  Every row for which ``is_anchor`` holds
    has as positives its ``positives`` best other rows of the same label.  For each, the first ``negatives``
    rows of other labels count whose score is between ``window`` per cent of the positive's.  Higher
    scores come first, then smaller ids.  Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id, a label or a vector, and vectors with a missing or non-finite component, take no
    part.  Vectors of different length never meet.  Rows that repeat an id are rows of their own.  The job stops
    if a score could pass 5e17.

    Same labels meet first, in blocks per label, so a label that most rows share is many groups.  A task holds two
    blocks of about ``block`` vectors and a million scores.
    """
    held = stored(_usable(rows, is_anchor, id_col, label_col, vector_col, scale), "vectors")
    anchors = held.where("anchor").drop("anchor")
    others = held.drop("anchor")
    by_label = (held.groupBy("size", "label").agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")))
    a, b = _deal(anchors, others, ["size", "label"], by_label, block)
    near = a.cogroup(b).applyInArrow(_nearest_of_label(positives), "row long, positive_id long, positive_score long")
    best = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    near = stored(near.withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < positives), "positives")

    # At most ``positives`` scores per anchor, in order.
    goals = near.groupBy("row").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))),
                                                lambda p: p.positive_score).alias("positives"))
    by_size = by_label.groupBy("size").agg(F.sum("rows").alias("rows"), F.sum("anchors").alias("anchors"))
    a, b = _deal(anchors.join(goals, "row"), others, ["size"], by_size, block)
    far = a.cogroup(b).applyInArrow(_within_windows(negatives, *window), _NEGATIVES)
    best = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .join(near, ["row", "place"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
