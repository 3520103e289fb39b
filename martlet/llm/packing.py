"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martlet.llm.tables import quoted, read_table, stored
from martlet.llm.tokens import BYTE_VOCABULARY, WordEncoder, default_tokenizer, read_definition, with_end
from martlet.llm.words import SHORT_RUN, runs_of_texts

# Words an encoder remembers, about 700 bytes each.
REMEMBERED = 400_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


class OpenBins:
    """Open sequences by room left, under a segment tree that finds the tightest fit.

    A leaf stands for an amount of room and holds runs of consecutive sequences
    with just that room; an inner node knows whether any leaf below is in use.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << (capacity + 1 - 1).bit_length()
        self.used = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, n: int) -> None:
        if n:
            self.runs.setdefault(room, []).append((first, n))
            self._mark(room)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.used[node] = bool(self.runs.get(room))
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        """The least room of at least ``size`` that some sequence has."""
        node = size + self.leaves
        if node >= 2 * self.leaves:
            return None
        while not self.used[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of the level
                return None
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces of every length at once.

    Pieces of one length are interchangeable, so sequences with equal room are
    filled together; the outcome is that of placing the pieces one by one.  Rows
    are (length, first rank, end rank, first sequence, pieces per sequence,
    offset): pieces of a length are ranked from 0.  Each length splits at most one
    run of sequences, so the plan has a few rows per length however many pieces there are.
    """
    bins, plan, opened = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                each = capacity // length
                room, first, n = capacity, opened, -(-left // each)
                opened += n
            else:
                first, n = bins.take(room)
            each = room // length
            placed = min(left, n * each)
            plan.append((length, rank, rank + placed, first, each, capacity - room))
            full, rest = divmod(placed, each)
            bins.add(room - each * length, first, full)
            if rest:
                bins.add(room - rest * length, first + full, 1)
            bins.add(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + placed, left - placed
    return plan


@F.arrow_udf(LongType())
def _rank_in_task(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The number of earlier rows of the task with the same length."""
    seen = np.zeros(0, np.int64)
    for batch in lengths:
        length = batch.to_numpy()
        seen = np.concatenate([seen, np.zeros(max(0, length.max(initial=-1) + 1 - len(seen)), np.int64)])
        order = np.argsort(length, kind="stable")
        of_length = length[order]
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - np.searchsorted(of_length, of_length)
        yield pa.array(rank + seen[length])
        seen += np.bincount(length, minlength=len(seen))


def pack_best_fit(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences hold at most ``capacity``.

    Lengths must lie between 1 and ``capacity``; a piece outside that range, or
    without a length, stops the job.  Only the number of pieces per length, at most
    ``capacity`` rows, reaches the driver.  Pieces are ranked within their length as they are written, task
    by task, so they aren't sorted and a length that most pieces share is no single group.  Columns of
    ``pieces`` called ``sequence_id`` or ``offset`` are replaced.
    """
    if not 0 < capacity <= 1 << 20:
        raise ValueError("capacity must be between 1 and 2**20")
    size = quoted(length_col).cast("long")
    checked = F.when(size.between(1, capacity), size).otherwise(
        F.raise_error(F.lit(f"a piece's length is not between 1 and {capacity}")).cast("long"))
    held = stored(pieces.select(F.struct(*[quoted(c) for c in pieces.columns if c not in ("sequence_id", "offset")])
                                .alias("row"), checked.alias("length"))
                  .withColumns({"part": F.spark_partition_id(), "rank": _rank_in_task("length")}), "pieces")
    per_part = held.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = per_part.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity),
        "length long, first long, end long, sequence long, each long, base long")
    ranked = held.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    nth = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan), "length").where("rank >= first and rank < end")
            .select("row.*", (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("base") + nth % F.col("each") * F.col("length")).alias("offset")))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, *, end_id: int = 2,
                 keeps_spaces: bool = True, specials_as_text: bool = False, id_col: str = "doc_id",
                 text_col: str = "text", remembered: int = REMEMBERED) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut only those longer than ``capacity``.

    The first piece of a cut document takes the remainder, the others are full.
    ``specials_as_text`` keeps texts from spelling special tokens.  NULL and empty texts hold the end id alone.  ``ids`` are 32-bit little-endian.
    Every Python worker keeps the ids of about ``remembered`` words, also while later stages run; fewer take less memory and more time.
    """
    definition = read_definition(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition, keeps_spaces, remembered, specials_as_text)
        for batch in batches:
            done = 0
            for texts in runs_of_texts(batch.column(1), SHORT_RUN):
                ids, counts = with_end(*encoder.encode(texts.to_pylist()), end_id)
                number = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                first = counts - (number - 1) * capacity
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[doc], capacity)
                at = ((np.cumsum(counts) - counts)[doc] + start) * 4
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(done + doc)),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids": pa.array([data[a:b] for a, b in zip(at.tolist(), (at + length * 4).tolist())],
                                    pa.binary())})
                done += len(texts)

    return docs.select(quoted(id_col).cast("long").alias("doc_id"),
                       quoted(text_col).alias("text")).mapInArrow(cut, PIECES)


def packed_corpus(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                  capacity: int = 1024) -> DataFrame:
    """Where each piece of ``documents`` lies in the packed sequences, with the CRC-32 of its ids."""
    pieces = token_pieces(read_table(spark, root, "documents"),
                          tokenizer_file or default_tokenizer(BYTE_VOCABULARY), capacity)
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length",
                                       F.crc32("ids").alias("ids_crc32")), capacity)
