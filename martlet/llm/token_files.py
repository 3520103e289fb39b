"""Token-id files: documents as Simple-8b words in ascending document order.

A file is Parquet.  A row holds a run of whole documents of about a million ids:

========== ============================================================
part       number of the file's range of documents, ascending with doc_id
start      ids in this part before the row
doc_ids    the documents, in order
counts     ids of each document
words      the ids as 64-bit little-endian Simple-8b words
blocks     first word of each block of 128 ids
escapes    values too wide for a word, 64-bit little-endian
========== ============================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm import simple8b
from martlet.llm.tables import quoted, read_table
from martlet.llm.tokens import WORD_VOCABULARY, WordEncoder, default_tokenizer, read_definition, with_end
from martlet.llm.words import runs_of_texts
from martlet.session import scratch_path

FILE_SCHEMA = ("part int, start long, doc_ids array<long>, counts array<long>, "
               "words binary, blocks array<int>, escapes binary")

def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 1,
                      keeps_spaces: bool = False, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids to ``path``.

    Documents are range-partitioned and sorted by ``id_col`` (NULL first, equal
    ids by text), so the files read in order are the corpus in order.  A NULL or
    empty text holds the end id alone.  Other columns are not stored.  The text
    is shuffled rather than its ids, since sampling the ranges then needs no encoding.
    """
    definition = read_definition(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition, keeps_spaces)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in runs_of_texts(batch.column(1)):
                ids, counts = with_end(*encoder.encode(texts.to_pylist()), end_id)
                words, blocks, escapes = simple8b.encode(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
                    "doc_ids": pa.array([batch.column(0).slice(done, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    "counts": pa.array([counts], pa.list_(pa.int64())),
                    "words": [words.astype("<u8").tobytes()],
                    "blocks": pa.array([blocks], pa.list_(pa.int32())),
                    "escapes": [escapes.astype("<u8").tobytes()]})
                start += len(ids)
                done += len(texts)

    rows = docs.select(quoted(id_col).cast("long").alias("doc_id"), quoted(text_col).alias("text"))
    # Repeated ids are split over ranges by text length, then by a number of the row.
    ordered = (rows.withColumn("size", F.length("text")).withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange("doc_id", "size", "row").sortWithinPartitions("doc_id", "size", "row"))
    ordered.select("doc_id", "text").mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids`` (its ids as 32-bit little-endian integers)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.array(row["blocks"], np.int64),
                                      np.frombuffer(row["escapes"], "<u8"), int(counts.sum())).astype("<u4")
                ends = np.cumsum(counts)
                data, ends4 = ids.tobytes(), np.concatenate([[0], ends * 4]).tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "part": pa.array([row["part"]] * len(counts), pa.int32()),
                    "start": pa.array(row["start"] + ends - counts),
                    "ids": pa.array([data[a:b] for a, b in zip(ends4[:-1], ends4[1:])], pa.binary())})

    files = spark.read.schema(T._parse_datatype_string(FILE_SCHEMA)).parquet(path)
    # One row per part: the ids in all parts before it.
    sizes = files.groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = {row["part"]: row["size"] for row in sizes.collect()}
    total, starts = 0, []
    for part in sorted(before):
        starts.append((part, total))
        total += before[part]
    offsets = spark.createDataFrame(starts, "part int, before long")
    return (files.mapInArrow(decode, "doc_id long, part int, start long, ids binary")
            .join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def corpus_token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and report what they hold: per document its
    place in the stream of ids, its number of ids and their CRC-32."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path,
                      tokenizer_file or default_tokenizer(WORD_VOCABULARY))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
