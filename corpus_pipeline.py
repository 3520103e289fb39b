"""From raw documents to packed training sequences, stage by stage.

    from corpus_pipeline import run
    run(spark, "/data/corpus")     # reads documents, labels and benchmark there

Every stage's result is written before the next one starts, so no stage repeats the work of
earlier ones, also after lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.llm import decontamination, packing, private_data, quality, similarity
from martlet.llm.tables import read_table, stored
from martlet.llm.tokens import BYTE_VOCABULARY, default_tokenizer

SEQUENCE_LENGTH = 1024
# The workers also hold what earlier stages left, and the pieces move with all their ids.
REMEMBERED_WORDS = 100_000


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, root, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return similarity.one_of_each_group(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    return decontamination.clean_documents(docs, read_table(spark, root, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts."""
    return private_data.mask_private_data(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 1,024 tokens."""
    pieces = packing.token_pieces(docs, default_tokenizer(BYTE_VOCABULARY), SEQUENCE_LENGTH,
                                  specials_as_text=True, remembered=REMEMBERED_WORDS)
    return packing.pack_best_fit(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data", mask_private),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``: the pieces of the packed sequences with their token ids."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
