"""Shared steps: intermediate tables, fresh column names and connected components."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps then read fixed rows from storage every executor can reach, so
    a lost executor costs a re-read, never a different answer.
    """
    return _written(df, label)[0]


def _written(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def _remove(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables that the caller wrote itself and won't read again."""
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


class Steps:
    """Tables that only the steps of one job read, to be removed once a later table holds what they led to."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, []

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        df, path = _written(df, label)
        self._paths.append(path)
        return df

    def remove(self) -> None:
        _remove(self._spark, self._paths)
        self._paths = []


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet."""
    return f"{stem}_{uuid.uuid4().hex[:8]}"


def quoted(name: str) -> Column:
    """The top-level column called ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def likely_among(df: DataFrame, id_col: str, ids: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """The rows of ``df`` whose id may be in ``ids``, and few others, without a shuffle.

    For use before a join with few of the rows."""
    return df.where(may_be_among(quoted(id_col), ids, bits))


def may_be_among(id_column: Column, ids: DataFrame, bits: int = 1 << 24) -> Column:
    """Whether an id may be in ``ids``: true for all that are, and for few others.

    It looks up a hash of the id in a table of
    ``bits`` bits (2 MB), so no row of ``ids`` is missed however many there are."""
    def bit(column: Column) -> Column:
        return F.pmod(F.xxhash64(column.cast("long")), F.lit(bits))

    words = (ids.select(bit(F.col(ids.columns[0])).alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("mask")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy()
    held = ids.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def among(places: pa.Array) -> pa.Array:
        place = places.to_numpy(zero_copy_only=False)
        return pa.array((held.value[place // 64] >> (place % 64)) & 1 == 1)

    return among(bit(id_column))


def repeated_keys(keys: DataFrame, most_bits: int = 1 << 28) -> np.ndarray:
    """A table of bits that holds every 64-bit ``key`` occurring twice or more, and few others.

    Keys are counted by 48 of their bits.  The table grows with the repeated keys up to 32 MB; beyond
    that it lets more single keys pass, and still every repeated one."""
    cut = F.col("key").bitwiseAND(F.lit((1 << 48) - 1)).alias("key")
    steps = Steps(keys.sparkSession)
    table = key_table(steps.stored(keys.select(cut).groupBy("key").count().where("count > 1").select("key"),
                                   "repeated-keys"), most_bits)
    steps.remove()
    return table


def key_table(keys: DataFrame, most_bits: int = 1 << 28) -> np.ndarray:
    """A table of bits that holds every 64-bit ``key``, and few others."""
    bits = min(most_bits, 1 << max(16, (keys.count() * 16).bit_length()))
    bit = F.col("key").bitwiseAND(F.lit(bits - 1))
    words = (keys.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("mask")).toArrow())
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy()
    return table.view(np.uint64)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned ``keys`` may be in a table of bits; all that are in it, and few others."""
    bit = keys & np.uint64(len(table) * 64 - 1)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _may_hold(spark: SparkSession, table: np.ndarray, hashes: Column) -> Column:
    """Whether a table of bits may hold a 64-bit hash."""
    held = spark.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def among(hashes: pa.Array) -> pa.Array:
        return pa.array(may_hold(held.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return among(hashes)


def likely_repeated(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` whose 64-bit hash ``name`` occurs twice or more, and few others, without shuffling whole rows."""
    return df.where(_may_hold(df.sparkSession, repeated_keys(df.select(F.col(name).alias("key"))), F.col(name)))


def likely_matching(df: DataFrame, others: DataFrame, on: list[str]) -> Column:
    """Whether a row of ``df`` may have a match in ``others``: true for all that have one, and for few others.

    Joins with few of the rows then shuffle only those.  The columns ``on`` must have the same types in both."""
    key = F.xxhash64(*on)
    return _may_hold(df.sparkSession, key_table(others.select(key.alias("key"))), key)


def without_matches(df: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """The rows of ``df`` that have no match in ``others``; most of them aren't shuffled."""
    likely = likely_matching(df, others, on)
    return df.where(~likely).unionByName(df.where(likely).join(others, on, "left_anti").select(df.columns))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every vertex of an undirected edge list to the smallest vertex it reaches.

    ``edges`` holds integer vertices in columns ``a`` and ``b``.  Returns one row
    (``vertex``, ``component``) per vertex with an edge to another one.  Each round
    points the larger neighbours of every vertex to its smallest neighbour, then the
    smaller ones (large-star and small-star contraction), so a chain of n edges takes about
    log n rounds.  No vertex's neighbours are gathered: a step is a grouped minimum, stored,
    and a join of two plain tables, which adaptive execution splits where a vertex is hot.
    A round's tables are removed once the next round's links are written.
    """
    links, kept = _written(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                           .where("u <> v").distinct(), "links")
    size = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least, first = _written(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        large, second = _written(links.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u")
                                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large")
        least, third = _written(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                              F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")
        done = [kept, first, second, third]
        links, kept = _written(small.where("u <> v").distinct(), "links")
        _remove(links.sparkSession, done)
        # Stars are left when no vertex has two links and no centre has one itself.
        before, size = size, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            break
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
