"""Rendezvous hashing of record keys over weighted shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import fresh_name, quoted, read_table, stored


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that bids highest for ``key``.

    Shard i bids ``-weights[i] / ln(u)`` with u in (0, 1) hashed from the key and i,
    so it gets its weight's share of the keys, and a new shard only takes keys that it
    outbids all others for: no key moves between old shards.  A NULL key is one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    text = F.coalesce(key.cast("string"), F.lit(""))

    def bid(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(text, key.isNull(), F.lit(shard)), 11)
        return -F.lit(float(weight)) / F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 53)))

    bids = F.array(*(F.struct(bid(i, w).alias("bid"), F.lit(-i).alias("shard")) for i, w in enumerate(weights)))
    return -F.array_max(bids)["shard"]


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    Rows are numbered within the partition that wrote them and moved up by the
    rows of earlier partitions, so a large group is spread over many tasks.  Each row's
    place is stored first, so a task that runs again gives the same numbers.
    """
    place, part, before = (fresh_name(df, stem) for stem in ("place", "part", "before"))
    held = (stored(df.withColumn(place, F.monotonically_increasing_id()), "numbered")
            .withColumn(part, F.shiftright(place, 33)))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (held.groupBy(group, part).agg(F.count("*").alias(before))
              .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    nth = F.row_number().over(Window.partitionBy(group, part).orderBy(place)) - 1
    return (held.withColumn(name, nth).join(starts, [group, part])
            .withColumn(name, (F.col(name) + F.col(before)).cast("long")).drop(place, part, before))


def sharded_corpus(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard and place of every document, and its shard if there were one more.

    ``size`` is the text's UTF-8 length plus 8; a NULL text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(quoted("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(quoted("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return number_within(rows, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
