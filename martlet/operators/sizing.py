"""Join helpers that keep hot or NULL keys from piling into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when a count proves it holds at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension after counting it; beyond the limit the planner
    keeps a shuffled join (and adaptive execution may still broadcast it)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_null_key(key: Column, spread: Column) -> Column:
    """A join key that never matches when ``key`` is NULL but spreads those rows
    by ``spread`` instead of hashing them all to one partition."""
    return F.coalesce(key, F.concat(F.lit("\u0000null:"), spread.cast("string")))


def left_join_null_keys_aside(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left equi-join on ``key`` in which rows with a NULL key, which can never
    match, skip the join and get NULL right-hand columns.

    The join itself runs on the plain key column, so a partitioning or bucketing
    of ``left`` on it is reused, and NULL keys never pile into one task.  Meant
    for a ``left`` that is a table scan: it is read twice, and the NULL branch
    skips every Parquet row group whose statistics show no NULL key.
    """
    extra = [f for f in right.schema.fields if f.name != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(unmatched)
