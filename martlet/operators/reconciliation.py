"""Comparing facts: two builds of one fact, a stored fact with its update, payments with GMV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.metrics import TOTAL


def compare_builds(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per column of ``new``: how many of the rows in both builds differ in it.

    Rows are paired by ``key``, which must be unique in either build.  NULL equals NULL and differs from
    everything else.  ``null_on_one_side`` counts the differing rows of which one value is
    NULL.  For the key itself, ``compared`` counts the rows in either build and the other two those in
    only one.  Exchanging the builds changes nothing.
    """
    names = new.columns
    sides = [build.select(F.col(key).alias("key"), F.struct(*names).alias(side))
             for side, build in (("old", old), ("new", new))]
    pairs = sides[0].join(sides[1], "key", "full")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    measures = [F.count(F.lit(1)).alias("all"), F.count_if(both).alias("both")]
    for i, name in enumerate(names):
        a, b = F.col("old")[name], F.col("new")[name]
        measures += [F.count_if(both & ~a.eqNullSafe(b)).alias(f"differing_{i}"),
                     F.count_if(both & (a.isNull() != b.isNull())).alias(f"null_{i}")]
    alone = F.col("all") - F.col("both")
    rows = [F.struct(F.lit(name).alias("column_name"),
                     (F.col("all") if name == key else F.col("both")).alias("compared"),
                     (alone if name == key else F.col(f"differing_{i}")).alias("differing"),
                     (alone if name == key else F.col(f"null_{i}")).alias("null_on_one_side"))
            for i, name in enumerate(names)]
    return pairs.agg(*measures).select(F.inline(F.array(*rows)))


def _digest(columns: list[str]) -> Column:
    """SHA-256 of a row of plain values.  Every value is written after its length, so no two rows are spelled alike."""
    texts = [F.col(c).cast("string") for c in columns]
    spelled = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*spelled), 256))


def row_changes(stored: DataFrame, merged: DataFrame, key: str) -> DataFrame:
    """``key`` and ``change`` ('inserted' or 'updated') of the rows of ``merged`` that are not in
    ``stored`` just so; NULL equals NULL.  Only keys and digests of the rows are shuffled."""
    names = merged.columns
    before = stored.select(F.col(key).alias("_stored_key"), _digest(names).alias("_before"))
    now = merged.select(F.col(key), _digest(names).alias("_now"))
    joined = now.join(before, F.col(key).eqNullSafe(F.col("_stored_key")), "left")
    return (joined.where(~F.col("_before").eqNullSafe(F.col("_now")))
            .select(key, F.when(F.col("_before").isNull(), "inserted").otherwise("updated").alias("change")))


def reconcile_payments_with_gmv(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose payments don't equal the GMV of their items, with the difference and a reason.

    ``orders`` has ``payment_value_total``, ``items`` the ``item_gmv`` of every item.  A missing side counts as 0 in
    ``difference``, so the differences add up to total payments less the GMV of all items with an order."""
    gmv = items.groupBy("order_id").agg(F.sum("item_gmv").cast(TOTAL).alias("gmv"))
    paid, sold = F.col("payment_value_total"), F.col("gmv")
    difference = (F.coalesce(paid, F.lit(0)) - F.coalesce(sold, F.lit(0))).cast(TOTAL)
    reason = (F.when(paid.isNull(), "no_payment").when(sold.isNull(), "no_gmv")
              .when(difference > 0, "overpaid").otherwise("underpaid"))
    return (orders.select("order_id", "payment_value_total").join(gmv, "order_id", "left")
            .where(~paid.eqNullSafe(sold))
            .select("order_id", "payment_value_total", "gmv", difference.alias("difference"), reason.alias("reason")))
