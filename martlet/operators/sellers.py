"""Sellers judged by what they sold and how their orders went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.metrics import TOTAL


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, cancellations, punctuality and review score of every seller listed or selling.

    Three grains meet: items give ``items`` and ``gmv``; orders, each once per seller in it, give ``orders``,
    ``cancel_rate`` and ``on_time_rate``; reviews of those orders, each (review, order) once, give ``reviews`` and
    ``review_score``.  Items without an order count as sales only.  Rates and means without rows are NULL.

    Reviews shrink to one row per order before they meet the sellers, and the last grouping adds up one row per
    seller and grain, so a seller with a large share of all items is summed where the items are.
    """
    sold = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"), F.sum("item_gmv").cast(TOTAL).alias("gmv"))
    judged = (reviews.groupBy("order_id", "review_id").agg(F.max("review_score").alias("score"))
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.count("score").alias("scores"),
                                       F.sum("score").alias("score")))
    served = (items.select("seller_id", "order_id").distinct()
              .join(orders.select("order_id", "is_canceled", "on_time_flag"), "order_id")
              .join(judged, "order_id", "left").groupBy("seller_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_canceled").alias("canceled"),
                   F.avg("on_time_flag").alias("on_time_rate"), F.sum("reviews").alias("reviews"),
                   F.sum("scores").alias("scores"), F.sum("score").alias("score")))
    parts = (sellers.select("seller_id", "seller_state").unionByName(sold, allowMissingColumns=True)
             .unionByName(served, allowMissingColumns=True))
    together = parts.groupBy("seller_id").agg(*[F.max(c).alias(c) for c in parts.columns if c != "seller_id"])

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    def ratio(part: str, whole: str):
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    return together.select(
        "seller_id", "seller_state", count("items"), F.coalesce("gmv", F.lit(0)).cast(TOTAL).alias("gmv"),
        count("orders"), ratio("canceled", "orders").alias("cancel_rate"),
        F.col("on_time_rate").cast("double").alias("on_time_rate"), count("reviews"),
        ratio("score", "scores").alias("review_score"))
