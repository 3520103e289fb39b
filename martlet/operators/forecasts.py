"""Forecasts for planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 3
PRIOR_ITEMS = 1000
DEMAND = "product_category_en string, month date, actual long, forecast double"


def monthly_demand(items: DataFrame) -> DataFrame:
    """Dated items per category and month: one row each, so the result stays small."""
    return items.where("order_date is not null").groupBy(
        "product_category_en", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("number")).agg(
        F.count(F.lit(1)).alias("items"), F.max("order_date").alias("last_date"))


def _forecast(demand: DataFrame, origin: int, tested: bool) -> DataFrame:
    """Demand in the months after ``origin``, learned from the months up to it.

    The market's demand of a year earlier grows as the last three months did against theirs.  A category's part
    in it is that of the same month a year earlier, drawn towards its part in the last twelve months as if that
    had been seen on ``PRIOR_ITEMS`` more items, which keeps small categories steady."""
    def between(first: int, last: int) -> Column:
        return F.sum(F.when(F.col("number").between(first, last), F.col("items")).otherwise(0))

    ahead = range(1, HORIZON + 1)
    sums = [between(origin - 11, origin).alias("year"),
            *(between(origin + h - 12, origin + h - 12).alias(f"season_{h}") for h in ahead)]
    market = demand.agg(*sums, between(origin - 2, origin).alias("recent"),
                        between(origin - 14, origin - 12).alias("before")).first()
    rows = []
    for h in ahead:
        season = market[f"season_{h}"]
        total = season * market["recent"] / market["before"] if season and market["before"] else market["recent"] / 3
        usual = F.col("year") / max(market["year"], 1)
        part = (F.col(f"season_{h}") + PRIOR_ITEMS * usual) / (season + PRIOR_ITEMS)
        month = date((origin + h) // 12, (origin + h) % 12 + 1, 1)
        rows.append(F.struct(F.lit(month).alias("month"), (F.col(f"actual_{h}") if tested else F.lit(None).cast("long"))
                             .alias("actual"), (part * total).cast("double").alias("forecast")))
    return (demand.groupBy("product_category_en")
            .agg(*sums, *(between(origin + h, origin + h).alias(f"actual_{h}") for h in ahead))
            .select("product_category_en", F.inline(F.array(*rows))))


def forecast_category_demand(demand: DataFrame) -> DataFrame:
    """Expected items per category in the three months after the last complete one, and a test on the last three.

    ``demand`` comes from ``monthly_demand``.  Test months carry what was sold (``actual``) and are forecast from
    earlier months only.  A month is complete if there are items from its last day or later.
    """
    last = demand.agg(F.max("last_date")).first()[0]
    if last is None:
        return demand.sparkSession.createDataFrame([], DEMAND)
    after = last + timedelta(days=1)
    complete = after.year * 12 + after.month - 2
    return _forecast(demand, complete - HORIZON, True).union(_forecast(demand, complete, False))
