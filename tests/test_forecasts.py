"""Demand forecasts: what they may learn from, and that they beat repeating last year's demand."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from martlet.operators.forecasts import forecast_category_demand, monthly_demand
from martlet.plans import reports


@pytest.fixture(scope="module")
def demand(spark, data_root):
    return monthly_demand(reports.dated_product_items(spark, os.path.join(data_root, "sf0.01"))).toPandas()


def test_beats_last_year(spark, demand):
    rows = forecast_category_demand(spark.createDataFrame(demand)).toPandas()
    assert len(rows) == 6 * len(demand["product_category_en"].unique())
    assert (rows["forecast"] >= 0).all() and rows["actual"].notna().sum() * 2 == len(rows)
    sold = dict(zip(zip(demand["product_category_en"], demand["number"]), demand["items"]))
    tested = rows[rows["actual"].notna()]
    naive = [sold.get((c, (m.year - 1) * 12 + m.month - 1), 0) for c, m in zip(tested["product_category_en"], tested["month"])]
    ours, theirs = (tested["forecast"] - tested["actual"]).abs().sum(), (tested["actual"] - naive).abs().sum()
    assert tested["actual"].sum() >= 500 and ours < theirs


def test_test_months_teach_nothing(spark, demand):
    held = spark.createDataFrame(demand)
    rows = forecast_category_demand(held)
    first = rows.where("actual is not null").agg(F.min("month")).first()[0]
    later = F.col("number") >= first.year * 12 + first.month - 1
    changed = forecast_category_demand(held.withColumn("items", F.when(later, F.col("items") * 7).otherwise(F.col("items"))))
    tests = [{(r[0], r[1], r[3]) for r in df.where("actual is not null").collect()} for df in (rows, changed)]
    assert tests[0] == tests[1]


def test_short_history_and_no_history(spark):
    items = spark.createDataFrame([("a", date(2022, 12, 31)), (None, date(2022, 12, 1)), ("b", None)],
                                  "product_category_en string, order_date date")
    rows = forecast_category_demand(monthly_demand(items)).collect()
    assert {(r[0], r[1].isoformat(), r[2]) for r in rows} == {
        (c, m, (m == "2022-12-01") * 1 if m < "2023" else None) for c in ("a", None)
        for m in ("2022-10-01", "2022-11-01", "2022-12-01", "2023-01-01", "2023-02-01", "2023-03-01")}
    assert all(r["forecast"] is not None and r["forecast"] >= 0 for r in rows)
    assert forecast_category_demand(monthly_demand(items.limit(0))).count() == 0
