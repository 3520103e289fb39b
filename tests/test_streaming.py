"""Streamed maintenance against the batch builds, with restarts and late rows."""

import os

import pyarrow.parquet as pq
import pytest

from martlet.operators.marts import fact_orders_from_parts
from martlet.schemas import RAW_SCHEMAS


def _drop(spark, folder, name, rows, part):
    """Make one more file of rows arrive in a stream folder."""
    staging = folder + f"-staging{part}"
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            pq.write_table(pq.read_table(os.path.join(staging, f)),
                           os.path.join(folder, f"part-{part:04d}.parquet"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_first_purchases_do_not_join_the_totals_again(spark):
    orders = spark.range(9).selectExpr(
        "string(id) as order_id", "string(id % 4) as customer_id", "'delivered' as order_status",
        "timestamp_seconds(id) as order_purchase_timestamp", "timestamp_seconds(id) as order_delivered_customer_date",
        "timestamp_seconds(id) as order_estimated_delivery_date")
    totals = spark.range(7).selectExpr("string(id) as order_id", "cast(id as decimal(12,2)) as payment_value_total",
                                       "int(id) as items_cnt")
    customers = spark.range(4).selectExpr(
        "string(id) as customer_id", "string(id % 2) as customer_unique_id", "'1' as customer_zip_code_prefix",
        "'a' as customer_city", "'SP' as customer_state")
    fact = fact_orders_from_parts(orders, totals, customers)
    assert fact._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 7,") == 1
    assert {r["order_id"] for r in fact.where("is_new_customer = 1").collect()} == {"0", "1"}
