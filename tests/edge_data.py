"""A hand-built marketplace with one order per edge case (all rows made up for the tests)."""

from __future__ import annotations

import os
from decimal import Decimal as D

from pyspark.sql import SparkSession

from martlet.schemas import RAW_SCHEMAS

ORDERS = [
    # order_id, customer_id, status, purchased, delivered, estimated
    ("o1", "c1", "delivered", "2016-12-31 23:00:00", "2017-01-09 18:00:00", "2017-01-10 00:00:00"),
    ("o2", "c2", "delivered", "2016-12-31 23:00:00", "2017-01-10 06:00:00", "2017-01-10 00:00:00"),
    ("o3", "c3", "delivered", "2017-01-15 10:00:00", "2017-01-25 00:00:00", "2017-01-25 00:00:00"),
    ("o4", "c4", "canceled", "2017-01-20 08:00:00", None, "2017-02-01 00:00:00"),
    ("o5", "c5", "unavailable", "2017-02-01 12:00:00", None, "2017-02-10 00:00:00"),
    ("o6", "c9", "delivered", "2017-02-01 12:00:00", "2017-02-01 07:00:00", None),
    ("o7", "c6", None, None, None, None),
]
CUSTOMERS = [("c1", "u1", 1000, "alpha", "SP"), ("c2", "u1", 1000, "alpha", "SP"),
             ("c3", "u1", 2000, "beta", "RJ"), ("c4", None, 3000, "gamma", "MG"),
             ("c5", "u2", 2000, "beta", "RJ"), ("c6", "u2", 2000, "beta", "RJ")]
PAYMENTS = [("o1", 1, "credit_card", 1, D("60.00")), ("o1", 2, "voucher", 1, D("50.00")),
            ("o2", 1, "boleto", 1, D("40.00")), ("o3", 1, "credit_card", 2, D("25.50")),
            ("o4", 1, "credit_card", 1, D("30.00")), ("o6", 1, "voucher", 1, D("0.00")),
            ("o7", 1, "credit_card", 1, None)]
ITEMS = [("o1", 1, "p1", "s1", "2017-01-02 00:00:00", D("45.00"), D("10.00")),
         ("o1", 2, "p1", "s1", "2017-01-02 00:00:00", D("45.00"), D("10.00")),
         ("o2", 1, "p2", "s2", "2017-01-02 00:00:00", D("35.00"), D("5.00")),
         ("o3", 1, "p3", "s2", "2017-01-17 00:00:00", D("25.50"), D("0.00")),
         ("o4", 1, "p9", "s1", "2017-01-22 00:00:00", D("30.00"), None),
         ("o8", 1, "p1", "s1", "2017-03-01 00:00:00", D("10.00"), D("2.00"))]
PRODUCTS = [("p1", "cat_a", 10, 100, 1, 500, 10, 10, 10),
            ("p2", "cat_b", 10, 100, 1, 600, 10, 10, 10),
            ("p3", None, None, None, None, None, None, None, None)]
TRANSLATION = [("cat_a", "category_a")]


def raw_rows(orders=ORDERS, customers=CUSTOMERS, payments=PAYMENTS, items=ITEMS,
             products=PRODUCTS, translation=TRANSLATION) -> dict[str, list]:
    return {
        "raw_orders": [(o[0], o[1], o[2], o[3], None, None, o[4], o[5]) for o in orders],
        "raw_customers": list(customers), "raw_order_payments": list(payments),
        "raw_order_items": list(items), "raw_products": list(products),
        "raw_category_translation": list(translation),
    }


def write_raw(spark: SparkSession, folder: str, rows: dict[str, list] | None = None) -> str:
    rows = rows or raw_rows()
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
