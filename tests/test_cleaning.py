"""Cleaning of the raw tables, on rows made up for the test."""

import os

from martlet.plans.cleaning import clean_raw_tables
from martlet.schemas import ALL_RAW_TABLES, RAW_SCHEMAS

ORDER = {"order_id": "o1", "customer_id": "c1", "order_purchase_timestamp": "2022-01-01 00:00:00"}
ROWS = {
    "raw_orders": [ORDER | {"order_status": " Delivered \n", "order_approved_at": "2022-02-30 10:00:00"},
                   ORDER | {"order_status": "delivered"}, {"order_id": "o2"}],
    "raw_products": [{"product_id": "p1", "product_category_name": "CafÉ"}, {"product_id": "p2"}],
    "raw_order_items": [{"order_id": "o1", "product_id": "p1"}, {"order_id": "o1", "product_id": "p9"},
                        {"order_id": "o9", "product_id": "p9"}, {"order_id": "o9", "product_id": "p9"},
                        {"product_id": "p1"}],
    "raw_order_payments": [{"order_id": "o2"}, {"order_id": "o2"}, {"order_id": "o8"}],
    "raw_customers": [{"customer_id": "c1", "customer_city": " São Paulo", "customer_state": "sp"}],
}


def _write(spark, folder):
    for name in ALL_RAW_TABLES:
        rows = [tuple(r.get(c) for c in RAW_SCHEMAS[name].names) for r in ROWS.get(name, ())]
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_clean_tables_and_quarantine(spark, scratch):
    root, out = _write(spark, os.path.join(scratch, "raw")), os.path.join(scratch, "clean")
    report = {r[0]: tuple(r)[1:] for r in clean_raw_tables(spark, root, out).collect()}
    assert report == dict.fromkeys(ALL_RAW_TABLES, (0, 0, 0, 0, 0)) | {
        "raw_orders": (3, 1, 1, 0, 2), "raw_products": (2, 1, 0, 0, 2), "raw_order_items": (5, 0, 1, 3, 1),
        "raw_order_payments": (3, 0, 1, 1, 1), "raw_customers": (1, 1, 0, 0, 1)}

    aside = spark.read.parquet(os.path.join(out, "quarantine", "raw_order_items"))
    assert {(r["order_id"], r["product_id"], r["reason"]) for r in aside.collect()} == {
        ("o1", "p9", "unknown product"), ("o9", "p9", "unknown order, unknown product"), (None, "p1", "unknown order")}
    customer = spark.read.parquet(os.path.join(out, "raw_customers.parquet")).first()
    assert (customer["customer_city"], customer["customer_state"]) == ("são paulo", "SP")

    again = clean_raw_tables(spark, out, os.path.join(scratch, "again")).collect()
    assert all(r["rows_read"] == r["rows_written"] == report[r["table_name"]][4] and not r["repaired"] for r in again)
