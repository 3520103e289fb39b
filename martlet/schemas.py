"""Declared schemas, keys and constraints of the raw and mart layers."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, ShortType,
                               StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)


def _struct(spec: str) -> StructType:
    types = {
        "string": StringType(), "int": IntegerType(), "double": DoubleType(),
        "money": MONEY, "smallint": ShortType(), "date": DateType(),
        "timestamp_ntz": TimestampNTZType(),
    }
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# Raw exports: times arrive as text and money as decimal(12,2).
RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": _struct(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"),
    "raw_order_items": _struct(
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price money, freight_value money"),
    "raw_order_payments": _struct(
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value money"),
    "raw_customers": _struct(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"),
    "raw_products": _struct(
        "product_id string, product_category_name string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"),
    "raw_category_translation": _struct(
        "product_category_name string, product_category_name_english string"),
    "raw_sellers": _struct(
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"),
    "raw_reviews": _struct(
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, "
        "review_answer_timestamp string"),
    "raw_geolocation": _struct(
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"),
}

REQUIRED_TABLES = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_customers",
                   "raw_products", "raw_category_translation")
OPTIONAL_TABLES = ("raw_sellers", "raw_geolocation", "raw_reviews")
ALL_RAW_TABLES = REQUIRED_TABLES + OPTIONAL_TABLES

# Declared key of each raw table, used by the profile and duplicate reports.
# Payments and geocodes are expected to repeat their profile key.
PROFILE_KEYS: dict[str, tuple[str, ...]] = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id",),
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_category_translation": ("product_category_name",),
    "raw_sellers": ("seller_id",),
    "raw_reviews": ("review_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}

# Grain of each raw table, used for the three-way repetition report.
GRAIN_KEYS: dict[str, tuple[str, ...]] = dict(
    PROFILE_KEYS,
    raw_order_payments=("order_id", "payment_sequential"),
    raw_reviews=("review_id", "order_id"),
)

FACT_ORDERS = _struct(
    "order_id string, customer_id string, customer_unique_id string, order_status string, "
    "order_purchase_ts timestamp_ntz, order_purchase_date date, order_delivered_ts timestamp_ntz, "
    "order_estimated_ts timestamp_ntz, customer_city string, customer_state string, "
    "payment_value_total money, orders_cnt smallint, items_cnt int, revenue_order money, "
    "delivered_days int, estimated_gap_days int, on_time_flag smallint, is_canceled smallint, "
    "is_new_customer smallint")

FACT_ORDER_ITEMS = _struct(
    "order_id string, order_item_id int, product_id string, seller_id string, customer_id string, "
    "customer_unique_id string, order_purchase_ts timestamp_ntz, order_date date, "
    "order_status string, customer_city string, customer_state string, "
    "product_category_name string, product_category_en string, product_weight_g int, "
    "product_length_cm int, product_height_cm int, product_width_cm int, item_price money, "
    "freight_value money, item_gmv money, item_cnt smallint")

DIM_DATE = _struct(
    "date_id date, year int, quarter int, month_num int, month_name string, year_month string, "
    "week_of_year int, day_of_week int, day_name string, is_weekend smallint, "
    "is_month_start smallint, is_month_end smallint")

MART_SCHEMAS = {"fact_orders": FACT_ORDERS, "fact_order_items": FACT_ORDER_ITEMS,
                "dim_date": DIM_DATE}
MART_KEYS = {"fact_orders": ("order_id",), "fact_order_items": ("order_id", "order_item_id"),
             "dim_date": ("date_id",)}

# Declared mart constraints: NOT NULL columns, 0/1 flag domains and text limits.
NOT_NULL = {"fact_orders": ("order_id", "is_canceled"),
            "fact_order_items": ("order_id", "order_item_id"),
            "dim_date": ("date_id",)}
FLAG_COLUMNS = ("on_time_flag", "is_canceled", "is_new_customer", "is_weekend",
                "is_month_start", "is_month_end")
# Maximum lengths, in characters, of the mart text columns.
TEXT_LIMITS = {
    "order_id": 50, "customer_id": 50, "customer_unique_id": 50, "product_id": 50,
    "seller_id": 50, "order_status": 32, "customer_city": 64, "customer_state": 8,
    "product_category_name": 128, "product_category_en": 128, "month_name": 16,
    "day_name": 16, "year_month": 7,
}
