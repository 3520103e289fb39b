"""Builders of the star schema: the order fact, the item fact and the calendar.

Grain rules: payments and items are reduced to one row per order *before* they
meet the orders, so no join fans out; product contribution lives only in the
item fact.  Every join is a left join, so no order or item is dropped, and a
NULL key never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions import (calendar_columns, date_spine, delivered_days,
                               estimated_gap_days, is_canceled, item_gmv, on_time_flag,
                               parse_timestamp)
from martlet.operators.sizing import (broadcast_if_bounded, left_join_null_keys_aside,
                                     spread_null_key)
from martlet.schemas import DIM_DATE, FACT_ORDER_ITEMS, FACT_ORDERS, MONEY

WIDE_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "customer_unique_id", "customer_zip_code_prefix",
    "customer_city", "customer_state", "payment_value_total", "items_cnt",
    "order_purchase_date", "delivered_days", "estimated_gap_days", "on_time_flag",
    "is_canceled", "revenue_order", "orders_cnt", "is_new_customer",
]

WIDE_ITEM_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value", "customer_id", "order_status", "order_purchase_timestamp",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "product_category_name", "product_name_length", "product_description_length",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "product_category_name_english", "order_date", "item_gmv", "item_cnt",
]


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Sum of non-NULL payment values per order (NULL when every value is NULL).
    Exact repeats each count: the export's rows are the payments."""
    return (payments.groupBy("order_id")
            .agg(F.sum("payment_value").cast(MONEY).alias("payment_value_total")))


def items_per_order(items: DataFrame) -> DataFrame:
    """Item rows per order."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("items_cnt"))


def parsed_orders(orders: DataFrame) -> DataFrame:
    """Raw orders with the purchase, delivery and estimate times parsed strictly."""
    return orders.withColumns({
        "order_purchase_timestamp": parse_timestamp("order_purchase_timestamp",
                                                    "order_purchase_timestamp"),
        "order_delivered_customer_date": parse_timestamp("order_delivered_customer_date",
                                                         "order_delivered_customer_date"),
        "order_estimated_delivery_date": parse_timestamp("order_estimated_delivery_date",
                                                         "order_estimated_delivery_date"),
    })


def with_customer(df: DataFrame, customers: DataFrame, spread: str = "order_id") -> DataFrame:
    """Left join of the customer attributes on ``customer_id``."""
    cust = customers.withColumnRenamed("customer_id", "_cust_key")
    key = spread_null_key(F.col("customer_id"), F.col(spread))
    return (df.withColumn("_cust_key", key)
            .join(cust, "_cust_key", "left").drop("_cust_key"))


# A person with more orders than this is "hot": their earliest purchase is
# broadcast instead of shuffled.  Hot people number at most rows / HOT_KEY_ROWS,
# which bounds the broadcast (1e11 orders give at most 1e5 hot people).
HOT_KEY_ROWS = 1_000_000


def purchases_of_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Person and purchase time of every order (times parsed) whose customer is known."""
    return (orders.select("customer_id", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .drop("customer_id"))


def first_purchase_flag(df: DataFrame, person: str = "customer_unique_id",
                        ts: str = "order_purchase_timestamp", spread: str = "order_id",
                        hot_key_rows: int = HOT_KEY_ROWS,
                        purchases: DataFrame | None = None) -> DataFrame:
    """Adds ``is_new_customer``: 1 when the purchase time equals the person's
    earliest, ties all 1; 0 otherwise (a NULL time included); NULL without a person.

    The earliest time comes from a partial aggregate per person joined back,
    not a window, so no task holds all orders of one person.  People with more
    than ``hot_key_rows`` orders get their earliest time through a broadcast
    join (bounded, see ``HOT_KEY_ROWS``) and their rows are spread by order,
    so a person with a third of all orders does not land in one task; the
    others are joined on the person key as usual.

    ``purchases`` has the columns ``person`` and ``ts`` of all orders to judge by, where ``df``
    holds only some of them.
    """
    firsts = ((df if purchases is None else purchases).where(F.col(person).isNotNull()).groupBy(person)
              .agg(F.min(ts).alias("_first_ts"), F.count(F.lit(1)).alias("_n")))
    hot = (firsts.where(F.col("_n") > hot_key_rows)
           .select(F.col(person).alias("_hot_key"), F.col("_first_ts").alias("_hot_first")))
    cold = (firsts.where(F.col("_n") <= hot_key_rows)
            .select(F.col(person).alias("_person_key"), "_first_ts"))
    tagged = df.join(F.broadcast(hot), F.col(person) == F.col("_hot_key"), "left").drop("_hot_key")
    bypass = F.col("_hot_first").isNotNull() | F.col(person).isNull()
    key = F.when(bypass, F.concat(F.lit("\u0000spread:"), F.col(spread).cast("string"))
                 ).otherwise(F.col(person))
    joined = tagged.withColumn("_person_key", key).join(cold, "_person_key", "left")
    first = F.coalesce(F.col("_hot_first"), F.col("_first_ts"))
    flag = (F.when(F.col(person).isNull(), F.lit(None))
            .when(F.col(ts) == first, F.lit(1)).otherwise(F.lit(0)))
    return (joined.withColumn("is_new_customer", flag.cast("smallint"))
            .drop("_person_key", "_first_ts", "_hot_first"))


def _with_order_measures(o: DataFrame, day_rounding: str = "trunc") -> DataFrame:
    """Derived order measures from parsed times, payment total and item count."""
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return o.withColumns({
        "items_cnt": F.coalesce(F.col("items_cnt"), F.lit(0)).cast("int"),
        "order_purchase_date": F.to_date(purchased),
        "delivered_days": delivered_days(delivered, purchased, day_rounding),
        "estimated_gap_days": estimated_gap_days(delivered, estimated, day_rounding),
        "on_time_flag": on_time_flag(delivered, estimated),
        "is_canceled": is_canceled("order_status"),
        "revenue_order": F.col("payment_value_total").cast(MONEY),
        "orders_cnt": F.lit(1).cast("smallint"),
    })


def _orders_with_totals(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Raw orders (times parsed) with payment total and item count."""
    return (parsed_orders(orders).join(payments_per_order(payments), "order_id", "left")
            .join(items_per_order(items), "order_id", "left"))


def fact_orders_from_parts(orders: DataFrame, totals: DataFrame, customers: DataFrame,
                           day_rounding: str = "trunc",
                           hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The order fact from orders whose times are already parsed (columns as in
    the raw table) and per-order totals (order_id, payment_value_total,
    items_cnt) kept elsewhere, for example maintained incrementally."""
    o = orders.join(totals, "order_id", "left")
    # First purchases need no totals, so these aren't joined once more for them.
    o = first_purchase_flag(with_customer(o, customers), hot_key_rows=hot_key_rows,
                            purchases=purchases_of_people(orders, customers))
    return fact_orders_from_wide(_with_order_measures(o, day_rounding))


MART_NAMES = {"order_purchase_timestamp": "order_purchase_ts",
              "order_delivered_customer_date": "order_delivered_ts",
              "order_estimated_delivery_date": "order_estimated_ts"}


def order_measures(orders: DataFrame, items: DataFrame, payments: DataFrame,
                   day_rounding: str = "trunc") -> DataFrame:
    """The order fact without its customer columns (person, city, state and the
    first-purchase flag).

    Order KPIs that need no customer attribute read this instead of the full
    fact and skip the customer join.  With unique customer ids (the declared
    key) its rows equal the fact's same columns."""
    wide = _with_order_measures(_orders_with_totals(orders, items, payments),
                                day_rounding).withColumnsRenamed(MART_NAMES)
    return wide.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_ORDERS.fields
                        if f.name in wide.columns])


def wide_fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame,
                     customers: DataFrame, day_rounding: str = "trunc",
                     hot_key_rows: int = HOT_KEY_ROWS, history: DataFrame | None = None) -> DataFrame:
    """Order fact in wide form: all raw order and customer columns kept.

    First purchases are judged over the raw orders in ``history``, by default ``orders``."""
    o = with_customer(_orders_with_totals(orders, items, payments), customers)
    purchases = None if history is None else purchases_of_people(parsed_orders(history), customers)
    o = first_purchase_flag(o, hot_key_rows=hot_key_rows, purchases=purchases)
    # Measures come last, so the joins by customer and person don't move them.
    return _with_order_measures(o, day_rounding).select(WIDE_ORDER_COLUMNS)


def fact_orders_from_wide(wide: DataFrame) -> DataFrame:
    """Project the wide order fact onto the mart columns."""
    renamed = wide.withColumnsRenamed(MART_NAMES)
    return renamed.select([F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in FACT_ORDERS.fields])


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame,
                customers: DataFrame, day_rounding: str = "trunc",
                hot_key_rows: int = HOT_KEY_ROWS, history: DataFrame | None = None) -> DataFrame:
    """One row per raw order, every status kept, with the 19 mart columns."""
    return fact_orders_from_wide(
        wide_fact_orders(orders, items, payments, customers, day_rounding, hot_key_rows, history))


def product_side(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English name of their category (exact text match; a
    miss or a NULL category gives NULL).  The lookup is broadcast only after a
    count proves it small."""
    lookup = broadcast_if_bounded(translation.select(
        "product_category_name", "product_category_name_english")
        .withColumnRenamed("product_category_name", "_cat_key"))
    return (products.withColumn("_cat_key", F.col("product_category_name"))
            .join(lookup, "_cat_key", "left").drop("_cat_key"))


def with_product(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Left join of the product attributes and English category on product_id;
    NULL product ids are spread by the item's own key."""
    side = product_side(products, translation).withColumnRenamed("product_id", "_product_key")
    spread = F.concat_ws("\u0001", F.col("order_id"), F.col("order_item_id").cast("string"),
                         F.col("seller_id"))
    return (items.withColumn("_product_key", spread_null_key(F.col("product_id"), spread))
            .join(side, "_product_key", "left").drop("_product_key"))


def item_products(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """The product side of the item fact: one row per raw item with its product
    category, English category, price, freight, GMV and count.

    Product analyses need no order or customer attribute, so this skips the
    item-to-order join and shuffles the item table once.  With unique product
    ids (the declared key) its rows equal the item fact's same columns."""
    df = with_product(items, products, translation)
    return df.select(
        "order_id", "order_item_id", "product_id", "seller_id", "product_category_name",
        F.col("product_category_name_english").alias("product_category_en"),
        F.col("price").alias("item_price"), "freight_value",
        item_gmv("price", "freight_value").alias("item_gmv"),
        F.lit(1).cast("smallint").alias("item_cnt"))


def dated_item_products(items: DataFrame, orders: DataFrame, products: DataFrame,
                        translation: DataFrame) -> DataFrame:
    """``item_products`` plus the order date and status from the item's order,
    for product analyses over time; no customer join.  With unique order and
    product ids its rows equal the item fact's same columns."""
    order_side = orders.select(
        "order_id", "order_status",
        F.to_date(parse_timestamp("order_purchase_timestamp", "order_purchase_timestamp"))
        .alias("order_date"))
    dated = left_join_null_keys_aside(items, order_side, "order_id")
    return with_product(dated, products, translation).select(
        "order_id", "order_item_id", "product_id", "seller_id", "order_date", "order_status",
        "product_category_name",
        F.col("product_category_name_english").alias("product_category_en"),
        F.col("price").alias("item_price"), "freight_value",
        item_gmv("price", "freight_value").alias("item_gmv"),
        F.lit(1).cast("smallint").alias("item_cnt"))


def wide_fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame,
                          products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item fact in wide form: all raw item, product and customer columns kept.

    Orders meet their customers at order grain first, and products meet the
    small category lookup at product grain, so the large item table is
    shuffled only for its two joins (on order_id and on product_id), and not
    at all for the first when items are bucketed by order_id.
    """
    order_side = orders.select(
        "order_id", "customer_id", "order_status",
        parse_timestamp("order_purchase_timestamp", "order_purchase_timestamp")
        .alias("order_purchase_timestamp"))
    return _items_with_orders(items, with_customer(order_side, customers), products,
                              translation).select(WIDE_ITEM_COLUMNS)


def _items_with_orders(items: DataFrame, order_side: DataFrame, products: DataFrame,
                       translation: DataFrame) -> DataFrame:
    """Items with the columns of their order, product and category, and the item measures."""
    df = with_product(left_join_null_keys_aside(items, order_side, "order_id"),
                      products, translation)
    return df.withColumns({
        "order_date": F.to_date("order_purchase_timestamp"),
        "item_gmv": item_gmv("price", "freight_value"),
        "item_cnt": F.lit(1).cast("smallint"),
    })


def fact_order_items_from_wide(wide: DataFrame) -> DataFrame:
    renamed = wide.withColumnsRenamed({
        "order_purchase_timestamp": "order_purchase_ts",
        "product_category_name_english": "product_category_en",
        "price": "item_price",
    })
    return renamed.select([F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in FACT_ORDER_ITEMS.fields])


def fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame,
                     products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per raw item, orphans kept, with the 21 mart columns."""
    return fact_order_items_from_wide(
        wide_fact_order_items(items, orders, customers, products, translation))


def fact_order_items_of_stored(items: DataFrame, fact_orders: DataFrame, products: DataFrame,
                               translation: DataFrame) -> DataFrame:
    """``fact_order_items`` from a stored order fact, which already holds every order's customer.

    The rows equal those built from the raw orders and customers that the fact was built from."""
    order_side = fact_orders.select(
        "order_id", "customer_id", "order_status",
        F.col("order_purchase_ts").alias("order_purchase_timestamp"),
        "customer_unique_id", "customer_city", "customer_state")
    return fact_order_items_from_wide(_items_with_orders(items, order_side, products, translation))


def purchase_date_bounds(orders: DataFrame) -> DataFrame:
    """One row: first and last purchase date, NULLs ignored."""
    d = F.to_date(parse_timestamp("order_purchase_timestamp", "order_purchase_timestamp"))
    return orders.select(d.alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def calendar_for(dates: DataFrame, col: str = "date_id") -> DataFrame:
    """Calendar attributes for a frame of dates."""
    return dates.select(F.col(col).alias("date_id"), *calendar_columns(F.col(col)))


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last purchase date, no gaps."""
    spine = date_spine(purchase_date_bounds(orders), "lo", "hi")
    cal = calendar_for(spine)
    return cal.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in DIM_DATE.fields])


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Adds the calendar attributes of ``date_col``.

    The calendar holds every day between the first and last purchase, so each
    fact date finds its row; computing the attributes from the date gives the
    same columns as joining the calendar, without a join.
    """
    cols = calendar_columns(F.col(date_col))
    return df.select("*", F.col(date_col).alias("date_id"), *cols)
