"""Why deliveries come late, which ones may, and what distance does to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import estimated_gap_days, on_time_flag, try_parse_timestamp, whole_days
from martlet.operators.marts import parsed_orders
from martlet.operators.sizing import broadcast_if_bounded

EARTH_RADIUS_KM = 6371
BAND_STARTS_KM = (0, 100, 500, 1000, 2000)


def late_delivery_causes(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Late orders per customer state and cause: the seller handed over late, or the carrier took too long.

    The seller is the cause if the order reached the carrier after the latest shipping limit of its items,
    the carrier if it did not, and the cause is unknown if either time is missing or malformed.  Only
    late orders meet their items and customers.
    """
    delivered, promised = "order_delivered_customer_date", "order_estimated_delivery_date"
    late = parsed_orders(orders).where(on_time_flag(delivered, promised) == 0).select(
        "order_id", "customer_id", try_parse_timestamp("order_delivered_carrier_date").alias("handed_over"),
        estimated_gap_days(delivered, promised).alias("gap"))
    deadlines = items.groupBy("order_id").agg(F.max(try_parse_timestamp("shipping_limit_date")).alias("deadline"))
    cause = (F.when(F.col("handed_over") > F.col("deadline"), "seller")
             .when(F.col("handed_over") <= F.col("deadline"), "carrier").otherwise("unknown"))
    counts = (late.join(deadlines, "order_id", "left")
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
              .groupBy("customer_state", cause.alias("cause"))
              .agg(F.count(F.lit(1)).alias("orders"), F.avg("gap").alias("mean_gap_days")))
    # One row per state and cause is left, so the collected counts of a state stay few.
    return (counts.groupBy("customer_state")
            .agg(F.sum("orders").alias("all"), F.collect_list(F.struct("cause", "orders", "mean_gap_days")).alias("causes"))
            .select("customer_state", "all", F.inline("causes"))
            .select("customer_state", "cause", "orders", (F.col("orders") / F.col("all")).alias("share"), "mean_gap_days"))


def prefix_places(geolocation: DataFrame) -> DataFrame:
    """The mean position of every zip prefix; rows equal in every column count once."""
    return geolocation.distinct().groupBy(F.col("geolocation_zip_code_prefix").alias("prefix")).agg(
        F.radians(F.avg("geolocation_lat")).alias("lat"), F.radians(F.avg("geolocation_lng")).alias("lng"))


def _distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance between two places given in radians."""
    def half_sine(a: str, b: str) -> Column:
        return F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)

    root = F.sqrt(half_sine(lat_a, lat_b) + F.cos(lat_a) * F.cos(lat_b) * half_sine(lng_a, lng_b))
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(root > 1, 1.0).otherwise(root))


def freight_by_distance(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                        geolocation: DataFrame) -> DataFrame:
    """Freight, delivery time and punctuality by how far the seller is from the customer.

    ``orders`` is the order fact.  ``from_km`` is the start of a distance band; items whose distance can't be told
    have a row with NULL.  An order counts once in every band its items fall into; items without an order count
    as items only.  Customers and sellers get their places before they meet the items, and these
    shrink to one row per order and band before the last sum.
    """
    places = broadcast_if_bounded(prefix_places(geolocation))

    def placed(df: DataFrame, key: str, prefix: str, end: str) -> DataFrame:
        return df.select(key, F.col(prefix).alias("prefix")).join(places, "prefix", "left").select(
            key, F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))

    bought = (orders.select("order_id", "customer_id", "delivered_days", "on_time_flag", F.lit(1).alias("known"))
              .join(placed(customers, "customer_id", "customer_zip_code_prefix", "customer"), "customer_id", "left"))
    distance = _distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    band = F.when(distance.isNotNull(), F.array_max(F.filter(F.array(*map(F.lit, BAND_STARTS_KM)), lambda s: s <= distance)))
    return (items.select("order_id", "seller_id", "freight_value")
            .join(broadcast_if_bounded(placed(sellers, "seller_id", "seller_zip_code_prefix", "seller")), "seller_id", "left")
            .join(bought, "order_id", "left").withColumn("from_km", band)
            .groupBy("from_km", "order_id")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("freight_value").alias("freight"),
                 F.count("freight_value").alias("freights"), F.max("known").alias("known"),
                 F.max("delivered_days").alias("delivered_days"), F.max("on_time_flag").alias("on_time_flag"))
            .groupBy("from_km")
            .agg(F.sum("items").alias("items"),
                 F.try_divide(F.sum("freight").cast("double"), F.sum("freights").cast("double")).alias("mean_freight"),
                 F.count("known").alias("orders"), F.avg("delivered_days").alias("mean_delivered_days"),
                 F.avg("on_time_flag").alias("on_time_rate")))


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                       last_days: int = 90, prior: int = 100) -> DataFrame:
    """The chance that each order of the last ``last_days`` days of purchases arrives after its promised time.

    Three things known at purchase count: the days promised, the route (states of the first item's seller and of
    the customer) and that seller.  Each moves the log-odds by how its earlier orders differ from all earlier
    ones; ``prior`` orders of the usual rate are added, so a rare route or seller moves them little.  Only orders purchased
    before the window are learned from.  ``late`` is 1, 0 or, if a time is missing, NULL.
    """
    purchased, delivered, promised = ("order_purchase_timestamp", "order_delivered_customer_date",
                                      "order_estimated_delivery_date")
    first = items.groupBy("order_id").agg(F.min_by("seller_id", "order_item_id").alias("seller_id"))
    known = (parsed_orders(orders).where(F.col(purchased).isNotNull())
             .select("order_id", "customer_id", F.to_date(purchased).alias("order_purchase_date"),
                     (1 - on_time_flag(delivered, promised)).cast("smallint").alias("late"),
                     whole_days(purchased, promised).alias("days"))
             .join(first, "order_id", "left")
             .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .withColumn("route", F.concat("seller_state", F.lit(">"), "customer_state")))
    end = orders.select(F.max(F.to_date(try_parse_timestamp(purchased)))).scalar()
    start = F.date_sub(end, last_days - 1)
    earlier = known.where((F.col("order_purchase_date") < start) & F.col("late").isNotNull())
    usual = earlier.agg(((F.coalesce(F.sum("late"), F.lit(0)) + 1) / (F.count("late") + 2)).alias("usual")).scalar()
    rated = known.where(F.col("order_purchase_date") >= start)
    odds = _log_odds(usual)
    for cause in ("days", "route", "seller_id"):
        shifts = earlier.groupBy(cause).agg(F.sum("late").alias("n_late"), F.count("late").alias("n")).select(
            cause, (_log_odds((F.col("n_late") + prior * usual) / (F.col("n") + prior)) - _log_odds(usual)).alias(f"{cause}_shift"))
        rated = rated.join(shifts, cause, "left")
        odds = odds + F.coalesce(f"{cause}_shift", F.lit(0.0))
    return rated.select("order_id", "order_purchase_date", "late", (1 / (1 + F.exp(-odds))).alias("risk"))
