"""Report jobs over the raw tables in a folder.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet table
per raw export (``raw_orders.parquet`` and so on), and returns a lazy
DataFrame.  The facts are rebuilt inside each plan, so a report always reflects
the raw tables it is given; ``martlet.plans.jobs`` writes stored marts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import item_gmv
from martlet.operators import analyses as A
from martlet.operators import delivery as D
from martlet.operators import forecasts as P
from martlet.operators import marts as M
from martlet.operators import metrics as K
from martlet.operators import quality as Q
from martlet.operators import reconciliation as C
from martlet.operators import reviews as V
from martlet.operators import rfm as R
from martlet.operators import sellers as S
from martlet.schemas import GRAIN_KEYS, PROFILE_KEYS
from martlet.session import checkpoint_dir
from martlet.sources.raw import load_all_raw, load_tables

ORDER_INPUTS = ("raw_orders", "raw_order_payments", "raw_order_items", "raw_customers")
ITEM_INPUTS = ("raw_order_items", "raw_orders", "raw_customers", "raw_products",
               "raw_category_translation")
MEASURE_INPUTS = ("raw_orders", "raw_order_payments", "raw_order_items")
PRODUCT_INPUTS = ("raw_order_items", "raw_products", "raw_category_translation")
DATED_PRODUCT_INPUTS = ("raw_order_items", "raw_orders", "raw_products",
                        "raw_category_translation")


def fact_orders_of(raw: dict[str, DataFrame]) -> DataFrame:
    return M.fact_orders(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"],
                         raw["raw_customers"])


def fact_items_of(raw: dict[str, DataFrame]) -> DataFrame:
    return M.fact_order_items(raw["raw_order_items"], raw["raw_orders"], raw["raw_customers"],
                              raw["raw_products"], raw["raw_category_translation"])


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """The full order fact (customer attributes and first-purchase flag included)."""
    return fact_orders_of(load_tables(spark, root, ORDER_INPUTS))


def item_fact(spark: SparkSession, root: str) -> DataFrame:
    """The full item fact (order and customer attributes included)."""
    return fact_items_of(load_tables(spark, root, ITEM_INPUTS))


def order_measures(spark: SparkSession, root: str) -> DataFrame:
    """Order fact columns that need no customer attribute, for order KPIs."""
    raw = load_tables(spark, root, MEASURE_INPUTS)
    return M.order_measures(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"])


def product_items(spark: SparkSession, root: str) -> DataFrame:
    """Item rows with product attributes and GMV, for product analyses."""
    raw = load_tables(spark, root, PRODUCT_INPUTS)
    return M.item_products(raw["raw_order_items"], raw["raw_products"],
                           raw["raw_category_translation"])


def dated_product_items(spark: SparkSession, root: str) -> DataFrame:
    """Item rows with product attributes, GMV and the order date, for product
    analyses over time."""
    raw = load_tables(spark, root, DATED_PRODUCT_INPUTS)
    return M.dated_item_products(raw["raw_order_items"], raw["raw_orders"], raw["raw_products"],
                                 raw["raw_category_translation"])


# ---- marts in wide form and analysis sources -------------------------------------------

def wide_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ORDER_INPUTS)
    return M.wide_fact_orders(raw["raw_orders"], raw["raw_order_items"],
                              raw["raw_order_payments"], raw["raw_customers"])


def wide_fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ITEM_INPUTS)
    return M.wide_fact_order_items(raw["raw_order_items"], raw["raw_orders"],
                                   raw["raw_customers"], raw["raw_products"],
                                   raw["raw_category_translation"])


def order_analysis_source(spark: SparkSession, root: str) -> DataFrame:
    return K.order_source(order_fact(spark, root)).df


def item_analysis_source(spark: SparkSession, root: str) -> DataFrame:
    return K.item_source(item_fact(spark, root)).df


# ---- KPI layer ------------------------------------------------------------------------

def monthly_kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    return K.monthly_kpis(order_measures(spark, root))


def kpi_cards_total(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_cards(order_measures(spark, root))


def kpi_select_by_state(spark: SparkSession, root: str, kpis=K.ORDER_KPIS) -> DataFrame:
    """Each named KPI per customer state, one aggregation pass for all names."""
    for k in kpis:
        K.kpi_column(k)  # an unknown name fails here
    per = K.kpi_cards(order_fact(spark, root), ["customer_state"])
    per = per.select("customer_state", *[F.col(k).cast("double").alias(k) for k in kpis])
    return per.unpivot(["customer_state"], list(kpis), "kpi", "value").select(
        "kpi", "customer_state", "value")


def delivery_time_by_month(spark: SparkSession, root: str) -> DataFrame:
    f = order_measures(spark, root)
    return f.groupBy(K.year_month("order_purchase_date").alias("year_month")).agg(
        F.count("delivered_days").alias("delivered_orders"),
        F.avg("delivered_days").cast("double").alias("avg_delivered_days"),
        F.avg("estimated_gap_days").cast("double").alias("avg_estimated_gap_days"))


def fulfilled_kpis_by_month(spark: SparkSession, root: str) -> DataFrame:
    return K.monthly_kpis(K.fulfilled_orders(order_measures(spark, root)))


def trailing_window_kpis(spark: SparkSession, root: str, last_days: int = 90) -> DataFrame:
    f = order_measures(spark, root)
    end = f.select(F.max("order_purchase_date")).scalar()
    start = F.date_sub(end, last_days - 1)
    window = K.date_range_filter(f, "order_purchase_date", last_days=last_days)
    return window.agg(*K.kpi_columns()).select(start.alias("start_date"), end.alias("end_date"),
                                                *K.ORDER_KPIS)


def kpi_cards_date_range(spark: SparkSession, root: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Headline KPIs of the orders purchased between two dates, both included.

    One date leaves the other side open.  Without any the range is the latest complete calendar year: 1 January to
    31 December of the latest year whose last day is on or before the latest
    purchase date."""
    f = order_measures(spark, root)
    if start is None and end is None:
        latest = f.agg(F.max("order_purchase_date")).first()[0]
        year = None if latest is None else (
            latest.year if (latest.month, latest.day) == (12, 31) else latest.year - 1)
        start = f"{year:04d}-01-01" if year else None
        end = f"{year:04d}-12-31" if year else None
    window = K.date_range_filter(f, "order_purchase_date", start, end)
    return window.agg(*K.kpi_columns()).select(
        F.to_date(F.lit(start)).alias("start_date"), F.to_date(F.lit(end)).alias("end_date"),
        *K.ORDER_KPIS)


def fact_orders_floor_days(spark: SparkSession, root: str) -> DataFrame:
    """The order fact with delivery and gap days rounded down (six hours early
    is -1) instead of toward zero, for users of the floor convention."""
    raw = load_tables(spark, root, ORDER_INPUTS)
    return M.fact_orders(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"],
                         raw["raw_customers"], day_rounding="floor")


def state_drill_monthly_kpis(spark: SparkSession, root: str, state: str = "SP") -> DataFrame:
    return K.monthly_kpis(K.drill_filter(order_fact(spark, root), state=state))


def default_category(items: DataFrame) -> str | None:
    """The English category with the largest GMV (ties by name)."""
    top = A.top_categories(items.where(F.col("product_category_en").isNotNull()), 1).first()
    return top["product_category_en"] if top else None


def category_drill_monthly_kpis(spark: SparkSession, root: str,
                                category: str | None = None) -> DataFrame:
    raw = load_tables(spark, root, tuple(dict.fromkeys(PRODUCT_INPUTS + ORDER_INPUTS)))
    items = M.item_products(raw["raw_order_items"], raw["raw_products"],
                            raw["raw_category_translation"])
    if category is None:
        category = default_category(items)
    orders = M.order_measures(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"])
    return K.monthly_kpis(K.drill_filter(orders, category=category, items=items))


def item_contribution_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    items = dated_product_items(spark, root)
    return K.item_contribution(items, ["product_category_en",
                                       K.year_month("order_date").alias("year_month")])


def kpis_by_day_of_week(spark: SparkSession, root: str) -> DataFrame:
    return A.kpis_by_day_of_week(M.with_calendar(order_measures(spark, root),
                                                 "order_purchase_date"))


def daily_kpi_series(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, MEASURE_INPUTS)
    orders = M.order_measures(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"])
    return A.daily_kpi_series(orders, M.dim_date(raw["raw_orders"]))


def iso_weekly_orders(spark: SparkSession, root: str) -> DataFrame:
    return A.iso_weekly_orders(order_measures(spark, root))


def monthly_revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_revenue_yoy(order_measures(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_by_state(order_fact(spark, root))


def top_categories(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return A.top_categories(product_items(spark, root), n)


def cancel_rate_alerts(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    return A.cancel_rate_alerts(order_measures(spark, root), threshold)


def revenue_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_decomposition(order_measures(spark, root))


def orders_aov_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.orders_aov_trend(order_measures(spark, root))


def _delta(df: DataFrame, member: str, measure: str, date_col: str, current, prior, n):
    if current is None or prior is None:
        cur, pri = A.default_comparison_months(df, date_col)
        current, prior = current or cur, prior or pri
    return A.contribution_delta(df, member, measure, date_col, current, prior, n)


def contribution_delta_by_state(spark: SparkSession, root: str, current: str | None = None,
                                prior: str | None = None, n: int = 5) -> DataFrame:
    return _delta(order_fact(spark, root), "customer_state", "revenue_order",
                  "order_purchase_date", current, prior, n)


def contribution_delta_by_category(spark: SparkSession, root: str, current: str | None = None,
                                   prior: str | None = None, n: int = 5) -> DataFrame:
    return _delta(dated_product_items(spark, root), "product_category_en", "item_gmv", "order_date",
                  current, prior, n)


def contribution_delta_by_seller(spark: SparkSession, root: str, current: str | None = None,
                                 prior: str | None = None, n: int = 5) -> DataFrame:
    return _delta(dated_product_items(spark, root), "seller_id", "item_gmv", "order_date",
                  current, prior, n)


def new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    return A.new_vs_returning(order_fact(spark, root))


def fulfillment_funnel(spark: SparkSession, root: str) -> DataFrame:
    return A.fulfillment_funnel(load_tables(spark, root, ("raw_orders",))["raw_orders"])


def delivery_days_histogram(spark: SparkSession, root: str, width: int = 1) -> DataFrame:
    return A.delivery_days_histogram(order_measures(spark, root), width)


def on_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    return A.on_time_by_state(order_fact(spark, root))


def on_time_by_category(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, tuple(dict.fromkeys(PRODUCT_INPUTS + ORDER_INPUTS)))
    items = M.item_products(raw["raw_order_items"], raw["raw_products"],
                            raw["raw_category_translation"])
    orders = M.order_measures(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"])
    return A.on_time_by_category(orders, items)


def cancel_rate_by_delay(spark: SparkSession, root: str) -> DataFrame:
    return A.cancel_rate_by_delay(order_measures(spark, root))


def gmv_pareto_by_category(spark: SparkSession, root: str, cutoff: float = 0.8) -> DataFrame:
    return A.gmv_pareto_by_category(product_items(spark, root), cutoff)


def gmv_pareto_by_product(spark: SparkSession, root: str, cutoff: float = 0.8) -> DataFrame:
    return A.gmv_pareto_by_product(product_items(spark, root), cutoff)


def growth_size_matrix(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return A.growth_size_matrix(dated_product_items(spark, root), year)


def portfolio_actions(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return A.portfolio_actions(A.growth_size_matrix(dated_product_items(spark, root), year))


def top_bottom_products(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return A.top_bottom_products(product_items(spark, root), n)


def top_bottom_products_per_category(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return A.top_bottom_products_per_category(product_items(spark, root), n)


def price_bands(spark: SparkSession, root: str, edges=A.PRICE_EDGES) -> DataFrame:
    return A.price_bands(product_items(spark, root), edges)


def seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    return A.seasonality_index(order_measures(spark, root))


def cancellation_loss(spark: SparkSession, root: str, reduction: float = 0.1) -> DataFrame:
    return A.cancellation_loss(order_measures(spark, root), reduction)


def _sales(raw: dict[str, DataFrame]) -> DataFrame:
    """Items with their GMV, which takes no join."""
    return raw["raw_order_items"].select("order_id", "seller_id", item_gmv("price", "freight_value").alias("item_gmv"))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, (*MEASURE_INPUTS, "raw_sellers", "raw_reviews"))
    orders = M.order_measures(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"])
    return S.seller_scorecard(raw["raw_sellers"], _sales(raw), orders, raw["raw_reviews"])


def reconcile_payments_with_gmv(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, MEASURE_INPUTS)
    orders = M.order_measures(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"])
    return C.reconcile_payments_with_gmv(orders, _sales(raw))


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ("raw_orders", "raw_order_items", "raw_customers"))
    return D.late_delivery_causes(raw["raw_orders"], raw["raw_order_items"], raw["raw_customers"])


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ("raw_orders", "raw_order_items", "raw_customers", "raw_sellers"))
    return D.late_delivery_risk(raw["raw_orders"], raw["raw_order_items"], raw["raw_customers"], raw["raw_sellers"])


def freight_by_distance(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, (*MEASURE_INPUTS, "raw_customers", "raw_sellers", "raw_geolocation"))
    orders = M.order_measures(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"])
    return D.freight_by_distance(raw["raw_order_items"], orders, raw["raw_customers"], raw["raw_sellers"],
                                 raw["raw_geolocation"])


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return V.complaint_words(load_tables(spark, root, ("raw_reviews",))["raw_reviews"], product_items(spark, root))


def forecast_category_demand(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_dir(spark)
    return P.forecast_category_demand(P.monthly_demand(dated_product_items(spark, root)).checkpoint())


# ---- customers and RFM ------------------------------------------------------------------

def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return R.rfm_scores(order_fact(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return A.cohort_retention(order_fact(spark, root))


def approx_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_rfm_scores(order_fact(spark, root))


def rfm_segment_share(spark: SparkSession, root: str) -> DataFrame:
    return R.rfm_segment_share(rfm_scores(spark, root))


def rfm_segment_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.rfm_segment_kpis(rfm_scores(spark, root))


def at_risk_recall(spark: SparkSession, root: str, rate: float = 0.05) -> DataFrame:
    return R.at_risk_recall(rfm_scores(spark, root), rate)


def segment_top_categories(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    checkpoint_dir(spark)
    # Each order's person is found once, for the scores and for the items.
    orders = order_fact(spark, root).select("order_id", "customer_unique_id", "order_purchase_date",
                                            "revenue_order").checkpoint(eager=True)
    items = product_items(spark, root).join(orders.select("order_id", "customer_unique_id"), "order_id")
    return R.segment_top(R.rfm_scores(orders), items, "product_category_en", "item_gmv", "gmv", "items", n)


def segment_top_states(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    checkpoint_dir(spark)
    # Both the scores and the totals need these columns: the fact is built once.
    orders = order_fact(spark, root).select("customer_unique_id", "order_purchase_date", "revenue_order",
                                            "customer_state").checkpoint(eager=True)
    rfm = R.rfm_scores(orders)
    return R.segment_top(rfm, orders, "customer_state", "revenue_order", "revenue", "orders",
                         n, zero_if_none=True)


def approx_people_by_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct people per state with HyperLogLog++ (relative error ``rsd``)."""
    c = load_tables(spark, root, ("raw_customers",))["raw_customers"]
    known = c.where(F.col("customer_unique_id").isNotNull())
    return known.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customer_ids"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("people_estimate"))


QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_money_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and p99 (rank error about n / accuracy) of the money measures."""
    raw = load_tables(spark, root, ("raw_order_items", "raw_order_payments"))
    items, payments = raw["raw_order_items"], raw["raw_order_payments"]
    totals = M.payments_per_order(payments).where(F.col("payment_value_total").isNotNull())
    measures = [("price", items, "price"), ("freight_value", items, "freight_value"),
                ("payment_value", payments, "payment_value"),
                ("order_payment_total", totals, "payment_value_total")]
    parts = []
    for name, df, col in measures:
        x = F.col(col).cast("double")
        agg = df.agg(F.count(x).alias("n"),
                     F.percentile_approx(x, list(QUANTILES), accuracy).alias("v"))
        parts.append(agg.select(F.lit(name).alias("measure"), F.col("n").cast("bigint"),
                                F.posexplode("v").alias("i", "value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    q = F.element_at(F.array(*[F.lit(v) for v in QUANTILES]), F.col("i") + 1)
    return out.select("measure", q.alias("q"), "n", F.col("value").cast("double"))


# ---- data quality ---------------------------------------------------------------------

def raw_data_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ("raw_orders", "raw_order_items", "raw_order_payments",
                                    "raw_customers", "raw_products"))
    return Q.raw_data_audit(raw)


def audit_table_profile(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return Q.audit_table_profile(load_all_raw(spark, root), PROFILE_KEYS, k)


def top_missing_columns(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return Q.top_missing_columns(load_all_raw(spark, root), k)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_key_report(load_all_raw(spark, root), GRAIN_KEYS)


def item_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ITEM_INPUTS)
    items = M.item_products(raw["raw_order_items"], raw["raw_products"],
                            raw["raw_category_translation"])
    return Q.item_join_coverage(raw["raw_order_items"], raw["raw_orders"], raw["raw_products"],
                                items)


def _marts(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    raw = load_tables(spark, root, tuple(dict.fromkeys(ITEM_INPUTS + ORDER_INPUTS)))
    marts = {"fact_orders": fact_orders_of(raw), "fact_order_items": fact_items_of(raw),
             "dim_date": M.dim_date(raw["raw_orders"])}
    return raw, marts


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    _, marts = _marts(spark, root)
    return Q.constraint_violations(marts)


def mart_checks(spark: SparkSession, root: str) -> DataFrame:
    raw, marts = _marts(spark, root)
    return Q.mart_checks(marts["fact_orders"], marts["fact_order_items"], marts["dim_date"],
                         raw["raw_order_items"], raw["raw_orders"], raw["raw_products"],
                         raw["raw_category_translation"])


def fact_gate_report(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    _, marts = _marts(spark, root)
    return Q.fact_gate_report(marts["fact_orders"], marts["fact_order_items"], strict)


TIME_COLUMNS = {
    "raw_orders": ["order_purchase_timestamp", "order_approved_at",
                   "order_delivered_carrier_date", "order_delivered_customer_date",
                   "order_estimated_delivery_date"],
    "raw_order_items": ["shipping_limit_date"],
    "raw_reviews": ["review_creation_date", "review_answer_timestamp"],
}


def malformed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, tuple(TIME_COLUMNS))
    return Q.malformed_timestamps({t: (raw[t], cols) for t, cols in TIME_COLUMNS.items()})


def order_item_match_indicator(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ("raw_orders", "raw_order_items"))
    return Q.order_item_match_indicator(raw["raw_orders"], raw["raw_order_items"])


def customer_identity_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.customer_identity_counts(load_tables(spark, root, ("raw_customers",))["raw_customers"])


def order_status_shares(spark: SparkSession, root: str) -> DataFrame:
    return Q.order_status_shares(load_tables(spark, root, ("raw_orders",))["raw_orders"])


def payment_fanout(spark: SparkSession, root: str) -> DataFrame:
    return Q.payment_fanout(
        load_tables(spark, root, ("raw_order_payments",))["raw_order_payments"])


def untranslated_category_list(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ("raw_products", "raw_category_translation",
                                    "raw_order_items"))
    return Q.untranslated_category_list(raw["raw_products"], raw["raw_category_translation"],
                                        raw["raw_order_items"])


def orphan_item_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = load_tables(spark, root, ("raw_order_items", "raw_orders", "raw_products"))
    return Q.orphan_item_rows(raw["raw_order_items"], raw["raw_orders"], raw["raw_products"])


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_date(load_tables(spark, root, ("raw_orders",))["raw_orders"])
