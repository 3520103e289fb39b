"""Dashboard analyses over the two facts: trends, concentration, drivers,
fulfilment and product portfolio.

Rankings break ties on the member key (NULL last), a NULL member is a group of
its own, and a zero denominator gives NULL.  Windows without a partition are
used only over bounded members (months, states, categories, buckets); members
that grow with the data (products, sellers) go through ``martlet.operators.ranking``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import date_spine, iso_week_parts
from martlet.operators.metrics import TOTAL, kpi_columns, year_month
from martlet.operators.ranking import ordered_running_totals, top_n, top_n_per_group
from martlet.session import checkpoint_dir


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def _sum_money(col: str, alias: str, zero_if_none: bool = True) -> Column:
    s = F.sum(col).cast(TOTAL)
    return (F.coalesce(s, _zero()) if zero_if_none else s).alias(alias)


def _ratio(n, d) -> Column:
    return F.try_divide(n.cast("double"), d.cast("double"))


def month_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Every month start from the first to the last date of ``date_col``."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return date_spine(bounds, "lo", "hi", name="month", step="month")


def monthly_orders_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per purchase month on a gap-free month spine.

    The spine's bounds come from the monthly aggregate itself (one row per
    month), so the fact is scanned once."""
    per_month = (orders.where(F.col("order_purchase_date").isNotNull())
                 .groupBy(F.trunc("order_purchase_date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("orders"), _sum_money("revenue_order", "revenue")))
    spine = month_spine(per_month, "month")
    return (spine.join(per_month, "month", "left")
            .select("month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", _zero()).alias("revenue")))


def monthly_revenue_yoy(orders: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier, matched by date."""
    m = monthly_orders_revenue(orders).select("month", "revenue")
    prior = m.select(F.add_months("month", 12).alias("month"),
                     F.col("revenue").alias("prior_revenue"))
    out = m.join(prior, "month", "left")
    growth = _ratio(F.col("revenue"), F.col("prior_revenue")) - F.lit(1.0)
    return out.select("month", "revenue", "prior_revenue", growth.alias("growth"))


def orders_aov_trend(orders: DataFrame) -> DataFrame:
    m = monthly_orders_revenue(orders)
    return m.select("month", "orders", _ratio(F.col("revenue"), F.col("orders")).alias("aov"))


def revenue_decomposition(orders: DataFrame) -> DataFrame:
    """Month-on-month revenue change split into volume and order-value effects:
    volume = (orders_now - orders_before) * aov_before and
    value = (aov_now - aov_before) * orders_now, which add up to the revenue change."""
    m = monthly_orders_revenue(orders)
    m = m.withColumn("aov", _ratio(F.col("revenue"), F.col("orders")))
    w = Window.orderBy("month")  # months are bounded: one small task
    m = m.withColumns({"o0": F.lag("orders").over(w), "r0": F.lag("revenue").over(w),
                       "a0": F.lag("aov").over(w)})
    ok = F.col("a0").isNotNull() & F.col("aov").isNotNull()
    return m.select(
        "month", "orders", "revenue", "aov",
        F.when(ok, (F.col("revenue") - F.col("r0")).cast("double")).alias("revenue_change"),
        F.when(ok, (F.col("orders") - F.col("o0")) * F.col("a0")).alias("volume_effect"),
        F.when(ok, (F.col("aov") - F.col("a0")) * F.col("orders")).alias("value_effect"))


def seasonality_index(orders: DataFrame) -> DataFrame:
    """Mean revenue of each calendar month against the mean of all months."""
    m = monthly_orders_revenue(orders).withColumn("rev", F.col("revenue").cast("double"))
    m = m.withColumn("_overall", F.avg("rev").over(Window.partitionBy()))  # one row per month
    per = m.groupBy(F.month("month").alias("month_num")).agg(
        F.count(F.lit(1)).alias("months"), F.avg("rev").alias("avg_revenue"),
        F.first("_overall").alias("_overall"))
    return per.select("month_num", "months", "avg_revenue",
                      F.try_divide(F.col("avg_revenue"), F.col("_overall")).alias("index"))


def share_rank(df: DataFrame, member: str, measure: str) -> DataFrame:
    """Rank (largest first, member ascending, NULL last), share of the total and
    cumulative share over a bounded set of members."""
    order = [F.col(measure).desc_nulls_last(), F.col(member).asc_nulls_last()]
    w = Window.orderBy(*order)  # one row per member of a bounded set
    total = Window.partitionBy()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({
        "rank": F.row_number().over(w).cast("int"),
        "_total": F.sum(measure).over(total),
        "_cum": F.sum(measure).over(running),
        "_before": F.coalesce(F.sum(measure).over(before), _zero()),
    })


def revenue_by_state(orders: DataFrame) -> DataFrame:
    per = orders.groupBy("customer_state").agg(_sum_money("revenue_order", "revenue"),
                                               F.count(F.lit(1)).alias("orders"))
    r = share_rank(per, "customer_state", "revenue")
    return r.select("customer_state", "revenue", "orders", "rank",
                    _ratio(F.col("revenue"), F.col("_total")).alias("share"),
                    _ratio(F.col("_cum"), F.col("_total")).alias("cumulative_share"))


def top_categories(items: DataFrame, n: int = 5) -> DataFrame:
    per = items.groupBy("product_category_en").agg(_sum_money("item_gmv", "gmv", False),
                                                   F.count(F.lit(1)).alias("items"))
    order = [F.col("gmv").desc_nulls_last(), F.col("product_category_en").asc_nulls_last()]
    return top_n(per, order, n).select("rank", "product_category_en", "gmv", "items")


def gmv_pareto_by_category(items: DataFrame, cutoff: float = 0.8) -> DataFrame:
    per = items.groupBy("product_category_en").agg(_sum_money("item_gmv", "gmv"))
    r = share_rank(per, "product_category_en", "gmv")
    return r.select(
        "product_category_en", "rank", "gmv",
        _ratio(F.col("gmv"), F.col("_total")).alias("share"),
        _ratio(F.col("_cum"), F.col("_total")).alias("cumulative_share"),
        (_ratio(F.col("_before"), F.col("_total")) < F.lit(cutoff)).alias("in_head"))


def gmv_pareto_by_product(items: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """Cumulative GMV curve over every product, ranked over the whole data.

    Products grow with the data, so the running total is computed with a
    range-partitioned sort and per-partition offsets instead of one global window.
    """
    per = items.groupBy("product_id").agg(_sum_money("item_gmv", "gmv"))
    order = [F.col("gmv").desc(), F.col("product_id").asc_nulls_last()]
    acc = ordered_running_totals(per, order, {"_cum": F.col("gmv")})
    total = F.col("_cum_total")
    return acc.select(
        "product_id", F.col("_pos").alias("rank"), "gmv",
        _ratio(F.col("gmv"), total).alias("share"),
        _ratio(F.col("_cum"), total).alias("cumulative_share"),
        (_ratio(F.col("_cum") - F.col("gmv"), total) < F.lit(cutoff)).alias("in_head"))


def between(date_col: str, first: dt.date, after: dt.date) -> Column:
    """Dates from ``first`` to the day before ``after``: plain bounds, so that stored facts
    skip row groups outside them."""
    return (F.col(date_col) >= F.lit(first)) & (F.col(date_col) < F.lit(after))


def in_month(date_col: str, month: str) -> Column:
    """Dates of a yyyy-MM month; none for an empty one."""
    if not month:
        return F.lit(False)
    first = dt.date.fromisoformat(f"{month}-01")
    return between(date_col, first, (first + dt.timedelta(days=31)).replace(day=1))


def contribution_delta(df: DataFrame, member: str, measure: str, date_col: str,
                       current: str, prior: str, n: int = 5) -> DataFrame:
    """Top ``n`` members driving (largest positive change) and dragging (most
    negative change) a money measure between two yyyy-MM months."""
    now, before = in_month(date_col, current), in_month(date_col, prior)
    per = df.where(now | before).groupBy(member).agg(
        F.coalesce(F.sum(F.when(now, F.col(measure))).cast(TOTAL), _zero()).alias("current"),
        F.coalesce(F.sum(F.when(before, F.col(measure))).cast(TOTAL), _zero()).alias("prior"))
    per = per.withColumn("delta", (F.col("current") - F.col("prior")).cast(TOTAL))
    # Three uses below (total, drivers, draggers): materialise the per-member
    # aggregate once instead of rebuilding the fact for each.
    checkpoint_dir(df.sparkSession)
    per = per.checkpoint(eager=True)
    total_current = per.select(F.sum("current")).scalar()
    key = F.col(member).asc_nulls_last()
    drivers = top_n(per.where(F.col("delta") > 0), [F.col("delta").desc(), key], n)
    draggers = top_n(per.where(F.col("delta") < 0), [F.col("delta").asc(), key], n)
    out = (drivers.withColumn("direction", F.lit("driver"))
           .unionByName(draggers.withColumn("direction", F.lit("dragger"))))
    return out.select("direction", "rank", F.col(member).cast("string").alias("member"),
                      "current", "prior", "delta",
                      _ratio(F.col("current"), total_current).alias("share"))


def default_comparison_months(df: DataFrame, date_col: str) -> tuple[str, str]:
    """Default comparison: the latest complete month (its last day is on or
    before the last date in the data) against the month before it."""
    latest = df.agg(F.max(date_col)).first()[0]
    if latest is None:
        return ("", "")
    y, m = latest.year, latest.month
    if latest != (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)):
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
    py, pm = (y - 1, 12) if m == 1 else (y, m - 1)
    return f"{y:04d}-{m:02d}", f"{py:04d}-{pm:02d}"


def new_vs_returning(orders: DataFrame) -> DataFrame:
    label = (F.when(F.col("is_new_customer") == 1, "new")
             .when(F.col("is_new_customer") == 0, "returning").otherwise("unknown"))
    return (orders.groupBy(year_month("order_purchase_date").alias("year_month"),
                           label.alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("orders"), _sum_money("revenue_order", "revenue")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """How many of each month's first-time buyers buy again in every later month, and for how much.

    Orders without a person or a date are left out.  Every cohort has a row for each month up to the last one
    with an order, also where nobody bought.  Orders first shrink to one row per person and month; the
    fact is read once."""
    known = orders.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_date").isNotNull())
    monthly = (known.groupBy("customer_unique_id", F.trunc("order_purchase_date", "month").alias("month"))
               .agg(F.sum("revenue_order").cast(TOTAL).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))  # at most one row per month
    per = (monthly.withColumn("cohort", first).groupBy("cohort", "month")
           .agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").cast(TOTAL).alias("revenue")))
    cohorts = per.groupBy("cohort").agg(
        F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("buyers", "revenue")))).alias("found"))
    last = F.max("last").over(Window.partitionBy())  # one row per cohort
    grid = cohorts.withColumn("last", last).select(
        "cohort", F.col("found")[F.col("cohort")]["buyers"].alias("cohort_size"), "found",
        F.posexplode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("months_since", "month"))
    buyers = F.coalesce(F.col("found")[F.col("month")]["buyers"], F.lit(0)).cast("bigint")
    return grid.select(
        "cohort", "months_since", F.col("cohort_size").cast("bigint"), buyers.alias("buyers"),
        _ratio(buyers, F.col("cohort_size")).alias("retention"),
        F.coalesce(F.col("found")[F.col("month")]["revenue"], _zero()).alias("revenue"))


def cancel_rate_alerts(orders: DataFrame, threshold: float = 0.01) -> DataFrame:
    per = orders.groupBy(year_month("order_purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_canceled").alias("_canceled"),
        F.count_if(F.col("on_time_flag") == 0).alias("_late"),
        F.count("on_time_flag").alias("_rated"))
    rate = _ratio(F.col("_canceled"), F.col("orders"))
    return per.select("year_month", "orders", rate.alias("cancel_rate"),
                      _ratio(F.col("_late"), F.col("_rated")).alias("late_rate"),
                      F.coalesce(rate > F.lit(threshold), F.lit(False)).alias("alert"))


def cancellation_loss(orders: DataFrame, reduction: float = 0.1) -> DataFrame:
    canceled = F.col("is_canceled") == 1
    agg = orders.agg(
        F.sum("is_canceled").cast("bigint").alias("canceled_orders"),
        F.coalesce(F.sum(F.when(canceled, F.col("revenue_order"))).cast(TOTAL), _zero())
        .alias("canceled_revenue"),
        _sum_money("revenue_order", "total_revenue"))
    return agg.select(
        F.lit(float(reduction)).alias("reduction"),
        F.coalesce("canceled_orders", F.lit(0)).cast("bigint").alias("canceled_orders"),
        "canceled_revenue", "total_revenue",
        _ratio(F.col("canceled_revenue"), F.col("total_revenue")).alias("canceled_share"),
        (F.col("canceled_revenue").cast("double") * F.lit(float(reduction))).alias("recoverable"))


# Fulfilment stage of an order by its status text; any other status is stage 1.
STAGE_OF_STATUS = {"created": 1, "approved": 2, "invoiced": 2, "processing": 2,
                   "shipped": 3, "delivered": 4}
STAGE_NAMES = {1: "purchased", 2: "approved", 3: "shipped", 4: "delivered"}


def fulfillment_funnel(raw_orders: DataFrame) -> DataFrame:
    """Orders reaching each stage (purchased, approved, shipped, delivered), with
    conversion from the previous stage and canceled / unavailable drop-outs."""
    status = F.col("order_status")
    stage = F.lit(1)
    for text, k in STAGE_OF_STATUS.items():
        stage = F.when(status == text, F.lit(k)).otherwise(stage)
    staged = raw_orders.select(status, stage.alias("stage"))
    counts = staged.agg(
        *[F.count_if(F.col("stage") >= k).alias(f"s{k}") for k in STAGE_NAMES],
        F.count_if((F.col("stage") == 1) & (status == "canceled")).alias("canceled"),
        F.count_if((F.col("stage") == 1) & (status == "unavailable")).alias("unavailable"))
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("stage"), F.lit(name).alias("stage_name"),
                 F.col(f"s{k}").alias("orders"),
                 (F.col("canceled") if k == 1 else F.lit(0).cast("bigint")).alias("canceled"),
                 (F.col("unavailable") if k == 1 else F.lit(0).cast("bigint")).alias("unavailable"))
        for k, name in STAGE_NAMES.items()])).alias("r")).select("r.*")
    w = Window.orderBy("stage")  # four rows
    return rows.select("stage", "stage_name", "orders",
                       _ratio(F.col("orders"), F.lag("orders").over(w)).alias("conversion"),
                       "canceled", "unavailable")


def delivery_days_histogram(orders: DataFrame, width: int = 1) -> DataFrame:
    d = orders.where(F.col("delivered_days").isNotNull())
    bucket = (F.floor(F.col("delivered_days") / F.lit(width)) * F.lit(width)).cast("int")
    per = d.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("orders"))
    total = Window.partitionBy()  # one row per bucket: bounded
    return per.select("bucket_start", "orders",
                      _ratio(F.col("orders"), F.sum("orders").over(total)).alias("share"))


def on_time_by_state(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count("on_time_flag").alias("rated_orders"),
        F.avg("on_time_flag").cast("double").alias("on_time_rate"))


def on_time_by_category(orders: DataFrame, items: DataFrame) -> DataFrame:
    """On-time rate per category over a distinct (order, category) bridge, so an
    order counts once in each category it contains."""
    bridge = items.select("order_id", "product_category_en").distinct()
    flags = orders.select("order_id", "on_time_flag")
    joined = bridge.join(flags, "order_id", "inner")
    return joined.groupBy("product_category_en").agg(
        F.count(F.lit(1)).alias("orders"), F.count("on_time_flag").alias("rated_orders"),
        F.avg("on_time_flag").cast("double").alias("on_time_rate"))


def delay_bucket(gap: Column) -> Column:
    return (F.when(gap.isNull(), "unknown").when(gap < 0, "early").when(gap <= 3, "0-3")
            .when(gap <= 7, "4-7").when(gap <= 14, "8-14").otherwise("14+"))


def cancel_rate_by_delay(orders: DataFrame) -> DataFrame:
    per = orders.groupBy(delay_bucket(F.col("estimated_gap_days")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_canceled").cast("bigint").alias("canceled"))
    return per.select("bucket", "orders", "canceled",
                      _ratio(F.col("canceled"), F.col("orders")).alias("cancel_rate"))


def default_portfolio_year(items: DataFrame) -> int | None:
    """The latest calendar year whose 31 December is on or before the last order date."""
    last = items.agg(F.max("order_date")).first()[0]
    if last is None:
        return None
    return last.year if (last.month, last.day) == (12, 31) else last.year - 1


def growth_size_matrix(items: DataFrame, year: int | None = None) -> DataFrame:
    if year is None:
        year = default_portfolio_year(items)
    if year is None:
        year = 1970  # no item has a date: any year gives no rows
    start = dt.date(year, 1, 1)
    now = between("order_date", start, dt.date(year + 1, 1, 1))
    before = between("order_date", dt.date(year - 1, 1, 1), start)
    per = items.where(now | before).groupBy("product_category_en").agg(
        F.coalesce(F.sum(F.when(now, F.col("item_gmv"))).cast(TOTAL), _zero()).alias("gmv"),
        F.coalesce(F.sum(F.when(before, F.col("item_gmv"))).cast(TOTAL), _zero()).alias("prior_gmv"))
    total = Window.partitionBy()  # categories: bounded
    return per.select(
        "product_category_en", F.lit(year).cast("int").alias("year"), "gmv", "prior_gmv",
        _ratio(F.col("gmv"), F.sum("gmv").over(total)).alias("share"),
        (_ratio(F.col("gmv"), F.col("prior_gmv")) - F.lit(1.0)).alias("growth"))


def portfolio_actions(matrix: DataFrame) -> DataFrame:
    """Invest (high share and growth), Maintain (growth only), Fix (share only),
    Exit (neither); high means at or above the median of all categories."""
    medians = matrix.agg(F.percentile("share", 0.5).alias("ms"),
                         F.percentile("growth", 0.5).alias("mg"))
    ms = medians.select("ms").scalar()
    mg = medians.select("mg").scalar()
    high_share = F.col("share") >= ms
    high_growth = F.when(F.col("growth").isNotNull(), F.col("growth") >= mg)
    action = (F.when(F.col("growth").isNull(), F.lit(None))
              .when(high_share & high_growth, "Invest").when(high_growth, "Maintain")
              .when(high_share, "Fix").otherwise("Exit"))
    return matrix.select("*", high_share.alias("high_share"), high_growth.alias("high_growth"),
                         action.alias("action"))


def product_gmv(items: DataFrame, by=()) -> DataFrame:
    return items.groupBy(*by, "product_id").agg(_sum_money("item_gmv", "gmv"),
                                                F.count(F.lit(1)).alias("items"))


def top_bottom_products(items: DataFrame, n: int = 5) -> DataFrame:
    per = product_gmv(items)
    key = F.col("product_id").asc_nulls_last()
    top = top_n(per, [F.col("gmv").desc(), key], n).withColumn("direction", F.lit("top"))
    bottom = top_n(per, [F.col("gmv").asc(), key], n).withColumn("direction", F.lit("bottom"))
    return top.unionByName(bottom).select("direction", "rank", "product_id", "gmv", "items")


def top_bottom_products_per_category(items: DataFrame, n: int = 5) -> DataFrame:
    per = product_gmv(items, ["product_category_en"])
    key = F.col("product_id").asc_nulls_last()
    salt = F.xxhash64("product_id")
    top = top_n_per_group(per, ["product_category_en"], [F.col("gmv").desc(), key], n,
                          salt_col=salt).withColumn("direction", F.lit("top"))
    bottom = top_n_per_group(per, ["product_category_en"], [F.col("gmv").asc(), key], n,
                             salt_col=salt).withColumn("direction", F.lit("bottom"))
    return top.unionByName(bottom).select("product_category_en", "direction", "rank",
                                          "product_id", "gmv", "items")


PRICE_EDGES = (0, 50, 100, 200, 500, 1000)


def price_bands(items: DataFrame, edges=PRICE_EDGES) -> DataFrame:
    edges = list(edges)
    price = F.col("item_price")
    start = F.lit(None).cast("int")
    label = F.lit(None).cast("string")
    for i, lo in enumerate(edges):
        hi = edges[i + 1] if i + 1 < len(edges) else None
        cond = price >= lo if hi is None else (price >= lo) & (price < hi)
        text = f"[{lo},{hi})" if hi is not None else f"[{lo},inf)"
        start = F.when(cond, F.lit(lo)).otherwise(start)
        label = F.when(cond, F.lit(text)).otherwise(label)
    banded = items.select(label.alias("band"), start.alias("band_start"), "item_gmv")
    banded = banded.where(F.col("band").isNotNull())
    per = banded.groupBy("band", "band_start").agg(F.count(F.lit(1)).alias("items"),
                                                   _sum_money("item_gmv", "gmv"))
    total = Window.partitionBy()  # one row per band: bounded
    return per.select("band", "band_start", "items", "gmv",
                      _ratio(F.col("items"), F.sum("items").over(total)).alias("item_share"))


def daily_kpi_series(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    per = (orders.where(F.col("order_purchase_date").isNotNull())
           .groupBy(F.col("order_purchase_date").alias("date_id"))
           .agg(F.count(F.lit(1)).alias("orders"), _sum_money("revenue_order", "revenue"),
                F.sum("is_canceled").alias("_canceled")))
    out = calendar.select("date_id").join(per, "date_id", "left")
    orders_c = F.coalesce("orders", F.lit(0)).cast("bigint")
    return out.select("date_id", orders_c.alias("orders"),
                      F.coalesce("revenue", _zero()).alias("revenue"),
                      _ratio(F.col("revenue"), F.col("orders")).alias("aov"),
                      _ratio(F.col("_canceled"), F.col("orders")).alias("cancel_rate"))


def iso_weekly_orders(orders: DataFrame) -> DataFrame:
    d = F.col("order_purchase_date")
    iso_year, iso_week, monday = iso_week_parts(d)
    return (orders.where(d.isNotNull())
            .groupBy(iso_year.cast("int").alias("iso_year"), iso_week.cast("int").alias("iso_week"),
                     monday.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("orders"), _sum_money("revenue_order", "revenue")))


def kpis_by_day_of_week(order_source_df: DataFrame) -> DataFrame:
    return order_source_df.groupBy("day_of_week", "day_name", "is_weekend").agg(*kpi_columns())
