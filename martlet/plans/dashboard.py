"""The tables behind the dashboard's five pages, written together from one state of the raw data."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import analyses as A
from martlet.operators import metrics as K
from martlet.operators import rfm as R
from martlet.plans.jobs import stage_fact_order_items, stage_fact_orders
from martlet.schemas import REQUIRED_TABLES
from martlet.session import checkpoint_dir, scratch_path
from martlet.sources.publish import Publication
from martlet.sources.raw import load_tables
from martlet.sources.sinks import path_join, row_count_report

# Tables written at the same time; most are small, so a single job leaves a cluster idle.
AT_ONCE = 4


def page_tables(orders: DataFrame, items: DataFrame) -> dict[int, dict[str, Callable[[], DataFrame]]]:
    """Every page's tables by name, as functions of the two stored facts.

    The customers' scores are computed once.  All contribution tables compare the same two months:
    the latest one that was complete by the last purchase, and the one before it."""
    checkpoint_dir(orders.sparkSession)
    people = R.rfm_scores(orders).checkpoint(eager=True)
    months = A.default_comparison_months(orders, "order_purchase_date")
    return {
        1: {"kpi_cards_total": lambda: K.kpi_cards(orders),
            "monthly_revenue_yoy": lambda: A.monthly_revenue_yoy(orders),
            "revenue_by_state": lambda: A.revenue_by_state(orders),
            "top_categories": lambda: A.top_categories(items),
            "cancel_rate_alerts": lambda: A.cancel_rate_alerts(orders)},
        2: {"revenue_decomposition": lambda: A.revenue_decomposition(orders),
            "orders_aov_trend": lambda: A.orders_aov_trend(orders),
            "contribution_delta_by_state": lambda: A.contribution_delta(
                orders, "customer_state", "revenue_order", "order_purchase_date", *months),
            "contribution_delta_by_category": lambda: A.contribution_delta(
                items, "product_category_en", "item_gmv", "order_date", *months),
            "contribution_delta_by_seller": lambda: A.contribution_delta(
                items, "seller_id", "item_gmv", "order_date", *months)},
        3: {"rfm_segment_share": lambda: R.rfm_segment_share(people),
            "rfm_segment_kpis": lambda: R.rfm_segment_kpis(people),
            "new_vs_returning": lambda: A.new_vs_returning(orders),
            "segment_top_categories": lambda: R.segment_top(
                people, items, "product_category_en", "item_gmv", "gmv", "items"),
            "segment_top_states": lambda: R.segment_top(
                people, orders, "customer_state", "revenue_order", "revenue", "orders", zero_if_none=True),
            "at_risk_recall": lambda: R.at_risk_recall(people)},
        4: {"fulfillment_funnel": lambda: A.fulfillment_funnel(orders),
            "delivery_days_histogram": lambda: A.delivery_days_histogram(orders),
            "on_time_by_state": lambda: A.on_time_by_state(orders),
            "on_time_by_category": lambda: A.on_time_by_category(orders, items),
            "cancel_rate_by_delay": lambda: A.cancel_rate_by_delay(orders)},
        5: {"gmv_pareto_by_category": lambda: A.gmv_pareto_by_category(items),
            "gmv_pareto_by_product": lambda: A.gmv_pareto_by_product(items),
            "growth_size_matrix": lambda: A.growth_size_matrix(items),
            "top_bottom_products": lambda: A.top_bottom_products(items),
            "top_bottom_products_per_category": lambda: A.top_bottom_products_per_category(items),
            "price_bands": lambda: A.price_bands(items),
            "portfolio_actions": lambda: A.portfolio_actions(A.growth_size_matrix(items))},
    }


def refresh_dashboard_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild both facts and every dashboard table; one row per table with its page and stored rows.

    The facts are built once from the raw files as listed at the start, gated, and read by all tables.  Tables and
    facts replace the earlier ones at ``out`` together, so the pages never disagree, and a refresh
    that fails changes nothing."""
    out = out or scratch_path(spark, "dashboard")
    raw = load_tables(spark, root, REQUIRED_TABLES)
    with Publication(spark) as new:
        orders = stage_fact_orders(new, raw, path_join(out, "fact_orders"))
        items = stage_fact_order_items(new, raw, path_join(out, "fact_order_items"))
        pages = page_tables(orders, items)
        page_of = {name: page for page, tables in pages.items() for name in tables}
        with ThreadPoolExecutor(AT_ONCE) as pool:
            # The wrapper hands this thread's job settings on to the workers.
            jobs = [pool.submit(inheritable_thread_target(spark)(
                        lambda name=name, table=table: new.write(table(), path_join(out, name))))
                    for tables in pages.values() for name, table in tables.items()]
        for job in jobs:
            job.result()
    counts = row_count_report(spark, {name: path_join(out, name) for name in page_of})
    page = F.create_map(*[F.lit(v) for pair in page_of.items() for v in pair])[F.col("table_name")]
    return counts.select(page.cast("int").alias("page"), "table_name", "rows")
