"""The KPI layer: named aggregates over the order fact and the item fact.

Order KPIs come only from the order grain and product contribution only from
the item grain.  ``AnalysisSource`` carries that grain with the frame and
refuses a metric of the other grain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.marts import with_calendar

TOTAL = "decimal(22,2)"


def _orders() -> Column:
    return F.count(F.lit(1))


def kpi_column(name: str) -> Column:
    """One headline KPI as an aggregate Column, aliased to its name."""
    revenue = F.sum("revenue_order").cast(TOTAL)
    if name == "revenue":
        col = revenue
    elif name == "orders":
        col = _orders()
    elif name == "aov":
        # Unpaid orders stay in the denominator: this is not avg(revenue_order).
        col = F.try_divide(revenue.cast("double"), _orders().cast("double"))
    elif name == "cancel_rate":
        col = F.try_divide(F.sum("is_canceled").cast("double"), _orders().cast("double"))
    elif name == "on_time_rate":
        col = F.avg("on_time_flag").cast("double")
    else:
        raise ValueError(f"unknown order KPI {name!r}; expected one of {ORDER_KPIS}")
    return col.alias(name)


ORDER_KPIS = ("revenue", "orders", "aov", "cancel_rate", "on_time_rate")
ITEM_METRICS = ("gmv", "items")


def kpi_columns(names=ORDER_KPIS) -> list[Column]:
    return [kpi_column(n) for n in names]


def item_column(name: str) -> Column:
    if name == "gmv":
        return F.sum("item_gmv").cast(TOTAL).alias("gmv")
    if name == "items":
        return F.sum("item_cnt").cast("bigint").alias("items")
    raise ValueError(f"unknown item metric {name!r}; expected one of {ITEM_METRICS}")


def kpi_cards(orders: DataFrame, by=()) -> DataFrame:
    """The five headline KPIs per group of ``by`` (the grand total when empty)."""
    by = list(by)
    if by:
        return orders.groupBy(*by).agg(*kpi_columns())
    return orders.agg(*kpi_columns())


def kpi_select(orders: DataFrame, kpi: str, by=()) -> DataFrame:
    """One KPI chosen by name, per group of ``by``."""
    col = kpi_column(kpi)
    by = list(by)
    return orders.groupBy(*by).agg(col) if by else orders.agg(col)


def year_month(date_col: str) -> Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def monthly_kpis(orders: DataFrame) -> DataFrame:
    """KPI cards per purchase month; orders without a date form a NULL month."""
    return kpi_cards(orders.withColumn("year_month", year_month("order_purchase_date")),
                     ["year_month"])


FULFILLMENT_EXCLUDED = ("canceled", "unavailable")


def fulfilled_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is not exactly canceled or unavailable (NULL stays)."""
    excluded = F.coalesce(F.col("order_status").isin(*FULFILLMENT_EXCLUDED), F.lit(False))
    return orders.where(~excluded)


def date_range_filter(df: DataFrame, date_col: str, start=None, end=None,
                      last_days: int | None = None) -> DataFrame:
    """Keep rows whose date lies in an inclusive range, either absolute or the
    last ``last_days`` days ending at the latest date in the data."""
    d = F.col(date_col)
    if last_days is not None:
        latest = df.select(F.max(d)).scalar()
        return df.where(d.between(F.date_sub(latest, last_days - 1), latest))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (d <= F.to_date(F.lit(end)))
    return df.where(cond)


def drill_filter(orders: DataFrame, state: str | None = None, category: str | None = None,
                 items: DataFrame | None = None) -> DataFrame:
    """Restrict the order fact to one customer state and/or to the orders holding
    at least one item of an English category (each order kept once)."""
    if state is not None:
        orders = orders.where(F.col("customer_state") == F.lit(state))
    if category is not None:
        if items is None:
            raise ValueError("a category drill needs the item fact")
        hits = items.where(F.col("product_category_en") == F.lit(category)).select("order_id")
        orders = orders.join(hits, "order_id", "left_semi")
    return orders


class GrainError(ValueError):
    """A metric was requested from a source of the wrong grain."""


@dataclass
class AnalysisSource:
    """A fact joined to its calendar, tagged with its grain (``order`` or ``item``)."""

    df: DataFrame
    grain: str

    def metric(self, name: str, by=()) -> DataFrame:
        by = list(by)
        if self.grain == "order":
            if name in ITEM_METRICS:
                raise GrainError(f"{name} is an item metric; use the item source")
            col = kpi_column(name)
        else:
            if name in ORDER_KPIS:
                raise GrainError(f"{name} is an order KPI; use the order source")
            col = item_column(name)
        return self.df.groupBy(*by).agg(col) if by else self.df.agg(col)


def order_source(fact_orders: DataFrame) -> AnalysisSource:
    """Order fact with the calendar attributes of its purchase date."""
    return AnalysisSource(with_calendar(fact_orders, "order_purchase_date"), "order")


def item_source(fact_order_items: DataFrame) -> AnalysisSource:
    """Item fact with the calendar attributes of its order date."""
    return AnalysisSource(with_calendar(fact_order_items, "order_date"), "item")


def item_contribution(items: DataFrame, by=()) -> DataFrame:
    """GMV and item count for any slice of the item fact."""
    by = list(by)
    cols = [item_column("gmv"), item_column("items")]
    return items.groupBy(*by).agg(*cols) if by else items.agg(*cols)
