"""Risk of late delivery: how well it orders late and punctual orders, and what it must not see."""

import os

from pyspark.sql import functions as F

from martlet.operators.delivery import late_delivery_risk
from martlet.plans import reports
from martlet.sources.raw import load_tables

OTHERS = ("raw_order_items", "raw_customers", "raw_sellers")


def test_late_orders_have_the_higher_risk(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = reports.late_delivery_risk(spark, root).toPandas()
    start, end, *_ = reports.trailing_window_kpis(spark, root).first()
    assert rows["order_purchase_date"].min() >= start and rows["order_purchase_date"].max() == end
    assert rows["risk"].between(0, 1).all() and rows["order_id"].is_unique
    late, punctual = (rows[rows["late"] == v]["risk"].to_numpy() for v in (1, 0))
    assert len(late) >= 50 and len(punctual) >= 50
    pairs = late[:, None] - punctual[None, :]
    assert ((pairs > 0).mean() + (pairs == 0).mean() / 2) >= 0.7


def test_deliveries_in_the_window_teach_nothing(spark, data_root):
    raw = load_tables(spark, os.path.join(data_root, "sf0.001"), ("raw_orders", *OTHERS))
    others = [raw[t] for t in OTHERS]
    rated = late_delivery_risk(raw["raw_orders"], *others)
    start = rated.agg(F.min("order_purchase_date")).first()[0]
    recent = F.col("order_purchase_timestamp") >= start.isoformat()
    hidden = raw["raw_orders"].withColumns(
        {c: F.when(~recent, F.col(c)) for c in ("order_status", "order_delivered_carrier_date", "order_delivered_customer_date")})
    before, after = ({r["order_id"]: round(r["risk"], 12) for r in df.collect()} for df in (rated, late_delivery_risk(hidden, *others)))
    assert before == after and before
    assert late_delivery_risk(raw["raw_orders"].limit(0), *others).count() == 0
