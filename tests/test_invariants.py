"""Laws the marts and reports must keep, checked on a sample of the tables."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martlet.operators import marts as M
from martlet.plans import reports
from martlet.sources.raw import load_raw


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def raw(spark, root):
    return load_raw(spark, root)


def test_facts_keep_their_driving_rows(spark, root, raw):
    assert reports.order_fact(spark, root).count() == raw["raw_orders"].count()
    assert reports.item_fact(spark, root).count() == raw["raw_order_items"].count()


def test_revenue_equals_payments_of_known_orders(spark, root, raw):
    revenue = reports.order_fact(spark, root).agg(F.sum("revenue_order")).first()[0]
    known = raw["raw_order_payments"].join(raw["raw_orders"].select("order_id"), "order_id",
                                           "left_semi")
    assert revenue == known.agg(F.sum("payment_value")).first()[0]


def test_splitting_a_payment_changes_nothing(spark, raw):
    pay = raw["raw_order_payments"]
    # Each payment becomes two rows: its value minus one cent, and one cent.
    split = (pay.where(F.col("payment_value") >= D("0.02"))
             .select("order_id", "payment_sequential", "payment_type", "payment_installments",
                     F.explode(F.array((F.col("payment_value") - F.lit(D("0.01"))).cast("decimal(12,2)"),
                                       F.lit(D("0.01")).cast("decimal(12,2)"))).alias("payment_value"))
             .unionByName(pay.where(~(F.col("payment_value") >= D("0.02"))
                                    | F.col("payment_value").isNull())))
    a = M.fact_orders(raw["raw_orders"], raw["raw_order_items"], pay, raw["raw_customers"])
    b = M.fact_orders(raw["raw_orders"], raw["raw_order_items"], split, raw["raw_customers"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioning_the_input_changes_nothing(spark, raw):
    shuffled = {k: v.repartition(7) for k, v in raw.items()}
    a = M.fact_order_items(raw["raw_order_items"], raw["raw_orders"], raw["raw_customers"],
                           raw["raw_products"], raw["raw_category_translation"])
    b = M.fact_order_items(shuffled["raw_order_items"], shuffled["raw_orders"],
                           shuffled["raw_customers"], shuffled["raw_products"],
                           shuffled["raw_category_translation"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_calendar_has_no_gaps(spark, root):
    cal = reports.dim_date(spark, root).agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"),
                                           F.count(F.lit(1)).alias("n")).first()
    assert (cal["hi"] - cal["lo"]).days + 1 == cal["n"]


def test_decomposition_adds_up(spark, root):
    for r in reports.revenue_decomposition(spark, root).collect():
        if r["revenue_change"] is not None:
            assert r["volume_effect"] + r["value_effect"] == pytest.approx(r["revenue_change"],
                                                                          abs=1e-6)


def test_funnel_never_rises(spark, root):
    rows = sorted(reports.fulfillment_funnel(spark, root).collect(), key=lambda r: r["stage"])
    counts = [r["orders"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert rows[0]["orders"] == spark.read.parquet(os.path.join(root, "raw_orders.parquet")).count()


@pytest.mark.parametrize("name,col", [("order_status_shares", "share"),
                                      ("rfm_segment_share", "people_share"),
                                      ("rfm_segment_share", "revenue_share"),
                                      ("price_bands", "item_share"),
                                      ("delivery_days_histogram", "share"),
                                      ("order_item_match_indicator", "share")])
def test_shares_add_up_to_one(spark, root, name, col):
    total = sum(r[col] for r in getattr(reports, name)(spark, root).collect())
    assert total == pytest.approx(1.0)


def test_cumulative_shares_end_at_one(spark, root):
    for name, order in (("revenue_by_state", "rank"), ("gmv_pareto_by_category", "rank"),
                        ("gmv_pareto_by_product", "rank")):
        rows = sorted(getattr(reports, name)(spark, root).collect(), key=lambda r: r[order])
        assert rows[-1]["cumulative_share"] == pytest.approx(1.0)
        assert [r[order] for r in rows] == list(range(1, len(rows) + 1))
        if "in_head" in rows[0].asDict():
            assert rows[0]["in_head"] is True


def test_monthly_kpis_add_up(spark, root):
    fact = reports.order_fact(spark, root)
    monthly = reports.monthly_kpi_cards(spark, root).agg(F.sum("orders"), F.sum("revenue")).first()
    assert monthly[0] == fact.count()
    assert monthly[1] == fact.agg(F.sum("revenue_order")).first()[0]
    items = reports.item_contribution_by_category_month(spark, root).agg(F.sum("items"), F.sum("gmv")).first()
    ifact = reports.item_fact(spark, root)
    assert items[0] == ifact.count() and items[1] == ifact.agg(F.sum("item_gmv")).first()[0]
