"""Exact results on the hand-built edge cases, and the failure variants."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martlet.functions import parse_timestamp, try_parse_timestamp
from martlet.operators import marts as M
from martlet.operators import metrics as K
from martlet.operators import quality as Q
from martlet.plans import reports
from martlet.sources.raw import MissingTablesError, load_raw
from tests import edge_data


@pytest.fixture
def edge_root(spark, scratch):
    return edge_data.write_raw(spark, os.path.join(scratch, "raw"))


EXPECTED = {
    # order_id: revenue, items_cnt, delivered_days, floor, gap, gap floor, on_time, canceled, new
    "o1": (D("110.00"), 2, 8, 8, 0, -1, 1, 0, 1),
    "o2": (D("40.00"), 1, 9, 9, 0, 0, 0, 0, 1),
    "o3": (D("25.50"), 1, 9, 9, 0, 0, 1, 0, 0),
    "o4": (D("30.00"), 1, None, None, None, None, None, 1, None),
    "o5": (None, 0, None, None, None, None, None, 0, 1),
    "o6": (D("0.00"), 0, 0, -1, None, None, None, 0, None),
    "o7": (None, 0, None, None, None, None, None, 0, 0),
}


def test_order_fact_edge_rows(spark, edge_root):
    trunc = {r["order_id"]: r for r in reports.order_fact(spark, edge_root).collect()}
    raw = load_raw(spark, edge_root)
    floor = {r["order_id"]: r for r in M.fact_orders(
        raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"],
        raw["raw_customers"], day_rounding="floor").collect()}
    assert set(trunc) == set(EXPECTED)
    for oid, exp in EXPECTED.items():
        t, f = trunc[oid], floor[oid]
        got = (t["revenue_order"], t["items_cnt"], t["delivered_days"], f["delivered_days"],
               t["estimated_gap_days"], f["estimated_gap_days"], t["on_time_flag"],
               t["is_canceled"], t["is_new_customer"])
        assert got == exp, oid
    assert trunc["o1"]["payment_value_total"] == D("110.00")
    assert trunc["o6"]["customer_unique_id"] is None


def test_kpis_edge(spark, edge_root):
    row = reports.kpi_cards_total(spark, edge_root).first()
    assert row["revenue"] == D("205.50")
    assert row["orders"] == 7
    assert row["aov"] == pytest.approx(205.5 / 7)
    assert row["cancel_rate"] == pytest.approx(1 / 7)
    assert row["on_time_rate"] == pytest.approx(2 / 3)


def test_item_fact_edge(spark, edge_root):
    items = reports.item_fact(spark, edge_root)
    agg = items.agg(F.count(F.lit(1)).alias("n"), F.sum("item_gmv").alias("gmv"),
                    F.count_if(F.col("item_gmv").isNull()).alias("null_gmv"),
                    F.count_if(F.col("order_status").isNull()).alias("no_order"),
                    F.count_if(F.col("product_category_en").isNull()).alias("untranslated")).first()
    assert (agg["n"], agg["gmv"], agg["null_gmv"]) == (6, D("187.50"), 1)
    assert agg["no_order"] == 1
    assert agg["untranslated"] == 3
    cover = reports.item_join_coverage(spark, edge_root).first()
    assert (cover["missing_order"], cover["missing_product"], cover["missing_translation"]) == (1, 1, 3)


def test_calendar_edge(spark, edge_root):
    cal = {r["date_id"]: r for r in reports.dim_date(spark, edge_root).collect()}
    assert len(cal) == 33
    eve = cal[dt.date(2016, 12, 31)]
    assert (eve["day_name"], eve["is_weekend"], eve["is_month_end"]) == ("Saturday", 1, 1)
    new_year = cal[dt.date(2017, 1, 1)]
    assert (new_year["day_of_week"], new_year["week_of_year"], new_year["year"]) == (7, 52, 2017)
    assert new_year["month_name"] == "January" and new_year["is_month_start"] == 1


def test_malformed_time(spark):
    # Made-up time text, one malformed on purpose.
    df = spark.createDataFrame([("2017-01-01 10:00:00",), ("not-a-date",), (None,),
                                ("2022-02-30 10:00:00",), ("15/03/2022 14:22",), ("",)], "t string")
    parsed = [r[0] for r in df.select(try_parse_timestamp("t")).collect()]
    assert parsed == [dt.datetime(2017, 1, 1, 10), None, None, None, None, None]
    with pytest.raises(Exception, match="malformed"):
        df.select(parse_timestamp("t")).collect()
    clean = df.where(F.col("t").isNull() | (F.col("t") == "2017-01-01 10:00:00"))
    assert clean.select(parse_timestamp("t")).count() == 2


def test_missing_required_tables_named_once(spark, scratch, edge_root):
    with pytest.raises(MissingTablesError) as err:
        load_raw(spark, os.path.join(scratch, "nowhere"))
    assert "raw_orders" in str(err.value) and "raw_products" in str(err.value)
    assert len(err.value.missing) == 6
    loaded = load_raw(spark, edge_root)
    assert "raw_sellers" not in loaded


def test_empty_tables(spark, scratch):
    rows = {k: [] for k in edge_data.raw_rows()}
    root = edge_data.write_raw(spark, os.path.join(scratch, "raw"), rows)
    assert reports.order_fact(spark, root).count() == 0
    assert reports.dim_date(spark, root).count() == 0
    row = reports.kpi_cards_total(spark, root).first()
    assert row["orders"] == 0 and row["aov"] is None and row["cancel_rate"] is None
    audit = reports.raw_data_audit(spark, root).where(F.col("section") == "missing").collect()
    assert all(r["pct"] == 0.0 for r in audit)


def test_grain_guard(spark, edge_root):
    orders = K.order_source(reports.order_fact(spark, edge_root))
    items = K.item_source(reports.item_fact(spark, edge_root))
    with pytest.raises(K.GrainError):
        orders.metric("gmv")
    with pytest.raises(K.GrainError):
        items.metric("revenue", ["year_month"])
    assert orders.metric("revenue").first()[0] == D("205.50")
    assert items.metric("items").first()[0] == 6
    with pytest.raises(ValueError):
        K.kpi_column("profit")


def test_shapes_and_value_counts(spark, edge_root):
    raw = load_raw(spark, edge_root)
    shapes = {r["table_name"]: (r["rows"], r["columns"]) for r in Q.table_shapes(
        {"raw_orders": raw["raw_orders"], "raw_customers": raw["raw_customers"]}).collect()}
    assert shapes == {"raw_orders": (7, 8), "raw_customers": (6, 5)}
    counts = [tuple(r) for r in Q.value_counts(raw["raw_orders"], "order_status").collect()]
    assert counts[0] == ("delivered", 4) and (None, 1) in counts
    shares = {r["order_status"]: r["share"] for r in
              Q.value_shares(raw["raw_orders"], "order_status").collect()}
    assert None not in shares and shares["delivered"] == pytest.approx(4 / 6)
    drilled = K.drill_filter(reports.order_fact(spark, edge_root), state="SP")
    assert sorted(r["order_id"] for r in drilled.collect()) == ["o1", "o2"]
    by_cat = K.drill_filter(reports.order_fact(spark, edge_root), category="category_a",
                            items=reports.item_fact(spark, edge_root))
    assert sorted(r["order_id"] for r in by_cat.collect()) == ["o1"]


def test_exact_repeats_count_whole_rows(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", 1, None), ("a", 2, None), (None, None, None),
            (None, None, None), ("b", 1, "x"), ("b", 1, "y")]
    df = spark.createDataFrame(rows, "k string, n int, t string")
    assert Q.exact_repeat_rows(df).first()[0] == 3
    rep = Q.key_repetition(df, ["k"]).first()
    assert (rep["surplus_rows"], rep["repeated_keys"], rep["rows_minus_distinct"]) == (5, 3, 6)
