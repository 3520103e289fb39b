"""Updates, comparisons and balances of the facts, on rows worked out by hand."""

import os
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from martlet.operators import analyses, marts, reconciliation, sellers
from martlet.operators.quality import GateError
from martlet.plans import dashboard, reports
from martlet.schemas import REQUIRED_TABLES
from martlet.sources.raw import load_tables
from tests import edge_data


def _set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return edge_data.write_raw(spark, str(tmp_path_factory.mktemp("edge")))


def test_builds_compared_column_by_column(spark):
    ddl = "id string, a int, b string"
    old = spark.createDataFrame([("1", 1, "x"), ("2", None, "y"), ("3", None, None), ("4", 5, "z")], ddl)
    new = spark.createDataFrame([("1", 1, "X"), ("2", 2, "y"), ("3", None, None), ("5", 5, "z")], ddl)
    want = {("id", 5, 2, 2), ("a", 3, 1, 1), ("b", 3, 1, 0)}
    assert _set(reconciliation.compare_builds(old, new, "id")) == want
    assert _set(reconciliation.compare_builds(new, old, "id")) == want
    assert _set(reconciliation.compare_builds(old.limit(0), old.limit(0), "id")) == {(c, 0, 0, 0) for c in ("id", "a", "b")}


def test_payments_balanced_against_gmv(spark):
    orders = spark.createDataFrame(
        [("even", D("5.00")), ("over", D("9.00")), ("under", D("1.00")), ("unpaid", None), ("bare", D("2.00")),
         ("neither", None), ("free", D("0.00"))], "order_id string, payment_value_total decimal(12,2)")
    items = spark.createDataFrame(
        [("even", D("2.00")), ("even", D("3.00")), ("even", None), ("over", D("4.00")), ("under", D("4.00")),
         ("unpaid", D("7.00")), ("free", None), ("gone", D("8.00"))], "order_id string, item_gmv decimal(12,2)")
    rows = {r[0]: tuple(r)[3:] for r in reconciliation.reconcile_payments_with_gmv(orders, items).collect()}
    assert rows == {"over": (D("5.00"), "overpaid"), "under": (D("-3.00"), "underpaid"),
                    "unpaid": (D("-7.00"), "no_payment"), "bare": (D("2.00"), "no_gmv"), "free": (D("0.00"), "no_gmv")}


def test_cohorts_have_a_row_for_every_later_month(spark):
    orders = spark.createDataFrame(
        [("p", date(2022, 11, 30), D("1.00")), ("p", date(2022, 11, 1), None), ("q", date(2022, 11, 5), D("2.00")),
         ("p", date(2023, 1, 1), D("4.00")), ("r", date(2023, 1, 9), None), (None, date(2023, 2, 1), D("8.00")),
         ("s", None, D("9.00"))], "customer_unique_id string, order_purchase_date date, revenue_order decimal(12,2)")
    november, january = date(2022, 11, 1), date(2023, 1, 1)
    assert _set(analyses.cohort_retention(orders)) == {
        (november, 0, 2, 2, 1.0, D("3.00")), (november, 1, 2, 0, 0.0, D("0.00")), (november, 2, 2, 1, 0.5, D("4.00")),
        (january, 0, 1, 1, 1.0, D("0.00"))}
    assert analyses.cohort_retention(orders.limit(0)).count() == 0


def test_sellers_scored_on_three_grains(spark):
    listed = spark.createDataFrame([("s1", "SP"), ("idle", "RJ")], "seller_id string, seller_state string")
    items = spark.createDataFrame(
        [("s1", "o1", D("1.00")), ("s1", "o1", D("2.00")), ("s1", "o2", None), ("s2", "o1", D("4.00")), ("s2", "gone", D("8.00"))],
        "seller_id string, order_id string, item_gmv decimal(12,2)")
    orders = spark.createDataFrame([("o1", 0, 1), ("o2", 1, None)], "order_id string, is_canceled int, on_time_flag int")
    reviews = spark.createDataFrame([("r1", "o1", 5), ("r1", "o1", 5), ("r2", "o1", 2), ("r1", "o2", 2), ("r3", "gone", 1)],
                                    "review_id string, order_id string, review_score int")
    assert _set(sellers.seller_scorecard(listed, items, orders, reviews)) == {
        ("s1", "SP", 3, D("3.00"), 2, 0.5, 1.0, 3, 3.0), ("s2", None, 2, D("12.00"), 1, 0.0, 1.0, 2, 3.5),
        ("idle", "RJ", 0, D("0.00"), 0, None, None, 0, None)}


def test_dashboard_tables_change_together(spark, scratch, root):
    out = os.path.join(scratch, "dashboard")
    first = _set(dashboard.refresh_dashboard_tables(spark, root, out))
    assert len(first) == 28 and {page for page, _, _ in first} == {1, 2, 3, 4, 5}
    names = ("kpi_cards_total", "rfm_segment_share", "on_time_by_category", "price_bands", "segment_top_states")
    before = {name: _set(spark.read.parquet(os.path.join(out, name))) for name in names}
    assert before == {name: _set(getattr(reports, name)(spark, root)) for name in names}
    bad = edge_data.write_raw(spark, os.path.join(scratch, "bad"), edge_data.raw_rows(
        orders=[*edge_data.ORDERS, edge_data.ORDERS[0]]))
    with pytest.raises(GateError):
        dashboard.refresh_dashboard_tables(spark, bad, out)
    assert {name: _set(spark.read.parquet(os.path.join(out, name))) for name in names} == before


def test_changes_are_found_by_digests(spark):
    schema = "id string, a string, b string, at timestamp_ntz"
    moment = datetime(2020, 1, 1, microsecond=1)
    old = spark.createDataFrame([("1", "ab", None, None), ("2", "a", "bc", None), ("3", "", "-", None), ("4", "x", "y", moment)], schema)
    new = spark.createDataFrame([("1", None, "ab", None), ("2", "ab", "c", None), ("3", None, "-", None), ("4", "x", "y", moment),
                                 ("5", None, None, None)], schema)
    changes = reconciliation.row_changes(old, new, "id")
    assert _set(changes) == {("1", "updated"), ("2", "updated"), ("3", "updated"), ("5", "inserted")}
    assert "struct(" not in changes._jdf.queryExecution().optimizedPlan().toString()


def test_item_fact_from_the_stored_order_fact(spark, root):
    raw = load_tables(spark, root, REQUIRED_TABLES)
    lookups = raw["raw_products"], raw["raw_category_translation"]
    orders = marts.fact_orders(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"], raw["raw_customers"])
    built = marts.fact_order_items(raw["raw_order_items"], raw["raw_orders"], raw["raw_customers"], *lookups)
    stored = marts.fact_order_items_of_stored(raw["raw_order_items"], orders, *lookups)
    assert stored.schema == built.schema
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, built.collect()))
