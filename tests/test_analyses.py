"""Analyses on a few rows with results worked out by hand."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from martlet.operators import analyses

ITEMS = "order_date date, product_category_en string, product_id string, item_gmv decimal(12,2)"
ORDERS = "order_purchase_date date, customer_unique_id string, revenue_order decimal(12,2)"


@pytest.fixture()
def items(spark):
    rows = [("2022-01-31", "toys", "a", "50.00"), ("2022-02-01", "toys", "a", "80.00"),
            ("2022-02-28", "books", "b", "10.00"), ("2022-01-01", "books", "b", "40.00"),
            ("2022-03-01", "toys", "a", "999.00"), ("2021-12-31", "books", "c", "20.00"),
            ("2022-02-10", None, "d", "10.00"), (None, "toys", "a", "7.00")]
    return spark.createDataFrame(
        [(d and dt.date.fromisoformat(d), c, p, D(g)) for d, c, p, g in rows], ITEMS)


def test_contribution_between_two_months(items):
    rows = analyses.contribution_delta(items, "product_category_en", "item_gmv", "order_date",
                                       "2022-02", "2022-01", n=1).collect()
    assert [tuple(r) for r in sorted(rows)] == [
        ("dragger", 1, "books", D("10.00"), D("40.00"), D("-30.00"), 0.1),
        ("driver", 1, "toys", D("80.00"), D("50.00"), D("30.00"), 0.8)]


def test_growth_between_two_years(items):
    rows = {r["product_category_en"]: r for r in analyses.growth_size_matrix(items, 2022).collect()}
    assert rows["books"]["gmv"] == D("50.00") and rows["books"]["prior_gmv"] == D("20.00")
    assert rows["books"]["growth"] == 1.5 and rows["toys"]["growth"] is None
    assert rows["toys"]["gmv"] == D("1129.00") and rows["toys"]["share"] == 1129 / 1189


def test_pareto_head_follows_the_cutoff(items):
    rows = {r["product_category_en"]: r for r in analyses.gmv_pareto_by_category(items, cutoff=0.95).collect()}
    assert [rows[c]["rank"] for c in ("toys", "books", None)] == [1, 2, 3]
    assert [rows[c]["in_head"] for c in ("toys", "books", None)] == [True, True, False]


def test_decomposition_adds_up(spark):
    rows = [("2022-01-05", "u", "100.00"), ("2022-02-05", "u", "60.00"), ("2022-02-06", "v", "90.00")]
    orders = spark.createDataFrame([(dt.date.fromisoformat(d), u, D(r)) for d, u, r in rows], ORDERS)
    first, second = sorted(analyses.revenue_decomposition(orders).collect())
    assert first["revenue_change"] is None
    assert (second["revenue_change"], second["volume_effect"], second["value_effect"]) == (50.0, 100.0, -50.0)
