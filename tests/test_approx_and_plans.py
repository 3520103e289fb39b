"""Approximate aggregates within their error bounds, and plan shape checks."""

import os

import pytest
from pyspark.sql import functions as F

from martlet.plans import reports


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_people_estimate_within_five_percent(spark, root):
    got = reports.approx_people_by_state(spark, root).collect()
    c = spark.read.parquet(os.path.join(root, "raw_customers.parquet"))
    exact = {r["customer_state"]: (r["n"], r["p"]) for r in
             c.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_state")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("p"))
             .collect()}
    assert len(got) == len(exact)
    for r in got:
        n, p = exact[r["customer_state"]]
        assert r["customer_ids"] == n
        assert abs(r["people_estimate"] - p) <= 0.05 * p


def test_money_quantiles_within_rank_tolerance(spark, root):
    got = reports.approx_money_quantiles(spark, root).collect()
    items = spark.read.parquet(os.path.join(root, "raw_order_items.parquet")).toPandas()
    values = {"price": items["price"].dropna().astype(float).sort_values().tolist()}
    for r in got:
        if r["measure"] != "price":
            continue
        xs = values["price"]
        n = len(xs)
        assert r["n"] == n
        lo = sum(1 for x in xs if x < r["value"])
        hi = sum(1 for x in xs if x <= r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert {r["measure"] for r in got} == {"price", "freight_value", "payment_value",
                                           "order_payment_total"}


def test_approx_rfm_uses_the_same_segments(spark, root):
    approx = reports.approx_rfm_scores(spark, root)
    exact = reports.rfm_scores(spark, root)
    assert approx.count() == exact.count()
    same = approx.join(exact, ["customer_unique_id", "segment"]).count()
    assert same >= 0.9 * exact.count()


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["monthly_kpi_cards", "rfm_scores", "gmv_pareto_by_product",
                                  "raw_data_audit", "top_bottom_products_per_category"])
def test_no_python_in_plans(spark, root, capsys, name):
    plan = _plan(getattr(reports, name)(spark, root), capsys)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_scans_are_pruned_and_filtered(spark, root, capsys):
    plan = _plan(reports.state_drill_monthly_kpis(spark, root), capsys)
    assert "EqualTo(customer_state,SP)" in plan
    # Payments are read with two columns; the unused item count and
    # first-purchase joins are pruned away entirely.
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(12,2)>" in plan
    assert "order_item_id" not in plan


def test_order_kpis_skip_the_customer_join(spark, root, capsys):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reports.monthly_kpi_cards(spark, root), capsys)
        assert "raw_customers" not in plan and "raw_order_items" not in plan
        assert plan.count("Arguments: hashpartitioning(") <= 3
        items_plan = _plan(reports.top_bottom_products_per_category(spark, root), capsys)
        assert "raw_orders" not in items_plan and "raw_customers" not in items_plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
