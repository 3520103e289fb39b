"""Results stay exact when one person, product or seller holds a third of the
rows and some keys are NULL, with adaptive skew-join splitting forced on."""

import os

import pytest
from pyspark.sql import functions as F

from martlet.plans import reports
from martlet.plans.report_sql import REPORT_SQL
from martlet.sources.raw import load_raw
from tests.compare import assert_same_rows, duck_for

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_root(spark, data_root, tmp_path_factory):
    """The sf0.01 tables reshaped so that hot keys exist (made up for the test)."""
    raw = load_raw(spark, os.path.join(data_root, "sf0.01"))
    root = str(tmp_path_factory.mktemp("skewed"))

    def bucket(col, n):
        return F.pmod(F.xxhash64(col), F.lit(n))

    hot_product = raw["raw_products"].agg(F.min("product_id")).first()[0]
    customers = raw["raw_customers"].withColumn(
        "customer_unique_id",
        F.when(bucket("customer_id", 3) == 0, F.lit("hot-person")).otherwise(F.col("customer_unique_id")))
    items = (raw["raw_order_items"]
             .withColumn("product_id", F.when(bucket("order_id", 3) == 0, F.lit(hot_product))
                         .otherwise(F.col("product_id")))
             .withColumn("seller_id", F.when(bucket("order_id", 3) == 1, F.lit("hot-seller"))
                         .otherwise(F.col("seller_id")))
             .withColumn("order_id", F.when(bucket("seller_id", 50) == 7, F.lit(None))
                         .otherwise(F.col("order_id")))
             .withColumn("product_id", F.when(bucket("freight_value", 50) == 3, F.lit(None))
                         .otherwise(F.col("product_id"))))
    tables = dict(raw, raw_customers=customers, raw_order_items=items)
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture
def skew_settings(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["order_fact", "item_fact", "rfm_scores", "new_vs_returning",
                                  "segment_top_categories", "segment_top_states",
                                  "top_bottom_products_per_category", "gmv_pareto_by_product",
                                  "contribution_delta_by_seller", "item_join_coverage"])
def test_skewed_keys_give_exact_results(spark, skewed_root, skew_settings, name):
    got = getattr(reports, name)(spark, skewed_root).collect()
    want = duck_for(skewed_root).execute(REPORT_SQL[name]).fetchall()
    assert_same_rows(got, want, name)


def test_hot_person_is_broadcast_and_exact(spark, skewed_root, skew_settings, capsys):
    from martlet.operators import marts as M

    raw = load_raw(spark, skewed_root)
    fact = M.fact_orders(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"],
                         raw["raw_customers"], hot_key_rows=50)
    want = duck_for(skewed_root).execute(REPORT_SQL["order_fact"]).fetchall()
    assert_same_rows(fact.collect(), want, "order_fact with hot people")
    hot = fact.where(F.col("customer_unique_id") == "hot-person").count()
    assert hot > 50
    fact.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "_hot_key" in plan
