"""Typed mart tables in the catalog: create, insert, refuse overlaps, enforce lengths."""

import os

import pytest

from martlet.plans import reports
from martlet.sources.catalog import (create_mart_tables, insert_mart, table_ddl,
                                     )
from martlet.schemas import FACT_ORDERS
from tests import edge_data


@pytest.fixture
def edge_root(spark, scratch):
    return edge_data.write_raw(spark, os.path.join(scratch, "raw"))


def test_ddl_limits_text():
    ddl = table_ddl(FACT_ORDERS)
    assert "`order_id` varchar(50)" in ddl and "`customer_state` varchar(8)" in ddl
    assert "`payment_value_total` decimal(12,2)" in ddl


def test_length_limit_is_enforced(spark, scratch, edge_root):
    db = "lim_" + os.path.basename(scratch).replace("-", "_")
    create_mart_tables(spark, db, os.path.join(scratch, "db"))
    from pyspark.sql import functions as F
    fact = reports.order_fact(spark, edge_root).withColumn("customer_state", F.lit("TOO-LONG-STATE"))
    with pytest.raises(Exception):
        insert_mart(fact, f"{db}.fact_orders")
