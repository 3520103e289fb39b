"""Stopped streams, text through CSV, and open date ranges."""

import datetime
import os

from pyspark.sql import functions as F

from martlet.functions.timestamps import is_well_formed
from martlet.plans import reports
from martlet.sources.raw import csv_scan


def test_scan_reads_doubled_quotes(spark, scratch):
    with open(os.path.join(scratch, "x.csv"), "w", encoding="utf-8") as f:
        f.write('name,value\n"a ""b"", c",1\n')
    assert csv_scan(spark, scratch).first()["name"] == 'a "b", c'


def test_time_with_line_break_is_malformed(spark):
    row = spark.range(1).select(is_well_formed(F.lit("2022-01-01 10:00:00\n")).alias("a"),
                                is_well_formed(F.lit("2022-01-01 10:00:00")).alias("b")).first()
    assert (row["a"], row["b"]) == (False, True)


def test_one_date_leaves_the_other_side_open(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    late = reports.kpi_cards_date_range(spark, root, start="2023-01-01").first()
    early = reports.kpi_cards_date_range(spark, root, end="2022-12-31").first()
    orders = spark.read.parquet(root + "/raw_orders.parquet")
    dated = orders.where("order_purchase_timestamp is not null").count()
    assert late["orders"] > 0 and late["orders"] + early["orders"] == dated
    assert late["start_date"] == datetime.date(2023, 1, 1) and late["end_date"] is None
