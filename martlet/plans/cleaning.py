"""Cleaning of the raw tables before marts are built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import is_well_formed
from martlet.plans.reports import TIME_COLUMNS
from martlet.schemas import ALL_RAW_TABLES
from martlet.session import scratch_path
from martlet.sources.publish import Publication
from martlet.sources.raw import load_tables, table_path
from martlet.sources.sinks import path_join

# Columns whose spelling is made uniform.
LOWER = ("order_status", "product_category_name", "customer_city", "seller_city", "geolocation_city")
UPPER = ("customer_state", "seller_state", "geolocation_state")

# Per table, the keys that must exist in another one: column, that table, and the reason given otherwise.
REFERENCES = {
    "raw_order_items": [("order_id", "raw_orders", "unknown order"), ("product_id", "raw_products", "unknown product")],
    "raw_order_payments": [("order_id", "raw_orders", "unknown order")],
    "raw_reviews": [("order_id", "raw_orders", "unknown order")],
}


def _repairs(df: DataFrame, table: str) -> dict[str, Column]:
    trimmed = {c: F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "") for c in df.columns if c in LOWER + UPPER}
    return ({c: F.lower(v) if c in LOWER else F.upper(v) for c, v in trimmed.items()}
            | {c: F.when(is_well_formed(c), F.col(c)) for c in TIME_COLUMNS.get(table, ())})


def _with_reason(df: DataFrame, raw: dict[str, DataFrame], table: str) -> DataFrame:
    """``df`` with a column ``reason`` that says which keys are unknown; NULL if all are known."""
    reasons = []
    for column, other, reason in REFERENCES.get(table, ()):
        known = f"_known_{column}"
        df = df.join(raw[other].select(column).distinct().withColumn(known, F.lit(True)), column, "left")
        reasons.append(F.when(F.col(known).isNull(), F.lit(reason)))
    return df.withColumn("reason", F.nullif(F.concat_ws(", ", *reasons), F.lit("")))


def clean_raw_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean copies of the nine raw tables to ``out``, from which marts can be built, and report what was done.

    Statuses, categories, cities and states lose outer white space and get one case; malformed times become
    NULL.  Of equal rows one stays.  Items of unknown orders or products, and payments and reviews of unknown
    orders, go to ``out``/quarantine with a ``reason``.  The raw tables stay as they are.  All tables are
    replaced together once every one of them is written, so a failed run leaves the last clean ones in place.
    """
    out = out or scratch_path(spark, "clean")
    raw = load_tables(spark, root, ALL_RAW_TABLES)
    rows = []
    with Publication(spark) as new:
        for table, df in raw.items():
            repairs = _repairs(df, table)
            changed = reduce(Column.__or__, [~F.col(c).eqNullSafe(v) for c, v in repairs.items()], F.lit(False))
            read, repaired = df.agg(F.count(F.lit(1)), F.count_if(changed)).first()
            clean, aside = df.withColumns(repairs).distinct(), 0
            if table in REFERENCES:
                marked = spark.read.parquet(_write(_with_reason(clean, raw, table), table))
                clean = marked.where("reason is null").select(df.columns)
                aside = new.write(marked.where("reason is not null").select(*df.columns, "reason"),
                                  path_join(out, "quarantine", table)).count()
            written = new.write(clean, table_path(out, table)).count()
            rows.append((table, read, repaired, read - aside - written, aside, written))
    return spark.createDataFrame(rows, "table_name string, rows_read long, repaired long, repeated long, "
                                       "set_aside long, rows_written long")


def _write(df: DataFrame, table: str) -> str:
    path = scratch_path(df.sparkSession, f"{table}-marked")
    df.write.parquet(path)
    return path
