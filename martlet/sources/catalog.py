"""Mart tables in the Spark catalog: typed DDL, key-checked inserts and scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.schemas import MART_KEYS, MART_SCHEMAS, TEXT_LIMITS
from martlet.sources.sinks import KeyOverlapError


def table_ddl(schema: StructType) -> str:
    """Column list of a mart table; text columns carry their length limit, so a
    longer value fails the insert instead of being stored."""
    cols = []
    for f in schema.fields:
        typ = f.dataType.simpleString()
        if typ == "string" and f.name in TEXT_LIMITS:
            typ = f"varchar({TEXT_LIMITS[f.name]})"
        cols.append(f"`{f.name}` {typ}")
    return ", ".join(cols)


def create_mart_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the three typed mart tables if they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = []
    for name, schema in MART_SCHEMAS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({table_ddl(schema)}) "
                  f"USING parquet LOCATION '{location}/{name}'")
        names.append(f"{database}.{name}")
    return names


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def insert_mart(df: DataFrame, table: str, mode: str = "replace") -> None:
    """Insert a mart into its table, cast to the table's types in table order.

    ``replace`` overwrites the table; ``append`` first refuses rows whose key
    is already stored (or repeats within the new rows).
    """
    spark = df.sparkSession
    target = spark.table(table)
    mart = table.split(".")[-1].strip("`")
    cast = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    if mode == "append":
        keys = list(MART_KEYS[mart])
        repeated = cast.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
        overlap = cast.select(*keys).join(target.select(*keys), keys, "left_semi").limit(1).count()
        if repeated or overlap:
            raise KeyOverlapError(f"rows for {table} repeat or overlap stored keys {keys}")
    elif mode != "replace":
        raise ValueError(f"unknown mode {mode!r}")
    cast.write.insertInto(table, overwrite=(mode == "replace"))


def preview(df: DataFrame, order_by: list[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a top-n; each partition keeps only n)."""
    return df.orderBy(*order_by).limit(n)
