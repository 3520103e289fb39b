"""Loading the raw marketplace tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.schemas import ALL_RAW_TABLES, OPTIONAL_TABLES, RAW_SCHEMAS, REQUIRED_TABLES


class MissingTablesError(FileNotFoundError):
    """Raised once, naming every required table that is absent."""

    def __init__(self, missing: list[str], root: str):
        self.missing = list(missing)
        super().__init__(f"missing required tables under {root}: {', '.join(self.missing)}")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def _read_one(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame | None:
    try:
        if fmt == "csv":
            return csv_scan(spark, path, schema)
        # Column pruning and filters reach the Parquet scan through this plain read.
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def load_raw(spark: SparkSession, root: str, required=REQUIRED_TABLES,
             optional=OPTIONAL_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Lazily read the named raw tables from ``root`` with their declared schemas.

    A missing required table raises one error naming all of them; a missing
    optional table is skipped and has no entry in the result.
    """
    frames: dict[str, DataFrame] = {}
    missing = []
    for name in list(required) + list(optional):
        df = _read_one(spark, table_path(root, name, fmt), RAW_SCHEMAS[name], fmt)
        if df is None:
            if name in required:
                missing.append(name)
            continue
        frames[name] = df
    if missing:
        raise MissingTablesError(missing, root)
    return frames


def load_tables(spark: SparkSession, root: str, names, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read exactly the named tables, all required."""
    return load_raw(spark, root, required=tuple(names), optional=(), fmt=fmt)


def load_all_raw(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return load_raw(spark, root, REQUIRED_TABLES, tuple(n for n in ALL_RAW_TABLES
                                                         if n not in REQUIRED_TABLES), fmt)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             null_tokens: tuple[str, ...] = (), multi_line: bool = False,
             infer_schema: bool = False) -> DataFrame:
    """Read a CSV file with a header row, binding columns by header name.

    Every field is read as text and then cast by name, so the column order of
    the file never matters.  A byte-order mark and CRLF line ends are handled by
    the reader; an empty field is NULL and ``null_tokens`` adds more NULL words.
    ``multi_line`` allows quoted fields with line breaks, at the price of reading
    each file in one task.  Without a schema every column is text, unless
    ``infer_schema`` asks Spark to infer types (an extra pass over the file).
    """
    text = (spark.read.option("header", True).option("encoding", "UTF-8")
            .option("multiLine", multi_line).option("escape", '"').option("mode", "FAILFAST")
            .option("inferSchema", infer_schema and schema is None).csv(path))
    # The header may carry stray characters around a name (a byte-order mark or
    # a carriage return); bind on the cleaned name.
    clean = {c: c.replace("﻿", "").replace("\r", "").strip() for c in text.columns}
    text = text.select([F.col(f"`{c}`").alias(clean[c]) for c in text.columns])
    if schema is None:
        return text
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.regexp_replace(F.col(f"`{f.name}`"), "\r$", "")
        if null_tokens:
            c = F.when(c.isin(list(null_tokens)), F.lit(None)).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return text.select(cols)
