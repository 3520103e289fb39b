"""Row comparison between Spark results and expected-result SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_NAMES = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_customers",
             "raw_products", "raw_category_translation", "raw_sellers", "raw_geolocation",
             "raw_reviews")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", v)


def _key(row):
    return tuple((v is None, "" if v is None else repr(v[1])) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalise(rows) -> list[tuple]:
    out = [tuple(None if v is None else _norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalise(spark_rows), normalise(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from SQL"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"{label}: column count differs"
        for j, (p, q) in enumerate(zip(x, y)):
            assert _close(p, q), f"{label}: row {i} column {j}: {x} != {y}"
