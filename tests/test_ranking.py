"""Distributed ranking helpers against brute force on small made-up frames."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlet.operators.ranking import (discrete_cut_points, discrete_cut_points_by_column,
                                       interpolated_percentiles, ordered_running_totals, top_n,
                                       top_n_per_group)


@pytest.fixture(scope="module")
def members(spark):
    rng = random.Random(7)
    rows = [(f"m{i:04d}", rng.choice([0, 1, 5, 5, 9, 12, 40]) * 1.0, rng.choice("abcde"))
            for i in range(500)]
    rows.append((None, 5.0, "a"))
    return spark.createDataFrame(rows, "member string, v double, g string"), rows


def test_running_totals_match_a_sort(spark, members):
    df, rows = members
    order = [F.col("v").desc(), F.col("member").asc_nulls_last()]
    got = ordered_running_totals(df, order, {"cum": F.col("v")}, partitions=7).collect()
    pdf = pd.DataFrame(rows, columns=["member", "v", "g"])
    pdf["nullkey"] = pdf["member"].isna()
    pdf = pdf.sort_values(["v", "nullkey", "member"], ascending=[False, True, True])
    pdf["pos"] = range(1, len(pdf) + 1)
    pdf["cum"] = pdf["v"].cumsum()
    want = {(r.member, r.pos, r.cum) for r in pdf.itertuples()}
    assert {(r["member"], r["_pos"], r["cum"]) for r in got} == want


def test_discrete_cut_points(spark):
    values = [1, 1, 1, 2, 3, 3, 7, 8, 8, 10, None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    cuts = discrete_cut_points(df, "x", [(1, 5), (2, 5), (3, 5), (4, 5)])
    clean = sorted(v for v in values if v is not None)
    n = len(clean)
    want = [min(v for v in clean if sum(1 for w in clean if w <= v) * 5 >= k * n)
            for k in (1, 2, 3, 4)]
    assert cuts == want
    both = spark.createDataFrame([(v, None if v is None else v * 10 + 1) for v in values],
                                 "x int, y bigint")
    many = discrete_cut_points_by_column(both, ["x", "y"], [(1, 5), (2, 5), (3, 5), (4, 5)])
    assert [int(v) for v in many["x"]] == want
    assert [int(v) for v in many["y"]] == [w * 10 + 1 for w in want]


def test_top_n_per_group_matches_pandas(spark, members):
    df, rows = members
    order = [F.col("v").desc(), F.col("member").asc_nulls_last()]
    got = top_n_per_group(df, ["g"], order, 3, salt_buckets=4).collect()
    pdf = pd.DataFrame([r for r in rows if r[0] is not None], columns=["member", "v", "g"])
    want = set()
    for g, part in pdf.groupby("g"):
        part = part.sort_values(["v", "member"], ascending=[False, True]).head(3)
        want |= {(g, m, i + 1) for i, m in enumerate(part["member"])}
    have = {(r["g"], r["member"], r["rank"]) for r in got if r["member"] is not None}
    assert have == want


def test_top_n(spark, members):
    df, rows = members
    got = top_n(df, [F.col("v").asc(), F.col("member").asc_nulls_last()], 4).collect()
    want = sorted(rows, key=lambda r: (r[1], r[0] is None, r[0] or ""))[:4]
    assert [(r["member"], r["rank"]) for r in got] == [(w[0], i + 1) for i, w in enumerate(want)]


def test_interpolated_percentiles_match_numpy(spark):
    import numpy as np
    rng = random.Random(3)
    a = [round(rng.uniform(0, 100), 2) for _ in range(101)] + [None, 5.0, 5.0]
    b = [float(rng.randint(0, 9)) for _ in range(10)]
    rows = [("a", v) for v in a] + [("b", v) for v in b] + [("c", None)]
    long = spark.createDataFrame(rows, "measure string, value double")
    ps = [0.25, 0.5, 0.75, 0.99]
    got = interpolated_percentiles(long, "measure", "value", ps)
    assert set(got) == {"a", "b"}
    for name, xs in (("a", a), ("b", b)):
        want = np.percentile([x for x in xs if x is not None], [p * 100 for p in ps])
        assert got[name] == pytest.approx(list(want))
