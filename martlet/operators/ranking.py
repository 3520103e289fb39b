"""Ranking and running totals that stay distributed.

A window without a partition puts every row into one task.  That is fine over
months, states or categories, whose number is bounded, but not over products,
sellers or people, whose number grows with the data.  These helpers rank and
accumulate over such members with range partitioning and per-partition offsets,
and take top-n lists per group in two salted stages so a hot group is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import checkpoint_dir


def ordered_running_totals(df: DataFrame, order_cols: list[Column], weights: dict[str, Column],
                           partitions: int | None = None) -> DataFrame:
    """Adds ``_pos`` (1-based position in the total order given by ``order_cols``)
    and, for each weight, ``<name>`` = running sum of that weight up to and
    including the row and ``<name>_total`` = the sum over all rows.

    The rows are range-partitioned on the sort keys, each partition's totals are
    computed (one small row per partition), and a row's result is its partition
    offset plus its running sum inside the partition.  ``order_cols`` must give
    a total order (break ties on a unique key).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weight_exprs = {f"_w_{k}": v for k, v in weights.items()}
    staged = (df.withColumns(weight_exprs)
              .repartitionByRange(n, *order_cols)
              .withColumn("_pid", F.spark_partition_id()))
    # Freeze the partition assignment: both uses below must see the same one.
    staged = staged.checkpoint(eager=True)
    part_totals = staged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_t_pos"), *[F.sum(c).alias(f"_t_{c}") for c in weight_exprs])
    # One row per partition: these windows are bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = part_totals.select(
        "_pid",
        F.coalesce(F.sum("_t_pos").over(before), F.lit(0)).alias("_o_pos"),
        *[F.sum(f"_t_{c}").over(before).alias(f"_o_{c}") for c in weight_exprs],
        *[F.sum(f"_t_{c}").over(everything).alias(f"_a_{c}") for c in weight_exprs])
    within = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = staged.withColumns({
        "_pos_in": F.row_number().over(within),
        **{f"_r_{c}": F.sum(c).over(within) for c in weight_exprs},
    })
    # One row per partition: a bounded broadcast.
    ranked = ranked.join(F.broadcast(offsets), "_pid", "left")
    out = ranked.withColumn("_pos", (F.col("_o_pos") + F.col("_pos_in")).cast("bigint"))
    for k in weights:
        c = f"_w_{k}"
        out = out.withColumn(k, F.col(f"_r_{c}") + F.coalesce(F.col(f"_o_{c}"), F.lit(0)))
        out = out.withColumn(f"{k}_total", F.col(f"_a_{c}"))
    drop = ["_pid", "_pos_in", "_o_pos"] + [x for c in weight_exprs
                                            for x in (c, f"_r_{c}", f"_o_{c}", f"_a_{c}")]
    return out.drop(*drop)


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
                    rank_name: str = "rank", salt_col: Column | None = None,
                    salt_buckets: int = 16) -> DataFrame:
    """The first ``n`` rows of each group in the given order, ranked 1..n.

    The first stage ranks inside (group, salt) sub-groups, so a group holding a
    large share of rows is spread over ``salt_buckets`` tasks; the second stage
    ranks the at most ``n * salt_buckets`` survivors of each group.
    """
    if salt_col is None:
        salt_col = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt_col, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    stage1 = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= n)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (stage1.withColumn(rank_name, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_name) <= n).drop("_salt", "_r1"))


def top_n(df: DataFrame, order_cols: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, ranked 1..n.  Each partition keeps its own
    top ``n`` before the merge, so no task sees more than ``n`` rows per partition."""
    head = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)
    return head.withColumn(rank_name, F.row_number().over(w).cast("int"))


def discrete_cut_points(values: DataFrame, col: str, fractions: list[tuple[int, int]]) -> list:
    """Exact discrete percentiles of a column: for each fraction p = a/b, the
    smallest value with at least p of the non-NULL rows at or below it.

    The distinct values and their counts are accumulated in a distributed sort;
    only the handful of cut points reaches the driver.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = values.where(F.col(col).isNotNull()).count()
    if total == 0:
        return [None for _ in fractions]
    acc = ordered_running_totals(counts, [F.col(col).asc()], {"_cum": F.col("_n")})
    aggs = [F.min(F.when(F.col("_cum") * F.lit(b) >= F.lit(a) * F.lit(total), F.col(col)))
            .alias(f"c{i}") for i, (a, b) in enumerate(fractions)]
    row = acc.agg(*aggs).first()
    return [row[f"c{i}"] for i in range(len(fractions))]


def discrete_cut_points_by_column(values: DataFrame, cols: list[str],
                                  fractions: list[tuple[int, int]]) -> dict[str, list]:
    """``discrete_cut_points`` for several columns in one distributed pass: the
    distinct values of every column are sorted together (column first), and
    each column's cumulative count is the running count minus the rows of the
    columns before it."""
    totals_row = values.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    totals = [totals_row[f"n{i}"] for i in range(len(cols))]
    long = None
    for i, c in enumerate(cols):
        part = values.where(F.col(c).isNotNull()).select(
            F.lit(i).alias("_m"), F.col(c).cast("decimal(38,6)").alias("_v"))
        long = part if long is None else long.unionByName(part)
    counts = long.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_n"))
    acc = ordered_running_totals(counts, [F.col("_m").asc(), F.col("_v").asc()],
                                 {"_cum": F.col("_n")})
    before, offset = F.lit(0), 0
    for i, n in enumerate(totals):
        before = F.when(F.col("_m") == i, F.lit(offset)).otherwise(before)
        offset += n
    total = F.lit(0)
    for i, n in enumerate(totals):
        total = F.when(F.col("_m") == i, F.lit(n)).otherwise(total)
    own = F.col("_cum") - before
    rows = acc.groupBy("_m").agg(*[
        F.min(F.when(own * F.lit(b) >= F.lit(a) * total, F.col("_v"))).alias(f"c{k}")
        for k, (a, b) in enumerate(fractions)]).collect()
    found = {r["_m"]: [r[f"c{k}"] for k in range(len(fractions))] for r in rows}
    return {c: found.get(i, [None] * len(fractions)) for i, c in enumerate(cols)}


def interpolated_percentiles(long: DataFrame, measure: str, value: str,
                             fractions: list[float]) -> dict:
    """Exact percentiles with linear interpolation (as ``percentile``) of each
    measure of a long frame of (measure, value) rows, NULL values ignored.

    For n values and fraction p the position is h = (n - 1) * p; the result is
    v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]) over the sorted
    values.  The values at the needed ranks are found with one distributed
    cumulative count over the distinct values, so no task holds them all.
    """
    values = long.where(F.col(value).isNotNull()).select(
        F.col(measure).alias("_m"), F.col(value).cast("double").alias("_v"))
    counts = values.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_n"))
    totals = {r["_m"]: r["n"] for r in
              counts.groupBy("_m").agg(F.sum("_n").alias("n")).collect()}
    if not totals:
        return {}
    acc = ordered_running_totals(counts, [F.col("_m").asc(), F.col("_v").asc()],
                                 {"_cum": F.col("_n")})
    offset, start = 0, {}
    for m in sorted(totals):
        start[m] = offset
        offset += totals[m]
    before = F.lit(0)
    for m, off in start.items():
        before = F.when(F.col("_m") == F.lit(m), F.lit(off)).otherwise(before)
    own = F.col("_cum") - before  # rows of this measure at or below the value
    rank_for = {}
    for m, n in totals.items():
        for p in fractions:
            h = (n - 1) * p
            rank_for[(m, p)] = (int(h // 1), -int(-h // 1), h - int(h // 1))
    needed = sorted({(m, r) for (m, _), (lo, hi, _) in rank_for.items() for r in (lo, hi)})
    # The value at 0-based rank r is the smallest value whose cumulative count exceeds r.
    aggs = [F.min(F.when((F.col("_m") == F.lit(m)) & (own > F.lit(r)), F.col("_v")))
            .alias(f"r{i}") for i, (m, r) in enumerate(needed)]
    row = acc.agg(*aggs).first()
    at = {key: row[f"r{i}"] for i, key in enumerate(needed)}
    out = {}
    for m in totals:
        vals = []
        for p in fractions:
            lo, hi, frac = rank_for[(m, p)]
            a, b = at[(m, lo)], at[(m, hi)]
            vals.append(a + frac * (b - a))
        out[m] = vals
    return out
