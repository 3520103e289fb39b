"""Data-quality operators: raw audits, key checks, coverage, mart checks and gates.

Each returns a small long-form DataFrame.  Measures of one table are fused
into as few aggregations as possible (one pass per table plus one per key
grouping), and only the finished report rows are ever small enough to print.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import is_well_formed, safe_percent, try_parse_timestamp
from martlet.operators.ranking import interpolated_percentiles
from martlet.schemas import FLAG_COLUMNS, MART_KEYS, NOT_NULL, TEXT_LIMITS


class GateError(RuntimeError):
    """A fact failed its gate; nothing was written."""

    def __init__(self, table: str, failed: list[tuple[str, int]]):
        self.table = table
        self.failed = failed
        detail = ", ".join(f"{name} ({n} violations)" for name, n in failed)
        super().__init__(f"{table} failed its gate: {detail}")


def _rows(one_row: DataFrame, entries: list[tuple], schema: list[str]) -> DataFrame:
    """Turn a one-row aggregate into long rows: each entry is a tuple of Columns
    (or literals) in the order of ``schema``."""
    structs = []
    for entry in entries:
        fields = []
        for name, val in zip(schema, entry):
            c = val if isinstance(val, Column) else F.lit(val)
            fields.append(c.alias(name))
        structs.append(F.struct(*fields))
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates next to each other (an equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(0))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(0)), "_one", "inner")
    return out.drop("_one")


def key_groups(df: DataFrame, keys) -> DataFrame:
    """Row count per key value; NULL keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


# How a measure is taken within one key value, and how its values are put together.
_WITHIN = {"count": F.count_if, "sum": F.sum, "min": F.min, "max": F.max}
_TOGETHER = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def key_repetition(df: DataFrame, keys, **measures: tuple[str, Column]) -> DataFrame:
    """One row with rows, surplus_rows (rows beyond the first per key value, NULL
    keys equal), repeated_keys (values seen more than once) and
    rows_minus_distinct (rows minus distinct key values; a single-column key
    ignores NULL, a composite key counts NULL as a value).

    ``measures`` names further columns of the row, each a pair like ("count", condition) or
    ("min", column).  They ride through the grouping by key, so ``df`` is computed once."""
    keys = list(keys)
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                              *[_WITHIN[how](column).alias(f"_m_{name}") for name, (how, column) in measures.items()])
    if len(keys) == 1:
        counted = F.count_if(F.col(keys[0]).isNotNull())
    else:
        counted = F.count(F.lit(1))
    together = {name: _TOGETHER[how](f"_m_{name}") for name, (how, _) in measures.items()}
    return g.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - counted).cast("bigint").alias("rows_minus_distinct"),
        *[(F.coalesce(column, F.lit(0)) if measures[name][0] == "count" else column).alias(name)
          for name, column in together.items()])


def exact_repeat_rows(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first per identical whole row.

    Only 64-bit row hashes are shuffled to find hashes seen more than once; the
    rows behind those (the repeats, plus rare hash collisions) are then grouped
    on all their columns, so the count is exact without shuffling whole rows of
    the entire table."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    candidates = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select("_h"))
    repeats = hashed.join(candidates, "_h", "left_semi").drop("_h")
    g = repeats.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                 .alias("exact_repeat_rows"))


def duplicate_key_report(tables: dict[str, DataFrame], keys: dict[str, tuple]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        k = keys[name]
        rep = key_repetition(df, k)
        ex = exact_repeat_rows(df)
        parts.append(side_by_side(rep, ex).select(
            F.lit(name).alias("table_name"), F.lit(",".join(k)).alias("key_columns"),
            "rows", "surplus_rows", "repeated_keys", "rows_minus_distinct", "exact_repeat_rows"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count, rows.
    Empty text is not NULL."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}")
                   for i, c in enumerate(cols)])
    entries = [(F.lit(name), F.lit(c), F.col(f"_null_{i}"), F.col("_rows"))
               for i, c in enumerate(cols)]
    return _rows(agg, entries, ["table_name", "column_name", "null_count", "rows"])


def top_missing_columns(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` columns of each table with the highest NULL share."""
    prof = _union([null_profile(df, n) for n, df in tables.items()])
    prof = prof.withColumn("null_pct", safe_percent(F.col("null_count"), F.col("rows")))
    # One partition per table, each holding one row per column: bounded.
    w = Window.partitionBy("table_name").orderBy(F.col("null_pct").desc(), F.col("column_name"))
    return (prof.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("table_name", "column_name", "rank",
                    F.col("null_count").cast("bigint").alias("null_count"), "null_pct"))


def audit_table_profile(tables: dict[str, DataFrame], keys: dict[str, tuple],
                        k: int = 10) -> DataFrame:
    """Shape, the ``k`` most-missing columns and surplus key rows of each table."""
    parts = []
    for name, df in tables.items():
        rep = key_repetition(df, keys[name])
        ncols = len(df.columns)
        parts.append(_rows(rep, [
            (F.lit(name), F.lit("rows"), F.col("rows"), F.lit(None).cast("double")),
            (F.lit(name), F.lit("columns"), F.lit(ncols).cast("bigint"), F.lit(None).cast("double")),
            (F.lit(name), F.lit("duplicates"), F.col("surplus_rows"),
             safe_percent(F.col("surplus_rows"), F.col("rows"))),
        ], ["table_name", "metric", "value", "pct"]))
    top = top_missing_columns(tables, k).select(
        "table_name", F.concat(F.lit("null:"), F.col("column_name")).alias("metric"),
        F.col("null_count").alias("value"), F.col("null_pct").alias("pct"))
    out = _union(parts).unionByName(top)
    return out.select("table_name", "metric", F.col("value").cast("bigint"),
                      F.col("pct").cast("double"))


AUDIT_COLUMNS = ["section", "table_name", "metric", "value", "pct"]
MONEY_STATS = ("count", "mean", "std", "min", "p25", "p50", "p75", "p99", "max")


PERCENTILES = (0.25, 0.5, 0.75, 0.99)
AUDITED_TIMES = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")


def _money_measures(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row: the rows of ``df`` and, per money column, count, mean, sample deviation, min and max."""
    measures = []
    for name in columns:
        x = F.col(name).cast("double")
        measures += [F.count(x).alias(f"{name}_count"), F.avg(x).alias(f"{name}_mean"), F.stddev_samp(x).alias(f"{name}_std"),
                     F.min(x).alias(f"{name}_min"), F.max(x).alias(f"{name}_max")]
    return df.agg(F.count(F.lit(1)).alias("rows"), *measures)


def _money_percentiles(frames: list[tuple[DataFrame, tuple[str, ...]]]) -> dict[str, list[float]]:
    """Exact interpolated quartiles and p99 of all money columns in one distributed pass."""
    long = _union([df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"))
                                                for c in columns]))) for df, columns in frames])
    return interpolated_percentiles(long, "measure", "value", list(PERCENTILES))


def _appearances(key: str, **tables: DataFrame) -> DataFrame:
    """Rows per value of ``key`` in each table; NULL is a value of its own."""
    parts = [df.select(key, *[F.lit(int(name == other)).alias(other) for other in tables]) for name, df in tables.items()]
    return _union(parts).groupBy(key).agg(*[F.sum(name).alias(name) for name in tables])


def _total(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def raw_data_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Seven-section audit of the five core raw tables as one long table.

    Every table is read once for its measures and once per key.  One grouping per key serves the
    duplicates and the coverage of all tables that hold it."""
    orders, items, payments = raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"]
    customers, products = raw["raw_customers"], raw["raw_products"]
    none = F.lit(None).cast("double")

    def shape(name: str, rows: str = "rows") -> list[tuple]:
        return [("shape", name, "rows", F.col(rows).cast("double"), none),
                ("shape", name, "columns", F.lit(float(len(raw[name].columns))), none)]

    def share(section: str, table: str, metric: str, part: str, whole: str) -> tuple:
        return section, table, metric, F.col(part).cast("double"), safe_percent(F.col(part), F.col(whole))

    # Missing times (before parsing), impossible or late deliveries and the mix of statuses, NULL as 'NULL'.
    purchased, delivered, estimated = [try_parse_timestamp(c) for c in AUDITED_TIMES]
    measures = {f"miss_{c}": F.col(c).isNull() for c in AUDITED_TIMES}
    measures |= {"delivered_before_purchase": delivered < purchased, "delivered_after_estimate": delivered > estimated}
    by_status = orders.groupBy(F.coalesce("order_status", F.lit("NULL")).alias("status")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(column).alias(name) for name, column in measures.items()])
    in_orders = by_status.agg(_total(F.col("n")).alias("rows"), *[_total(F.col(name)).alias(name) for name in measures],
                              F.collect_list(F.struct("status", "n")).alias("mix"))
    found = [*shape("raw_orders"), *[share("missing", "raw_orders", c, f"miss_{c}", "rows") for c in AUDITED_TIMES],
             *[share("time", "raw_orders", c, c, "rows") for c in measures if c.startswith("delivered_")]]
    entries = F.array(*[F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(c)
                                   for c, v in zip(AUDIT_COLUMNS, entry)]) for entry in found])
    mix = F.transform("mix", lambda s: F.struct(
        F.lit("status").alias("section"), F.lit("raw_orders").alias("table_name"), s["status"].alias("metric"),
        s["n"].cast("double").alias("value"), safe_percent(s["n"], F.col("rows")).alias("pct")))
    parts = [in_orders.select(F.inline(F.concat(entries, mix)))]

    # Orders, their items and their payments meet by order; items and products by product.
    order, product = F.col("order_id").isNotNull(), F.col("product_id").isNotNull()
    by_order = _appearances("order_id", orders=orders, items=items, payments=payments).agg(
        _total(F.col("orders")).alias("rows"), _total(F.greatest(F.col("orders") - 1, F.lit(0))).alias("surplus"),
        _total(F.when(order & (F.col("items") > 0), F.col("orders"))).alias("with_items"),
        _total(F.when(order & (F.col("payments") > 0), F.col("orders"))).alias("with_payment"))
    parts.append(_rows(by_order, [share("duplicates", "raw_orders", "order_id", "surplus", "rows"),
                                  share("coverage", "raw_orders", "orders_with_items", "with_items", "rows"),
                                  share("coverage", "raw_orders", "orders_with_payment", "with_payment", "rows")],
                       AUDIT_COLUMNS))
    by_product = _appearances("product_id", products=products, items=items).agg(
        _total(F.col("products")).alias("rows"), _total(F.greatest(F.col("products") - 1, F.lit(0))).alias("surplus"),
        _total(F.col("items")).alias("items"),
        _total(F.when(product & (F.col("products") > 0), F.col("items"))).alias("with_product"))
    parts.append(_rows(by_product, [*shape("raw_products"), share("duplicates", "raw_products", "product_id", "surplus", "rows"),
                                    share("coverage", "raw_order_items", "items_with_product", "with_product", "items")],
                       AUDIT_COLUMNS))
    parts.append(_rows(key_repetition(items, ("order_id", "order_item_id")), [
        share("duplicates", "raw_order_items", "order_id,order_item_id", "surplus_rows", "rows")], AUDIT_COLUMNS))
    parts.append(_rows(key_repetition(customers, ("customer_id",)), [
        *shape("raw_customers"), share("duplicates", "raw_customers", "customer_id", "surplus_rows", "rows")], AUDIT_COLUMNS))

    money = {"raw_order_items": ("price", "freight_value"), "raw_order_payments": ("payment_value",)}
    percentiles = _money_percentiles([(raw[name], columns) for name, columns in money.items()])
    for name, columns in money.items():
        entries = shape(name)
        for c in columns:
            exact = dict(zip(("p25", "p50", "p75", "p99"), percentiles.get(c) or [None] * 4))
            entries += [("money", name, f"{c}_{s}", (F.lit(exact[s]) if s in exact else F.col(f"{c}_{s}")).cast("double"), none)
                        for s in MONEY_STATS]
        parts.append(_rows(_money_measures(raw[name], columns), entries, AUDIT_COLUMNS))
    return _union(parts).select("section", "table_name", "metric", F.col("value").cast("double"), F.col("pct").cast("double"))


def malformed_timestamps(columns: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Present and malformed counts of time text per (table, column)."""
    parts = []
    for table, (df, cols) in columns.items():
        agg = df.agg(*[F.count(c).alias(f"p_{i}") for i, c in enumerate(cols)],
                     *[F.count_if(~is_well_formed(c)).alias(f"m_{i}") for i, c in enumerate(cols)])
        parts.append(_rows(agg, [(F.lit(table), F.lit(c), F.col(f"p_{i}"), F.col(f"m_{i}"))
                                 for i, c in enumerate(cols)],
                           ["table_name", "column_name", "present", "malformed"]))
    out = _union(parts)
    return out.select("table_name", "column_name", F.col("present").cast("bigint"),
                      F.col("malformed").cast("bigint"))


def _has_match(left: DataFrame, right: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: the left row's key equals some right key (NULL never)."""
    marker = right.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return (left.join(marker, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def order_item_match_indicator(orders: DataFrame, items: DataFrame) -> DataFrame:
    tagged = _has_match(orders.select("order_id"), items, "order_id", "_hit")
    per = tagged.groupBy(F.when(F.col("_hit"), "both").otherwise("left_only").alias("tag")).agg(
        F.count(F.lit(1)).alias("orders"))
    total = Window.partitionBy()  # at most two tags
    return per.select("tag", "orders",
                      F.try_divide(F.col("orders").cast("double"),
                                   F.sum("orders").over(total).cast("double")).alias("share"))


def customer_identity_counts(customers: DataFrame) -> DataFrame:
    person = F.col("customer_unique_id")
    agg = customers.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customer_ids"),
        F.count_distinct(person).alias("people"), F.count_if(person.isNull()).alias("null_people"),
        F.count_distinct(F.when(person.isNotNull(), F.col("customer_id"))).alias("_ids_known"))
    return agg.select(
        F.col("rows").cast("bigint"), F.col("customer_ids").cast("bigint"),
        F.col("people").cast("bigint"), F.col("null_people").cast("bigint"),
        F.try_divide(F.col("_ids_known").cast("double"),
                     F.col("people").cast("double")).alias("ids_per_person"))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in tables.items()])


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per value of a low-cardinality column, NULL as its own group, largest first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(col).asc_nulls_last()))


def value_shares(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Share of each non-NULL value of a low-cardinality column; NULL is left out
    of the groups and of the denominator."""
    per = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = Window.partitionBy()  # one row per value of a low-cardinality column
    return per.select(col, count_name,
                      F.try_divide(F.col(count_name).cast("double"),
                                   F.sum(count_name).over(total).cast("double")).alias("share"))


def distinct_keys(df: DataFrame, keys) -> DataFrame:
    return df.select(*keys).distinct()


def order_status_shares(orders: DataFrame) -> DataFrame:
    return value_shares(orders, "order_status", "orders")


def payment_fanout(payments: DataFrame) -> DataFrame:
    per = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.count("order_id").alias("paid_orders"),
                  F.coalesce(F.sum("n"), F.lit(0)).alias("payment_rows"),
                  F.max(F.when(F.col("order_id").isNotNull(), F.col("n"))).alias("max_rows"),
                  F.count_if(F.col("order_id").isNotNull() & (F.col("n") > 1)).alias("multi"))
    return agg.select(
        F.col("paid_orders").cast("bigint"), F.col("payment_rows").cast("bigint"),
        F.try_divide(F.col("payment_rows").cast("double"),
                     F.col("paid_orders").cast("double")).alias("mean_rows_per_order"),
        F.col("max_rows").cast("bigint").alias("max_rows_per_order"),
        F.col("multi").cast("bigint").alias("multi_payment_orders"))


def untranslated_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products whose category (NULL included) has no exactly equal lookup key."""
    keys = translation.select("product_category_name").where(
        F.col("product_category_name").isNotNull()).distinct()
    return products.join(keys, "product_category_name", "left_anti")


def untranslated_category_list(products: DataFrame, translation: DataFrame,
                               items: DataFrame) -> DataFrame:
    miss = untranslated_products(products, translation).select("product_id",
                                                               "product_category_name")
    per_cat = miss.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_items"))
    per_item = (miss.where(F.col("product_id").isNotNull())
                .join(item_counts, "product_id", "inner")
                .groupBy("product_category_name").agg(F.sum("_items").alias("items")))
    joined = per_cat.join(per_item, per_cat["product_category_name"].eqNullSafe(
        per_item["product_category_name"]), "left")
    return joined.select(per_cat["product_category_name"], per_cat["products"].cast("bigint"),
                         F.coalesce(per_item["items"], F.lit(0)).cast("bigint").alias("items"))


def item_match_flags(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw items with ``missing_order`` and ``missing_product`` flags."""
    tagged = _has_match(items, orders, "order_id", "_has_order")
    tagged = _has_match(tagged, products, "product_id", "_has_product")
    return tagged.withColumns({"missing_order": ~F.col("_has_order"),
                               "missing_product": ~F.col("_has_product")}).drop(
        "_has_order", "_has_product")


def orphan_item_rows(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    flagged = item_match_flags(items, orders, products)
    return (flagged.where(F.col("missing_order") | F.col("missing_product"))
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value", "missing_order", "missing_product"))


def item_join_coverage(items: DataFrame, orders: DataFrame, products: DataFrame,
                       item_fact: DataFrame) -> DataFrame:
    flagged = item_match_flags(items, orders, products)
    counts = flagged.agg(F.count(F.lit(1)).alias("items_total"),
                         F.count_if("missing_order").alias("missing_order"),
                         F.count_if("missing_product").alias("missing_product"))
    untranslated = item_fact.select(
        F.count_if(F.col("product_category_en").isNull()).alias("missing_translation"))
    return side_by_side(counts, untranslated).select(
        *[F.col(c).cast("bigint") for c in ("items_total", "missing_order", "missing_product",
                                             "missing_translation")])


CHECK_COLUMNS = ["table_name", "check_name", "value", "date_value"]


def mart_checks(fact_orders: DataFrame, fact_items: DataFrame, calendar: DataFrame,
                raw_items: DataFrame, raw_orders: DataFrame, raw_products: DataFrame,
                translation: DataFrame) -> DataFrame:
    """Post-build checks of the three marts (plus orphan and translation counts)."""
    nodate = F.lit(None).cast("date")
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    def money(column: str) -> dict[str, tuple[str, Column]]:
        x = F.col(column)
        return {"nul": ("count", x.isNull()), "lo": ("min", x), "hi": ("max", x), "total": ("sum", x.cast("double"))}

    mean = F.try_divide(F.col("total"), F.col("rows") - F.col("nul"))
    in_orders = key_repetition(fact_orders, MART_KEYS["fact_orders"], **money("payment_value_total"),
                               no_items=("count", F.col("items_cnt").isNull()))
    orders_part = _rows(in_orders, [
        ("fact_orders", "duplicate_keys", d("repeated_keys"), nodate),
        ("fact_orders", "rows_minus_distinct_keys", d("rows_minus_distinct"), nodate),
        ("fact_orders", "payment_total_null_rate", F.try_divide(d("nul"), d("rows")), nodate),
        ("fact_orders", "items_cnt_null_rate", F.try_divide(d("no_items"), d("rows")), nodate),
        ("fact_orders", "payment_total_min", d("lo"), nodate),
        ("fact_orders", "payment_total_max", d("hi"), nodate),
        ("fact_orders", "payment_total_avg", mean, nodate),
    ], CHECK_COLUMNS)
    in_items = key_repetition(fact_items, MART_KEYS["fact_order_items"], **money("item_gmv"),
                              neg=("count", F.col("item_gmv") < 0))
    flags = item_match_flags(raw_items.select("order_id", "product_id"), raw_orders,
                             raw_products).agg(
        F.count(F.lit(1)).alias("itot"), F.count_if("missing_order").alias("nord"),
        F.count_if("missing_product").alias("nprod"))
    prod = side_by_side(raw_products.select(F.count(F.lit(1)).alias("ptot")),
                        untranslated_products(raw_products, translation).select(
                            F.count(F.lit(1)).alias("puntr")))
    items_part = _rows(side_by_side(in_items, flags, prod), [
        ("fact_order_items", "duplicate_keys", d("repeated_keys"), nodate),
        ("fact_order_items", "rows_minus_distinct_keys", d("rows_minus_distinct"), nodate),
        ("fact_order_items", "negative_gmv", d("neg"), nodate),
        ("fact_order_items", "null_gmv", d("nul"), nodate),
        ("fact_order_items", "gmv_min", d("lo"), nodate),
        ("fact_order_items", "gmv_max", d("hi"), nodate),
        ("fact_order_items", "gmv_avg", mean, nodate),
        ("fact_order_items", "items_without_order", d("nord"), nodate),
        ("fact_order_items", "items_without_product", d("nprod"), nodate),
        ("fact_order_items", "items_total", d("itot"), nodate),
        ("fact_order_items", "products_untranslated", d("puntr"), nodate),
        ("fact_order_items", "products_total", d("ptot"), nodate),
    ], CHECK_COLUMNS)
    days = key_repetition(calendar, MART_KEYS["dim_date"], lo=("min", F.col("date_id")), hi=("max", F.col("date_id")))
    nodbl = F.lit(None).cast("double")
    cal_part = _rows(days, [
        ("dim_date", "duplicate_keys", d("repeated_keys"), nodate),
        ("dim_date", "days", d("rows"), nodate),
        ("dim_date", "first_date", nodbl, F.col("lo")),
        ("dim_date", "last_date", nodbl, F.col("hi")),
    ], CHECK_COLUMNS)
    out = orders_part.unionByName(items_part).unionByName(cal_part)
    return out.select("table_name", "check_name", F.col("value").cast("double"),
                      F.col("date_value").cast("date"))


def constraint_violations(marts: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared mart constraints: key, NOT NULL, flag domain, length."""
    parts = []
    for table, df in marts.items():
        entries = [(F.lit(table), F.lit("pk"), F.col("repeated_keys"))]
        rules = []
        for c in dict.fromkeys(NOT_NULL[table]):
            rules.append((f"not_null_{c}", F.col(c).isNull()))
        for c in FLAG_COLUMNS:
            if c in df.columns:
                rules.append((f"domain_{c}", F.col(c).isNotNull() & ~F.col(c).isin(0, 1)))
        for c, limit in TEXT_LIMITS.items():
            if c in df.columns:
                rules.append((f"length_{c}", F.char_length(F.col(c)) > limit))
        found = key_repetition(df, MART_KEYS[table], **{f"_v{i}": ("count", broken) for i, (_, broken) in enumerate(rules)})
        entries += [(F.lit(table), F.lit(rule), F.col(f"_v{i}")) for i, (rule, _) in
                    enumerate(rules)]
        parts.append(_rows(found, entries, ["table_name", "rule", "violations"]))
    out = _union(parts)
    return out.select("table_name", "rule", F.col("violations").cast("bigint"))


def fact_gate_report(fact_orders: DataFrame | None, fact_items: DataFrame | None,
                     strict: bool = False) -> DataFrame:
    """Each gate check of the facts, its violations and whether it passed.
    NULL GMV is reported but passes unless ``strict``."""
    parts = []
    if fact_orders is not None:
        rep = key_repetition(fact_orders, ("order_id",))
        parts.append(_rows(rep, [("fact_orders", "duplicate_order_id", F.col("surplus_rows"))],
                           ["table_name", "check_name", "violations"]))
    if fact_items is not None:
        found = key_repetition(fact_items, ("order_id", "order_item_id"), neg=("count", F.col("item_gmv") < 0),
                               nul=("count", F.col("item_gmv").isNull()))
        parts.append(_rows(found, [
            ("fact_order_items", "duplicate_item_key", F.col("surplus_rows")),
            ("fact_order_items", "negative_gmv", F.col("neg")),
            ("fact_order_items", "null_gmv", F.col("nul"))],
            ["table_name", "check_name", "violations"]))
    out = _union(parts).select("table_name", "check_name", F.col("violations").cast("bigint"))
    lenient = (F.col("check_name") == "null_gmv") & F.lit(not strict)
    return out.withColumn("passed", (F.col("violations") == 0) | lenient)


def enforce_gate(report: DataFrame, table: str) -> None:
    """Raise ``GateError`` naming every failed check of ``table``."""
    failed = (report.where((F.col("table_name") == table) & ~F.col("passed"))
              .select("check_name", "violations").collect())
    if failed:
        raise GateError(table, [(r["check_name"], r["violations"]) for r in failed])
