"""Data-quality checks on Bronze tables, Silver models and Gold marts.

Each report lists violations; an empty result is a pass. Checks are plain
aggregations and anti-joins, so they scale with the tables: not-null counts
are conditional counts in one pass, uniqueness is a grouped count, and
relationships are left-anti joins on pre-deduplicated keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.lineage import stored
from cartwheel.sources import schemas
from cartwheel.sources.feeds import ITEM_FIELDS, PARSES, typed_items

SILVER_KEYS = {
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
}


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _text(c: Column) -> Column:
    return c.cast("string")


# Generic checks ---------------------------------------------------------------

def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that match no parent ``key``,
    with the number of child rows carrying each.

    Child rows are counted per value before the anti-join, so a value carried
    by a large share of the rows joins as a single row.
    """
    keys = parent.select(F.col(key).alias("_cw_key")).filter(F.col("_cw_key").isNotNull()).distinct()
    counts = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(keys, F.col(column) == F.col("_cw_key"), "left_anti")


def _key_groups(df: DataFrame, column: str) -> DataFrame:
    """One row per 64 neighbouring integer keys: how many rows have one of
    them, and a bit for each key found."""
    key = F.col(column).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))
    return df.filter(key.isNotNull()).groupBy(F.shiftright(key, 6).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_found"))


def suspicious_keys(tables: Mapping[str, DataFrame], unique: Iterable[tuple[str, str]],
                    references: Iterable[tuple[str, str, str, str]]) -> Callable[[str, str], DataFrame]:
    """Narrow integer key columns to the values that exact checks must look at.

    Nearly all keys are in order, and counting each of them moves every row.
    Here 64 neighbouring keys take one row, which shows whether a key in
    ``unique`` (table, column) repeats or one in ``references`` (table, column,
    parent, key) has no parent. The function returned gives a column's values in
    such groups of keys, and its NULLs; a column of another type stays whole.
    """
    found = []
    for table, column in unique:
        found.append(_key_groups(tables[table], column).filter(F.col("_rows") > F.bit_count("_found"))
                     .select(F.lit(f"{table}.{column}").alias("_of"), "_group"))
    for table, column, parent, key in references:
        known = _key_groups(tables[parent], key).select("_group", F.col("_found").alias("_known"))
        missing = F.col("_found").bitwiseAND(F.bitwise_not(F.coalesce("_known", F.lit(0).cast("long"))))
        groups = _key_groups(tables[table], column).join(known, "_group", "left").filter(missing != 0)
        found += [groups.select(F.lit(name).alias("_of"), "_group") for name in (f"{table}.{column}", f"{parent}.{key}")]
    groups = stored(union_all(found))

    def narrowed(table: str, column: str) -> DataFrame:
        values = tables[table].select(column)
        if not isinstance(values.schema[0].dataType, T.IntegralType):
            return values
        own = groups.filter(F.col("_of") == f"{table}.{column}").select("_group")
        return null_rows(values, column).unionByName(
            values.join(own, F.shiftright(F.col(column).cast("long"), 6) == F.col("_group"), "left_semi"))
    return narrowed


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``key``."""
    missing = orphan_values(child, column, parent, key).select(column)
    return child.join(missing, column, "left_semi")


def unexpected_values(df: DataFrame, column: str, accepted: Iterable[str]) -> DataFrame:
    """Non-NULL values outside ``accepted`` (compared exactly), with counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def rule_breaks(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that break ``predicate``; a NULL result passes, as in SQL CHECK."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


def length_breaks(df: DataFrame, limits: Mapping[str, int], key: str | None = None) -> DataFrame:
    """(column_name, value[, row_id]) for every text longer than its limit,
    all columns of ``limits`` checked in one pass over ``df``."""
    checks = []
    for c, n in limits.items():
        parts = [F.lit(c).alias("column_name"), F.col(c).alias("value")]
        if key is not None:
            parts.append(_text(F.col(key)).alias("row_id"))
        checks.append(F.when(F.char_length(c) > n, F.struct(*parts)))
    found = df.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_b"))
    return found.select("_b.*")


def too_long(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Rows whose text in ``column`` has more than ``limit`` characters."""
    return df.filter(F.char_length(F.col(column)) > limit)


# Reports ------------------------------------------------------------------------

def not_null_violations(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (Silver row, required column) that is NULL, with the row's
    key as text (NULL when the key itself is NULL)."""
    required = {
        "stg_customers": ("customer_id", "email"),
        "stg_products": ("product_id",),
        "stg_orders": ("order_id", "customer_id"),
        "stg_order_items": ("order_item_id", "order_id", "product_id", "quantity"),
    }
    parts = []
    for model, cols in required.items():
        key = SILVER_KEYS[model]
        for col in cols:
            parts.append(null_rows(silver[model], col).select(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                _text(F.col(key)).alias("row_key")))
    return union_all(parts)


def duplicate_key_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Values seen more than once in columns that must be unique."""
    unique = {
        "stg_customers": ("customer_id", "email"),
        "stg_products": ("product_id",),
        "stg_orders": ("order_id",),
        "stg_order_items": ("order_item_id",),
    }
    parts = []
    for model, cols in unique.items():
        for col in cols:
            parts.append(duplicate_values(silver[model], col).select(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                _text(F.col(col)).alias("value"), "occurrences"))
    return union_all(parts)


def orphan_key_report(customers: DataFrame, products: DataFrame, orders: DataFrame,
                      items: DataFrame) -> DataFrame:
    """Orders of unknown customers; lines of unknown orders or products."""
    tables = {"customers": customers, "products": products, "shop_orders": orders, "order_items": items}
    parts = []
    for child, col, parent, key in schemas.REFERENCES:
        own = schemas.KEYS[child]
        parts.append(orphan_rows(tables[child], col, tables[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("column_name"),
            F.col(own).cast("bigint").alias("child_key"),
            F.col(col).cast("bigint").alias("missing_value")))
    return union_all(parts)


def unexpected_values_report(stg_orders_df: DataFrame, rfm: DataFrame) -> DataFrame:
    """Order statuses and RFM segments outside their accepted lists."""
    return union_all([
        unexpected_values(stg_orders_df, "order_status", schemas.ORDER_STATUSES).select(
            F.lit("stg_orders").alias("model"), F.lit("order_status").alias("column_name"),
            F.col("order_status").alias("value"), "rows"),
        unexpected_values(rfm, "rfm_segment", schemas.RFM_SEGMENTS).select(
            F.lit("customer_rfm").alias("model"), F.lit("rfm_segment").alias("column_name"),
            F.col("rfm_segment").alias("value"), "rows"),
    ])


def _rule_rows(df: DataFrame, table: str, rule: str, column: str, broken: Column, row_id: Column,
               value: Column) -> DataFrame:
    return df.filter(broken).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                    F.lit(column).alias("column_name"), row_id.alias("row_id"),
                                    value.alias("value"))


def rule_violations(customers: DataFrame, products: DataFrame, items: DataFrame,
                    item_feed: DataFrame) -> DataFrame:
    """Stored and incoming rows breaking value rules (NULL always passes):
    quantity > 0, unit_price >= 0, unit_cost >= 0 and text length limits."""
    parts = []
    for table, df in (("customers", customers), ("products", products)):
        breaks = length_breaks(df, schemas.LENGTH_LIMITS[table], schemas.KEYS[table])
        parts.append(breaks.select(F.lit(table).alias("table_name"), F.lit("max_length").alias("rule"),
                                   "column_name", "row_id", "value"))
    pkey = _text(F.col("product_id"))
    parts.append(_rule_rows(products, "products", "price_nonnegative", "unit_price",
                            F.col("unit_price") < 0, pkey, _text(F.col("unit_price"))))
    parts.append(_rule_rows(products, "products", "cost_nonnegative", "unit_cost",
                            F.col("unit_cost") < 0, pkey, _text(F.col("unit_cost"))))
    feed_lines = typed_items(item_feed).filter(F.col(PARSES)).select(*[n for n, _ in ITEM_FIELDS])
    for table, df in (("order_items", items), ("item_feed", feed_lines)):
        key = _text(F.col("order_item_id"))
        parts.append(_rule_rows(df, table, "quantity_positive", "quantity", F.col("quantity") <= 0,
                                key, _text(F.col("quantity"))))
        parts.append(_rule_rows(df, table, "price_nonnegative", "unit_price", F.col("unit_price") < 0,
                                key, _text(F.col("unit_price"))))
    return union_all(parts)


def constraint_enforcement(customers: DataFrame, products: DataFrame, orders: DataFrame,
                           items: DataFrame) -> DataFrame:
    """Every Bronze constraint violation, one row per broken rule and
    offending value with the number of rows carrying it."""
    tables = {"customers": customers, "products": products, "shop_orders": orders, "order_items": items}
    suspicious = suspicious_keys(tables, [(table, schemas.KEYS[table]) for table in tables], schemas.REFERENCES)

    def grouped(df: DataFrame, table: str, rule: str, column: str, value: Column) -> DataFrame:
        return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            "value", "rows")

    parts = []
    for table, df in tables.items():
        key = schemas.KEYS[table]
        for col in (key, *schemas.REQUIRED[table]):
            parts.append(grouped(null_rows(df, col), table, "not_null", col, F.lit(None).cast("string")))
        uniques = [key] + (["email"] if table == "customers" else [])
        for col in uniques:
            parts.append(duplicate_values(suspicious(table, col), col).select(
                F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(col).alias("column_name"),
                _text(F.col(col)).alias("value"), F.col("occurrences").alias("rows")))
        if schemas.LENGTH_LIMITS[table]:
            breaks = length_breaks(df, schemas.LENGTH_LIMITS[table])
            parts.append(breaks.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit("length").alias("rule"), "column_name", "value", "rows"))
    for child, col, parent, key in schemas.REFERENCES:
        parts.append(orphan_values(suspicious(child, col), col, suspicious(parent, key), key).select(
            F.lit(child).alias("table_name"), F.lit("references").alias("rule"), F.lit(col).alias("column_name"),
            _text(F.col(col)).alias("value"), "rows"))
    parts.append(grouped(items.filter(F.col("quantity") <= 0), "order_items", "check", "quantity",
                         _text(F.col("quantity"))))
    return union_all(parts)


# Source check -------------------------------------------------------------------

REQUIRED_SOURCE_COLUMNS = {
    "customers": [f.name for f in schemas.CUSTOMERS],
    "products": [f.name for f in schemas.PRODUCTS],
    "shop_orders": [f.name for f in schemas.ORDERS],
    "order_items": [f.name for f in schemas.ORDER_ITEMS],
    "order_feed": [f.name for f in schemas.ORDERS],
    "item_feed": [f.name for f in schemas.ORDER_ITEMS],
}

SOURCE_PROBLEMS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("column_name", T.StringType()),
])


def source_check(spark: SparkSession, sources: Mapping[str, DataFrame | None],
                 required: Mapping[str, list[str]] = REQUIRED_SOURCE_COLUMNS) -> DataFrame:
    """Required sources that are missing (None), empty, or lack a required
    column. Emptiness is probed with ``isEmpty``, which reads one row."""
    problems = []
    for table, cols in required.items():
        df = sources.get(table)
        if df is None:
            problems.append((table, "missing", None))
            continue
        if df.isEmpty():
            problems.append((table, "empty", None))
        present = set(df.columns)
        problems.extend((table, "missing_column", c) for c in cols if c not in present)
    return spark.createDataFrame(problems, SOURCE_PROBLEMS)


# The 31 model checks ---------------------------------------------------------------

CHECK_RESULT = ["model", "column_name", "check_name", "failures"]


def _count_check(df: DataFrame, model: str, column: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
        "failures")


def _column_checks(df: DataFrame, model: str, column: str, checks: set[str],
                   parent: tuple[DataFrame, str] | None) -> DataFrame:
    """Not-null, unique and relationship checks of one column from a single
    per-value count: NULL rows, non-NULL values seen twice or more, and rows
    whose value has no parent key."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    value = F.col(column)
    orphan = F.lit(0)
    if parent is not None:
        pdf, key = parent
        keys = pdf.select(F.col(key).alias("_cw_key")).filter(F.col("_cw_key").isNotNull()).distinct() \
            .withColumn("_cw_found", F.lit(True))
        per_value = per_value.join(keys, value == F.col("_cw_key"), "left")
        orphan = F.when(value.isNotNull() & F.col("_cw_found").isNull(), F.col("_n"))
    stats = per_value.agg(
        F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("not_null"),
        F.count_if(value.isNotNull() & (F.col("_n") > 1)).cast("long").alias("unique"),
        F.coalesce(F.sum(orphan), F.lit(0)).cast("long").alias("relationship"),
    )
    wanted = [c for c in ("unique", "not_null", "relationship") if c in checks]
    stack = ", ".join(f"'{c}', `{c}`" for c in wanted)
    return stats.select(F.expr(f"stack({len(wanted)}, {stack}) as (check_name, failures)")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "check_name", "failures")


def model_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the 31 Silver and Gold checks; one row per check with its failures
    and whether it passed.

    Each checked column is profiled once (a count per value) for all of its
    not-null, unique and relationship checks. Of integer keys only the
    ``suspicious_keys`` are counted.
    """
    checks: dict[tuple[str, str], set[str]] = {}
    unique = {
        "stg_customers": ["customer_id", "email"], "stg_products": ["product_id"],
        "stg_orders": ["order_id"], "stg_order_items": ["order_item_id"],
        "dim_customers": ["customer_id"], "dim_products": ["product_id"], "fct_orders": ["order_id"],
        "customer_rfm": ["customer_id"], "customer_clv": ["customer_id"],
    }
    not_null = {
        "stg_customers": ["customer_id", "email"], "stg_products": ["product_id"],
        "stg_orders": ["order_id", "customer_id"],
        "stg_order_items": ["order_item_id", "order_id", "product_id", "quantity"],
        "dim_customers": ["customer_id"], "dim_products": ["product_id"],
        "fct_orders": ["order_id", "customer_id"],
        "customer_rfm": ["customer_id"], "customer_clv": ["customer_id"],
    }
    relationships = {
        ("stg_orders", "customer_id"): ("stg_customers", "customer_id"),
        ("stg_order_items", "order_id"): ("stg_orders", "order_id"),
        ("stg_order_items", "product_id"): ("stg_products", "product_id"),
        ("fct_orders", "customer_id"): ("dim_customers", "customer_id"),
    }
    accepted = [
        ("stg_orders", "order_status", schemas.ORDER_STATUSES),
        ("customer_rfm", "rfm_segment", schemas.RFM_SEGMENTS),
    ]
    for kind, spec in (("unique", unique), ("not_null", not_null)):
        for model, cols in spec.items():
            for col in cols:
                checks.setdefault((model, col), set()).add(kind)
    for key in relationships:
        checks.setdefault(key, set()).add("relationship")
    suspicious = suspicious_keys(
        models, [(model, col) for model, cols in unique.items() for col in cols if col != "email"],
        [(*child, *parent) for child, parent in relationships.items()])
    parts = []
    for (model, col), kinds in checks.items():
        parent = None
        if "relationship" in kinds:
            pmodel, pkey = relationships[(model, col)]
            parent = (suspicious(pmodel, pkey), pkey)
        parts.append(_column_checks(suspicious(model, col), model, col, kinds, parent))
    for model, col, values in accepted:
        parts.append(_count_check(unexpected_values(models[model], col, values), model, col,
                                  "accepted_values"))
    return union_all(parts).withColumn("passed", F.col("failures") == 0)
