"""Refreshing the warehouse: Bronze tables, Silver views, Gold marts and the 31
data checks, as one Spark application.

The warehouse is a ``Store`` with the Bronze tables customers, products,
date_dim, shop_orders and order_items and the Gold tables fct_orders,
dim_customers, dim_products, customer_rfm and customer_clv. Silver models are
temporary views over Bronze. A refresh checks the Bronze result before it
writes anything, and publishes all tables in one step: a bad extract or a run
that stops changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import DEFAULT_AS_OF
from cartwheel.functions.lineage import checkpoint
from cartwheel.operators import marts, quality, staging
from cartwheel.operators.calendar import calendar_dim_for
from cartwheel.plans.loading import appended, referring_tables
from cartwheel.plans.store import BLOCK, Files, Store, block_of
from cartwheel.sources import schemas
from cartwheel.sources.csv import conform_to_schema, extract_sources

log = logging.getLogger(__name__)

CONSTRAINED = ("customers", "products", "shop_orders", "order_items")
SILVER_OF = {"customers": "stg_customers", "products": "stg_products", "shop_orders": "stg_orders",
             "order_items": "stg_order_items"}
GOLD_MARTS = ("fct_orders", "dim_customers", "dim_products", "customer_rfm", "customer_clv")

REFRESH_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("checks_failed", T.LongType()),
])


class ConstraintViolation(RuntimeError):
    """The extracts would break a Bronze constraint; nothing was written.

    ``violations`` has a row for each broken rule and offending value.
    """

    def __init__(self, violations: DataFrame):
        self.count = violations.count()
        self.violations = violations
        examples = [row.asDict() for row in violations.limit(3).collect()]
        super().__init__(f"{self.count} Bronze constraint violations, for example {examples}")


class QualityCheckFailed(RuntimeError):
    """Gold was published but at least one data check failed."""

    def __init__(self, report: DataFrame, checks: list):
        failed = [c for c in checks if not c["passed"]]
        super().__init__(f"{len(failed)} of {len(checks)} data checks failed: "
                         + ", ".join(f"{c['model']}.{c['column_name']} {c['check_name']}" for c in failed))
        self.report = report
        self.checks = checks


def _require_constraints(bronze: Mapping[str, DataFrame]) -> None:
    violations = checkpoint(quality.constraint_enforcement(*(bronze[name] for name in CONSTRAINED)))
    if not violations.isEmpty():
        raise ConstraintViolation(violations)


def silver_models(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "stg_customers": staging.stg_customers(bronze["customers"]),
        "stg_products": staging.stg_products(bronze["products"]),
        "stg_orders": staging.stg_orders(bronze["shop_orders"]),
        "stg_order_items": staging.stg_order_items(bronze["order_items"]),
    }


def stage_gold(store: Store, bronze: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, Files]:
    """Build the Gold tables from Bronze, without publishing them."""
    staged = {"fct_orders": store.stage("fct_orders", marts.fct_orders(
        bronze["shop_orders"], bronze["order_items"], block_of(F.col("order_id")).alias(BLOCK)))}
    fct = store.open(staged["fct_orders"])
    for name, rows in {
        "dim_customers": marts.dim_customers_from_fct(bronze["customers"], fct, as_of),
        "dim_products": marts.dim_products(bronze["products"], bronze["shop_orders"], bronze["order_items"]),
        "customer_rfm": marts.customer_rfm(fct, as_of),
        "customer_clv": marts.customer_clv(fct),
    }.items():
        staged[name] = store.stage(name, rows)
    return staged


def _publish_all(store: Store, staged: dict[str, Files], as_of) -> list[dict]:
    """Add the Gold tables to the staged Bronze tables, publish all of them and
    the Silver views, and return the results of the data checks."""
    bronze = {name: store.open(files) for name, files in staged.items()}
    gold = stage_gold(store, bronze, as_of)
    store.publish(staged | gold)
    silver = silver_models(bronze)
    for name, model in silver.items():
        model.createOrReplaceTempView(name)
    models = silver | {name: store.open(files) for name, files in gold.items()}
    return [row.asDict() for row in quality.model_checks(models).collect()]


def refresh_warehouse(spark: SparkSession, extracts: Mapping[str, DataFrame], root: str,
                      as_of=DEFAULT_AS_OF, raise_on_failed_checks: bool = True) -> DataFrame:
    """Run the daily refresh and return one row per Bronze and Gold table.

    ``extracts`` maps customers, products, shop_orders and order_items to the
    day's extracts (typed as Bronze), and may hold date_dim, which is otherwise
    built over the span of the orders. Orders append where order_date is after
    the largest stored order_date (all rows when none are stored), the other
    tables are replaced. Late orders and changed statuses need
    ``rebuild_warehouse`` or ``corrections.merge_corrections``.
    """
    store = Store(spark, root)
    rows = {name: extracts[name].select(*schemas.BRONZE[name].names) for name in CONSTRAINED}
    stored = store.read("shop_orders")
    mark = stored.agg(F.max("order_date")).first()[0] if stored is not None else None
    if mark is not None:
        rows["shop_orders"] = rows["shop_orders"].filter(F.col("order_date") > F.lit(mark))
    orders = rows["shop_orders"] if stored is None else stored.unionByName(rows["shop_orders"])
    _require_constraints(rows | {"shop_orders": orders})

    rows["date_dim"] = extracts["date_dim"] if "date_dim" in extracts else calendar_dim_for(orders)
    staged = {name: store.stage(name, frame) for name, frame in rows.items()}
    written = {name: store.open(staged[name]).count() for name in CONSTRAINED}
    staged["shop_orders"] = appended(store, "shop_orders", staged["shop_orders"])
    checks = _publish_all(store, staged, as_of)
    written |= {name: store.read(name).count() for name in GOLD_MARTS}

    failed = [c["model"] for c in checks if not c["passed"]]
    report = spark.createDataFrame(
        [(name, "gold" if name in GOLD_MARTS else "bronze", written[name], failed.count(SILVER_OF.get(name, name)))
         for name in (*CONSTRAINED, *GOLD_MARTS)], REFRESH_REPORT)
    if raise_on_failed_checks and failed:
        raise QualityCheckFailed(report, checks)
    return report


def refresh_from_csv(spark: SparkSession, source_dir: str, root: str, as_of=DEFAULT_AS_OF,
                     raise_on_failed_checks: bool = True) -> DataFrame:
    """Daily refresh from a folder of source CSV files (customers.csv,
    products.csv, orders.csv or shop_orders.csv, order_items.csv and perhaps
    date_dim.csv). A missing source other than the calendar fails the run."""
    sources = extract_sources(spark, source_dir)
    missing = [t for t in CONSTRAINED if t not in sources]
    if missing:
        raise FileNotFoundError(f"missing sources in {source_dir}: {missing}")
    # The constraint checks read each extract several times.
    extracts = {t: checkpoint(conform_to_schema(source, t)) for t, source in sources.items()}
    return refresh_warehouse(spark, extracts, root, as_of, raise_on_failed_checks)


def rebuild_warehouse(spark: SparkSession, extracts: Mapping[str, DataFrame], root: str,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the whole warehouse from complete extracts, typed as Bronze.

    Bronze then holds exactly the rows of the extracts, whatever was stored
    before. A table without an extract stays as it is, or is emptied if a table
    that it refers to was replaced. An extract that breaks a constraint raises
    ``ConstraintViolation``, and readers keep seeing the old tables. Failed data
    checks are logged as warnings. Returns ``column_fill`` of the ten published
    tables.
    """
    store = Store(spark, root)
    stored = store.tables()
    emptied = {child for name in extracts for child in referring_tables(name)}
    staged = {}
    for name, schema in schemas.BRONZE.items():
        if name in extracts:
            staged[name] = store.stage(name, extracts[name].select(*schema.names))
        elif name in stored and name not in emptied:
            staged[name] = stored[name]
        else:
            staged[name] = Files(schema.json(), [])
    _require_constraints({name: store.open(files) for name, files in staged.items()})
    for check in _publish_all(store, staged, as_of):
        if not check["passed"]:
            log.warning("data check failed: %s.%s %s, %d", check["model"], check["column_name"], check["check_name"],
                        check["failures"])
    return column_fill(store)


def rebuild_from_csv(spark: SparkSession, source_dir: str, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``rebuild_warehouse`` from a folder of CSV files; a missing file is
    skipped with a warning."""
    sources = extract_sources(spark, source_dir)
    return rebuild_warehouse(spark, {t: conform_to_schema(source, t) for t, source in sources.items()}, root, as_of)


def column_fill(store: Store) -> DataFrame:
    """One row per column of the Bronze and Gold tables: the table's rows, and
    those where the column isn't NULL."""
    parts = []
    for name in (*schemas.BRONZE, *GOLD_MARTS):
        table = store.read(name)
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled")) for c in table.columns]).alias("columns"))
        parts.append(counts.select(
            F.lit("gold" if name in GOLD_MARTS else "bronze").alias("layer"), F.lit(name).alias("table_name"), "rows",
            F.explode("columns").alias("c")).select("layer", "table_name", "c.column_name", "rows", "c.filled"))
    return quality.union_all(parts)


def materialize(df: DataFrame, root: str, layer: str, name: str, kind: str = "table",
                partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Publish a model as a temporary view (``kind='view'``) or as a Parquet
    table under ``root/layer/name``, optionally partitioned by columns and
    sorted within files (so readers skip row groups by those columns).
    Returns the published model."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = f"{root.rstrip('/')}/{layer}/{name}"
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
