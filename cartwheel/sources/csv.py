"""Reading source CSV files and conforming them to the Bronze schemas.

Files are read by their header with every column as text, so columns bind by
name whatever their order. ``conform_to_schema`` then types each column with
the strict parsers: a value that does not parse fails the job (the load is
refused), an unknown column fails before any work starts, and an absent
column takes its default (0 for shipping_cost and discount_pct, a generated
id for order_item_id, NULL otherwise). An empty field is NULL.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import parsing
from cartwheel.functions.ranking import with_positions
from cartwheel.sources import schemas
from cartwheel.sources.feeds import read_extract_csv

log = logging.getLogger(__name__)

# Source file stems per Bronze table; the first one found is read.
SOURCE_FILES = {
    "customers": ("customers",),
    "products": ("products",),
    "date_dim": ("date_dim",),
    "shop_orders": ("shop_orders", "orders"),
    "order_items": ("order_items",),
}
DEFAULTS = {"shipping_cost": "0", "discount_pct": "0"}


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header, every column as text."""
    return read_extract_csv(spark, path)


def extract_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read ``<table>.csv`` for each Bronze table in ``folder``; a missing
    file is logged as a warning and left out of the result."""
    found: dict[str, DataFrame] = {}
    for table, stems in SOURCE_FILES.items():
        for stem in stems:
            try:
                df = read_csv_table(spark, f"{folder.rstrip('/')}/{stem}.csv")
                df.schema  # resolves the path
                found[table] = df
                break
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                    raise
        if table not in found:
            log.warning("source file for %s not found in %s; skipped", table, folder)
    return found


def _typed(name: str, dtype) -> tuple:
    raw = F.col(name)
    type_name = dtype.simpleString()
    if type_name in ("bigint", "int"):
        value = parsing.parse_integer(raw, type_name)
    elif type_name == "date":
        value = parsing.parse_date(raw)
    elif type_name == "boolean":
        value = parsing.trimmed(raw).try_cast("boolean")
    elif type_name.startswith("decimal"):
        value = parsing.parse_amount(raw, dtype.precision, dtype.scale)
    else:
        value = parsing.parse_text(raw)
    return value, parsing.field_parses(raw, value)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Type a text source as the Bronze table ``table`` (see module notes)."""
    schema = schemas.BRONZE[table]
    wanted = [f.name for f in schema]
    unknown = [c for c in df.columns if c not in wanted]
    if unknown:
        raise ValueError(f"{table}: unknown columns {unknown}")
    present = set(df.columns)
    cols = []
    for field in schema:
        if field.name in present:
            value, ok = _typed(field.name, field.dataType)
            bad = F.raise_error(F.concat(F.lit(f"{table}.{field.name}: cannot read value '"),
                                         F.col(field.name), F.lit("'")))
            cols.append(F.when(ok, value).otherwise(bad).cast(field.dataType).alias(field.name))
        elif field.name in DEFAULTS:
            cols.append(F.lit(DEFAULTS[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    typed = df.select(*cols)
    if table == "order_items" and "order_item_id" not in present:
        numbered, _ = with_positions(typed, [F.col(c).asc_nulls_first() for c in wanted[1:]], "_pos")
        typed = numbered.withColumn("order_item_id", F.col("_pos").cast("bigint")).select(*wanted)
    return typed
