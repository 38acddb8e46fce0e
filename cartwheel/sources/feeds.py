"""Typing the raw order and order-line extracts.

Extracts arrive as text (a CSV file with a header). Fields bind by column
name; every field is parsed with the strict rules of ``functions.parsing`` and
a row is kept only if all its fields parse. A column absent from the extract
takes its default: 0 for shipping_cost and discount_pct, NULL otherwise (an
absent or NULL order_item_id gets a new id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import parsing
from cartwheel.functions.ranking import with_positions
from cartwheel.sources import schemas

# Field kinds of the two extracts, in column order.
ORDER_FIELDS = (("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
                ("order_status", "text"), ("payment_method", "text"), ("shipping_cost", "money"))
ITEM_FIELDS = (("order_item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
               ("quantity", "int"), ("unit_price", "money"), ("discount_pct", "percent"))
ABSENT_DEFAULTS = {"shipping_cost": "0", "discount_pct": "0"}

RAW = "raw_fields"
PARSES = "parses"


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract by its header, every column as text.

    Only an empty field is NULL (no 'NA'-style tokens); doubled quotes escape.
    Quoted fields may hold line breaks, so each file is read by one task: large
    extracts should come as a folder of files.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').option("nullValue", None).option("emptyValue", "")
            .csv(path))


def _parser(kind: str):
    if kind == "bigint":
        return lambda c: parsing.parse_integer(c, "bigint")
    if kind == "int":
        return lambda c: parsing.parse_integer(c, "int")
    if kind == "date":
        return parsing.parse_date
    if kind == "money":
        return lambda c: parsing.parse_amount(c, 10, 2)
    if kind == "percent":
        return lambda c: parsing.parse_amount(c, 5, 2)
    return parsing.parse_text


def type_extract(raw: DataFrame, fields, target, keep=()) -> DataFrame:
    """Typed columns of ``target``, plus ``raw_fields`` (the row's text in
    column order, NULLs kept), ``parses`` (every field parsed) and the
    columns named in ``keep``."""
    present = set(raw.columns)
    typed, ok = [], F.lit(True)
    for name, kind in fields:
        dtype = target[name].dataType
        if name in present:
            value = _parser(kind)(F.col(name))
            ok = ok & parsing.field_parses(F.col(name), value)
        else:
            default = ABSENT_DEFAULTS.get(name)
            value = F.lit(default) if default is not None else F.lit(None)
        typed.append(value.cast(dtype).alias(name))
    raw_cols = [F.col(n) if n in present else F.lit(None).cast("string") for n, _ in fields]
    return raw.select(*typed, F.array(*raw_cols).alias(RAW), ok.alias(PARSES), *keep)


def typed_orders(order_feed: DataFrame, keep=()) -> DataFrame:
    return type_extract(order_feed, ORDER_FIELDS, schemas.ORDERS, keep)


def typed_items(item_feed: DataFrame, keep=()) -> DataFrame:
    return type_extract(item_feed, ITEM_FIELDS, schemas.ORDER_ITEMS, keep)


def order_feed_conform(order_feed: DataFrame) -> DataFrame:
    """Rows of the order extract whose fields all parse, typed as orders;
    repeated rows are kept."""
    names = [n for n, _ in ORDER_FIELDS]
    return typed_orders(order_feed).filter(F.col(PARSES)).select(*names)


def assign_item_ids(lines: DataFrame, *taken: DataFrame) -> DataFrame:
    """Give every line with a NULL order_item_id a new id above every id in
    ``lines`` and in the ``taken`` tables; each such row, repeats included, gets
    its own id. Numbering is cluster-wide (see ``functions.ranking``)."""
    names = [n for n, _ in ITEM_FIELDS]
    top = F.greatest(F.lit(0), *[rows.agg(F.max("order_item_id")).scalar() for rows in (lines, *taken)])
    missing = lines.filter(F.col("order_item_id").isNull())
    numbered, _ = with_positions(missing, [F.col(n).asc_nulls_first() for n in names[1:]], "_new")
    numbered = numbered.withColumn("order_item_id", (top + F.col("_new")).cast("bigint")).drop("_new")
    return lines.filter(F.col("order_item_id").isNotNull()).unionByName(numbered.select(*lines.columns))


def item_feed_conform(item_feed: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Rows of the line extract whose fields all parse, typed as order lines,
    with a new unique id for every line without one; repeated rows are kept.
    Ids of rows that are left out are not given to others."""
    names = [n for n, _ in ITEM_FIELDS]
    typed = typed_items(item_feed)
    return assign_item_ids(typed.filter(F.col(PARSES)).select(*names), stored_items, typed)
