"""Reading the shop's tables from a folder of Parquet files.

A data folder holds one ``<name>.parquet`` per table. Stored tables are read
with their declared schema, so a file with a drifted type fails at read time
instead of producing wrong numbers later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the data folder ``root`` with its declared schema."""
    schema = schemas.BRONZE.get(name) or schemas.RAW.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class ShopTables:
    """Lazy handles on the stored tables of one data folder."""

    spark: SparkSession
    root: str

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.root, "customers")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.root, "products")

    @property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.root, "shop_orders")

    @property
    def items(self) -> DataFrame:
        return read_table(self.spark, self.root, "order_items")

    @property
    def order_feed(self) -> DataFrame:
        return read_table(self.spark, self.root, "order_feed")

    @property
    def item_feed(self) -> DataFrame:
        return read_table(self.spark, self.root, "item_feed")
