"""Stored tables that change together, all at once.

Every write goes to a new folder that no reader knows yet. ``publish`` then
adds one small file that lists the folders of every table; readers follow the
list with the highest version. That file appears in one step, so a job that
stops at any point leaves the tables as they were, and running it again starts
from there. Folders that no list names stay behind and do no harm.

Orders, their lines and facts are stored in blocks of ``ORDERS_PER_BLOCK`` order ids.
A correction then rewrites only the blocks that hold changed orders.

One job at a time may write to a store. Readers need no care.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERS_PER_BLOCK = 1_000_000
BLOCK = "order_block"
IN_BLOCKS = ("shop_orders", "order_items", "fct_orders")

LISTING = "version long, table_name string, schema string, paths array<string>"


class Files(NamedTuple):
    """The schema of a table and the folders that hold it."""

    schema: str
    paths: list[str]

    def plus(self, more: Files) -> Files:
        return Files(more.schema, self.paths + more.paths)

    def split(self, blocks: Iterable[int]) -> tuple[Files, Files]:
        """The folders of these blocks, and the others."""
        ends = tuple(f"/{BLOCK}={block}" for block in blocks)
        inside = [path for path in self.paths if path.endswith(ends)]
        return Files(self.schema, inside), Files(self.schema, [p for p in self.paths if p not in set(inside)])


def block_of(order_id: Column) -> Column:
    return F.floor(order_id / F.lit(ORDERS_PER_BLOCK)).cast("long")


class Store:
    """The tables under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _lists(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LISTING).json(f"{self.root}/versions")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def _latest(self) -> tuple[int, dict[str, Files]]:
        if (lists := self._lists()) is None:
            return 0, {}
        newest = lists.agg(F.max("version")).first()[0] or 0
        rows = lists.where(F.col("version") == newest).collect()
        return newest, {r["table_name"]: Files(r["schema"], r["paths"]) for r in rows}

    def tables(self) -> dict[str, Files]:
        """The published tables."""
        return self._latest()[1]

    def open(self, files: Files) -> DataFrame:
        """A table from its folders, published or not."""
        schema = T.StructType.fromJson(json.loads(files.schema))
        if not files.paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{path}" for path in files.paths])

    def read(self, name: str) -> DataFrame | None:
        """A published table, or None if there is none of that name."""
        files = self.tables().get(name)
        return None if files is None else self.open(files)

    def stage(self, name: str, rows: DataFrame) -> Files:
        """Write ``rows`` to a new folder of the table without publishing it.

        Orders, order lines and the order fact are stored in blocks. Rows that
        come with the column ``BLOCK`` lie together by block already and aren't moved.
        """
        folder, columns = f"{name}/{uuid.uuid4().hex}", rows.drop(BLOCK).schema
        schema = columns.json()
        if name not in IN_BLOCKS:
            rows.write.option("compression", "zstd").parquet(f"{self.root}/{folder}")
            return Files(schema, [folder])
        placed = rows if BLOCK in rows.columns else (
            rows.withColumn(BLOCK, block_of(F.col("order_id"))).hint("rebalance", BLOCK))
        placed.write.partitionBy(BLOCK).option("compression", "zstd").parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(T.StructType([*columns, T.StructField(BLOCK, T.LongType())])) \
            .parquet(f"{self.root}/{folder}")
        blocks = sorted(row[0] for row in written.select(BLOCK).distinct().collect())
        return Files(schema, [f"{folder}/{BLOCK}={block}" for block in blocks])

    def publish(self, changed: Mapping[str, Files]) -> None:
        """Make ``changed`` the content of its tables, in one step for all of them."""
        version, tables = self._latest()
        rows = [(version + 1, name, *files) for name, files in {**tables, **changed}.items()]
        self.spark.createDataFrame(rows, LISTING).coalesce(1).write.mode("append").json(f"{self.root}/versions")
