"""Syncing published marts to a relational database over JDBC.

Spark's JDBC sink writes each partition over its own connection, so the
number of partitions is the number of concurrent connections: ``write_table``
caps it with ``coalesce`` (no shuffle) to protect the database. Reads of large
tables split by a numeric column into ``num_partitions`` range queries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

GOLD_MARTS = ("fct_orders", "dim_customers", "dim_products", "customer_rfm", "customer_clv")


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                max_connections: int = 8, batch_size: int = 10000) -> None:
    """Replace ``table`` with ``df``. The table is truncated rather than
    dropped, so its indexes and grants survive."""
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    (out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", str(batch_size)).options(**properties).save())


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               split_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 1) -> DataFrame:
    """Read a table or a parenthesised query (``"(select ...) q"``); with a
    split column and bounds, read in ``num_partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if split_column is not None:
        if lower is None or upper is None:
            raise ValueError("a split column needs lower and upper bounds")
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    return reader.load()


def sync_gold(spark: SparkSession, root: str, url: str, properties: Mapping[str, str],
              schema: str = "analytics", max_connections: int = 8) -> dict[str, int]:
    """Write every published Gold mart under ``root/gold`` to
    ``<schema>.<mart>`` and return the rows each table holds afterwards,
    counted by the database."""
    counts = {}
    for mart in GOLD_MARTS:
        table = f"{schema}.{mart}"
        write_table(spark.read.parquet(f"{root.rstrip('/')}/gold/{mart}"), url, table, properties,
                    max_connections)
        counts[mart] = read_table(spark, url, f"(select count(*) as n from {table}) c", properties).first()[0]
    return counts
