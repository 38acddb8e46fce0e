"""Exporting reports as typed JSON records for downstream services."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORT_REPORT = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("records", T.LongType()),
])


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines: decimals and doubles as numbers, dates as
    yyyy-mm-dd, NULL fields written as null. Replaces an earlier export."""
    (df.write.mode("overwrite").option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd")
     .json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the report's schema (decimals stay exact)."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def export_reports(spark: SparkSession, reports: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each report to ``folder/<name>`` and return the records written."""
    rows = []
    for name, df in reports.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_json_records(df, path)
        rows.append((name, read_json_records(spark, path, df.schema).count()))
    return spark.createDataFrame(rows, EXPORT_REPORT)
