"""Numbering rows within each of a few keys without gathering a key's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint


def rank_within(rows: DataFrame, key: str, name: str) -> tuple[DataFrame, dict[int, int]]:
    """Add ``name``, a gapless number from 0 within each ``key``, in any order.

    Every partition numbers its own rows and adds what the partitions before it
    hold of the same key, so a key with most of the rows is still numbered by
    many tasks. Also returns how many rows each key has; keys must be non-null
    and of a bounded number. The rows are checkpointed, which fixes their
    partitions.
    """
    rows = checkpoint(rows.withColumn("_part", F.spark_partition_id()))
    counts = checkpoint(rows.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n")))
    totals = {k: n for k, n in counts.groupBy(key).agg(F.sum("_n")).collect()}
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(key, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_part", key).orderBy(F.lit(0))) - 1
    ranked = rows.withColumn("_own", own).join(before, [key, "_part"]).withColumn(name, F.col("_before") + F.col("_own"))
    return ranked.select(*[c for c in rows.columns if c not in ("_part", name)], name), totals
