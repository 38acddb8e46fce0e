"""Cluster-wide numbering equals the plain window functions it replaces."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.functions.ranking import with_group_rank, with_ntile


def _rows(n: int, seed: int, groups: int, values: int):
    rng = random.Random(seed)
    # A hot group holding about a third of the rows, plus NULL values.
    out = []
    for i in range(n):
        g = 0 if rng.random() < 0.35 else rng.randrange(1, groups)
        v = None if rng.random() < 0.05 else rng.randrange(values)
        out.append((i, g, v))
    return out


@pytest.mark.parametrize("n,parts", [(0, 3), (1, 1), (3, 2), (4, 5), (7, 3), (1001, 7), (2500, 16)])
def test_ntile_matches_window(spark, n, parts):
    df = spark.createDataFrame(_rows(n, n, 5, 13), "id long, g long, v long").repartition(parts)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    ours = {r["id"]: r["t"] for r in with_ntile(df, order, "t").collect()}
    plain = {r["id"]: r["t"] for r in df.withColumn("t", F.ntile(4).over(Window.orderBy(*order))).collect()}
    assert ours == plain


def test_order_sequence_matches_row_number_and_lag(spark):
    from cartwheel.operators.orders import order_sequence

    rng = random.Random(1)
    rows = [(i, 0 if rng.random() < 0.35 else rng.randrange(1, 6), rng.randrange(1, 29)) for i in range(2000)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, day int").select(
        "order_id", "customer_id", F.make_date(F.lit(2025), F.lit(1), "day").alias("order_date"),
        F.lit("completed").alias("order_status"))
    w = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    plain = orders.select("order_id", F.row_number().over(w), F.lag("order_date").over(w)).collect()
    ours = order_sequence(orders).select("order_id", "order_sequence", "previous_order_date").collect()
    assert sorted(map(tuple, ours)) == sorted(map(tuple, plain))


def test_group_rank_matches_rank_and_percent_rank(spark):
    df = spark.createDataFrame(_rows(2000, 2, 4, 25), "id long, g long, v long").repartition(6)
    ours = with_group_rank(df, ["g"], "v", "id", rank_name="rk", smaller_name="smaller", size_name="n").collect()
    desc = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())
    asc = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())
    plain = df.select("id", F.rank().over(desc).alias("rk"), (F.rank().over(asc) - 1).alias("smaller"),
                      F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n")).collect()
    assert {r["id"]: (r["rk"], r["smaller"], r["n"]) for r in ours} == \
           {r["id"]: (r["rk"], r["smaller"], r["n"]) for r in plain}


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from cartwheel.plans import jobs

    first = sorted(jobs.rfm_scores(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(jobs.rfm_scores(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_a_hot_group_is_spread_over_many_tasks(spark):
    from cartwheel.functions.ranking import with_positions

    # Every row belongs to one group: a window partitioned by the group would
    # put them all in one task; range partitioning on the full order does not.
    # Small test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 20000, numPartitions=8).select(F.lit(1).alias("g"), F.col("id"),
                                                           (F.col("id") % 7).alias("v"))
        positioned, n = with_positions(df, [F.col("g"), F.col("v"), F.col("id")], "pos")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert n == 20000
    per_task = positioned.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < n
    assert sorted(r["pos"] for r in positioned.select("pos").collect()) == list(range(1, n + 1))
