"""Exact row numbering, tiles and ranks without a single-partition window.

``Window.orderBy`` without ``partitionBy`` sends every row to one task, and a
window partitioned by a hot key (a guest-checkout account, the biggest country)
sends that key's rows to one task. The helpers here number rows across the
whole cluster instead:

1. ``orderBy`` range-partitions the rows (hot keys are split between ranges)
   and sorts each range.
2. In the same stage every row records its partition and its position in it.
3. The tagged rows are checkpointed, so later reads see identical partitions.
4. Row counts per partition turn into a small table of offsets, joined back.

Position = partition offset + position within the partition. Ranks and tiles
follow from positions with aggregations and joins whose keys are unique or
pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint

_PART = "_cw_part"
_ROWID = "_cw_rowid"


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> tuple[DataFrame, int]:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to
    be reproducible. Returns the checkpointed frame and the row count.
    """
    tagged = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias(_PART),
                      F.monotonically_increasing_id().alias(_ROWID)))
    tagged = checkpoint(tagged)
    offsets, total = [], 0
    for part, rows in sorted(tagged.groupBy(_PART).count().collect()):
        offsets.append((part, total))
        total += rows
    table = df.sparkSession.createDataFrame(offsets, f"{_PART} int, _cw_offset long")
    local = F.col(_ROWID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    positioned = tagged.join(F.broadcast(table), _PART).withColumn(name, F.col("_cw_offset") + local + 1)
    return positioned.select(*df.columns, name), total


def ntile_from_position(position: Column, n: int, tiles: int) -> Column:
    """SQL ``NTILE(tiles)`` for the row at ``position`` (1-based) of ``n`` rows.

    The first ``n mod tiles`` tiles hold one extra row.
    """
    big, extra = divmod(n, tiles)
    if big == 0:
        return position.cast("int")
    cut = extra * (big + 1)
    return (F.when(position <= cut, F.floor((position - 1) / (big + 1)) + 1)
             .otherwise(F.floor((position - cut - 1) / big) + extra + 1)).cast("int")


def with_ntile(df: DataFrame, order: Sequence[Column], name: str, tiles: int = 4) -> DataFrame:
    """Add ``name`` = NTILE(tiles) over the total order ``order``."""
    positioned, n = with_positions(df, order, "_cw_pos")
    return positioned.withColumn(name, ntile_from_position(F.col("_cw_pos"), n, tiles)).drop("_cw_pos")


def with_ntile_per_group(df: DataFrame, group: str, order: Sequence[Column], name: str, tiles: int = 4) -> DataFrame:
    """Add ``name`` = NTILE(tiles) over ``order`` within each value of ``group``.

    For few large groups, such as one for each month: their sizes are broadcast.
    """
    positioned, _ = with_positions(df, [F.col(group).asc(), *order], "_cw_pos")
    groups = positioned.groupBy(group).agg(F.min("_cw_pos").alias("_cw_first"), F.count(F.lit(1)).alias("_cw_n"))
    place = F.col("_cw_pos") - F.col("_cw_first")
    big, extra = F.floor(F.col("_cw_n") / tiles), F.col("_cw_n") % tiles
    cut = extra * (big + 1)
    tile = F.when(place < cut, F.floor(place / (big + 1))).otherwise(
        extra + F.floor((place - cut) / F.greatest(big, F.lit(1))))
    return positioned.join(F.broadcast(groups), group).withColumn(name, (tile + 1).cast("int")).select(*df.columns, name)


def with_group_rank(df: DataFrame, group: Sequence[str], value: str, tiebreak: str,
                    rank_name: str = "rank", smaller_name: str | None = None,
                    size_name: str | None = None) -> DataFrame:
    """SQL ``RANK`` of ``value`` descending within each group, NULL counted as
    the largest value, computed without a per-group window.

    ``smaller_name`` adds the number of rows in the group with a strictly
    smaller value; ``size_name`` adds the group size.
    """
    order = ([F.col(g).asc_nulls_first() for g in group]
             + [F.col(value).desc_nulls_first(), F.col(tiebreak).asc()])
    positioned, _ = with_positions(df, order, "_cw_pos")
    groups = positioned.groupBy(*group).agg(F.min("_cw_pos").alias("_cw_gfirst"),
                                            F.count(F.lit(1)).alias("_cw_gsize"))
    ties = positioned.groupBy(*group, value).agg(F.min("_cw_pos").alias("_cw_tfirst"),
                                                 F.max("_cw_pos").alias("_cw_tlast"))
    out = positioned.join(ties, [positioned[c].eqNullSafe(ties[c]) for c in [*group, value]], "inner") \
        .select(positioned["*"], ties["_cw_tfirst"], ties["_cw_tlast"])
    out = out.join(groups, [out[g].eqNullSafe(groups[g]) for g in group], "inner") \
        .select(out["*"], groups["_cw_gfirst"], groups["_cw_gsize"])
    # Larger values come first, so a tie group's first position gives its rank
    # and everything after its last position is strictly smaller.
    out = out.withColumn(rank_name, (F.col("_cw_tfirst") - F.col("_cw_gfirst") + 1).cast("int"))
    if smaller_name:
        smaller = F.col("_cw_gsize") - (F.col("_cw_tlast") - F.col("_cw_gfirst") + 1)
        out = out.withColumn(smaller_name, smaller.cast("long"))
    if size_name:
        out = out.withColumn(size_name, F.col("_cw_gsize").cast("long"))
    return out.drop("_cw_pos", "_cw_tfirst", "_cw_tlast", "_cw_gfirst", "_cw_gsize")
