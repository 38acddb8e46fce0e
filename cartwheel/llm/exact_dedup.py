"""Exact deduplication with a separate path for texts that occur very often.

Two texts are copies when they are identical after lower-casing A-Z. The
SHA-256 digest of the lower-cased text stands for it, so only ids and digests
move between tasks.

A text that fills a large share of the table would put all its rows into one
task of an ordinary shuffle. A mergeable frequent-items sketch (Misra-Gries)
therefore names the digests that may be frequent. Their exact counts and kept
rows are aggregated map-side and broadcast; the table has at most
``max_frequent`` rows, whatever the corpus size. All other digests are
resolved with a shuffle, where the sketch's guarantee bounds each group to a
small share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint
from cartwheel.llm.text import lower_ascii


def copy_groups(docs: DataFrame, max_frequent: int = 2000, tracked: int = 65536) -> DataFrame:
    """Resolve every document to the copy that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``keep_id`` (the largest id among the
    copies), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty, and all empty texts are copies of each other.
    A row repeated with the same id is reported and counted each time. Rows
    without an id are only kept when no copy has one. An empty table gives an
    empty result.
    """
    digests = checkpoint(docs.select(
        "doc_id", F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256).alias("text_sha256")))

    candidates = (digests.agg(F.expr(f"approx_top_k(text_sha256, {max_frequent}, {tracked})").alias("top"))
                  .select(F.explode("top.item").alias("text_sha256")))
    frequent = checkpoint(digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
                          .groupBy("text_sha256")
                          .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))

    resolved = digests.join(F.broadcast(frequent), "text_sha256")
    copies = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
            .withColumns({"keep_id": F.max("doc_id").over(copies), "group_size": F.count(F.lit(1)).over(copies)}))
    return resolved.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of copies, all columns as they were."""
    losers = copy_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(losers, "doc_id", "left_anti")
