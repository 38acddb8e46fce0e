"""Dividing documents into shards of nearly equal bytes, copies together.

Documents with equal texts form a group that stays in one shard. Small groups
are gathered by hash into at most ``BUNDLES`` bundles; one above a ``LARGE``-th
of a shard is a bundle of its own, of which a shard can't hold more than that.
So the problem has a bounded size however many documents there are. Karmarkar-Karp differencing then
balances the bundles: the two partial divisions with the largest spread are
combined again and again, the heaviest shard of one with the lightest of the
other, until one division is left.

A group larger than a whole shard can't stay together in equal shards. It is
split by document id into ``SPLIT`` bundles of its own.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint
from cartwheel.llm.ranks import rank_within

BUNDLES = 20_000
LARGE = 250
SPLIT = 200


def balance(sizes: list[int], shards: int) -> np.ndarray:
    """A shard for each of ``sizes`` by largest differencing; shard sums are nearly equal."""
    if not sizes:
        return np.zeros(0, int)
    sums = [np.array([size] + [0] * (shards - 1), np.int64) for size in sizes]
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        down, up = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        both = sums[a][down] + sums[b][up]
        both -= both.min()
        heapq.heappush(heap, (-int(both.max()), len(sums)))
        sums.append(both)
        merges.append((a, down, b, up))
    places = {len(sums) - 1: np.arange(shards)}
    for i, (a, down, b, up) in reversed(list(enumerate(merges, start=len(sizes)))):
        place = places.pop(i)
        for part, order in ((a, down), (b, up)):
            places[part] = np.empty(shards, int)
            places[part][order] = place
    return np.array([places[i][0] for i in range(len(sizes))])


def _bundle_sizes(sized: DataFrame) -> dict[int, int]:
    return dict(sized.groupBy("_bundle").agg(F.sum("size")).collect())


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Give every document a ``shard`` and a ``slot``, its gapless place there.

    ``docs`` needs ``doc_id`` and ``text``. A document's ``size`` is its text in
    UTF-8 plus 16 bytes for its id and length. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``.

    Null texts have no bytes and form one group with the empty ones. Repeated
    rows each get a place. With fewer groups than shards some stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = checkpoint(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("_text")))

    sized = sized.withColumn("_bundle", F.pmod(F.xxhash64("_text"), F.lit(BUNDLES)))
    sizes = _bundle_sizes(sized)
    fair = sum(sizes.values()) / shards
    if crowded := [(number,) for number, size in sizes.items() if size > fair / LARGE]:
        spark = docs.sparkSession
        large = (sized.join(F.broadcast(spark.createDataFrame(crowded, "_bundle long")), "_bundle", "left_semi")
                 .groupBy("_text").agg(F.sum("size").alias("size")).where(F.col("size") > fair / LARGE)
                 .orderBy("_text").collect())
        own = spark.createDataFrame([(row["_text"], BUNDLES + i * SPLIT, SPLIT if row["size"] > fair else 1)
                                     for i, row in enumerate(large)], "_text binary, _first long, _parts long")
        part = F.col("_first") + F.pmod(F.xxhash64("doc_id"), F.col("_parts"))
        sized = sized.join(F.broadcast(own), "_text", "left").withColumn("_bundle", F.coalesce(part, "_bundle"))
        sizes = _bundle_sizes(sized)

    numbers = sorted(sizes)
    placed = balance([sizes[number] for number in numbers], shards).tolist()
    table = docs.sparkSession.createDataFrame(list(zip(numbers, placed, strict=True)), "_bundle long, shard int")
    dealt = sized.join(F.broadcast(table), "_bundle")
    return rank_within(dealt.select("doc_id", "size", "text_crc32", "shard"), "shard", "slot")[0]
