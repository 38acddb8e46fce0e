"""Exact search for the vectors with the largest inner products.

Candidates are sorted into buckets by length. An inner product is at most the
product of both lengths, so a first look at the longest vectors gives each
query a score that its results must reach, and whole buckets of short vectors
drop out. In each remaining bucket, that score over both lengths is the least
cosine a candidate needs. If it is high, candidates are pruned by the query's
largest coordinate, which a similar direction must nearly share; else by their
length. The products of all candidates left are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint

BUCKET_ROWS = 8192
QUERY_ROWS = 4096
FIRST_LOOK = 1024

#: From this cosine on, one coordinate tells more than the length.
STEEP = 0.5


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    width = max(width, int(vectors.str.len().max() or 0))
    if (vectors.str.len() == width).all():
        return np.array(vectors.to_list(), np.int64).reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles hold them exactly while they stay below 2^53."""
    bound = float(np.abs(rows).max(initial=0)) * float(np.abs(query).max(initial=0)) * rows.shape[1]
    if bound < 2 ** 53:
        return (rows.astype(float) @ query.astype(float)).astype(np.int64)
    return rows @ query


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, ties to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _search(key: tuple, found: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of one bucket for each of a block of queries."""
    if found.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    found = found.sort_values("length", ascending=False)
    width = int(max(found["vector"].str.len().max(), queries["vector"].str.len().max()))
    rows, wanted = _matrix(found["vector"], width), _matrix(queries["vector"], width)
    ids, lengths = found["vec_id"].to_numpy(), found["length"].to_numpy()
    units = rows / np.maximum(lengths, 1e-9)[:, None]
    exact = rows.astype(float) if np.abs(rows).max(initial=0) * np.abs(wanted).max(initial=0) * width < 2 ** 53 else rows
    out = []
    for query_id, query, length, least in zip(
            queries["vec_id"], wanted, queries["length"], queries["least"], strict=True):
        cosine = least / max(length * lengths[0], 1e-9) if least > 0 else -1.0
        if cosine > 1 + 1e-9:
            continue
        if cosine >= STEEP:
            axis = np.abs(query).argmax()
            angle, width_of_cone = np.arccos(np.clip(query[axis] / length, -1, 1)), np.arccos(min(cosine, 1.0))
            low, high = np.cos(min(np.pi, angle + width_of_cone)), np.cos(max(0.0, angle - width_of_cone))
            keep = np.flatnonzero((units[:, axis] >= low - 1e-9) & (units[:, axis] <= high + 1e-9))
        else:
            keep = np.arange(np.searchsorted(-lengths, -least / length + 1e-6, "right") if least > 0 else len(ids))
        keep = keep[ids[keep] != query_id]
        scores = (exact[keep] @ query.astype(exact.dtype)).astype(np.int64)
        best = _best(ids[keep], scores, k)
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[keep][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (array of bigint); ``is_query`` is
    a condition that picks the queries among them. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; all other vectors if fewer than k.

    Ties go to the smaller id. Rows without an id, a vector or one of its
    components take no part. A vector is never a result of its own id.
    Shorter vectors count as filled up with zeros. Scores must fit a bigint.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
                          & ~F.exists("vector", lambda x: x.isNull())).select("vec_id", "vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    whole = whole.withColumn("length", length)
    buckets = max(1, -(-whole.count() // BUCKET_ROWS))
    sorted_rows = checkpoint(whole.repartitionByRange(buckets, F.desc("length"), "vec_id")
                             .withColumn("bucket", F.spark_partition_id()))
    queries = sorted_rows.where(is_query)

    spans = {row["bucket"]: row["longest"] for row in
             sorted_rows.groupBy("bucket").agg(F.max("length").alias("longest")).collect()}
    longest = sorted_rows.orderBy(F.desc("length"), "vec_id").limit(FIRST_LOOK).toArrow().to_pandas()
    shared = vectors.sparkSession.sparkContext.broadcast((longest, np.array(list(spans)), np.array(list(spans.values()))))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def visits(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every bucket that may hold results of a query, with the score to reach."""
        first, numbers, reach = shared.value
        for part in parts:
            if part.empty:
                continue
            width = int(max(first["vector"].str.len().max(), part["vector"].str.len().max()))
            rows, least = _matrix(first["vector"], width), []
            for query_id, query in zip(part["vec_id"], _matrix(part["vector"], width), strict=True):
                scores = _products(rows, query)[first["vec_id"].to_numpy() != query_id]
                least.append(float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf)
            part = part.assign(least=least)
            part["bucket"] = [numbers[(reach * size * (1 + 1e-9) >= low) | (low <= 0)].tolist()
                              for size, low in zip(part["length"], least, strict=True)]
            yield part.explode("bucket").dropna(subset=["bucket"]).astype({"bucket": int})

    visited = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).select(
        "vec_id", "vector", "length", "block", "bucket").mapInPandas(
        visits, "vec_id long, vector array<long>, length double, block int, bucket int, least double")
    offered = sorted_rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = offered.groupBy("bucket", "block").cogroup(visited.groupBy("bucket", "block")).applyInPandas(
        lambda key, rows, asked: _search(key, rows, asked, k), "query_id long, vec_id long, score long")
    return best_per_query(found, k)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest ``score`` of each ``query_id``, ranked; ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
