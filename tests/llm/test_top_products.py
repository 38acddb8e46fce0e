from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import top_products as module
from cartwheel.llm.top_products import top_products


@pytest.mark.parametrize("bucket_rows,spread", [(8192, 1), (40, 1), (40, 50)])
def test_results_equal_brute_force(spark, monkeypatch, bucket_rows, spread):
    monkeypatch.setattr(module, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(module, "FIRST_LOOK", 50)
    rng = random.Random(spread)
    vectors = {i: [rng.randrange(-9, 10) * rng.choice([1, spread]) for _ in range(4)] for i in range(300)}
    vectors |= {300 + i: [5, 5, 5, 5] for i in range(30)} | {400: [0] * 4, 401: [1], 402: []}
    rows = [*vectors.items(), (403, None), (404, [1, None]), (None, [9])]
    got = top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, k=5)
    expected = []
    for query in (i for i in vectors if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v, strict=False)), i) for i, v in vectors.items() if i != query]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], start=1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [2, 1]), (1, [3, -1])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_products(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 5)]
    assert top_products(rows.limit(0), F.col("vec_id") == 0).count() == 0
