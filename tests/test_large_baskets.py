"""Very large baskets count like any other, without all their pairs being written out."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from cartwheel.operators import baskets


@pytest.mark.parametrize("min_count", [1, 3])
def test_counts_equal_a_plain_count(spark, monkeypatch, min_count):
    monkeypatch.setattr(baskets, "LARGE_BASKET", 5)
    draw = random.Random(min_count)
    shop = {order: draw.sample(range(14), draw.choice((1, 2, 3, 4, 8, 12))) for order in range(40)}
    rows = spark.createDataFrame([(o, p) for o, items in shop.items() for p in items], "order_id long, product_id long")
    expected = Counter(pair for items in shop.values() for pair in combinations(sorted(items), 2))
    got = {(r["item_a"], r["item_b"]): r["count"] for r in baskets.pair_counts(rows, min_count=min_count).collect()}
    assert got == {pair: n for pair, n in expected.items() if n >= min_count}


def test_a_basket_of_very_many_products_finishes(spark):
    # 100,000 products in one order would be five billion pairs.
    rows = (spark.range(100_000).selectExpr("0L order_id", "id product_id")
            .unionByName(spark.range(300).selectExpr("1 + id div 3 order_id", "id % 3 product_id")))
    got = sorted(tuple(r) for r in baskets.pair_counts(rows, min_count=3).collect())
    assert got == [(0, 1, 101), (0, 2, 101), (1, 2, 101)]
