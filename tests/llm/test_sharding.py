from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.sharding import BUNDLES, assign_shards, balance
from tests.llm.helpers import documents


def test_differencing_balances_sizes():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(sum(s for s, place in zip(sizes, balance(sizes, 2), strict=True) if place == i) for i in (0, 1)) == [14, 16]
    assert len(balance([], 3)) == 0 and balance([5], 3)[0] in (0, 1, 2)


def test_shards_hold_equal_bytes_and_whole_groups(spark):
    texts = [f"{i} " * (i % 90) for i in range(1500)] + ["copy " * 20] * 30 + [None, "", "é"]
    rows = assign_shards(documents(spark, texts), 7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    shards, groups = defaultdict(list), defaultdict(set)
    for row in rows:
        shards[row["shard"]].append(row)
        groups[texts[row["doc_id"]] or ""].add(row["shard"])
        assert row["size"] == len((texts[row["doc_id"]] or "").encode()) + 16
    sizes = [sum(r["size"] for r in shard) for shard in shards.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 16
    assert all(len(places) == 1 for places in groups.values())
    assert all(sorted(r["slot"] for r in shard) == list(range(len(shard))) for shard in shards.values())


def test_a_group_above_a_shard_is_split(spark):
    rows = assign_shards(documents(spark, ["hot"] * 3000 + ["b", "c"]), 4).collect()
    counts = [sum(r["shard"] == i for r in rows) for i in range(4)]
    assert max(counts) - min(counts) < 60


def test_empty_table(spark):
    docs = documents(spark, ["a"]).withColumnsRenamed({"lang": "shard", "source": "slot"})
    assert assign_shards(docs.limit(0), 4).count() == 0
    assert assign_shards(docs, 4).first()["slot"] == 0


def test_large_groups_of_equal_hash_are_dealt_apart(spark):
    bundle = F.pmod(F.xxhash64(F.unhex(F.md5(F.col("id").cast("string").cast("binary")))), F.lit(BUNDLES))
    first, second = (spark.range(5000).groupBy(bundle.alias("b")).agg(F.sort_array(F.collect_list("id")).alias("ids"))
                     .where(F.size("ids") > 1).orderBy("b").first()["ids"][:2])
    texts = [str(first)] * 150 + [str(second)] * 150 + [f"small {i}" for i in range(700)]
    rows = assign_shards(documents(spark, texts), 4).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == i) for i in range(4)]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)


@pytest.mark.parametrize("seed", range(20))
def test_differencing_comes_close_to_the_best_division(seed):
    draw = random.Random(seed)
    sizes, shards = [draw.randint(1, 50) for _ in range(draw.randint(3, 8))], draw.choice((2, 3))

    def largest(places):
        return max(sum(s for s, place in zip(sizes, places, strict=True) if place == i) for i in range(shards))

    best = min(map(largest, product(range(shards), repeat=len(sizes))))
    assert best <= largest(balance(sizes, shards).tolist()) <= best * 7 / 6 + 1
