from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cartwheel.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Every beginning with its members, from a dict of turn lists."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = []
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        rows.append((
            inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), len(children),
            sum(not any(len(o) == len(b) + 1 and o[:-1] == b for o in below) for b in below),
            sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows, key=lambda r: (r[1], r[0]))


def table(spark, conversations):
    return spark.createDataFrame([(conv, i, *turn) for conv, turns in conversations.items()
                                  for i, turn in enumerate(turns)], TURNS)


def nodes(spark, conversations):
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    return sorted(map(tuple, trie.prefix_trie(table(spark, conversations), ids).collect()), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("shard_rows", [1, 30, 10**6])
def test_nodes_equal_a_plain_count(spark, monkeypatch, shard_rows):
    # Turns made up for the test, with few different texts so that many beginnings are shared.
    draw = random.Random(shard_rows)
    conversations = {conv: [(draw.choice("ua"), "é" * draw.randint(0, 2)) for _ in range(draw.randint(0, 5))]
                     for conv in draw.sample(range(1000), 120)}
    conversations |= {2000 + i: [("u", "hello")] * 3 for i in range(50)}
    monkeypatch.setattr(trie, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(trie, "ID_CHUNK", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        assert nodes(spark, conversations) == plain_trie(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_conversations(spark):
    conversations = {1: [("u", str(i)) for i in range(3000)], 2: [("u", str(i)) for i in range(2000)], 3: []}
    got = nodes(spark, conversations)
    assert len(got) == 3001 and got[0][:6] == (1, 0, None, 3, 1, 1)
    assert got[0][6] == sum(len(str(i)) for i in range(2000))


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, 5, "u", None, 0), (1, None, None, "first", 0), (None, 1, "u", "x", 0),
                                  (2, 1, "", "first", 0), (2, 1, "", "first", 0)], TURNS + ", depth int")
    got = {(r["conv_id"], r["depth"]): r for r in trie.prefix_trie(rows).collect()}
    assert set(got) == {(1, 0), (1, 1), (1, 2), (2, 2)}
    assert got[1, 1]["n_convs"] == 2 and got[1, 0]["saved_bytes"] == 5
    assert trie.prefix_trie(rows.limit(0)).count() == 0
