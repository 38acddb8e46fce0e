"""Key checks look closely only where neighbouring keys repeat or lack a parent."""

from __future__ import annotations

from cartwheel.operators import quality


def test_only_suspicious_keys_are_counted(spark):
    parents = spark.createDataFrame([(k,) for k in (*range(-70, 300), 130, None, None)], "id long")
    children = spark.createDataFrame([(k,) for k in (-70, -1, 5, 5, 299, 1000, 1000, None)], "parent int")
    narrowed = quality.suspicious_keys({"p": parents, "c": children}, [("p", "id")], [("c", "parent", "p", "id")])
    kept = [r[0] for r in narrowed("p", "id").collect()]
    assert sorted(k for k in kept if k is not None) == sorted([*range(128, 192), 130]) and kept.count(None) == 2
    assert sorted(r[0] or 0 for r in narrowed("c", "parent").collect()) == [0, 1000, 1000]
    assert [tuple(r) for r in quality.duplicate_values(narrowed("p", "id"), "id").collect()] == [(130, 2)]
