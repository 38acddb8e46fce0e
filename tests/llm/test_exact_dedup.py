from __future__ import annotations

from hashlib import sha256

from cartwheel.llm.exact_dedup import copy_groups, drop_copies
from tests.llm.helpers import documents


def test_copies_differ_only_in_ascii_case(spark):
    texts = ["A cat", "a CAT", "a  cat", "É", "é", None, "", "x" * 200_000]
    got = {r["doc_id"]: r for r in copy_groups(documents(spark, texts)).collect()}
    assert {i: r["keep_id"] for i, r in got.items()} == {0: 1, 1: 1, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7}
    assert [got[i]["kept"] for i in range(8)] == [False, True, True, True, True, False, True, True]
    assert got[0]["group_size"] == 2 and got[1]["text_sha256"] == sha256(b"a cat").hexdigest()


def test_frequent_and_rare_texts_take_the_same_decision(spark):
    # With one tracked text, only the most common goes the broadcast way.
    docs = documents(spark, ["hot"] * 500 + [f"t{i % 50}" for i in range(200)])
    few = copy_groups(docs, max_frequent=1, tracked=64).collect()
    assert sorted(few) == sorted(copy_groups(docs).collect())
    assert sum(r["kept"] for r in few) == 51


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    docs = documents(spark, ["a", "a", "b"])
    assert copy_groups(docs.limit(0)).count() == 0
    clashing = docs.withColumnsRenamed({"lang": "keep_id", "source": "text_sha256"})
    assert [r["doc_id"] for r in drop_copies(clashing).orderBy("doc_id").collect()] == [1, 2]
    twice = copy_groups(docs.union(docs)).where("doc_id = 1").collect()
    assert [(r["group_size"], r["kept"]) for r in twice] == [(4, True)] * 2
