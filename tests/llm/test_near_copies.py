from __future__ import annotations

import random
from itertools import combinations

import pytest

from cartwheel.llm.components import connected_components
from cartwheel.llm.near_copies import near_copies, shared_lists
from tests.llm.helpers import documents


def brute_force(texts, words, percent):
    """Size of each set, and the smallest id that links lead to."""
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    # Made-up texts: chains of small edits around the threshold, and a passage that all share.
    rng = random.Random(words)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(9))
    shared, texts = " ".join(word() for _ in range(25)), []
    for _ in range(12):
        text = [word() for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.randrange(1, 14)):
            text[rng.randrange(len(text))] = word()
            texts.append(" ".join(text) + rng.choice(["", " " + shared]))
    texts += [None, "", " \n\t", "one", "ONE", "two words", texts[0].upper(), texts[0]]
    got = near_copies(documents(spark, texts), words, percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in got] == brute_force(texts, words, percent)


def test_edited_copies_of_one_text_equal_brute_force(spark):
    # Made-up text: each copy is close to the original, which comes last, but not always to another copy.
    rng = random.Random(9)
    original = [f"w{i}" for i in range(90)]
    texts = []
    for _ in range(60):
        copy = list(original)
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(90)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    for found in (texts, [*texts, " ".join(original)]):
        got = near_copies(documents(spark, found)).orderBy("doc_id").collect()
        assert [(r["n_shingles"], r["component_id"]) for r in got] == brute_force(found, 5, 80)


def test_lists_without_a_possible_link_are_left_out(spark):
    # Sets of 20 with 80 %: prefixes of 5 n-grams, of which the first 3 can start a link of equal sets.
    firsts = spark.createDataFrame([(0, 20, [1, 2, 3, 4, 5]), (1, 20, [6, 7, 1, 8, 5]), (2, 20, [9, 10, 11, 12, 5]),
                                    (3, 20, [13, 14, 15, 1, 16])], "doc_id long, n long, prefix array<long>")
    lists = shared_lists(firsts, 80)
    assert {(r["shingle"], r["doc_id"], r["head"]["doc_id"]) for r in lists.collect()} == {(1, 1, 0), (1, 3, 0)}
    # A window would read each list in a single task.
    assert "Window" not in lists._jdf.queryExecution().toString()


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["a b c", "a b c"]).withColumnsRenamed({"lang": "n", "source": "digest"})
    assert near_copies(docs.limit(0)).count() == 0
    assert [r["component_id"] for r in near_copies(docs).collect()] == [0, 0]


def test_long_chain_of_links(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0
