from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.repeats import find_runs, repeated_runs, summarise_runs
from tests.llm.helpers import documents


def plain_runs(words, min_length=6, min_times=4):
    """Every maximal stretch for every period, dropping those with a smaller period."""
    n, found = len(words), {}
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_times * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)), max_size=6),
       st.sampled_from([(6, 4), (1, 3), (20, 3), (2, 5)]))
def test_runs_equal_a_plain_search(parts, limits):
    words = np.array([w for part, times in parts for w in part * times], np.int64)
    assert find_runs(words, *limits) == plain_runs(words.tolist(), *limits)


def test_long_periods_and_long_texts():
    rng = np.random.default_rng(1)
    period = rng.integers(0, 3, 5000)
    words = np.concatenate([rng.integers(3, 9, 100), np.tile(period, 5), [9], np.zeros(300_000, np.int64)])
    runs = find_runs(words)
    assert (100, 25_000, 5000) in runs and (25_101, 300_000, 1) in runs


def test_documents_keep_one_period(spark):
    texts = ["a b\tc " * 4 + "end", "no repetition here", "x " * 6, "x " * 5, None, "", " \n", "a b\tc " * 4 + "end"]
    found = {r["doc_id"]: r for r in repeated_runs(documents(spark, texts)).collect()}
    assert [tuple(r) for r in found[0]["runs"]] == [(0, 12, 3)] and found[0]["collapsed"] == "a b c end"
    assert found[1]["collapsed"] == texts[1] and found[2]["collapsed"] == "x" and found[3]["runs"] == []
    assert [found[i]["collapsed"] for i in (4, 5, 6)] == ["", "", ""]
    assert found[7]["runs"] == found[0]["runs"]


def test_a_run_ends_with_its_document(spark):
    assert all(not r["runs"] for r in repeated_runs(documents(spark, ["x x x"] * 50)).collect())


def test_summary(spark):
    texts = ["a a a a a a b c b c b c b c", "none", None]
    rows = {r["doc_id"]: r for r in summarise_runs(repeated_runs(documents(spark, texts))).collect()}
    assert rows[0][1:6] == (2, 6, 8, 2, 4000)
    assert rows[0]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,8,2\n").hexdigest()
    assert rows[0]["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    assert rows[1][1:6] == rows[2][1:6] == (0, None, None, None, None)
    assert rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_empty_table_clashing_columns_and_limits(spark):
    docs = documents(spark, ["x " * 9]).withColumnsRenamed({"lang": "runs", "source": "collapsed"})
    assert repeated_runs(docs.limit(0)).count() == 0
    assert len(repeated_runs(docs).first()["runs"]) == 1
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.int64), min_times=2)
