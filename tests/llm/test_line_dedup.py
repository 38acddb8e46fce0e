from __future__ import annotations

import random
import time
from collections import Counter

from cartwheel.llm import line_dedup
from cartwheel.llm.line_dedup import drop_common_lines
from tests.llm.helpers import documents


def test_shared_lines_go_from_every_document(spark):
    texts = [f"own {i}\n Menu \n\nend {i}" for i in range(3)] + ["MENU\nmenu", "menus", None, ""]
    kept = drop_common_lines(documents(spark, texts), min_docs=4)
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in kept.collect()}
    assert got[0] == ("own 0\n\nend 0", 4, 1)
    assert got[3] == ("", 2, 2)
    assert got[4] == ("menus", 1, 0) and got[5] == got[6] == ("", 1, 0)


def test_counts_add_up_over_batches_and_levels(spark):
    docs = documents(spark, [f"{i}\ncommon\npair {i // 2}" for i in range(40)])
    one = drop_common_lines(docs, min_docs=40, batches=1)
    many = drop_common_lines(docs, min_docs=40, batches=7)
    assert sorted(one.collect()) == sorted(many.collect())
    assert {r["n_dropped"] for r in many.collect()} == {1}
    assert {r["n_dropped"] for r in drop_common_lines(docs, min_docs=41, batches=7).collect()} == {0}


def test_one_document_can_keep_the_line(spark):
    kept = drop_common_lines(documents(spark, ["same\nlines"] * 12), keep_one=True).collect()
    assert sorted(r["text"] for r in kept) == [""] * 11 + ["same\nlines"]


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["a"]).withColumnsRenamed({"lang": "n_lines", "source": "key"})
    assert drop_common_lines(docs.limit(0)).count() == 0
    assert drop_common_lines(docs).first()["n_lines"] == 1


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT", 3)
    draw = random.Random(0)
    texts = ["\n".join(draw.choice(["", " a", "A", "b\t", "C c", "d", "é", str(draw.random())])
                       for _ in range(draw.randint(0, 8))) for _ in range(60)]
    held = Counter(key for text in texts for key in {line.strip(" \t").lower() for line in text.split("\n")} if key)
    expected = ["\n".join(line for line in text.split("\n") if held[line.strip(" \t").lower()] < 14) for text in texts]
    assert len([n for n in held.values() if n >= 14]) > 3
    kept = drop_common_lines(documents(spark, texts), min_docs=14).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == expected


def test_time_grows_with_the_lines(spark):
    def seconds(lines):
        texts = ["common\n" + "\n".join(f"line {i} of {n}" for i in range(lines)) for n in range(2)]
        start = time.monotonic()
        assert {r["n_dropped"] for r in drop_common_lines(documents(spark, texts), min_docs=2).collect()} == {1}
        return time.monotonic() - start

    seconds(10)
    assert seconds(60_000) < seconds(10) + 15
