from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm.bpe import decode, encode
from cartwheel.llm.jobs import tokenizer_path
from cartwheel.llm.packing import pack, pack_documents, plan_sequences
from tests.llm.helpers import documents

# Made-up texts with special tokens, contractions, other alphabets and odd blanks.
TEXTS = ["It's 's a CAT, isn't it?", "x<|endoftext|>y", "ΑΣ İstanbul é e\u0301", "日本語　テスト!!", "a\x1cb\x85c\x00", None, "",
         " \n", "12 34a5", "word " * 30_000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_ids_and_text_equal_the_library(spark, tokenizer):
    encoded = encode(documents(spark, TEXTS), tokenizer_path(), decoded=True)
    for row in decode(encoded.withColumnRenamed("decoded", "same"), tokenizer_path()).collect():
        ids = tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == row["same"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_every_token_has_one_place(spark, tokenizer):
    placed = pack_documents(documents(spark, TEXTS), tokenizer_path(), capacity=100, end_id=1).collect()
    sequences = defaultdict(list)
    for row in placed:
        ids = tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        own = np.array(ids[row["start"]:row["start"] + row["length"]], "<u4")
        assert row["start"] == 100 * row["piece"] and crc32(own.tobytes()) == row["ids_crc32"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 100
    assert pack_documents(documents(spark, TEXTS).limit(0), tokenizer_path()).count() == 0


def test_clashing_columns_and_equal_lengths(spark):
    pieces = spark.range(1000, numPartitions=5).selectExpr("id", "7L as length", "'x' as offset", "1 as n")
    placed = pack(pieces, 21).collect()
    assert Counter(Counter(r["sequence_id"] for r in placed).values()) == {3: 333, 1: 1}


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_near_the_bound(seed):
    rng = random.Random(seed)
    numbers = Counter(min(512, int(rng.lognormvariate(4, 1)) + 1) for _ in range(rng.choice([0, 3, 400, 20_000])))
    plan = plan_sequences(dict(numbers), 512)
    filled, placed = Counter(), Counter()
    for length, rank, number, first, offset in sorted(plan.places, key=lambda place: place[4]):
        placed[length] += number
        for sequence in range(first, first + number):
            assert filled[sequence] == offset
            filled[sequence] += length
    assert placed == numbers and max(filled.values(), default=0) <= 512
    assert plan.sequences <= 1.02 * sum(filled.values()) / 512 + 2
