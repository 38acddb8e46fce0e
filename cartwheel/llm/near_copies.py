"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a
threshold. Then, if both sets are sorted by one global order of all n-grams,
they share one among the first few. This holds for every order, so candidates
come from one order and must also share such a prefix under several others
before their whole sets are compared.

All orders put n-grams that many documents hold last. Passages quoted
everywhere then hardly ever make candidates.

Documents are wanted by group, so a large group isn't expanded into all its
pairs. In each list of documents that share a prefix n-gram, all are first
compared with the least changed one. What hangs together after that needs no further
look; only documents still apart from the list's first are compared with the
other members. So every pair that could join two groups is tested.

Of two sets that link, the smaller one has the first n-gram they share within
an even shorter prefix. Lists in which no document has it there are left out.

Edited copies of one text share lists without being similar enough. Each set
therefore has a small bitmap in which every n-gram flips one bit. Two bitmaps
differ in no more bits than their sets differ in n-grams, so most such pairs
end at this comparison and none that links is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint
from cartwheel.llm.components import connected_components

#: A task reports n-grams that this many documents of one of its batches hold.
REPEATS = 4

#: Longest table of common n-grams; others count as rare, which only costs time.
MOST_COMMON = 1 << 18

#: Under the first order, documents are listed by their prefix. Under the others, so many
#: times its length is compared: the more, the more n-grams two similar sets must share there.
OTHER_ORDERS = (2, 1)

#: Bits of the map that bounds how much two sets differ, a multiple of 64.
PARITY = 256

#: Bits of the map that marks documents whose whole sets are wanted.
MARKS = 1 << 27

FOLD = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that sums and orders of them behave randomly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.full((1 << bits) - 1, base, np.uint64))).cumprod(dtype=np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words.

    Words are separated by blanks (space, tab to carriage return) and A-Z
    lower-cased. A shorter text counts as one run; without words there is none.
    """
    data = np.frombuffer(b" " + (text or "").encode().translate(FOLD) + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    bits = max(16, int(len(data)).bit_length())
    # A polynomial over the bytes, summed once for the text, gives every word's hash by subtraction.
    sums = np.concatenate(([np.uint64(0)], (_BYTE[data] * _powers(_BASE, bits)[:len(data)]).cumsum(dtype=np.uint64)))
    word = _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts])
    size = min(words, len(word))
    run = np.zeros(len(word) - size + 1, np.uint64)
    for i in range(size):
        run = _mix(run * np.uint64(_BASE) + word[i:len(word) - size + 1 + i])
    return np.unique(run)


def _prefix_length(n: Column, percent: int) -> Column:
    """How many first n-grams of a set hold one of any set it links with."""
    return n - F.ceil(n * percent / F.lit(100) - 1e-9) + 1


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Least overlap with which sets of sizes a and b link."""
    return F.ceil((a + b) * percent / F.lit(100 + percent) - 1e-9)


def survey(docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Size and digest of every document's set, and the corpus's most frequent shingles.

    Returns ``doc_id``, ``n`` and ``digest``, then the frequent shingles in
    sorted order and their counts.
    """
    def sizes_and_repeats(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [shingles(text, words) for text in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "n": [len(own) for own in found],
                                "digest": [_digest(own) for own in found], "shingle": None})
            values, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= REPEATS
            yield pd.DataFrame({"doc_id": None, "n": counts[often], "digest": None,
                                "shingle": values[often].view(np.int64)})

    found = checkpoint(docs.select("doc_id", "text").mapInPandas(
        sizes_and_repeats, "doc_id long, n long, digest binary, shingle long"))
    top = (found.where("digest is null").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow())
    values, counts = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(values)
    return found.where("digest is not null").drop("shingle"), values[order], counts[order]


def _digest(own: np.ndarray) -> bytes:
    return np.array([own.sum(dtype=np.uint64), _mix(own).sum(dtype=np.uint64)]).tobytes()


def prefixes(docs: DataFrame, words: int, percent: int, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """One row per distinct set: its smallest ``doc_id``, ``n`` and its prefix under each order.

    ``prefix`` has whole shingles. ``others`` has the distinct 16-bit ends of
    the first ones under each other order, enough to count what two sets share.
    ``parity`` tells for each of ``PARITY`` classes whether the set has an odd
    number of shingles there.
    """
    shared = docs.sparkSession.sparkContext.broadcast((common, counts))

    def first(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, counts = shared.value
        ranks = np.log2(np.maximum(counts, 1)).astype(np.uint64) + np.uint64(1)
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                own = shingles(text, words)
                if not len(own):
                    continue
                rank = np.zeros(len(own), np.uint64)
                if len(common):
                    place = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    rank = np.where(common[place] == own, ranks[place], rank)
                length = len(own) - -(-percent * len(own) // 100) + 1
                orders = []
                for i, times in enumerate((1, *OTHER_ORDERS)):
                    key = (rank << np.uint64(58)) | (_mix(own ^ np.uint64(i * _BASE % (1 << 64))) >> np.uint64(6))
                    orders.append(own[np.argsort(key)[:times * length]].view(np.int64))
                odd = np.bincount((own % np.uint64(PARITY)).astype(np.int64), minlength=PARITY) % 2 == 1
                rows.append((doc_id, len(own), _digest(own), orders[0],
                             [np.unique(o.astype(np.int16)) for o in orders[1:]], np.packbits(odd).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "prefix", "others", "parity"])

    found = docs.select("doc_id", "text").mapInPandas(
        first, "doc_id long, n long, digest binary, prefix array<long>, others array<array<smallint>>, parity array<long>")
    row = F.struct("doc_id", "n", "prefix", "others", "parity")
    return found.groupBy("digest").agg(F.min_by(row, "doc_id").alias("first")).select("first.*")


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and all ``shingles`` of the documents in ``wanted``, and of a few more.

    The wanted ids are marked in a bitmap of fixed size, so the texts are
    filtered where they are read instead of being shuffled for a join.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    marked = np.zeros(MARKS // 8, np.uint8)
    for row in (wanted.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator()):
        bits = np.frombuffer(row["bits"], np.uint8)
        marked[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
    shared = docs.sparkSession.sparkContext.broadcast(marked)

    def sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = shared.value
        for part in parts:
            place = part["bit"].to_numpy() - 1
            part = part[(marked[place >> 3] >> (place & 7)) & 1 == 1]
            own = [shingles(text, words).view(np.int64) for text in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "shingles": pd.Series(own, dtype=object)})

    return docs.select("doc_id", "text", bit.alias("bit")).mapInPandas(sets, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that link: prefixes under the other orders first, then whole sets.

    Of two sets that link, each has only so many n-grams that the other lacks.
    All others among its first ones are also among the first of the other set.
    """
    def side(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    pairs = pairs.join(side(firsts, "a", "n", "others"), "a").join(side(firsts, "b", "n", "others"), "b")
    n_a, n_b = F.col("n_a"), F.col("n_b")
    lacking = n_a + n_b - 2 * _needed(n_a, n_b, percent)
    for i, times in enumerate(OTHER_ORDERS):
        own_a, own_b = F.col("others_a")[i], F.col("others_b")[i]
        length_a, length_b = (F.least(n, times * _prefix_length(n, percent)) for n in (n_a, n_b))
        # Two n-grams with the same 16 bits count once, in both sets.
        merged = F.least(length_a - F.size(own_a), length_b - F.size(own_b))
        least = F.greatest(F.lit(1), F.least(length_a, length_b) - lacking - merged)
        pairs = pairs.where(F.size(F.array_intersect(own_a, own_b)) >= least)
    pairs = checkpoint(pairs.select("a", "b"))
    sets = checkpoint(_whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words))
    both = pairs.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(overlap >= _needed(F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b")


def _linkable(rows: DataFrame, percent: int) -> DataFrame:
    """Rows whose n-gram can be the first that the set shares with one of its size or larger."""
    return rows.where(F.col("n") - F.col("at") >= _needed(F.col("n"), F.col("n"), percent))


def shared_lists(firsts: DataFrame, percent: int) -> DataFrame:
    """Who shares a prefix n-gram with whom: ``shingle``, ``doc_id``, ``n``, ``at`` and the list's ``head``.

    The head is a set that could link with one of its size or larger there, the
    one with the fewest rarer n-grams. Each changed word of a copy makes some, so
    this is the least changed copy, which the others resemble most. It has no row
    of its own, so an n-gram of one set has none.
    """
    listed = firsts.select("doc_id", "n", F.posexplode("prefix").alias("at", "shingle"))
    heads = _linkable(listed, percent).groupBy("shingle").agg(
        F.min_by(F.struct("doc_id", "n", "at"), F.struct("at", "doc_id")).alias("head"))
    return listed.join(heads, "shingle").where(F.col("doc_id") != F.col("head.doc_id"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets are similar by at least ``percent``.

    ``docs`` needs a unique ``doc_id`` and ``text``. Returns one row per
    document: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words) and
    ``component_id``, the smallest id that links lead to, its own included.

    Null, empty and blank texts have no n-grams and stay alone. A text of fewer
    words is one run. Links are exact but for collisions of 64-bit hashes.
    """
    sized, common, counts = survey(docs, words)
    # Equal sets need no search; the smallest id stands for them.
    firsts = checkpoint(prefixes(docs, words, percent, common, counts))

    shared = checkpoint(shared_lists(firsts, percent))

    def possible(a: str, b: str) -> Column:
        """Whether two sets can still link if this is the first n-gram they share."""
        size_a, size_b = F.col(f"{a}n"), F.col(f"{b}n")
        return F.least(size_a - F.col(f"{a}at"), size_b - F.col(f"{b}at")) >= _needed(size_a, size_b, percent)

    pairs = shared.where(possible("", "head.")).select(
        F.least("head.doc_id", "doc_id").alias("a"), F.greatest("head.doc_id", "doc_id").alias("b")).distinct()
    links = checkpoint(_verified(pairs, firsts, docs, words, percent))
    roots = connected_components(links)

    def rooted(rows: DataFrame, column: str, name: str) -> DataFrame:
        found = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
        return rows.join(found, column, "left").withColumn(name, F.coalesce("_root", column)).drop("_root")

    members = rooted(shared.withColumn("head_id", F.col("head.doc_id")).drop("head"), "doc_id", "root")
    members = rooted(members, "head_id", "head_root").drop("head_id")
    members = checkpoint(members.join(firsts.select("doc_id", "parity"), "doc_id"))
    apart = members.where(F.col("root") != F.col("head_root"))

    def across(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Pairs of different groups whose smaller set comes from the first table."""
        smaller = _linkable(smaller, percent).select(
            "shingle", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "n", "at", "root", "parity")])
        both = F.col("x_n") + F.col("n")
        differing = sum(F.bit_count(F.col("x_parity")[i].bitwiseXOR(F.col("parity")[i])) for i in range(PARITY // 64))
        return (smaller.join(larger, "shingle")
                .where((F.col("x_n") <= F.col("n")) & (F.col("x_root") != F.col("root")) & possible("x_", "")
                       & (differing <= both - 2 * _needed(F.col("x_n"), F.col("n"), percent)))
                .select(F.least("x_doc_id", "doc_id").alias("a"), F.greatest("x_doc_id", "doc_id").alias("b")))

    pairs = across(apart, members).unionByName(across(members, apart)).distinct()
    links = links.unionByName(_verified(pairs, firsts, docs, words, percent))

    roots = connected_components(links)
    sets = sized.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    named = rooted(sets, "first_id", "component_id").drop("first_id")
    return sized.join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
