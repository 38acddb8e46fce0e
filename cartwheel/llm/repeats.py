"""Stretches of text that repeat the same words again and again.

A run is a stretch with a period: words that many places apart are identical.
Runs come from broken templates, stuck generators and copied menus, and a model
that reads them learns to loop.

Runs are found by seed and extend. A run of period q agrees with itself over
all but its last q words, so any sequence of that many words in it occurs again
q words later. The sequences ("grams") of the smallest such overlap are
indexed. Each place is paired with the next occurrence of its gram in the same
document; the first pair of a run is extended as far as the words agree, and a
table of the furthest place covered at each distance skips the run's other
pairs. Long periods guarantee long overlaps, so periods are searched in classes
of about threefold length, each with grams at least as long as its periods. The
next occurrence is then always exactly one period away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")

#: Documents are searched together up to this many words.
BLOCK_WORDS = 200_000


def guaranteed_overlap(shortest_period: int, min_length: int, min_times: int) -> int:
    """The least number of words over which a run agrees with itself one period
    later, among all runs of at least this period."""
    last = max(shortest_period, -(-min_length // min_times))
    return min(max(min_length - q, (min_times - 1) * q) for q in range(shortest_period, last + 1))


def _repeated(keys: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number equal keys alike. Returns the numbers by place (-1 where a key
    occurs only once) and the places of the others."""
    _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[number] > 1
    numbers = np.full(n, -1, np.int64)
    numbers[places[again]] = number[again]
    return numbers, places[again]


def _agreement(words: np.ndarray, first: int, second: int) -> int:
    """How many words from ``first`` on equal those from ``second`` on."""
    length, block = 0, 16
    while second + length < len(words):
        ahead = words[second + length:second + length + block]
        differ = words[first + length:first + length + len(ahead)] != ahead
        if differ.any():
            return length + int(differ.argmax())
        length += len(ahead)
        block *= 2
    return length


def find_runs(words: np.ndarray, min_length: int = 6, min_times: int = 4) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of word numbers.

    A run has at least ``min_length`` words and ``min_times`` (3 or more) times
    its smallest period, and can't be extended on either side.
    """
    if min_times < 3:
        raise ValueError(f"min_times must be at least 3, not {min_times}")
    n, runs = len(words), []
    numbers, places = _repeated(words, np.arange(n), n)
    gram, searched = 1, 0
    while len(places):
        overlap = guaranteed_overlap(searched + 1, min_length, min_times)
        while gram < overlap and len(places):
            longer = min(2 * gram, overlap)
            places = places[places + longer - gram < n]
            second = numbers[places + longer - gram]
            places, second = places[second >= 0], second[second >= 0]
            numbers, places = _repeated(numbers[places] * n + second, places, n)
            gram = longer
        order = np.argsort(numbers[places], kind="stable")
        here, after = places[order[:-1]], places[order[1:]]
        distance = after - here
        pairs = (numbers[here] == numbers[after]) & (distance > searched) & (distance <= overlap)
        covered: dict[int, int] = {}
        for start, period in sorted(zip(here[pairs].tolist(), distance[pairs].tolist(), strict=True)):
            if start < covered.get(period, 0):
                continue
            agreed = _agreement(words, start, start + period)
            covered[period] = start + agreed
            if agreed + period >= max(min_length, min_times * period):
                runs.append((start, agreed + period, period))
        searched = overlap
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _blocks(texts: pd.Series) -> Iterator[list[list[str]]]:
    """The words of each text, in blocks of texts."""
    block, size = [], 0
    for text in texts:
        block.append(WORD.findall(text or ""))
        size += len(block[-1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _runs_of_block(texts: list[list[str]], min_length: int, min_times: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text. Words of different texts get different numbers."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(words) for words in texts], np.int64)
    if not sizes.sum():
        return found
    numbers, vocabulary = pd.factorize(np.array([word for words in texts for word in words], object))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(texts)), sizes)
    for start, length, period in find_runs(text * len(vocabulary) + numbers, min_length, min_times):
        found[text[start]].append((start - int(starts[text[start]]), length, period))
    return found


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, with only the first period of each run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [word for word, kept in zip(words, keep.tolist(), strict=True) if kept]
    return " ".join(words)


def repeated_runs(docs: DataFrame, min_length: int = 6, min_times: int = 4) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a column ``text``.

    ``runs`` lists each run's ``start`` (number of its first word, from 0),
    ``length`` and ``period`` in words, by start and then period. ``collapsed``
    is the text without the repetitions, its words joined by one space. Words
    are separated by ASCII white space. A null or blank text has no run and
    collapses to the empty text. Rows don't influence each other, and input
    columns of the two names are replaced.
    """
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for block in _blocks(texts):
            for words, runs in zip(block, _runs_of_block(block, min_length, min_times), strict=True):
                start, length, period = zip(*runs, strict=True) if runs else ((), (), ())
                rows.append((list(start), list(length), list(period), collapse(words, runs)))
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    found = docs.drop("runs", "collapsed").withColumn("_found", search(F.col("text")))
    runs = F.arrays_zip("_found.start", "_found.length", "_found.period")
    return found.withColumns({
        "runs": runs.cast("array<struct<start: long, length: long, period: long>>"),
        "collapsed": F.col("_found.collapsed")}).drop("_found")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per document of ``repeated_runs``: its number of runs, the
    longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period. Its
    columns are null without a run. ``exponent_milli`` says how often its period
    fits into it, in thousandths rounded down.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_longest"),
                        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", (-F.col("_longest.col2")).alias("start"), F.col("_longest.length").alias("length"),
                (-F.col("_longest.col3")).alias("period"),
                F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"),
                "runs_sha256", "collapsed_sha256")
