"""Packing tokenised documents into as few training sequences as possible.

Only the number of pieces of each length matters for the packing, and there are
no more lengths than tokens in a sequence. So Spark counts the lengths, a plan
is computed from the counts, and Spark gives every piece its place in the plan.

The plan follows the linear grouping scheme for bin packing. Long pieces are
sorted and cut into a few groups of equal number, and each length is rounded up
to the longest of its group. For so few sizes, the best mix of patterns (how
many pieces of each size share a sequence) is found by linear programming with
column generation. Real lengths then replace the rounded ones, and short pieces
fill the gaps, each into the fullest sequence that still takes it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.bpe import share_tokenizer, worker_encoder
from cartwheel.llm.ranks import rank_within


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Encode whole texts, add ``end_id`` and cut what is longer than a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of
    the ids as little-endian 32-bit integers). Null and empty texts give one
    piece that holds only ``end_id``.
    """
    tokenizer = share_tokenizer(docs, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer.value)
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                ids = encoder.encode(text) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(own) // 4, crc32(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_pattern(sizes: list[int], values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest value that fits (knapsack, one more piece a round)."""
    best = np.zeros(capacity + 1)
    picks: list[np.ndarray] = []
    for _ in range(capacity // min(sizes)):
        more, pick = best.copy(), np.full(capacity + 1, -1)
        for i, size in enumerate(sizes):
            with_it = best[:-size] + values[i]
            better = with_it > more[size:] + 1e-12
            more[size:][better], pick[size:][better] = with_it[better], i
        picks.append(pick)
        best = more
    pattern, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            pattern[pick[room]] += 1
            room -= sizes[pick[room]]
    return float(best[capacity]), pattern


def best_patterns(sizes: list[int], numbers: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, for ``numbers`` pieces of few ``sizes``.

    Solves the relaxed problem and rounds it down; at most one sequence a size
    is left for the caller to pack.
    """
    patterns = np.diag([float(capacity // size) for size in sizes])
    wanted = np.array(numbers, float)
    for _ in range(50 * len(sizes)):
        value, new = _best_pattern(sizes, np.linalg.solve(patterns.T, np.ones(len(sizes))), capacity)
        if value < 1 + 1e-7:
            break
        use, change = np.linalg.solve(patterns, wanted), np.linalg.solve(patterns, new)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        patterns[:, ratio.argmin()] = new
    use = np.floor(np.linalg.solve(patterns, wanted) + 1e-6).astype(int)
    return [(pattern.astype(int), n) for pattern, n in zip(patterns.T, use, strict=True) if n > 0]


class Plan:
    """Runs of sequences that hold the same lengths, open for more."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.by_gap: dict[int, list[tuple[int, int]]] = defaultdict(list)  # (first sequence, number)
        self.taken: dict[int, int] = defaultdict(int)  # pieces of each length that have a place
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, number, first sequence, offset

    def put(self, length: int, first: int, number: int, gap: int) -> None:
        """One more piece into each of ``number`` sequences from ``first``, which have ``gap`` left."""
        self.places.append((length, self.taken[length], number, first, self.capacity - gap))
        self.taken[length] += number

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def best_fit(self, length: int, number: int) -> None:
        """Place pieces one by one where the least room is left, whole runs at a time."""
        for gap in sorted(g for g in self.by_gap if g >= length):
            while number and self.by_gap[gap]:
                number = self._fill(length, number, gap, *self.by_gap[gap].pop())
            if not self.by_gap[gap]:
                del self.by_gap[gap]
        if number:
            needed = -(-number // (self.capacity // length))
            self._fill(length, number, self.capacity, self.open(needed), needed)

    def _fill(self, length: int, number: int, gap: int, first: int, run: int) -> int:
        each = gap // length
        full = min(run, number // each)
        for parts, at, sequences in ((each, first, full), (number - full * each, first + full, int(full < run))):
            parts = min(parts, each)
            if sequences and parts:
                for i in range(parts):
                    self.put(length, at, sequences, gap - i * length)
                self.by_gap[gap - parts * length].append((at, sequences))
                number -= parts * sequences
                run -= sequences
                first = at + sequences
        if run:
            self.by_gap[gap].append((first, run))
        return number


def plan_sequences(numbers: dict[int, int], capacity: int, groups: int = 24,
                   long_shares: tuple[float, ...] = (0.125, 0.25, 0.5)) -> Plan:
    """Plan the packing of ``numbers[length]`` pieces in as few sequences as possible.

    Which pieces count as long is tried for each of ``long_shares``, as a share
    of a sequence. The work depends on ``capacity`` and ``groups``, not on the
    number of pieces.
    """
    return min((_plan(numbers, capacity, groups, share) for share in long_shares), key=lambda plan: plan.sequences)


def _plan(numbers: dict[int, int], capacity: int, groups: int, long_share: float) -> Plan:
    """Linear grouping for pieces above ``long_share`` of a sequence, best fit for the others."""
    plan = Plan(capacity)
    long = [[length, numbers[length]] for length in sorted(numbers, reverse=True) if length > long_share * capacity]
    total = sum(n for _, n in long)
    stacks: list[list[list[int]]] = []  # per group: [length, number], longest first
    for i in range(groups):
        room = total * (i + 1) // groups - total * i // groups
        stack: list[list[int]] = []
        while room:
            part = min(room, long[0][1])
            stack.append([long[0][0], part])
            long[0][1] -= part
            room -= part
            if not long[0][1]:
                long.pop(0)
        if stack and stacks and stacks[-1][0][0] == stack[0][0]:
            stacks[-1] = _merged(stacks[-1], stack)
        elif stack:
            stacks.append(stack)
    if stacks:
        sizes, counts = [s[0][0] for s in stacks], [sum(n for _, n in s) for s in stacks]
        for pattern, use in best_patterns(sizes, counts, capacity):
            slots = [stacks[i] for i, n in enumerate(pattern) for _ in range(n)]
            while use:
                # Real lengths take the places of the rounded ones, in runs of equal sequences.
                run = min([use, *(stack[0][1] // slots.count(stack) for stack in slots)])
                mixed = run == 0
                run = max(run, 1)
                first, gap = plan.open(run), capacity
                for stack in slots:
                    plan.put(stack[0][0], first, run, gap)
                    gap -= stack[0][0]
                    stack[0][1] -= run
                    if mixed and not stack[0][1]:
                        stack.pop(0)
                for stack in {id(s): s for s in slots}.values():
                    if stack and not stack[0][1]:
                        stack.pop(0)
                plan.by_gap[gap].append((first, run))
                use -= run
    rest = defaultdict(int, {length: n for length, n in numbers.items() if length <= long_share * capacity})
    for stack in stacks:
        for length, n in stack:
            rest[length] += n
    for length in sorted(rest, reverse=True):
        if rest[length]:
            plan.best_fit(length, rest[length])
    return plan


def _merged(one: list[list[int]], two: list[list[int]]) -> list[list[int]]:
    numbers: dict[int, int] = defaultdict(int)
    for length, n in one + two:
        numbers[length] += n
    return [[length, numbers[length]] for length in sorted(numbers, reverse=True)]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces of one length are interchangeable, so each takes the plan's place of
    its rank among them. Input columns of the two
    names are replaced. An empty table stays empty.
    """
    ranked, numbers = rank_within(pieces.drop("sequence_id", "offset"), "length", "_rank")
    places = np.array(sorted(plan_sequences(numbers, capacity).places), np.int64).reshape(-1, 5)
    longest_rank = max(numbers.values(), default=0) + 1
    shared = pieces.sparkSession.sparkContext.broadcast((places[:, 0] * longest_rank + places[:, 1], places[:, 1:]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, places = shared.value
        found = places[np.searchsorted(starts, length.to_numpy() * longest_rank + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 2] + rank.to_numpy() - found[:, 0], "offset": found[:, 3]})

    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*[c for c in placed.columns if c[0] != "_"], "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack all of them; one row per piece."""
    return pack(cut_documents(docs, tokenizer_path, capacity, end_id), capacity)
