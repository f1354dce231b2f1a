"""Pack pieces of text into as few sequences of a fixed capacity as possible.

How many pieces there are of each length decides the whole plan, so the plan is
made from that table, which has one row for each length at most, and pieces then
look up their places in it. The plan follows the linear grouping scheme: large
lengths are rounded up within groups of equal count, the best mix of patterns for
these few sizes is found as a linear programme, real pieces take the places in the
patterns, and what is left goes where it fits best.
"""

from __future__ import annotations

from bisect import insort
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.numbering import number_rows

GROUPS = 32  # sizes that large lengths are rounded up to
LARGE = 8  # a large piece takes more than this part of a sequence
STEPS = 500  # patterns tried at most


class Run(NamedTuple):
    """Pieces of one length, from number ``first`` on, go to ``sequence`` and those
    after it, ``each`` to a sequence, one behind the other from ``offset`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, and how often it has each."""
    best, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        with_one = np.full((len(sizes), capacity + 1), -1.0)
        for k, size in enumerate(sizes.tolist()):
            with_one[k, size:] = best[:capacity + 1 - size] + worth[k]
        pick = with_one.argmax(axis=0)
        value = with_one[pick, np.arange(capacity + 1)]
        picks.append(np.where(value > best, pick, -1))
        best = np.maximum(best, value)
    counts, room = np.zeros(len(sizes), np.int64), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            counts[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return float(best[capacity]), counts


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences follow each, rounded down, so that the
    demand is covered by the fewest sequences. Starts from sequences of one size
    and exchanges a pattern for a better one as long as there is any."""
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(STEPS):
        inverse = np.linalg.inv(basis)
        amount = inverse @ demand
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-9:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-12, amount / np.maximum(change, 1e-12), np.inf)
        basis[:, ratio.argmin()] = pattern
    amount = np.linalg.solve(basis, demand)
    return [(p.astype(np.int64), int(a + 1e-6)) for p, a in zip(basis.T, amount) if a >= 1 - 1e-6]


class _Plan:
    """Runs so far, and sequences with room by how much they have."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, dict(counts)
        self.total = dict(counts)
        self.runs: list[Run] = []
        self.open: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, number of sequences)
        self.rooms: list[int] = []
        self.sequences = 0

    def new(self, n: int) -> tuple[int, int]:
        self.sequences += n
        return self.sequences - n, n

    def put(self, length: int, n: int, sequence: int, each: int, room: int) -> None:
        self.runs.append(Run(length, self.total[length] - self.left[length], each, sequence, self.capacity - room))
        self.left[length] -= n

    def keep(self, room: int, sequences: tuple[int, int]) -> None:
        if room and sequences[1]:
            if room not in self.open:
                self.open[room] = []
                insort(self.rooms, room)
            self.open[room].append(sequences)

    def follow(self, groups: list[list[int]], pattern: np.ndarray, n: int) -> None:
        """Fill ``n`` new sequences with real pieces in place of rounded sizes. The
        smallest place stays open: the room there is known exactly by then, so the
        piece that fits best can take it."""
        parts = [(*self.new(n), self.capacity)]
        for group in np.repeat(np.arange(len(groups)), pattern)[:0:-1].tolist():
            lengths, done = groups[group], []
            while parts:
                first, n, room = parts.pop()
                while lengths and not self.left[lengths[-1]]:
                    lengths.pop()
                if not lengths:
                    done.append((first, n, room))
                    continue
                some = min(n, self.left[lengths[-1]])
                self.put(lengths[-1], some, first, 1, room)
                done.append((first, some, room - lengths[-1]))
                if some < n:
                    parts.append((first + some, n - some, room))
            parts = done
        for first, n, room in parts:
            self.keep(room, (first, n))

    def fit(self, length: int) -> None:
        """Put the pieces left of a length where the least room remains. Where one
        fits best, the next one does too, so a sequence takes as many as it can."""
        while left := self.left[length]:
            at = int(np.searchsorted(self.rooms, length))
            if at < len(self.rooms):
                room = self.rooms[at]
                first, n = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room], self.rooms[at]
            else:
                room = self.capacity
                first, n = self.new(-(-left // (room // length)))
            each = room // length
            full = min(n, left // each)
            if full:
                self.put(length, full * each, first, each, room)
                self.keep(room - each * length, (first, full))
            rest = min(left - full * each, each) if full < n else 0
            if rest:
                self.put(length, rest, first + full, rest, room)
                self.keep(room - rest * length, (first + full, 1))
            self.keep(room, (first + full + bool(rest), n - full - bool(rest)))


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for all pieces, given how many there are of each length."""
    made = _Plan(counts, capacity)
    large = sorted(length for length in counts if length > capacity // LARGE)
    if large:
        amount = np.array([counts[length] for length in large])
        middle = np.cumsum(amount) - amount / 2
        group = np.unique((middle * GROUPS / amount.sum()).astype(int), return_inverse=True)[1]
        groups = [[length for length, g in zip(large, group.tolist()) if g == k] for k in range(group.max() + 1)]
        sizes = np.array([g[-1] for g in groups])
        for pattern, n in patterns(sizes, np.bincount(group, amount), capacity):
            made.follow(groups, pattern, n)
    for length in sorted(counts, reverse=True):
        made.fit(length)
    return made.runs


def pack(pieces: DataFrame, length: str, key: list[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` (from 0, gapless) and ``offset``, the piece's place there.

    Lengths must be from 1 to ``capacity``. Repeated rows are packed as often as they
    come; ``key`` only makes the result the same in every run. An empty table
    stays empty. ``pieces`` must not have the columns that ``number_rows`` adds.
    """
    numbered = number_rows(pieces, length, key, 1 << 20)
    counts = {row[0]: row[1] for row in numbered.select(length, "size").distinct().collect()}
    runs = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5).T
    starts = runs[0] << 48 | runs[1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, places: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, lengths.to_numpy(np.int64) << 48 | places.to_numpy(np.int64), "right") - 1
        size, first, each, sequence, offset = runs[:, at]
        n = places.to_numpy(np.int64) - first
        return pd.DataFrame({"sequence_id": sequence + n // each, "offset": offset + n % each * size})

    return numbered.withColumn("__at", place(length, "place")).select(*pieces.columns, "__at.*")
