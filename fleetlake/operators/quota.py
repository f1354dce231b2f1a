"""Requests accepted in order while a tenant's capacity lasts, spread over many tasks.

A request that does not fit uses nothing, so a later, smaller one may still pass, and
the state after a request can't be had from a running sum. Each tenant's ordered
requests are cut into chunks, and the work is to find the state each chunk starts
with; then all chunks are folded at once.

Let the bytes left have k binary digits. As long as they keep k digits, every shorter
size fits, every longer one doesn't, and only sizes of k digits need a closer look. So
a small profile of each chunk (``_profile``) tells whether the bytes left keep their
digits throughout it and none of the k-digit sizes fits. Then the state after it
follows from the profile. Any other chunk is folded by itself to get its end state;
after that the bytes left have fewer digits, or no files are left, so this happens at
most some sixty times for a tenant, however many chunks it has. (Chunks with negative
sizes, which give bytes back, are always folded by themselves.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.scan import CHUNK, contiguous_chunks, key_runs

CHUNK_ROWS = 500_000  # requests that one task folds, one batch after the other
DIGITS = 64
POWERS = 2 ** np.arange(DIGITS - 1, dtype="int64")
NEVER = np.iinfo("int64").max


def _fold(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, dict[str, list]]]:
    """Decide one chunk's ordered requests, each tenant's from the state ``_n``, ``_b``
    that it starts with."""
    for part, first in key_runs(batches, key):
        if first:
            n, b, most_n, most_b = (part.column(c)[0].as_py() for c in ("_n", "_b", "_max_n", "_max_b"))
            most_n = NEVER if most_n is None else most_n
        accepted, count_after, bytes_after = [], [], []
        for eligible, size in zip(part.column("eligible").to_pylist(), part.column("size").to_pylist()):
            fits = bool(eligible) and n < most_n and b + size <= most_b
            if fits:
                n += 1
                b += size
            accepted.append(fits)
            count_after.append(n)
            bytes_after.append(b)
        yield part, {"accepted": accepted, "count_after": count_after, "bytes_after": bytes_after}


class _Profile:
    """For bytes left of 0, 1, 2, ... binary digits: how many of the ordered sizes are
    sure to fit, their sum, and the fewest bytes left at which one more fits."""

    def __init__(self, first: pa.RecordBatch, key: str):
        self.of = {name: first.column(c).slice(0, 1) for name, c in (
            (key, key), (CHUNK, CHUNK), ("max_n", "_max_n"), ("max_b", "_max_b"))}
        self.negative = False
        self.sure, self.total = np.zeros(DIGITS, "int64"), np.zeros(DIGITS, "int64")
        self.least = np.full(DIGITS, NEVER)

    def add(self, sizes: np.ndarray) -> None:
        digits = np.searchsorted(POWERS, sizes, side="right")
        self.negative |= bool((sizes < 0).any())
        for k in np.unique(digits[digits > 0]):
            fewest = (sizes + np.cumsum(np.where(digits < k, sizes, 0)))[digits == k].min()
            self.least[k] = min(self.least[k], self.total[k] + fewest)
        sums = np.zeros(DIGITS, "int64")
        np.add.at(sums, digits, sizes)
        counts = np.bincount(digits, minlength=DIGITS)
        self.sure += np.append(counts[0], np.cumsum(counts)[:-1])
        self.total += np.append(0, np.cumsum(sums)[:-1])

    def row(self) -> pa.RecordBatch:
        values = {"negative": [self.negative], "sure": [self.sure], "total": [self.total], "least": [self.least]}
        return pa.RecordBatch.from_pydict(self.of | values)


def _pass(row, n: int, b: int) -> tuple[int, int] | None:
    """The state after a chunk by its profile, or None if it has to be folded."""
    if not pd.isna(row.max_n) and n >= row.max_n:
        return n, b
    left = int(row.max_b) - b
    if row.negative:
        return None
    if left < 0:
        return n, b
    k = left.bit_length()
    count, total = int(row.sure[k]), int(row.total[k])
    keeps_digits = (left - total).bit_length() == k and total <= left
    if not keeps_digits or row.least[k] <= left or (not pd.isna(row.max_n) and n + count > row.max_n):
        return None
    return n + count, b + total


def _with_state(chunked: DataFrame, starts: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The chunks that ``starts`` has a state for, with that state. It has one row per
    chunk, or a few where tenants meet, so it is sent to the chunks, which stay whole."""
    return chunked.join(F.broadcast(starts), [key, CHUNK]).sortWithinPartitions(key, *order)


def _chunk_starts(chunked: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The files and bytes used, ``_n`` and ``_b``, at the start of every chunk."""
    key_field, chunk_field = chunked.schema[key], T.StructField(CHUNK, T.LongType())
    longs = T.ArrayType(T.LongType())
    state = [T.StructField("_n", T.LongType()), T.StructField("_b", T.LongType())]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for part, first in key_runs(batches, key):
            if first:
                if current:
                    yield current.row()
                current = _Profile(part, key)
            current.add(part.filter(part.column("eligible")).column("size").to_numpy())
        if current:
            yield current.row()

    def state_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for part, decided in _fold(batches, key):
            after = pa.RecordBatch.from_pydict({
                key: part.column(key).slice(0, 1), "_folded": part.column(CHUNK).slice(0, 1),
                "_n": decided["count_after"][-1:], "_b": decided["bytes_after"][-1:]})
            if state and state.column(key) != after.column(key):
                yield state
            state = after
        if state:
            yield state

    def advance(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        after, starts = (int(pdf["_n"].iloc[0]), int(pdf["_b"].iloc[0])), []
        for row in pdf.itertuples():
            starts.append(after)
            after = _pass(row, *after)
            if after is None:
                break
        return pdf.iloc[:len(starts)][[key, CHUNK, "_last"]].assign(
            _n=[s[0] for s in starts], _b=[s[1] for s in starts], _furthest=[False] * (len(starts) - 1) + [True])

    profiles = chunked.mapInArrow(profile, T.StructType([
        key_field, chunk_field, T.StructField("max_n", T.LongType()), T.StructField("max_b", T.LongType()),
        T.StructField("negative", T.BooleanType()), T.StructField("sure", longs), T.StructField("total", longs),
        T.StructField("least", longs)])).checkpoint(eager=False)
    # The furthest chunk of each tenant whose start is known; at first that is its first one.
    furthest = chunked.groupBy(key).agg(F.min(CHUNK).alias(CHUNK), F.max(CHUNK).alias("_last"),
                                        F.first("_open_n").alias("_n"), F.first("_open_b").alias("_b")).checkpoint()
    last = furthest.select(key, "_last")
    starts = furthest.select(key, CHUNK, "_n", "_b")
    while furthest.where(F.col(CHUNK) < F.col("_last")).take(1):
        stopped = furthest.where(F.col(CHUNK) < F.col("_last")).select(key, CHUNK, "_n", "_b")
        states = _with_state(chunked, stopped, key, order).mapInArrow(
            state_after, T.StructType([key_field, T.StructField("_folded", T.LongType()), *state]))
        reached = profiles.join(states.join(last, key), key).where(F.col(CHUNK) > F.col("_folded")).groupBy(
            key).applyInPandas(advance, T.StructType([
                key_field, chunk_field, T.StructField("_last", T.IntegerType()), *state,
                T.StructField("_furthest", T.BooleanType())])).checkpoint()
        starts = starts.unionByName(reached.select(key, CHUNK, "_n", "_b"))
        furthest = reached.where("_furthest")
    return starts


def quota_fold(rows: DataFrame, key: str, order: list[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Decide each tenant's requests in order.

    ``rows``: one row per request of a known tenant with ``key``, the
    ``order`` columns (unique per tenant), ``size``, ``eligible`` (passed the
    stateless checks) and the policy columns ``_open_n``, ``_open_b``,
    ``_max_n`` (null: no count limit) and ``_max_b``.

    Adds ``accepted`` and the tenant totals after each request, ``count_after``
    and ``bytes_after``.
    """
    chunked = contiguous_chunks(rows, [key, *order], chunk_rows)
    started = _with_state(chunked, _chunk_starts(chunked, key, order), key, order)
    out = T.StructType(rows.schema.fields + [
        T.StructField("accepted", T.BooleanType()), T.StructField("count_after", T.LongType()),
        T.StructField("bytes_after", T.LongType())])

    columns = rows.columns

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, decided in _fold(batches, key):
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in columns} | decided)

    return started.mapInArrow(fold, out)
