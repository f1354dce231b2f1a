"""Whitening of embeddings with principal components from exact arithmetic.

Vectors are put on a grid of whole numbers, so sums and the scatter matrix are
exact. Its characteristic polynomial is found modulo many primes, each in a task of
its own, and put together by the Chinese remainder theorem. As all roots are real,
the signs of its shifted coefficients tell how many roots lie above any number, so
halving isolates them to any precision, equal ones included. Components are
directions in which the matrix less a root vanishes, found by inverse iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import prod
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.numbering import stored

GRID = 64  # steps of the grid in a unit
PRIMES = 8  # primes in a task
EXTRA = 80  # binary digits of a root behind the point


class Whitening(NamedTuple):
    """``n`` different vectors with ``sums`` by dimension; unit ``components`` in
    rows, with their variances as ``values``; ``trace``: the whole variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    trace: float


def on_grid(vector: Column) -> Column:
    """The vector in whole steps, rounded down, or null if it is null or has
    entries that are null or not finite."""
    number = F.transform(vector, lambda c: c.cast("double"))
    fine = F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(vector.isNotNull() & fine, F.transform(number, lambda c: F.floor(c * GRID)))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """x'x in whole numbers of any size. Doubles multiply whole numbers exactly as
    long as sums stay under 2**53, so large entries are cut into parts."""
    width = (53 - len(x).bit_length()) // 2
    parts = []
    while x.any():
        low = x & (1 << width) - 1 if parts or np.abs(x).max() >> width else x
        parts.append(low.astype(float))
        x = x - low >> width
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            total += (a.T @ b).astype(np.int64).astype(object) << width * (i + j)
    return total


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums of products; those with the constant 1 are plain sums."""
    total = None
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch, "x")
            own = _exact_products(np.hstack((np.ones((len(x), 1), np.int64), x)))
            total = own if total is None else total + own
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(v) for v in total[i, j]])], ["i", "j", "total"])


def _mod_power(x: np.ndarray, power: np.ndarray, p: np.ndarray) -> np.ndarray:
    out, power = np.ones_like(x), power.copy()
    while power.any():
        out = np.where(power & 1, out * x % p, out)
        x, power = x * x % p, power >> 1
    return out


def polynomials_modulo(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Characteristic polynomial modulo each prime (below 2**31), highest power
    first, by reduction to Hessenberg form."""
    p = np.array(primes, np.int64)
    q = p[:, None, None]
    a = np.array([[[v % k for v in row] for row in matrix] for k in primes], np.int64)
    d, every = a.shape[1], np.arange(len(p))
    for k in range(1, d - 1):
        pivot = k + (a[:, k:, k - 1] != 0).argmax(axis=1)
        row = a[every, pivot].copy()
        a[every, pivot], a[:, k] = a[:, k], row
        column = a[every, :, pivot].copy()
        a[every, :, pivot], a[:, :, k] = a[:, :, k], column
        inverse = _mod_power(a[:, k, k - 1], p - 2, p)  # 0 if the column is 0 already
        factor = a[:, k + 1:, k - 1] * inverse[:, None] % p[:, None]
        a[:, k + 1:] = (a[:, k + 1:] - factor[:, :, None] * a[:, k:k + 1] % q) % q
        a[:, :, k] = (a[:, :, k] + (a[:, :, k + 1:] * factor[:, None, :] % q).sum(axis=2)) % p[:, None]
    # Polynomials of the leading blocks, lowest power first.
    polys = np.zeros((len(p), d + 1, d + 1), np.int64)
    polys[:, 0, 0] = 1
    for m in range(1, d + 1):
        polys[:, m, 1:] = polys[:, m - 1, :-1]
        below, weights = np.ones_like(p), []
        for i in range(m - 1, -1, -1):
            weights.append(a[:, i, m - 1] * below % p)
            below = below * a[:, i, i - 1] % p if i else below
        terms = np.stack(weights[::-1], axis=1)[:, :, None] * polys[:, :m] % q
        polys[:, m] = (polys[:, m] - terms.sum(axis=1)) % p[:, None]
    return polys[:, d, ::-1]


def large_primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    small = np.ones(1 << 16, bool)
    small[:2] = False
    for k in range(2, 256):
        if small[k]:
            small[k * k::k] = False
    top, span = (1 << 31) - 1, 1 << 20
    alive = np.ones(span, bool)  # of top, top - 1, ...
    for k in np.flatnonzero(small).tolist():
        alive[top % k::k] = False
    return (top - np.flatnonzero(alive)[:bits // 30 + 1]).tolist()


def characteristic_polynomial(df: DataFrame, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(t - matrix), highest power first, for a symmetric matrix
    without negative roots. Primes are spread over the tasks of ``df``'s session."""
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    # Coefficients are sums of products of roots, so at most those of (t + mean root)**d.
    bits = 2 + len(matrix) * (2 + (trace // len(matrix) + 1).bit_length())
    primes = large_primes(bits)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [primes[k] for first in batch.column(0).to_pylist() for k in range(first, min(first + PRIMES, len(primes)))]
            found = polynomials_modulo(matrix, own).tolist() if own else []
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                             ["prime", "rest"])

    spark = df.sparkSession
    tasks = -(-len(primes) // PRIMES)
    rows = spark.range(0, len(primes), PRIMES, tasks).mapInArrow(solve, "prime long, rest array<long>").collect()
    whole = prod(primes)
    parts = [whole // r.prime * pow(whole // r.prime, -1, r.prime) for r in rows]
    raw = [sum(part * r.rest[k] for part, r in zip(parts, rows)) % whole for k in range(len(matrix) + 1)]
    return [c - whole if c > whole // 2 else c for c in raw]


def roots_above(poly: list[int], at: int) -> int:
    """How many roots, counted as often as they come, are above ``at``: the number
    of sign changes after shifting, which is exact if all roots are real."""
    c = list(poly)
    for end in range(len(c), 1, -1):
        for k in range(1, end):
            c[k] += at * c[k - 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(poly: list[int], at: int) -> int:
    return reduce(lambda total, c: total * at + c, poly, 0)


def largest_roots(poly: list[int], wanted: int) -> list[int]:
    """The largest positive roots, falling and less than one too small each."""
    all_above = roots_above(poly, 0)
    high = 1 << (-poly[1]).bit_length()  # no root exceeds their sum
    parts, found = [(0, high, all_above, 0)], []
    while parts and len(found) < wanted:
        low, high, above_low, above_high = parts.pop()
        if high - low == 1:
            found += [low] * (above_low - above_high)
        elif above_low - above_high == 1:
            while high - low > 1:  # one root: the polynomial's sign shows on which side it is
                middle = (low + high) // 2
                value = _value(poly, middle)
                if value == 0 or (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
            found.append(low)
        elif above_low > above_high:
            middle = (low + high) // 2
            count = roots_above(poly, middle)
            parts += [(low, middle, above_low, count), (middle, high, count, above_high)]
    return found[:wanted]


def null_direction(matrix: np.ndarray, root: int, apart: list[np.ndarray]) -> np.ndarray:
    """A unit vector that ``matrix`` less ``root`` (EXTRA digits behind the point)
    maps to almost nothing, at right angles to the vectors in ``apart``.

    Whole numbers with 2 * EXTRA digits behind the point are used throughout, as the
    system is all but singular.
    """
    d, point = len(matrix), 2 * EXTRA
    a = matrix * (1 << point) - np.eye(d, dtype=int).astype(object) * (root << point - EXTRA)
    order, factors = np.arange(d), []
    for k in range(d):
        pivot = k + int(np.abs(a[k:, k]).argmax())
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        for f in factors:
            f[[k, pivot]] = f[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = np.zeros(d, object)
        factor[k + 1:] = (a[k + 1:, k] << point) // a[k, k]
        a[k + 1:, k:] -= factor[k + 1:, None] * a[k, k:] >> point
        factors.append(factor)

    vector = np.random.default_rng(len(apart)).standard_normal(d)
    for _ in range(3):
        for other in apart + apart:
            vector = vector - (vector @ other) * other
        b = np.array([int(v * 2.0 ** 60) << point - 60 for v in vector / np.abs(vector).max()], object)[order]
        for k in range(d):
            b -= factors[k] * b[k] >> point
        for k in range(d - 1, -1, -1):
            b[k] = (b[k] << point) // a[k, k]
            b[:k] -= a[:k, k] * b[k] >> point
        largest = max(map(abs, b))
        vector = np.array([v / largest for v in b])
        vector /= np.linalg.norm(vector)
    for other in apart + apart:
        vector = vector - (vector @ other) * other
    return vector / np.linalg.norm(vector)


def fit(different: DataFrame, components: int) -> Whitening:
    """Components of the vectors in ``x`` (array of long), each of them once.

    There are fewer than asked for if the vectors vary in fewer directions, and none
    if there are no two vectors. Sums of products must stay under 38 digits.
    """
    sums = different.select("x").mapInArrow(_sums, "i int, j int, total string").groupBy("i", "j").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    if not sums:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    d = max(r.j for r in sums)
    total = np.zeros((d + 1, d + 1), object)
    for r in sums:
        total[r.i, r.j] = total[r.j, r.i] = int(r.total)
    n, s = total[0, 0], total[0, 1:]
    scatter = n * total[1:, 1:] - np.outer(s, s)  # n * n times the covariance
    poly = characteristic_polynomial(different, scatter.tolist())
    roots = largest_roots([c << EXTRA * k for k, c in enumerate(poly)], components)
    found: list[np.ndarray] = []
    for root in roots:
        found.append(null_direction(scatter, root, found))
    values = [root / (n * n << EXTRA) for root in roots]
    return Whitening(n, s.tolist(), np.array(found).reshape(-1, d), np.array(values), int(np.trace(scatter)) / (n * n))


def _whitened(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number distances from the mean, times n, and whitened vectors."""
    small = model.n * (int(np.abs(x).max(initial=0)) + 1) < 1 << 61
    away = (x if small else x.astype(object)) * model.n - np.array(model.sums, np.int64 if small else object)
    return away, (away / model.n).astype(float) @ (model.components / np.sqrt(model.values)[:, None]).T


def whiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, one number for each component, and ``deviation``: the squared
    distance from the mean, times n * n, exactly. ``df`` has the vectors in ``x``."""
    @F.pandas_udf("deviation string, whitened array<double>")
    def move(vectors: pd.Series) -> pd.DataFrame:
        away, moved = _whitened(np.stack(vectors.to_numpy()), model)
        most = int(np.abs(away).max(initial=0))
        away = away if most * most * away.shape[1] < 1 << 63 else away.astype(object)
        return pd.DataFrame({"deviation": [str(v) for v in (away * away).sum(axis=1)], "whitened": list(moved)})

    return df.withColumn("__at", move("x")).select(
        *df.columns, F.col("__at.deviation").cast("decimal(38,0)").alias("deviation"), "__at.whitened")


def identity_error(different: DataFrame, model: Whitening) -> float | None:
    """How far the whitened vectors' covariance is from the identity at most,
    measured on all of them; null if there are no components."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        total = np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                moved = _whitened(_matrix(batch, "x"), model)[1]
                total += moved.T @ moved
        i, j = np.indices((k, k)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    if not len(model.values):
        return None
    covariance = different.select("x").mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(
        (F.sum("total") / model.n).alias("value"))
    return covariance.agg(F.max(F.abs(F.col("value") - (F.col("i") == F.col("j")).cast("int")))).first()[0]


def grid_rows(df: DataFrame, vector: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose vector is on the grid, with it in ``x``, and the different
    vectors. Vectors of another length than the commonest one are left out."""
    rows = stored(df.withColumn("x", on_grid(F.col(vector))).filter("size(x) > 0"), "grid")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("x") == (common["size"] if common else 0))
    return rows, stored(rows.select("x").distinct(), "different")
