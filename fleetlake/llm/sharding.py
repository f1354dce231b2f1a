"""Shards of equal row counts along a Hilbert curve over document metadata.

Neighbours on the curve have similar metadata, so each shard, and each file cut
from it, covers a small range of every dimension and readers can skip the rest.
"""

from __future__ import annotations

from itertools import product
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

BITS = 4  # cells per dimension: 16
PREFIX = 7  # bytes of a text that its place in a dimension is told by
SALTS = 64  # parts that a curve cell is ordered in, so that no cell is one task


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve through all cells.

    The coordinates are turned into the curve's transposed Gray code (Skilling,
    2004), whose bits are then interleaved.
    """
    x = list(point)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            if x[i] & high:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | (value ^ flip) >> level & 1
    return index


def _ordered_numbers(df: DataFrame, dims: list[str]) -> dict[str, Column]:
    """A number for the value of each dimension that has an order.

    Texts get the number that the PREFIX bytes after the beginning common to all
    values form, so numbers are ordered as the texts are. The least and the greatest
    text have just that beginning in common.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [d for d in dims if isinstance(types[d], T.StringType)]
    numbers = {d: df[d] for d in dims if isinstance(types[d], T.NumericType)}
    ends = df.agg(*[F.array(F.min(df[d]), F.max(df[d])) for d in texts]).first() if texts else []
    for d, (least, greatest) in zip(texts, ends):
        common = len(commonprefix([(least or "").encode(), (greatest or "").encode()]))
        digits = F.rpad(F.hex(F.substring(df[d].cast("binary"), common + 1, PREFIX)), 2 * PREFIX, "0")
        numbers[d] = F.conv(digits, 16, 10).cast("long")
    return numbers


def _with_cell(df: DataFrame, dims: list[str]) -> DataFrame:
    """Add ``__cell``, the row-major number of each row's grid cell. Numbers and texts
    are cut at their quantiles over all rows, other values by hash; nulls take cell 0."""
    numbers = {f"__{d}": n for d, n in _ordered_numbers(df, dims).items()}
    cuts = {}
    if numbers:
        points = [i / (1 << BITS) for i in range(1, 1 << BITS)]
        row = df.agg(*[F.percentile_approx(n, points, 1000) for n in numbers.values()]).first()
        cuts = {n: sorted(set(quantiles or [])) for n, quantiles in zip(numbers, row)}
    cell = F.lit(0)
    for d in dims:
        if f"__{d}" in cuts:
            at = F.col(f"`__{d}`")
            level = sum((F.coalesce(at >= F.lit(c), F.lit(False)).cast("int") for c in cuts[f"__{d}"]), F.lit(0))
        else:
            level = F.when(df[d].isNull(), 0).otherwise(F.pmod(F.xxhash64(df[d]), F.lit(1 << BITS)).cast("int"))
        cell = cell * (1 << BITS) + level
    return df.withColumns(numbers).withColumn("__cell", cell).drop(*numbers)


def hilbert_shards(df: DataFrame, dims: list[str], order: list[str], n_shards: int) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless
    from 0 in each shard) to every row.

    Rows are ordered by curve position, then by ``order``, and the sequence is
    cut so that shard sizes differ by one row at most, whatever the metadata
    look like: repeated rows count separately and an empty table stays empty.
    ``df`` must not have columns of these three names.

    Global positions need no global sort: a small table of row counts per curve
    cell and salt (its size has a fixed bound) gives each part its first
    position, and rows are numbered inside their part.
    """
    sides = range(1 << BITS)
    curve = F.array(*[F.lit(hilbert_index(p, BITS)) for p in product(sides, repeat=len(dims))])
    salt = F.pmod(F.xxhash64(*[df[c] for c in order]), F.lit(SALTS)).cast("int")
    rows = _with_cell(df.withColumn("__salt", salt), dims)
    rows = rows.withColumn("curve", F.get(curve, F.col("__cell"))).drop("__cell")
    parts = rows.groupBy("curve", "__salt").agg(F.count("*").alias("__n"))
    before = Window.orderBy("curve", "__salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "curve", "__salt", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"),
        F.sum("__n").over(Window.partitionBy(F.lit(1))).alias("__total"))
    inside = Window.partitionBy("curve", "__salt").orderBy(*order)
    rank = F.col("__first") + F.row_number().over(inside) - 1
    # The first rank r with floor(r * n_shards / total) = shard.
    first = F.expr(f"(shard * __total + {n_shards - 1}) div {n_shards}")
    return (rows.join(parts, ["curve", "__salt"])
            .withColumn("__rank", rank)
            .withColumn("shard", F.expr(f"(__rank * {n_shards}) div __total").cast("int"))
            .withColumn("slot", F.col("__rank") - first)
            .drop("__salt", "__first", "__total", "__rank"))


def shard_ranges(sharded: DataFrame, dims: list[str]) -> DataFrame:
    """Per shard the row count and each dimension's range: the statistics that
    a reader skips shards by."""
    bounds = [f(d).alias(f"{n}_{d}") for d in dims for n, f in (("min", F.min), ("max", F.max))]
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)
