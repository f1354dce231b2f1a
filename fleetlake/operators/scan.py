"""Ordered scans (running sums and maxima) that stay parallel under skew.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key into one
task; one hot tenant or device would then hold a third of the data in a single
task. These scans split each key's ordered rows into contiguous chunks, which
Spark's range partitioning finds (so a hot key spans many chunks),
scan inside each chunk with a window, and add the totals of earlier chunks
taken from a small per-chunk table. That table is joined back without a
hint: adaptive execution sees its measured size and broadcasts it when small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import shared_dir

CHUNK = "_chunk"


def _num_chunks(df: DataFrame, num_chunks: int | None) -> int:
    if num_chunks:
        return num_chunks
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def with_chunks(df: DataFrame, keys: list[str], order: list[str], num_chunks: int | None = None) -> DataFrame:
    """Add ``_chunk``: the number of a run of rows that are neighbours in (keys, order),
    increasing along the order within every key. Each chunk holds about
    ``1 / num_chunks`` of the rows however skewed the keys are."""
    return _numbered(df, [*keys, *order], _num_chunks(df, num_chunks))


def _numbered(df: DataFrame, order: list[str], n: int) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        CHUNK, F.spark_partition_id().cast("long")).checkpoint()


def contiguous_chunks(df: DataFrame, order: list[str], chunk_rows: int) -> DataFrame:
    """Add ``_chunk``: the number of a run of about ``chunk_rows`` rows that are
    neighbours in ``order``, increasing along it.

    Bounds are values of the whole order, so a key with any share of the rows, or with
    many rows at one time, spans many chunks. The rows are written out, which keeps
    their numbers the same wherever they are read. Each partition is one chunk, in order.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    return _numbered(df, order, df.count() // chunk_rows + 1)


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Cut a chunk's ordered batches where the key changes. True marks the part that
    a key's rows begin with.

    So a task walks through a chunk holding one batch of it at a time.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        changes = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start), keys[start] != last
            last = keys[start]


def running_sums(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column],
                 num_chunks: int | None = None) -> DataFrame:
    """Add one inclusive running sum per entry of ``values`` (name -> column)
    over each key's rows in ``order``."""
    tmp = {name: f"_v_{name}" for name in values}
    chunked = with_chunks(df.select("*", *[expr.alias(tmp[n]) for n, expr in values.items()]),
                          keys, order, num_chunks)
    local_w = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.select("*", *[F.sum(tmp[n]).over(local_w).alias(f"_l_{n}") for n in values])
    totals = chunked.groupBy(*keys, "_chunk").agg(*[F.sum(tmp[n]).alias(f"_t_{n}") for n in values])
    before_w = (Window.partitionBy(*keys).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_chunk", *[F.coalesce(F.sum(f"_t_{n}").over(before_w), F.lit(0))
                                               .alias(f"_o_{n}") for n in values])
    joined = local.join(offsets, [*keys, "_chunk"], "left")
    out = joined.select(*df.columns, *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in values])
    return out


def running_max_before(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                       num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's earlier rows
    (null for the first row)."""
    chunked = with_chunks(df, keys, order, num_chunks)
    local_w = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = chunked.select("*", F.max(value).over(local_w).alias("_lmax"))
    totals = chunked.groupBy(*keys, "_chunk").agg(F.max(value).alias("_tmax"))
    before_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", F.max("_tmax").over(before_w).alias("_omax"))
    joined = local.join(offsets, [*keys, "_chunk"], "left")
    return joined.select(*df.columns, F.greatest("_lmax", "_omax").alias(out))
