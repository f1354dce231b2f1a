"""Near-duplicate groups by SimHash fingerprints.

Fingerprints are cut into blocks. Two that differ in ``BITS`` bits at most agree
in all but ``BITS`` blocks, so they meet under some choice of the other blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fleetlake.llm.components import connected_components

SHINGLE = 3  # words
BITS = 2  # largest distance of a link
BLOCKS = 5
CROWD = 64  # fingerprints under one key that are still compared in pairs


def fingerprint(text: str | None) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles'
    hashes. No words: 0. Under SHINGLE words: their sequence is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    line, last = b" ".join(words), ends[min(SHINGLE, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _masks() -> list[int]:
    """Bit masks that keep all but BITS blocks, as signed 64-bit integers."""
    edges = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, BLOCKS - BITS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _neighbourhood(fp: Column, mask: Column) -> Column:
    """The fingerprint and all that differ from it in one bit outside the mask."""
    flips = [F.lit(0).cast("long")] + [F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)]
    free = F.filter(F.array(*flips), lambda x: x.bitwiseAND(mask) == 0)
    return F.transform(free, lambda x: x.bitwiseXOR(fp))


def links(distinct: DataFrame) -> DataFrame:
    """Pairs of fingerprints (``a``, ``b``) that join all those within BITS bits.

    ``distinct`` has one column ``fp`` without repeats. Keys that few share are
    compared in pairs. Under a crowded key each fingerprint is put under every
    value one bit away and linked to the least one there: two meet exactly if
    they differ in 2 bits at most, and the work stays linear in the crowd.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _masks()])
    keys = distinct.select("fp", F.explode(masks).alias("mask")).withColumn("key", F.expr("fp & mask"))
    shared = keys.groupBy("mask", "key").agg(F.count("*").alias("n")).filter("n > 1")
    met = keys.join(shared, ["mask", "key"]).checkpoint()
    few = met.filter(F.col("n") <= CROWD)
    other = few.select("mask", "key", F.col("fp").alias("b"))
    pairs = (few.withColumnRenamed("fp", "a").join(other, ["mask", "key"])
             .filter(F.col("a") < F.col("b")).filter(F.expr(f"bit_count(a ^ b) <= {BITS}")).select("a", "b"))
    near = met.filter(F.col("n") > CROWD).select("fp", F.explode(_neighbourhood(F.col("fp"), F.col("mask"))).alias("at"))
    near = near.distinct()
    least = near.groupBy("at").agg(F.min("fp").alias("a"))
    return pairs.union(near.join(least, "at").filter("a <> fp").select("a", "fp")).distinct()


def near_duplicates(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add ``group`` and ``component_id`` to rows that have ``fingerprint``.

    Rows whose fingerprints are linked, directly or through others, share a
    group; ``component_id`` is its smallest id. Rows without an id belong to
    groups but do not name them: a group without any id has none. Texts without
    words all have fingerprint 0 and are linked like any other.
    """
    distinct = rows.groupBy("fingerprint").agg(F.min(id_column).alias("__least")).checkpoint()
    roots = connected_components(links(distinct.select(F.col("fingerprint").alias("fp"))))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "__least", F.coalesce("root", "fingerprint").alias("group"))
    names = rooted.groupBy("group").agg(F.min("__least").alias("component_id"))
    return rows.join(rooted.drop("__least").join(names, "group"), "fingerprint")


def keep_one_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id
    (a null id counts as largest; ties by the text's MD5). Columns stay."""
    marks = {"__id": F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id")),
             "__md5": F.md5(F.coalesce(F.col(text), F.lit("")))}
    rows = docs.withColumns(marks).select("__id", "__md5", F.col("__id.id").alias(id_column),
                                          fingerprints(text).alias("fingerprint")).checkpoint()
    first = near_duplicates(rows, id_column).groupBy("group").agg(F.min(F.struct("__id", "__md5")).alias("r"))
    kept = first.select("r.*")
    return (docs.withColumns(marks).join(kept, ["__id", "__md5"], "left_semi")
            .dropDuplicates(["__id", "__md5"]).drop("__id", "__md5"))
