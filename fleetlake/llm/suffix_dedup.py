"""Remove text that repeats: every byte inside a LENGTH-byte string that starts
anywhere else too, in the same document or in another.

Whole documents are never sorted together. Each start of a LENGTH-byte string is
filed under the least hash of the shorter strings (grams) inside it, so equal
strings get equal keys. Neighbouring starts of one key form a segment. Segments
whose key is alone are done with, equal ones are kept once with their number of
copies, and the suffix array of each remaining key tells which starts repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from fleetlake.llm.numbering import stored
from fleetlake.llm.suffix_array import suffix_array

LENGTH = 200  # bytes
GRAMS = (32, 128, LENGTH)  # bytes hashed for keys; longer ones part crowded keys
CROWD = 2000  # different segments under one key that a task still sorts
SEGMENT = 256  # starts in a segment at most
BLOCK = 1 << 20  # bytes of segments in one suffix array, but for a larger key
RANGES = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))
MARK = 4  # bytes at which segments are cut into phrases

_ODD = np.random.default_rng(11).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * _FACTOR + right
    x ^= x >> np.uint64(29)
    x *= _FACTOR
    return x ^ x >> np.uint64(32)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every place on."""
    h, m = _ODD[data], 1
    while 2 * m <= size:
        h, m = _joined(h[:-m], h[m:]), 2 * m
    return _joined(h[:len(h) - size + m], h[size - m:]) if size > m else h


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours."""
    m = 1
    while 2 * m <= width:
        h, m = np.minimum(h[:-m], h[m:]), 2 * m
    return np.minimum(h[:len(h) - width + m], h[width - m:]) if width > m else h


def cut_segments(text: bytes, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and key of each segment of a text, and
    whether two of its own starts may have equal strings."""
    if len(text) < LENGTH:
        return np.empty(0, int), np.empty(0, int), np.empty(0, np.int64), np.empty(0, bool)
    hashes = _gram_hashes(np.frombuffer(text, np.uint8), gram)
    keys = _least(hashes, LENGTH - gram + 1)
    if gram == LENGTH:  # equal keys are equal strings here, one by one
        first = np.arange(len(keys))
    else:
        change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        runs = np.concatenate(([0], change, [len(keys)]))
        first = np.concatenate([np.arange(a, b, SEGMENT) for a, b in zip(runs[:-1], runs[1:])]) \
            if np.diff(runs).max() > SEGMENT else runs[:-1]
    # Equal strings in one segment make it periodic. Then the least gram stands at
    # one of its starts and, as the key stays the same after that, again further on.
    least_here = np.concatenate(([0], np.cumsum(hashes[:len(keys)] == keys)))
    n = np.diff(np.append(first, len(keys)))
    return first, n, keys[first].view(np.int64), least_here[first + n - 1] > least_here[first]


def repeated_starts(segments: list[bytes], copies: list[int]) -> list[np.ndarray]:
    """For each segment a mask of its starts: true where the LENGTH bytes from
    there stand in a copy of the segment or anywhere else among the segments.

    The suffix array is built over phrases, which end at MARK-byte strings that a
    hash picks out. A phrase is never the beginning of another, so phrases sort
    as their bytes do. The bytes between a start and the next phrase are compared
    by hash, the bytes after that by common prefixes in the suffix array.
    """
    data = np.frombuffer(b"".join(segments) + bytes(LENGTH + 8), np.uint8)
    ends = np.cumsum([len(s) for s in segments])
    begins = ends - [len(s) for s in segments]
    size = int(ends[-1])
    end_of = np.repeat(ends, ends - begins)
    marked = _gram_hashes(data, MARK)[:size] % np.uint64(16) == 0
    marked &= np.arange(size) + MARK <= end_of
    marks = np.flatnonzero(marked)
    cuts = np.union1d(marks, begins)
    after = np.append(cuts[1:], size) + MARK
    stop = np.minimum(after, end_of[cuts])
    raw = data.tobytes()
    phrases = [raw[a:b] for a, b in zip(cuts.tolist(), stop.tolist())]
    rank = {p: k + 1 for k, p in enumerate(sorted(set(phrases)))}
    # A zero parts segments; it sorts below all phrases, as an end of text does.
    apart = np.searchsorted(cuts, begins)
    symbols = np.insert(np.array([rank[p] for p in phrases]), apart, 0)
    place = np.insert(cuts, apart, -1)
    order = place[np.array(suffix_array(symbols.tolist()), dtype=np.int64)]
    order = order[order >= 0]
    order = order[marked[order]]

    # Common prefix of neighbours in the suffix array, up to LENGTH bytes.
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    common = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for step in range(0, LENGTH, 8):
        same = words[order[alive] + step] == words[order[alive - 1] + step]
        full = same.all(axis=1)
        common[alive] += np.where(full, 8, same.argmin(axis=1))
        alive = alive[full]
        alive = alive[np.maximum(order[alive], order[alive - 1]) + step + 8 < size]
    if len(order):
        room = end_of[order] - order
        common[1:] = np.minimum(common[1:], np.minimum(room[1:], room[:-1]))

    starts = np.flatnonzero(np.arange(size) + LENGTH <= end_of)
    following = np.searchsorted(marks, starts)
    ahead = np.append(marks, size + LENGTH)[following] - starts
    ahead = np.where(ahead + MARK <= LENGTH, ahead, LENGTH)
    at = np.empty(len(marks) + 1, np.int64)
    at[np.searchsorted(marks, order)] = np.arange(len(order))
    classes = np.zeros(len(starts), np.uint64)
    for distance in np.unique(ahead).tolist():
        own = np.flatnonzero(ahead == distance)
        left = np.zeros(len(own), np.uint64)
        for k in range(distance):
            left = left * _FACTOR + _ODD[data[starts[own] + k]]
        if distance < LENGTH:
            interval = np.cumsum(common < LENGTH - distance)[at[following[own]]].astype(np.uint64)
        else:
            interval = np.zeros(len(own), np.uint64)
        classes[own] = _joined(_joined(left, interval), np.full(len(own), distance, np.uint64))
    _, kind, number = np.unique(classes, return_inverse=True, return_counts=True)
    repeated = np.zeros(size, bool)
    repeated[starts] = number[kind] > 1
    return [np.ones(b - a - LENGTH + 1, bool) if c > 1 else repeated[a:b - LENGTH + 1]
            for a, b, c in zip(begins.tolist(), ends.tolist(), copies)]


def _runs(mask: np.ndarray) -> list[dict[str, int]]:
    """Byte ranges covered by the LENGTH-byte strings from the marked starts."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return [{"start": a, "end": b + LENGTH - 1} for a, b in edges.reshape(-1, 2).tolist()]


def _segment_rows(gram: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row, text, copies in zip(batch["row"], batch["text"], batch["copies"]):
                first, n, key, periodic = cut_segments(text, gram)
                body = [xxhash.xxh3_64_intdigest(text[a:a + m + LENGTH - 1])
                        for a, m in zip(first.tolist(), n.tolist())]
                parts.append((np.full(len(n), row), first, n, key, np.array(body, np.uint64).view(np.int64),
                              np.full(len(n), copies), periodic))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * 7
            yield pd.DataFrame(dict(zip(("row", "first", "n", "key", "body", "copies", "periodic"), columns)))
    return rows


def _sorted_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats within whole keys; rows come sorted by key."""
    def found(rows: list[tuple]) -> pd.DataFrame:
        masks = repeated_starts([r[3] for r in rows], [r[2] for r in rows])
        out = [(r[0], r[1], _runs(m)) for r, m in zip(rows, masks) if m.any()]
        return pd.DataFrame(out, columns=["key", "body", "ranges"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in batch[["key", "body", "copies", "text"]].itertuples(index=False, name=None):
            if size >= BLOCK and row[0] != held[-1][0]:
                yield found(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield found(held)


def repeated_ranges(texts: DataFrame, level: int = 0) -> DataFrame:
    """Maximal ranges of bytes to remove, ``row`` and ``ranges``, of the texts that
    have any. ``texts`` has ``row`` (unique long), ``text`` (binary) and ``copies``.

    Keys with more than CROWD different segments go through the same steps with
    longer grams. With the longest, a key is one string and needs no sorting.
    """
    layout = "row long, first int, n int, key long, body long, copies long, periodic boolean"
    segments = texts.mapInPandas(_segment_rows(GRAMS[level]), layout)
    shared = segments.groupBy("key").agg(F.sum("copies").alias("all"), F.bool_or("periodic").alias("periodic"))
    shared = shared.filter("all > 1 OR periodic").select("key")
    segments = stored(segments.join(shared, "key"), "segments")
    bodies = segments.groupBy("key", "body").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("row", "first", "n")).alias("at"),
        F.max(F.col("periodic").cast("int")).alias("periodic"))
    # A periodic segment counts as two, for it has to be compared with itself.
    kinds = bodies.groupBy("key").agg((F.count("*") + F.max("periodic")).alias("kinds"))
    bodies = stored(bodies.join(kinds, "key"), "bodies")

    alone = bodies.filter("kinds = 1").select(
        "key", "body", F.array(F.struct(F.lit(0).alias("start"), (F.col("at.n") + LENGTH - 1).alias("end"))).alias("ranges"))
    found = [alone]
    if level + 1 < len(GRAMS):
        wanted = bodies.filter("kinds > 1").groupBy(F.col("at.row").alias("row")).agg(
            F.collect_list(F.struct("key", "body", "copies", "kinds", "at.first", "at.n")).alias("parts"))
        cut = texts.select("row", "text").join(wanted, "row").select("text", F.explode("parts").alias("p")).select(
            "p.key", "p.body", "p.copies", "p.kinds",
            F.substring("text", F.col("p.first") + 1, F.col("p.n") + LENGTH - 1).alias("text"))
        cut = stored(cut, "contexts")
        few = cut.filter(F.col("kinds") <= CROWD).repartition("key").sortWithinPartitions("key")
        found.append(few.mapInPandas(_sorted_rows, f"key long, body long, ranges {RANGES.simpleString()}"))
        crowded = cut.filter(F.col("kinds") > CROWD)
        if crowded.take(1):
            crowded = stored(crowded.withColumn("row", F.monotonically_increasing_id()), "crowded")
            deeper = repeated_ranges(crowded.select("row", "text", "copies"), level + 1)
            found.append(crowded.select("row", "key", "body").join(deeper, "row").select("key", "body", "ranges"))
    ranges = found[0]
    for other in found[1:]:
        ranges = ranges.union(other)
    moved = F.transform("ranges", lambda r: F.struct((F.col("first") + r.start).alias("start"),
                                                     (F.col("first") + r.end).alias("end")))
    by_row = segments.join(ranges, ["key", "body"]).select("row", moved.alias("ranges")).groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_list("ranges"))).alias("ranges"))
    return by_row.select("row", _merged("ranges.start", "ranges.end").alias("ranges"))


@F.pandas_udf(RANGES)
def _merged(starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Maximal ranges covered by ranges that come sorted by their first byte."""
    out = []
    for a, b in zip(starts, ends):
        reach = np.maximum.accumulate(b)
        new = np.flatnonzero(a[1:] > reach[:-1]) + 1
        pairs = zip(a[np.append(0, new)].tolist(), reach[np.append(new - 1, len(a) - 1)].tolist())
        out.append([{"start": i, "end": j} for i, j in pairs])
    return pd.Series(out, dtype=object)


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Text of the bytes left, without characters that a cut has split."""
    return kept.map(lambda b: b.decode(errors="ignore"))


whole_characters = whole_characters.asNondeterministic()  # else a filter on the text runs it once more


def _without(data: Column, ranges: Column) -> Column:
    """The bytes of ``data`` outside ``ranges``, which are sorted and apart."""
    def before(start: Column, i: Column) -> Column:
        last = F.coalesce(F.get(ranges, i - 1).end, F.lit(0))
        return F.substring(data, last + 1, start - last).cast("string")

    return F.array_join(F.transform(F.array_append(ranges.start, F.octet_length(data)), before), "").cast("binary")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``removed`` (array of byte ranges) and ``kept`` (the bytes left).

    Null texts count as empty. Texts under LENGTH bytes lose nothing, texts with
    a copy lose all. Rows stay as they are, repeated ones included. They are written
    with their numbers first, since Spark may cut files into other partitions when
    it reads them again.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    texts = rows.select(F.col("__row").alias("row"), body.alias("text"), F.lit(1).cast("long").alias("copies"))
    # Written before they are joined, so that no task merges ranges and handles texts at once.
    ranges = stored(repeated_ranges(texts), "ranges").toDF("__row", "__ranges")
    joined = rows.join(ranges, "__row", "left").withColumn(
        "removed", F.coalesce("__ranges", F.array().cast(RANGES))).drop("__row", "__ranges")
    return joined.withColumn("kept", F.when(F.size("removed") == 0, body).otherwise(_without(body, F.col("removed"))))
