"""WARC archives of web pages, and their capture index merged from sorted runs.

Archives go through Spark's text writer, so they can lie in any store that Spark
reads. They are compressed as whole files, which keeps each file in one task.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlake.llm.numbering import stored
from fleetlake.llm.text import ascii_lower

END = "\r\n\r\n"
INDEX = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string")
ROWS = 10_000  # index rows in a batch
RANGE_ROWS = 200_000  # index rows that one task merges


@F.pandas_udf(StringType())
def _base32(digests: pd.Series) -> pd.Series:
    return digests.map(lambda d: base64.b32encode(d).decode())


def url_key(url: Column) -> Column:
    """Sort key that keeps a site's pages together: ``com,example,www)/path``."""
    rest = ascii_lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^/?#]*://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.substring(rest, F.length(host) + 1, F.length(rest)))


def write_archives(pages: DataFrame, path: str, captured_at: Column, least_bytes: int = 0) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) under ``path``.

    Of equal payloads of at least ``least_bytes`` the one with the largest
    ``page_id`` is a response and the others are revisits that refer to it; rows
    that repeat that id are responses too. A null page counts as empty, a row
    without an id never refers to another record.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                        F.octet_length(payload).alias("size"), F.unhex(F.sha1(payload)).alias("sha1"))
    last = rows.filter(F.col("size") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("last"))
    rows = rows.join(last, "sha1", "left")
    revisit = F.coalesce(F.col("last") != F.col("page_id"), F.lit(False))

    def record_id(c: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id("page_id"),
        F.lit("\r\nWARC-Date: "), F.coalesce("date", F.lit("")),
        # Line ends in an address would end the header.
        F.lit("\r\nWARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), _base32("sha1"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {profile}\r\nWARC-Refers-To: "), record_id("last"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def parse_records(pieces: Iterator[str]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from archive text cut at blank lines.

    Blocks may hold blank lines themselves, so they end by their length.
    """
    ahead = bytearray()
    for piece in pieces:
        ahead += piece.encode() + END.encode()
        while ahead := ahead.lstrip(b"\r\n"):
            head, _, ahead = ahead.partition(END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            while len(ahead) < size:
                ahead += next(pieces).encode() + END.encode()
            yield fields, bytes(ahead[:size])
            del ahead[:size]


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """An index row for each record; responses are measured anew."""
    def rows() -> Iterator[tuple]:
        for fields, block in parse_records(v for b in batches for v in b["value"]):
            http, _, payload = block.partition(END.encode())
            size = int(http.decode().rsplit("Content-Length: ", 1)[1])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            refers = fields.get("WARC-Refers-To")
            if refers is None:
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield (fields["WARC-Date"], _page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                   fields["WARC-Type"], None if refers is None else _page(refers), size, digest)

    found = rows()
    while chunk := list(islice(found, ROWS)):
        out = pd.DataFrame(chunk, columns=["captured_at", "page_id", "url", "record_type", "refers_to",
                                           "payload_bytes", "payload_digest"])
        yield out.astype({"page_id": "Int64", "refers_to": "Int64"})


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that
    lost there, so the next row costs one comparison per level."""
    n = len(runs)
    heads = [next(r, None) for r in runs]

    def less(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and heads[a] is not None
        return heads[a] < heads[b]

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if less(b, a) else (a, b)
    winner = winners[1] if n > 1 else 0
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + n) // 2
        while node:
            if less(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the slices of all runs that fall into one range of the index."""
    runs: dict[int, list[tuple]] = {}
    columns: list[str] = []
    for batch in batches:
        columns = [c for c in batch.columns if c != "run"]
        rows = batch[columns].astype(object).where(batch[columns].notna(), None).itertuples(index=False, name=None)
        for run, row in zip(batch["run"], rows):
            key = (row[0], row[1], row[2] is not None, row[2] or 0)
            runs.setdefault(run, []).append((key, len(runs.get(run, ())), run, row))
    # A shuffle may deliver a run's blocks in another order; sorting is linear where it did not.
    merged = merge_runs([iter(sorted(r)) for r in runs.values()])
    while chunk := list(islice(merged, ROWS)):
        out = pd.DataFrame([row for *_, row in chunk], columns=columns)
        yield out.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture history of archives: one row per record, globally ordered by
    URL key, time and page. An empty folder of archives gives no rows.

    Every reading task sorts its own run, and the runs are written to the shared folder.
    They are cut at common bounds into ranges of about ``RANGE_ROWS`` rows, whatever the
    size of the archives, and one task per range merges the slices of all runs.
    """
    text = spark.read.option("lineSep", END).text(path)
    found = text.mapInPandas(_index, INDEX.split(", ", 1)[1]).withColumn("url_key", url_key(F.col("url")))
    order = ["url_key", "captured_at", "page_id"]
    columns = [c.split()[0] for c in INDEX.split(", ")]
    runs = stored(found.select(*columns, F.spark_partition_id().alias("run")).sortWithinPartitions(*order), "runs")
    # The run is part of the bounds, so many equal captures don't all fall into one range.
    return runs.repartitionByRange(runs.count() // RANGE_ROWS + 1, *order, "run").mapInPandas(_merge, INDEX)
