"""Topic sources and a replayable topic log.

In production the records come from the message broker
(``format('kafka')`` with ``subscribe``). Any source with the broker's
column layout (topic, partition, offset, timestamp, key, value) works the
same, so the jobs take the reader as a parameter. ``stage_topic_log`` writes
records that Spark has read from a table into a folder of Parquet files, one
arrival slice at a time, so a file-source stream replays them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.messages import distinct_records
from fleetlake.tables import RECORD_SCHEMA


def read_topics(spark: SparkSession, topics: list[str] | None, source: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Stream the records of ``topics``, or of every topic if that is None.

    ``fmt='kafka'``: ``source`` is the bootstrap servers and the topics are
    subscribed. Otherwise ``source`` is a folder of files in the record layout.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        wanted = ("subscribePattern", ".*") if topics is None else ("subscribe", ",".join(topics))
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source).option(*wanted)
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load().select(*[c.name for c in RECORD_SCHEMA.fields])
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    for k, v in opts.items():
        reader = reader.option(k, v)
    records = reader.load(source)
    return records if topics is None else records.where(F.col("topic").isin(*topics))


def arrival_slices(records: DataFrame, n: int, order_col: str = "timestamp") -> list[DataFrame]:
    """Split records into ``n`` consecutive arrival ranges (by quantiles)."""
    recs = distinct_records(records)
    us = F.unix_micros(order_col)
    probs = [i / n for i in range(1, n)]
    # Bounds need not be exact, so repeated rows count and no payload is read for them.
    bounds = records.select(F.percentile_approx(us, probs, 10_000).alias("b")).first()["b"] if n > 1 else []
    edges = [None, *sorted(set(bounds or [])), None]
    out = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us > F.lit(lo))
        if hi is not None:
            cond = cond & (us <= F.lit(hi))
        out.append(recs.where(cond))
    return out


def stage_topic_log(slice_df: DataFrame, folder: str) -> None:
    """Append one arrival slice of records to a replay folder. A topic's records lie
    together in each file, so a reader of one topic skips the payloads of the others."""
    cols = [c.name for c in RECORD_SCHEMA.fields]
    slice_df.select(*cols).sortWithinPartitions("topic", "timestamp", "partition", "offset").write.mode(
        "append").parquet(folder)
