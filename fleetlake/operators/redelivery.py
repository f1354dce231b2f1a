"""Removal of redelivered records: which copies of a payload are kept.

Reading copies in order, a copy is kept if none was kept within the delay before it.
So every kept copy has one next kept copy: the first that comes more than the delay
after it. These links don't depend on which copies are kept, so all of them are made
at once, and the kept copies are those that the links reach from the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import shared_dir

PAYLOAD = ["topic", "payload"]


def _join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join by sorting both sides. All tables here grow with the records, and a side that
    happens to be small enough to broadcast would go through the driver at every step."""
    return left.join(right.hint("merge"), on, how)


def next_kept(times: DataFrame, delay_us: int) -> DataFrame:
    """For each time of a payload the first one more than the delay later, as ``next``.

    Times fall into slots as long as the delay, so the place to look is in the next
    slot, and a payload with any number of copies spreads over its slots. Only the
    first time of each slot is ever compared along the whole payload.
    """
    width = delay_us + 1
    slot = F.expr(f"(at - pmod(at, {width})) div {width}")
    asked = times.select(*PAYLOAD, (slot + 1).alias("slot"), (F.col("at") + width).alias("place"), F.col("at").alias("from"))
    there = times.select(*PAYLOAD, slot.alias("slot"), F.col("at").alias("place"), F.lit(None).cast("long").alias("from"))
    onward = Window.partitionBy(*PAYLOAD, "slot").orderBy("place").rangeBetween(0, Window.unboundedFollowing)
    found = asked.unionByName(there).withColumn("next", F.min(F.when(F.col("from").isNull(), F.col("place"))).over(onward))
    # Where the next slot has nothing late enough, the following slot that has any does.
    heads = there.groupBy(*PAYLOAD, "slot").agg(F.min("place").alias("head")).unionByName(
        asked.select(*PAYLOAD, "slot", F.lit(None).cast("long").alias("head")).distinct())
    after = Window.partitionBy(*PAYLOAD).orderBy("slot").rangeBetween(1, Window.unboundedFollowing)
    heads = heads.withColumn("later", F.min("head").over(after)).groupBy(*PAYLOAD, "slot").agg(F.min("later").alias("later"))
    found = _join(found.where(F.col("from").isNotNull()), heads, [*PAYLOAD, "slot"])
    return found.select(*PAYLOAD, F.col("from").alias("at"), F.coalesce("next", "later").alias("next")).where(
        "next IS NOT NULL")


def kept_times(times: DataFrame, delay_us: int) -> DataFrame:
    """The times at which a copy of a payload is kept. ``times`` has ``topic``,
    ``payload`` and ``at`` (microseconds), each combination once.

    Links are followed by doubling: after k steps the first 2**k kept times are known
    and links are 2**k long. Payloads whose copies all come within the delay, nearly
    all of them, have one kept time and no links.
    """
    shared_dir(times.sparkSession)
    spans = times.groupBy(*PAYLOAD).agg(F.min("at").alias("at"), F.max("at").alias("last")).checkpoint()
    long = spans.where(F.col("last") - F.col("at") > delay_us).select(*PAYLOAD)
    kept = spans.select(*PAYLOAD, "at")
    links = next_kept(_join(times, long, PAYLOAD, "left_semi").checkpoint(), delay_us).checkpoint()
    reached = _join(kept, long, PAYLOAD, "left_semi")
    found = [kept]
    while links.take(1):
        further = _join(reached, links, [*PAYLOAD, "at"]).select(*PAYLOAD, F.col("next").alias("at")).checkpoint()
        found.append(further)
        reached = reached.unionByName(further)
        onward = links.select(*PAYLOAD, F.col("at").alias("next"), F.col("next").alias("end"))
        links = _join(links, onward, [*PAYLOAD, "next"]).select(*PAYLOAD, "at", F.col("end").alias("next")).checkpoint()
    for part in found[1:]:
        kept = kept.unionByName(part)
    return kept


def dedup_deliveries(records: DataFrame, delay_s: int = 600) -> DataFrame:
    """Drop records whose value was kept on the same topic at most ``delay_s`` seconds
    earlier, in the order of timestamp, partition and offset. Records without a value
    are left out.

    Values are compared by their SHA-256 digest, so payloads are never shuffled.
    """
    digest = F.unhex(F.sha2("value", 256)).alias("payload")
    copies = records.where(F.col("value").isNotNull()).select(
        "topic", digest, F.unix_micros("timestamp").alias("at"), F.struct("partition", "offset", "timestamp").alias("record"))
    shared_dir(records.sparkSession)
    first = copies.groupBy(*PAYLOAD, "at").agg(F.min("record").alias("record")).checkpoint()
    kept = kept_times(first.select(*PAYLOAD, "at"), delay_s * 1_000_000)
    return _join(first, kept, [*PAYLOAD, "at"]).select("topic", "record.partition", "record.offset", "record.timestamp")
