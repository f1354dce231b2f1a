"""Redelivery removal on the record stream.

State per topic and payload holds the broker times at which copies were kept, as far
back as a late record could still come close to one of them. So a late record is
judged by what was kept before its own time, not by later copies. The state expires
once the watermark has passed the last kept time and the delay.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KEPT_SCHEMA = "topic string, partition int, offset long, timestamp timestamp"


def dedup_stream(records: DataFrame, delay_s: int = 600, lateness_s: int = 7200) -> DataFrame:
    """Kept records of a stream: those without a kept copy of the same value and topic
    at most ``delay_s`` seconds before them.

    Records may come up to ``lateness_s`` seconds behind the latest one; later ones are
    lost. The result equals the batch rule's, whatever the micro-batches, if copies of
    a payload come in order. A record is given out at once, so an older copy that comes
    after it is kept besides it.
    """
    delay_us = delay_s * 1_000_000

    def keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["_ts", "partition", "offset"],
                                                                      kind="mergesort")
        times = list(state.get[0]) if state.exists else []
        keep = []
        for at in pdf["_ts"].tolist():
            place = bisect_right(times, at)
            new = not place or at - times[place - 1] > delay_us
            keep.append(new)
            if new:
                times.insert(place, at)
        oldest = state.getCurrentWatermarkMs() * 1000 - delay_us
        state.update(([t for t in times if t >= oldest],))
        state.setTimeoutTimestamp(max(times[-1] // 1000 + delay_s * 1000, state.getCurrentWatermarkMs()) + 1)
        yield pdf.loc[keep, ["topic", "partition", "offset", "timestamp"]]

    rows = (records.where(F.col("value").isNotNull())
            .withWatermark("timestamp", f"{lateness_s} seconds")
            .select("topic", F.sha2("value", 256).alias("payload"), "partition", "offset", "timestamp",
                    F.unix_micros("timestamp").alias("_ts")))
    return rows.groupBy("topic", "payload").applyInPandasWithState(
        keep_first, KEPT_SCHEMA, "kept_us array<long>", "append", GroupStateTimeout.EventTimeTimeout)
