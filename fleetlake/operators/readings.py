"""Per-reading checks: range flags, latency, event-time fallback, alerts,
lateness and ordering per device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.bounds import SENSOR_BOUNDS, legacy_literal_flag, out_of_range
from fleetlake.operators.scan import running_max_before
from fleetlake.sources.messages import SENSOR_READING_COLUMNS, latency_ns


def range_flags(decoded: DataFrame, bounds: dict | None = None) -> DataFrame:
    rows = decoded.where(~F.col("corrupt"))
    return rows.select("topic", "partition", "offset",
                       out_of_range(bounds or SENSOR_BOUNDS).alias("out_of_range"),
                       legacy_literal_flag().alias("literal_flag"))


def row_latency(decoded: DataFrame) -> DataFrame:
    rows = decoded.where(~F.col("corrupt"))
    return rows.select("topic", "partition", "offset",
                       latency_ns(F.col("arrival"), F.col("time_ns")).alias("latency_ns"))


def drop_incomplete(decoded: DataFrame) -> DataFrame:
    """Readings with every field present and no NaN, as producers send them."""
    cond = ~F.col("corrupt")
    for c in SENSOR_READING_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    for c in ["acceleration", "acceleration_x", "acceleration_y", "acceleration_z",
              "humidity", "pressure", "temperature"]:
        cond = cond & ~F.isnan(c)
    cols = [c for c in decoded.columns if c != "corrupt"]
    return decoded.where(cond).select(*cols)


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Event time, falling back to the broker arrival time when missing."""
    rows = decoded.where(~F.col("corrupt"))
    has = F.col("readable_time").isNotNull()
    return rows.select("topic", "partition", "offset", "tenant_id", "dev_id",
                       F.coalesce("readable_time", "arrival").alias("event_time"),
                       F.when(has, "event").otherwise("arrival").alias("time_source"))


def threshold_alerts(decoded: DataFrame, bounds: dict | None = None) -> DataFrame:
    """One row per reading and measure outside its open range."""
    b = bounds or SENSOR_BOUNDS
    rows = decoded.where(~F.col("corrupt"))
    alerts = []
    for m, (lo, hi) in b.items():
        v = F.col(m).cast("double")
        crossed = v.isNotNull() & ~F.isnan(v) & ((v <= lo) | (v >= hi))
        alerts.append(F.when(crossed, F.struct(F.lit(m).alias("measure"), v.alias("value"),
                                               F.when(v <= lo, "low").otherwise("high").alias("bound"))))
    exploded = rows.select("topic", "partition", "offset", "tenant_id", "dev_id", "readable_time",
                           F.explode(F.array_compact(F.array(*alerts))).alias("a"))
    return exploded.select("topic", "partition", "offset", F.col("a.measure").alias("measure"),
                           "tenant_id", "dev_id", "readable_time", F.col("a.value").alias("value"),
                           F.col("a.bound").alias("bound"))


def late_arrivals(rows: DataFrame, window_seconds: int = 60, lateness_seconds: int = 60) -> DataFrame:
    """Per device: rows arriving after window end plus allowed lateness, rows
    stamped ahead of arrival, and the largest delay in seconds."""
    w_us = window_seconds * 1_000_000
    ev = F.unix_micros("readable_time")
    window_end = (F.floor(ev / F.lit(w_us)) + 1) * F.lit(w_us)
    arr = F.unix_micros("arrival")
    late = arr > window_end + F.lit(lateness_seconds * 1_000_000)
    return rows.groupBy("tenant_id", "dev_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("readable_time") > F.col("arrival")).alias("ahead_rows"),
        (F.max(arr - ev) / F.lit(1e6)).alias("max_lateness_s"))


def out_of_order_readings(rows: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """Per device, rows whose event time is older than one already received.

    The greatest earlier event time comes from a chunked running maximum in
    arrival order (``scan.running_max_before``), so a device that sends a
    large share of the rows is split over many tasks."""
    order = ["arrival", "partition", "offset"]
    keyed = rows.select("tenant_id", "dev_id", "readable_time", *order)
    scanned = running_max_before(keyed, ["tenant_id", "dev_id"], order, "readable_time", "_prev_max", num_chunks)
    flagged = scanned.select("tenant_id", "dev_id",
                             F.coalesce(F.col("readable_time") < F.col("_prev_max"), F.lit(False)).alias("ooo"))
    return flagged.groupBy("tenant_id", "dev_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("ooo").alias("out_of_order_rows"))
