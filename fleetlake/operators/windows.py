"""Event-time window reports over readings (batch and streaming alike).

Every report groups by tenant, device and an epoch-aligned window of
``readable_time``. The same functions run on a static DataFrame or on a
streaming one; partial aggregation happens map-side before the shuffle on the
grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.bounds import SENSOR_BOUNDS, out_of_range
from fleetlake.sources.messages import latency_ns
from fleetlake.tables import MEASURES

REPORT_COLUMNS = ["tenant_id", "dev_id", "window_start", "window_end", "temperature",
                  "acceleration", "humidity", "pressure", "total_output_rows",
                  "out_of_range_count", "processing_time_ns", "throughput_row_s"]
# The reading columns that ``minute_report`` uses.
REPORT_INPUT = ["tenant_id", "dev_id", "readable_time", "arrival", "time_ns", *MEASURES]


def _seconds(duration: str) -> int:
    value, unit = duration.split()
    factor = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(value) * factor


def finite(c: Column) -> Column:
    """The value when it is a number, null for null or NaN."""
    return F.when(~F.isnan(c), c)


def minute_report(rows: DataFrame, window: str = "60 seconds", bounds: dict | None = None,
                  with_latency: bool = True) -> DataFrame:
    """Per tenant, device and window: the four means, the row count, the count
    of out-of-range rows, the mean arrival latency and the throughput.

    Means skip nulls; a NaN value makes its mean NaN. Rows with a bad value
    still count in ``total_output_rows`` and throughput.
    """
    seconds = _seconds(window)
    aggs = [F.avg(m).alias(m) for m in MEASURES]
    aggs += [F.count(F.lit(1)).alias("total_output_rows"),
             F.sum(out_of_range(bounds or SENSOR_BOUNDS)).cast("long").alias("out_of_range_count")]
    if with_latency:
        aggs.append(F.avg(latency_ns(F.col("arrival"), F.col("time_ns"))).alias("processing_time_ns"))
    grouped = rows.groupBy("tenant_id", "dev_id", F.window("readable_time", window).alias("w")).agg(*aggs)
    cols = ["tenant_id", "dev_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            *MEASURES, "total_output_rows", "out_of_range_count"]
    if with_latency:
        cols.append("processing_time_ns")
    cols.append((F.col("total_output_rows") / F.lit(float(seconds))).alias("throughput_row_s"))
    return grouped.select(*cols)


def valid_only_report(rows: DataFrame, window: str = "60 seconds", bounds: dict | None = None) -> DataFrame:
    """Minute report whose means and count use valid rows only; bad rows are
    counted apart and give an error rate. Throughput still uses all rows."""
    seconds = _seconds(window)
    flag = out_of_range(bounds or SENSOR_BOUNDS)
    valid = flag == 0
    aggs = [F.avg(F.when(valid, F.col(m))).alias(m) for m in MEASURES]
    aggs += [F.count_if(valid).alias("valid_rows"), F.count_if(~valid).alias("out_of_range_count"),
             F.count(F.lit(1)).alias("_rows")]
    g = rows.groupBy("tenant_id", "dev_id", F.window("readable_time", window).alias("w")).agg(*aggs)
    return g.select("tenant_id", "dev_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), *MEASURES, "valid_rows", "out_of_range_count",
                    (F.col("out_of_range_count") / F.col("_rows")).alias("error_rate"),
                    (F.col("_rows") / F.lit(float(seconds))).alias("throughput_row_s"))


def sliding_stats(rows: DataFrame, size: str = "300 seconds", slide: str = "60 seconds") -> DataFrame:
    """Moving mean, minimum and maximum of each measure per device.

    Rows are first reduced to one partial aggregate per device and slide step
    (sum, count, min, max of non-null, non-NaN values); each partial is then
    credited to the ``size / slide`` windows that contain its step. The
    multiplication by the window overlap therefore applies to the small
    per-step aggregate rather than to every reading.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    steps = size_s // slide_s
    step_us = slide_s * 1_000_000
    step = F.floor(F.unix_micros("readable_time") / F.lit(step_us)).cast("long")
    partial_aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURES:
        v = finite(F.col(m)).cast("double")
        partial_aggs += [F.sum(v).alias(f"{m}_sum"), F.count(v).alias(f"{m}_n"),
                         F.min(v).alias(f"{m}_min"), F.max(v).alias(f"{m}_max")]
    partial = rows.groupBy("tenant_id", "dev_id", step.alias("step")).agg(*partial_aggs)
    spread = partial.withColumn("window_step", F.explode(
        F.sequence(F.col("step") - F.lit(steps - 1), F.col("step"))))
    final_aggs = [F.sum("rows").alias("rows")]
    for m in MEASURES:
        final_aggs += [(F.sum(f"{m}_sum") / F.sum(f"{m}_n")).alias(f"{m}_mean"),
                       F.min(f"{m}_min").alias(f"{m}_min"), F.max(f"{m}_max").alias(f"{m}_max")]
    out = spread.groupBy("tenant_id", "dev_id", "window_step").agg(*final_aggs)
    start = F.timestamp_micros(F.col("window_step") * F.lit(step_us))
    cols = ["tenant_id", "dev_id", start.alias("window_start"),
            (start + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"), F.col("rows").cast("long").alias("rows")]
    for m in ["temperature", "humidity", "pressure", "acceleration"]:
        cols += [f"{m}_mean", f"{m}_min", f"{m}_max"]
    return out.select(*cols)


def fleet_stats(rows: DataFrame, window: str = "60 seconds") -> DataFrame:
    """Per tenant and window: means over all devices and the devices reporting."""
    aggs = [F.avg(finite(F.col(m))).alias(m) for m in MEASURES]
    aggs += [F.count(F.lit(1)).alias("rows"), F.count_distinct("dev_id").alias("devices")]
    g = rows.groupBy("tenant_id", F.window("readable_time", window).alias("w")).agg(*aggs)
    return g.select("tenant_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *MEASURES, "rows", "devices")


def approx_active_devices(rows: DataFrame, period: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per tenant and period (HyperLogLog++)."""
    g = rows.groupBy("tenant_id", F.window("readable_time", period).alias("w")).agg(
        F.approx_count_distinct("dev_id", rsd).alias("devices_estimate"), F.count(F.lit(1)).alias("rows"))
    return g.select("tenant_id", F.col("w.start").alias("hour_start"),
                    F.col("devices_estimate").cast("long"), "rows")


def arrival_latency_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival lateness (ms) per tenant.

    ``percentile_approx`` returns observed values whose rank is within
    ``1 / accuracy`` of the exact rank, computed from mergeable sketches."""
    lateness = ((F.unix_micros("arrival") - F.unix_micros("readable_time")) / F.lit(1000.0))
    q = F.percentile_approx(lateness, [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select("tenant_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
