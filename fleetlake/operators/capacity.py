"""Figures for planning: load of serverless apps, and volume against quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.scan import running_max_before, running_sums

# Exact to 18 decimals. One digit less than the type can hold, so that differences fit.
SECONDS = "decimal(37,18)"


def app_capacity(traces: DataFrame, keep_alive_s: int = 600) -> DataFrame:
    """Per tenant and app: invocations, busy time, peak concurrency and cold starts.

    An invocation is cold unless an earlier one of the app ended less than
    ``keep_alive_s`` before it started, or later. Running totals are taken in
    chunks of time, so an app with a third of all rows is not one task.
    """
    def seconds(c: str):
        text = F.regexp_replace(c, r"^\s+|\s+\z", "")
        return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast(SECONDS))

    app = ["tenant_id", "app"]
    runs = traces.select(*app, seconds("end_timestamp").alias("end"), seconds("duration").alias("took"))
    runs = runs.dropna(subset=["end", "took"]).withColumn("start", F.col("end") - F.col("took"))
    starts = runs.groupBy(*app, "start").agg(F.count("*").alias("n"), F.max("end").alias("last_end"),
                                             F.sum(F.col("took").cast("double")).alias("busy")).checkpoint()
    before = running_max_before(starts, app, ["start"], "last_end", "before")
    cold = F.col("before").isNull() | (F.col("before") < F.col("start") - keep_alive_s)
    load = before.groupBy(*app).agg(F.sum("n").alias("invocations"), F.sum("busy").alias("busy_s"),
                                    F.sum(F.when(cold, F.col("n")).otherwise(0)).alias("cold_starts"))
    ends = runs.groupBy(*app, F.col("end").cast("decimal(38,18)").alias("at")).agg((-F.count("*")).alias("change"))
    changes = starts.select(*app, F.col("start").alias("at"), F.col("n").alias("change")).unionByName(ends)
    changes = changes.groupBy(*app, "at").agg(F.sum("change").alias("change")).checkpoint()
    running = running_sums(changes, app, ["at"], {"running": F.col("change")})
    peak = running.groupBy(*app).agg(F.max("running").alias("peak_running"))
    return load.join(peak, app).select(*app, "invocations", "busy_s", "peak_running", "cold_starts")


def daily_volume(files: DataFrame, messages: DataFrame, file_policies: DataFrame, stream_policies: DataFrame) -> DataFrame:
    """Per tenant and UTC day: submissions, bytes, acceptance, and the share of the
    quota in use at the end of the day. ``files`` and ``messages`` are decisions."""
    file_day = F.timestamp_seconds(F.expr("receive_ns div 1000000000"))
    sent = files.select("tenant_id", file_day.alias("at"), F.col("file_size").alias("size"), "status").unionByName(
        messages.select("tenant_id", F.col("timestamp").alias("at"), "size", "status"))
    accepted, size = F.col("status") == 201, F.coalesce("size", F.lit(0))
    days = sent.groupBy("tenant_id", F.date_format("at", "yyyy-MM-dd").alias("day")).agg(
        F.count("*").alias("records"), F.sum(size).alias("bytes"),
        F.sum(F.when(accepted, size).otherwise(0)).alias("accepted_bytes"),
        F.avg(accepted.cast("int")).alias("acceptance_rate"))
    limits = [p.select("tenant_id", "uploaded_data_size", "max_memory_size") for p in (file_policies, stream_policies)]
    quota = limits[0].unionByName(limits[1]).groupBy("tenant_id").agg(
        F.sum("uploaded_data_size").alias("_opening"), F.sum("max_memory_size").alias("_quota"))
    so_far = F.sum("accepted_bytes").over(Window.partitionBy("tenant_id").orderBy("day"))
    share = F.try_divide((F.col("_opening") + so_far).cast("double"), F.col("_quota").cast("double"))
    return days.join(quota, "tenant_id").withColumn("quota_share", share).drop("_opening", "_quota")
