"""Health of devices: silent stretches, and hours unlike the same hour before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.tables import MEASURES


def reporting_gaps(readings: DataFrame, period_s: int = 5, periods: int = 3) -> DataFrame:
    """Stretches of event time without a reading, longer than ``periods`` sampling
    periods. A device that is silent at the end has a row with a null ``gap_end``.

    Times are compared inside a device's days first; a small table of each day's
    first and last time links the days, so no task orders a whole device.
    """
    limit = period_s * periods
    seen = readings.where("dev_id IS NOT NULL AND event_time IS NOT NULL").select(
        "tenant_id", "dev_id", F.to_date("event_time").alias("day"), "event_time").distinct()
    inside = Window.partitionBy("tenant_id", "dev_id", "day").orderBy("event_time")
    within_days = seen.select("tenant_id", "dev_id", F.col("event_time").alias("gap_start"),
                              F.lead("event_time").over(inside).alias("gap_end")).where("gap_end IS NOT NULL")
    days = seen.groupBy("tenant_id", "dev_id", "day").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    following = F.lead("first").over(Window.partitionBy("tenant_id", "dev_id").orderBy("day"))
    between_days = days.select("tenant_id", "dev_id", F.col("last").alias("gap_start"), following.alias("gap_end"))
    gaps = within_days.unionByName(between_days)
    latest = seen.select(F.max("event_time")).scalar()
    length = (F.unix_micros(F.coalesce("gap_end", latest)) - F.unix_micros("gap_start")) / 1e6
    return gaps.withColumn("gap_s", length).where(F.col("gap_s") > limit)


def unusual_hours(store: DataFrame, days: int = 3, deviations: float = 3.0, slack: float = 0.001) -> DataFrame:
    """Hourly means of each measure against the device's means at the same hour of
    day on all earlier days; hours with fewer than ``days`` of those are left out."""
    finite = {m: F.when(~F.isnan(m) & (F.abs(m) != float("inf")), F.col(m).cast("double")) for m in MEASURES}
    hours = store.groupBy("tenant_id", "dev_id", F.date_trunc("hour", "readable_time").alias("hour_start")).agg(
        *[F.avg(c).alias(m) for m, c in finite.items()])
    values = hours.unpivot(["tenant_id", "dev_id", "hour_start"], MEASURES, "measure", "value").where("value IS NOT NULL")
    earlier = (Window.partitionBy("tenant_id", "dev_id", "measure", F.hour("hour_start")).orderBy("hour_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    compared = values.select("*", F.count("value").over(earlier).alias("history_days"),
                             F.avg("value").over(earlier).alias("expected"),
                             F.stddev_pop("value").over(earlier).alias("_spread")).where(F.col("history_days") >= days)
    far = F.abs(F.col("value") - F.col("expected")) > deviations * F.col("_spread") + slack
    return compared.withColumn("unusual", far).drop("_spread")
