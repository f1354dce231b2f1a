"""Data-quality operators on broker records: schema drift and the quarantine of
admitted records that cannot load."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.sources.messages import (
    keep_decoded, presence_column, value_text_lossy, with_sensor_values, with_trace_values,
)
from fleetlake.sources.staged import sensor_row_checks
from fleetlake.tables import SENSOR_FIELDS

# Decoded column checked for each expected field.
DECODED_OF = {"time": "time_ns", "readable_time": "readable_time", "dev-id": "dev_id"}


def schema_drift(decoded_with_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per tenant and field: records, missing, mistyped and extra counts; and
    the records held back for a missing or mistyped expected field.

    ``decoded_with_text``: records that are objects, from ``with_sensor_values``.
    """
    decoded_with_text = decoded_with_text.withColumn("_names", P.json_names(F.col("_text")))
    keys = F.col("_names")
    has_dash = F.array_contains(keys, "dev-id")
    present = {f: F.col(presence_column(f)) for f in SENSOR_FIELDS}
    flags = []
    for f in SENSOR_FIELDS:
        col = F.col(DECODED_OF.get(f, f))
        flags += [(~present[f]).alias(f"_miss_{f}"), (present[f] & col.isNull()).alias(f"_bad_{f}")]
    expected = F.array(*[F.lit(f) for f in SENSOR_FIELDS])
    extra = F.filter(keys, lambda k: ~F.array_contains(expected, k) & ~((k == "dev_id") & ~has_dash))
    rows = decoded_with_text.select("tenant_id", "topic", "partition", "offset", *flags, extra.alias("_extra"))
    counts = rows.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(f"_miss_{f}").alias(f"m{i}") for i, f in enumerate(SENSOR_FIELDS)],
        *[F.count_if(f"_bad_{f}").alias(f"b{i}") for i, f in enumerate(SENSOR_FIELDS)])
    per_field = counts.select("tenant_id", "records", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"m{i}").alias("missing"), F.col(f"b{i}").alias("mistyped"))
        for i, f in enumerate(SENSOR_FIELDS)])).alias("s")).select(
        "tenant_id", "s.field", "records", F.col("s.missing").cast("long").alias("missing"),
        F.col("s.mistyped").cast("long").alias("mistyped"), F.lit(0).cast("long").alias("extra"))
    extras = rows.select("tenant_id", F.explode(F.array_distinct("_extra")).alias("field")).groupBy(
        "tenant_id", "field").agg(F.count(F.lit(1)).alias("extra"))
    extras = extras.join(counts.select("tenant_id", "records"), "tenant_id").select(
        "tenant_id", "field", "records", F.lit(0).cast("long").alias("missing"),
        F.lit(0).cast("long").alias("mistyped"), F.col("extra").cast("long"))
    bad_any = F.lit(False)
    for f in SENSOR_FIELDS:
        bad_any = bad_any | F.col(f"_miss_{f}") | F.col(f"_bad_{f}")
    held = rows.where(bad_any).select("tenant_id", "topic", "partition", "offset")
    return per_field.unionByName(extras), held


def message_quarantine(admitted: DataFrame, trace_tenants: tuple[str, ...]) -> DataFrame:
    """Admitted records that cannot be loaded, with the first reason:
    corrupt, missing_field or bad_value. ``admitted``: tenant_id, topic,
    partition, offset and value of records with status 201."""
    base = admitted.select("tenant_id", "topic", "partition", "offset", "value",
                           P.utf8_text(F.col("value")).alias("_text"))
    keys = ["app", "func", "end_timestamp"]
    present = reduce(and_, [F.col(presence_column(f)) for f in keys])
    typed = reduce(and_, [F.col(f).isNotNull() for f in keys])
    trace = F.col("tenant_id").isin(*trace_tenants)
    traces = with_trace_values(base.where(trace)).select(
        "topic", "partition", "offset", "tenant_id", "value",
        F.when(~F.col("_obj"), "corrupt").when(~present, "missing_field").when(~typed, "bad_value")
        .alias("reason"))
    sensors = sensor_row_checks(with_sensor_values(base.where(~trace), "_text", integral_axes=True),
                                ["topic", "partition", "offset", "tenant_id", "value"])
    sensors = sensors.select("topic", "partition", "offset", "tenant_id", "value",
                             F.when(F.col("reason") == "not_object", "corrupt").otherwise(F.col("reason"))
                             .alias("reason"))
    bad = F.col("reason").isNotNull()
    out = keep_decoded(traces, bad).unionByName(keep_decoded(sensors, bad))
    return out.select("topic", "partition", "offset", "tenant_id", "reason",
                      value_text_lossy(F.col("value")).alias("value_text"))
