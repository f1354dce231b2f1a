"""Rows to JSON messages and back (the broker's topic layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.windows import REPORT_COLUMNS
from fleetlake.tables import SENSOR_STORE_COLUMNS

MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": MICROS_UTC}

REPORT_SCHEMA = T.StructType([
    T.StructField("tenant_id", T.StringType()), T.StructField("dev_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    *[T.StructField(m, T.DoubleType()) for m in ["temperature", "acceleration", "humidity", "pressure"]],
    T.StructField("total_output_rows", T.LongType()), T.StructField("out_of_range_count", T.LongType()),
    T.StructField("processing_time_ns", T.DoubleType()), T.StructField("throughput_row_s", T.DoubleType()),
])


def publish_sensor_rows(store: DataFrame, topics: DataFrame) -> DataFrame:
    """One message per complete stored reading: key dev_id, value the reading
    as JSON with ``dev-id``, time as text and floats written exactly."""
    complete = F.lit(True)
    for c in SENSOR_STORE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    rows = store.where(complete).join(topics, "tenant_id")
    value = F.to_json(F.struct(
        F.col("time").alias("time"),
        F.date_format("readable_time", MICROS_UTC).alias("readable_time"),
        F.col("acceleration").cast("double").alias("acceleration"),
        "acceleration_x", "acceleration_y", "acceleration_z", "battery",
        F.col("humidity").cast("double").alias("humidity"),
        F.col("pressure").cast("double").alias("pressure"),
        F.col("temperature").cast("double").alias("temperature"),
        F.col("dev_id").alias("dev-id")), JSON_OPTIONS)
    return rows.select("topic", F.col("dev_id").alias("key"), value.alias("value"))


def report_messages(report: DataFrame) -> DataFrame:
    """Report rows as messages: topic ``<tenant>_report``, string key
    ``dev_id@window_start``, value every column as JSON (nulls kept)."""
    key = F.concat(F.col("dev_id"), F.lit("@"), F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    value = F.to_json(F.struct(*[F.col(c) for c in REPORT_COLUMNS]), JSON_OPTIONS)
    return report.select(F.concat(F.col("tenant_id"), F.lit("_report")).alias("topic"),
                         key.alias("key"), value.alias("value"))


def with_offsets(messages: DataFrame) -> DataFrame:
    """Give published messages a partition and rising offsets, as a broker
    would (unique and increasing in publish order, not consecutive)."""
    return messages.select("*", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))


def read_back_reports(messages: DataFrame, tenant_id: str | None = None) -> DataFrame:
    """Parse report messages; keep the highest offset per (topic, device,
    window); skip values that are not one JSON object."""
    msgs = messages
    if tenant_id is not None:
        msgs = msgs.where(F.col("topic") == F.lit(f"{tenant_id}_report"))
    text = F.col("value").cast("string")
    parsed = msgs.select("topic", "offset", F.from_json(text, REPORT_SCHEMA).alias("r"),
                         F.ltrim(text).startswith("{").alias("_obj"))
    parsed = parsed.where(F.col("_obj") & F.col("r").isNotNull() & F.col("r.dev_id").isNotNull()
                          & F.col("r.window_start").isNotNull())
    latest = parsed.groupBy("topic", F.col("r.dev_id").alias("_d"), F.col("r.window_start").alias("_w")).agg(
        F.max_by("r", "offset").alias("r"))
    tenant = F.regexp_replace("topic", "_report$", "")
    cols = [tenant.alias("tenant_id") if c == "tenant_id" else F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS]
    return latest.select(*cols)



