"""Queries for data quality and for publishing rows as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.operators import publish as PB
from fleetlake.operators import quality as Q
from fleetlake.operators.redelivery import dedup_deliveries as dedup
from fleetlake.operators.joins import bounded_broadcast
from fleetlake.plans.admission import message_decisions
from fleetlake.plans.messages import device_window_report
from fleetlake.session import ensure_utc, scratch_path, shared_dir
from fleetlake.sources import messages as M
from fleetlake.tables import TRACE_TENANTS, read_table


def schema_drift_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    records = read_table(spark, tables_dir, "telemetry_messages")
    policies = read_table(spark, tables_dir, "stream_policies")
    rows = M.distinct_records(M.attach_tenant(records.select("topic", "partition", "offset", "value"),
                                              policies, "sensor"))
    texts = rows.select("tenant_id", "topic", "partition", "offset", P.utf8_text(F.col("value")).alias("_text"))
    return Q.schema_drift(M.with_sensor_values(texts).where("_obj"))


def run_schema_drift(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the records held back for a missing or mistyped expected field
    (partitioned by tenant) and return the per-field counts."""
    counts, held = schema_drift_tables(spark, tables_dir)
    held.write.mode("overwrite").partitionBy("tenant_id").parquet(f"{out_dir}/schema_holdback")
    return counts


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, mistyped and extra fields per tenant and field name; the
    incompatible records are held back in a table of their own."""
    shared_dir(spark)
    return run_schema_drift(spark, tables_dir, scratch_path(spark, "schema-drift"))


def dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor records without at-least-once redeliveries (ten-minute delay)."""
    ensure_utc(spark)
    records = read_table(spark, tables_dir, "telemetry_messages")
    policies = read_table(spark, tables_dir, "stream_policies")
    recs = M.distinct_records(M.attach_tenant(
        records.select("topic", "partition", "offset", "timestamp", "value"), policies, "sensor"))
    return dedup(recs)


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted records that cannot be loaded, with a reason."""
    ensure_utc(spark)
    records = read_table(spark, tables_dir, "telemetry_messages")
    dec = message_decisions(spark, tables_dir).where(F.col("status") == 201).select(
        "topic", "partition", "offset", "tenant_id")
    values = M.distinct_records(records.select("topic", "partition", "offset", "value"))
    admitted = dec.join(values, ["topic", "partition", "offset"])
    return Q.message_quarantine(admitted, TRACE_TENANTS)


def publish_sensor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete stored readings as one JSON message each on the tenant's topic."""
    ensure_utc(spark)
    store = read_table(spark, tables_dir, "sensor_store")
    topics = bounded_broadcast(read_table(spark, tables_dir, "stream_policies").select("tenant_id", "topic"))
    return PB.publish_sensor_rows(store, topics)


def window_report_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minute report row as one JSON message on the tenant's report topic."""
    return PB.report_messages(device_window_report(spark, tables_dir))


def window_report_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published report messages read back into typed rows, latest version per
    device window, for every tenant's report topic."""
    published = PB.with_offsets(window_report_publish(spark, tables_dir))
    return PB.read_back_reports(published)
