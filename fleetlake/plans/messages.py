"""Queries over the broker records: decoding, per-reading checks and the
event-time window reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import readings as R
from fleetlake.operators import windows as W
from fleetlake.session import ensure_utc
from fleetlake.sources import messages as M
from fleetlake.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    return read_table(spark, tables_dir, "telemetry_messages"), read_table(spark, tables_dir, "stream_policies")


def decoded_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records of sensor tenants decoded into typed readings."""
    records, policies = _inputs(spark, tables_dir)
    return M.decode_sensor_records(records, policies)


def decoded_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records of trace tenants decoded into the four trace fields."""
    records, policies = _inputs(spark, tables_dir)
    return M.decode_trace_records(records, policies)


def report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.readings(decoded_sensor(spark, tables_dir))


def range_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range flag of each reading, beside the legacy literal predicate."""
    return R.range_flags(decoded_sensor(spark, tables_dir))


def row_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send-to-arrival delay of each reading in nanoseconds."""
    return R.row_latency(decoded_sensor(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with every field present, as producers send them."""
    return R.drop_incomplete(decoded_sensor(spark, tables_dir))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with an event time, falling back to broker arrival."""
    return R.with_event_time(decoded_sensor(spark, tables_dir))


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per reading and crossed environmental limit."""
    return R.threshold_alerts(decoded_sensor(spark, tables_dir))


def device_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, device and event-time minute: means, counts, latency and
    throughput over all records (the final state of the streaming report)."""
    return W.minute_report(report_rows(spark, tables_dir))


def valid_only_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute report over valid readings only, with an error rate."""
    return W.valid_only_report(report_rows(spark, tables_dir))


def sliding_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute moving statistics per device, advancing every minute."""
    return W.sliding_stats(report_rows(spark, tables_dir))


def fleet_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and minute: means over all devices and devices reporting."""
    return W.fleet_stats(report_rows(spark, tables_dir))


def approx_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per tenant and hour."""
    return W.approx_active_devices(report_rows(spark, tables_dir))


def arrival_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of arrival lateness per tenant."""
    rows = decoded_sensor(spark, tables_dir)
    rows = rows.where(~rows.corrupt & rows.readable_time.isNotNull())
    return W.arrival_latency_quantiles(rows)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: late rows, rows stamped ahead of arrival, largest delay."""
    return R.late_arrivals(report_rows(spark, tables_dir))


def out_of_order_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: rows older than an event time already received."""
    return R.out_of_order_readings(report_rows(spark, tables_dir))
