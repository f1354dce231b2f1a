"""Queries for running the platform: device health, capacity, delivery, schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import capacity, delivery, devices, schemas
from fleetlake.plans.admission import ADMIT_FILES_SQL, ADMIT_MESSAGES_SQL, file_decisions, message_decisions
from fleetlake.session import ensure_utc, scratch_path, shared_dir
from fleetlake.sources.messages import attach_tenant, distinct_records
from fleetlake.tables import read_table


def device_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a device sent no reading, open ones included."""
    ensure_utc(spark)
    return devices.reporting_gaps(read_table(spark, tables_dir, "device_readings"))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hours in which a device differs from its own earlier days."""
    ensure_utc(spark)
    return devices.unusual_hours(read_table(spark, tables_dir, "sensor_store"))


def app_capacity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, peak concurrency and cold starts of every serverless app."""
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return capacity.app_capacity(read_table(spark, tables_dir, "trace_store"))


def tenant_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes, acceptance and quota use per tenant and day."""
    return capacity.daily_volume(file_decisions(spark, tables_dir), message_decisions(spark, tables_dir),
                                 read_table(spark, tables_dir, "file_policies"),
                                 read_table(spark, tables_dir, "stream_policies"))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, whether each admitted record was loaded exactly once."""
    return delivery.delivery_audit(read_table(spark, tables_dir, "telemetry_messages"),
                                   message_decisions(spark, tables_dir), read_table(spark, tables_dir, "message_load_log"))


def run_schema_registry(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write held-back records to ``out_dir/held_back`` and a notice for each
    version that is not accepted to ``out_dir/notices``; return the counts."""
    ensure_utc(spark)
    versions = schemas.accepted_versions(read_table(spark, tables_dir, "message_schemas"))
    records = read_table(spark, tables_dir, "telemetry_messages").select("topic", "partition", "offset", "timestamp", "value")
    sent = distinct_records(attach_tenant(records, read_table(spark, tables_dir, "stream_policies")))
    checked_path = f"{out_dir}/checked"
    schemas.check_records(sent, versions).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    checked.where("held_back").drop("held_back").write.parquet(f"{out_dir}/held_back")
    listed = versions.select("tenant_id", F.explode("versions").alias("v")).select("tenant_id", "v.version", "v.accepted_version")
    notice = F.format_string("Version %d is not accepted; version %d stays in force.", "version", "accepted_version")
    listed.where("version <> accepted_version").withColumn("notice", notice).write.parquet(f"{out_dir}/notices")
    counts = checked.groupBy("tenant_id", "version").agg(F.count("*").alias("records"), F.count_if("held_back").alias("held_back"))
    return listed.join(counts, ["tenant_id", "version"], "left").fillna(0, ["records", "held_back"])


def tenant_schema_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted schema version of each tenant, and records held back."""
    shared_dir(spark)
    return run_schema_registry(spark, tables_dir, scratch_path(spark, "schema-registry"))


# Reference SQL (DuckDB dialect).

DEVICE_REPORTING_GAPS_SQL = """
WITH s AS (SELECT DISTINCT tenant_id, dev_id, event_time FROM device_readings
           WHERE dev_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT tenant_id, dev_id, event_time AS gap_start,
             lead(event_time) OVER (PARTITION BY tenant_id, dev_id ORDER BY event_time) AS gap_end,
             max(event_time) OVER () AS latest FROM s)
SELECT tenant_id, dev_id, gap_start, gap_end,
       (epoch_us(coalesce(gap_end, latest)) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM g WHERE epoch_us(coalesce(gap_end, latest)) - epoch_us(gap_start) > 15000000
"""

UNUSUAL_HOURS_SQL = """
WITH m AS (UNPIVOT (SELECT tenant_id, dev_id, date_trunc('hour', readable_time) AS hour_start,
                           temperature::DOUBLE AS temperature, humidity::DOUBLE AS humidity,
                           pressure::DOUBLE AS pressure, acceleration::DOUBLE AS acceleration FROM sensor_store)
           ON temperature, humidity, pressure, acceleration INTO NAME measure VALUE v),
h AS (SELECT tenant_id, dev_id, hour_start, measure, avg(v) AS value FROM m WHERE isfinite(v) GROUP BY ALL)
SELECT a.tenant_id, a.dev_id, a.hour_start, a.measure, a.value, count(*) AS history_days, avg(b.value) AS expected,
       abs(a.value - avg(b.value)) > 3 * stddev_pop(b.value) + 0.001 AS unusual
FROM h a JOIN h b ON a.tenant_id = b.tenant_id AND a.dev_id = b.dev_id AND a.measure = b.measure
     AND b.hour_start < a.hour_start AND (epoch(a.hour_start) - epoch(b.hour_start))::BIGINT % 86400 = 0
GROUP BY a.tenant_id, a.dev_id, a.hour_start, a.measure, a.value HAVING count(*) >= 3
"""

APP_CAPACITY_REPORT_SQL = r"""
WITH t AS (SELECT tenant_id, app, regexp_replace(end_timestamp, '^\s+|\s+$', '', 'g') AS e,
                  regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d FROM trace_store),
r AS (SELECT tenant_id, app, e::DECIMAL(38, 12) AS e, d::DECIMAL(38, 12) AS d, e::DECIMAL(38, 12) - d::DECIMAL(38, 12) AS s
      FROM t WHERE regexp_full_match(e, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(d, '[0-9]+(\.[0-9]+)?')),
c AS (SELECT tenant_id, app, s AS moment, 1 AS n FROM r UNION ALL SELECT tenant_id, app, e, -1 FROM r),
p AS (SELECT tenant_id, app, sum(n) OVER (PARTITION BY tenant_id, app ORDER BY moment) AS running FROM c),
w AS (SELECT *, max(e) OVER (PARTITION BY tenant_id, app ORDER BY s
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS last_end FROM r)
SELECT tenant_id, app, count(*) AS invocations, sum(d)::DOUBLE AS busy_s,
       (SELECT max(running)::BIGINT FROM p WHERE p.tenant_id = w.tenant_id AND p.app = w.app) AS peak_running,
       count(*) FILTER (last_end IS NULL OR last_end < s - 600) AS cold_starts
FROM w GROUP BY tenant_id, app
"""

TENANT_DAILY_VOLUME_SQL = f"""
WITH af AS ({ADMIT_FILES_SQL}), am AS ({ADMIT_MESSAGES_SQL}),
s AS (SELECT a.tenant_id, strftime(make_timestamp(r.receive_ns // 1000), '%Y-%m-%d') AS day,
             coalesce(r.file_size, 0) AS size, a.status FROM af a JOIN upload_requests r USING (request_id)
      UNION ALL
      SELECT a.tenant_id, strftime(m.at, '%Y-%m-%d'), coalesce(a.size, 0), a.status
      FROM am a JOIN (SELECT DISTINCT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS at
                      FROM telemetry_messages) m USING (topic, "partition", "offset")),
q AS (SELECT tenant_id, sum(uploaded_data_size) AS used, sum(max_memory_size) AS quota
      FROM (SELECT tenant_id, uploaded_data_size, max_memory_size FROM file_policies UNION ALL
            SELECT tenant_id, uploaded_data_size, max_memory_size FROM stream_policies) GROUP BY tenant_id),
d AS (SELECT tenant_id, day, count(*) AS records, sum(size)::BIGINT AS bytes,
             coalesce(sum(size) FILTER (status = 201), 0)::BIGINT AS accepted_bytes,
             avg((status = 201)::INT) AS acceptance_rate FROM s GROUP BY tenant_id, day)
SELECT d.*, (used + sum(accepted_bytes) OVER (PARTITION BY tenant_id ORDER BY day))::DOUBLE / nullif(quota, 0) AS quota_share
FROM d JOIN q USING (tenant_id)
"""

DELIVERY_AUDIT_SQL = f"""
WITH am AS ({ADMIT_MESSAGES_SQL}),
r AS (SELECT topic, "partition", "offset", count(*) AS n, any_value(value) AS value FROM telemetry_messages GROUP BY ALL),
l AS (SELECT topic, "partition", "offset", count(*) AS loads FROM (SELECT DISTINCT * FROM message_load_log) GROUP BY ALL),
j AS (SELECT topic, "partition", "offset", r.n, r.value, coalesce(l.loads, 0) AS loads, coalesce(am.status = 201, false) AS ok
      FROM r FULL JOIN l USING (topic, "partition", "offset") LEFT JOIN am USING (topic, "partition", "offset"))
SELECT topic, "partition", count(n) AS records, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows,
       coalesce(max("offset") FILTER (n > 0) - min("offset") FILTER (n > 0) + 1 - count(n), 0)::BIGINT AS missing_offsets,
       count(value) - count(DISTINCT value) AS redelivered, count(*) FILTER (ok) AS admitted,
       count(*) FILTER (ok AND loads = 0) AS never_loaded, count(*) FILTER (n > 0 AND loads > 1) AS loaded_again,
       count(*) FILTER (n IS NULL) AS unknown_loads
FROM j GROUP BY topic, "partition"
"""
