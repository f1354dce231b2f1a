"""Queries over message load timings: per-load report, smoothed gap,
hourly alerts and the per-tenant stream monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import reports as RP
from fleetlake.operators.joins import bounded_broadcast
from fleetlake.plans.admission import (ADMIT_MESSAGES_SQL, TENANT_USAGE_SQL, file_decisions, message_decisions,
                                       tenant_usage_from)
from fleetlake.session import ensure_utc
from fleetlake.sources.messages import distinct_records
from fleetlake.tables import read_table


def _tables(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    return (read_table(spark, tables_dir, "message_load_log"), read_table(spark, tables_dir, "telemetry_messages"),
            read_table(spark, tables_dir, "stream_policies"))


def message_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded message load: size in bytes and fields, time and byte rate."""
    return RP.message_ingest_report(*_tables(spark, tables_dir))


def ingest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly load statistics per tenant with slow and over-rate flags."""
    return RP.ingest_alerts(message_ingest_report(spark, tables_dir))


def _gap_input(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    log, records, policies = _tables(spark, tables_dir)
    loads = log.select("topic", "partition", "offset", "start_at", "end_at").distinct()
    arrivals = distinct_records(records.select("topic", "partition", "offset", F.col("timestamp").alias("arrival")))
    pol = bounded_broadcast(policies.select("topic", "tenant_id"))
    rows = loads.join(arrivals, ["topic", "partition", "offset"]).join(pol, "topic")
    return rows, policies


def smoothed_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-weight running mean of idle gaps per tenant, as the throttle uses."""
    rows, policies = _gap_input(spark, tables_dir)
    return RP.smoothed_gap(rows, policies)


def monitor_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant stream monitor after the run."""
    log, records, policies = _tables(spark, tables_dir)
    recs = distinct_records(records.select("topic", "partition", "offset", "timestamp"))
    pol = policies.select("tenant_id", "topic", "receive_time", "ingest_end_time", "ingest_file_size",
                          "ingest_rate_bs", "average_ingestion_time")
    received = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("received"))
    dec = message_decisions(spark, tables_dir)
    acc = dec.where(F.col("status") == 201).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        (F.max(F.unix_micros("timestamp")) / F.lit(1e6)).alias("_last_receive"))
    ingested = log.select("topic", "partition", "offset").distinct().join(
        recs.select("topic", "partition", "offset"), ["topic", "partition", "offset"]).groupBy("topic").agg(
        F.count(F.lit(1)).alias("ingested"))
    usage = tenant_usage_from(file_decisions(spark, tables_dir), dec,
                              read_table(spark, tables_dir, "file_policies"), policies).where(
        F.col("channel") == "message").select("tenant_id", F.col("total_bytes").alias("uploaded_data_size"))
    rep = RP.message_ingest_report(log, records, policies).where(F.col("tenant_id").isNotNull())
    last_load = rep.groupBy("tenant_id").agg(F.max_by(
        F.struct(F.unix_micros("end_at").alias("e"), "ingest_file_size", "ingest_rate_bs"),
        F.struct("end_at", "partition", "offset")).alias("_l"))
    gaps = smoothed_gap(spark, tables_dir)
    last_gap = gaps.groupBy("tenant_id").agg(F.max_by(
        "avg_s", F.struct("start_at", "partition", "offset", "end_at")).alias("_avg"))
    j = (pol.join(received, "topic", "left").join(acc, "tenant_id", "left").join(ingested, "topic", "left")
         .join(usage, "tenant_id", "left").join(last_load, "tenant_id", "left").join(last_gap, "tenant_id", "left"))
    has_load = F.col("_l").isNotNull()
    return j.select(
        "tenant_id", F.coalesce("received", F.lit(0)).cast("long").alias("received"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("ingested", F.lit(0)).cast("long").alias("ingested"),
        F.col("uploaded_data_size").cast("long"),
        F.coalesce("_last_receive", "receive_time").alias("receive_time"),
        F.when(has_load, F.col("_l.e") / F.lit(1e6)).otherwise(F.col("ingest_end_time")).alias("ingest_end_time"),
        F.when(has_load, F.col("_l.ingest_file_size")).otherwise(F.col("ingest_file_size")).cast("long")
        .alias("ingest_file_size"),
        F.when(has_load, F.col("_l.ingest_rate_bs")).otherwise(F.col("ingest_rate_bs")).alias("ingest_rate_bs"),
        F.coalesce("_avg", "average_ingestion_time").alias("average_ingestion_time"))


# Reference SQL (DuckDB dialect) for the hourly load alerts.
INGEST_ALERTS_SQL = """
WITH loads AS (SELECT DISTINCT topic, "partition", "offset", start_at, end_at FROM message_load_log),
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM telemetry_messages),
r AS (SELECT p.tenant_id, l.end_at, coalesce(octet_length(m.value), 0) AS size,
             (epoch_us(l.end_at) - epoch_us(l.start_at)) / 1e6 AS secs
      FROM loads l JOIN recs m USING (topic, "partition", "offset") JOIN stream_policies p ON p.topic = l.topic)
SELECT tenant_id, make_timestamp((epoch_us(end_at) // 3600000000) * 3600000000) AS hour_start,
       count(*) AS loads, sum(size)::BIGINT AS bytes, avg(secs) AS mean_ingest_s,
       avg(secs) > 0.05 AS slow, sum(size) / 3600.0 > 200 AS over_rate
FROM r GROUP BY ALL
"""

SMOOTHED_GAP_SQL = """
WITH RECURSIVE
loads AS (SELECT DISTINCT topic, "partition", "offset", start_at, end_at FROM message_load_log),
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
         FROM telemetry_messages),
r AS (SELECT p.tenant_id, l.*, m."timestamp" AS arrival, p.average_ingestion_time AS a0,
             row_number() OVER (PARTITION BY p.tenant_id ORDER BY l.start_at, l."partition", l."offset", l.end_at) AS rn
      FROM loads l JOIN recs m USING (topic, "partition", "offset") JOIN stream_policies p ON p.topic = l.topic),
g(tenant_id, rn, topic, "partition", "offset", start_at, end_at, gap_s, avg_s) AS (
  SELECT tenant_id, rn, topic, "partition", "offset", start_at, end_at, 0.0::DOUBLE, (a0 + 0.0) / 2
  FROM r WHERE rn = 1
  UNION ALL
  SELECT r.tenant_id, r.rn, r.topic, r."partition", r."offset", r.start_at, r.end_at,
         (epoch_us(r.arrival) - epoch_us(g.end_at)) / 1e6,
         (g.avg_s + (epoch_us(r.arrival) - epoch_us(g.end_at)) / 1e6) / 2
  FROM g JOIN r ON r.tenant_id = g.tenant_id AND r.rn = g.rn + 1)
SELECT tenant_id, topic, "partition", "offset", start_at, end_at, gap_s, avg_s FROM g
"""

MONITOR_SNAPSHOT_SQL = f"""
WITH am AS ({ADMIT_MESSAGES_SQL}),
tu AS ({TENANT_USAGE_SQL}),
gaps AS ({SMOOTHED_GAP_SQL}),
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
         FROM telemetry_messages),
loads AS (SELECT DISTINCT topic, "partition", "offset", start_at, end_at FROM message_load_log),
rep AS (SELECT p.tenant_id, l.end_at, l."partition", l."offset", coalesce(octet_length(m.value), 0) AS size,
               (epoch_us(l.end_at) - epoch_us(l.start_at)) / 1e6 AS secs
        FROM loads l JOIN recs m USING (topic, "partition", "offset") JOIN stream_policies p ON p.topic = l.topic),
last_load AS (SELECT tenant_id, arg_max(epoch_us(end_at) / 1e6, (end_at, "partition", "offset")) AS e,
                     arg_max(size, (end_at, "partition", "offset")) AS size,
                     arg_max(CASE WHEN secs <> 0 THEN size / secs END, (end_at, "partition", "offset")) AS rate,
                     count(*) AS n
              FROM rep GROUP BY tenant_id),
last_gap AS (SELECT tenant_id, arg_max(avg_s, (start_at, "partition", "offset", end_at)) AS a FROM gaps GROUP BY ALL),
acc AS (SELECT a.tenant_id, count(*) AS n, max(epoch_us(m."timestamp")) / 1e6 AS last_receive
        FROM am a JOIN recs m USING (topic, "partition", "offset") WHERE a.status = 201 GROUP BY ALL),
received AS (SELECT topic, count(*) AS n FROM recs GROUP BY topic),
ingested AS (SELECT topic, count(*) AS n FROM (SELECT DISTINCT topic, "partition", "offset" FROM loads)
             JOIN recs USING (topic, "partition", "offset") GROUP BY topic)
SELECT p.tenant_id, coalesce(rc.n, 0) AS received, coalesce(acc.n, 0) AS accepted, coalesce(ig.n, 0) AS ingested,
       tu.total_bytes AS uploaded_data_size, coalesce(acc.last_receive, p.receive_time) AS receive_time,
       CASE WHEN ll.n IS NOT NULL THEN ll.e ELSE p.ingest_end_time END AS ingest_end_time,
       CASE WHEN ll.n IS NOT NULL THEN ll.size ELSE p.ingest_file_size END::BIGINT AS ingest_file_size,
       CASE WHEN ll.n IS NOT NULL THEN ll.rate ELSE p.ingest_rate_bs END AS ingest_rate_bs,
       coalesce(lg.a, p.average_ingestion_time) AS average_ingestion_time
FROM stream_policies p LEFT JOIN received rc ON rc.topic = p.topic LEFT JOIN acc ON acc.tenant_id = p.tenant_id
LEFT JOIN ingested ig ON ig.topic = p.topic LEFT JOIN tu ON tu.tenant_id = p.tenant_id AND tu.channel = 'message'
LEFT JOIN last_load ll ON ll.tenant_id = p.tenant_id LEFT JOIN last_gap lg ON lg.tenant_id = p.tenant_id
"""
