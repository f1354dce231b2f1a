"""Streaming queries run end to end over the platform's tables.

The topic data is replayed from ``telemetry_messages`` (and the receipts
from ``upload_requests``): Spark splits the distinct records into
consecutive arrival slices and appends one slice at a time to a source
folder. After each slice the job is started from its checkpoint, processes
what is new (``availableNow``) and stops, so every run also exercises a
restart. The returned DataFrame is the job's final output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.bounds import all_within
from fleetlake.operators.admission import DECISION_COLUMNS
from fleetlake.session import ensure_utc, scratch_path, shared_dir
from fleetlake.sources.policies import topic_tenants
from fleetlake.streaming import admission as SA
from fleetlake.streaming import ingest as SI
from fleetlake.streaming import window_report as SW
from fleetlake.streaming.topics import arrival_slices, read_topics, stage_topic_log
from fleetlake.tables import SENSOR_STORE_COLUMNS, read_table

SLICES = 3
ONCE = {"availableNow": True}
# Records of a topic for each part of its report's state.
STATE_PART_RECORDS = 100_000


def _prepare(spark: SparkSession, tables_dir: str, name: str):
    ensure_utc(spark)
    shared_dir(spark)
    base = scratch_path(spark, name)
    records = read_table(spark, tables_dir, "telemetry_messages")
    policies = read_table(spark, tables_dir, "stream_policies")
    return base, records, policies


def _sensor_topics(policies: DataFrame) -> list[str]:
    # The policy table has one row per tenant; collecting its topics is bounded.
    return sorted(r["topic"] for r in topic_tenants(policies, "sensor").collect())


def state_partitions(records: DataFrame, topics: list[str]) -> dict[str, int]:
    """Per topic, how many parts its report's state needs: a small topic gets few, as each
    part costs a commit per micro-batch, and none gets more than the session's shuffles."""
    most = int(records.sparkSession.conf.get(SW.SHUFFLE_PARTITIONS))
    counts = dict(records.where(F.col("topic").isin(topics)).groupBy("topic").count().collect())
    return {t: min(most, 1 + counts.get(t, 0) // STATE_PART_RECORDS) for t in topics}


def run_window_reports(spark: SparkSession, tables_dir: str, mode: str, lateness: str | None,
                       slices: int = SLICES) -> DataFrame:
    """Run one report query per sensor tenant over the replayed topics,
    restarting every query from its checkpoint after each arrival slice."""
    base, records, policies = _prepare(spark, tables_dir, f"window-report-{mode}")
    topics = _sensor_topics(policies)
    parts = state_partitions(records, topics)
    source, out = f"{base}/topics", f"{base}/report"
    for part in arrival_slices(records, slices):
        stage_topic_log(part, source)
        running = [SW.start_tenant_report(spark, t, policies, source, out, f"{base}/checkpoints/{t}", mode,
                                          lateness=lateness, trigger=ONCE, state_partitions=parts[t])
                   for t in topics]
        for q in running:
            q.awaitTermination()
    return SW.read_report(spark, out, mode)


def device_window_report_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete-mode report per tenant, stopped and resumed after every slice."""
    return run_window_reports(spark, tables_dir, "complete", "60 seconds")


def device_window_report_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update-mode report with a 60-second watermark (late rows of closed
    windows are dropped)."""
    return run_window_reports(spark, tables_dir, "update", "60 seconds")


def device_window_report_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-mode report: each window once, after the watermark passes it."""
    return run_window_reports(spark, tables_dir, "append", "60 seconds")


def store_window_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed report rows upserted per micro-batch into a keyed table; no
    watermark, so late rows still update their window."""
    return run_window_reports(spark, tables_dir, "update", None)


def stream_admission(spark: SparkSession, tables_dir: str, slices: int = SLICES) -> DataFrame:
    """Admission of the replayed topics, each tenant's usage carried in the checkpoint."""
    base, records, policies = _prepare(spark, tables_dir, "stream-admission")
    source, out = f"{base}/topics", f"{base}/decisions"
    for part in arrival_slices(records, slices):
        stage_topic_log(part, source)
        q = SA.start_admission(spark, None, policies, source, out, f"{base}/checkpoint", trigger=ONCE)
        q.awaitTermination()
    return spark.read.parquet(out).select(*DECISION_COLUMNS)


def run_message_ingest(spark: SparkSession, tables_dir: str, slices: int = SLICES,
                       transforms: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> tuple[str, DataFrame]:
    """Ingest the replayed topics; the job's folder and the final sensor store."""
    base, records, policies = _prepare(spark, tables_dir, "message-ingest")
    source, out = f"{base}/topics", f"{base}/out"
    for part in arrival_slices(records, slices):
        stage_topic_log(part, source)
        q = SI.start_message_ingest(spark, read_topics(spark, None, source), policies, out,
                                    f"{base}/checkpoint", trigger=ONCE, transforms=transforms)
        q.awaitTermination()
    stored = read_table(spark, tables_dir, "sensor_store").select(*SENSOR_STORE_COLUMNS)
    return out, SI.current_sensor_store(spark, stored, f"{out}/sensor_changes", ["arrival_us", "partition", "offset"])


def stream_message_ingest(spark: SparkSession, tables_dir: str, slices: int = SLICES) -> DataFrame:
    """Continuous message ingest; returns the final sensor store."""
    return run_message_ingest(spark, tables_dir, slices)[1]


def lower_device_ids(readings: DataFrame) -> DataFrame:
    """One spelling for devices that report in upper and in lower case."""
    return readings.withColumn("dev_id", F.translate("dev_id", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                     "abcdefghijklmnopqrstuvwxyz"))


def plausible_readings(readings: DataFrame) -> DataFrame:
    """Readings whose measures all lie within the sensors' range."""
    return readings.where(all_within())


def tenant_transform_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ingest in which two tenants reshape their readings before they are
    stored: one spells its device ids alike, one keeps plausible readings only."""
    transforms = {"client1": lower_device_ids, "client4": plausible_readings}
    return run_message_ingest(spark, tables_dir, transforms=transforms)[1]


def incremental_file_ingest(spark: SparkSession, tables_dir: str, slices: int = SLICES) -> DataFrame:
    """Staged uploads loaded as they appear; returns the final sensor store."""
    ensure_utc(spark)
    shared_dir(spark)
    base = scratch_path(spark, "file-ingest")
    requests = read_table(spark, tables_dir, "upload_requests")
    policies = read_table(spark, tables_dir, "file_policies")
    files = read_table(spark, tables_dir, "staged_files")
    lines = read_table(spark, tables_dir, "staged_lines")
    source, out = f"{base}/receipts", f"{base}/out"
    probs = [i / slices for i in range(1, slices)]
    bounds = sorted(set(requests.select(F.percentile_approx("receive_ns", probs, 10_000)).first()[0] or []))
    edges = [None, *bounds, None]
    schema = requests.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("receive_ns") > lo)
        if hi is not None:
            cond = cond & (F.col("receive_ns") <= hi)
        requests.where(cond).write.mode("append").parquet(source)
        q = SI.start_file_ingest(spark, source, policies, files, lines, out, f"{base}/checkpoint", schema,
                                 trigger=ONCE)
        q.awaitTermination()
    stored = read_table(spark, tables_dir, "sensor_store").select(*SENSOR_STORE_COLUMNS)
    return SI.current_sensor_store(spark, stored, f"{out}/sensor_changes", ["receive_ns", "request_id", "line_no"])
