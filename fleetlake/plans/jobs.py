"""Batch jobs that write tables: file ingestion and the clustered export."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators import export as EX
from fleetlake.operators import scoring as SC
from fleetlake.operators import uploads as UP
from fleetlake.operators.versions import current_parts
from fleetlake.plans.messages import device_window_report
from fleetlake.session import ensure_utc, scratch_path, shared_dir
from fleetlake.tables import read_by_tenant, read_table

INGEST_COLUMNS = ["request_id", "status", "reason", "file_path", "route", "rows_total", "rows_ingested",
                  "rows_failed"]


def _open_run(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame, DataFrame, StructType]:
    """Requests, staged files and lines, and the columns of a policy; opens the stores."""
    ensure_utc(spark)
    shared_dir(spark)
    policies = read_table(spark, tables_dir, "file_policies")
    UP.create_stores(spark, root, read_table(spark, tables_dir, "sensor_store"),
                     read_table(spark, tables_dir, "trace_store"), policies)
    return (*[read_table(spark, tables_dir, t) for t in ("upload_requests", "staged_files", "staged_lines")],
            policies.schema)


def run_batch_file_ingest(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Run the file ingest for all uploads of ``tables_dir`` as one batch (see
    ``uploads.run_uploads``). Returns one row per request.

    A batch is known by the checksum of its requests: repeating it in the same folder
    changes nothing, and another one goes on from the usage that it left.
    """
    requests, files, lines, policy_schema = _open_run(spark, tables_dir, root)
    mark = F.sum(F.xxhash64(*requests.columns).cast("decimal(20,0)"))
    run = "batch {} {}".format(*requests.agg(F.count("*"), mark).first())
    UP.run_uploads(spark, root, run, requests, files, lines, policy_schema)
    decisions = spark.read.parquet(current_parts(spark, root, "decisions")[run])
    loads = current_parts(spark, root, "file_loads")
    if run not in loads:
        counts = [F.lit(None).cast("long").alias(c) for c in INGEST_COLUMNS[-3:]]
        return decisions.select(*INGEST_COLUMNS[:-3], *counts)
    counts = read_by_tenant(spark, loads[run]).select(
        "request_id", "rows_total", "rows_ingested", (F.col("rows_total") - F.col("rows_ingested")).alias("rows_failed"))
    return decisions.join(counts, "request_id", "left").select(*INGEST_COLUMNS)


def batch_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch ingest job into a fresh folder; one row per request."""
    return run_batch_file_ingest(spark, tables_dir, scratch_path(spark, "batch-ingest"))


def run_daily_uploads(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Run the file ingest once for each UTC day that has uploads, in order. Days that
    have been run in this folder are left alone. One row per day and tenant."""
    requests, files, lines, policy_schema = _open_run(spark, tables_dir, root)
    day_ns = 86_400 * 10**9
    days = requests.select(F.expr(f"receive_ns div {day_ns}").alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        own = requests.where((F.col("receive_ns") >= day * day_ns) & (F.col("receive_ns") < (day + 1) * day_ns))
        UP.run_uploads(spark, root, str(date(1970, 1, 1) + timedelta(day)), own, files, lines, policy_schema)
    runs = spark.read.parquet(*current_parts(spark, root, "runs").values())
    return runs.withColumnRenamed("run", "run_day")


def daily_batch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily runs into a fresh folder; per day and tenant the usage before and after,
    requests, rows loaded and the time it took."""
    return run_daily_uploads(spark, tables_dir, scratch_path(spark, "daily-runs"))


def run_clustered_export(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write both stores one folder per tenant in key order; return each
    sensor row's position within its tenant."""
    ensure_utc(spark)
    sensor = read_table(spark, tables_dir, "sensor_store")
    trace = read_table(spark, tables_dir, "trace_store")
    EX.write_clustered(sensor, f"{out_dir}/sensor_store", ["dev_id", "readable_time"])
    EX.write_clustered(trace, f"{out_dir}/trace_store", ["app", "func", "end_timestamp"])
    return EX.positions_in_tenant(sensor)


def clustered_store_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered export into a fresh folder; positions of sensor rows."""
    shared_dir(spark)
    return run_clustered_export(spark, tables_dir, scratch_path(spark, "clustered-export"))


def score_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the minute reports from the default tenant model."""
    return SC.score_reports(device_window_report(spark, tables_dir))


# Reference SQL (DuckDB dialect): positions of sensor rows within their tenant.
CLUSTERED_POSITIONS_SQL = """
SELECT tenant_id, dev_id, readable_time,
       row_number() OVER (PARTITION BY tenant_id ORDER BY dev_id, readable_time) AS row_in_tenant
FROM sensor_store
"""
