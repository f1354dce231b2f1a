"""One run of the file ingest: admit uploads, load their files, save the usage."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import versions as V
from fleetlake.operators.admission import admit_files
from fleetlake.operators.routing import ROUTES, route_uploads, transform_by_tenant
from fleetlake.operators.upsert import NEW_ORDER, sensor_key_time
from fleetlake.sources import staged as S
from fleetlake.sources.policies import read_policy_document, write_policy_document
from fleetlake.tables import (
    SENSOR_KEY, SENSOR_STORE_COLUMNS, SENSOR_STORE_SCHEMA, TRACE_KEY, TRACE_STORE_COLUMNS, TRACE_STORE_SCHEMA,
    read_by_tenant,
)

TRACE_BUCKETS = 64
RUN_COLUMNS = ["tenant_id", "files_before", "bytes_before", "requests", "accepted", "files_after", "bytes_after",
               "rows_ingested", "load_s"]


def _tenant_code() -> Column:
    return F.hex(F.crc32("tenant_id"))


def sensor_part() -> Column:
    """A tenant's readings of one day lie together."""
    return F.concat_ws("_", _tenant_code(), F.unix_date(F.to_date("readable_time")))


def trace_part() -> Column:
    """A tenant's traces are dealt to buckets by app."""
    return F.concat_ws("_", _tenant_code(), F.pmod(F.xxhash64("app"), F.lit(TRACE_BUCKETS)))


def create_stores(spark: SparkSession, root: str, sensor: DataFrame, trace: DataFrame, policies: DataFrame) -> None:
    """Open the stores with rows loaded earlier, and the policy document. Does nothing
    if the folder has been opened before."""
    if V.commits(spark, root).take(1):
        return
    sensor = sensor.select(*SENSOR_STORE_COLUMNS).withColumn("readable_time", sensor_key_time(F.col("readable_time")))
    changes = V.upsert_parts(root, "sensor_store", sensor.select("*", *[F.lit(0).alias(o) for o in NEW_ORDER]),
                             sensor_part(), SENSOR_KEY, SENSOR_STORE_SCHEMA, NEW_ORDER)
    changes += V.upsert_parts(root, "trace_store", trace.select("*", *[F.lit(0).alias(o) for o in NEW_ORDER]),
                              trace_part(), TRACE_KEY, TRACE_STORE_SCHEMA, NEW_ORDER)
    V.commit(spark, root, "", [*changes, _saved(policies, root)])


def _saved(policies: DataFrame, root: str) -> tuple[str, str, str]:
    path = f"{root}/policies/{uuid.uuid4().hex}"
    write_policy_document(policies, path)
    return "policies", "all", path


def read_store(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current ``sensor_store`` or ``trace_store``."""
    schema = SENSOR_STORE_SCHEMA if table == "sensor_store" else TRACE_STORE_SCHEMA
    return V.read_parts(spark, schema, list(V.current_parts(spark, root, table).values()))


def scan_routed(routed: DataFrame, files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of routed files, sensor and trace files apart, with the request they
    came with and ``parsed_ms``, the time at which the row was ready.

    Other files are not parsed, and as paths begin with the time of arrival, bounds on
    the path let Spark skip most of what arrived at other times.
    """
    first, last = routed.agg(F.min("file_path"), F.max("file_path")).first()
    near = F.col("file_path").between(first, last)
    wanted = routed.select("file_path").distinct()
    files = files.where(near).join(wanted, "file_path", "left_semi")
    lines = lines.where(near).join(wanted, "file_path", "left_semi").checkpoint()
    sent = routed.select("file_path", "route", "tenant_id", "request_id", "receive_ns")
    clock = F.expr("reflect('java.lang.System', 'currentTimeMillis')").cast("long").alias("parsed_ms")

    def load(rows: DataFrame) -> DataFrame:
        return rows.join(sent, ["file_path", "route"]).select("*", clock).checkpoint()

    csv = S.csv_sensor_scan(files, lines).withColumn("route", F.lit("sensor_csv"))
    js = S.json_lines_scan(files, lines).withColumn("route", F.lit("sensor_json"))
    return load(csv.unionByName(js)), load(S.trace_text_scan(files, lines).withColumn("route", F.lit("trace_txt")))


def file_loads(routed: DataFrame, rows: DataFrame, start: float) -> DataFrame:
    """Start, end, rows and rates of every file's load. Files of a run load together;
    a file's load ends when its last row is ready."""
    counts = rows.groupBy("request_id").agg(
        F.count("*").alias("rows_total"), F.count_if("accepted").alias("rows_ingested"),
        F.max("parsed_ms").alias("end_ms"))
    begin = F.lit(int(start * 1000))
    loads = routed.join(counts, "request_id", "left").withColumns({
        "rows_total": F.coalesce("rows_total", F.lit(0).cast("long")),
        "rows_ingested": F.coalesce("rows_ingested", F.lit(0).cast("long")),
        "load_s": F.greatest(F.coalesce("end_ms", begin) - begin, F.lit(0)) / 1000})
    spent = F.when(F.col("load_s") > 0, F.col("load_s"))
    return loads.select(
        "request_id", "tenant_id", "file_path", F.timestamp_millis(begin).alias("start_at"),
        F.timestamp_millis(F.greatest(F.coalesce("end_ms", begin), begin)).alias("end_at"), "load_s",
        "rows_total", "rows_ingested", (F.col("file_size") / spent).alias("bytes_per_s"),
        (F.col("rows_total") / spent).alias("rows_per_s"))


def run_uploads(spark: SparkSession, root: str, run: str, requests: DataFrame, files: DataFrame, lines: DataFrame,
                policy_schema, transforms: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> bool:
    """Admit and load a batch of uploads. Policies and usage come from the document
    that the run before saved, and the new usage is saved for the next run.

    Decisions, stores, quarantine, load log, run report and document change together, when the
    run commits. A run that has committed under this name is not repeated; the result
    tells whether it ran now. ``transforms`` has functions by tenant for rows to store.
    """
    if V.commits(spark, root).where(F.col("run") == run).take(1):
        return False
    policies = read_policy_document(spark, V.current_parts(spark, root, "policies")["all"], policy_schema).checkpoint()
    decisions = admit_files(requests, policies).checkpoint()
    routes = route_uploads(decisions).checkpoint()
    routed = routes.where(F.col("route").isin(*ROUTES))
    told = decisions.select("request_id", "tenant_id", "status", "reason").join(
        routes.select("request_id", "file_path", "route"), "request_id", "left")
    changes, loads = [V.write_part(told, root, "decisions", run)], None
    start = time.time()
    if routed.take(1):
        sensor, trace = scan_routed(routed, files, lines)
        own = transforms or {}
        readings = sensor.where("accepted").select(*SENSOR_STORE_COLUMNS, *NEW_ORDER)
        readings = transform_by_tenant(readings, own, SENSOR_KEY).withColumn(
            "readable_time", sensor_key_time(F.col("readable_time")))
        traces = transform_by_tenant(trace.where("accepted").select(*TRACE_STORE_COLUMNS, *NEW_ORDER), own, TRACE_KEY)
        changes += V.upsert_parts(root, "sensor_store", readings, sensor_part(), SENSOR_KEY, SENSOR_STORE_SCHEMA, NEW_ORDER)
        changes += V.upsert_parts(root, "trace_store", traces, trace_part(), TRACE_KEY, TRACE_STORE_SCHEMA, NEW_ORDER)
        seen = ["request_id", "tenant_id", "file_path", "line_no", "accepted", "reason", "parsed_ms"]
        rows = sensor.select(*seen).unionByName(trace.select(*seen))
        bad = rows.where(~F.col("accepted")).join(lines.select("file_path", "line_no", "line"), ["file_path", "line_no"])
        changes.append(V.write_part(bad.select("tenant_id", "file_path", "line_no", "line", "reason"), root, "quarantine", run))
        changes.append(V.write_part(file_loads(routed, rows, start), root, "file_loads", run, ("tenant_id",)))
        loads = read_by_tenant(spark, changes[-1][2]).groupBy("tenant_id").agg(
            F.sum("rows_ingested").alias("rows_ingested"), F.max("load_s").alias("load_s"))

    asked = requests.groupBy("tenant_id").agg(F.count("*").alias("requests"))
    taken = decisions.where(F.col("status") == 201).groupBy("tenant_id").agg(
        F.count("*").alias("accepted"), F.sum("file_size").alias("bytes"))
    joined = policies.join(asked, "tenant_id", "left").join(taken, "tenant_id", "left")
    joined = joined.join(loads, "tenant_id", "left") if loads else joined.withColumns(
        {"rows_ingested": F.lit(0).cast("long"), "load_s": F.lit(None).cast("double")})
    joined = joined.fillna(0, ["requests", "accepted", "bytes", "rows_ingested"]).withColumns({
        "files_before": F.col("uploaded_files_number").cast("long"), "bytes_before": F.col("uploaded_data_size").cast("long")})
    joined = joined.withColumns({"files_after": F.col("files_before") + F.col("accepted"),
                                 "bytes_after": F.col("bytes_before") + F.col("bytes")}).checkpoint()
    usage = {"uploaded_files_number": "files_after", "uploaded_data_size": "bytes_after"}
    changes.append(V.write_part(joined.select(F.lit(run).alias("run"), *RUN_COLUMNS), root, "runs", run))
    changes.append(_saved(joined.select(*[F.col(usage.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                                          for f in policy_schema]), root))
    V.commit(spark, root, run, changes)
    return True
