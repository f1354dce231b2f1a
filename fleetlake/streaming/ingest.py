"""Continuous ingestion jobs built on ``foreachBatch``.

Both jobs reuse the batch operators on each micro-batch and carry the
tenants' usage between micro-batches:

* ``start_file_ingest``: upload receipts arrive as a stream (receive order);
  each micro-batch is admitted with the ledger's opening usage, routed,
  scanned, and its accepted rows are appended to the stores' change logs.
* ``start_message_ingest``: broker records arrive as a stream; each
  micro-batch is admitted, admitted readings and traces that load go to the
  change logs, the others to quarantine. Records that come again are left out.

Every write of a micro-batch lands in its own ``batch_id`` partition and is
replaced when the batch is replayed, so a restart from the checkpoint never
loads a file or record twice. The current store is the stored table merged
with the change logs, last write winning (``current_sensor_store``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators import admission as A
from fleetlake.operators import routing as RT
from fleetlake.operators import upsert as U
from fleetlake.operators.quality import message_quarantine
from fleetlake.operators.reports import file_ingest_report
from fleetlake.sources import staged as S
from fleetlake.sources.messages import keep_decoded, with_sensor_values, with_trace_values
from fleetlake.functions import parse as P
from fleetlake.streaming import keyed_log
from fleetlake.streaming.admission import admit_batch
from fleetlake.tables import (
    SENSOR_KEY, SENSOR_STORE_COLUMNS, TRACE_KEY, TRACE_STORE_COLUMNS, TRACE_TENANTS, read_by_tenant,
)

LEDGER_COLUMNS = ["tenant_id", "count", "bytes"]


def _opening(spark: SparkSession, ledger_path: str, batch_id: int) -> DataFrame | None:
    """Usage per tenant before a micro-batch, or None if there was none yet. What
    a failed attempt at the same batch wrote does not count."""
    try:
        return keyed_log.read_latest(spark, ledger_path, ["tenant_id"], LEDGER_COLUMNS, before=batch_id)
    except AnalysisException:
        return None


def _with_opening(policies: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Policies with the usage that the micro-batches before this one left."""
    if ledger is None:
        return policies
    used = {"uploaded_files_number": "_lc", "uploaded_data_size": "_lb"}
    j = policies.join(ledger.withColumnsRenamed({"count": "_lc", "bytes": "_lb"}), "tenant_id", "left")
    return j.withColumns({c: F.coalesce(n, c).cast(policies.schema[c].dataType) for c, n in used.items()}).select(
        policies.columns)


def process_upload_batch(batch: DataFrame, batch_id: int, file_policies: DataFrame, staged_files: DataFrame,
                         staged_lines: DataFrame, out: str) -> None:
    """Admit, route, scan and log one micro-batch of upload receipts."""
    spark = batch.sparkSession
    ledger = _opening(spark, f"{out}/ledger", batch_id)
    policies = _with_opening(file_policies, ledger)
    decisions = A.admit_files(batch, policies).checkpoint()
    keyed_log.write_batch(decisions, f"{out}/decisions", batch_id, ())
    usage = decisions.where(F.col("files_after").isNotNull()).groupBy("tenant_id").agg(
        F.max_by(F.struct(F.col("files_after").alias("count"), F.col("bytes_after").alias("bytes")),
                 F.struct("receive_ns", "request_id")).alias("u")).select("tenant_id", "u.count", "u.bytes")
    keyed_log.write_batch(usage, f"{out}/ledger", batch_id, ())
    routed = RT.route_uploads(decisions).checkpoint()
    files = staged_files.join(routed.select("file_path"), "file_path", "left_semi")
    # The lines are looked up once; each format's scan then reads those of this micro-batch.
    lines = staged_lines.join(routed.select("file_path"), "file_path", "left_semi").checkpoint()
    sel = routed.select("file_path", "route", "tenant_id", "request_id", "receive_ns")
    csv = S.csv_sensor_scan(files, lines).withColumn("route", F.lit("sensor_csv"))
    js = S.json_lines_scan(files, lines).withColumn("route", F.lit("sensor_json"))
    # Scan once per micro-batch; the writes below all read these rows.
    sensor = csv.unionByName(js).join(sel, ["file_path", "route"]).checkpoint()
    trace = (S.trace_text_scan(files, lines).withColumn("route", F.lit("trace_txt"))
             .join(sel, ["file_path", "route"]).checkpoint())
    order = ["receive_ns", "request_id", "line_no"]
    keyed_log.write_batch(sensor.where("accepted").select(*SENSOR_STORE_COLUMNS, *order),
                          f"{out}/sensor_changes", batch_id)
    keyed_log.write_batch(trace.where("accepted").select(*TRACE_STORE_COLUMNS, *order),
                          f"{out}/trace_changes", batch_id)
    bad = sensor.select("tenant_id", "file_path", "line_no", "accepted", "reason").unionByName(
        trace.select("tenant_id", "file_path", "line_no", "accepted", "reason")).where(~F.col("accepted"))
    keyed_log.write_batch(bad.select("tenant_id", "file_path", "line_no", "reason"), f"{out}/quarantine", batch_id)
    scanned = sensor.select("file_path", "accepted").unionByName(trace.select("file_path", "accepted"))
    keyed_log.write_batch(file_ingest_report(routed, scanned, staged_files), f"{out}/reports", batch_id)


def start_file_ingest(spark: SparkSession, receipts_source: str, file_policies: DataFrame,
                      staged_files: DataFrame, staged_lines: DataFrame, out: str, checkpoint: str,
                      receipts_schema: str, trigger: dict | None = None) -> StreamingQuery:
    stream = spark.readStream.schema(receipts_schema).parquet(receipts_source)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_upload_batch(batch, batch_id, file_policies, staged_files, staged_lines, out)

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .queryName("incremental_file_ingest").trigger(**(trigger or {"processingTime": "60 seconds"})).start())


def loadable_readings(admitted: DataFrame) -> DataFrame:
    """Admitted sensor records whose eleven fields are present and coerce,
    as store rows with their arrival order."""
    base = admitted.select("tenant_id", "partition", "offset", F.unix_micros("timestamp").alias("arrival_us"),
                           P.utf8_text(F.col("value")).alias("_t"))
    checked = S.sensor_row_checks(with_sensor_values(base, "_t", integral_axes=True),
                                  ["tenant_id", "partition", "offset", "arrival_us"])
    return keep_decoded(checked, F.col("accepted")).select(*SENSOR_STORE_COLUMNS, "arrival_us", "partition", "offset")


def loadable_traces(admitted: DataFrame) -> DataFrame:
    """Admitted trace records whose key fields are text, with their arrival order."""
    base = admitted.select("tenant_id", "partition", "offset", F.unix_micros("timestamp").alias("arrival_us"),
                           P.utf8_text(F.col("value")).alias("_text"))
    keyed = F.col("app").isNotNull() & F.col("func").isNotNull() & F.col("end_timestamp").isNotNull()
    return keep_decoded(with_trace_values(base), keyed).select(*TRACE_STORE_COLUMNS, "arrival_us", "partition", "offset")


MONITOR_COUNTS = ["received", "accepted", "ingested"]
MONITOR_LATEST = ["uploaded_data_size", "receive_time", "ingest_end_time"]


def monitor_rows(spark: SparkSession, path: str, batch_id: int, decisions: DataFrame, loaded: DataFrame) -> DataFrame:
    """The monitor's rows of the tenants that a micro-batch has records of: counts
    since the stream began, and the latest usage, arrival and load.

    Counts add to the row of an earlier batch, never to one that a failed attempt
    at this batch wrote, so a replay leaves the same rows.
    """
    counts = decisions.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(F.col("status") == 201).alias("accepted"),
        F.max_by("used_after", F.struct(*A.MESSAGE_ORDER)).alias("uploaded_data_size"),
        F.max(F.when(F.col("status") == 201, F.col("timestamp"))).alias("receive_time"))
    counts = counts.join(loaded.groupBy("tenant_id").agg(F.count("*").alias("ingested")), "tenant_id", "left")
    counts = counts.withColumns({"ingested": F.coalesce("ingested", F.lit(0).cast("long")),
                                 "ingest_end_time": F.when(F.col("ingested") > 0, F.current_timestamp())})
    columns = ["tenant_id", *MONITOR_COUNTS, *MONITOR_LATEST]
    try:
        before = keyed_log.read_latest(spark, path, ["tenant_id"], columns, before=batch_id)
    except AnalysisException:
        return counts.select(*columns)
    joined = counts.alias("n").join(before.alias("b"), "tenant_id", "left")
    return joined.select(
        "tenant_id", *[(F.col(f"n.{c}") + F.coalesce(f"b.{c}", F.lit(0))).alias(c) for c in MONITOR_COUNTS],
        *[F.coalesce(f"n.{c}", f"b.{c}").alias(c) for c in MONITOR_LATEST])


def read_monitor(spark: SparkSession, out: str) -> DataFrame:
    """The live monitor of a message ingest: one row per tenant."""
    return keyed_log.read_latest(spark, f"{out}/monitor", ["tenant_id"],
                                 ["tenant_id", *MONITOR_COUNTS, *MONITOR_LATEST])


def process_message_batch(batch: DataFrame, batch_id: int, stream_policies: DataFrame, out: str,
                          transforms: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Admit, decode and log one micro-batch of broker records.

    ``transforms`` has functions by tenant, which get the tenant's decoded rows and
    give those to store. Admission and quarantine judge the record as it was sent.
    """
    spark = batch.sparkSession
    decisions = admit_batch(batch, batch_id, stream_policies, f"{out}/decisions", f"{out}/admission")
    # Matched with their values once; all tables below are made from these rows.
    admitted = decisions.where(F.col("status") == 201).select("topic", "partition", "offset", "tenant_id").join(
        batch.select("topic", "partition", "offset", "timestamp", "value"), ["topic", "partition", "offset"]).checkpoint()
    trace = F.col("tenant_id").isin(*TRACE_TENANTS)
    readings = loadable_readings(admitted.where(~trace)).checkpoint()
    traces = loadable_traces(admitted.where(trace)).checkpoint()
    own = transforms or {}
    keyed_log.write_batch(RT.transform_by_tenant(
        readings, {t: f for t, f in own.items() if t not in TRACE_TENANTS}, SENSOR_KEY), f"{out}/sensor_changes", batch_id)
    keyed_log.write_batch(RT.transform_by_tenant(
        traces, {t: f for t, f in own.items() if t in TRACE_TENANTS}, TRACE_KEY), f"{out}/trace_changes", batch_id)
    keyed_log.write_batch(message_quarantine(admitted, TRACE_TENANTS), f"{out}/quarantine", batch_id)
    # Per-record ingest report: size in bytes and fields, and when it loaded.
    report = admitted.select("topic", "partition", "offset", "tenant_id",
                             F.octet_length("value").cast("long").alias("ingest_file_size"),
                             P.json_field_count(P.utf8_text(F.col("value"))).alias("field_count"),
                             F.col("timestamp").alias("receive_time"), F.current_timestamp().alias("ingest_end_time"))
    keyed_log.write_batch(report, f"{out}/ingest_reports", batch_id)
    loaded = readings.select("tenant_id").union(traces.select("tenant_id"))
    keyed_log.write_batch(monitor_rows(spark, f"{out}/monitor", batch_id, decisions, loaded), f"{out}/monitor", batch_id)


def start_message_ingest(spark: SparkSession, records: DataFrame, stream_policies: DataFrame, out: str,
                         checkpoint: str, trigger: dict | None = None,
                         transforms: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        process_message_batch(batch, batch_id, stream_policies, out, transforms)

    return (records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .queryName("stream_message_ingest").trigger(**(trigger or {"processingTime": "60 seconds"})).start())


def current_sensor_store(spark: SparkSession, stored: DataFrame, changes_path: str,
                         order: list[str]) -> DataFrame:
    """The stored table merged with every logged change; changes are ordered
    by ``order``, whichever micro-batch they came in."""
    try:
        changes = read_by_tenant(spark, changes_path)
    except AnalysisException:
        return U.sensor_merge(stored, stored.limit(0).select(
            *SENSOR_STORE_COLUMNS, *[F.lit(0).cast("long").alias(o) for o in U.NEW_ORDER]))
    new = changes.select(*SENSOR_STORE_COLUMNS, "batch_id", *[F.col(o).cast("long") for o in order])
    s = stored.withColumn("readable_time", U.sensor_key_time(F.col("readable_time")))
    n = new.withColumn("readable_time", U.sensor_key_time(F.col("readable_time")))
    return U.last_write_wins(s, n, SENSOR_KEY, SENSOR_STORE_COLUMNS, [*order, "batch_id"])


def current_trace_store(spark: SparkSession, stored: DataFrame, changes_path: str, order: list[str]) -> DataFrame:
    try:
        changes = read_by_tenant(spark, changes_path)
    except AnalysisException:
        return stored.select(*TRACE_STORE_COLUMNS)
    new = changes.select(*TRACE_STORE_COLUMNS, "batch_id", *[F.col(o).cast("long") for o in order])
    return U.last_write_wins(stored, new, TRACE_KEY, TRACE_STORE_COLUMNS, [*order, "batch_id"])
