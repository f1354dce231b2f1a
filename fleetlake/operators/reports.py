"""Ingest reports and metrics: per file, per message load, per tenant."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.operators.joins import bounded_broadcast
from fleetlake.operators.quota import CHUNK_ROWS
from fleetlake.operators.scan import CHUNK, contiguous_chunks, key_runs


def _seconds_between(later, earlier) -> F.Column:
    """Exact difference of two timestamps in seconds (integer microseconds
    first; differences of epoch-second doubles would lose precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def _seconds_since_ns(ts, epoch_ns) -> F.Column:
    """Seconds from an epoch-nanosecond instant to a timestamp, exactly."""
    return (F.unix_micros(ts) * F.lit(1000) - epoch_ns) / F.lit(1e9)


def file_ingest_report(routes: DataFrame, scan_rows: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Per routed file: name, path, size and data rows total, ingested and
    failed. ``scan_rows`` holds (file_path, accepted) of every scanned row."""
    loaded = routes.where(F.col("route").isin("sensor_csv", "sensor_json", "trace_txt"))
    counts = scan_rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows_total"), F.count_if("accepted").alias("rows_ingested"))
    j = (loaded.select("request_id", "tenant_id", "file_path")
         .join(staged_files.select("file_path", F.col("file_size").cast("long").alias("file_size")),
               "file_path", "left")
         .join(counts, "file_path", "left"))
    total = F.coalesce(F.col("rows_total"), F.lit(0)).cast("long")
    ingested = F.coalesce(F.col("rows_ingested"), F.lit(0)).cast("long")
    return j.select("request_id", "tenant_id", F.substring_index("file_path", "/", -1).alias("file_name"),
                    "file_path", "file_size", total.alias("rows_total"), ingested.alias("rows_ingested"),
                    (total - ingested).alias("rows_failed"))


def file_ingest_timings(report: DataFrame, requests: DataFrame, file_load_log: DataFrame) -> DataFrame:
    """Recorded loads joined to upload receipts: queue, load and total time
    in seconds, and byte and row rates per load."""
    loads = file_load_log.select("file_path", "start_at", "end_at").distinct()
    rep = report.select("file_path", "request_id", "file_size", "rows_total").join(
        requests.select("request_id", "receive_ns"), "request_id")
    j = loads.join(rep, "file_path")
    receive = F.col("receive_ns") / F.lit(1e9)
    ingest = _seconds_between(F.col("end_at"), F.col("start_at"))
    return j.select(
        "file_path", "start_at", "end_at", receive.alias("receive_s"),
        _seconds_since_ns(F.col("start_at"), F.col("receive_ns")).alias("manager_process_time"),
        ingest.alias("ingest_time"),
        _seconds_since_ns(F.col("end_at"), F.col("receive_ns")).alias("total_process_time"),
        F.when(ingest != 0, F.col("file_size") / ingest).alias("ingest_rate_bs"),
        F.when(ingest != 0, F.col("rows_total") / ingest).alias("ingest_rate_rs"))


def ingest_log_stats(report: DataFrame) -> DataFrame:
    """Per tenant plus one platform row (tenant_id null): files, bytes, rows
    and failure rate. ``rollup`` computes both levels in one aggregate."""
    g = report.rollup("tenant_id").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("files"),
        F.sum("file_size").cast("long").alias("bytes"), F.sum("rows_total").cast("long").alias("rows_total"),
        F.sum("rows_ingested").cast("long").alias("rows_ingested"),
        F.sum("rows_failed").cast("long").alias("rows_failed"))
    # A null tenant in the data would collide with the platform row; the
    # grouping id tells them apart and keeps only real groups.
    g = g.where((F.col("_gid") == 1) | F.col("tenant_id").isNotNull())
    return g.select("tenant_id", "files", "bytes", "rows_total", "rows_ingested", "rows_failed",
                    F.when(F.col("rows_total") != 0, F.col("rows_failed") / F.col("rows_total"))
                    .alias("failure_rate"))


def message_ingest_report(message_load_log: DataFrame, records: DataFrame, stream_policies: DataFrame) -> DataFrame:
    """Per recorded message load: size in bytes and fields, elapsed time and
    byte rate. Loads of records missing from the topic data are left out."""
    loads = message_load_log.select("topic", "partition", "offset", "start_at", "end_at").distinct()
    # Copies of a record are identical, so distinct() deduplicates by id.
    recs = records.select("topic", "partition", "offset", "value").distinct()
    j = loads.join(recs, ["topic", "partition", "offset"])
    pol = bounded_broadcast(stream_policies.select("topic", "tenant_id"))
    j = j.join(pol, "topic", "left")
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    elapsed = _seconds_between(F.col("end_at"), F.col("start_at"))
    return j.select("topic", "partition", "offset", "start_at", "end_at", "tenant_id",
                    size.alias("ingest_file_size"),
                    P.json_field_count(P.utf8_text(F.col("value"))).cast("int").alias("field_count"),
                    elapsed.alias("ingest_time_s"),
                    F.when(elapsed != 0, size / elapsed).alias("ingest_rate_bs"))


def ingest_alerts(report: DataFrame, period: str = "1 hour", slow_s: float = 0.05,
                  max_rate_bs: float = 200.0) -> DataFrame:
    """Per tenant and period: loads, bytes, mean load time, and flags for slow
    loading and an over-rate tenant."""
    g = report.where(F.col("tenant_id").isNotNull()).groupBy(
        "tenant_id", F.window("end_at", period).alias("w")).agg(
        F.count(F.lit(1)).alias("loads"), F.sum("ingest_file_size").cast("long").alias("bytes"),
        F.avg("ingest_time_s").alias("mean_ingest_s"))
    seconds = (F.unix_micros("w.end") - F.unix_micros("w.start")) / 1e6
    return g.select("tenant_id", F.col("w.start").alias("hour_start"), "loads", "bytes", "mean_ingest_s",
                    (F.col("mean_ingest_s") > slow_s).alias("slow"),
                    (F.col("bytes") / seconds > max_rate_bs).alias("over_rate"))


GAP_ORDER = ["start_at", "partition", "offset", "end_at"]
LOAD_COLUMNS = ["tenant_id", "topic", "partition", "offset", "start_at", "end_at"]
GAP_COLUMNS = ("tenant_id string, topic string, partition int, offset long, start_at timestamp, "
               "end_at timestamp, gap_s double, avg_s double")


def _fold_gaps(part: pa.RecordBatch, average: float, last_end: int | None) -> tuple[list[float], list[float], int]:
    """Gaps and their running mean over ordered loads, and the end of the last one;
    ``last_end`` (microseconds) is None before a tenant's first load."""
    gaps, averages = [], []
    for arrival, end in zip(part.column("_arrival").to_pylist(), part.column("_end").to_pylist()):
        gap = 0.0 if last_end is None else (arrival - last_end) / 1e6
        average = (average + gap) / 2.0
        gaps.append(gap)
        averages.append(average)
        last_end = end
    return gaps, averages, last_end


def smoothed_gap(loads: DataFrame, opening: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Half-weight running mean of idle gaps per tenant.

    ``loads``: tenant_id, topic, partition, offset, start_at, end_at and the
    record's ``arrival``. Ordered by start_at, partition, offset, end_at, the
    gap is arrival minus the previous row's end_at (0 for the first row) and
    ``avg = (previous avg + gap) / 2`` starting from the opening average.

    The recurrence is linear: n rows turn an average ``a`` into ``a / 2^n`` plus a
    value of their own. So each chunk of ordered rows is summed up on its own, one
    row per chunk carries the average from chunk to chunk, and then all chunks are
    folded from their true start at once.
    """
    rows = loads.join(opening.select("tenant_id", F.col("average_ingestion_time").alias("_opening")), "tenant_id")
    rows = contiguous_chunks(
        rows.withColumns({"_arrival": F.unix_micros("arrival"), "_end": F.unix_micros("end_at")}),
        ["tenant_id", *GAP_ORDER], chunk_rows)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Without the gap before the first row, which needs the chunk before.
        total = None
        for part, first in key_runs(batches, "tenant_id"):
            if first:
                if total:
                    yield pa.RecordBatch.from_pylist([total])
                total = {"tenant_id": part.column("tenant_id")[0].as_py(), CHUNK: part.column(CHUNK)[0].as_py(),
                         "opening": part.column("_opening")[0].as_py(), "n": 0,
                         "arrival": part.column("_arrival")[0].as_py(), "end": None, "value": 0.0}
            _, averages, end = _fold_gaps(part, total["value"], total["end"])
            total |= {"n": total["n"] + part.num_rows, "end": end, "value": averages[-1]}
        if total:
            yield pa.RecordBatch.from_pylist([total])

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        average, last_end = float(pdf["opening"].iloc[0]), None
        starts = []
        for row in pdf.itertuples():
            starts.append((average, last_end))
            gap = 0.0 if last_end is None else (row.arrival - last_end) / 1e6
            average = (average + gap) * 0.5 ** row.n + row.value
            last_end = row.end
        return pdf[["tenant_id", CHUNK]].assign(
            _average=[s[0] for s in starts], _last_end=pd.array([s[1] for s in starts], "Int64"))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first in key_runs(batches, "tenant_id"):
            if first:
                average, last_end = part.column("_average")[0].as_py(), part.column("_last_end")[0].as_py()
            gaps, averages, last_end = _fold_gaps(part, average, last_end)
            average = averages[-1]
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in LOAD_COLUMNS} | {
                "gap_s": gaps, "avg_s": averages})

    sums = rows.mapInArrow(
        sum_up, f"tenant_id string, {CHUNK} long, opening double, n long, arrival long, end long, value double")
    starts = sums.groupBy("tenant_id").applyInPandas(
        carry, f"tenant_id string, {CHUNK} long, _average double, _last_end long")
    # One row per chunk, or a few where tenants meet, so the chunks stay whole.
    started = rows.join(F.broadcast(starts), ["tenant_id", CHUNK]).sortWithinPartitions("tenant_id", *GAP_ORDER)
    return started.mapInArrow(fold, GAP_COLUMNS)
