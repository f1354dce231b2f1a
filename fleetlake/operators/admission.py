"""Admission of file uploads and broker records under per-tenant policy.

Every request is checked in arrival order; the first failing check gives the
status and reason. Stateless checks (envelope, tenant, type, size, throttle)
are plain columns after a broadcast join to the small policy table. The
stateful checks (file count and storage quota) are an ordered fold per tenant:
a rejected request uses nothing, so a later, smaller one may still pass, and a
running sum alone is not enough.

How the fold spreads over tasks is described in ``quota.py``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.operators.joins import bounded_broadcast
from fleetlake.operators.quota import CHUNK_ROWS, quota_fold
from fleetlake.sources.messages import distinct_records

FILE_ORDER = ["receive_ns", "request_id"]
MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]

DECISION_COLUMNS = ["topic", "partition", "offset", "tenant_id", "size", "status", "reason", "used_after"]
FILE_DECISION_COLUMNS = ["request_id", "tenant_id", "status", "reason", "files_after", "bytes_after"]


def admit_files(upload_requests: DataFrame, file_policies: DataFrame,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Decide each upload: 400 missing_envelope, 403 unknown_tenant,
    405 file_type / file_size / file_count / quota, or 201 ok."""
    pol = bounded_broadcast(file_policies.select(
        "tenant_id", "file_type", F.col("max_files_number").cast("long").alias("_max_n"),
        "max_file_size", F.col("max_memory_size").alias("_max_b"),
        F.col("uploaded_files_number").cast("long").alias("_open_n"),
        F.col("uploaded_data_size").alias("_open_b"), F.lit(True).alias("_known")))
    req = upload_requests.select("request_id", "receive_ns", "tenant_id", "file_name",
                                 F.col("file_size").alias("size"))
    j = req.join(pol, "tenant_id", "left")
    missing = F.col("tenant_id").isNull() | F.col("size").isNull()
    known = ~missing & F.col("_known").isNotNull()
    type_bad = ~F.coalesce(F.array_contains("file_type", P.extension_of(F.col("file_name"))), F.lit(False))
    size_bad = F.col("size") > F.col("max_file_size")
    j = j.select("*", missing.alias("_missing"), known.alias("_k"), type_bad.alias("_type_bad"),
                 size_bad.alias("_size_bad"))
    j = j.withColumn("eligible", F.col("_k") & ~F.col("_type_bad") & ~F.col("_size_bad")).drop("file_type", "_known")
    folded = quota_fold(j.where("_k"), "tenant_id", FILE_ORDER, chunk_rows)
    rest = j.where(~F.col("_k")).select(*j.columns, F.lit(False).alias("accepted"),
                                        F.lit(None).cast("long").alias("count_after"),
                                        F.lit(None).cast("long").alias("bytes_after"))
    d = folded.unionByName(rest)
    status = (F.when(F.col("_missing"), 400).when(~F.col("_k"), 403)
              .when(F.col("_type_bad") | F.col("_size_bad"), 405)
              .when(F.col("accepted"), 201).otherwise(405))
    reason = (F.when(F.col("_missing"), "missing_envelope").when(~F.col("_k"), "unknown_tenant")
              .when(F.col("_type_bad"), "file_type").when(F.col("_size_bad"), "file_size")
              .when(F.col("accepted"), "ok")
              .when(F.col("count_after") >= F.col("_max_n"), "file_count").otherwise("quota"))
    return d.select("request_id", "tenant_id", status.cast("int").alias("status"), reason.alias("reason"),
                    "count_after", "bytes_after", "receive_ns", "file_name", "size").withColumnsRenamed(
        {"count_after": "files_after", "bytes_after": "bytes_after", "size": "file_size"})


def message_size(value: Column, measure: str = "bytes") -> Column:
    """Size of a payload: its byte length, or (legacy) its number of
    top-level JSON fields."""
    if measure == "bytes":
        return F.octet_length(value).cast("long")
    if measure == "fields":
        return P.json_field_count(P.utf8_text(value)).cast("long")
    raise ValueError(measure)


def admit_messages(records: DataFrame, stream_policies: DataFrame, measure: str = "bytes",
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Decide each distinct record: 400 missing_envelope (or bad_payload when
    sizes are field counts), 403 unknown_tenant, 405 size / quota / throttle,
    or 201 ok. The throttle compares the opening average gap with the limit."""
    pol = bounded_broadcast(stream_policies.select(
        "topic", "tenant_id", "max_data_size", F.col("max_memory_size").alias("_max_b"),
        F.col("uploaded_data_size").alias("_open_b"),
        (F.col("average_ingestion_time") > F.col("max_ingest_speed_bs")).alias("_throttled"),
        F.lit(True).alias("_known")))
    # Size each payload before deduplicating, so the dedup shuffle carries
    # ids and sizes, not payloads.
    missing = F.col("value").isNull()
    size = message_size(F.col("value"), measure)
    recs = distinct_records(records.select("topic", "partition", "offset", "timestamp", size.alias("size"),
                                           missing.alias("_missing")))
    recs = recs.withColumn("_bad", ~F.col("_missing") & F.col("size").isNull())
    j = recs.join(pol, "topic", "left")
    known = ~F.col("_missing") & ~F.col("_bad") & F.col("_known").isNotNull()
    j = j.withColumn("_k", known)
    j = j.withColumn("_size_bad", F.col("size") > F.col("max_data_size"))
    j = j.withColumn("eligible", F.col("_k") & ~F.col("_size_bad") & ~F.col("_throttled"))
    j = j.withColumn("_open_n", F.lit(0).cast("long")).withColumn("_max_n", F.lit(None).cast("long"))
    j = j.drop("_known", "max_data_size")
    folded = quota_fold(j.where("_k"), "tenant_id", MESSAGE_ORDER, chunk_rows)
    rest = j.where(~F.col("_k")).select(*j.columns, F.lit(False).alias("accepted"),
                                        F.lit(None).cast("long").alias("count_after"),
                                        F.lit(None).cast("long").alias("bytes_after"))
    d = folded.unionByName(rest)
    over_quota = F.col("bytes_after") + F.col("size") > F.col("_max_b")
    status = (F.when(F.col("_missing") | F.col("_bad"), 400).when(~F.col("_k"), 403)
              .when(F.col("accepted"), 201).otherwise(405))
    reason = (F.when(F.col("_missing"), "missing_envelope").when(F.col("_bad"), "bad_payload")
              .when(~F.col("_k"), "unknown_tenant").when(F.col("_size_bad"), "size")
              .when(F.col("accepted"), "ok")
              .when(~F.col("_throttled") | over_quota, "quota").otherwise("throttle"))
    return d.select("topic", "partition", "offset", "tenant_id", "size", status.cast("int").alias("status"),
                    reason.alias("reason"), F.col("bytes_after").alias("used_after"), "timestamp")
