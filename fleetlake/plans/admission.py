"""Admission queries: decisions, usage carried forward and outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import admission as A
from fleetlake.session import ensure_utc, scratch_path, shared_dir
from fleetlake.tables import read_table


def file_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.admit_files(read_table(spark, tables_dir, "upload_requests"),
                         read_table(spark, tables_dir, "file_policies"))


def message_decisions(spark: SparkSession, tables_dir: str, measure: str = "bytes") -> DataFrame:
    ensure_utc(spark)
    return A.admit_messages(read_table(spark, tables_dir, "telemetry_messages"),
                            read_table(spark, tables_dir, "stream_policies"), measure)


def admit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide each upload in arrival order under its tenant's policy."""
    return file_decisions(spark, tables_dir).select(*A.FILE_DECISION_COLUMNS)


def admit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide each broker record in arrival order under its tenant's policy."""
    return message_decisions(spark, tables_dir).select(*A.DECISION_COLUMNS)


def admit_messages_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message admission measuring size as the number of top-level fields."""
    return message_decisions(spark, tables_dir, "fields").select(*A.DECISION_COLUMNS)


def tenant_usage_from(file_dec: DataFrame, msg_dec: DataFrame, file_policies: DataFrame,
                      stream_policies: DataFrame) -> DataFrame:
    """Per tenant and channel: accepted count and bytes, and the totals to
    open the next run with."""
    f_acc = file_dec.where(F.col("status") == 201).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("file_size").alias("b"))
    m_acc = msg_dec.where(F.col("status") == 201).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"))
    files = file_policies.select("tenant_id", F.col("uploaded_files_number").alias("open_n"),
                                 F.col("uploaded_data_size").alias("open_b")).join(f_acc, "tenant_id", "left")
    msgs = stream_policies.select("tenant_id", F.col("number_of_ingested_messages").alias("open_n"),
                                  F.col("uploaded_data_size").alias("open_b")).join(m_acc, "tenant_id", "left")

    def shape(df, channel):
        n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
        b = F.coalesce(F.col("b"), F.lit(0)).cast("long")
        return df.select(F.lit(channel).alias("channel"), "tenant_id", n.alias("accepted_count"),
                         b.alias("accepted_bytes"), (F.col("open_n") + n).cast("long").alias("total_count"),
                         (F.col("open_b") + b).cast("long").alias("total_bytes"))

    return shape(files, "file").unionByName(shape(msgs, "message"))


def run_tenant_usage(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compute the run's usage and write it as the next run's opening balance
    (``out_dir/tenant_usage``); returns the written table."""
    usage = tenant_usage_from(file_decisions(spark, tables_dir), message_decisions(spark, tables_dir),
                              read_table(spark, tables_dir, "file_policies"),
                              read_table(spark, tables_dir, "stream_policies"))
    path = f"{out_dir}/tenant_usage"
    usage.write.mode("overwrite").partitionBy("channel").parquet(path)
    return spark.read.parquet(path).select("channel", "tenant_id", "accepted_count", "accepted_bytes",
                                           "total_count", "total_bytes")


def tenant_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage accepted in this run and the balance to carry into the next."""
    shared_dir(spark)
    return run_tenant_usage(spark, tables_dir, scratch_path(spark, "tenant-usage"))


def admission_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision counts by channel, sender and reason."""
    f = file_decisions(spark, tables_dir).select(
        F.lit("file").alias("channel"), F.col("tenant_id").alias("sender"), "reason",
        F.col("file_size").alias("size"))
    m = message_decisions(spark, tables_dir).select(
        F.lit("message").alias("channel"), F.col("topic").alias("sender"), "reason", "size")
    return f.unionByName(m).groupBy("channel", "sender", "reason").agg(
        F.count(F.lit(1)).alias("decisions"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"))


# Reference SQL (DuckDB dialect): the admission folds as recursive queries
# that step through each tenant's requests in order, carrying the usage.

ADMIT_FILES_SQL = """
WITH RECURSIVE
k AS (
  SELECT r.request_id, r.tenant_id, r.file_size AS size,
         coalesce(list_contains(p.file_type, regexp_extract(r.file_name, '[^.]*$')), false) AS type_ok,
         p.max_file_size, p.max_files_number::BIGINT AS max_n, p.max_memory_size AS max_b,
         p.uploaded_files_number AS n0, p.uploaded_data_size AS b0,
         row_number() OVER (PARTITION BY r.tenant_id ORDER BY r.receive_ns, r.request_id) AS rn
  FROM upload_requests r JOIN file_policies p ON p.tenant_id = r.tenant_id
  WHERE r.file_size IS NOT NULL),
c AS (SELECT *, CASE WHEN NOT type_ok THEN 'file_type' WHEN size > max_file_size THEN 'file_size' END AS pre FROM k),
f(tenant_id, rn, request_id, reason, n, b) AS (
  SELECT tenant_id, rn, request_id, r, n0 + (r = 'ok')::BIGINT, b0 + CASE WHEN r = 'ok' THEN size ELSE 0 END
  FROM (SELECT *, CASE WHEN pre IS NOT NULL THEN pre WHEN n0 >= max_n THEN 'file_count'
                       WHEN b0 + size > max_b THEN 'quota' ELSE 'ok' END AS r FROM c WHERE rn = 1)
  UNION ALL
  SELECT tenant_id, rn, request_id, r, n + (r = 'ok')::BIGINT, b + CASE WHEN r = 'ok' THEN size ELSE 0 END
  FROM (SELECT c.tenant_id, c.rn, c.request_id, c.size, f.n, f.b,
               CASE WHEN c.pre IS NOT NULL THEN c.pre WHEN f.n >= c.max_n THEN 'file_count'
                    WHEN f.b + c.size > c.max_b THEN 'quota' ELSE 'ok' END AS r
        FROM f JOIN c ON c.tenant_id = f.tenant_id AND c.rn = f.rn + 1))
SELECT request_id, tenant_id, CASE WHEN reason = 'ok' THEN 201 ELSE 405 END::INTEGER AS status, reason,
       n AS files_after, b AS bytes_after FROM f
UNION ALL
SELECT request_id, tenant_id, CASE WHEN tenant_id IS NULL OR file_size IS NULL THEN 400 ELSE 403 END::INTEGER,
       CASE WHEN tenant_id IS NULL OR file_size IS NULL THEN 'missing_envelope' ELSE 'unknown_tenant' END,
       NULL::BIGINT, NULL::BIGINT
FROM upload_requests r
WHERE r.tenant_id IS NULL OR r.file_size IS NULL
   OR NOT EXISTS (SELECT 1 FROM file_policies p WHERE p.tenant_id = r.tenant_id)
"""

ADMIT_MESSAGES_SQL = """
WITH RECURSIVE
d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
             octet_length(value)::BIGINT AS size, value IS NULL AS missing
      FROM telemetry_messages),
k AS (
  SELECT d.*, p.tenant_id, p.max_data_size, p.max_memory_size AS max_b, p.uploaded_data_size AS u0,
         p.average_ingestion_time > p.max_ingest_speed_bs AS throttled,
         row_number() OVER (PARTITION BY p.tenant_id ORDER BY d."timestamp", d.topic, d."partition", d."offset") AS rn
  FROM d JOIN stream_policies p ON p.topic = d.topic WHERE NOT d.missing),
f(tenant_id, rn, topic, "partition", "offset", size, reason, u) AS (
  SELECT tenant_id, rn, topic, "partition", "offset", size, r, u0 + CASE WHEN r = 'ok' THEN size ELSE 0 END
  FROM (SELECT *, CASE WHEN size > max_data_size THEN 'size' WHEN u0 + size > max_b THEN 'quota'
                       WHEN throttled THEN 'throttle' ELSE 'ok' END AS r FROM k WHERE rn = 1)
  UNION ALL
  SELECT tenant_id, rn, topic, "partition", "offset", size, r, u + CASE WHEN r = 'ok' THEN size ELSE 0 END
  FROM (SELECT k.tenant_id, k.rn, k.topic, k."partition", k."offset", k.size, f.u,
               CASE WHEN k.size > k.max_data_size THEN 'size' WHEN f.u + k.size > k.max_b THEN 'quota'
                    WHEN k.throttled THEN 'throttle' ELSE 'ok' END AS r
        FROM f JOIN k ON k.tenant_id = f.tenant_id AND k.rn = f.rn + 1))
SELECT topic, "partition", "offset", tenant_id, size, CASE WHEN reason = 'ok' THEN 201 ELSE 405 END::INTEGER AS status,
       reason, u AS used_after FROM f
UNION ALL
SELECT d.topic, d."partition", d."offset", p.tenant_id, d.size,
       CASE WHEN d.missing THEN 400 ELSE 403 END::INTEGER,
       CASE WHEN d.missing THEN 'missing_envelope' ELSE 'unknown_tenant' END, NULL::BIGINT
FROM d LEFT JOIN stream_policies p ON p.topic = d.topic
WHERE d.missing OR p.tenant_id IS NULL
"""

TENANT_USAGE_SQL = f"""
WITH af AS ({ADMIT_FILES_SQL}),
     am AS ({ADMIT_MESSAGES_SQL}),
fa AS (SELECT p.tenant_id, count(a.request_id) AS n, coalesce(sum(r.file_size), 0) AS b,
              any_value(p.uploaded_files_number) AS n0, any_value(p.uploaded_data_size) AS b0
       FROM file_policies p LEFT JOIN af a ON a.tenant_id = p.tenant_id AND a.status = 201
       LEFT JOIN upload_requests r ON r.request_id = a.request_id GROUP BY p.tenant_id),
ma AS (SELECT p.tenant_id, count(a.topic) AS n, coalesce(sum(a.size), 0) AS b,
              any_value(p.number_of_ingested_messages) AS n0, any_value(p.uploaded_data_size) AS b0
       FROM stream_policies p LEFT JOIN am a ON a.tenant_id = p.tenant_id AND a.status = 201
       GROUP BY p.tenant_id)
SELECT 'file' AS channel, tenant_id, n AS accepted_count, b::BIGINT AS accepted_bytes,
       (n0 + n)::BIGINT AS total_count, (b0 + b)::BIGINT AS total_bytes FROM fa
UNION ALL
SELECT 'message', tenant_id, n, b::BIGINT, (n0 + n)::BIGINT, (b0 + b)::BIGINT FROM ma
"""

ADMISSION_OUTCOMES_SQL = f"""
WITH af AS ({ADMIT_FILES_SQL}),
     am AS ({ADMIT_MESSAGES_SQL})
SELECT 'file' AS channel, r.tenant_id AS sender, a.reason, count(*) AS decisions,
       coalesce(sum(r.file_size), 0)::BIGINT AS bytes
FROM af a JOIN upload_requests r USING (request_id) GROUP BY ALL
UNION ALL
SELECT 'message', topic, reason, count(*), coalesce(sum(size), 0)::BIGINT FROM am GROUP BY ALL
"""
