"""The per-device minute report as a streaming query, one per tenant.

Each tenant's query reads only its topic, declares 60 seconds of allowed
lateness on ``readable_time`` and aggregates with the same plan as the batch
report (``operators.windows.minute_report``). Output modes:

* ``complete``: the full report on every trigger; late rows still count.
* ``update``: changed windows only; state of windows behind the watermark is
  dropped, and so are later rows for them.
* ``append``: each window once, after the watermark passes its end.

Each query has its own checkpoint, so a stopped query resumes from its last
committed offsets. Results go to a keyed batch log (``keyed_log``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators.windows import REPORT_COLUMNS, REPORT_INPUT, minute_report
from fleetlake.sources import messages as M
from fleetlake.streaming import keyed_log
from fleetlake.streaming.topics import read_topics

REPORT_KEY = ["tenant_id", "dev_id", "window_start"]
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def tenant_report_stream(records: DataFrame, stream_policies: DataFrame, lateness: str | None = "60 seconds",
                         window: str = "60 seconds") -> DataFrame:
    """Streaming minute report over a tenant's record stream. Fields that the report
    does not use are dropped before ``readings``, which would convert every column it gets."""
    decoded = M.decode_sensor_records(records, stream_policies)
    rows = M.readings(decoded.select("corrupt", *REPORT_INPUT))
    if lateness:
        rows = rows.withWatermark("readable_time", lateness)
    return minute_report(rows, window)


def start_tenant_report(spark: SparkSession, topic: str, stream_policies: DataFrame, source: str,
                        out_path: str, checkpoint: str, mode: str = "complete", fmt: str = "parquet",
                        lateness: str | None = "60 seconds", trigger: dict | None = None,
                        source_options: dict | None = None,
                        sink: Callable[[DataFrame, int], None] | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start the report query of the tenant whose topic is ``topic``.

    Results are stored under ``out_path``, or given to ``sink`` with the number of the
    micro-batch, for example to print them: ``lambda report, batch: report.show()``.

    ``trigger`` defaults to one micro-batch per minute; ``{'availableNow':
    True}`` processes what is there and stops (backfill, tests).

    ``state_partitions`` is the number of parts that the windows' state is kept in, by
    default the session's shuffle partitions. Every micro-batch commits each part, however
    small. A checkpoint keeps the number that its first run had."""
    records = read_topics(spark, [topic], source, fmt, source_options)
    policies = stream_policies.where(F.col("topic") == topic)
    report = tenant_report_stream(records, policies, lateness)

    def store(batch: DataFrame, batch_id: int) -> None:
        write = keyed_log.write_whole if mode == "complete" else keyed_log.write_batch
        write(batch.select(*REPORT_COLUMNS), out_path, batch_id)

    writer = (report.writeStream.outputMode(mode).foreachBatch(sink or store)
              .option("checkpointLocation", checkpoint).queryName(f"window_report_{topic}_{mode}"))
    writer = writer.trigger(**(trigger or {"processingTime": "60 seconds"}))
    if state_partitions is None:
        return writer.start()
    # A query copies the session's settings when it starts.
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, state_partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def read_report(spark: SparkSession, out_path: str, mode: str) -> DataFrame:
    """Final report of a run: the last whole one in complete mode, the latest row
    per key in update mode, or every emitted row in append mode."""
    if mode == "complete":
        return keyed_log.read_whole(spark, out_path, REPORT_COLUMNS)
    if mode == "append":
        return keyed_log.read_all(spark, out_path, REPORT_COLUMNS)
    return keyed_log.read_latest(spark, out_path, REPORT_KEY, REPORT_COLUMNS)


def start_report_publisher(spark: SparkSession, topic: str, stream_policies: DataFrame, source: str,
                           checkpoint: str, sink: str, sink_fmt: str = "kafka", fmt: str = "parquet",
                           lateness: str | None = "60 seconds", trigger: dict | None = None,
                           source_options: dict | None = None) -> StreamingQuery:
    """Publish the tenant's report in update mode: every changed row becomes
    one message on ``<tenant>_report`` with a string key
    ``dev_id@window_start`` and the row as JSON; readers keep the latest
    version of a key.

    ``sink_fmt='kafka'`` writes to the brokers named by ``sink``; any other
    format appends the messages, with the micro-batch id, under the folder
    ``sink`` (one partition per batch, replaced if the batch is replayed).
    """
    from fleetlake.operators.publish import report_messages

    records = read_topics(spark, [topic], source, fmt, source_options)
    policies = stream_policies.where(F.col("topic") == topic)
    report = tenant_report_stream(records, policies, lateness)

    def publish(batch: DataFrame, batch_id: int) -> None:
        msgs = report_messages(batch)
        if sink_fmt == "kafka":
            msgs.write.format("kafka").option("kafka.bootstrap.servers", sink).save()
        else:
            (msgs.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").format(sink_fmt).save(sink))

    writer = (report.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).queryName(f"report_publish_{topic}"))
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()
