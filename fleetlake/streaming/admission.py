"""Admission of the live record stream with each tenant's usage carried along.

Every micro-batch is decided by the batch operator, which cuts a tenant's records into
chunks of bounded size, so one tenant's burst spreads over many tasks. What the next
micro-batch needs is small: bytes used per tenant and the last offset decided per topic
partition. Both are kept in the query's checkpoint folder, one version per micro-batch.
A batch that is replayed after a failure starts from the version before it and replaces
its own decisions, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators import admission as A
from fleetlake.operators.joins import bounded_broadcast
from fleetlake.streaming import keyed_log
from fleetlake.streaming.topics import read_topics


def admit_batch(batch: DataFrame, batch_id: int, stream_policies: DataFrame, out: str, state: str,
                chunk_rows: int = A.CHUNK_ROWS) -> DataFrame:
    """Append one micro-batch's decisions to ``out``, save the usage after it in ``state``,
    and return the decisions with the records' arrival times.

    Offsets rise within a topic partition, so a record at or below the last one decided
    there has been delivered again and is left out. A record that comes after later ones
    were decided is decided with the usage so far.
    """
    spark, policies = batch.sparkSession, stream_policies
    records = batch.select("topic", "partition", "offset", "timestamp", "value")
    decided = None
    if batch_id:
        used = spark.read.parquet(f"{state}/usage/batch_id={batch_id - 1}")
        policies = stream_policies.join(used, "tenant_id", "left").withColumn(
            "uploaded_data_size", F.coalesce("used", "uploaded_data_size")).drop("used")
        decided = spark.read.parquet(f"{state}/decided/batch_id={batch_id - 1}")
        records = records.join(bounded_broadcast(decided), ["topic", "partition"], "left").where(
            F.col("last").isNull() | (F.col("offset") > F.col("last"))).drop("last")
    decisions = A.admit_messages(records, policies, chunk_rows=chunk_rows).checkpoint()
    keyed_log.write_batch(decisions.select(*A.DECISION_COLUMNS), out, batch_id, ())
    after = decisions.where(F.col("used_after").isNotNull()).groupBy("tenant_id").agg(
        F.max_by("used_after", F.struct(*A.MESSAGE_ORDER)).alias("after"))
    usage = policies.join(after, "tenant_id", "left").select(
        "tenant_id", F.coalesce("after", "uploaded_data_size").alias("used"))
    last = decisions.groupBy("topic", "partition").agg(F.max("offset").alias("last"))
    if decided is not None:
        last = last.unionByName(decided).groupBy("topic", "partition").agg(F.max("last").alias("last"))
    keyed_log.write_batch(usage, f"{state}/usage", batch_id, ())
    keyed_log.write_batch(last, f"{state}/decided", batch_id, ())
    return decisions


def start_admission(spark: SparkSession, topics: list[str] | None, stream_policies: DataFrame, source: str,
                    out_path: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None,
                    source_options: dict | None = None) -> StreamingQuery:
    """Run the admission stream over ``topics`` (None: all) and append decisions to a Parquet log."""
    def run(batch: DataFrame, batch_id: int) -> None:
        admit_batch(batch, batch_id, stream_policies, out_path, f"{checkpoint}/admission")

    return (read_topics(spark, topics, source, fmt, source_options).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).queryName("stream_admission")
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())
