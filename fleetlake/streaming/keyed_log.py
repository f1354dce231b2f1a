"""A keyed table written per micro-batch, with last-write-wins on read.

Plain Parquet has no MERGE, so each micro-batch writes its rows into its own
partition ``batch_id=N`` under the tenant's folder, replacing that partition
if the batch is replayed after a failure. Readers keep, per key, the row of
the highest batch id. A replayed micro-batch therefore changes nothing, and
no batch ever reads and rewrites the files it depends on.

A result that every micro-batch writes whole is kept in a ring of folders instead, so
its size does not grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.tables import read_by_tenant


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ("tenant_id",)) -> None:
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").parquet(path))


def write_whole(df: DataFrame, path: str, batch_id: int, versions: int = 5) -> None:
    """Keep the last ``versions`` results per tenant: batch N takes the folder that batch
    N - versions had. A reader may thus take as long as ``versions - 1`` batches, and a
    batch that fails halfway leaves the result before it whole."""
    out = df.withColumns({"batch_id": F.lit(int(batch_id)).cast("long"), "version": F.lit(batch_id % versions)})
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tenant_id", "version").parquet(path))


def read_whole(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Each tenant's last whole result."""
    df = read_by_tenant(spark, path)
    last = df.groupBy("tenant_id").agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, ["tenant_id", "batch_id"], "left_semi").select(*columns)


def read_latest(spark: SparkSession, path: str, key: list[str], columns: list[str],
                before: int | None = None) -> DataFrame:
    """One row per key: the row of the latest batch, or of the latest one whose
    id is below ``before``."""
    df = read_by_tenant(spark, path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    value_cols = [c for c in columns if c not in key]
    g = df.groupBy(*key).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_w"))
    return g.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in columns])


def read_all(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return read_by_tenant(spark, path).select(*columns)
