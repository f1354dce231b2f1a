"""Clustered export of the stores: one folder per tenant, rows in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.scan import running_sums


def positions_in_tenant(store: DataFrame) -> DataFrame:
    """1-based position of each row within its tenant, ordered by dev_id
    (code point order) then readable_time.

    The position is the number of rows of the tenant's earlier devices (from
    a one-row-per-device table) plus the running count within the device (a
    chunked scan, so a device holding much of the data is split)."""
    keys = store.select("tenant_id", "dev_id", "readable_time")
    per_dev = keys.groupBy("tenant_id", "dev_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("tenant_id").orderBy("dev_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_dev.select("tenant_id", "dev_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = running_sums(keys, ["tenant_id", "dev_id"], ["readable_time"], {"_rank": F.lit(1).cast("long")})
    j = ranked.join(offsets, ["tenant_id", "dev_id"])
    return j.select("tenant_id", "dev_id", "readable_time", (F.col("_off") + F.col("_rank")).cast("long")
                    .alias("row_in_tenant"))


def write_clustered(df: DataFrame, path: str, order: list[str], num_files: int | None = None) -> None:
    """Write one folder per tenant; a range repartition on (tenant, order)
    makes every file a contiguous key range, sorted within."""
    n = num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.repartitionByRange(n, "tenant_id", *order).sortWithinPartitions("tenant_id", *order)
     .write.mode("overwrite").partitionBy("tenant_id").parquet(path))
