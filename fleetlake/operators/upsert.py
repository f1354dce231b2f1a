"""Keyed upserts with last-write-wins, the semantics of the tenant tables.

The stores are plain Parquet, so a merge is a rewrite. One winner per key is
picked among the new rows, with ``max_by`` over their order. Stored rows whose key
has no winner stay as they are: an anti join passes them on without grouping or
sorting them, and as long as the winners are few, without a shuffle either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import shared_dir
from fleetlake.tables import SENSOR_KEY, SENSOR_STORE_COLUMNS, TRACE_KEY, TRACE_STORE_COLUMNS

NEW_ORDER = ["receive_ns", "request_id", "line_no"]


def sensor_key_time(c: Column) -> Column:
    """Stored key times keep milliseconds."""
    return F.date_trunc("millisecond", c)


def last_write_wins(stored: DataFrame, new: DataFrame, key: list[str], columns: list[str],
                    order: list[str] = NEW_ORDER) -> DataFrame:
    """One row per key over stored and new rows: a new row beats a stored one,
    and among new rows the greatest ``order`` wins. Stored keys are unique and,
    like new ones, not null."""
    value_cols = [c for c in columns if c not in key]
    winners = new.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*[F.col(o).cast("long") for o in order])).alias("_w"))
    shared_dir(new.sparkSession)
    # Written once: both the anti join and the result read them.
    winners = winners.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in columns]).checkpoint()
    return stored.select(*columns).join(winners.select(*key), key, "left_anti").select(*columns).unionByName(winners)


def sensor_merge(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new sensor rows (with receive_ns, request_id, line_no) into the
    store on (tenant_id, dev_id, readable_time to the millisecond)."""
    s = stored.withColumn("readable_time", sensor_key_time(F.col("readable_time")))
    n = new.withColumn("readable_time", sensor_key_time(F.col("readable_time")))
    return last_write_wins(s, n, SENSOR_KEY, SENSOR_STORE_COLUMNS)


def trace_merge(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new trace rows into the store on (tenant_id, app, func, end_timestamp)."""
    return last_write_wins(stored, new, TRACE_KEY, TRACE_STORE_COLUMNS)


def upsert_audit(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per tenant with new rows: new rows, new keys, replaced keys (winner
    differs from the stored row), unchanged keys and superseded new rows."""
    key = SENSOR_KEY
    s = stored.withColumn("readable_time", sensor_key_time(F.col("readable_time")))
    n = new.withColumn("readable_time", sensor_key_time(F.col("readable_time")))
    value_cols = [c for c in SENSOR_STORE_COLUMNS if c not in key]
    winners = n.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*NEW_ORDER)).alias("_w"), F.count(F.lit(1)).alias("_n"))
    touched = s.join(winners.select(*key), key, "left_semi")
    j = winners.join(touched.select(*key, F.struct(*value_cols).alias("_s")), key, "left")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"_w.{c}").eqNullSafe(F.col(f"_s.{c}"))
    in_store = F.col("_s").isNotNull()
    return j.groupBy("tenant_id").agg(
        F.sum("_n").cast("long").alias("new_rows"),
        F.count_if(~in_store).alias("new_keys"),
        F.count_if(in_store & ~same).alias("replaced_keys"),
        F.count_if(in_store & same).alias("unchanged_keys"),
        F.sum(F.col("_n") - 1).cast("long").alias("superseded_rows"))
