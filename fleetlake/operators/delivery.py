"""End-to-end audit of record delivery and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.tables import RECORD_ID


def delivery_audit(records: DataFrame, decisions: DataFrame, loads: DataFrame) -> DataFrame:
    """Counts per topic partition of repeated, missing, redelivered, unloaded and
    doubly loaded records. Payloads are compared by SHA-256, so only digests are
    shuffled; one grouping on the record id serves all three tables."""
    none = F.lit(None)
    rows = records.select(*RECORD_ID, F.lit(1).alias("row"), F.sha2("value", 256).alias("digest"),
                          none.cast("int").alias("ok"), none.cast("int").alias("load"))
    passed = decisions.where("status = 201").select(*RECORD_ID, none.cast("int").alias("row"),
                                                    none.cast("string").alias("digest"), F.lit(1).alias("ok"),
                                                    none.cast("int").alias("load"))
    loaded = loads.distinct().select(*RECORD_ID, none.cast("int").alias("row"), none.cast("string").alias("digest"),
                                     none.cast("int").alias("ok"), F.lit(1).alias("load"))
    ids = rows.unionByName(passed).unionByName(loaded).groupBy(*RECORD_ID).agg(
        F.count("row").alias("rows"), F.max("digest").alias("digest"), F.count("ok").alias("ok"),
        F.count("load").alias("loads"))
    known = F.col("rows") > 0
    by_payload = ids.groupBy("topic", "partition", "digest").agg(
        F.count_if(known).alias("records"), F.sum("rows").alias("rows"),
        F.min(F.when(known, F.col("offset"))).alias("low"), F.max(F.when(known, F.col("offset"))).alias("high"),
        F.count_if(F.col("ok") > 0).alias("admitted"), F.count_if((F.col("ok") > 0) & (F.col("loads") == 0)).alias("never"),
        F.count_if(known & (F.col("loads") > 1)).alias("again"), F.count_if(~known).alias("unknown"))
    copies = F.when(F.col("digest").isNotNull(), F.col("records") - 1).otherwise(0)
    return by_payload.groupBy("topic", "partition").agg(
        F.sum("records").alias("records"), (F.sum("rows") - F.sum("records")).alias("repeated_rows"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("records"), F.lit(0)).alias("missing_offsets"),
        F.sum(copies).alias("redelivered"), F.sum("admitted").alias("admitted"), F.sum("never").alias("never_loaded"),
        F.sum("again").alias("loaded_again"), F.sum("unknown").alias("unknown_loads"))
