"""Tenant policies: which topic carries which tenant, and what each may send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from fleetlake.tables import TRACE_TENANTS


def topic_tenants(stream_policies: DataFrame, kind: str | None = None,
                  trace_tenants: tuple[str, ...] = TRACE_TENANTS) -> DataFrame:
    """(topic, tenant_id) of the stream policies; ``kind`` keeps only 'sensor'
    or 'trace' tenants."""
    df = stream_policies.select("topic", "tenant_id").where(F.col("topic").isNotNull())
    if kind == "trace":
        df = df.where(F.col("tenant_id").isin(*trace_tenants))
    elif kind == "sensor":
        df = df.where(~F.col("tenant_id").isin(*trace_tenants))
    return df


def write_policy_document(policies: DataFrame, path: str) -> None:
    """Write policies, one row per tenant, as one JSON object from tenant id to an
    object of the other columns."""
    fields = F.struct(*[c for c in policies.columns if c != "tenant_id"])
    whole = policies.agg(F.map_from_entries(F.collect_list(F.struct("tenant_id", fields))).alias("policies"))
    whole.select(F.to_json("policies", {"ignoreNullFields": "false"})).coalesce(1).write.text(path)


def read_policy_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Policies of a JSON document keyed by tenant, one row per tenant with the columns
    of ``schema``. Fields that the document lacks are null, others are ignored."""
    fields = StructType([f for f in schema if f.name != "tenant_id"])
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", MapType(StringType(), fields))).alias("tenant_id", "p"))
    return entries.select(*[F.col(c) if c == "tenant_id" else F.col(f"p.{c}") for c in schema.names])
