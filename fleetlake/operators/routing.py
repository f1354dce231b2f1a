"""Route accepted uploads to the tenant's loader and target store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.tables import TRACE_TENANTS

ROUTES = ("sensor_csv", "sensor_json", "trace_txt")


def route_uploads(decisions: DataFrame, trace_tenants: tuple[str, ...] = TRACE_TENANTS) -> DataFrame:
    """For requests with status 201: the staged file path and the route.

    Trace tenants load ``txt`` files into the trace store; other tenants
    load ``csv`` or ``json`` files into the sensor store; every other pair
    has route 'none' and is not loaded."""
    acc = decisions.where(F.col("status") == 201)
    ext = P.extension_of(F.col("file_name"))
    trace = F.col("tenant_id").isin(*trace_tenants)
    route = (F.when(trace & (ext == "txt"), "trace_txt")
             .when(~trace & (ext == "csv"), "sensor_csv")
             .when(~trace & (ext == "json"), "sensor_json")
             .otherwise("none"))
    target = (F.when(route == "trace_txt", "trace_store")
              .when(route.isin("sensor_csv", "sensor_json"), "sensor_store"))
    path = F.concat(F.lit("landing/"), F.col("receive_ns").cast("string"), F.lit("_"),
                    F.col("tenant_id"), F.lit("."), ext)
    return acc.select("request_id", "tenant_id", path.alias("file_path"), route.alias("route"),
                      target.alias("target"), "receive_ns", "file_size")


def apply_tenant_transforms(rows: DataFrame, transforms: dict | None) -> DataFrame:
    """Apply tenant-supplied wrangling to loaded rows.

    ``transforms`` maps (tenant_id, route) to a ``DataFrame -> DataFrame``
    callable that must keep the row columns. Each callable sees only that
    tenant's rows of that route, so one tenant's code never touches another
    tenant's data; rows without an entry pass through unchanged."""
    if not transforms:
        return rows
    keys = list(transforms)
    chosen = F.lit(False)
    for tenant, route in keys:
        chosen = chosen | ((F.col("tenant_id") == tenant) & (F.col("route") == route))
    out = rows.where(~chosen)
    for tenant, route in keys:
        part = rows.where((F.col("tenant_id") == tenant) & (F.col("route") == route))
        out = out.unionByName(part.transform(transforms[(tenant, route)]).select(*rows.columns))
    return out


def transform_by_tenant(rows: DataFrame, functions: dict[str, Callable[[DataFrame], DataFrame]],
                        key: list[str]) -> DataFrame:
    """Pass each tenant's rows through that tenant's own function.

    A function may change, drop or add rows. It gets its tenant's rows only, and
    whatever it returns stays that tenant's: ``tenant_id`` is set anew, columns keep
    their types, and rows without a full ``key`` are left out. Other tenants' rows
    pass unchanged. ``rows`` is read once for each function and once for the rest.
    """
    out = rows.where(~F.col("tenant_id").isin(*functions)) if functions else rows
    for tenant, function in functions.items():
        own = function(rows.where(F.col("tenant_id") == tenant)).withColumn("tenant_id", F.lit(tenant))
        out = out.unionByName(own.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema]).dropna(subset=key))
    return out
