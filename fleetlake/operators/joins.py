"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side (rows) that is broadcast. Policy tables and per-tenant
# summaries are far below this; anything larger takes a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``df`` with a broadcast hint when it provably holds at most
    ``max_rows`` rows, otherwise unchanged so Spark picks a shuffle join.

    The check reads at most ``max_rows + 1`` rows, never the whole side.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
