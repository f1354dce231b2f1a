"""Batch inference over processed reports with a caller-supplied model.

The model is any function from a pandas DataFrame of report rows to a
pandas Series of scores. It runs inside ``mapInPandas`` on Arrow batches, so
rows are scored where they are, without collecting anything."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def bad_reading_share(slow_latency_ns: float = 60e9) -> Callable[[pd.DataFrame], pd.Series]:
    """Default model: the share of out-of-range readings in the window,
    raised when the mean latency exceeds ``slow_latency_ns``.

    Models are built by factories like this one so that the function is
    shipped to the Python workers with the query."""
    def model(pdf: pd.DataFrame) -> pd.Series:
        share = pdf["out_of_range_count"] / pdf["total_output_rows"].where(pdf["total_output_rows"] > 0)
        slow = (pdf["processing_time_ns"].fillna(0) > slow_latency_ns).astype("float64")
        return (0.8 * share.fillna(0) + 0.2 * slow).astype("float64")

    return model


def score_reports(reports: DataFrame, model: Callable[[pd.DataFrame], pd.Series] | None = None,
                  keys: tuple[str, ...] = ("tenant_id", "dev_id", "window_start")) -> DataFrame:
    """One score per report row: ``keys`` plus ``score``."""
    model = model or bad_reading_share()
    key_fields = [reports.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + ", score double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[list(keys)].copy()
            out["score"] = model(pdf).to_numpy(dtype="float64")
            yield out

    return reports.mapInPandas(run, schema)
