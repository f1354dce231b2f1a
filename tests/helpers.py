"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["file_policies", "stream_policies", "upload_requests", "staged_files", "staged_lines",
          "telemetry_messages", "message_load_log", "file_load_log", "sensor_store", "trace_store",
          "device_readings"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if isinstance(v, float) and math.isnan(v):
        # pandas shows a null float as NaN, so both compare as missing here.
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, key: list[str], rel: float = 1e-6) -> None:
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    cols = list(exp.columns)
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    e = {tuple(_norm(r[k]) for k in key): r for _, r in exp.iterrows()}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == e.keys()
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c in cols:
            a, b = _norm(gr[c]), _norm(er[c])
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
            else:
                ok = a == b
            if not ok:
                bad.append((k, c, gr[c], er[c]))
    assert not bad, bad[:10]
