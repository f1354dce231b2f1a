"""Staged-file scans and the sensor merge against plain-Python versions."""

import duckdb
import pandas as pd
import pytest

import bruteforce as B


def _lines(d, ext):
    con = duckdb.connect()
    rows = con.execute(f"""select l.file_path, l.line_no, l.line from '{d}/staged_lines.parquet' l
                           join '{d}/staged_files.parquet' f using (file_path)
                           where regexp_extract(l.file_path, '[^.]*$') = '{ext}'""").fetchall()
    out = {}
    for p, n, line in rows:
        out.setdefault(p, []).append((n, line))
    return out


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a != a and b != b) or abs(a - b) <= 1e-4 * max(1.0, abs(b))
    return a == b


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_scan(spark, request, which):
    d = request.getfixturevalue(which)
    exp = B.csv_scan(_lines(d, "csv"))
    from fleetlake.sources import staged as S
    from fleetlake.tables import read_table
    got = {(r.file_path, r.line_no): r for r in S.csv_sensor_scan(read_table(spark, d, "staged_files"),
                                                                   read_table(spark, d, "staged_lines")).collect()}
    assert got.keys() == exp.keys()
    for k, (ok, v, reason) in exp.items():
        g = got[k]
        assert g.accepted == ok, (k, g, reason)
        assert g.reason == reason, (k, g.reason, reason)
        if ok:
            for f, ev in v.items():
                assert _close(getattr(g, f), ev), (k, f, getattr(g, f), ev)
