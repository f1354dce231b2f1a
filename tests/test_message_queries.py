"""Window reports and per-reading checks against pandas computations over
the decoded readings (decoding itself is checked in test_bruteforce)."""

import math

import numpy as np
import pandas as pd
import pytest

from fleetlake.plans import messages as QM
from helpers import assert_frames_match

MEASURES = ["temperature", "acceleration", "humidity", "pressure"]
BOUNDS = {"temperature": (-30, 40), "humidity": (0, 100), "acceleration": (-1500, 1500), "pressure": (500, 1500)}


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    # time_ns also as text: pandas would turn a nullable long into a float.
    df = QM.decoded_sensor(spark, sf001)
    return df.withColumn("time_ns_text", df.time_ns.cast("string")).toPandas()


@pytest.fixture(scope="module")
def rows(decoded):
    r = decoded[~decoded.corrupt & decoded.dev_id.notna() & decoded.readable_time.notna()].copy()
    r["minute"] = r.readable_time.dt.floor("60s")
    return r


def _out_of_range(df):
    ok = pd.Series(True, index=df.index)
    for m, (lo, hi) in BOUNDS.items():
        v = df[m]
        ok &= (v > lo) & (v < hi) & v.notna()
    return (~ok).astype(int)


def test_device_window_report(spark, sf001, rows):
    arrival_ns = rows.arrival.astype("int64") // 1000 * 1000
    lat = [float(a - int(t)) if t is not None and not pd.isna(t) else np.nan
           for a, t in zip(arrival_ns.tolist(), rows.time_ns_text.tolist())]
    r = rows.assign(oor=_out_of_range(rows), lat=lat)
    g = r.groupby(["tenant_id", "dev_id", "minute"], dropna=False)
    exp = g.agg(temperature=("temperature", "mean"), acceleration=("acceleration", "mean"),
                humidity=("humidity", "mean"), pressure=("pressure", "mean"),
                total_output_rows=("offset", "size"), out_of_range_count=("oor", "sum"),
                processing_time_ns=("lat", "mean")).reset_index().rename(columns={"minute": "window_start"})
    exp["window_end"] = exp.window_start + pd.Timedelta(seconds=60)
    exp["throughput_row_s"] = exp.total_output_rows / 60.0
    got = QM.device_window_report(spark, sf001).toPandas()
    assert_frames_match(got, exp[got.columns], ["tenant_id", "dev_id", "window_start"], rel=1e-6)


def test_sliding_stats(spark, sf001, rows):
    out = []
    for (t, d), grp in rows.groupby(["tenant_id", "dev_id"]):
        starts = set()
        for m in grp.minute:
            for k in range(5):
                starts.add(m - pd.Timedelta(minutes=k))
        for s in starts:
            w = grp[(grp.readable_time >= s) & (grp.readable_time < s + pd.Timedelta(minutes=5))]
            rec = {"tenant_id": t, "dev_id": d, "window_start": s, "window_end": s + pd.Timedelta(minutes=5),
                   "rows": len(w)}
            for m in ["temperature", "humidity", "pressure", "acceleration"]:
                v = w[m].astype("float64").dropna()
                rec[f"{m}_mean"] = v.mean() if len(v) else None
                rec[f"{m}_min"] = v.min() if len(v) else None
                rec[f"{m}_max"] = v.max() if len(v) else None
            out.append(rec)
    exp = pd.DataFrame(out)
    got = QM.sliding_stats(spark, sf001).toPandas()
    assert_frames_match(got, exp[got.columns], ["tenant_id", "dev_id", "window_start"], rel=1e-6)


def test_fleet_stats(spark, sf001, rows):
    g = rows.groupby(["tenant_id", "minute"])
    exp = g.agg(temperature=("temperature", "mean"), acceleration=("acceleration", "mean"),
                humidity=("humidity", "mean"), pressure=("pressure", "mean"), rows=("offset", "size"),
                devices=("dev_id", "nunique")).reset_index().rename(columns={"minute": "window_start"})
    exp["window_end"] = exp.window_start + pd.Timedelta(seconds=60)
    got = QM.fleet_stats(spark, sf001).toPandas()
    assert_frames_match(got, exp[got.columns], ["tenant_id", "window_start"], rel=1e-6)


def test_late_and_out_of_order(spark, sf001, rows):
    r = rows.sort_values(["arrival", "partition", "offset"])
    late, ooo = {}, {}
    for (t, d), grp in r.groupby(["tenant_id", "dev_id"]):
        end = grp.minute + pd.Timedelta(seconds=60)
        delay = (grp.arrival - grp.readable_time).dt.total_seconds()
        late[(t, d)] = (len(grp), int((grp.arrival > end + pd.Timedelta(seconds=60)).sum()),
                        int((grp.readable_time > grp.arrival).sum()), delay.max())
        prev = grp.readable_time.cummax().shift(1)
        ooo[(t, d)] = (len(grp), int((grp.readable_time < prev).sum()))
    got = {(x.tenant_id, x.dev_id): (x.rows, x.late_rows, x.ahead_rows, x.max_lateness_s)
           for x in QM.late_arrivals(spark, sf001).collect()}
    assert got.keys() == late.keys()
    for k, v in late.items():
        assert got[k][:3] == v[:3] and math.isclose(got[k][3], v[3], rel_tol=1e-9, abs_tol=1e-6)
    got = {(x.tenant_id, x.dev_id): (x.rows, x.out_of_order_rows) for x in QM.out_of_order_readings(spark, sf001).collect()}
    assert got == ooo


def test_threshold_alerts_and_event_time(spark, sf001, decoded):
    ok = decoded[~decoded.corrupt]
    exp = set()
    for m, (lo, hi) in BOUNDS.items():
        v = ok[m].astype("float64")
        hit = ok[v.notna() & ((v <= lo) | (v >= hi))]
        for _, x in hit.iterrows():
            exp.add((x.topic, x.partition, x.offset, m, "low" if float(x[m]) <= lo else "high"))
    got = {(x.topic, x.partition, x.offset, x.measure, x.bound) for x in QM.threshold_alerts(spark, sf001).collect()}
    assert got == exp
    ev = QM.with_event_time(spark, sf001).toPandas()
    assert len(ev) == len(ok)
    assert (ev.time_source == "arrival").sum() == ok.readable_time.isna().sum()


def test_approximations_within_bounds(spark, sf001, decoded):
    r = decoded[~decoded.corrupt & decoded.readable_time.notna()].copy()
    lat = ((r.arrival - r.readable_time).dt.total_seconds() * 1000.0)
    got = {x.tenant_id: x for x in QM.arrival_latency_quantiles(spark, sf001).collect()}
    for t, vals in lat.groupby(r.tenant_id):
        s = np.sort(vals.to_numpy())
        n = len(s)
        for q, v in [(0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)]:
            ranks = np.nonzero(np.isclose(s, v, rtol=0, atol=1e-6))[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= max(0.01 * n, 1)
    rr = r[r.dev_id.notna()]
    exact = rr.groupby(["tenant_id", rr.readable_time.dt.floor("h")]).dev_id.nunique()
    got = {(x.tenant_id, pd.Timestamp(x.hour_start)): x.devices_estimate
           for x in QM.approx_active_devices(spark, sf001).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_filters_do_not_parse_payloads_again(spark, capsys):
    from fleetlake.operators.quality import message_quarantine
    from fleetlake.operators.windows import minute_report
    from fleetlake.sources.messages import decode_sensor_records, readings
    from fleetlake.streaming.ingest import loadable_readings, loadable_traces

    records = spark.createDataFrame([("a", "t", 0, 1, None, b"{}")], "tenant_id string, topic string, partition int, "
                                    "offset long, timestamp timestamp, value binary")
    decoded = decode_sensor_records(records.drop("tenant_id"), records.select("tenant_id", "topic"))
    for rows in [minute_report(readings(decoded)), loadable_readings(records), loadable_traces(records),
                 message_quarantine(records, ("b",))]:
        rows.explain()
        plan = capsys.readouterr().out.split("\n")
        assert not any("from_json" in step for step in plan if " Filter " in step)
