"""Admission, decoding and the smoothed gap against plain-Python statements
of the same rules, over the real and the odd tables."""

import datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as B
from fleetlake.plans import admission as QA
from fleetlake.plans import messages as QM
from fleetlake.plans import metrics as QT


def _clean(v):
    if v is None or v is pd.NA or (isinstance(v, float) and pd.isna(v)):
        return None
    return v


def _records(tables_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"""select distinct on (topic, partition, "offset") topic, partition, "offset", timestamp, value
            from '{tables_dir}/telemetry_messages.parquet'""").fetchall()
    pols = con.execute(f"select * from '{tables_dir}/stream_policies.parquet'").fetchdf().to_dict("records")
    return ([dict(topic=a, partition=b, offset=c, timestamp=t, value=v) for a, b, c, t, v in rows],
            {p["topic"]: p for p in pols})


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_admit_files(spark, request, which):
    d = request.getfixturevalue(which)
    con = duckdb.connect()
    reqs = [{k: _clean(v) for k, v in r.items()}
            for r in con.execute(f"select * from '{d}/upload_requests.parquet'").fetchdf().to_dict("records")]
    pols = {r["tenant_id"]: r for r in con.execute(f"select * from '{d}/file_policies.parquet'").fetchdf()
            .to_dict("records")}
    exp = B.admit_files(reqs, pols)
    got = {r.request_id: (r.status, r.reason, r.files_after, r.bytes_after) for r in QA.admit_files(spark, d).collect()}
    assert got == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("measure", ["bytes", "fields"])
def test_admit_messages(spark, request, which, measure):
    d = request.getfixturevalue(which)
    recs, pols = _records(d)
    exp = B.admit_messages(recs, pols, measure)
    fn = QA.admit_messages if measure == "bytes" else QA.admit_messages_field_count
    got = {(r.topic, r.partition, r.offset): (r.tenant_id, r.size, r.status, r.reason, r.used_after)
           for r in fn(spark, d).collect()}
    assert got == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_many_chunks_decide_as_one(spark, request, which):
    from fleetlake.operators import admission as A
    from fleetlake.tables import read_table

    d = request.getfixturevalue(which)
    recs, pols = read_table(spark, d, "telemetry_messages"), read_table(spark, d, "stream_policies")
    local = A.admit_messages(recs, pols).toPandas()
    spread = A.admit_messages(recs, pols, chunk_rows=500).toPandas()
    key = ["topic", "partition", "offset"]
    a = local.sort_values(key).reset_index(drop=True)[A.DECISION_COLUMNS]
    b = spread.sort_values(key).reset_index(drop=True)[A.DECISION_COLUMNS]
    pd.testing.assert_frame_equal(a, b)
    files = A.admit_files(read_table(spark, d, "upload_requests"), read_table(spark, d, "file_policies"), 20)
    local_f = A.admit_files(read_table(spark, d, "upload_requests"), read_table(spark, d, "file_policies"))
    cols = A.FILE_DECISION_COLUMNS
    pd.testing.assert_frame_equal(files.toPandas().sort_values("request_id").reset_index(drop=True)[cols],
                                  local_f.toPandas().sort_values("request_id").reset_index(drop=True)[cols])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_sensor(spark, request, which):
    d = request.getfixturevalue(which)
    recs, pols = _records(d)
    sensor_topics = {t for t, p in pols.items() if p["tenant_id"] not in B.TRACE_TENANTS}
    got = {(r.topic, r.partition, r.offset): r for r in QM.decoded_sensor(spark, d).collect()}
    assert len(got) == sum(1 for r in recs if r["topic"] in sensor_topics)
    for rec in recs:
        if rec["topic"] not in sensor_topics:
            continue
        g = got[(rec["topic"], rec["partition"], rec["offset"])]
        e = B.decode_sensor(rec["value"])
        assert g.corrupt == (e is None)
        if e is None:
            continue
        for f, ev in e.items():
            gv = getattr(g, f)
            if ev is None or gv is None:
                assert ev is None and gv is None, (rec, f, ev, gv)
            elif isinstance(ev, float):
                assert (ev != ev and gv != gv) or abs(ev - gv) <= 1e-4 * max(1.0, abs(ev)), (rec, f, ev, gv)
            else:
                assert ev == gv, (rec, f, ev, gv)


@pytest.mark.parametrize("chunk_rows", [None, 100])
def test_smoothed_gap(spark, sf001, chunk_rows):
    con = duckdb.connect()
    d = sf001
    rows = con.execute(f"""
        with loads as (select distinct topic, partition, "offset", start_at, end_at from '{d}/message_load_log.parquet'),
        recs as (select distinct on (topic, partition, "offset") topic, partition, "offset", timestamp
                 from '{d}/telemetry_messages.parquet')
        select p.tenant_id, l.topic, l.partition, l."offset", epoch_us(l.start_at), epoch_us(l.end_at),
               epoch_us(r.timestamp), p.average_ingestion_time
        from loads l join recs r using (topic, partition, "offset")
        join '{d}/stream_policies.parquet' p on p.topic = l.topic
        order by p.tenant_id, l.start_at, l.partition, l."offset", l.end_at""").fetchall()
    exp, prev = {}, {}
    for t, topic, part, off, s, e, arr, a0 in rows:
        pe, a = prev.get(t, (None, a0))
        gap = 0.0 if pe is None else (arr - pe) / 1e6
        a = (a + gap) / 2
        prev[t] = (e, a)
        exp[(topic, part, off, s, e)] = (gap, a)
    if chunk_rows is None:
        gaps = QT.smoothed_gap(spark, d)
    else:
        from fleetlake.operators import reports as RP
        rows, policies = QT._gap_input(spark, d)
        gaps = RP.smoothed_gap(rows, policies, chunk_rows=chunk_rows)
    got = gaps.select("topic", "partition", "offset", F.unix_micros("start_at").alias("s"),
                                           F.unix_micros("end_at").alias("e"), "gap_s", "avg_s").collect()
    assert len(got) == len(exp)
    for r in got:
        gap, a = exp[(r.topic, r.partition, r.offset, r.s, r.e)]
        assert abs(gap - r.gap_s) < 1e-6
        assert abs(a - r.avg_s) <= 1e-6 * max(1.0, abs(a))


def test_record_timestamps_are_utc(spark, sf001):
    first = QM.decoded_sensor(spark, sf001).agg(F.min("arrival")).first()[0]
    assert first >= datetime.datetime(2026, 10, 1)


def _trace_fields(value):
    """Trace fields of one payload as text, or None when it is corrupt."""
    import json

    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        # Numbers come back as their literal text.
        obj = json.loads(text, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s),
                         parse_constant=lambda s: ("const", s))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in ["app", "func", "end_timestamp", "duration"]:
        v = obj.get(f)
        if isinstance(v, str):
            out[f] = v
        elif isinstance(v, tuple) and v[0] == "num":
            out[f] = v[1]
        else:
            out[f] = None
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_trace(spark, request, which):
    d = request.getfixturevalue(which)
    recs, pols = _records(d)
    trace_topics = {t for t, p in pols.items() if p["tenant_id"] in B.TRACE_TENANTS}
    got = {(r.topic, r.partition, r.offset): r for r in QM.decoded_trace(spark, d).collect()}
    assert len(got) == sum(1 for r in recs if r["topic"] in trace_topics)
    for rec in recs:
        if rec["topic"] not in trace_topics:
            continue
        g = got[(rec["topic"], rec["partition"], rec["offset"])]
        e = _trace_fields(rec["value"])
        assert g.corrupt == (e is None), rec
        if e:
            assert {f: getattr(g, f) for f in e} == e, rec


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dedup_deliveries(spark, request, which):
    from fleetlake.plans import quality as QQ

    d = request.getfixturevalue(which)
    recs, pols = _records(d)
    sensor_topics = {t for t, p in pols.items() if p["tenant_id"] not in B.TRACE_TENANTS}
    rows = sorted((r for r in recs if r["topic"] in sensor_topics and r["value"] is not None),
                  key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    last_kept, keep = {}, set()
    for r in rows:
        k = (r["topic"], bytes(r["value"]))
        ts = r["timestamp"]
        if k not in last_kept or (ts - last_kept[k]).total_seconds() > 600:
            keep.add((r["topic"], r["partition"], r["offset"]))
            last_kept[k] = ts
    got = {(r.topic, r.partition, r.offset) for r in QQ.dedup_deliveries(spark, d).collect()}
    assert got == keep


def test_schema_drift(spark, sf001):
    import json
    from collections import Counter

    from fleetlake.plans import quality as QQ

    recs, pols = _records(sf001)
    sensor = {t: p["tenant_id"] for t, p in pols.items() if p["tenant_id"] not in B.TRACE_TENANTS}
    decoded_col = {"time": "time_ns", "readable_time": "readable_time", "dev-id": "dev_id"}
    records, missing, mistyped, extra = Counter(), Counter(), Counter(), Counter()
    for r in recs:
        if r["topic"] not in sensor:
            continue
        obj = B.load_object(r["value"])
        if obj is None:
            continue
        dec = B.decode_sensor(r["value"])
        tenant = sensor[r["topic"]]
        records[tenant] += 1
        fields = dict(obj)
        if "dev-id" not in fields and "dev_id" in fields:
            fields["dev-id"] = fields.pop("dev_id")
        for f in B.SENSOR_FIELDS:
            if fields.get(f) is None:
                missing[(tenant, f)] += 1
            elif dec[decoded_col.get(f, f)] is None:
                mistyped[(tenant, f)] += 1
        for name in fields:
            if name not in B.SENSOR_FIELDS:
                extra[(tenant, name)] += 1
    got = {(r.tenant_id, r.field): r for r in QQ.schema_drift(spark, sf001).collect()}
    for (tenant, field), r in got.items():
        assert r.records == records[tenant]
        assert r.missing == missing[(tenant, field)], (tenant, field)
        assert r.mistyped == mistyped[(tenant, field)], (tenant, field)
        assert r.extra == extra[(tenant, field)], (tenant, field)
    assert {k for k in extra} <= set(got)
    assert json.dumps(sorted(records)) == json.dumps(sorted({t for t, _ in got}))
