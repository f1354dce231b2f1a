"""Hand-built cases for the rules at their edges. All rows are made up for
the tests."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from fleetlake.operators import admission as A
from fleetlake.operators import quota
from fleetlake.operators import reports as RP
from fleetlake.operators import scan
from fleetlake.operators import windows as W
from fleetlake.sources import messages as M
from fleetlake.sources import staged as S
from fleetlake.tables import RECORD_SCHEMA

FILE_POLICY = T.StructType([
    T.StructField("tenant_id", T.StringType()), T.StructField("file_type", T.ArrayType(T.StringType())),
    T.StructField("max_files_number", T.IntegerType()), T.StructField("max_file_size", T.LongType()),
    T.StructField("max_memory_size", T.LongType()), T.StructField("uploaded_files_number", T.LongType()),
    T.StructField("uploaded_data_size", T.LongType())])
REQUESTS = "request_id long, receive_ns long, tenant_id string, file_name string, file_size long"


def _admit(spark, requests, chunk_rows=quota.CHUNK_ROWS):
    pol = spark.createDataFrame([("t1", ["csv"], 10, 8, 10, 0, 0), ("t2", ["csv"], 2, 100, 1000, 1, 0)], FILE_POLICY)
    out = A.admit_files(spark.createDataFrame(requests, REQUESTS), pol, chunk_rows).collect()
    return {r.request_id: (r.status, r.reason, r.files_after, r.bytes_after) for r in out}


@pytest.mark.parametrize("chunk_rows", [quota.CHUNK_ROWS, 1])
def test_quota_is_a_fold_not_a_running_sum(spark, chunk_rows):
    got = _admit(spark, [(1, 10, "t1", "a.csv", 6), (2, 20, "t1", "b.csv", 7), (3, 30, "t1", "c.csv", 3)], chunk_rows)
    assert got == {1: (201, "ok", 1, 6), 2: (405, "quota", 1, 6), 3: (201, "ok", 2, 9)}


def test_first_failing_check_wins(spark):
    got = _admit(spark, [(1, 1, "t1", "a.txt", 50), (2, 2, None, "a.csv", 1), (3, 3, "T1", "a.csv", 1),
                         (4, 4, "t1", "noext", 1), (5, 5, "t1", "a.csv", 9), (6, 6, "t1", "a.CSV", 1),
                         (7, 7, "t1", "a.csv", None)])
    assert got[1][:2] == (405, "file_type")
    assert got[2] == (400, "missing_envelope", None, None)
    assert got[3] == (403, "unknown_tenant", None, None)
    assert got[4][:2] == (405, "file_type")
    assert got[5][:2] == (405, "file_size")
    assert got[6][:2] == (405, "file_type")
    assert got[7] == (400, "missing_envelope", None, None)


@pytest.mark.parametrize("chunk_rows", [quota.CHUNK_ROWS, 1])
def test_file_count_cap(spark, chunk_rows):
    got = _admit(spark, [(i, i, "t2", "a.csv", 1) for i in range(1, 5)], chunk_rows)
    assert got[1] == (201, "ok", 2, 1)
    assert all(got[i][:2] == (405, "file_count") for i in (2, 3, 4))


@pytest.mark.parametrize("most_n,most_b", [(None, 5_000), (40, 100_000), (None, 0), (25, 900), (None, -1)])
def test_fold_over_many_chunks(spark, most_n, most_b):
    """Made-up sizes from zero to long, a hot tenant, and a few that give bytes back."""
    rng = random.Random(most_b)
    rows = [("hot" if i % 3 else f"t{i % 5}", i // 4, i, rng.choice([0, 1, 2, 9, 60, 300, 2_000, rng.randrange(500)]),
             rng.random() < 0.9) for i in range(600)]
    rows += [("refund", i, i, rng.choice([400, 30, -100]), True) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, at long, id long, size long, eligible boolean").select(
        "*", F.lit(3).cast("long").alias("_open_n"), F.lit(7).cast("long").alias("_open_b"),
        F.lit(most_n).cast("long").alias("_max_n"), F.lit(most_b).cast("long").alias("_max_b"))
    exp, state = {}, {}
    for k, at, i, size, eligible in sorted(rows):
        n, b = state.get(k, (3, 7))
        ok = eligible and (most_n is None or n < most_n) and b + size <= most_b
        state[k] = (n + ok, b + size * ok)
        exp[k, i] = (ok, *state[k])
    got = {(r.k, r.id): (r.accepted, r.count_after, r.bytes_after)
           for r in quota.quota_fold(df, "k", ["at", "id"], chunk_rows=40).collect()}
    assert got == exp


def test_running_sums_cross_chunks(spark):
    rows = [Row(k="a" if i % 3 else "b", t=i, v=i % 7) for i in range(200)]
    df = spark.createDataFrame(rows)
    got = {r.t: r.s for r in scan.running_sums(df, ["k"], ["t"], {"s": F.col("v")}, num_chunks=7).collect()}
    acc = {}
    for r in rows:
        acc[r.k] = acc.get(r.k, 0) + r.v
        assert got[r.t] == acc[r.k]


def _readings(spark, rows):
    schema = ("tenant_id string, dev_id string, readable_time timestamp, temperature float, humidity float, "
              "acceleration float, pressure float, arrival timestamp, time_ns long")
    return spark.createDataFrame(rows, schema)


def test_window_edges_and_throughput(spark):
    import datetime as dt
    base = dt.datetime(2026, 10, 1, 0, 0)
    rows = [("t", "d", base + dt.timedelta(seconds=59, microseconds=999999), 20.0, 50.0, 1.0, 1000.0, base, 0),
            ("t", "d", base + dt.timedelta(seconds=60), 20.0, 50.0, 1.0, 1000.0, base, 0)]
    rows += [("t", "e", base + dt.timedelta(seconds=5 * i), 20.0, 50.0, 1.0, 1000.0, base, 0) for i in range(12)]
    rep = {(r.dev_id, r.window_start.second, r.window_start.minute): r
           for r in W.minute_report(_readings(spark, rows)).collect()}
    assert rep[("d", 0, 0)].total_output_rows == 1 and rep[("d", 0, 1)].total_output_rows == 1
    assert rep[("e", 0, 0)].throughput_row_s == pytest.approx(0.2)


def test_valid_only_report(spark):
    import datetime as dt
    base = dt.datetime(2026, 10, 1)
    good = [("t", "d", base, 20.0, 50.0, 1.0, 1000.0, base, 0)] * 8
    bad = [("t", "d", base, 99.0, 50.0, 1.0, 1000.0, base, 0)] * 52
    r = W.valid_only_report(_readings(spark, good + bad)).first()
    assert (r.valid_rows, r.out_of_range_count, r.throughput_row_s) == (8, 52, 1.0)
    assert r.temperature == pytest.approx(20.0)


def test_smoothed_gap_recurrence(spark):
    import datetime as dt
    base = dt.datetime(2026, 10, 1)
    sec = dt.timedelta(seconds=1)
    # end of each load, then the next record arrives 4, 8 and 2 seconds later
    loads = [("t", "x", 0, 1, base, base, base),
             ("t", "x", 0, 2, base + 5 * sec, base + 5 * sec, base + 4 * sec),
             ("t", "x", 0, 3, base + 14 * sec, base + 14 * sec, base + 13 * sec),
             ("t", "x", 0, 4, base + 17 * sec, base + 17 * sec, base + 16 * sec)]
    df = spark.createDataFrame(loads, "tenant_id string, topic string, partition int, offset long, "
                                      "start_at timestamp, end_at timestamp, arrival timestamp")
    opening = spark.createDataFrame([("t", 0.0)], "tenant_id string, average_ingestion_time double")
    got = [r.avg_s for r in RP.smoothed_gap(df, opening).orderBy("offset").collect()]
    assert got == pytest.approx([0.0, 2.0, 5.0, 3.5])


def _records(spark, values, topic="s1"):
    import datetime as dt
    rows = [(topic, 0, i, dt.datetime(2026, 10, 10, 0, 0, i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_bad_messages_are_flagged_not_fatal(spark):
    good = {"time": 1, "readable_time": "Oct 10 2026 02:19:32", "acceleration": 1.5, "acceleration_x": 1,
            "acceleration_y": "2", "acceleration_z": 3, "battery": 2989.0, "humidity": "63.9",
            "pressure": [1], "temperature": 10, "dev_id": "dev"}
    values = [json.dumps(good).encode(), b"\xff\xfe{}", b'{"time": 1', b"[1, 2]", None, b"",
              b'{"temperature": NaN, "dev-id": "x", "dev_id": "y"}']
    pol = spark.createDataFrame([("c1", "s1")], "tenant_id string, topic string")
    rows = {r.offset: r for r in M.decode_sensor_records(_records(spark, values), pol).collect()}
    assert [rows[i].corrupt for i in range(7)] == [False, True, True, True, True, True, False]
    r = rows[0]
    assert (r.dev_id, r.battery, r.acceleration_y, r.pressure) == ("dev", 2989, 2.0, None)
    assert r.humidity == pytest.approx(63.9)
    assert str(r.readable_time) == "2026-10-10 02:19:32"
    assert rows[6].dev_id == "x" and rows[6].temperature != rows[6].temperature


def test_csv_scan_rejects_and_continues(spark):
    lines = [("f.csv", 1, "﻿time,readable_time,acceleration,acceleration_x,acceleration_y,acceleration_z,"
                          "battery,humidity,pressure,temperature,dev_id\r"),
             ("f.csv", 2, '1,2026-10-01T00:00:00Z,1.0,1,2,3,3000,"50.5",1000,20, d1\r'),
             ("f.csv", 3, "1,2026-10-01T00:00:00Z,abc,1,2,3,3000,50,1000,20,d1"),
             ("f.csv", 4, "1,2026-10-01T00:00:00Z,1.0,1,2,3,3000,50,1000,20,d1,extra"),
             ("f.csv", 5, "1,2026-10-01T00:00:00Z,1.0,1,2,3,12.0,50,1000,20,d1"),
             ("f.csv", 6, "")]
    files = spark.createDataFrame([("f.csv", 1)], "file_path string, file_size long")
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    got = {r.line_no: r for r in S.csv_sensor_scan(files, df).collect()}
    assert sorted(got) == [2, 3, 4, 5]
    assert got[2].accepted and got[2].dev_id == " d1" and got[2].humidity == pytest.approx(50.5)
    assert [got[i].reason for i in (3, 4, 5)] == ["bad_value", "field_count", "bad_value"]


def test_trace_scan_keeps_fields_untrimmed(spark):
    lines = [("t.txt", 1, "whatever"), ("t.txt", 2, "a, b,1.50,0.1 \r"), ("t.txt", 3, "a,,1,2"),
             ("t.txt", 4, "a,b,c")]
    files = spark.createDataFrame([("t.txt", 1)], "file_path string, file_size long")
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    got = {r.line_no: r for r in S.trace_text_scan(files, df).collect()}
    assert (got[2].app, got[2].func, got[2].end_timestamp, got[2].duration) == ("a", " b", "1.50", "0.1 ")
    assert [got[3].reason, got[4].reason] == ["bad_value", "field_count"]


def test_file_load_timings(spark):
    import datetime as dt

    # A published sample: receipt at 1678986874338992509 ns, load from
    # 1678986874.501406 s to 1678986934.884765 s, 1,778,337 bytes.
    utc = dt.timezone.utc
    start = dt.datetime.fromtimestamp(1678986874.501406, utc).replace(tzinfo=None)
    end = dt.datetime.fromtimestamp(1678986934.884765, utc).replace(tzinfo=None)
    report = spark.createDataFrame([("f.csv", 1, 1778337, 15678)],
                                   "file_path string, request_id long, file_size long, rows_total long")
    requests = spark.createDataFrame([(1, 1678986874338992509)], "request_id long, receive_ns long")
    log = spark.createDataFrame([("f.csv", start, end)], "file_path string, start_at timestamp, end_at timestamp")
    r = RP.file_ingest_timings(report, requests, log).first()
    assert round(r.manager_process_time, 4) == 0.1624
    assert round(r.total_process_time, 4) == 60.5458
    assert r.ingest_rate_bs == pytest.approx(1778337 / 60.383359, rel=1e-6)


def _lazily(batches, taken):
    for batch in batches:
        taken.append(batch.num_rows)
        yield batch


def test_quota_fold_holds_one_batch_at_a_time():
    one = pa.RecordBatch.from_pydict({"k": ["a", "b"], scan.CHUNK: [0, 0], "eligible": [True, True], "size": [5, 2],
                                      "_n": [0, 3], "_b": [0, 4], "_max_n": [9, 9], "_max_b": [6, 8]})
    taken = []
    decided = quota._fold(_lazily([one.slice(0, 1), one, one.slice(1)], taken), "k")
    assert next(decided)[1]["bytes_after"] == [5] and taken == [1]
    assert [d["accepted"] + d["bytes_after"] for _, d in decided] == [[False, 5], [True, 6], [True, 8]]


def test_rows_at_one_time_spread_over_chunks(spark):
    df = spark.range(1000).select(F.lit("a").alias("k"), F.lit(5).alias("t"), "id")
    sizes = [r["count"] for r in scan.with_chunks(df, ["k"], ["t", "id"], 4).groupBy(scan.CHUNK).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 400
