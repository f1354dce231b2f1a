"""Single records that once stopped a job or were read wrongly. All made up."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.operators.reports import ingest_alerts
from fleetlake.sources import staged
from fleetlake.sources.messages import latency_ns
from fleetlake.streaming import ingest, keyed_log


def test_csv_fields_with_many_quotes(spark):
    long = '"' * 100_000
    lines = ['a,b,"c,d",e', 'a,"x ""y"", z",', "", ",", long + ",b"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(staged._csv_fields(F.col("line"))).collect()]
    assert got[:4] == [["a", "b", "c,d", "e"], ["a", 'x "y", z', ""], [""], ["", ""]]
    assert got[4][1] == "b"


def test_exactly_one_carriage_return_goes(spark):
    df = spark.createDataFrame([("d\r\r",), ("d\r",), ("d",)], "line string")
    assert [r[0] for r in df.select(P.strip_one_cr(F.col("line"))).collect()] == ["d\r", "d", "d"]


def test_latency_of_an_impossible_send_time_is_null(spark):
    at = dt.datetime(2026, 10, 12)
    df = spark.createDataFrame([(at, -9_000_000_000_000_000_000), (at, 0)], "at timestamp, ns long")
    first, second = (r[0] for r in df.select(latency_ns(F.col("at"), F.col("ns"))).collect())
    assert first is None and second > 0


def test_repeated_names_count_once(spark):
    df = spark.createDataFrame([('{"a":1,"b":2,"a":3}',)], "v string")
    assert df.select(P.json_field_count(F.col("v"))).first()[0] == 2


def test_alert_rate_follows_the_period(spark):
    row = ("t", dt.datetime(2026, 10, 12, 0, 1), 360_000, 0.01)
    df = spark.createDataFrame([row], "tenant_id string, end_at timestamp, ingest_file_size long, ingest_time_s double")
    assert ingest_alerts(df, "30 minutes", max_rate_bs=201.0).first()["over_rate"] is False
    assert ingest_alerts(df, "30 minutes", max_rate_bs=199.0).first()["over_rate"] is True


def test_usage_of_a_replayed_batch_does_not_count(spark, tmp_path):
    path = str(tmp_path / "ledger")
    for batch, used in ((0, 10), (1, 25)):
        usage = spark.createDataFrame([("t", 1, used)], "tenant_id string, count long, bytes long")
        keyed_log.write_batch(usage, path, batch, ())
    assert ingest._opening(spark, path, 1).first()["bytes"] == 10
    assert ingest._opening(spark, path, 2).first()["bytes"] == 25
    assert ingest._opening(spark, path, 0).count() == 0


def test_tenant_ids_of_digits_stay_text(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.createDataFrame([("007", "a", 1), ("7", "b", 2)], "tenant_id string, k string, v int")
    keyed_log.write_batch(rows, path, 0)
    got = keyed_log.read_latest(spark, path, ["tenant_id", "k"], ["tenant_id", "k", "v"]).collect()
    assert sorted(map(tuple, got)) == [("007", "a", 1), ("7", "b", 2)]
