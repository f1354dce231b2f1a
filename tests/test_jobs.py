"""Jobs and round trips: incremental ingest equals batch ingest, message
ingest equals the batch merge of admitted records, published messages parse
back, and the clustered export keeps key order."""

import json

import pandas as pd
from pyspark.sql import functions as F

from fleetlake.operators import upsert as U
from fleetlake.plans import jobs as QJ
from fleetlake.plans import messages as QM
from fleetlake.plans import quality as QQ
from fleetlake.plans import streams as QS
from fleetlake.plans.admission import message_decisions
from fleetlake.sources.messages import distinct_records
from fleetlake.streaming.ingest import loadable_readings
from helpers import assert_frames_match
from fleetlake.tables import SENSOR_KEY, SENSOR_STORE_COLUMNS, TRACE_TENANTS, read_table


def _same(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_message_ingest_equals_batch_merge(spark, sf0001):
    got = QS.stream_message_ingest(spark, sf0001, slices=3)
    records = read_table(spark, sf0001, "telemetry_messages")
    admitted = message_decisions(spark, sf0001).where("status = 201").select(
        "topic", "partition", "offset", "tenant_id").join(
        distinct_records(records).select("topic", "partition", "offset", "timestamp", "value"),
        ["topic", "partition", "offset"])
    new = loadable_readings(admitted.where(~F.col("tenant_id").isin(*TRACE_TENANTS)))
    stored = read_table(spark, sf0001, "sensor_store").select(*SENSOR_STORE_COLUMNS)
    s = stored.withColumn("readable_time", U.sensor_key_time(F.col("readable_time")))
    n = new.withColumn("readable_time", U.sensor_key_time(F.col("readable_time")))
    exp = U.last_write_wins(s, n, SENSOR_KEY, SENSOR_STORE_COLUMNS, ["arrival_us", "partition", "offset"])
    assert _same(got, exp)


def test_published_rows_parse_back(spark, sf0001):
    msgs = QQ.publish_sensor_rows(spark, sf0001).toPandas()
    store = read_table(spark, sf0001, "sensor_store").toPandas()
    assert len(msgs) == len(store.dropna())
    for _, m in msgs.head(200).iterrows():
        v = json.loads(m.value)
        assert v["dev-id"] == m.key and isinstance(v["time"], str)
        assert v["readable_time"].endswith("Z") and len(v["readable_time"].split(".")[1]) == 7


def test_report_read_back_equals_report(spark, sf0001):
    back = QQ.window_report_read_back(spark, sf0001).toPandas()
    exp = QM.device_window_report(spark, sf0001).toPandas()
    assert_frames_match(back, exp, ["tenant_id", "dev_id", "window_start"], rel=0)


def test_clustered_positions(spark, sf0001):
    got = QJ.clustered_store_export(spark, sf0001).toPandas()
    store = read_table(spark, sf0001, "sensor_store").select("tenant_id", "dev_id", "readable_time").toPandas()
    store["dev_bytes"] = store.dev_id.map(lambda s: s.encode("utf-8"))
    store = store.sort_values(["tenant_id", "dev_bytes", "readable_time"])
    store["row_in_tenant"] = store.groupby("tenant_id").cumcount() + 1
    m = got.merge(store, on=["tenant_id", "dev_id", "readable_time"], suffixes=("", "_exp"))
    assert len(m) == len(got) == len(store)
    assert (m.row_in_tenant == m.row_in_tenant_exp).all()
    assert isinstance(pd.Timestamp(m.readable_time.iloc[0]), pd.Timestamp)
