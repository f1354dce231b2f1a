"""Redelivered records against a plain reading of the rule, and late ones in a stream."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetlake.operators.redelivery import dedup_deliveries
from fleetlake.streaming.dedup import dedup_stream
from fleetlake.tables import RECORD_SCHEMA

START = datetime(2026, 10, 1)


def record(topic, partition, offset, seconds, value):
    return topic, partition, offset, START + timedelta(seconds=seconds), None, value and value.encode()


def kept(records, delay):
    last, out = {}, set()
    for topic, partition, offset, at, _, value in sorted(records, key=lambda r: (r[3], r[1], r[2])):
        if value is not None and (
                (topic, value) not in last or at - last[topic, value] > timedelta(seconds=delay)):
            last[topic, value] = at
            out.add((topic, partition, offset))
    return out


def test_long_runs_of_copies_follow_the_rule(spark):
    draw = random.Random(5)
    records = [record("a", 0, n, draw.randrange(90_000), "hot") for n in range(1500)]
    records += [record("a", 1, n, 600 * n, "edge") for n in range(40)]  # exactly the delay apart
    records += [record("b", 2, n, 601 * n, "past") for n in range(40)]
    records += [record("b", 3, n, draw.choice([0, 5, 50_000, 700_000]), draw.choice("xyz")) for n in range(60)]
    records += [record("a", 4, 0, 1, None), record("a", 4, 1, 1, "once"), record("b", 4, 2, 1, "once")]
    got = dedup_deliveries(spark.createDataFrame(records, RECORD_SCHEMA)).collect()
    assert {(r.topic, r.partition, r.offset) for r in got} == kept(records, 600)
    assert len(got) == len(kept(records, 600))
    assert dedup_deliveries(spark.createDataFrame([], RECORD_SCHEMA)).collect() == []


def test_a_late_record_is_judged_by_what_came_before_it(spark, tmp_path):
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    slices = [[record("a", 0, 0, 7200, "p"), record("a", 0, 1, 7300, "q")],
              [record("a", 1, 0, 5400, "p"), record("a", 1, 1, 5500, "p"), record("a", 1, 2, 7500, "p")]]
    for part in slices:
        spark.createDataFrame(part, RECORD_SCHEMA).write.mode("append").parquet(source)
        stream = dedup_stream(spark.readStream.schema(RECORD_SCHEMA).parquet(source))
        stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").trigger(
            availableNow=True).start(out).awaitTermination()
    assert {(r.partition, r.offset) for r in spark.read.parquet(out).collect()} == {(0, 0), (0, 1), (1, 0)}


def test_no_table_of_payloads_is_broadcast(spark):
    rows = spark.createDataFrame([("s1", 0, 0, 0, b"x")], "topic string, partition int, offset long, t long, value binary")
    kept = dedup_deliveries(rows.withColumn("timestamp", F.timestamp_seconds("t")))
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString() and kept.count() == 1
