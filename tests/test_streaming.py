"""Streams equal batch: the restarted complete-mode report and the admission
ledger, over arrival slices replayed with a stop and restart after each."""

from pyspark.sql import functions as F

from fleetlake.operators import windows as W
from fleetlake.operators.windows import REPORT_COLUMNS
from fleetlake.plans import admission as QA
from fleetlake.plans import messages as QM
from fleetlake.plans import streams as QS
from fleetlake.sources import messages as M
from fleetlake.sources.messages import distinct_records
from fleetlake.streaming import keyed_log
from fleetlake.streaming.admission import admit_batch
from fleetlake.streaming.topics import stage_topic_log
from fleetlake.streaming.window_report import read_report, start_tenant_report
from fleetlake.tables import read_table
from helpers import assert_frames_match

KEY = ["tenant_id", "dev_id", "window_start"]


def test_restarted_report_equals_batch(spark, sf0001):
    got = QS.device_window_report_restart(spark, sf0001).toPandas()
    exp = QM.device_window_report(spark, sf0001).toPandas()
    assert_frames_match(got, exp, KEY, rel=1e-9)


def test_rows_behind_the_watermark_are_dropped_in_update_mode_only(spark, sf0001, tmp_path):
    records = distinct_records(read_table(spark, sf0001, "telemetry_messages").where("topic = 'client1'"))
    policies = read_table(spark, sf0001, "stream_policies")
    report = W.minute_report(M.readings(M.decode_sensor_records(records, policies)))
    middle = report.agg(F.percentile_approx("window_start", 0.5)).first()[0]
    times = M.readings(M.decode_sensor_records(records, policies)).select("partition", "offset", "readable_time")
    timed = records.join(times, ["partition", "offset"])
    source, seen = str(tmp_path / "topics"), []
    for part in [timed.where(F.col("readable_time") >= middle), timed.where(F.col("readable_time") < middle)]:
        stage_topic_log(part.select(*records.columns), source)
        for mode in ["complete", "update"]:
            for sink in [None, lambda batch, _: seen.append(batch.count())]:
                start_tenant_report(spark, "client1", policies, source, str(tmp_path / mode),
                                    str(tmp_path / f"{mode}-{sink is None}"), mode, trigger={"availableNow": True},
                                    sink=sink).awaitTermination()
    exp = report.select(*REPORT_COLUMNS).toPandas()
    late = exp["window_start"] < middle
    assert late.any() and not late.all()
    assert_frames_match(read_report(spark, str(tmp_path / "complete"), "complete").toPandas(), exp, KEY, rel=1e-9)
    assert_frames_match(read_report(spark, str(tmp_path / "update"), "update").toPandas(), exp[~late], KEY, rel=1e-9)
    assert max(seen) == len(exp)


def test_whole_results_take_the_place_of_old_ones(spark, tmp_path):
    path = str(tmp_path / "log")
    for batch in [0, 1, 2, 3, 3, 4]:  # batch 3 is replayed
        rows = [("07", i, batch) for i in range(batch + 1)]
        keyed_log.write_whole(spark.createDataFrame(rows, "tenant_id string, k int, v int"), path, batch, versions=2)
    assert {r.batch_id for r in spark.read.parquet(path).select("batch_id").collect()} == {3, 4}
    got = keyed_log.read_whole(spark, path, ["tenant_id", "k", "v"]).collect()
    assert sorted(map(tuple, got)) == [("07", i, 4) for i in range(5)]


def test_upserted_reports_equal_batch(spark, sf0001):
    got = QS.store_window_reports(spark, sf0001).toPandas()
    exp = QM.device_window_report(spark, sf0001).toPandas()
    assert_frames_match(got, exp, KEY, rel=1e-9)


def test_small_topics_keep_their_report_state_in_few_parts(spark, tmp_path, monkeypatch):
    # Readings made up for the test: ten of one device and one of another, a minute apart.
    rows = [(topic, 0, i, f'{{"dev-id":"d","time":{i},"readable_time":"2026-01-01T00:{i:02}:00","temperature":{i}}}', i)
            for topic, n in [("many", 10), ("one", 1)] for i in range(n)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, v string, s long").select(
        "topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        F.col("v").cast("binary").alias("value"))
    records.write.parquet(f"{tmp_path}/telemetry_messages.parquet")
    spark.createDataFrame([("many", "many"), ("one", "one")], "tenant_id string, topic string").write.parquet(
        f"{tmp_path}/stream_policies.parquet")
    monkeypatch.setattr(QS, "scratch_path", lambda *_: f"{tmp_path}/run")
    monkeypatch.setattr(QS, "STATE_PART_RECORDS", 5)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    got = QS.run_window_reports(spark, str(tmp_path), "update", None, slices=2).collect()
    assert sorted((r.tenant_id, r.window_start.minute, r.temperature) for r in got) == [
        *[("many", i, float(i)) for i in range(10)], ("one", 0, 0.0)]
    parts = {t: len([d for d in (tmp_path / "run/checkpoints" / t / "state/0").iterdir() if d.name.isdigit()])
             for t in ["many", "one"]}
    assert parts == {"many": 3, "one": 1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_stream_admission_equals_batch(spark, sf0001):
    got = QS.stream_admission(spark, sf0001).toPandas()
    exp = QA.admit_messages(spark, sf0001).toPandas()
    assert_frames_match(got, exp, ["topic", "partition", "offset"])


def test_records_that_come_again_are_not_decided_again(spark, tmp_path):
    policies = spark.createDataFrame([("a", "t", 100, 10, 2, 0.0, 1.0)], "tenant_id string, topic string, max_data_size long, "
                                     "max_memory_size long, uploaded_data_size long, average_ingestion_time double, "
                                     "max_ingest_speed_bs double")

    def records(*rows):  # partition, offset, second of arrival, size
        return spark.createDataFrame([("t", p, o, b"x" * n, s) for p, o, s, n in rows],
                                     "topic string, partition int, offset long, value binary, s long").select(
            "*", F.timestamp_seconds("s").alias("timestamp"))

    first = [(0, 0, 1, 3), (0, 1, 5, 4), (1, 7, 6, 2)]
    late = [(2, 0, 2, 1), (1, 8, 7, 1), (0, 2, 8, 0)]  # the first one would have changed what came after it
    for number, rows in [(0, first), (1, first + late), (1, first + late), (2, late)]:
        admit_batch(records(*rows), number, policies, f"{tmp_path}/log", f"{tmp_path}/state", chunk_rows=2)
    got = {(r.partition, r.offset): (r.reason, r.used_after) for r in spark.read.parquet(f"{tmp_path}/log").collect()}
    assert spark.read.parquet(f"{tmp_path}/log").count() == 6
    assert got == {(0, 0): ("ok", 5), (0, 1): ("ok", 9), (1, 7): ("quota", 9), (2, 0): ("ok", 10), (1, 8): ("quota", 10),
                   (0, 2): ("ok", 10)}


def test_published_updates_read_back_to_the_report(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from fleetlake.operators.publish import read_back_reports
    from fleetlake.streaming.topics import arrival_slices, stage_topic_log
    from fleetlake.streaming.window_report import start_report_publisher
    from fleetlake.tables import read_table

    records = read_table(spark, sf0001, "telemetry_messages")
    policies = read_table(spark, sf0001, "stream_policies")
    source, out = str(tmp_path / "topics"), str(tmp_path / "published")
    for part in arrival_slices(records, 2):
        stage_topic_log(part, source)
        q = start_report_publisher(spark, "client1", policies, source, str(tmp_path / "ck"), out,
                                   sink_fmt="parquet", lateness=None, trigger={"availableNow": True})
        q.awaitTermination()
    msgs = spark.read.parquet(out)
    # Offsets rise in publish order: batch, then position within the batch.
    ordered = msgs.withColumn("partition", F.lit(0)).withColumn(
        "offset", F.col("batch_id") * F.lit(1 << 48) + F.monotonically_increasing_id())
    back = read_back_reports(ordered, "client1").toPandas()
    exp = QM.device_window_report(spark, sf0001).where("tenant_id = 'client1'").toPandas()
    assert_frames_match(back, exp, KEY, rel=0)


def test_stream_dedup_equals_batch(spark, sf0001, tmp_path):
    from fleetlake.plans import quality as QQ
    from fleetlake.sources.messages import attach_tenant
    from fleetlake.streaming.dedup import dedup_stream
    from fleetlake.streaming.topics import arrival_slices, read_topics, stage_topic_log
    from fleetlake.tables import read_table

    records = read_table(spark, sf0001, "telemetry_messages")
    policies = read_table(spark, sf0001, "stream_policies")
    sensor = attach_tenant(records, policies, "sensor").drop("tenant_id")
    topics = sorted(r.topic for r in sensor.select("topic").distinct().collect())
    source, out = str(tmp_path / "topics"), str(tmp_path / "kept")
    for part in arrival_slices(sensor, 3):
        stage_topic_log(part, source)
        q = (dedup_stream(read_topics(spark, topics, source)).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", str(tmp_path / "ck"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(out).select("topic", "partition", "offset").collect()}
    exp = {tuple(r) for r in QQ.dedup_deliveries(spark, sf0001).select("topic", "partition", "offset").collect()}
    assert got == exp
