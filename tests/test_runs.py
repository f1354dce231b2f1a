"""Ingest runs that carry usage from one to the next, and tenants' own functions."""

import pytest
from pyspark.sql import functions as F
from fleetlake.operators import versions as V
from fleetlake.plans import admission, jobs, streams
from fleetlake.sources.messages import distinct_records
from fleetlake.sources.policies import read_policy_document, write_policy_document
from fleetlake.streaming import ingest
from fleetlake.tables import SENSOR_STORE_COLUMNS, read_table


def rows(df, columns=None):
    return sorted(map(repr, df.select(*(columns or df.columns)).collect()))


@pytest.fixture(scope="module")
def daily(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("runs"))
    return root, jobs.run_daily_uploads(spark, sf0001, root).toPandas()


def test_daily_runs_accept_what_one_run_accepts(spark, sf0001, daily):
    usage = admission.tenant_usage(spark, sf0001).where("channel = 'file'").toPandas().set_index("tenant_id")
    runs = daily[1].sort_values("run_day")
    last = runs.groupby("tenant_id").last()
    accepted = admission.admit_files(spark, sf0001).where("status = 201").count()
    assert runs["accepted"].sum() == accepted > 0
    assert last["bytes_after"].to_dict() == usage["total_bytes"].to_dict()
    for _, own in runs.groupby("tenant_id"):
        assert own["files_before"].tolist()[1:] == own["files_after"].tolist()[:-1]
        assert own["bytes_before"].tolist()[1:] == own["bytes_after"].tolist()[:-1]
    assert (runs["rows_ingested"][runs["load_s"].isna()] == 0).all()


def test_finished_runs_are_not_repeated(spark, sf0001, daily):
    root, first = daily
    before = V.commits(spark, root).count()
    again = jobs.run_daily_uploads(spark, sf0001, root).toPandas()
    assert V.commits(spark, root).count() == before
    key = ["run_day", "tenant_id"]
    assert again.sort_values(key, ignore_index=True).equals(first.sort_values(key, ignore_index=True))


def test_parts_of_a_run_that_never_commits_stay_unseen(spark, tmp_path):
    root, part = str(tmp_path), F.col("k") % 2
    schema = spark.createDataFrame([], "k long, v string").schema

    def merge(values, number):
        new = spark.createDataFrame([(k, v, number) for k, v in values], "k long, v string, n long")
        return V.upsert_parts(root, "t", new, part.cast("string"), ["k"], schema, ["n"])

    def read():
        return sorted(map(tuple, V.read_parts(spark, schema, list(V.current_parts(spark, root, "t").values())).collect()))

    assert read() == []
    V.commit(spark, root, "a", merge([(1, "a"), (2, "a"), (4, "a")], 1))
    merge([(1, "lost")], 2)  # killed before its commit
    assert read() == [(1, "a"), (2, "a"), (4, "a")]
    changes = merge([(2, "b")], 3)
    assert [c[1] for c in changes] == ["0"]
    V.commit(spark, root, "b", changes)
    assert read() == [(1, "a"), (2, "b"), (4, "a")]


def test_policy_document_round_trip(spark, sf0001, tmp_path):
    policies = read_table(spark, sf0001, "file_policies")
    write_policy_document(policies, f"{tmp_path}/doc")
    assert rows(read_policy_document(spark, f"{tmp_path}/doc", policies.schema)) == rows(policies)


def test_tenant_functions_see_and_change_their_own_rows_only(spark):
    from fleetlake.operators.routing import transform_by_tenant

    data = spark.createDataFrame([("a", "X", 1), ("b", "X", 2), ("b", "Y", 3), (None, "Z", 4)],
                                 "tenant_id string, dev_id string, v int")

    def steal(own):  # tries to write into another tenant's part, and adds a row without a key
        assert {r.tenant_id for r in own.select("tenant_id").collect()} == {"b"}
        moved = own.withColumn("tenant_id", F.lit("a")).withColumn("v", F.col("v") * 10.0)
        return moved.union(moved.limit(1).withColumn("dev_id", F.lit(None).cast("string")))

    out = transform_by_tenant(data.where("tenant_id is not null"), {"b": steal}, ["tenant_id", "dev_id"])
    assert sorted(map(tuple, out.collect())) == [("a", "X", 1), ("b", "X", 20), ("b", "Y", 30)]


def test_transformed_ingest_equals_one_merge_and_survives_a_replay(spark, sf0001, tmp_path):
    transforms = {"client1": streams.lower_device_ids, "client4": streams.plausible_readings}
    records = distinct_records(read_table(spark, sf0001, "telemetry_messages")).checkpoint()
    policies = read_table(spark, sf0001, "stream_policies")
    stored = read_table(spark, sf0001, "sensor_store").select(*SENSOR_STORE_COLUMNS)
    order = ["arrival_us", "partition", "offset"]
    middle = records.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    early = F.unix_micros("timestamp") <= middle
    whole, halves = f"{tmp_path}/whole", f"{tmp_path}/halves"
    ingest.process_message_batch(records, 0, policies, whole, transforms)
    # The second half fails after its writes and comes again; then the first half is delivered once more.
    for number, batch in ((0, records.where(early)), (1, records.where(~early)), (1, records.where(~early)),
                          (2, records.where(early))):
        ingest.process_message_batch(batch, number, policies, halves, transforms)
    one = ingest.current_sensor_store(spark, stored, f"{whole}/sensor_changes", order)
    two = ingest.current_sensor_store(spark, stored, f"{halves}/sensor_changes", order)
    assert rows(one) == rows(two)
    counts = ["tenant_id", *ingest.MONITOR_COUNTS, "uploaded_data_size", "receive_time"]
    assert rows(ingest.read_monitor(spark, whole), counts) == rows(ingest.read_monitor(spark, halves), counts)
    monitor = {r.tenant_id: r for r in ingest.read_monitor(spark, whole).collect()}
    decided = admission.admit_messages(spark, sf0001).where("tenant_id is not null")
    for r in decided.groupBy("tenant_id").agg(F.count("*").alias("n"), F.count_if(F.col("status") == 201).alias("ok")).collect():
        assert (monitor[r.tenant_id].received, monitor[r.tenant_id].accepted) == (r.n, r.ok)
