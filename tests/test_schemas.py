"""Schema versions and held-back records on rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import schemas
from fleetlake.operators.schemas import accepted_versions, check_records
from fleetlake.plans.operations import tenant_schema_registry

SCHEMA = "tenant_id string, version int, registered_at timestamp, fields array<struct<name:string,type:string,required:boolean>>"


def day(n):
    return dt.datetime(2026, 10, n)


def versions(spark):
    first = [("dev-id", "text", True), ("n", "integer", True), ("x", "number", False)]
    rows = [("t", 2, day(1), first), ("t", 2, day(1), first),
            ("t", 4, day(2), [*first, ("y", "text", True)]),  # newly required
            ("t", 5, day(3), [("n", "integer", False), ("x", "text", False)]),  # another type
            ("t", 7, day(3), [("n", "integer", True), ("x", "number", False), ("z", "text", False)])]
    return accepted_versions(spark.createDataFrame(rows, SCHEMA))


def test_versions_accepted(spark):
    got = versions(spark).select(F.explode("versions").alias("v")).select("v.version", "v.accepted_version").collect()
    assert [tuple(r) for r in got] == [(2, 2), (4, 2), (5, 2), (7, 7)]


def test_records_held_back(spark):
    cases = [
        (1, '{"dev-id":"a","n":1}', 2, False), (1, '{"dev_id":"a","n":"12","x":"1.5"}', 2, False),
        (1, '{"dev-id":7,"n":2989.0,"x":NaN}', 2, False), (1, '{"dev-id":null,"dev_id":"a","n":1}', 2, True),
        (1, '{"dev-id":"a","n":1.5}', 2, True), (1, '{"dev-id":"a","n":1,"x":"one"}', 2, True),
        (1, '{"dev-id":"a","n":1,"x":[1]}', 2, True), (1, '{"dev-id":"a","n":1,"x":null,"w":[]}', 2, False),
        (1, '{"dev-id":"a"}', 2, True), (1, "[]", 2, True), (1, None, 2, True),
        (2, '{"dev-id":"a","n":1}', 4, False), (3, '{"n":1}', 7, False), (3, '{"n":1,"z":{}}', 7, True)]
    rows = [("t", "topic", 0, i, day(d), None if v is None else bytearray(v.encode())) for i, (d, v, _, _) in enumerate(cases)]
    rows.append(("t", "topic", 0, 99, dt.datetime(2026, 9, 30), bytearray(b"{}")))  # before the first version
    records = spark.createDataFrame(rows, "tenant_id string, topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: (r.version, r.held_back) for r in check_records(records, versions(spark)).collect()}
    assert got == {i: (v, held) for i, (_, _, v, held) in enumerate(cases)}


def test_registry_counts_every_version(spark, sf0001):
    got = tenant_schema_registry(spark, sf0001).collect()
    assert len(got) == 16 and sum(r.records for r in got) > 0
    assert all(0 <= r.held_back <= r.records for r in got)


def test_fields_are_looked_up_in_one_list(spark):
    assert str(schemas._breaks(F.col("fields"), F.col("expected"))).count("map_entries") == 1
