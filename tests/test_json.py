"""JSON texts read by the library and by Python's ``json``. All texts are made up."""

import json

import pytest

from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.sources.messages import with_sensor_values

TEXTS = [
    '{"a":1}', ' \t\n{"a":"x"} \r\n', '{}', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':1}", "[1]",
    '[{"a":1}]', '"text"', "7", "null", "", " ", '{"a":1', '{"a":[1', '{"a":{"b":1}', '{"a":"1}', '{"a":01}',
    '{"a":1.}', '{"a":-}', '{"a":+1}', '{"a":nullnull}', '{"a":NaN}', '{"a":null}', '{"a":2.50}', '{"a":-1e5}',
    '{"a":"#1"}', '{"a":"1#"}', '{"a":"#"}', '{"a":""}', '{"a":"null"}', '{"a":"NaN"}', '{"a":true}', '{"a":[1,"a"]}',
    '{"b":{"a":5},"a":6}', '{"b":"\\"a\\":5","a":6}', '{"a":"x\\\\"}', '{"a":"x\\\\\\"y 5"}', '{"a":"\\u00e9\\n/\\/"}',
    '{"a":1,"a":"two"}', '{"\\u0061":3}', '{"a":1},{"end":1}] x', '{"a":1},{"end":1}', '{"end":1,"a":2}', '{"a#":1}',
    '{"a":"' + "q" * 50_000 + '"}', '{"a":"' + '\\"' * 50_000 + '"}', '{"a":"tab\there"}', '{a:1}', '{"a":1,}',
    '{"a":"$1 \\\\1"}', "{} {}", '{"a":1}]', '{"a":123456789012345678901234567890}',
]


def expected(text):
    try:
        fields = json.loads(text, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n),
                            parse_constant=lambda n: ("nan", n))
    except ValueError:
        return False, None, None, None
    if not isinstance(fields, dict):
        return False, None, None, None
    value = fields.get("a")
    if "a" not in fields:
        kind = raw = None
    elif isinstance(value, tuple):
        kind, raw = value
    elif isinstance(value, str):
        kind, raw = "string", value
    else:
        kind, raw = "null" if value is None else "other", None
    return True, kind, raw, sorted(fields)


def test_objects_read_as_python_does(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, t string").repartition(4)
    parsed = df.withColumn("o", P.json_object(F.col("t"), ["a"]))
    field = P.json_field(F.col("o"), "a")
    rows = parsed.select("i", F.col("o").isNotNull().alias("ok"), P.json_kind(field).alias("kind"),
                         P.json_raw(field).alias("raw"), F.sort_array(P.json_names(F.col("t"))).alias("names")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ok, kind, raw, names = expected(TEXTS[r.i])
        got = (r.ok, r.kind, r.raw if r.kind in ("string", "number", "nan") else None, r.names)
        assert got == (ok, kind, raw, names), TEXTS[r.i][:80]


@pytest.mark.parametrize("text, device", [
    ('{"meta":{"dev-id":[1]},"dev-id":"a"}', "a"), ('{"dev-id":null,"dev_id":"b"}', None),
    ('{"dev-id":[1],"dev_id":"b"}', None), ('{"dev_id":"b"}', "b"), ('{"dev-id":7}', None)])
def test_device_name(spark, text, device):
    df = spark.createDataFrame([(text,)], "_text string")
    assert with_sensor_values(df).first()["dev_id"] == device


def test_each_payload_is_parsed_once(spark):
    for column in (P.json_field_count(F.col("v")), P.json_object(F.col("v"), ["a"])):
        assert str(column).count("from_json") == 1
