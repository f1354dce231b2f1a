"""Decode broker records into typed sensor readings or trace rows.

A record is ``(topic, partition, offset, timestamp, key, value)``. The topic
names the tenant. A record that is not valid UTF-8 or not one JSON object is
kept and marked ``corrupt`` rather than failing the job; a field that does not
coerce becomes null on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions import parse as P
from fleetlake.operators.joins import bounded_broadcast
from fleetlake.sources.policies import topic_tenants
from fleetlake.tables import AXES, SENSOR_FIELDS, TRACE_FIELDS

FLOAT_FIELDS = ["acceleration", "humidity", "pressure", "temperature"]
SENSOR_READING_COLUMNS = ["dev_id", "time_ns", "readable_time", "acceleration", *AXES,
                          "battery", "humidity", "pressure", "temperature"]
DECODED_SENSOR_COLUMNS = ["tenant_id", "topic", "partition", "offset", "arrival", "corrupt",
                          *SENSOR_READING_COLUMNS]
DECODED_TRACE_COLUMNS = ["tenant_id", "topic", "partition", "offset", "arrival", "corrupt",
                         *TRACE_FIELDS]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id.

    Copies of a record (the same topic, partition and offset read twice) are
    identical in every column, so a plain ``distinct`` over whatever columns
    the caller kept is the same as deduplicating on the id, and it runs as a
    hash aggregation with a map-side partial step. Callers project first, so
    only the columns they use are shuffled (admission keeps sizes, not
    payloads). Decoding happens after the dedup: filters on decoded fields
    would otherwise be pushed below it and re-run the parsing. A streaming source with checkpointed offsets delivers each
    offset once, so streams pass through without dedup state."""
    if records.isStreaming:
        return records
    return records.distinct()


def attach_tenant(records: DataFrame, stream_policies: DataFrame, kind: str | None = None) -> DataFrame:
    """Keep records whose topic is exactly a tenant's topic and add tenant_id."""
    tenants = bounded_broadcast(topic_tenants(stream_policies, kind))
    return records.join(tenants, "topic", "inner")


_JSON_KEYS = SENSOR_FIELDS + ["dev_id"]


def presence_column(field: str) -> str:
    """Name of the presence flag that ``with_sensor_values`` adds for a field."""
    return "_has_" + "".join(ch if ch.isalnum() else "_" for ch in field)


def with_sensor_values(df: DataFrame, text_col: str = "_text", integral_axes: bool = False) -> DataFrame:
    """Add typed reading columns parsed from the JSON text in ``text_col``.

    Adds ``_obj`` (the text is one JSON object), ``dev_id``, ``time_ns``,
    ``time_text``, ``readable_time``, the float measures, the axes (floats for
    broker records, integral integers for stored rows), ``battery`` and one
    presence flag per field (present and not JSON null). ``dev_id`` stands for
    an absent ``dev-id``.

    The work is staged in projections: the text is parsed once per row, and the
    typed values and flags refer to the kind and raw text of each field.
    """
    parsed = df.withColumn("_json", P.json_object(F.col(text_col), _JSON_KEYS))
    marked = {k: P.json_field(F.col("_json"), k) for k in _JSON_KEYS}
    marked["dev-id"] = F.coalesce(marked["dev-id"], marked.pop("dev_id"))
    slots = {k: f"_j{i}" for i, k in enumerate(SENSOR_FIELDS)}
    staged = parsed.select(*df.columns, F.col("_json").isNotNull().alias("_obj"), *[
        c.alias(slots[k] + part) for k, m in marked.items()
        for part, c in (("_kind", P.json_kind(m)), ("_raw", P.json_raw(m)))])

    def field(convert: Callable[[Column, Column], Column], k: str) -> Column:
        return convert(F.col(slots[k] + "_kind"), F.col(slots[k] + "_raw"))

    out = {
        "dev_id": field(lambda kind, raw: F.when(kind == "string", raw), "dev-id"),
        "time_ns": field(P.json_long_time, "time"),
        "time_text": field(P.json_text_value, "time"),
        "readable_time": field(lambda kind, raw: F.when(kind == "string", P.event_time(raw)), "readable_time"),
        "battery": field(P.json_integral, "battery"),
    }
    out |= {f: field(P.json_float, f) for f in FLOAT_FIELDS}
    out |= {f: field(P.json_integral if integral_axes else P.json_float, f) for f in AXES}
    out |= {presence_column(f): field(lambda kind, _: kind.isNotNull() & (kind != "null"), f) for f in SENSOR_FIELDS}
    return staged.select(*df.columns, "_obj", *[c.alias(n) for n, c in out.items()])


def with_trace_values(df: DataFrame, text_col: str = "_text") -> DataFrame:
    """Add ``_obj`` and the four text fields of the trace in ``text_col``, and for
    each a flag ``_has_<field>``: present and not JSON null."""
    parsed = df.withColumn("_json", P.json_object(F.col(text_col), TRACE_FIELDS))
    out = [F.col("_json").isNotNull().alias("_obj")]
    for f in TRACE_FIELDS:
        marked = P.json_field(F.col("_json"), f)
        kind = P.json_kind(marked)
        out += [P.json_text_value(kind, P.json_raw(marked)).alias(f),
                (kind.isNotNull() & (kind != "null")).alias(presence_column(f))]
    return parsed.select(*df.columns, *out)


def decode_sensor_records(records: DataFrame, stream_policies: DataFrame) -> DataFrame:
    """Typed readings of sensor-tenant records, one row per distinct record."""
    raw = records.select("topic", "partition", "offset", "timestamp", "value")
    base = distinct_records(attach_tenant(raw, stream_policies, "sensor"))
    base = base.select("tenant_id", "topic", "partition", "offset",
                       F.col("timestamp").alias("arrival"), P.utf8_text(F.col("value")).alias("_text"))
    return with_sensor_values(base).select(
        "tenant_id", "topic", "partition", "offset", "arrival", (~F.col("_obj")).alias("corrupt"),
        *SENSOR_READING_COLUMNS)


def decode_trace_records(records: DataFrame, stream_policies: DataFrame) -> DataFrame:
    """The four text fields of trace-tenant records, one row per distinct record."""
    raw = records.select("topic", "partition", "offset", "timestamp", "value")
    base = distinct_records(attach_tenant(raw, stream_policies, "trace"))
    base = base.select("tenant_id", "topic", "partition", "offset",
                       F.col("timestamp").alias("arrival"), P.utf8_text(F.col("value")).alias("_text"))
    return with_trace_values(base).select(
        "tenant_id", "topic", "partition", "offset", "arrival", (~F.col("_obj")).alias("corrupt"), *TRACE_FIELDS)


def keep_decoded(rows: DataFrame, condition: Column) -> DataFrame:
    """The rows for which ``condition`` on decoded columns holds.

    A filter would be moved below the decoding, where each use of a decoded column
    parses the payload again. Inlining a null drops the row where it is, and later
    filters can't be moved below that either."""
    return rows.select(F.inline(F.when(condition, F.array(F.struct(*rows.columns)))))


def readings(decoded: DataFrame) -> DataFrame:
    """Usable readings for window reports: not corrupt, with device and time."""
    return keep_decoded(decoded, ~F.col("corrupt") & F.col("dev_id").isNotNull() & F.col("readable_time").isNotNull())


def latency_ns(arrival: Column, time_ns: Column) -> Column:
    """Arrival (microseconds) x 1000 minus the device send time, as a long.

    The clock is the broker stamp, never the wall clock, so reruns agree.
    A send time so far off that the difference is no long gives null."""
    return F.try_subtract(F.unix_micros(arrival) * F.lit(1000), time_ns)


def value_text_lossy(value: Column) -> Column:
    """Payload as UTF-8 text with each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast(T.StringType()))


def byte_length(value: Column) -> Column:
    return F.octet_length(value).cast(T.LongType())
