"""Text and JSON coercion rules for readings, as Spark column expressions.

Producers send numbers as JSON numbers or as quoted text, event times in a few
text forms, and sometimes garbage. These helpers turn raw text into typed
columns and yield null for a value that does not coerce, so one bad field never
fails a job. Everything here is built from ``pyspark.sql.functions`` and stays
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number with optional sign, fraction and exponent, or NaN.
DECIMAL_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NAN_RE = r"^\s*(?i)[+-]?nan\s*$"
INTEGER_RE = r"^\s*[+-]?[0-9]+\s*$"
DIGITS_RE = r"^[0-9]+$"
# Event-time text forms: ISO-8601 with 'T' or a space, optional fraction and
# optional 'Z' or +HH:MM offset (none means UTC), or 'Mon DD YYYY HH:MM:SS'.
ISO_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
MONTH_TIME_RE = r"^[A-Z][a-z]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MONTH_TIME_FORMAT = "MMM dd yyyy HH:mm:ss"


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF)."""
    return F.regexp_replace(line, r"\r\z", "")


def decimal_to_float(text: Column) -> Column:
    """Decimal text (white space around it allowed) or NaN to float, else null."""
    ok = text.rlike(DECIMAL_RE) | text.rlike(NAN_RE)
    return F.when(ok, F.trim(text).try_cast(T.FloatType()))


def integer_to_int(text: Column) -> Column:
    """Integer text only ('12.0' fails); out-of-range values give null."""
    return F.when(text.rlike(INTEGER_RE), F.trim(text).try_cast(T.IntegerType()))


def digits_to_long(text: Column) -> Column:
    return F.when(text.rlike(DIGITS_RE), text.try_cast(T.LongType()))


def event_time(text: Column) -> Column:
    """Parse the accepted event-time forms to a UTC timestamp, else null."""
    return (F.when(text.rlike(ISO_TIME_RE), F.try_to_timestamp(text))
            .when(text.rlike(MONTH_TIME_RE), F.try_to_timestamp(text, F.lit(MONTH_TIME_FORMAT))))


def extension_of(name: Column) -> Column:
    """Text after the last dot, or the whole name when it has no dot."""
    return F.substring_index(name, ".", -1)


def utf8_text(value: Column) -> Column:
    """Binary payload to text; null when it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast(T.StringType()))


# --- JSON --------------------------------------------------------------------
#
# ``from_json`` does not tell a string from a number, rewrites numbers and stops
# reading after the first object. So the text is marked up first: a string gets a
# ``#`` at its end, a number, null or NaN becomes a string with a ``#`` in front.
# Marked text holds no bare number, so a bare number after it shows that the
# parser got past its end.

_SCALARS = (r'"([^"]*+)"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|null|NaN)')


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _one_object(text: Column, kind: T.DataType, end: Callable[[Column], Column]) -> Column:
    """Marked text as ``kind``, null unless it is exactly one JSON object."""
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marked = F.regexp_replace(plain, _SCALARS, '"$1#$2"')
    parsed = F.from_json(F.concat(F.lit("["), marked, F.lit(',{"end":1}]')), T.ArrayType(kind),
                         {"allowSingleQuotes": "false"})
    return let(parsed, lambda p: F.when(
        (F.size(p) == 2) & (end(F.get(p, F.lit(1))) == "1"), F.get(p, F.lit(0))))


def json_object(text: Column, keys: list[str]) -> Column:
    """The listed top-level fields of a JSON object as a struct of marked values,
    read with ``json_field``. Null when the text is anything but one object. Of a
    repeated name the last value counts."""
    fields = [T.StructField(k + "#", T.StringType()) for k in keys] + [T.StructField("end", T.StringType())]
    return _one_object(text, T.StructType(fields), lambda last: last["end"])


def json_field(parsed: Column, key: str) -> Column:
    """The marked value of one field; null when the field is absent."""
    return parsed.getField(key + "#")


def json_kind(marked: Column) -> Column:
    """Kind of a field: string, number, nan, null or other; null when absent."""
    return (F.when(marked.endswith("#"), "string").when(marked == "#null", "null").when(marked == "#NaN", "nan")
            .when(marked.startswith("#"), "number").when(marked.isNotNull(), "other"))


def json_raw(marked: Column) -> Column:
    """The text of a string, or a number exactly as written."""
    return F.when(marked.endswith("#"), F.substring(marked, F.lit(1), F.length(marked) - 1)).otherwise(
        F.substring(marked, F.lit(2), F.length(marked)))


def json_fields(text: Column) -> Column:
    """All top-level fields of a JSON object as a map of marked values; the names
    have a ``#`` at their end, and a repeated name has several entries."""
    return _one_object(text, T.MapType(T.StringType(), T.StringType()), lambda last: last["end"])


def json_names(text: Column) -> Column:
    """Distinct top-level names of a JSON object, null when it is not one."""
    names = F.array_distinct(F.map_keys(json_fields(text)))
    return F.transform(names, lambda k: F.substring(k, F.lit(1), F.length(k) - 1))


def json_float(kind: Column, raw: Column) -> Column:
    """Float field: a JSON number, NaN, or a string holding a decimal number."""
    return (F.when(kind == "number", raw.try_cast(T.DoubleType()).cast(T.FloatType()))
            .when(kind == "nan", F.lit(float("nan")).cast(T.FloatType()))
            .when(kind == "string", decimal_to_float(raw)))


def json_integral(kind: Column, raw: Column) -> Column:
    """Integer field: an integral JSON number (2989.0 counts) or integer text."""
    as_double = raw.try_cast(T.DoubleType())
    integral = (as_double == F.floor(as_double)) & (F.abs(as_double) <= F.lit(2147483647))
    return (F.when((kind == "number") & integral, as_double.cast(T.IntegerType()))
            .when(kind == "string", integer_to_int(raw)))


def json_long_time(kind: Column, raw: Column) -> Column:
    """Epoch nanoseconds: a JSON integer or a string of digits."""
    return (F.when((kind == "number") & raw.rlike(r"^-?[0-9]+$"), raw.try_cast(T.LongType()))
            .when(kind == "string", digits_to_long(raw)))


def json_text_value(kind: Column, raw: Column) -> Column:
    """Text field: a string as is, a number as its literal, else null."""
    return F.when(kind.isin("string", "number"), raw)


def json_field_count(text: Column) -> Column:
    """Number of distinct top-level names of a JSON object, else null."""
    return F.array_size(json_names(text))
