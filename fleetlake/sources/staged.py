"""Scans of staged upload files, given as (file_path, line_no, line) rows.

The landing folder is listed in ``staged_files`` and its content split into
lines in ``staged_lines``. Each scan keeps the load going: a line that does
not parse is marked rejected (and can go to quarantine) instead of failing.

* CSV sensor files bind columns by their header (any order, extra columns
  ignored); fields use double-quote quoting.
* Trace text files split on every comma into exactly four fields.
* JSON-lines sensor files hold one object per line.

The header of a CSV file is joined to its lines on ``file_path``. A very long
file is a skewed key for that join; adaptive execution splits the skewed side
(or broadcasts the small header side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import parse as P
from fleetlake.sources.messages import presence_column, with_sensor_values
from fleetlake.tables import AXES, SENSOR_FIELDS

SCAN_COLUMNS = ["file_path", "line_no", "accepted", "time", "readable_time", "acceleration",
                *AXES, "battery", "humidity", "pressure", "temperature", "dev_id"]
TRACE_SCAN_COLUMNS = ["file_path", "line_no", "accepted", "app", "func", "end_timestamp", "duration"]



def file_provenance(staged_files: DataFrame) -> DataFrame:
    """Receive time, tenant, extension, name and size of each staged file,
    from its path ``landing/<receive_ns>_<tenant>.<ext>`` and the listing."""
    name = F.substring_index("file_path", "/", -1)
    stem = F.substring_index(name, ".", 1)
    head = F.substring_index(stem, "_", 1)
    return staged_files.select(
        "file_path", name.alias("file_name"),
        F.when(head.rlike(P.DIGITS_RE), head.try_cast("long")).alias("receive_ns"),
        F.substring_index(stem, "_", -1).alias("tenant_id"),
        P.extension_of(name).alias("extension"), F.col("file_size").cast("long").alias("file_size"))


def files_with_extension(staged_files: DataFrame, ext: str) -> DataFrame:
    return staged_files.where(P.extension_of(F.col("file_path")) == ext).select("file_path")


def null_rejected(scan: DataFrame, columns: list[str]) -> DataFrame:
    """The scan as published: value columns null on rejected lines.

    Scans return their typed values unconditionally. A consumer that filters
    on ``accepted`` then evaluates each field's parse once in the filter and
    once in its projection; wrapping every value in ``when(accepted, ..)``
    inside the scan would make Catalyst inline the whole acceptance test into
    each of them."""
    keyed = columns[:3]
    return scan.select(*keyed, *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in columns[3:]])


def _lines_of(staged_files: DataFrame, staged_lines: DataFrame, ext: str) -> DataFrame:
    files = files_with_extension(staged_files, ext)
    lines = staged_lines.join(files, "file_path", "left_semi")
    return lines.select("file_path", "line_no", P.strip_one_cr(F.col("line")).alias("text"))


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _csv_fields(text: Column) -> Column:
    """Fields between the commas that have an even number of quotes after them.

    Commas outside quotes become line ends, which no line contains, so the work
    stays linear however many quotes a line has."""
    def marked(parts: Column) -> Column:
        return F.transform(parts, lambda part, i: F.when(
            (F.size(parts) - i) % 2 == 1, F.replace(part, F.lit(","), F.lit("\n"))).otherwise(part))

    line = F.array_join(F.transform(F.array(F.split(text, '"', -1)), marked)[0], '"')
    return F.transform(F.split(line, "\n", -1), _unquote)


def csv_sensor_scan(staged_files: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Typed rows of staged ``.csv`` files with ``accepted`` and a ``reason``."""
    lines = _lines_of(staged_files, staged_lines, "csv")
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", _csv_fields(F.regexp_replace("text", "^\ufeff", "")).alias("header"))
    # Split before the header join: the split is then an attribute of the
    # join's output, and filters on the result never re-run it.
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != "")).withColumn(
        "fields", _csv_fields(F.col("text")))
    j = data.join(headers, "file_path", "left")
    hdr = F.coalesce(F.col("header"), F.array())

    def pos(name: str) -> Column:
        return F.array_position(hdr, name)

    positions = {f: pos(f) for f in SENSOR_FIELDS}
    positions["dev-id"] = F.when(pos("dev-id") > 0, pos("dev-id")).otherwise(pos("dev_id"))
    j = j.select("file_path", "line_no", "fields", hdr.alias("hdr"),
                 *[positions[f].alias(f"_p{i}") for i, f in enumerate(SENSOR_FIELDS)])
    raw = {f: F.when(F.col(f"_p{i}") > 0, F.try_element_at("fields", F.col(f"_p{i}").cast("int")))
           for i, f in enumerate(SENSOR_FIELDS)}
    typed = {
        "time": raw["time"],
        "readable_time": P.event_time(raw["readable_time"]),
        "dev_id": F.when(raw["dev-id"] != "", raw["dev-id"]),
    }
    for f in ["acceleration", "humidity", "pressure", "temperature"]:
        typed[f] = P.decimal_to_float(raw[f])
    for f in [*AXES, "battery"]:
        typed[f] = P.integer_to_int(raw[f])
    count_ok = F.size("fields") == F.size("hdr")
    all_present = F.lit(True)
    for i, _ in enumerate(SENSOR_FIELDS):
        all_present = all_present & (F.col(f"_p{i}") > 0)
    staged = j.select("file_path", "line_no", count_ok.alias("_count_ok"), all_present.alias("_present"),
                      *[typed[c].alias(f"_v_{c}") for c in SCAN_COLUMNS[3:]])
    all_typed = F.lit(True)
    for c in SCAN_COLUMNS[3:]:
        all_typed = all_typed & F.col(f"_v_{c}").isNotNull()
    accepted = F.col("_count_ok") & F.col("_present") & all_typed
    reason = (F.when(~F.col("_count_ok"), "field_count").when(~F.col("_present"), "missing_field")
              .when(~accepted, "bad_value"))
    return staged.select("file_path", "line_no", accepted.alias("accepted"),
                         *[F.col(f"_v_{c}").alias(c) for c in SCAN_COLUMNS[3:]], reason.alias("reason"))


def trace_text_scan(staged_files: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """The four positional fields of staged ``.txt`` trace lines."""
    lines = _lines_of(staged_files, staged_lines, "txt")
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    parts = F.split(F.col("text"), ",", -1)
    four = F.size(parts) == 4
    keys_ok = F.lit(True)
    for i in range(3):
        keys_ok = keys_ok & (F.try_element_at(parts, F.lit(i + 1)) != "")
    accepted = four & keys_ok
    names = ["app", "func", "end_timestamp", "duration"]
    return data.select("file_path", "line_no", accepted.alias("accepted"),
                       *[F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)],
                       F.when(~four, "field_count").when(~keys_ok, "bad_value").alias("reason"))


def sensor_row_checks(values: DataFrame, keep: list[str]) -> DataFrame:
    """From ``with_sensor_values`` output (integral axes) and ``_obj``: the
    typed store columns, ``accepted`` and the first failing ``reason``
    (not_object, missing_field, bad_value); see ``null_rejected``."""
    typed = {
        "time": F.when(F.col("time_ns").isNotNull(), F.col("time_text")),
        "readable_time": F.col("readable_time"),
        "dev_id": F.when(F.col("dev_id") != "", F.col("dev_id")),
    }
    for f in ["acceleration", "humidity", "pressure", "temperature", *AXES, "battery"]:
        typed[f] = F.col(f)
    all_present = F.lit(True)
    for f in SENSOR_FIELDS:
        all_present = all_present & F.col(presence_column(f))
    staged = values.select(*keep, "_obj", all_present.alias("_present"),
                           *[typed[c].alias(f"_v_{c}") for c in SCAN_COLUMNS[3:]])
    all_typed = F.lit(True)
    for c in SCAN_COLUMNS[3:]:
        all_typed = all_typed & F.col(f"_v_{c}").isNotNull()
    accepted = F.col("_obj") & F.col("_present") & all_typed
    reason = (F.when(~F.col("_obj"), "not_object").when(~F.col("_present"), "missing_field")
              .when(~accepted, "bad_value"))
    return staged.select(*keep, accepted.alias("accepted"), *[F.col(f"_v_{c}").alias(c) for c in SCAN_COLUMNS[3:]],
                         reason.alias("reason"))


def json_lines_scan(staged_files: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Typed rows of staged ``.json`` files, one JSON object per line."""
    lines = _lines_of(staged_files, staged_lines, "json").where(F.col("text") != "")
    values = with_sensor_values(lines, "text", integral_axes=True)
    return sensor_row_checks(values, ["file_path", "line_no"])


def quarantine_bad_rows(staged_lines: DataFrame, *scans: DataFrame) -> DataFrame:
    """Rejected lines of the scans with their raw text and reason."""
    rejected = None
    for scan in scans:
        part = scan.where(~F.col("accepted")).select("file_path", "line_no", "reason")
        rejected = part if rejected is None else rejected.unionByName(part)
    return rejected.join(staged_lines.select("file_path", "line_no", "line"), ["file_path", "line_no"]) \
        .select("file_path", "line_no", "line", "reason")
