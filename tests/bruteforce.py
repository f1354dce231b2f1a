"""Plain-Python statements of the rules, used by the tests as an independent
check of the Spark plans on small inputs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

SENSOR_FIELDS = ["time", "readable_time", "acceleration", "acceleration_x", "acceleration_y",
                 "acceleration_z", "battery", "humidity", "pressure", "temperature", "dev-id"]
BOUNDS = {"temperature": (-30, 40), "humidity": (0, 100), "acceleration": (-1500, 1500),
          "pressure": (500, 1500)}
TRACE_TENANTS = ("client2", "client6")

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
MON = re.compile(r"^[A-Z][a-z]{2} \d{2} \d{4} \d{2}:\d{2}:\d{2}$")
DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INT = re.compile(r"^\s*[+-]?\d+\s*$")


def parse_time(s):
    if not isinstance(s, str):
        return None
    if ISO.match(s):
        body = s.replace(" ", "T")
        frac = re.search(r"\.(\d+)", body)
        if frac and len(frac.group(1)) > 6:
            body = body.replace(frac.group(0), "." + frac.group(1)[:6])
        if body.endswith("Z"):
            body = body[:-1] + "+00:00"
        dt = datetime.fromisoformat(body)
        if dt.tzinfo is None:
            dt = dt.replace(tzinfo=timezone.utc)
        return dt.astimezone(timezone.utc).replace(tzinfo=None)
    if MON.match(s):
        try:
            return datetime.strptime(s, "%b %d %Y %H:%M:%S")
        except ValueError:
            return None
    return None


def dec_text(s):
    if DEC.match(s) or s.strip().lower() in ("nan", "+nan", "-nan"):
        return float(s)
    return None


def json_float(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return dec_text(v)
    return None


def json_integral(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if abs(v) <= 2147483647 else None
    if isinstance(v, float):
        return int(v) if v == v and v == math.floor(v) and abs(v) <= 2147483647 else None
    if isinstance(v, str) and INT.match(v):
        n = int(v)
        return n if abs(n) <= 2147483647 else None
    return None


def load_object(value):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_sensor(value):
    """Reading fields of one payload, or None when the record is corrupt."""
    o = load_object(value)
    if o is None:
        return None
    dev = o.get("dev-id" if "dev-id" in o else "dev_id")
    dev = dev if isinstance(dev, str) else None
    t = o.get("time")
    time_ns = None
    if isinstance(t, int) and not isinstance(t, bool):
        time_ns = t
    elif isinstance(t, str) and re.fullmatch(r"\d+", t):
        time_ns = int(t)
    out = {"dev_id": dev, "time_ns": time_ns, "readable_time": parse_time(o.get("readable_time"))}
    for f in ["acceleration", "humidity", "pressure", "temperature",
              "acceleration_x", "acceleration_y", "acceleration_z"]:
        out[f] = json_float(o.get(f))
    out["battery"] = json_integral(o.get("battery"))
    return out


def out_of_range(r):
    for m, (lo, hi) in BOUNDS.items():
        v = r.get(m)
        if v is None or v != v or not (lo < v < hi):
            return 1
    return 0


def fold_admission(items, opening_n, opening_b, max_n, max_b):
    """items: list of (id, size, eligible) in order. Returns {id: (accepted,
    n_after, b_after)} for a simple sequential ledger."""
    n, b = opening_n, opening_b
    out = {}
    for ident, size, eligible in items:
        ok = False
        if eligible:
            if max_n is not None and n >= max_n:
                ok = False
            elif b + size > max_b:
                ok = False
            else:
                ok = True
        if ok:
            n += 1
            b += size
        out[ident] = (ok, n, b)
    return out


def admit_files(requests, policies):
    """requests: dicts with request_id, receive_ns, tenant_id, file_name,
    file_size; policies: dict tenant -> policy dict."""
    reqs = sorted(requests, key=lambda r: (r["receive_ns"], r["request_id"]))
    state = {t: [p["uploaded_files_number"], p["uploaded_data_size"]] for t, p in policies.items()}
    out = {}
    for r in reqs:
        t, size = r["tenant_id"], r["file_size"]
        if t is None or size is None:
            out[r["request_id"]] = (400, "missing_envelope", None, None)
            continue
        if t not in policies:
            out[r["request_id"]] = (403, "unknown_tenant", None, None)
            continue
        p = policies[t]
        n, b = state[t]
        name = r["file_name"]
        ext = None if name is None else name.rsplit(".", 1)[-1]
        if ext is None or ext not in list(p["file_type"]):
            res = (405, "file_type")
        elif size > p["max_file_size"]:
            res = (405, "file_size")
        elif n >= p["max_files_number"]:
            res = (405, "file_count")
        elif b + size > p["max_memory_size"]:
            res = (405, "quota")
        else:
            res = (201, "ok")
            state[t] = [n + 1, b + size]
        out[r["request_id"]] = (*res, state[t][0], state[t][1])
    return out


def field_count(value):
    o = load_object(value)
    return None if o is None else len(o)


def admit_messages(records, policies_by_topic, measure="bytes"):
    """records: dicts topic, partition, offset, timestamp, value (distinct)."""
    recs = sorted(records, key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))
    used = {p["topic"]: p["uploaded_data_size"] for p in policies_by_topic.values()}
    out = {}
    for r in recs:
        key = (r["topic"], r["partition"], r["offset"])
        p = policies_by_topic.get(r["topic"])
        tenant = p["tenant_id"] if p else None
        v = r["value"]
        if measure == "bytes":
            size = None if v is None else len(bytes(v))
        else:
            size = None if v is None else field_count(v)
        if v is None:
            out[key] = (tenant, size, 400, "missing_envelope", None)
            continue
        if measure == "fields" and size is None:
            out[key] = (tenant, size, 400, "bad_payload", None)
            continue
        if p is None:
            out[key] = (None, size, 403, "unknown_tenant", None)
            continue
        u = used[r["topic"]]
        if size > p["max_data_size"]:
            res = (405, "size")
        elif u + size > p["max_memory_size"]:
            res = (405, "quota")
        elif p["average_ingestion_time"] > p["max_ingest_speed_bs"]:
            res = (405, "throttle")
        else:
            res = (201, "ok")
            used[r["topic"]] = u + size
        out[key] = (tenant, size, *res, used[r["topic"]])
    return out


CSV_FIELDS_INT = ["acceleration_x", "acceleration_y", "acceleration_z", "battery"]
CSV_FIELDS_FLOAT = ["acceleration", "humidity", "pressure", "temperature"]


def _int_text(s):
    if s is None or not INT.match(s):
        return None
    n = int(s)
    return n if abs(n) <= 2147483647 else None


def csv_scan(lines_by_file):
    """lines_by_file: {path: [(line_no, line)]} of .csv files. Returns
    {(path, line_no): (accepted, values-or-None, reason)}."""
    import csv
    out = {}
    for path, lines in lines_by_file.items():
        lines = sorted(lines)
        if not lines or lines[0][0] != 1:
            header = []
        else:
            h = lines[0][1]
            h = h[:-1] if h.endswith("\r") else h
            h = h[1:] if h.startswith("﻿") else h
            header = next(csv.reader([h]))
        pos = {name: i for i, name in reversed(list(enumerate(header)))}
        if "dev-id" not in pos and "dev_id" in pos:
            pos["dev-id"] = pos["dev_id"]
        for no, line in lines:
            if no == 1:
                continue
            t = line[:-1] if line.endswith("\r") else line
            if t == "":
                continue
            fields = next(csv.reader([t]))
            if len(fields) != len(header):
                out[(path, no)] = (False, None, "field_count")
                continue
            if any(f not in pos for f in SENSOR_FIELDS):
                out[(path, no)] = (False, None, "missing_field")
                continue
            raw = {f: fields[pos[f]] for f in SENSOR_FIELDS}
            v = {"time": raw["time"], "readable_time": parse_time(raw["readable_time"]),
                 "dev_id": raw["dev-id"] if raw["dev-id"] != "" else None}
            for f in CSV_FIELDS_FLOAT:
                v[f] = dec_text(raw[f])
            for f in CSV_FIELDS_INT:
                v[f] = _int_text(raw[f])
            ok = all(x is not None for x in v.values())
            out[(path, no)] = (ok, v if ok else None, None if ok else "bad_value")
    return out


def json_line(line):
    """Accepted values of one JSON-lines row, or (None, reason)."""
    try:
        o = json.loads(line)
    except ValueError:
        return None, "not_object"
    if not isinstance(o, dict):
        return None, "not_object"
    dev_key = "dev-id" if "dev-id" in o else "dev_id"
    need = [f for f in SENSOR_FIELDS if f != "dev-id"] + [dev_key]
    if any(o.get(f) is None for f in need):
        return None, "missing_field"
    t = o["time"]
    time_text = None
    if isinstance(t, int) and not isinstance(t, bool):
        time_text = str(t)
    elif isinstance(t, str) and re.fullmatch(r"\d+", t):
        time_text = t
    dev = o[dev_key]
    v = {"time": time_text, "readable_time": parse_time(o["readable_time"]),
         "dev_id": dev if isinstance(dev, str) and dev != "" else None}
    for f in CSV_FIELDS_FLOAT:
        v[f] = json_float(o[f])
    for f in CSV_FIELDS_INT:
        v[f] = json_integral(o[f])
    if any(x is None for x in v.values()):
        return None, "bad_value"
    return v, None
