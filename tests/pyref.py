"""Plain-Python readings of pull files and CSV exports, used as test oracles.

They read every row on the driver, which is only reasonable for the small
test tables; the library does the same work as Spark jobs.
"""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import datetime, timezone

PULL_NAME = re.compile(r"^(\d{8}-\d{6})\.json$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
EVENT_COLUMNS = [
    "distinct_id", "elements", "event", "event_time", "file",
    "geoip_city_name", "geoip_continent_code", "geoip_continent_name", "geoip_country_code",
    "geoip_country_name", "geoip_latitude", "geoip_longitude", "geoip_subdivision_1_code",
    "geoip_subdivision_1_name", "geoip_time_zone", "uuid",
]


def pull_time(path: str):
    m = PULL_NAME.match(path.rsplit("/", 1)[-1])
    if not m:
        return None
    try:
        return datetime.strptime(m.group(1), "%Y%m%d-%H%M%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def _reject_constant(name):
    raise ValueError(name)


def read_body(body: str):
    """('ok', [pairs per record]) or (reason, None)."""
    if body == "":
        return "ok", []
    try:
        value = json.loads(body, object_pairs_hook=lambda pairs: pairs, parse_constant=_reject_constant)
    except ValueError:
        return "json", None
    if not isinstance(value, list) or not all(isinstance(r, list) for r in value):
        return "shape", None
    return "ok", value


def classify(path: str, body: str):
    if pull_time(path) is None:
        return "name", None
    return read_body(body)


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(_plain(value))


def _plain(value):
    if isinstance(value, list) and all(isinstance(p, tuple) and len(p) == 2 for p in value) and value:
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def strip_keys(pairs):
    out = {}
    for k, v in pairs:
        key = k.replace("$", "")
        out.pop(key, None)
        out[key] = v
    return out


def instant(text):
    if text is None or not ISO.match(text):
        return None
    head, frac, zone = text[:19], "", text[19:]
    if zone.startswith("."):
        frac = re.match(r"\.\d+", zone).group(0)
        zone = zone[len(frac):]
    frac = (frac[1:] + "000000")[:6] if frac else "000000"
    try:
        dt = datetime.fromisoformat(f"{head}.{frac}" + ("+00:00" if zone == "Z" else zone))
    except ValueError:
        return None
    return dt.astimezone(timezone.utc)


def user_id(text, digits=4):
    if text is None:
        return None
    ds = "".join(c for c in text if "0" <= c <= "9")
    if digits is not None:
        ds = ds[:digits]
    return int(ds) if ds else None


def number(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def record_row(path: str, pairs):
    d = strip_keys(pairs)
    texts = {}
    for c in EVENT_COLUMNS:
        if c == "file":
            texts[c] = path.rsplit("/", 1)[-1]
        elif c == "event_time":
            texts[c] = as_text(d["timestamp"]) if "timestamp" in d else as_text(d.get("event_time"))
        else:
            texts[c] = as_text(d.get(c))
        if texts[c] == "":
            texts[c] = None
    row = dict(texts)
    row["distinct_id"] = user_id(texts["distinct_id"])
    row["event_time"] = instant(texts["event_time"])
    row["geoip_latitude"] = number(texts["geoip_latitude"])
    row["geoip_longitude"] = number(texts["geoip_longitude"])
    if row["distinct_id"] is None:
        return row, "distinct_id"
    if row["event_time"] is None:
        return row, "event_time"
    return row, None


def ingest(files, start=None, end=None):
    """(accepted rows, rejects, quarantine) over ``(path, body)`` pairs."""
    rows, rejects, bad = [], [], []
    for path, body in files:
        if not path.endswith(".json"):
            continue
        pt = pull_time(path)
        in_window = pt is not None and (start is None or start <= pt < end)
        status, records = classify(path, body)
        if status != "ok":
            if status == "name" or in_window or start is None:
                bad.append((path, status))
            continue
        if not in_window:
            continue
        for pos, pairs in enumerate(records):
            row, reason = record_row(path, pairs)
            if reason:
                rejects.append((path, pos, reason))
            else:
                rows.append(row)
    return rows, rejects, bad


def csv_rows(body: str):
    reader = csv.reader(io.StringIO(body, newline=""))
    header = next(reader, None)
    out = []
    for fields in reader:
        m = dict(zip(header, fields))
        out.append({c: (m.get(c) or None) for c in EVENT_COLUMNS})
    return out
