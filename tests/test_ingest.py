"""Pull-file ingest against a plain-Python reading of the same files."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoal.jobs import files as jobs
from shoal.plans.ingest import parsed_records
from shoal.sources.pulls import quarantine
from shoal.sources.tables import read_table
from tests import pyref
from tests.frames import assert_same

FOLDERS = ["sf0.001", "odd"]


def _py_files(spark, data_dir):
    return [(r.path, r.body) for r in read_table(spark, data_dir, "pull_files").select("path", "body").collect()]


def _key(row):
    out = []
    for c in pyref.EVENT_COLUMNS:
        v = row[c]
        if c == "elements" and v is not None:
            v = json.dumps(json.loads(v), sort_keys=True)
        if isinstance(v, datetime):
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_whole_span_ingest_matches_python(spark, folder):
    from tests.conftest import data_root

    data_dir = str(data_root() / folder)
    expected_rows, expected_rejects, expected_bad = pyref.ingest(_py_files(spark, data_dir))
    parsed = parsed_records(read_table(spark, data_dir, "pull_files"))
    got = [r.asDict() for r in parsed.where("reason is null").collect()]
    assert_same([_key(r) for r in got], [_key(r) for r in expected_rows], "accepted rows")
    rejects = [(r.path, r.pos, r.reason) for r in parsed.where("reason is not null").collect()]
    assert_same(rejects, expected_rejects, "rejects")
    bad = [(r.path, r.reason) for r in quarantine(read_table(spark, data_dir, "pull_files")).collect()]
    assert_same(bad, expected_bad, "quarantine")


def test_hourly_ingest_window_and_outputs(spark, sf_mid):
    start = datetime(2022, 10, 6, 0, tzinfo=timezone.utc)
    end = datetime(2022, 10, 7, 0, tzinfo=timezone.utc)
    expected_rows, _, _ = pyref.ingest(_py_files(spark, sf_mid), start, end)
    got = jobs.hourly_ingest(spark, sf_mid, start.isoformat(), end.isoformat())
    assert got.columns == pyref.EVENT_COLUMNS
    assert_same([_key(r.asDict()) for r in got.collect()], [_key(r) for r in expected_rows], "window rows")


def test_window_is_half_open_and_ignores_folder(spark, scratch):
    # Made-up pull files for the test.
    rows = [
        ("raw/2022-10-05/20221006-000000.json", '[{"distinct_id": "1234", "timestamp": "2022-10-05T23:59:00Z"}]'),
        ("raw/2022-10-06/20221006-235959.json", "[]"),
        ("raw/2022-10-07/20221007-000000.json", '[{"distinct_id": "1"}]'),
        ("raw/2022-10-06/20221006-250000.json", "[]"),
        ("raw/2022-10-06/20221006-101500 (1).json", "[]"),
        ("raw/2022-10-06/20221006-101500.json.tmp", "[{"),
    ]
    files = spark.createDataFrame(rows, "path string, body string")
    from shoal.sources.pulls import pull_window_scan

    got = sorted(r.path for r in pull_window_scan(files, "2022-10-06T00:00:00Z", "2022-10-07T00:00:00Z").collect())
    assert got == ["raw/2022-10-05/20221006-000000.json", "raw/2022-10-06/20221006-235959.json"]
    reasons = {r.path: r.reason for r in quarantine(files).collect()}
    assert reasons == {
        "raw/2022-10-06/20221006-250000.json": "name",
        "raw/2022-10-06/20221006-101500 (1).json": "name",
    }


def test_strict_json_and_shapes(spark):
    # Made-up bodies, each a different way for a file to be unreadable.
    bodies = {
        "a": ('[{"a": 1}', "json"),
        "b": ("[{'a': 1}]", "json"),
        "c": ('[{"a": 1}] junk', "json"),
        "d": ('[{"a": 1}]]', "json"),
        "e": ('{"a": 1}', "shape"),
        "f": ("[1, 2, 3]", "shape"),
        "g": ("[null]", "shape"),
        "h": ('[{"a": NaN}]', "json"),
        "i": ("", None),
        "j": ("[]", None),
        "k": ('[{"a": 1}] \n', None),
        "l": (" \n ", "json"),
    }
    rows = [(f"d/20221006-0000{i:02d}.json", body) for i, (body, _) in enumerate(bodies.values())]
    files = spark.createDataFrame(rows, "path string, body string")
    got = {r.path: r.reason for r in quarantine(files).collect()}
    want = {rows[i][0]: reason for i, (_, reason) in enumerate(bodies.values()) if reason}
    assert got == want


def test_record_normalisation_edge_cases(spark):
    # Made-up records covering id, time, key and value edge cases.
    body = json.dumps(
        [
            {"distinct_id": "21920", "timestamp": "2022-10-01T03:00:00+07:00", "$geoip_city_name": "A", "geoip_city_name": "B"},
            {"distinct_id": "ab-30x7", "timestamp": "2022-10-01T10:00:00Z", "event_time": "x", "elements": [{"$k": "v"}]},
            {"distinct_id": 22, "timestamp": "2022-10-01T10:00:00.5Z", "$geoip_city_name": "", "file": "other.json"},
            {"distinct_id": "01839401-d757", "timestamp": "31/10/2022 10:00"},
            {"distinct_id": "anon", "timestamp": "2022-10-01T10:00:00Z"},
            {"distinct_id": None, "timestamp": "2022-10-01T10:00:00Z"},
            {"timestamp": "2022-10-01T10:00:00Z"},
            {"distinct_id": " 0012-9", "event_time": "2022-02-30T10:00:00Z"},
            {"distinct_id": "5", "timestamp": None, "event_time": "2022-10-01T10:00:00Z"},
        ]
    )
    files = spark.createDataFrame([("d/20221001-120000.json", body)], "path string, body string")
    rows = {r.pos: r for r in parsed_records(files).collect()}
    assert rows[0].distinct_id == 2192 and rows[0].geoip_city_name == "B"
    assert rows[0].event_time == datetime(2022, 9, 30, 20, 0)
    assert rows[1].distinct_id == 307 and json.loads(rows[1].elements) == [{"$k": "v"}]
    assert rows[2].distinct_id == 22 and rows[2].geoip_city_name is None and rows[2].file == "20221001-120000.json"
    assert rows[3].distinct_id == 183 and rows[3].reason == "event_time"
    assert [rows[i].reason for i in (4, 5, 6)] == ["distinct_id"] * 3
    assert rows[7].distinct_id == 12 and rows[7].reason == "event_time"
    assert rows[8].reason == "event_time"


def test_day_csv_scan_matches_python_csv(spark, sf_mid):
    exports = read_table(spark, sf_mid, "hourly_csv").collect()
    expected = []
    for r in exports:
        name = r.path.rsplit("/", 1)[-1]
        if not name.startswith("output_20220929"):
            continue
        for row in pyref.csv_rows(r.body):
            did = int(row["distinct_id"]) if row["distinct_id"] else None
            t = pyref.instant(row["event_time"])
            if did is None or t is None:
                continue
            out = dict(row, distinct_id=did, event_time=t)
            out["geoip_latitude"] = pyref.number(row["geoip_latitude"])
            out["geoip_longitude"] = pyref.number(row["geoip_longitude"])
            expected.append(tuple(out[c] if c != "event_time" else t.replace(tzinfo=None) for c in pyref.EVENT_COLUMNS))
    got = jobs.day_csv_scan(spark, sf_mid, "2022-09-29")
    assert got.columns == pyref.EVENT_COLUMNS
    assert_same([tuple(r) for r in got.collect()], expected, "csv rows")


def test_csv_export_round_trip_keeps_odd_values(spark, scratch):
    from shoal.schemas import RECORD_SCHEMA
    from shoal.sources.csv_exports import export_counts, read_exports, write_hourly_exports

    # Made-up values with quotes, commas, line breaks and outer spaces.
    values = ['a "quoted", value', "line\nbreak", "  padded  ", None, "é ü"]
    rows = []
    for i, v in enumerate(values):
        rows.append((1000 + i, "[]", v, datetime(2022, 10, 6, i, tzinfo=timezone.utc), "f.json") + (v,) * 5 + (1.5, -2.25) + (v, v, v, f"u{i}"))
    df = spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("pull_time", F.col("event_time"))
    dest = f"{scratch}/exports"
    write_hourly_exports(df, dest)
    back = read_exports(spark, dest).drop("export")
    assert_same([tuple(r) for r in back.collect()], [tuple(r) for r in df.drop("pull_time").collect()], "round trip")
    assert sorted(r.n_rows for r in export_counts(read_exports(spark, dest)).collect()) == [1] * 5
