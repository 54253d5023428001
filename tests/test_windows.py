"""Windows of pull files and CSV exports: what is read, and what is set aside."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from shoal.plans.daily import csv_source_rows
from shoal.plans.ingest import hourly_ingest
from shoal.sources.csv_exports import write_hourly_exports
from shoal.sources.pulls import element_texts, read_landing_folder, select_window

START, END = "2022-10-06T00:00:00Z", "2022-10-07T00:00:00Z"


def body(device: int) -> str:
    return json.dumps([{"distinct_id": str(device), "timestamp": "2022-10-06T10:14:00Z"}])


# Made-up pull files: one in its own folder, one misplaced, one of another day, one misnamed.
FILES = [
    ("raw/2022-10-06/20221006-101500.json", body(73015)),
    ("raw/2022-10-05/20221006-000100.json", body(73016)),
    ("raw/2022-10-05/20221005-230000.json", body(73017)),
    ("raw/2022-10-09/notes-1.json", "[]"),
]


def test_window_holds_misplaced_files_only_of_its_own_day(spark):
    files = spark.createDataFrame(FILES, "path string, body string")
    assert {row.path for row in select_window(files, START, END).collect()} == {FILES[0][0], FILES[1][0]}
    assert select_window(files, "2023-01-01T00:00:00Z", "2023-01-02T00:00:00Z").count() == 0


def test_ingest_reports_misnamed_files_outside_the_window(spark, scratch):
    out = hourly_ingest(spark, spark.createDataFrame(FILES, "path string, body string"), START, END, f"{scratch}/out")
    assert [tuple(row) for row in out.quarantined.collect()] == [("raw/2022-10-09/notes-1.json", "name")]
    assert sorted(row.distinct_id for row in out.rows.collect()) == [7301, 7301]


def test_landing_folder_opens_only_the_windows_files(spark, tmp_path):
    for path, text in FILES:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    landed = read_landing_folder(spark, str(tmp_path / "raw"), START, END)
    assert {row.path.split("/raw/")[1] for row in landed.collect()} == {"2022-10-06/20221006-101500.json", "2022-10-05/20221006-000100.json"}


def test_damaged_csv_rows_are_set_aside(spark):
    # A made-up export with a row that lacks quotes, one with a line break in a value, and a cut-off last row.
    text = '"distinct_id","event","event_time"\r\n"7301","a\nb","2022-09-29T10:00:00Z"\r\n7302,c,2022-09-29T10:00:01Z\r\n"7303","d"'
    exports = spark.createDataFrame([("exports/h/output_20220929100000_20220929110000.csv", text + ',"2022-')], "path string, body string")
    rows = csv_source_rows(exports).orderBy("pos").collect()
    assert [(row.distinct_id, row.event, row.reason) for row in rows] == [(7301, "a\nb", None), (None, None, "shape"), (None, None, "shape")]


def test_repeated_keys_of_a_record_count_once(spark):
    files = spark.createDataFrame([("raw/20221006-101500.json", '[{"a":1,"a":2,"$b":1,"b":3}]')], "path string, body string")
    found = element_texts(files).select(F.size(F.array_distinct(F.map_keys("rec"))).alias("n")).first()
    assert found.n == 3


def test_an_ordinary_hour_is_one_csv_file(spark, scratch):
    rows = spark.range(400).repartition(8).selectExpr(
        "id AS distinct_id", "'[]' AS elements", "'view' AS event", "TIMESTAMP '2022-10-06 10:00:00' AS event_time", "'f' AS file",
        *(f"CAST(NULL AS STRING) AS geoip_{name}" for name in ("city_name", "continent_code", "continent_name", "country_code", "country_name")),
        "CAST(NULL AS DOUBLE) AS geoip_latitude", "CAST(NULL AS DOUBLE) AS geoip_longitude",
        *(f"CAST(NULL AS STRING) AS geoip_{name}" for name in ("subdivision_1_code", "subdivision_1_name", "time_zone")),
        "'u' AS uuid", "TIMESTAMP '2022-10-06 10:00:00' + make_interval(0, 0, 0, 0, id % 2) AS pull_time",
    )
    write_hourly_exports(rows, f"{scratch}/hours")
    assert [len(list(hour.glob("*.csv"))) for hour in sorted(Path(f"{scratch}/hours").glob("export=*"))] == [1, 1]
