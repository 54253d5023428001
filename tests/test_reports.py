"""Ingest reports against a plain-Python reading; estimates against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from shoal.jobs import files as file_jobs
from shoal.jobs import metrics as metric_jobs
from shoal.jobs import reports as report_jobs
from shoal.plans.ingest import parsed_records
from shoal.sources.tables import read_table
from tests import pyref
from tests.frames import assert_same

FOLDERS = ["sf0.001", "odd"]


def _folder(name: str) -> str:
    from tests.conftest import data_root

    return str(data_root() / name)


def _py_files(spark, data_dir):
    return [(r.path, r.body) for r in read_table(spark, data_dir, "pull_files").select("path", "body").collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_lateness_profile_matches_python(spark, folder):
    data_dir = _folder(folder)
    rows, _, _ = pyref.ingest(_py_files(spark, data_dir))
    expected = Counter()
    for row in rows:
        pull_date = pyref.pull_time(row["file"]).date()
        event_date = row["event_time"].astimezone(timezone.utc).date()
        expected[(pull_date, (pull_date - event_date).days)] += 1
    got = [(r.pull_date, r.lateness_days, r.n_records) for r in file_jobs.lateness_profile(spark, data_dir).collect()]
    assert_same(got, [(*k, n) for k, n in expected.items()], "lateness profile")


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_summary_matches_python(spark, folder):
    data_dir = _folder(folder)
    files = _py_files(spark, data_dir)
    rows, rejects, _ = pyref.ingest(files)
    summary = defaultdict(lambda: [0, 0, 0, 0])
    for path, body in files:
        pt = pyref.pull_time(path)
        if not path.endswith(".json") or pt is None:
            continue
        summary[pt.date()][0] += 1
        status, _ = pyref.classify(path, body)
        if status in ("json", "shape"):
            summary[pt.date()][1] += 1
    for row in rows:
        summary[pyref.pull_time(row["file"]).date()][2] += 1
    for path, _, _ in rejects:
        summary[pyref.pull_time(path).date()][3] += 1
    got = [
        (r.pull_date, r.n_files, r.n_quarantined, r.n_records, r.n_rejected)
        for r in file_jobs.ingest_summary(spark, data_dir).collect()
    ]
    assert_same(got, [(d, *v) for d, v in summary.items()], "ingest summary")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_users_within_five_percent(spark, folder):
    data_dir = _folder(folder)
    for approx, exact, period in (
        (report_jobs.approx_dau, metric_jobs.dau, "event_date"),
        (report_jobs.approx_mau, metric_jobs.mau, "event_month"),
    ):
        est = {r[period]: r.approx_users for r in approx(spark, data_dir).collect()}
        true = {r[period]: r.cnt for r in exact(spark, data_dir).collect()}
        assert est.keys() == true.keys()
        for key, cnt in true.items():
            assert abs(est[key] - cnt) <= 0.05 * cnt, (period, key, est[key], cnt)


def test_lateness_quantiles_within_one_percent_rank(spark):
    data_dir = _folder("sf0.01")
    rows = parsed_records(read_table(spark, data_dir, "pull_files")).where(F.col("reason").isNull())
    late = (F.unix_micros("pull_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    per_day = defaultdict(list)
    for r in rows.select(F.to_date("pull_time").alias("d"), late.alias("s")).collect():
        per_day[r.d].append(r.s)
    got = {r.pull_date: r for r in file_jobs.approx_lateness_quantiles(spark, data_dir).collect()}
    assert got.keys() == per_day.keys()
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n_records == n
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            # ranks the estimate may take: any position holding that value
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            slack = max(1, math.ceil(0.01 * n))
            assert lo - slack <= target <= hi + slack, (day, q, est, lo, hi, target)


def _accepted_with_devices(files):
    """(row, device digits) for every accepted record, read in plain Python."""
    out = []
    for path, body in files:
        if not path.endswith(".json") or pyref.pull_time(path) is None:
            continue
        status, records = pyref.classify(path, body)
        if status != "ok":
            continue
        for pairs in records:
            row, reason = pyref.record_row(path, pairs)
            if reason is None:
                raw = pyref.as_text(pyref.strip_keys(pairs).get("distinct_id")) or ""
                out.append((row, "".join(ch for ch in raw if ch in "0123456789")))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_id_truncation_collisions_match_python(spark, folder):
    data_dir = _folder(folder)
    devices, records = defaultdict(set), Counter()
    for row, device in _accepted_with_devices(_py_files(spark, data_dir)):
        devices[row["distinct_id"]].add(device)
        records[row["distinct_id"]] += 1
    expected = [(uid, len(d), records[uid]) for uid, d in devices.items() if len(d) >= 2]
    got = [(r.distinct_id, r.n_devices, r.n_records) for r in file_jobs.id_truncation_collisions(spark, data_dir).collect()]
    assert_same(got, expected, "collisions")


@pytest.mark.parametrize("folder", FOLDERS)
def test_dau_all_digits_matches_python(spark, folder):
    data_dir = _folder(folder)
    four, every = defaultdict(set), defaultdict(set)
    for row, device in _accepted_with_devices(_py_files(spark, data_dir)):
        day = row["event_time"].astimezone(timezone.utc).date()
        four[day].add(row["distinct_id"])
        every[day].add(int(device))
    expected = [(day, len(four[day]), len(every[day])) for day in four]
    got = [(r.event_date, r.cnt_4, r.cnt_all) for r in file_jobs.dau_all_digits(spark, data_dir).collect()]
    assert_same(got, expected, "dau on all digits")
    assert all(r[1] <= r[2] for r in got)
