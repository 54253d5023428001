"""Runs found in texts made up for the tests, against a reading that tries every period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from shoal.llm.periodic_runs import collapse_runs, runs_digest
from tests.llm.frames import documents


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period), period)
            at = max(at, start + 1)
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    gone = {word for start, length, period in runs for word in range(start + period, start + length)}
    return b" ".join(word for at, word in enumerate(words) if at not in gone)


def looping_text(seed: int) -> str:
    """Random words over a small or large vocabulary, with loops inside loops."""
    rng = random.Random(seed)
    size, kinds = rng.choice([26, 80, 300, 900]), rng.choice([1, 2, 3, 40, 5000])
    words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
    for _ in range(3):
        start = rng.randrange(size - 12)
        period = rng.randint(1, (size - start) // 3)
        inner = rng.randint(1, period)
        for at in range(start + inner, rng.randint(start + 3 * period, size)):
            words[at] = words[at - (period if at >= start + period else inner)]
    return rng.choice([" ", "\n", " \t\r\n"]).join(words)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(seed, looping_text(seed)) for seed in range(100, 400)]
    rows += [(900, "la " * 5000), (901, " ".join(map(str, [*range(4000)] * 3))), (902, "Ho ho " * 12), (903, "é é " * 30)]
    return documents(spark).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))


def test_runs_equal_those_of_every_period(texts):
    total = 0
    for row in collapse_runs(texts).collect():
        words = (row.text or "").encode().split()
        runs = every_run(words) if len(words) < 1000 else None
        found = [tuple(run) for run in row.runs]
        if runs is not None:
            assert found == runs
        assert row.collapsed.encode() == without_repeats(words, found)
        total += len(found)
        if row.doc_id == 900:
            assert found == [(0, 5000, 1)]
        if row.doc_id == 901:
            assert found == [(0, 12000, 4000)]
    assert total > 300


def test_digest_names_the_most_repeated_run(texts):
    full = {row.doc_id: row for row in collapse_runs(texts).where("doc_id <> 13").collect()}
    for row in runs_digest(texts).where("doc_id <> 13").collect():
        runs = [tuple(run) for run in full[row.doc_id].runs]
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None, None, None))
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(full[row.doc_id].collapsed.encode()).hexdigest()


def test_rows_and_columns_are_kept(spark):
    docs = documents(spark).withColumnRenamed("row", "runs")
    out = collapse_runs(docs)
    assert out.columns == [*(name for name in docs.columns if name != "runs"), "runs", "collapsed"]
    assert out.count() == docs.count()
    assert collapse_runs(documents(spark, empty=True)).count() == 0
    assert runs_digest(documents(spark, empty=True)).count() == 0
