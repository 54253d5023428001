"""Stretches of a text that repeat themselves three times or more, such as looping generated text.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the same) that is at least
``3 * q`` words long and that no neighbouring word extends.  Comparing every pair of positions would cost
the square of a text's length, so periods are proposed by a string synchronising set at each scale:

- Every position gets a hash of the next ``c`` words, its context.  A position is selected if, among the
  contexts of the next few positions, the smallest is the first or the last.  That depends on the words
  alone, so a stretch that occurs again has the same positions selected in both places.
- In a run whose period is in a scale's range, contexts are unique within a period and a selected position
  has its context again exactly one period on.  Selected positions next to each other with equal contexts
  therefore propose that period, and comparing words around them gives the run's exact ends.
- Where a text loops over a few words, contexts no longer tell positions apart.  These highly periodic
  regions are found on their own, by comparing the text with itself shifted by 1 to 8 words.

No run is missed but for a collision of 64-bit hashes, and none is reported without comparing its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.wordhash import mix, slices, text_buffer

LEAST_WORDS = 24
LEAST_REPEATS = 3
SHORT_PERIOD = LEAST_WORDS // LEAST_REPEATS

RUNS_TYPE = T.ArrayType(
    T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False
)
_ARROW_RUNS = pa.list_(pa.field("element", pa.struct([pa.field(f, pa.int64(), False) for f in ("start", "length", "period")]), False))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of contexts made of two neighbouring shorter ones."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every unbroken stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _proposals(context: np.ndarray, length: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions whose context of ``length`` words comes again ``below + 1`` to ``length`` words on."""
    reach = length // 6
    if len(context) <= reach:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    smallest = _window_minimum(context, reach + 1)
    chosen = np.flatnonzero((context[: len(smallest)] == smallest) | (context[reach:] == smallest))
    chosen = chosen[np.argsort(context[chosen], kind="stable")]
    gap = np.diff(chosen)
    again = (context[chosen[1:]] == context[chosen[:-1]]) & (gap > below) & (gap <= length)
    return chosen[:-1][again], gap[again]


def _same_ahead(words: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal the word one period later."""
    start, step = at, 64
    while start + period < len(words):
        stop = min(start + step, len(words) - period)
        differ = np.flatnonzero(words[start:stop] != words[start + period : stop + period])
        if len(differ):
            return start + int(differ[0]) - at
        start, step = stop, 2 * step
    return start - at


def _same_behind(words: np.ndarray, at: int, period: int) -> int:
    """How many words before ``at`` equal the word one period later."""
    stop, step = at, 64
    while stop > 0:
        start = max(0, stop - step)
        differ = np.flatnonzero(words[start:stop] != words[start + period : stop + period])
        if len(differ):
            return at - start - int(differ[-1]) - 1
        stop, step = start, 2 * step
    return at


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """(start, end, period) of every run, ordered by start, then period.

    ``words`` holds one number for each word of several texts, longest text first, each text followed by a
    number that occurs nowhere else; ``lengths`` has the texts' word counts in that order.
    """
    found: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, period: int) -> None:
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
            found[start, end] = min(period, found.get((start, end), period))

    for period in range(1, SHORT_PERIOD + 1):
        start, end = _stretches(words[period:] == words[:-period])
        for run in np.flatnonzero(end - start + period >= LEAST_WORDS):
            add(int(start[run]), int(end[run]) + period, period)

    ends = np.cumsum(lengths + 1)
    single = mix(words.astype(np.uint64))
    pair = _joined(single[:-1], single[1:])
    half = _joined(pair[:-2], pair[2:])
    full = _joined(half[:-4], half[4:])
    places, periods = [], []
    below, size = SHORT_PERIOD, 8
    while (texts := int(np.searchsorted(-lengths, -LEAST_REPEATS * (below + 1), side="right"))) > 0:
        last = int(ends[texts - 1])
        half, full = half[: last - size // 2 + 1], full[: last - size + 1]
        for length, context in (
            (size + size // 2, _joined(full[: -size // 2], half[size:])),
            (2 * size, _joined(full[:-size], full[size:])),
        ):
            place, period = _proposals(context, length, below)
            places.append(place)
            periods.append(period)
            below = length
        half, full, size = full, context, 2 * size
    if places:
        place, period = np.concatenate(places), np.concatenate(periods)
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        first = np.ones(len(place), dtype=bool)
        first[1:] = (period[1:] != period[:-1]) | (np.diff(place) > period[1:])
        for at, step in zip(place[first].tolist(), period[first].tolist(), strict=True):
            add(at - _same_behind(words, at, step), at + _same_ahead(words, at, step) + step, step)
    rows = sorted((start, period, end) for (start, end), period in found.items())
    return np.array([(start, end, period) for start, period, end in rows], dtype=np.int64).reshape(-1, 3)


def _judge(texts: list[bytes]) -> tuple[list[list[dict[str, int]]], list[bytes]]:
    """Every text's runs, and its words without the repeats, joined by single spaces."""
    number = defaultdict(count().__next__)
    split = [text.split() for text in texts]
    lengths = np.array([len(words) for words in split], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    numbered: list[int] = []
    for rank, text in enumerate(order):
        numbered += map(number.__getitem__, split[text])
        numbered.append(-1 - rank)
    starts = np.concatenate([[0], np.cumsum(lengths[order] + 1)])
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    for start, end, period in find_runs(np.array(numbered, dtype=np.int64), lengths[order]).tolist():
        rank = int(np.searchsorted(starts, start, side="right")) - 1
        text, start, end = int(order[rank]), start - int(starts[rank]), end - int(starts[rank])
        runs[text].append({"start": start, "length": end - start, "period": period})
        dropped.setdefault(text, np.zeros(len(split[text]), dtype=bool))[start + period : end] = True
    for text, gone in dropped.items():
        split[text] = [split[text][word] for word in np.flatnonzero(~gone)]
    return runs, [b" ".join(words) for words in split]


def collapse_runs(df: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add each text's runs and the text with only the first period of every run.

    Words are what lies between ASCII white space, compared byte for byte.  ``runs`` holds the first word's
    number (from 0), the length and the period in words, ordered by start, then period.  ``collapsed`` has
    the words that stay, joined by single spaces; a word stays unless it lies in a run beyond its first period.

    Every row is judged by itself, so repeated rows and null ids are kept as they are.  A null or empty text
    has no runs and collapses to an empty string.  Columns already named like the new ones are replaced.
    """
    others = [field for field in df.schema.fields if field.name not in (runs, collapsed)]
    schema = T.StructType([*others, T.StructField(runs, RUNS_TYPE, False), T.StructField(collapsed, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(text))
            for row, stop in slices(offsets):
                found, kept = _judge([data[offsets[i] : offsets[i + 1]].tobytes() for i in range(row, stop)])
                part = batch.slice(row, stop - row)
                columns = [part.column(field.name) for field in others]
                kept_column = pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _ARROW_RUNS), kept_column], names=schema.names)

    return df.mapInArrow(run, schema)


def runs_digest(df: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the run that repeats most often, and digests of all of them.

    The most repeated run has the greatest length in periods; the earliest and then the shortest period wins
    a tie.  Documents without a run have nulls there.
    """
    ranked = F.transform(
        "runs",
        lambda run: F.struct(
            (run.length / run.period).alias("repeats"), (-run.start).alias("before"), (-run.period).alias("short"), run.length.alias("length")
        ),
    )
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (
        collapse_runs(df.select("doc_id", "text"))
        .withColumn("best", F.array_max(ranked))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("best.before")).alias("start"),
            "best.length",
            (-F.col("best.short")).alias("period"),
            F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
            F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
