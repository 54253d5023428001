"""Passages that repeat across documents, found through compact windows.

A text is the sequence of hashes of its five-word shingles.  Under one hash permutation, all passages
whose smallest hash is the same one form a compact window: it reaches from that hash to the nearest
smaller ones on both sides, like the span of a node in a Cartesian tree.  Two texts that share a
passage of the wanted length share the smallest hash of it, so windows are joined on that value, under
several permutations, wherever both reach far enough around it.  The texts behind such a match are
then compared directly.

A window's smallest hash may be a common phrase that earlier texts have in other surroundings.  So
windows whose value recurs also get keys for what stands around it: one for each whole passage in the
window, which only texts with that very passage share, and some for single neighbours of the value, which
survive edits elsewhere.  Under each key, a text is held only against the first text, by doc_id, that has
it, so a passage found in thousands of documents costs a few comparisons per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.staging import Staging
from shoal.llm.wordhash import Words, mix, run_hashes, shingles, text_buffer, word_slices

PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
PERMUTATIONS = 2
SIMILARITY = 0.8
KEYS_AT_ONCE = 100_000

_SALTS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64))


def _reach(values: np.ndarray, limit: int, strict: bool) -> np.ndarray:
    """How many of the ``limit`` values after each one are not smaller (or, if strict, are larger)."""
    steps = max(1, limit).bit_length()
    padded = np.concatenate([values, np.zeros(1 << steps, dtype=values.dtype)])
    lowest = [padded]
    for step in range(steps - 1):
        lowest.append(np.minimum(lowest[-1][: -(1 << step)], lowest[-1][1 << step :]))
    at = np.arange(1, len(values) + 1)
    for step in reversed(range(steps)):
        ahead = lowest[step][np.minimum(at, len(lowest[step]) - 1)]
        at += (ahead > values if strict else ahead >= values).astype(np.int64) << step
    return np.minimum(at - np.arange(len(values)) - 1, limit)


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that are the smallest of ``least`` values in a row, and how far each stays smallest.

    Zeros separate texts.  The reach to either side is counted up to ``least`` - 1.
    """
    after = _reach(values, least - 1, strict=False)
    before = _reach(values[::-1], least - 1, strict=True)[::-1]
    at = np.flatnonzero((before + after + 1 >= least) & (values > 0))
    return at, before[at], after[at]


def _separated(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of consecutive texts with a zero after each text, and each value's text."""
    values, bounds = shingles(words, SHINGLE_WORDS)
    text = np.repeat(np.arange(words.n_rows), np.diff(bounds) + 1)
    out = np.zeros(len(text), dtype=np.uint64)
    out[np.arange(len(values)) + np.repeat(np.arange(words.n_rows), np.diff(bounds))] = np.maximum(values, np.uint64(1))
    return out, text


class _Text(NamedTuple):
    """One text's shingle hashes, and where its words begin and end in its bytes."""

    values: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _texts(column: pa.Array) -> Iterator[_Text]:
    """Every text of a column; many are hashed at once."""
    _, offsets = text_buffer(column)
    for words in word_slices(column):
        values, bounds = shingles(words, SHINGLE_WORDS)
        values = np.maximum(values, np.uint64(1))
        for row in range(words.n_rows):
            mine = slice(words.bounds[row], words.bounds[row + 1])
            before = offsets[words.first_row + row] - offsets[words.first_row]
            yield _Text(values[bounds[row] : bounds[row + 1]], words.start[mine] - before, words.end[mine] - before)


def window_table(docs: DataFrame, passage_words: int) -> DataFrame:
    """(value, doc_id, word, before, after, turn) for every compact window of every text.

    ``word`` is where it is smallest, and ``turn`` numbers the permutation.
    """
    rows = docs.select("doc_id", "text")
    least = passage_words - SHINGLE_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text")):
                values, text = _separated(words)
                word = np.arange(len(text)) - np.searchsorted(text, text)
                for turn, salt in enumerate(_SALTS):
                    shuffled = np.where(values > 0, np.maximum(mix(values ^ salt), np.uint64(1)), np.uint64(0))
                    at, before, after = compact_windows(shuffled, least)
                    row = pa.array(text[at] + words.first_row)
                    counts = [pa.array(column.astype(np.int32)) for column in (word[at], before, after, np.full(len(at), turn))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shuffled[at].view(np.int64)), batch.column("doc_id").take(row), *counts], names=["value", "doc_id", "word", "before", "after", "turn"]
                    )

    value, *rest = T.StructType.fromDDL("value long, word int, before int, after int, turn int").fields
    return rows.mapInArrow(run, T.StructType([value, rows.schema["doc_id"], *rest]))


def _keys_around(values: np.ndarray, windows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys for what surrounds the smallest value of each window: key, word, and the first and last shingle it stands for.

    ``windows`` has a row of word, before, after and turn for each.  All permutations' windows hold the same
    passages, so only those of the first get keys for whole passages.
    """
    word, before, after, turn = windows[(windows[:, 0] - windows[:, 1] >= 0) & (windows[:, 0] + windows[:, 2] < len(values))].T
    whole = turn == 0
    n = (before + after + 2 - least)[whole]
    first = np.repeat((word - before)[whole] - np.cumsum(n) + n, n) + np.arange(n.sum())
    found = [(run_hashes(values, least)[first], np.repeat(word[whole], n), first, first + least - 1)] if len(first) else []
    # One side of a window reaches over half a passage, so at least one of these lies in it.
    for distance in {max(1, least // 6), max(1, least // 3), max(1, least // 2)}:
        for reach, step in ((before, -distance), (after, distance)):
            at = word[reach >= distance]
            key = mix(values[at] * np.uint64(3) + mix(values[at + step] + np.uint64(least + step)))
            found.append((key, at, np.minimum(at, at + step), np.maximum(at, at + step)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def surroundings(texts: DataFrame, passage_words: int) -> DataFrame:
    """(key, doc_id, word, first, last) for the listed ``windows`` of each text, as in ``_keys_around``."""
    least = passage_words - SHINGLE_WORDS + 1

    def batch_of(doc_ids: pa.Array, rows: list[int], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, *places = (np.concatenate(column) for column in zip(*found, strict=True))
        doc_id = doc_ids.take(pa.array(np.repeat(rows, [len(part[0]) for part in found])))
        columns = [pa.array(key.view(np.int64)), doc_id, *(pa.array(column.astype(np.int32)) for column in places)]
        return pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "word", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, doc_ids = batch.column("windows"), batch.column("doc_id")
            rows, found, size = [], [], 0
            for row, text in enumerate(_texts(batch.column("text"))):
                listed = np.stack([column.to_numpy() for column in windows[row].values.flatten()], axis=1).astype(np.int64)
                rows.append(row)
                found.append(_keys_around(text.values, listed, least))
                size += len(found[-1][0])
                if size > KEYS_AT_ONCE:
                    yield batch_of(doc_ids, rows, found)
                    rows, found, size = [], [], 0
            if rows:
                yield batch_of(doc_ids, rows, found)

    key, *rest = T.StructType.fromDDL("key long, word int, first int, last int").fields
    return texts.select("doc_id", "text", "windows").mapInArrow(run, T.StructType([key, texts.schema["doc_id"], *rest]))


def shared_spans(known: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Maximal runs of at least ``least`` shingles of which enough are known, from a mask of known ones.

    If u of a passage's shingles are changed, its similarity to the original is m / (m + 2u) for m
    unchanged ones, so runs are joined over gaps as long as that stays at ``SIMILARITY`` or above.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
    spans: list[list[int]] = []
    for start, stop in edges.reshape(-1, 2).tolist():
        spans.append([start, stop, stop - start])
        while len(spans) > 1:
            (start, _, same), (_, stop, more) = spans[-2:]
            changed = stop - start - same - more
            if same + more < SIMILARITY * (same + more + 2 * changed):
                break
            spans[-2:] = [[start, stop, same + more]]
    return [(start, stop) for start, stop, _ in spans if stop - start >= least]


def _longest(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that lie in no other."""
    kept: list[tuple[int, int]] = []
    for start, stop in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not kept or stop > kept[-1][1]:
            kept.append((start, stop))
    return kept


def common_spans(values: np.ndarray, source: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Passages of a text, as ranges of its shingles, that a source has too, in the same order.

    Shingles that are all known to the source may still stand in other places there.  So each passage hangs on
    a stretch that the source has word for word, and others count only where the source has them about as far
    from that stretch.  At 80% likeness, every passage has such a stretch of 16 shingles: an edit changes at
    least four, and eight times as many must be unchanged.
    """
    if not len(source):
        return []
    # One number for each shingle and place of the source, far enough apart that neighbours are the same shingle.
    drift = least // 4
    width = len(source) + 2 * drift + 1
    order = np.argsort(source, kind="stable")
    ranked = source[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    places = (np.cumsum(fresh) - 1) * width + order
    names = ranked[fresh]
    rank = np.minimum(np.searchsorted(names, values), len(names) - 1)
    known = names[rank] == values
    rough = shared_spans(known, least)
    size = max(1, min(16, (least - SHINGLE_WORDS) // 2))
    if not rough or len(source) < size:
        return []
    theirs, ours = run_hashes(source, size), run_hashes(values, size)
    order = np.argsort(theirs, kind="stable")
    place = np.minimum(np.searchsorted(theirs[order], ours), len(order) - 1)
    at = np.flatnonzero(theirs[order[place]] == ours)
    shift = order[place[at]] - at
    found: set[tuple[int, int]] = set()
    for start, stop in rough:
        here = slice(*np.searchsorted(at, [start, stop - size + 1]))
        borders = np.flatnonzero(np.abs(np.diff(shift[here])) > drift) + 1
        for anchors, shifts in zip(np.split(at[here], borders), np.split(shift[here], borders), strict=True):
            if len(anchors):
                word = np.arange(start, stop)
                nearest = shifts[np.maximum(np.searchsorted(anchors, word, side="right") - 1, 0)]
                wanted = rank[start:stop] * width + np.clip(word + nearest, 0, len(source) - 1)
                after = np.searchsorted(places, wanted)
                gap = np.minimum(
                    np.abs(places[np.minimum(after, len(places) - 1)] - wanted), np.abs(wanted - places[np.maximum(after - 1, 0)])
                )
                found.update((start + first, start + last) for first, last in shared_spans(known[start:stop] & (gap <= drift), least))
    return _longest(found)


def _compare(pairs: DataFrame, passage_words: int) -> DataFrame:
    """(text_key, source_key, first_word, n_words, first_byte, end_byte) of passages that the source has too."""
    least = passage_words - SHINGLE_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            both = zip(_texts(batch.column("text")), _texts(batch.column("source_text")), strict=True)
            for row, (text, source) in enumerate(both):
                for start, stop in common_spans(text.values, source.values, least) if len(text.start) >= passage_words else []:
                    last = stop + SHINGLE_WORDS - 2
                    found.append((row, start, last - start + 1, int(text.start[start]), int(text.end[last])))
            row, *columns = np.array(found, dtype=np.int64).reshape(-1, 5).T
            keys = [batch.column(name).take(pa.array(row)) for name in ("text_key", "source_key")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], names=["text_key", "source_key", "first_word", "n_words", "first_byte", "end_byte"])

    return pairs.mapInArrow(run, "text_key long, source_key long, first_word long, n_words long, first_byte long, end_byte long")


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every passage of a document that an earlier document has too: one row per passage and earlier text.

    Columns: doc_id, text_key, source_id (the earlier document), first_word and n_words, first_byte and
    end_byte of the passage in the UTF-8 text.  A passage has at least ``passage_words`` words and is at
    least 80% alike in five-word shingles, which stand in the same order; case is ignored.  Earlier means a smaller doc_id, so the first
    occurrence never appears.  Null, empty and shorter texts have no passages, and rows without a doc_id
    are not compared.  Passages of one document may overlap if they have different sources.
    """
    staging = Staging(docs.sparkSession, "passages")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    least = passage_words - SHINGLE_WORDS + 1
    windows = staging.keep(window_table(docs, passage_words), "windows")
    firsts = windows.groupBy("value").agg(F.min(F.struct("doc_id", "before", "after")).alias("source"), F.max("doc_id").alias("last")).where("source.doc_id < last")
    around = F.least("before", "source.before") + F.least("after", "source.after") + 1
    firsts = staging.keep(firsts.select("value", "source"), "firsts")
    recurring = windows.join(firsts, "value")
    by_value = recurring.where((F.col("doc_id") > F.col("source.doc_id")) & (around >= least))
    by_value = by_value.select("doc_id", F.col("source.doc_id").alias("source_id"), "word", F.col("word").alias("first"), F.col("word").alias("last"))
    by_value = staging.keep(by_value, "by-value")

    # Copies of a text are compared once, as the first of them.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    groups = staging.keep(texts.groupBy("text_key").agg(F.min("doc_id").alias("lowest_id"), F.count("*").alias("n")), "groups")
    own, source = (groups.select(F.col("lowest_id").alias(name), F.col("text_key").alias(key)) for name, key in (("doc_id", "text_key"), ("source_id", "source_key")))

    listed = recurring.groupBy("doc_id").agg(F.collect_list(F.struct("word", "before", "after", "turn")).alias("windows")).join(own, "doc_id")
    keys = staging.keep(surroundings(docs.withColumn("text_key", F.xxhash64("text")).join(listed, ["doc_id", "text_key"]), passage_words), "keys", compression="zstd")
    staging.drop("windows", "firsts")
    holders = keys.groupBy("key").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")).where("source_id < last_id").drop("last_id")
    # Written first, so that the join may split the rows of a key that many texts have.
    holders = staging.keep(holders, "holders")
    by_key = keys.join(holders, "key").where("doc_id > source_id").groupBy("doc_id", "source_id", "word").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    matched = by_value.union(by_key).join(own, "doc_id").join(source, "source_id")
    matched = staging.keep(matched.select("text_key", "source_key", "first", "last").where("text_key <> source_key"), "matched")
    staging.drop("keys", "holders", "by-value")
    wanted = matched.select("text_key").union(matched.select("source_key")).union(groups.where("n > 1").select("text_key")).distinct().join(groups, "text_key")
    bodies = docs.withColumn("text_key", F.xxhash64("text")).join(wanted.select("text_key", F.col("lowest_id").alias("doc_id")), ["text_key", "doc_id"])
    bodies = staging.keep(bodies.select("text_key", "text").where("text IS NOT NULL"), "bodies")

    def with_texts(pairs: DataFrame) -> DataFrame:
        both = pairs.join(bodies, "text_key").join(bodies.select(F.col("text_key").alias("source_key"), F.col("text").alias("source_text")), "source_key")
        return both.select("text_key", "source_key", "text", "source_text")

    # First comes the source with the most windows in common.  Others follow for whatever it leaves open.
    best = matched.groupBy("text_key", "source_key").agg(F.count("*").alias("n")).groupBy("text_key").agg(F.max(F.struct("n", "source_key")).alias("best"))
    spans = staging.keep(_compare(with_texts(best.select("text_key", "best.source_key")), passage_words), "first-spans")
    covered = spans.select("text_key", "first_word", (F.col("first_word") + F.col("n_words") - SHINGLE_WORDS).alias("last_shingle"))
    inside = (F.col("first") >= F.col("first_word")) & (F.col("last") <= F.col("last_shingle"))
    still_open = matched.join(covered, (matched.text_key == covered.text_key) & inside, "left_anti")
    tried = best.select("text_key", "best.source_key")
    rest = still_open.select("text_key", "source_key").distinct().join(tried, ["text_key", "source_key"], "left_anti")
    # A text with copies is compared with itself, which marks all of it in every copy but the first.
    copied = bodies.join(groups.where("n > 1").select("text_key"), "text_key").select(
        "text_key", F.col("text_key").alias("source_key"), "text", F.col("text").alias("source_text")
    )
    spans = spans.union(staging.keep(_compare(with_texts(rest).union(copied), passage_words), "more-spans"))
    named = spans.join(groups.select(F.col("text_key").alias("source_key"), F.col("lowest_id").alias("source_id")), "source_key")
    return texts.join(named, "text_key").where("source_id < doc_id").select(
        "doc_id", "text_key", "source_id", "first_word", "n_words", "first_byte", "end_byte"
    )


def without_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents with every repeated passage cut from all but its first document.

    Columns and rows stay as they are; only ``text`` changes, and a text that is nothing but repeats
    becomes empty.
    """
    spans = repeated_passages(docs, passage_words).distinct().groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first_byte", "end_byte")).alias("spans"))
    spans = spans.select(F.struct("doc_id", "text_key").alias("cut_key"), "spans")
    row = F.struct(*docs.columns).alias("row")
    joined = docs.select(row, F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("cut_key")).join(spans, "cut_key", "left").select("row", "spans", F.col("row.text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                if spans:
                    data, at, kept = text.encode(), 0, []
                    for span in sorted(spans, key=lambda span: (span["first_byte"], span["end_byte"])):
                        kept.append(data[at : max(at, span["first_byte"])])
                        at = max(at, span["end_byte"])
                    text = b"".join([*kept, data[at:]]).decode().strip()
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    cut = joined.mapInArrow(run, T.StructType([joined.schema["row"], T.StructField("text", T.StringType())]))
    return cut.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
