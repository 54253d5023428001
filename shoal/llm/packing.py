"""Packing of tokenised documents into training sequences of a fixed capacity.

Only how many pieces have each length matters for packing, and there are at most ``capacity`` lengths,
so the plan is made from that histogram: take the longest piece, look up one, two or three lengths that
fill its gap exactly, and use the combination as often as the counts allow; where nothing fits exactly,
the longest piece that fits goes in first.  Spark then hands every piece its place in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.piece_model import text_groups
from shoal.llm.staging import Staging
from shoal.llm.word_bpe import shipped_encoder

CAPACITY = 2048
END_OF_DOCUMENT = 0


class Pattern(NamedTuple):
    """``count`` sequences, each holding pieces of these lengths in this order."""

    count: int
    lengths: tuple[int, ...]


class _Lengths:
    """Available piece lengths, with an index of the sums that two of them make."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()
        there = (counts > 0).astype(float)
        self.pairs = np.rint(np.convolve(there, there)).astype(np.int64)

    def use(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
            if self.left[length] == 0:
                there = np.flatnonzero(self.left)
                self.pairs[there + length] -= 2
                self.pairs[2 * length] -= 1

    def exact(self, gap: int, taken: list[int]) -> list[int] | None:
        """One, two or three available lengths that add up to ``gap``, the longest first."""
        left = self.left.copy()
        np.subtract.at(left, taken, 1)
        if left[gap] > 0:
            return [gap]
        if self.pairs[gap] > 0 and (pair := self._pair(left, gap)):
            return pair
        for first in np.flatnonzero((left[1:gap] > 0) & (self.pairs[gap - 1 : 0 : -1] > 0))[::-1] + 1:
            left[first] -= 1
            if pair := self._pair(left, gap - int(first)):
                return [int(first), *pair]
            left[first] += 1
        return None

    @staticmethod
    def _pair(left: np.ndarray, total: int) -> list[int] | None:
        short = np.arange(1, total // 2 + 1)
        fits = short[(left[short] > (2 * short == total)) & (left[total - short] > 0)]
        return [total - int(fits[0]), int(fits[0])] if len(fits) else None


def plan_sequences(counts: np.ndarray) -> list[Pattern]:
    """Patterns that use every piece once; ``counts[n]`` says how many pieces have length n."""
    capacity = len(counts) - 1
    lengths = _Lengths(counts)
    plan = []
    for longest in range(capacity, 0, -1):
        while lengths.left[longest] > 0:
            taken, gap = [longest], capacity - longest
            while gap > 0:
                if found := lengths.exact(gap, taken):
                    taken += found
                    break
                left = lengths.left[: gap + 1].copy()
                np.subtract.at(left, [n for n in taken if n <= gap], 1)
                fitting = np.flatnonzero(left > 0)
                if not len(fitting):
                    break
                taken.append(int(fitting[-1]))
                gap -= taken[-1]
            taken.sort(reverse=True)
            used, often = np.unique(taken, return_counts=True)
            pattern = Pattern(int((lengths.left[used] // often).min()), tuple(taken))
            lengths.use(pattern.lengths, pattern.count)
            plan.append(pattern)
    return plan


class _Places:
    """Finds the sequence and offset of the n-th piece of a length."""

    def __init__(self, plan: list[Pattern]) -> None:
        used: dict[int, int] = {}
        rows, sequence = [], 0
        for pattern in plan:
            offset = 0
            for length in dict.fromkeys(pattern.lengths):
                often = pattern.lengths.count(length)
                rows.append((length, used.get(length, 0), often, sequence, offset))
                used[length] = used.get(length, 0) + often * pattern.count
                offset += often * length
            sequence += pattern.count
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self._keys = table[:, 0] << 48 | table[:, 1]
        self._first, self._often, self._sequence, self._offset = table[:, 1:].T

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self._keys, length << 48 | nth, side="right") - 1
        step, slot = np.divmod(nth - self._first[row], self._often[row])
        return self._sequence[row] + step, self._offset[row] + slot * length


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pieces of each length in the order a task meets them."""
    seen = np.zeros(1, dtype=np.int64)
    chunk = TaskContext.get().partitionId()
    for batch in batches:
        length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
        if not len(length):
            continue
        seen = np.pad(seen, (0, max(0, length.max() + 1 - len(seen))))
        order = np.argsort(length, kind="stable")
        in_order = length[order]
        nth = np.empty(len(length), dtype=np.int64)
        nth[order] = np.arange(len(length)) - np.searchsorted(in_order, in_order) + seen[in_order]
        seen += np.bincount(length, minlength=len(seen))
        yield pa.RecordBatch.from_arrays(
            [batch.column("piece_row"), batch.column("length"), pa.array(np.full(len(length), chunk)), pa.array(nth)],
            names=["piece_row", "length", "chunk", "nth"],
        )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie next to each other from offset 0, and together they never exceed the
    capacity.  All input columns are kept, except that columns already named like the two results are
    replaced.  An empty table stays empty.  Pieces of equal length are interchangeable; repeated rows
    each get a place of their own.
    """
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*kept).alias("piece_row"), F.col("length").cast("long").alias("length"))
    schema = rows.selectExpr("piece_row", "length", "0L AS chunk", "0L AS nth").schema
    staging = Staging(pieces.sparkSession, "packing")
    numbered = staging.keep(rows.mapInArrow(_number, schema), "numbered")
    # A row for each length in each task's output, in place of a sort of all pieces.
    chunks = staging.keep(numbered.groupBy("length", "chunk").agg(F.count("*").alias("n")), "chunks")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in chunks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        if not 1 <= row.length <= capacity:
            raise ValueError(f"a piece has length {row.length}; 1 to {capacity} can be packed")
        counts[row.length] = row.n
    places = _Places(plan_sequences(counts))
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select("length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = numbered.join(before, ["length", "chunk"]).select("piece_row", "length", (F.col("before") + F.col("nth")).alias("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(*(batch.column(name).to_numpy() for name in ("length", "nth")))
            yield pa.RecordBatch.from_arrays([batch.column("piece_row"), pa.array(sequence), pa.array(offset)], names=["piece_row", "sequence_id", "offset"])

    placed = ranked.mapInArrow(place, ranked.selectExpr("piece_row", "nth AS sequence_id", "nth AS offset").schema)
    return placed.select("piece_row.*", "sequence_id", "offset")


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of whole documents: doc_id, piece, start, length and packed ``token_ids``.

    A document is its ids followed by the end mark; a null text counts as empty, so it is the mark
    alone.  Only documents longer than ``capacity`` are cut.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    file_name = tokenizer_path.rsplit("/", 1)[-1]
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shipped_encoder(file_name)
        for batch in batches:
            for first, texts in text_groups(batch.column("text")):
                rows, starts, parts = [], [], []
                for row, ids in enumerate(encoder.encode(texts), first):
                    ids += end
                    for start in range(0, len(ids), width):
                        rows.append(row)
                        starts.append(start // 4)
                        parts.append(ids[start : start + width])
                start = np.array(starts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows)),
                        pa.array((start // capacity).astype(np.int32)),
                        pa.array(start),
                        pa.array(np.array([len(part) // 4 for part in parts], dtype=np.int64)),
                        pa.array(parts, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "token_ids"],
                )

    columns = docs.select("doc_id", "text")
    schema = columns.selectExpr("doc_id", "0 AS piece", "0L AS start", "0L AS length", "X'' AS token_ids").schema
    return columns.mapInArrow(cut, schema)


def packing_digests(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each document's pieces lie, with a CRC-32 of each piece's packed ids instead of the ids."""
    pieces = cut_documents(docs, tokenizer_path, capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), capacity)
