"""Ranked search for passages: the documents that share the most telling terms with each query.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z lower-cased.
The index is a table with one row for each block of documents: the terms that occur in it and, for each, a
posting list of the documents holding it.  Blocks are searched on their own, in parallel, and the best
documents of all blocks are ranked together.

Within a block, every posting list of a query gets a sparse table, which names the posting with the greatest
impact of any range in constant time.  The sum of those maxima over the query's terms bounds the score of
every document in a range.  Ranges are taken best bound first and split at the document with the greatest
single impact, whose score is worked out exactly; a range whose bound is below the worst result kept so far
is never opened.  Documents of a block are ordered by their commonest term and length, so that
neighbours are alike and bounds are tight.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.staging import Staging, bound_batches
from shoal.llm.wordhash import text_buffer

BLOCK_DOCUMENTS = 4096
BLOCK_BYTES = 16 << 20
#: Query terms that are searched for at once; a longer list of queries is searched in several passes.
PASS_TERMS = 1_000_000
#: Ranges opened at once, so that numpy works on many.
OPENED = 128

#: A term, as a pattern over characters and as the bytes of lower-cased text with all others blanked.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 0x80 or chr(byte).isalnum() else 32 for byte in range(256)
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("doc_ids", T.ArrayType(T.LongType(), False)),
        T.StructField("lengths", T.ArrayType(T.IntegerType(), False)),
        T.StructField("terms", T.ArrayType(T.StringType(), False)),
        T.StructField("holders", T.ArrayType(T.IntegerType(), False)),
        T.StructField("places", T.ArrayType(T.IntegerType(), False)),
        T.StructField("counts", T.ArrayType(T.IntegerType(), False)),
    ]
)
_HITS = T.StructType([T.StructField(name, T.LongType(), False) for name in ("item_id", "doc_id", "score")])


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_TERM_BYTES).split()


class _Block:
    """Documents gathered until there are enough for one row of the index."""

    def __init__(self, most: int) -> None:
        self.most = most
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.common: list[int] = []
        self.distinct: list[int] = []
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.terms: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, text: bytes) -> None:
        terms = terms_of(text)
        if not terms:
            return
        held = Counter(terms)
        numbers = np.fromiter(map(self.numbers.__getitem__, held), dtype=np.int32, count=len(held))
        counts = np.fromiter(held.values(), dtype=np.int32, count=len(held))
        self.doc_ids.append(doc_id)
        self.lengths.append(len(terms))
        self.common.append(int(numbers[counts.argmax()]))
        self.distinct.append(len(held))
        self.terms.append(numbers)
        self.counts.append(counts)
        self.size += len(text)

    def full(self) -> bool:
        return len(self.doc_ids) >= self.most or self.size >= BLOCK_BYTES

    def row(self) -> pa.RecordBatch:
        """The block as one row: postings lie term by term, each list in the order of the block's documents."""
        lengths = np.array(self.lengths, dtype=np.int32)
        order = np.lexsort((lengths, self.common))
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        terms = np.concatenate(self.terms)
        places = np.repeat(place, self.distinct)
        postings = np.lexsort((places, terms))
        columns = [
            np.array(self.doc_ids, dtype=np.int64)[order],
            lengths[order],
            pa.array(list(self.numbers), pa.binary()).cast(pa.string()),
            np.bincount(terms).astype(np.int32),
            places[postings],
            np.concatenate(self.counts)[postings],
        ]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), pa.array(column)) for column in columns]
        return pa.RecordBatch.from_arrays(lists, names=INDEX_SCHEMA.names)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The search index of whole texts, one row for each block of documents.

    A text without terms, empty or null, is left out, and so is a row without an id.  Repeated rows are
    documents of their own.
    """
    most = BLOCK_DOCUMENTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(most)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for row, number in enumerate(batch.column(0).to_pylist()):
                block.add(number, data[offsets[row] : offsets[row + 1]].tobytes())
                if block.full():
                    yield block.row()
                    block = _Block(most)
        if block.doc_ids:
            yield block.row()

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    return chosen.mapInArrow(run, INDEX_SCHEMA)


class _Lists:
    """The posting lists of a block that queries ask for, end to end, with their sparse tables.

    Level ``k`` of ``peaks`` has, for every posting, the one with the greatest impact among it and the
    following ones, ``2**k`` in all.  Ranges never leave a list, so one table serves all lists.
    """

    def __init__(self, block: dict[str, np.ndarray], terms: list[str], weights: dict[str, int], documents: int, words: int) -> None:
        self.doc_ids = block["doc_ids"]
        ends = np.cumsum(block["holders"], dtype=np.int64)
        asked = [(number, term) for number, term in enumerate(terms) if term in weights]
        picked = np.array([number for number, _ in asked], dtype=np.int64)
        sizes = block["holders"][picked].astype(np.int64)
        self.start = np.concatenate([[0], np.cumsum(sizes)])
        self.row = {term: row for row, (_, term) in enumerate(asked)}
        at = np.repeat(ends[picked] - sizes - self.start[:-1], sizes) + np.arange(self.start[-1])
        self.places = block["places"][at]
        often = block["counts"][at].astype(np.int64)
        length = 50 + (50 * documents * block["lengths"].astype(np.int64)) // words
        weight = np.repeat(np.array([weights[term] for _, term in asked], dtype=np.int64), sizes)
        self.impacts = weight * (1_000_000_000 * often // (1000 * often + 20 * length[self.places]))
        self.peaks = self._peaks(int(sizes.max(initial=1)))

    def _peaks(self, longest: int) -> np.ndarray:
        peaks = np.tile(np.arange(len(self.places), dtype=np.int32), (longest.bit_length(), 1))
        for level in range(1, len(peaks)):
            half = 1 << (level - 1)
            near, far = peaks[level - 1, :-half], peaks[level - 1, half:]
            peaks[level, :-half] = np.where(self.impacts[far] > self.impacts[near], far, near)
        return peaks

    def before(self, terms: list[str]) -> np.ndarray | None:
        """For every document place and each of the terms found here, where the term's postings from there on begin."""
        rows = [self.row[term] for term in terms if term in self.row]
        if not rows:
            return None
        out = np.zeros((len(self.doc_ids) + 1, len(rows)), dtype=np.int32)
        for column, row in enumerate(rows):
            out[self.places[self.start[row] : self.start[row + 1]] + 1, column] = 1
        np.cumsum(out, axis=0, out=out)
        return out + self.start[rows].astype(np.int32)

    def bounds(self, before: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For ranges of document places, a score that none exceeds, and the document to split at."""
        first, last = before[low], before[high]
        size = last - first
        level = np.frexp(size)[1] - 1
        some = size > 0
        level[~some] = 0
        last_window = np.where(some, last - (1 << level), 0)
        near, far = self.peaks[level, np.where(some, first, 0)], self.peaks[level, last_window]
        peak = np.where(self.impacts[far] > self.impacts[near], far, near)
        impact = np.where(some, self.impacts[peak], -1)
        strongest = impact.argmax(axis=1)
        split = self.places[peak[np.arange(len(low)), strongest]]
        return np.maximum(impact, 0).sum(axis=1), split

    def scores(self, before: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The exact scores of documents."""
        at, after = before[places], before[places + 1]
        held = after > at
        return np.where(held, self.impacts[np.where(held, at, 0)], 0).sum(axis=1)


class _Best:
    """The ``k`` best results of one query so far: highest score first, then lowest id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.scores = np.zeros(0, dtype=np.int64)
        self.doc_ids = np.zeros(0, dtype=np.int64)

    def floor(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        enters = scores >= self.floor()
        if enters.any():
            scores = np.concatenate([self.scores, scores[enters]])
            doc_ids = np.concatenate([self.doc_ids, doc_ids[enters]])
            order = np.lexsort((doc_ids, -scores))[: self.k]
            self.scores, self.doc_ids = scores[order], doc_ids[order]


def _search(lists: _Lists, terms: list[str], best: _Best) -> None:
    """Open a block's document ranges from the best bound down, until none can hold a better result."""
    before = lists.before(terms)
    if before is None:
        return
    low, high = np.array([0]), np.array([len(lists.doc_ids)])
    bound, split = lists.bounds(before, low, high)
    while len(bound := bound[hopeful := bound >= best.floor()]):
        low, high, split = low[hopeful], high[hopeful], split[hopeful]
        order = np.argsort(-bound)
        now, later = order[:OPENED], order[OPENED:]
        best.add(lists.scores(before, split[now]), lists.doc_ids[split[now]])
        new_low, new_high = np.concatenate([low[now], split[now] + 1]), np.concatenate([split[now], high[now]])
        filled = new_low < new_high
        new_low, new_high = new_low[filled], new_high[filled]
        new_bound, new_split = lists.bounds(before, new_low, new_high)
        low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
        bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])


def _hits(index: DataFrame, queries: dict[int, list[str]], weights: dict[str, int], totals: tuple[int, int], k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item_id: _Best(k) for item_id in queries}
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in INDEX_SCHEMA.names if name != "terms"}
                lists = _Lists(block, batch.column("terms")[row].values.to_pylist(), weights, *totals)
                for item_id, terms in queries.items():
                    _search(lists, terms, best[item_id])
        for item_id, found in best.items():
            items = np.full(len(found.scores), item_id, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(found.doc_ids), pa.array(found.scores)], names=_HITS.names)

    return index.mapInArrow(run, _HITS)


def search(index: DataFrame, queries: DataFrame, k: int, staging: Staging) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of an index that match each query best.

    ``queries`` has the columns item_id and text.  A document scores, for each distinct term of the query that
    it holds, the term's weight (the rarer, the higher) times a factor that rises with the term's count and
    falls with the document's length.  All arithmetic is on whole numbers, so results don't depend on how
    documents are spread.  Equal scores are ranked by document id, and documents without a score are not
    returned.  Rows that share an item id are one query; a null id or a text without terms gives no results.

    Queries go to the tasks, about a million terms at a time.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = staging.keep(
        queries.where("item_id IS NOT NULL")
        .select(F.col("item_id").cast("long").alias("item_id"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
        .distinct(),
        "asked",
    )
    summed = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, length: total + length)
    totals = index.agg(F.sum(F.size("doc_ids")).alias("documents"), F.sum(summed).alias("words")).first()
    documents, words = totals.documents or 0, totals.words or 0
    lists = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("list")).select("list.terms", "list.holders")
    frequency = (
        lists.join(asked.select(F.col("term").alias("terms")).distinct(), "terms")
        .groupBy("terms")
        .agg(F.sum("holders").alias("holders"))
        .select(F.col("terms").alias("term"), F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("holders") + 1))).alias("weight"))
    )
    weighted = staging.keep(asked.join(frequency, "term"), "weighted")
    passes = 1 + weighted.count() // PASS_TERMS
    hits = None
    for turn in range(passes):
        part = weighted.where(F.pmod(F.hash("item_id"), F.lit(passes)) == turn).collect()
        terms: dict[int, list[str]] = defaultdict(list)
        for row in part:
            terms[row.item_id].append(row.term)
        found = _hits(index, dict(terms), {row.term: row.weight for row in part}, (documents, words), k)
        hits = hits.union(found) if hits else found
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def stored_index(docs: DataFrame, staging: Staging) -> DataFrame:
    """The index of whole documents as a table that tasks write and read one block at a time.

    A task's memory then depends on the size of a block, not on how many blocks its share of the documents fills.
    """
    bound_batches(docs.sparkSession)
    return staging.keep(build_index(docs), "index", large_rows=True)


def search_documents(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Index whole documents and return the ``k`` best for each query, see ``build_index`` and ``search``."""
    staging = Staging(docs.sparkSession, "search")
    return search(stored_index(docs, staging), queries, k, staging)
