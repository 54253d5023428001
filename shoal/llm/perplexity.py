"""A quality filter by the perplexity of texts under a language model of trusted documents.

The model is an interpolated modified Kneser-Ney model over pairs of words.  Its vocabulary is the most
frequent words of the trusted text; all others are one class that shares its chance among them.  Word pairs
are counted in shards, by a hash of the pair, and documents send theirs to the shards that hold the counts.
Each shard answers with sums per document, so neither the counts nor the texts are ever in one place.

The logarithm of a pair's chance is that of an unseen pair, which needs only figures of its two words, and
what the pair gains if it was seen.  Only the gains are looked up in the shards.  A document stays if its
perplexity is no higher than nearly all trusted documents of its language have.  Some trusted documents are
left out of the model to set that limit, since a model knows the pairs of the texts it was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.staging import Staging, bound_batches
from shoal.llm.wordhash import Words, mix, text_buffer, word_slices

TRUSTED_SHARE = 0.99  # of a language's trusted documents, the share that stays
LEAST_WORDS = 20  # the perplexity of a shorter text is too much a matter of chance to set a limit
RARE = 65_535  # the class of words outside the vocabulary; 0 stands before a text's first word
LEAST_SHARDS = 32
SHARD_CHARS = 1 << 26  # characters of text whose word pairs one shard takes

_STATS = ("contexts", "total", "types", "ones", "twos", "threes", "fours")
_COUNTS = "shard int, pairs binary, counts binary"


class Vocabulary(NamedTuple):
    """Hashes of the known words in ascending order, and how many other words the trusted text has."""

    hashes: np.ndarray
    n_rare: int

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words: from 1 for known ones, else ``RARE``."""
        if not len(self.hashes):
            return np.full(len(hashes), RARE, dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, RARE).astype(np.uint32)


class WordModel(NamedTuple):
    """What the model knows of single words: chances without context, and what each context leaves for unseen words."""

    chance: np.ndarray
    left: np.ndarray
    total: np.ndarray
    discounts: np.ndarray
    n_rare: int

    def gains(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """By how much seen pairs are likelier than unseen pairs of the same words, as logarithms."""
        before, word = pairs >> np.uint32(16), pairs & np.uint32(RARE)
        seen = (counts - self.discounts[np.minimum(counts, 3)]) / self.total[before]
        seen = np.where(word == RARE, seen / max(self.n_rare, 1), seen)
        return np.log1p(seen / (self.left[before] * self.chance[word]))


def cased_words(column: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of every text of a column, and hashes in which a word with a capital A-Z at its start is another word."""
    data, offsets = text_buffer(column)
    for words in word_slices(column):
        first = data[offsets[words.first_row] + words.start]
        yield words, np.where((first >= ord("A")) & (first <= ord("Z")), ~words.hashes, words.hashes)


def word_pairs(column: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each word of a column's texts with the word before it, as one number, and its text's row."""
    pairs, rows = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for words, hashes in cased_words(column):
        ids = vocabulary.ids(hashes)
        before = np.zeros_like(ids)
        before[1:] = ids[:-1]
        before[words.bounds[:-1][words.counts() > 0]] = 0
        pairs.append(before << np.uint32(16) | ids)
        rows.append(words.first_row + np.repeat(np.arange(words.n_rows), words.counts()))
    return np.concatenate(pairs), np.concatenate(rows)


def by_shard(pairs: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings the pairs of each shard together, and where each shard's begin in it."""
    shard = (mix(pairs.astype(np.uint64)) % np.uint64(n_shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(n_shards + 1))


def learn_vocabulary(texts: DataFrame, staging: Staging) -> Vocabulary:
    """The most frequent words of a column of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes for _, hashes in cased_words(batch.column(0))]
            words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    counted = staging.keep(texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    known = counted.orderBy(F.desc("n"), "word").limit(RARE - 1).select("word").toArrow().column("word").to_numpy()
    return Vocabulary(np.sort(known.view(np.uint64)), counted.count() - len(known))


def count_pairs(texts: DataFrame, vocabulary: Vocabulary, n_shards: int) -> DataFrame:
    """How often each word pair occurs in a column of texts: one row per shard, with its pairs in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = np.unique(word_pairs(batch.column(0), vocabulary)[0], return_counts=True)
            order, cuts = by_shard(pairs, n_shards)
            pairs, counts = pairs[order], counts[order].astype(np.int64)
            shards = np.flatnonzero(np.diff(cuts))
            parts = [[values[cuts[k] : cuts[k + 1]].tobytes() for k in shards] for values in (pairs, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards, pa.int32()), *(pa.array(part, pa.binary()) for part in parts)], names=["shard", "pairs", "counts"]
            )

    def merge(table: pa.Table) -> pa.Table:
        pairs, counts = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in (("pairs", np.uint32), ("counts", np.int64)))
        own, place = np.unique(pairs, return_inverse=True)
        sums = np.bincount(place, weights=counts).astype(np.int64)
        return pa.table({"shard": table.column("shard").slice(0, 1), "pairs": pa.array([own.tobytes()], pa.binary()), "counts": pa.array([sums.tobytes()], pa.binary())})

    return texts.mapInArrow(run, _COUNTS).groupBy("shard").applyInArrow(merge, _COUNTS)


def _discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more for unseen cases."""
    seen = (ones, twos, threes, fours)
    rate = ones / max(ones + 2 * twos, 1)
    return np.array([0, *(min(max(k - (k + 1) * rate * seen[k] / max(seen[k - 1], 1), 0.1), k - 0.1) for k in (1, 2, 3))])


def kneser_ney(counted: DataFrame, n_rare: int) -> WordModel:
    """The figures of single words, from the pair counts of all shards.

    A word's chance without context follows from the number of words it comes after, not from how often it occurs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                pairs, counts = np.frombuffer(pairs, np.uint32), np.frombuffer(counts, np.int64)
                before = pairs >> np.uint32(16)
                size = RARE + 1
                sums = [np.bincount(pairs & np.uint32(RARE), minlength=size), np.bincount(before, weights=counts, minlength=size).astype(np.int64)]
                sums += [np.bincount(before[chosen], minlength=size) for chosen in (counts > 0, counts == 1, counts == 2, counts == 3, counts == 4)]
                used = np.flatnonzero(sums[0] + sums[1])
                yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(part[used]) for part in sums)], names=["word", *_STATS])

    schema = "word long, " + ", ".join(f"{name} long" for name in _STATS)
    # At most one row per word of the vocabulary.
    sums = counted.mapInArrow(run, schema).groupBy("word").agg(*(F.sum(name).alias(name) for name in _STATS)).toArrow()
    stats = {name: np.zeros(RARE + 1, dtype=np.int64) for name in _STATS}
    for name in _STATS:
        stats[name][sums.column("word").to_numpy()] = sums.column(name).to_numpy()

    contexts = stats["contexts"]
    taken = _discounts(*(int((contexts[:RARE] == k).sum()) for k in range(1, 5)))[np.minimum(contexts, 3)]
    taken[RARE] = 0
    shared = max(taken.sum(), 1) / (np.count_nonzero(contexts[:RARE]) + n_rare + 1)
    own = (contexts - taken).astype(float)
    own[RARE] /= max(n_rare, 1)
    chance = (own + shared) / max(contexts.sum(), 1)

    discounts = _discounts(*(int(stats[name].sum()) for name in ("ones", "twos", "threes", "fours")))
    more = stats["types"] - stats["ones"] - stats["twos"]
    left = discounts[1] * stats["ones"] + discounts[2] * stats["twos"] + discounts[3] * more
    total = np.maximum(stats["total"], 1)
    return WordModel(chance, np.where(stats["total"] > 0, left / total, 1.0), total, discounts, n_rare)


def score_perplexity(docs: DataFrame, vocabulary: Vocabulary, model: WordModel, counted: DataFrame, n_shards: int) -> DataFrame:
    """doc_id, lang, n_words and ``perplexity`` per word of every document; null for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    fields = [docs.schema["doc_id"], docs.schema["lang"]]
    about = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("unseen", T.DoubleType())])
    asked = T.StructType().add("batch", "long").add("shard", "integer").add("pairs", "binary").add("rows", "binary").add("docs", T.ArrayType(about))
    answered = T.StructType().add("batch", "long").add("rows", "binary").add("gains", "binary").add("docs", T.ArrayType(about))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A batch's word pairs for each shard, and one row with its documents and their scores if no pair was seen."""
        vocabulary, model = shared.value
        chance, left = np.log(model.chance), np.log(model.left)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            pairs, rows = word_pairs(batch.column("text"), vocabulary)
            unseen = np.bincount(rows, weights=left[pairs >> np.uint32(16)] + chance[pairs & np.uint32(RARE)], minlength=len(batch))
            own = [batch.column("doc_id"), batch.column("lang"), pa.array(np.bincount(rows, minlength=len(batch))), pa.array(unseen)]
            docs = pa.StructArray.from_arrays(own, names=about.names)
            order, cuts = by_shard(pairs, n_shards)
            pairs, rows = pairs[order], rows[order].astype(np.uint32)
            shards = np.flatnonzero(np.diff(cuts))
            parts = [[values[cuts[k] : cuts[k + 1]].tobytes() for k in shards] + [b""] for values in (pairs, rows)]
            ends = np.zeros(len(shards) + 2, dtype=np.int32)
            ends[-1] = len(docs)
            columns = [
                pa.array(np.full(len(shards) + 1, number)),
                pa.array([*shards, number % n_shards], pa.int32()),
                *(pa.array(part, pa.binary()) for part in parts),
                pa.ListArray.from_arrays(pa.array(ends), docs),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=asked.names)
            number += 1

    def answer(requests: pa.Table, counts: pa.Table) -> pa.Table:
        """For each batch, what its documents gain by the pairs that this shard has seen."""
        own, gains = np.zeros(0, np.uint32), np.zeros(0)
        if len(counts):
            own = np.frombuffer(counts.column("pairs")[0].as_py(), np.uint32)
            gains = shared.value[1].gains(own, np.frombuffer(counts.column("counts")[0].as_py(), np.int64))
        rows_out, gains_out = [], []
        for pairs, rows in zip(requests.column("pairs"), requests.column("rows"), strict=True):
            pairs, rows = np.frombuffer(pairs.as_py(), np.uint32), np.frombuffer(rows.as_py(), np.uint32)
            at = np.searchsorted(own, pairs)
            seen = np.flatnonzero(own[np.minimum(at, len(own) - 1)] == pairs) if len(own) else np.zeros(0, np.int64)
            sums = np.bincount(rows[seen], weights=gains[at[seen]])
            used = np.flatnonzero(sums)
            rows_out.append(used.astype(np.uint32).tobytes())
            gains_out.append(sums[used].astype(np.float32).tobytes())
        return pa.table([requests.column("batch"), pa.array(rows_out, pa.binary()), pa.array(gains_out, pa.binary()), requests.column("docs")], names=answered.names)

    def total(table: pa.Table) -> pa.Table:
        docs = pa.concat_arrays([part.flatten() for part in table.column("docs").chunks])
        doc_id, lang, n_words, unseen = docs.flatten()
        rows, gains = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in (("rows", np.uint32), ("gains", np.float32)))
        n_words = n_words.to_numpy(zero_copy_only=False)
        score = unseen.to_numpy(zero_copy_only=False) + np.bincount(rows, weights=gains, minlength=len(docs))
        out = np.where(n_words > 0, np.exp(-score / np.maximum(n_words, 1)), np.nan)
        return pa.table([doc_id, lang, pa.array(n_words), pa.array(out, from_pandas=True)], names=["doc_id", "lang", "n_words", "perplexity"])

    requests = docs.select("doc_id", "lang", "text").mapInArrow(ask, asked)
    answers = requests.groupBy("shard").cogroup(counted.groupBy("shard")).applyInArrow(answer, answered)
    return answers.groupBy("batch").applyInArrow(total, T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("perplexity", T.DoubleType())]))


def sets_limit() -> Column:
    """Whether a trusted document is kept out of the model to set the limit: a quarter of them, by id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 0


def quality_report(docs: DataFrame, labels: DataFrame, trusted_share: float = TRUSTED_SHARE) -> DataFrame:
    """doc_id, lang, perplexity, most_allowed and kept for every document.

    Documents labelled with quality 1 are trusted: three quarters of them train the model, and the
    ``trusted_share`` quantile of the others' perplexities is their language's limit, texts of a few words
    aside.  A language without such documents gets the limit of all languages.  Null and empty texts have no perplexity and are not kept.
    With nothing trusted, every text with words is kept.
    """
    bound_batches(docs.sparkSession)
    staging = Staging(docs.sparkSession, "text-quality")
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    # Ids are sent to the texts: the other way, every text would be shuffled.
    training = docs.select("doc_id", "text").join(F.broadcast(trusted.where(~sets_limit())), "doc_id", "left_semi").select("text")
    n_shards = max(LEAST_SHARDS, (docs.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0) // SHARD_CHARS)
    vocabulary = learn_vocabulary(training, staging)
    counted = staging.keep(count_pairs(training, vocabulary, n_shards), "pairs")
    model = kneser_ney(counted, vocabulary.n_rare)
    scored = staging.keep(score_perplexity(docs, vocabulary, model, counted, n_shards), "scored")

    def limit(perplexity: Column) -> Column:
        return F.percentile_approx(perplexity, F.lit(trusted_share), F.lit(10_000))

    known = scored.join(trusted, "doc_id", "left_semi").withColumn("telling", F.when(sets_limit() & (F.col("n_words") >= LEAST_WORDS), F.col("perplexity")))
    overall = known.agg(F.coalesce(limit(F.col("telling")), limit(F.col("perplexity"))).alias("overall"))
    limits = known.groupBy(F.col("lang").alias("of_lang")).agg(limit(F.col("telling")).alias("own"))
    allowed = F.coalesce("own", "overall")
    return scored.join(F.broadcast(overall)).join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "lang", "perplexity", allowed.alias("most_allowed"), (F.col("perplexity").isNotNull() & (allowed.isNull() | (F.col("perplexity") <= allowed))).alias("kept")
    )
