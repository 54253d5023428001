"""Near-duplicate documents by HyperMinHash signatures.

A document is its set of distinct word shingles.  Its signature has one register for each of several
hash permutations: the number of leading zeros of the smallest hash and the bits after them.  Four
registers make one 64-bit band, and documents that share a band are candidates.  Register matches,
corrected for chance collisions, estimate a candidate pair's similarity; pairs that may reach the
threshold are confirmed on their full shingle sets.

A group of near copies is never expanded into all its pairs.  Every document is first held against the
most central document it shares a band with, which connects most of a group at linear cost.  Only
pairs that are still unconnected after that are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.components import connected_components
from shoal.llm.staging import Staging
from shoal.llm.wordhash import distinct_per_text, mix, shingles, word_slices

# At a similarity of 0.8, two documents share none of 28 bands in 1 of 2.5 million cases.
BANDS = 28
PER_BAND = 4
REGISTERS = BANDS * PER_BAND
MANTISSA_BITS = 9
MOST_ZEROS = 31
LANE_BITS = 15  # 5 bits of zeros, 9 of mantissa and a spare bit for counting differences

# An estimate from 112 registers lies this far below the truth in about 1 of 10,000 cases.
ESTIMATE_SLACK = 0.15

BLOCK_ROWS = 500  # documents around a central one that one task compares at a time

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def registers(smallest: np.ndarray) -> np.ndarray:
    """Compress the smallest hash of each permutation to its leading zeros and the bits that follow."""
    smallest = np.maximum(smallest, np.uint64(1))
    top = np.floor(np.log2(smallest.astype(np.float64))).astype(np.int64)
    top = np.minimum(top, 63)
    top -= (smallest >> top.astype(np.uint64)) == 0
    zeros = np.minimum(63 - top, MOST_ZEROS)
    after = (smallest << (63 - top).astype(np.uint64)) << np.uint64(1) >> np.uint64(64 - MANTISSA_BITS)
    return zeros << MANTISSA_BITS | after.astype(np.int64)


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bands of each non-empty set of shingle hashes, as one row of 64-bit integers."""
    out = np.empty((len(bounds) - 1, BANDS), dtype=np.int64)
    for band in range(BANDS):
        packed = np.zeros(len(bounds) - 1, dtype=np.int64)
        for factor in _FACTORS[band * PER_BAND : (band + 1) * PER_BAND]:
            packed = packed << LANE_BITS | registers(np.minimum.reduceat(values * factor, bounds[:-1]))
        out[:, band] = packed
    return out


def describe(docs: DataFrame, words: int) -> DataFrame:
    """Each document's doc_id, text_key, n_shingles, set_key (null for an empty set) and bands."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text")):
                values, bounds = distinct_per_text(*shingles(part, words))
                size = np.diff(bounds)
                filled = np.flatnonzero(size)
                key = np.zeros(len(size), dtype=np.int64)
                bands = np.zeros((len(size), BANDS), dtype=np.int64)
                if len(filled):
                    starts = bounds[:-1][filled]
                    key[filled] = mix(np.add.reduceat(mix(values), starts) + size[filled].astype(np.uint64)).view(np.int64)
                    bands[filled] = signatures(values, np.append(starts, len(values)))
                rows = batch.slice(part.first_row, part.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("text_key"),
                        pa.array(size.astype(np.int64)),
                        pa.array(key, mask=size == 0),
                        pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * BANDS, bands.ravel()),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "bands"],
                )

    added = T.StructType.fromDDL("text_key long, n_shingles long, set_key long, bands array<long>")
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], *added.fields]))


def estimated_similarity(bands: Column, other: Column, size: Column, other_size: Column) -> Column:
    """Jaccard similarity from register matches, corrected for registers that collide by chance."""
    lane = sum(1 << LANE_BITS * k for k in range(PER_BAND))
    value, spare = lane * ((1 << LANE_BITS - 1) - 1), lane << LANE_BITS - 1
    differing = F.aggregate(
        F.zip_with(bands, other, lambda a, b: F.bit_count((a.bitwiseXOR(b) + F.lit(value)).bitwiseAND(F.lit(spare)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    # Two unrelated minima fall into one cell of relative width 2**-MANTISSA_BITS with this chance.
    chance = F.lit(0.72 * 2.0**-MANTISSA_BITS) * size * other_size / F.pow(size + other_size, F.lit(2.0))
    return (1 - differing / F.lit(float(REGISTERS)) - chance) / (1 - chance)


def _lanes(bands: pa.ChunkedArray) -> np.ndarray:
    """The registers of each signature, one per column."""
    packed = bands.combine_chunks().flatten().to_numpy().reshape(-1, BANDS, 1)
    return (packed >> np.arange(PER_BAND) * LANE_BITS & (1 << LANE_BITS) - 1).astype(np.uint16).reshape(-1, REGISTERS)


def _alike(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    """Whether two sets, as sorted arrays, reach the threshold."""
    if min(len(left), len(right)) < threshold * max(len(left), len(right)):
        return False
    both = np.concatenate([left, right])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return threshold.denominator * common >= threshold.numerator * (len(both) - common)


def confirm(pairs: DataFrame, texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets reach the threshold; ``texts`` has set_key and text."""
    both = pairs.join(texts.select(F.col("set_key").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("set_key").alias("b"), F.col("text").alias("right")), "b"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_sets(pa.chunked_array([batch.column(side)]), words) for side in ("left", "right")]
            linked = [_alike(left, right, threshold) for left, right in zip(*sets, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.select("a", "b", "left", "right").mapInArrow(run, pairs.select("a", "b").schema)


def _sets(texts: pa.ChunkedArray, words: int) -> list[np.ndarray]:
    found = []
    for part in word_slices(texts.combine_chunks()):
        values, bounds = distinct_per_text(*shingles(part, words))
        found += [values[start:stop] for start, stop in zip(bounds, bounds[1:])]
    return found


def _settle(around: DataFrame, groups: DataFrame, texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Links (a, b) between documents that share a central document but are not yet connected.

    Documents outside the central one's group are held against all others around it, in blocks, so that
    a large family is spread over many tasks.  Only links are returned, never the pairs compared.
    """
    rows = around.select("pivot", "set_key", "bands").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    main = groups.select(F.col("node").alias("pivot"), F.col("root").alias("main_root"))
    rows = rows.withColumn("root", F.coalesce("root", "set_key")).join(main, "pivot", "left").withColumn("outside", F.col("root") != F.coalesce("main_root", "pivot"))
    size = rows.groupBy("pivot").agg(F.count("*").alias("n"), F.count_if("outside").alias("n_outside")).where("n_outside > 0")
    blocks = size.select("pivot", *(F.ceil(F.col(n) / BLOCK_ROWS).cast("int").alias(name) for n, name in (("n", "blocks"), ("n_outside", "outside_blocks"))))
    full = rows.join(blocks, "pivot").join(texts, "set_key")

    def dealt(own: str, other: str) -> tuple[Column, Column]:
        return F.pmod("set_key", own).cast("int").alias(own[:-1]), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])

    columns = ["pivot", "set_key", "root", "bands", "text"]
    members = full.select(*columns, *dealt("blocks", "outside_blocks"))
    # Aliases keep the two sides apart, as both come from one table.
    outside = full.where("outside").select(*(F.col(name).alias(name) for name in columns), *dealt("outside_blocks", "blocks"))
    least = (float(threshold) - ESTIMATE_SLACK) * REGISTERS

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        if len(left) and len(right):
            keys, others = (side.column("set_key").to_pylist() for side in (left, right))
            roots, other_roots = (side.column("root").to_numpy() for side in (left, right))
            lanes, other_lanes = (_lanes(side.column("bands")) for side in (left, right))
            sets, other_sets = (_sets(side.column("text"), words) for side in (left, right))
            for at, own in enumerate(other_sets):
                near = np.flatnonzero((roots != other_roots[at]) & ((lanes == other_lanes[at]).sum(1) >= least))
                joined = set()
                for k in near.tolist():
                    # One link to a group is enough.
                    if roots[k] not in joined and _alike(own, sets[k], threshold):
                        joined.add(roots[k])
                        links.append((others[at], keys[k]))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    cell = ["pivot", "block", "outside_block"]
    return members.groupBy(*cell).cogroup(outside.groupBy(*cell)).applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and kept for every document, one row per input row.

    Documents are linked when their sets of distinct ``words``-word shingles have a Jaccard similarity of
    at least ``threshold``; ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks
    the document that carries it.  A text with fewer words is one shingle.  Null, empty and blank texts
    have an empty set and are linked with nothing.  Rows that repeat a doc_id are judged by their own
    texts; a null doc_id names no group and is kept only where its group has no other id.  Columns
    other than doc_id and text are not read.
    """
    staging = Staging(docs.sparkSession, "near-documents")
    described = staging.keep(describe(docs, words), "described")
    sets = staging.keep(
        described.where("set_key IS NOT NULL")
        .groupBy("set_key", "n_shingles", "bands")
        .agg(F.min("doc_id").alias("lowest_id"), F.min(F.struct("text_key", "doc_id")).alias("example")),
        "sets",
    )
    near_minimum = F.lit(float(threshold) - ESTIMATE_SLACK)

    banded = sets.select("set_key", F.posexplode("bands").alias("band", "value")).select("set_key", F.xxhash64("band", "value").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = staging.keep(banded.join(shared, "bucket"), "members")

    # The document that meets the most others is the likeliest original of a group of edited copies.
    central = members.groupBy("set_key").agg(F.sum("n").alias("met"))
    ranked = members.join(central, "set_key").select("bucket", "set_key", F.struct("met", "set_key").alias("rank"))
    pivots = ranked.groupBy("bucket").agg(F.max("rank").alias("top")).select("bucket", F.col("top.set_key").alias("pivot"), "top.met")
    around = members.join(pivots, "bucket").select("set_key", "pivot", "met").distinct()
    signed = sets.select("set_key", "bands", "n_shingles")

    def side(name: str) -> DataFrame:
        return signed.select(F.col("set_key").alias(name), F.struct("bands", "n_shingles").alias(f"{name}_sign"))

    def likeness(a: str, b: str) -> Column:
        return estimated_similarity(F.col(f"{a}_sign.bands"), F.col(f"{b}_sign.bands"), F.col(f"{a}_sign.n_shingles"), F.col(f"{b}_sign.n_shingles"))

    around = staging.keep(
        around.join(side("set_key"), "set_key").join(side("pivot"), "pivot").withColumn("likeness", likeness("set_key", "pivot")).select("set_key", "pivot", "met", "likeness", "set_key_sign.bands"),
        "around",
    )
    first = (
        around.where((F.col("set_key") != F.col("pivot")) & (F.col("likeness") >= near_minimum))
        .groupBy("set_key")
        .agg(F.max(F.struct("met", "likeness", "pivot")).alias("best"))
        .select(F.col("set_key").alias("a"), F.col("best.pivot").alias("b"))
    )
    needed = around.select("set_key").union(around.select("pivot")).distinct()
    # One document stands for all that have the same set, however many copies there are.
    wanted = sets.join(needed, "set_key").select("set_key", "example")
    source = docs.select(F.struct(F.xxhash64("text").alias("text_key"), "doc_id").alias("example"), "text")
    texts = staging.keep(source.join(wanted, "example").groupBy("example", "set_key").agg(F.first("text").alias("text")).select("set_key", "text"), "texts")
    links = staging.keep(confirm(first, texts, words, threshold), "first-links")
    groups = connected_components(links, staging, "first-groups")

    more = staging.keep(_settle(around, groups, texts, words, threshold), "more-links")
    # The groups found so far stand in for their links, which leaves little to connect.
    components = connected_components(groups.union(more), staging, "groups")

    rooted = sets.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").select("set_key", "lowest_id", F.coalesce("root", "set_key").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("lowest_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("set_key", "component_id")
    return described.join(named, "set_key", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """One document of each near-duplicate group, with all its columns."""
    dropped = near_duplicate_groups(docs, words, threshold).where("NOT kept").select("doc_id", "text_key").distinct()
    same = docs.doc_id.eqNullSafe(dropped.doc_id) & (F.xxhash64(docs.text) == dropped.text_key)
    return docs.join(dropped, same, "left_anti")
