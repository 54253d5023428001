"""Exact duplicates of whole texts through an extendible-hash index kept in shared files.

Equal texts are found by comparing their bytes, once per distinct text.  Their hashes go into an index
whose buckets are ranges of hash prefixes.  Doubling the directory lengthens the prefixes, and every
bucket with too many entries is split until it fits.  Each bucket has one owner task, which orders its
entries and chains those whose hashes collide.  Documents then look themselves up by bucket and hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.staging import Staging

BUCKET_ENTRIES = 8_192
# The finest prefixes are this many bits longer than an even spread of hashes would need.
SPARE_BITS = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The form in which texts are compared: A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def directory(entries: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """(cell, bucket) for every hash prefix in use, and the number of bits that make a cell.

    A bucket is the shortest prefix under which at most ``bucket_entries`` entries lie; it is written as
    the prefix behind a leading 1, so that buckets of different depths differ.  A cell of the finest
    prefixes that is still overfull is a bucket of its own.
    """
    bits = max(0, -(-entries.count() // bucket_entries) - 1).bit_length() + SPARE_BITS
    cells = entries.groupBy(F.shiftrightunsigned("hash", 64 - bits).alias("cell")).agg(F.count("*").alias("n"))
    bucket = F.expr(f"shiftright(cell + {1 << bits}L, {bits} - depth)")
    deep = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).select("cell", "n", "depth", bucket.alias("bucket"))
    fitting = deep.groupBy("bucket").agg(F.sum("n").alias("n"), F.first("depth").alias("depth")).where((F.col("n") <= bucket_entries) | (F.col("depth") == bits))
    return deep.select("cell", "bucket").join(fitting.select("bucket"), "bucket").groupBy("cell").agg(F.min("bucket").alias("bucket")), bits


def build_index(docs: DataFrame, staging: Staging, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One entry per distinct text: hash, text_sha256, keep_id, group_size, bucket and place in its chain."""
    distinct = docs.select("doc_id", normalised(F.col("text")).alias("text")).select("doc_id", "text", F.xxhash64("text").alias("hash"))
    # Copies meet in the tasks that read them before anything is shuffled, and are compared byte by byte.
    entries = distinct.groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = staging.keep(entries.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "entries")
    cells, bits = directory(entries, bucket_entries)
    owned = entries.withColumn("cell", F.shiftrightunsigned("hash", 64 - bits)).join(cells, "cell").drop("cell").repartition("bucket")
    chain = Window.partitionBy("bucket", "hash").orderBy("text_sha256")
    return staging.keep(owned.withColumn("chain", F.row_number().over(chain)), "index")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every document, one row per input row.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.  The row with
    the largest doc_id stays.  Rows that repeat both the doc_id and the text of the one that stays are the
    same document and are all marked as kept.  Null ids never win over others.
    """
    index = build_index(docs, Staging(docs.sparkSession, "exact-documents"))
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    return rows.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    index = build_index(docs, Staging(docs.sparkSession, "exact-documents"))
    stay = index.select("hash", F.col("text_sha256"), "keep_id")
    text = normalised(F.col("text"))
    same = (F.xxhash64(text) == stay.hash) & (F.sha2(text, 256) == stay.text_sha256) & docs.doc_id.eqNullSafe(stay.keep_id)
    return docs.join(stay, same, "left_semi")
