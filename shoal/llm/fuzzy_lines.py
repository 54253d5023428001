"""Lines that repeat within a corpus, exactly or with small edits.

Lines are normalised, and each distinct one gets a SimHash: 63 bits, each the majority vote of its words'
hashes.  Lines are also cut into blocks, at borders that the words themselves set, so an edit changes the
blocks around it and no others; by the pigeonhole principle two lines with few edits share a block.  Lines
that share one are candidates if their SimHashes and lengths are close, and are confirmed by edit distance.
Of each connected group the first line stays.

A block that few lines have has all of them compared at once.  In a crowded one each line is first held
against those next to it in length and against one line common to all, which joins large families at linear
cost.  Then all lines of the block that are still in different groups are compared, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.components import connected_components
from shoal.llm.staging import Staging

LEAST_WORDS = 5  # shorter lines say too little for a SimHash
MOST_BITS = 22  # unrelated lines differ in about 31 of 63 bits, lines at the least similarity in about 14
SIMILARITY = 0.8
BLOCK_WORDS = 3  # the shortest block of a line that is cut into blocks
CUT_WORDS = 8  # shorter lines are blocked by what remains of them without one word
NEIGHBOURS = 4
CROWD = 4_096  # lines of one block that a task puts in order, or holds against the block's others

_LANE = 21  # bits of a word counter; a 64-bit integer holds three
_ONES = 1 | 1 << _LANE | 1 << 2 * _LANE

_FROM = "ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789\t\r.,;:!?'\"()[]{}*|"
_TO = "abcdefghijklmnopqrstuvwxyz000000000  "


def normalised_words(line: Column) -> Column:
    """A line's words with A-Z lower-cased, digits made equal and punctuation dropped."""
    return F.filter(F.split(F.translate(line, _FROM, _TO), " "), lambda word: word != "")


def with_simhash(lines: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the SimHash of each line's ``words``: 63 bits, each set if most words' hashes have it.

    Counters are summed three to an integer, in the task that reads the line.  A line of over a million
    words may overflow them and then gets none.  Lines that repeat under the same keys vote together, which
    changes no majority.
    """
    counters = [f"c{i}" for i in range(_LANE)]
    hashed = lines.select(*keys, F.size("words").alias("size"), F.explode("words").alias("word"))
    hashed = hashed.select(*keys, "size", F.xxhash64("word").alias("hash"))
    votes = [F.try_sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(_ONES))).alias(name) for i, name in enumerate(counters)]
    counted = hashed.groupBy(*keys, "size").agg(F.count("*").alias("n_words"), *votes)
    # Adding this to every counter carries into its top bit exactly if it exceeds half of the words.
    lift = F.greatest(F.lit((1 << _LANE - 1) - 1) - F.floor(F.col("n_words") / 2), F.lit(0)) * F.lit(_ONES)
    out = F.lit(0).cast("long")
    for i, name in enumerate(counters):
        out = out.bitwiseOR(F.shiftleft(F.shiftrightunsigned(F.try_add(name, lift), _LANE - 1).bitwiseAND(F.lit(_ONES)), i))
    return counted.select(*keys, F.when(F.col("size") >= LEAST_WORDS, out).alias("simhash"))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _cut(line: Column, mask: str) -> Column:
    """The hashes of a line's blocks; a block starts at the first word and at words whose hash has no bit of the mask."""
    size = F.size(line.words)
    starts = F.filter(
        F.sequence(F.lit(1), size - BLOCK_WORDS + 1), lambda i: (i == 1) | (F.get(line.hashes, i - 1).bitwiseAND(line[mask]) == 0)
    )

    def block(starts: Column) -> Column:
        def length(start: Column, n: Column) -> Column:
            return F.greatest(F.coalesce(F.get(starts, n + 1), size + 1) - start, F.lit(BLOCK_WORDS))

        return F.transform(starts, lambda start, n: F.xxhash64(F.slice(line.words, start, length(start, n))))

    return computed_once(starts, block)


def line_blocks(words: Column) -> Column:
    """The hashes of a line's blocks, each once.

    A block starts at the line's first word and at every word whose hash is divisible by a power of two that
    grows with the line, so lines of any length have about as many.  A line just above a power of two is also
    cut like a shorter one, since its copy may be shorter.  Lines of a few words give one hash for the whole
    and one for each word left out.
    """

    def mask(level: Column) -> Column:
        return (F.pow(F.lit(2), F.greatest(level - 3, F.lit(0))) - 1).cast("int")

    def blocks(line: Column) -> Column:
        size = F.size(line.words)
        none = F.array().cast("array<bigint>")
        without_one = F.transform(
            F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.concat(F.slice(line.words, 1, i - 1), F.slice(line.words, i + 1, size)))
        )
        return F.array_distinct(
            F.concat(
                F.when((size > 1) & (size <= CUT_WORDS + 1), F.array_append(without_one, F.xxhash64(line.words))).otherwise(none),
                F.when(size >= CUT_WORDS, _cut(line, "mask")).otherwise(none),
                F.when((size >= CUT_WORDS) & (size < F.pow(F.lit(2), F.floor(F.log2(size))) / SIMILARITY), _cut(line, "shorter")).otherwise(none),
            )
        )

    def measured(words: Column) -> Column:
        level = F.floor(F.log2(F.size(words)))
        hashes = F.transform(words, lambda word: F.hash(word))
        return F.struct(words.alias("words"), hashes.alias("hashes"), mask(level).alias("mask"), mask(level - 1).alias("shorter"))

    return computed_once(words, lambda words: computed_once(measured(words), blocks))


def _close(simhash: Column, n_chars: Column, other: Column) -> Column:
    """Whether a line is close enough in SimHash and length to ``other`` to be compared with it."""
    alike = F.coalesce(F.bit_count(simhash.bitwiseXOR(other.simhash)) <= MOST_BITS, F.lit(True))
    return (F.least(n_chars, other.n_chars) >= F.greatest(n_chars, other.n_chars) * SIMILARITY) & alike


def _crowd_parts() -> Column:
    return F.floor(F.col("n") / CROWD) + 1


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """(a, b) for lines that share a block and are close in SimHash and length, each pair once.

    ``shared`` has block, line_key, simhash and n_chars, and of each block the number of lines ``n`` and a
    line ``common`` to compare all with.  Crowded blocks are spread over several tasks, and lack the pairs
    that :func:`crowded_pairs` gives.
    """
    line = F.struct("line_key", "simhash", "n_chars")
    by_length = Window.partitionBy("block", "part").orderBy("n_chars", "line_key")
    others = F.array("common", *(F.lead(line, k).over(by_length) for k in range(1, NEIGHBOURS + 1)))
    met = shared.withColumn("part", F.pmod("line_key", _crowd_parts())).select("line_key", "simhash", "n_chars", others.alias("others"))
    met = met.select("line_key", "simhash", "n_chars", F.explode("others").alias("other"))
    near = met.where((F.col("line_key") != F.col("other.line_key")) & _close(F.col("simhash"), F.col("n_chars"), F.col("other")))
    return near.select(F.least("line_key", "other.line_key").alias("a"), F.greatest("line_key", "other.line_key").alias("b")).distinct()


def crowded_pairs(crowded: DataFrame) -> DataFrame:
    """(a, b) for all lines of different groups that share a block and are close in SimHash and length.

    ``crowded`` has the columns of :func:`candidate_pairs` except ``common``, and ``group_id``.  Lines meet by
    block and length: lengths are dealt into bands so wide that a close line is in the same band or the next.
    The longer lines of a large block are spread over several tasks.
    """
    band = F.floor(F.log("n_chars") / (1.001 * math.log(1 / SIMILARITY)))
    line = F.struct("line_key", "simhash", "n_chars", "group_id")
    longer = crowded.select("block", band.alias("band"), F.pmod("line_key", _crowd_parts()).alias("part"), line.alias("other"))
    shorter = crowded.select("block", "n", "line_key", "simhash", "n_chars", "group_id", F.explode(F.array(band, band + 1)).alias("band"))
    shorter = shorter.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), _crowd_parts() - 1))).drop("n")
    in_order = (F.col("n_chars") < F.col("other.n_chars")) | ((F.col("n_chars") == F.col("other.n_chars")) & (F.col("line_key") < F.col("other.line_key")))
    apart = F.col("group_id") != F.col("other.group_id")
    near = shorter.join(longer, ["block", "band", "part"]).where(in_order & apart & _close(F.col("simhash"), F.col("n_chars"), F.col("other")))
    return near.select(F.least("line_key", "other.line_key").alias("a"), F.greatest("line_key", "other.line_key").alias("b")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose lines, given by ``texts`` as line_key and line, are alike by edit distance."""
    left, right = (texts.select(F.col("line_key").alias(key), F.col("line").alias(side)) for key, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").where(edit_similarity(F.col("left"), F.col("right")) >= SIMILARITY).select("a", "b")


def edit_similarity(a: Column, b: Column) -> Column:
    """The share of the longer line that is unchanged, or 0 if that is clearly below ``SIMILARITY``.

    Words that both lines begin or end with don't change the edit distance and are left out of it.  The
    limit keeps the work to a band around the diagonal.
    """
    longest = F.greatest(F.length(a), F.length(b))
    most = F.floor(longest * (1 - SIMILARITY)).cast("int") + 1

    def distance(pair: Column) -> Column:
        left, right = (F.array_join(F.transform(pair[side], lambda word: F.concat(word, F.lit(" "))), "") for side in ("left", "right"))
        return F.call_function("levenshtein", left, right, most)

    lines = F.struct(F.split(a, " ").alias("left"), F.split(b, " ").alias("right"))
    ends = computed_once(lines, lambda pair: computed_once(_rest_reversed(pair), _rest_reversed))
    edits = computed_once(ends, distance)
    return computed_once(edits, lambda edits: F.when(edits < 0, 0.0).otherwise(1 - edits / longest))


def _rest_reversed(pair: Column) -> Column:
    """Two arrays, ``left`` and ``right``, without the items that both begin with, in reverse order."""
    differs = F.array_position(F.zip_with(pair.left, pair.right, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")

    def rest(differs: Column) -> Column:
        start = F.when(differs == 0, F.size(pair.left) + 1).otherwise(differs)
        return F.struct(*(F.reverse(F.slice(pair[side], start, F.size(pair[side]))).alias(side) for side in ("left", "right")))

    return computed_once(differs, rest)


def line_groups(docs: DataFrame) -> DataFrame:
    """One row per non-blank line: doc_id, line_no (from 0), group_id, group_size and kept.

    Lines are in one group if they are equal after normalisation, or if a chain of lines connects them in
    which 80% of the characters stay unchanged at each step.  Lines of a single word, and those of
    rows without a doc_id, are only compared exactly.  ``kept`` marks the group's first line by
    doc_id and line_no; rows that repeat a doc_id count their equal lines once.  Null
    and empty texts have no lines.
    """
    staging = Staging(docs.sparkSession, "fuzzy-lines")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn("words", normalised_words(F.col("line"))).where("size(words) > 0")
    keyed = staging.keep(with_simhash(lines.withColumn("line_key", F.xxhash64("words")), ["doc_id", "line_no", "line_key"]), "lines")
    distinct = staging.keep(
        keyed.groupBy("line_key", "simhash").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")), "distinct"
    )
    blocks = lines.select("doc_id", "line_no", F.xxhash64("words").alias("line_key"), line_blocks(F.col("words")).alias("blocks"), F.length(F.array_join("words", " ")).alias("n_chars"))
    firsts = distinct.select("line_key", "simhash", "first.doc_id", "first.line_no")
    once = blocks.join(firsts, ["line_key", "doc_id", "line_no"]).dropDuplicates(["line_key"])
    blocked = staging.keep(once.select("line_key", "simhash", "n_chars", F.explode("blocks").alias("block")), "blocked")
    common = F.min(F.struct("line_key", "simhash", "n_chars")).alias("common")
    shared = staging.keep(blocked.join(blocked.groupBy("block").agg(F.count("*").alias("n"), common).where("n > 1"), "block"), "shared")
    staging.drop("blocked")
    near = staging.keep(candidate_pairs(shared), "near")
    crowded = staging.keep(shared.where(F.col("n") > NEIGHBOURS + 1).drop("common"), "crowded")
    staging.drop("shared")

    wanted = near.select("a").union(near.select("b")).union(crowded.select("line_key")).distinct()
    wanted = wanted.join(distinct.select(F.col("line_key").alias("a"), "first"), "a")
    texts = docs.select("doc_id", "text").join(wanted.select("first.doc_id", "first.line_no", F.col("a").alias("line_key")), "doc_id")
    words = normalised_words(F.get(F.split("text", "\n"), F.col("line_no")))
    texts = staging.keep(texts.select("line_key", words.alias("words")).where("xxhash64(words) = line_key").select("line_key", F.array_join("words", " ").alias("line")), "texts")

    families = staging.keep(connected_components(confirmed(near, texts), staging, "families"), "families")
    grouped = crowded.join(families.withColumnRenamed("node", "line_key"), "line_key", "left").withColumn("group_id", F.coalesce("root", "line_key")).drop("root")
    across = staging.keep(crowded_pairs(grouped), "across")
    roots = connected_components(families.select(F.col("node").alias("a"), F.col("root").alias("b")).union(confirmed(across, texts)), staging, "groups")
    rooted = distinct.join(roots.withColumnRenamed("node", "line_key"), "line_key", "left").select("line_key", "first", "n", F.coalesce("root", "line_key").alias("group_id"))
    groups = rooted.groupBy("group_id").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))
    named = rooted.select("line_key", "group_id").join(groups, "group_id")
    return keyed.select("doc_id", "line_no", "line_key").join(named, "line_key").select(
        "doc_id", "line_no", "group_id", "group_size", F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept")
    )
