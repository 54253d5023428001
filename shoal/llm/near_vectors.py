"""Near-duplicate vectors by an inverted-list index with product quantisation.

Vectors are directions.  Coarse centroids split them into lists, and what a vector differs by from its
centroid is stored as one code per subspace.  A query visits every list that can hold a vector within
the wanted angle, which follows from the planes between centroids, so no link is missed.  In a list,
table look-ups give the distance to each coded vector; those that may be near enough are reranked by
their exact cosine.

The index is fitted on a bounded sample, and every vector is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.components import connected_components, local_roots
from shoal.llm.staging import Staging

SAMPLE_ROWS = 20_000  # vectors that centroids and codes are fitted on
MOST_LISTS = 1024
SUBSPACES = 8
CODES = 256
FIT_TURNS = 8
BLOCK_ROWS = 2_000  # vectors of a list, or queries to it, that one task holds at a time


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(rows @ centres.T - (centres**2).sum(1) / 2, axis=1)


def _fit_centres(rows: np.ndarray, k: int) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows; an emptied centre stays where it was."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(FIT_TURNS):
        nearest = _nearest(rows, centres)
        filled, at = np.unique(nearest, return_inverse=True)
        total = np.zeros((len(filled), rows.shape[1]))
        np.add.at(total, at, rows)
        centres[filled] = total / np.bincount(at)[:, None]
    return np.unique(centres, axis=0)


class Index(NamedTuple):
    """Coarse centroids and, per subspace, the values that residual codes stand for."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, len(self.codebooks), axis=1)

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each direction's list, its residual codes, and how far the coded vector is from it."""
        lists = _nearest(rows, self.centroids)
        parts = self.parts(rows - self.centroids[lists])
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, self.codebooks, strict=True)], axis=1)
        error = sum(((part - book[code]) ** 2).sum(1) for part, book, code in zip(parts, self.codebooks, codes.T, strict=True))
        return lists, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) for every list whose cell comes within ``reach`` of a row."""
        square = ((rows[:, None, :] - self.centroids) ** 2).sum(2) if len(self.centroids) < 64 else (
            (rows**2).sum(1)[:, None] - 2 * rows @ self.centroids.T + (self.centroids**2).sum(1)
        )
        own = square.argmin(1)
        apart = np.sqrt(((self.centroids[:, None, :] - self.centroids) ** 2).sum(2))[own]
        beyond = square - square.min(1)[:, None]
        return np.nonzero(beyond <= 2 * apart * reach + 1e-9)

    def distances(self, queries: np.ndarray, which: int, codes: np.ndarray) -> np.ndarray:
        """Squared distance from each query to each coded vector of a list, by table look-up."""
        total = np.zeros((len(queries), len(codes)))
        for part, book, code in zip(self.parts(queries - self.centroids[which]), self.codebooks, codes.T, strict=True):
            table = ((part[:, None, :] - book) ** 2).sum(2)
            total += table[:, code]
        return total


def fit_index(rows: np.ndarray, lists: int) -> Index:
    """Fit centroids and residual codes on sampled directions."""
    centroids = _fit_centres(rows, lists)
    residual = rows - centroids[_nearest(rows, centroids)]
    parts = np.array_split(residual, min(SUBSPACES, rows.shape[1]), axis=1)
    return Index(centroids, [_fit_centres(part, CODES) for part in parts])


def _directions(packed: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column in double precision, and their directions."""
    rows = packed.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(packed), size)
    return rows, rows / np.sqrt((rows**2).sum(1))[:, None]


def near_vector_groups(vectors: DataFrame, least_cosine: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Rows are linked when their labels are equal and not null and the cosine of their vectors, in double
    precision, is at least ``least_cosine``.  Vectors that are null, empty, zero or hold a null or
    non-finite component, and vectors of different lengths, link with nothing.  ``n_links`` counts the
    other rows linked directly, equal vectors included; ``component_id`` is the smallest vec_id that
    links reach, and ``kept`` marks the row that carries it.  Rows that repeat a vec_id are judged each
    by its own vector.  Other columns are not read.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, "near-vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).select(
        "vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("vector_key"), "label", "embedding"
    )
    # Equal vectors are one node that counts for all its rows.
    nodes = staging.keep(
        rows.where("vector_key IS NOT NULL")
        .groupBy("vector_key", "label", "embedding")
        .agg(F.count("*").alias("n"), F.min("vec_id").alias("lowest_id"))
        .withColumn("size", F.size("embedding")),
        "nodes",
    )
    reach = math.sqrt(2 - 2 * least_cosine)
    found = None
    # One index per vector length; a table normally has one.
    for size, total in sorted((row["size"], row["count"]) for row in nodes.groupBy("size").count().collect()):
        same = nodes.where(F.col("size") == size)
        sample = same.orderBy(F.xxhash64("vector_key")).limit(SAMPLE_ROWS).select("embedding").toArrow()
        lists = min(MOST_LISTS, max(1, math.isqrt(total) // 4))
        index = fit_index(_directions(sample.column("embedding").combine_chunks(), size)[1], lists)
        links = _search(same, index, size, least_cosine, reach, block_rows)
        found = links if found is None else found.union(links)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = staging.keep(found, "found")
    counts = found.where("links > 0").groupBy(F.col("node").alias("vector_key")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "tied"), staging, "groups")
    named = nodes.join(groups.withColumnRenamed("node", "vector_key"), "vector_key", "left").withColumn("root", F.coalesce("root", "vector_key"))
    lowest = named.groupBy("root").agg(F.min("lowest_id").alias("component_id"))
    facts = named.join(lowest, "root").join(counts, "vector_key", "left").select(
        "vector_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "vector_key").join(facts, "vector_key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _search(nodes: DataFrame, index: Index, size: int, least_cosine: float, reach: float, block_rows: int) -> DataFrame:
    """(node, links, tied): per query and block, how many rows it links with and a node it is tied to."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, codes, error = index.encode(_directions(batch.column("embedding"), size)[1])
            extra = [pa.array(lists), pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "list", "codes", "error"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                row, lists = index.probes(_directions(part.column("embedding"), size)[1], reach)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(lists)], names=[*batch.schema.names, "list"])

    columns = nodes.select("vector_key", "label", "embedding", "n")
    entry = T.StructType([*columns.schema.fields, *T.StructType.fromDDL("list long, codes binary, error double").fields])
    members = columns.mapInArrow(enter, entry)
    queries = columns.drop("n").mapInArrow(visit, T.StructType([*columns.drop("n").schema.fields, *T.StructType.fromDDL("list long").fields]))

    # A list is held against its queries block by block, so that a crowded one is spread over many tasks.
    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("label", "list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    grid = blocks(members, "member_blocks").join(blocks(queries, "query_blocks"), ["label", "list"])

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        return table.join(grid, ["label", "list"]).select(
            *table.columns, F.pmod("vector_key", own).cast("int").alias(own[:-1]), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        )

    keys = ["label", "list", "member_block", "query_block"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"node": [], "links": [], "tied": []}
        if len(left) and len(right):
            node, asked = (side.column("vector_key").to_numpy() for side in (left, right))
            vectors, units = _directions(left.column("embedding").combine_chunks(), size)
            queries, query_units = _directions(right.column("embedding").combine_chunks(), size)
            norms, query_norms = np.sqrt((vectors**2).sum(1)), np.sqrt((queries**2).sum(1))
            codes = np.frombuffer(b"".join(left.column("codes").to_pylist()), dtype=np.uint8).reshape(len(left), -1)
            limit = (reach + left.column("error").to_numpy() + 1e-6) ** 2
            weight, which = left.column("n").to_numpy(), left.column("list")[0].as_py()
            pairs = []
            for start in range(0, len(right), 256):
                q, m = np.nonzero(index.distances(query_units[start : start + 256], which, codes) <= limit)
                q += start
                cosine = np.einsum("ij,ij->i", queries[q], vectors[m]) / (query_norms[q] * norms[m])
                near = (cosine >= least_cosine) & (asked[q] != node[m])
                pairs.append((q[near], m[near]))
            q, m = (np.concatenate(side) for side in zip(*pairs, strict=True))
            links = np.bincount(q, weights=weight[m], minlength=len(right)).astype(np.int64)
            # Ties hold the block's groups together without listing their pairs.
            names, at = np.unique(np.concatenate([asked, node]), return_inverse=True)
            root = local_roots(len(names), at[q], at[len(asked) + m])
            moved = np.flatnonzero(root != np.arange(len(names)))
            some = np.flatnonzero(links)
            found = {
                "node": np.concatenate([asked[some], names[moved]]),
                "links": np.concatenate([links[some], np.zeros(len(moved), np.int64)]),
                "tied": np.concatenate([asked[some], names[root[moved]]]),
            }
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    left = dealt(members, "member_blocks", "query_blocks").groupBy(*keys)
    right = dealt(queries, "query_blocks", "member_blocks").groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, "node long, links long, tied long")
