"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.staging import Staging


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest")).select("node", F.least("node", "lowest").alias("low"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), "low")


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    tied = links.join(lowest, "high")
    moved = tied.where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return lowest.select("high", F.col("lowest").alias("low")).union(moved).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on its root directly: none has two links upwards, or links both ways."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("hangs")).union(links.select("low", F.lit(0)))
    return ends.groupBy("node").agg(F.max("hangs").alias("hangs"), F.count("*").alias("n")).where("hangs = 1 AND n > 1").count() == 0


def connected_components(links: DataFrame, staging: Staging, name: str) -> DataFrame:
    """(node, root) for every linked node, the root being the smallest node it can reach.

    ``links`` has two columns of comparable node ids.  Large-star and small-star steps alternate until
    every node hangs on its root; each round's links are written to a table, so lineage stays short.
    Nodes without a link to another node have no row.
    """
    a, b = links.columns
    current = staging.keep(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), f"{name}-0"
    )
    for turn in range(1, 100):
        if _settled(current):
            return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(current.select("low", "low").distinct())
        current = staging.keep(_small_star(_large_star(current)), f"{name}-{turn}")
    raise RuntimeError("components did not settle")


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 with links a[i]-b[i], the smallest node each can reach."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        np.minimum.at(low, root, low)
        low = low[low]
        if (low == root).all():
            return root
        root = low
