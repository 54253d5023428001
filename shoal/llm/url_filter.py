"""URL filtering by rules, and by trust spread over links between hosts.

Rules decide the pages they fit.  For all others the host decides: trust spreads from the hosts of
allowed pages along links, distrust spreads from the hosts of blocked pages against them, both by
personalised PageRank.  A host whose distrust outweighs its trust is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.llm.staging import Staging

DAMPING = 0.85
TURNS = 4  # between two written tables
# Ranks are settled once no host's changes by more than this share of it between two tables.
TOLERANCE = 1e-3
# A host is blocked when its distrust is more than this many times its trust.
MOST_DISTRUST = 1.0

_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict on all pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, text: str) -> Rule:
        """A rule written as host and path together, like ``example.org/es/``."""
        host, slash, path = text.partition("/")
        return cls(verdict, host.lower(), slash + path)

    def __str__(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty where it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda rule: len(str(rule))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): pages' links to other hosts, and ties between hosts and their parent domains."""
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), F.lit(1))).alias("target"))
    linked = linked.select("source", F.translate("target", _UPPER, _LOWER).alias("target"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    tied = pages.select("host").distinct().select("host", parent.alias("parent")).where("parent <> ''")
    both = linked.union(tied).union(tied.select("parent", "host"))
    return both.where("source <> target AND source <> '' AND target <> ''").groupBy("source", "target").agg(F.count("*").alias("weight"))


def personalised_pagerank(links: DataFrame, seeds: DataFrame, staging: Staging, name: str) -> DataFrame:
    """(host, rank): how much of the seeds' weight reaches each host over (source, target, weight) links.

    Turns go on until every rank is settled by its own size.  A host that is reached for the first time is
    not, so weight travels along chains of any length, and small ranks are as exact as large ones.
    """
    total = seeds.agg(F.sum("weight")).first()[0] or 1
    restart = staging.keep(seeds.select("host", (F.col("weight") / total * (1 - DAMPING)).alias("rank")), f"{name}-seeds")
    sums = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(sums, "source").select(F.col("source").alias("host"), "target", (F.col("weight") / F.col("total") * DAMPING).alias("share"))
    shares = staging.keep(shares, f"{name}-shares")
    rank, number, change = restart, 0, 1.0
    while change > TOLERANCE:
        after = rank
        for turn in range(TURNS):
            passed = after.join(shares, "host").select(F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            parts = passed.union(restart).withColumn("before", F.lit(0.0))
            if turn == TURNS - 1:
                parts = parts.union(rank.select("host", F.lit(0.0), "rank"))
            after = parts.groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))
        table = staging.keep(after, f"{name}-{number}")
        change = table.where("rank > 0").agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] or 0.0
        rank, number = table.select("host", "rank"), number + 1
    return rank


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule and verdict for every page of (page_id, url, html).

    ``rule`` names the longest rule that fits, else it is null and the host's trust and distrust decide.
    A host that neither reaches is allowed, and so are pages without a host.  Null html has no links.
    Repeated rows are judged alike.  Other columns are not read.
    """
    staging = Staging(pages.sparkSession, "url-filter")
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = parts.select("page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    links = staging.keep(host_links(parts), "links")
    seeds = staging.keep(judged.where("fit IS NOT NULL AND host <> ''").groupBy("host", "fit.verdict").agg(F.count("*").alias("weight")), "seeds")
    trust = personalised_pagerank(links, seeds.where("verdict = 'allow'").select("host", "weight"), staging, "trust")
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    distrust = personalised_pagerank(against, seeds.where("verdict = 'block'").select("host", "weight"), staging, "distrust")
    scores = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full").na.fill(0.0)
    blocked = scores.select("host", "trust", "distrust", (F.col("distrust") > MOST_DISTRUST * F.col("trust")).alias("distrusted"))
    by_host = F.when(F.coalesce("distrusted", F.lit(False)), "block").otherwise("allow")
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"), "trust", "distrust"
    )
