"""Judging web addresses by rules, and by trust that flows between hosts where no rule applies.

Pages that rules allow make their hosts trusted seeds, pages that rules block make them distrusted ones. Trust follows
links by personalised PageRank, distrust goes against them: who links to blocked hosts is suspect, as far as its links lead
to such hosts and however many others link there too. A host and its parent domain are tied and share both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.storage import written


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the addresses of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

#: The share of its rank that a host passes on, and the rounds of passing on.
DAMPING, ROUNDS = 0.85, 8
#: A host is blocked at the distrust that it has by itself if this share of its pages is blocked.
BLOCKED_SHARE = 0.5

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """``(source, target, tie, weight)``: links in the pages of a host to other hosts, and ties to the parent domain."""
    address = F.explode(F.regexp_extract_all(html, F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([a-z]+://[^\s"'>]+)"""), F.lit(1)))
    linked = pages.select(F.col(host).alias("source"), address.alias("url")).select("source", url_host(F.col("url")).alias("target"))
    hosts = pages.select(F.col(host).alias("source")).distinct()
    parents = hosts.select("source", F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1).alias("target"))
    parents = parents.union(parents.select("target", "source"))
    both = linked.withColumn("tie", F.lit(False)).union(parents.withColumn("tie", F.lit(True)))
    both = both.where("source != '' and target != '' and source != target")
    return both.groupBy("source", "target", "tie").agg(F.count(F.lit(1)).alias("weight"))


def spread_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` from seeds ``(host, trusted, blocked)`` in [0, 1] along ``(source, target, tie, weight)``.

    Trust is split among the hosts that a host links to. Distrust over links is the mean of the hosts linked to, so it
    doesn't shrink with the number of linkers; it counts if it exceeds what a host has by itself and by its ties.
    One table holds both walks, so each round is one join.
    """
    # The weights of the host named by "whole" add up to one.
    way = lambda good, source, target, linked, whole: (
        F.lit(good).alias("good"), F.col(source).alias("source"), F.col(target).alias("target"), F.lit(linked).alias("linked"), "weight", F.col(whole).alias("whole"))
    ways = (links.select(*way(True, "source", "target", False, "source"))
            .union(links.where("tie").select(*way(False, "target", "source", False, "target")))
            .union(links.where("not tie").select(*way(False, "target", "source", True, "source"))))
    total = ways.groupBy("good", "linked", "whole").agg(F.sum("weight").alias("total"))
    ways = ways.join(total, ["good", "linked", "whole"])
    ways = written(ways.select("good", "source", "target", "linked", (F.col("weight") / F.col("total")).alias("share")), "url_trust")
    start = seeds.select(F.explode(F.array(
        F.struct(F.lit(True).alias("good"), F.col("host"), (F.col("trusted") * (1 - DAMPING)).alias("rank")),
        F.struct(F.lit(False).alias("good"), F.col("host"), (F.col("blocked") * (1 - DAMPING)).alias("rank")))).alias("s")).select("s.*")
    start = written(start.where("rank > 0").withColumn("linked", F.lit(False)), "url_trust")
    ranks = start.drop("linked")
    total = lambda linked: F.coalesce(F.sum(F.when(F.col("linked") == linked, F.col("rank"))), F.lit(0.0))
    for i in range(1, ROUNDS + 1):
        passed = ranks.withColumnRenamed("host", "source").join(ways, ["good", "source"])
        passed = passed.select("good", F.col("target").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"), "linked")
        ranks = start.union(passed).groupBy("good", "host").agg(F.greatest(total(False), total(True)).alias("rank"))
        if i % 4 == 0:
            ranks = written(ranks, "url_trust")
    return ranks.groupBy("host").agg(F.coalesce(F.sum(F.when(F.col("good"), F.col("rank"))), F.lit(0.0)).alias("trust"),
                                     F.coalesce(F.sum(F.when(~F.col("good"), F.col("rank"))), F.lit(0.0)).alias("distrust"))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
               rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Allow or block each page's address.

    Returns ``key``, ``host``, ``path``, ``rule`` (the longest fitting rule, or null), ``verdict`` (the rule's; else block
    if the host's distrust exceeds its trust and a threshold), ``trust`` and ``distrust``. Null addresses and those without
    ``://`` have an empty host and path, fit no rule and are allowed. Repeated rows are each judged; other columns
    are ignored.
    """
    judged = pages.select(F.col(key), F.col(html).alias("_html"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("_found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce(F.col("_found.verdict") == verdict, F.lit(False)).cast("int"))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    scores = spread_trust(seeds, host_links(judged, "host", "_html"))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    suspect = (distrust > trust) & (distrust >= BLOCKED_SHARE * (1 - DAMPING))
    return judged.drop("_html").join(scores, "host", "left").select(
        key, "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce(F.col("_found.verdict"), F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
