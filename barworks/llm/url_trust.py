"""URL filter: rules for known hosts, and trust that spreads over links for the others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.html_text import host_of
from barworks.llm.storage import written

LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^/?#"'\s>]+)"""
#: The part of trust and distrust that each link passes on.
DAMPING = 0.85
#: Spreading ends once no host receives that much more or less than a round before.
SETTLED = 0.001


def path_of(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.com/de/`` fits the host, its subdomains and the
    paths that start with its own.  The rules are a short list, kept in the plan.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of links ``n``."""
    found = pages.select(host_of(F.col(url_col)).alias("source"),
                         F.explode(F.regexp_extract_all(html_col, F.lit(LINKED_HOST), 1)).alias("link"))
    return found.select("source", host_of(F.regexp_replace("link", "^//", "http://")).alias("target")) \
        .where("source != '' and target != '' and source != target") \
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def spread(shares: DataFrame, seeds: DataFrame, trust: DataFrame | None = None) -> DataFrame:
    """The ``allow`` and ``block`` that each host receives from the ``seeds`` over ``shares`` of links.

    ``seeds`` has a ``host`` and its own ``allow`` and ``block``, which it passes on each round; what it receives
    ends there.  Given the ``trust`` of hosts, only those with more ``block`` than trust pass that on.
    Each round changes less than ``DAMPING`` of the one before, so it ends.
    """
    rank, before = seeds, seeds.where("false")
    while True:
        received = written(shares.join(rank, shares["source"] == rank["host"]).groupBy(F.col("target").alias("host"))
                           .agg(*((DAMPING * F.sum(F.col("share") * F.col(c))).alias(c) for c in ("allow", "block"))), "rank")
        was = before.select("host", *(F.col(c).alias(f"{c}_before") for c in ("allow", "block")))
        change = F.greatest(*(F.abs(F.coalesce(c, F.lit(0.0)) - F.coalesce(f"{c}_before", F.lit(0.0))) for c in ("allow", "block")))
        if (received.join(was, "host", "full").agg(F.max(change)).first()[0] or 0) < SETTLED:
            return received
        before = received
        passed = received.join(seeds, "host", "left_anti")
        if trust is not None:
            block = F.when(F.col("block") > F.coalesce("trust", F.lit(0.0)), F.col("block")).otherwise(0.0)
            passed = passed.join(trust, "host", "left").select("host", "allow", block.alias("block"))
        rank = passed.union(seeds)


def judge_urls(pages: DataFrame, rules: dict[str, str], least_distrust: float = 0.2,
               id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    Where no rule fits, links decide.  Hosts whose pages the rules mostly
    allow pass trust along their links.  Distrust goes the other way, from hosts they
    mostly block to those that link there, by the share of a host's own links, so it
    is the same however many others link there too: it is the share of walks along
    links from that host that end at a blocked one.  A host is blocked if that is
    at least ``least_distrust`` and more than the trust it receives.  A host without
    such links is allowed, as is a page with a null URL (empty host and path).
    Repeated rows are judged each, their links count each; an empty table gives no rows.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruling = reduce(lambda found, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(found), rules,
                    F.lit(None).cast("string"))
    judged = judged.withColumn("ruling", ruling)
    links = written(host_links(pages, url_col, html_col), "host-links")
    if links.isEmpty():
        return judged.select(id_col, "host", "path", "rule", F.coalesce("ruling", F.lit("allow")).alias("verdict"))
    rulings = judged.groupBy("host").agg(*(
        F.avg(F.when(F.col("ruling") == r, 1.0).otherwise(0.0)).alias(r) for r in ("allow", "block")))
    seeds = written(rulings.where("allow > 0.5 or block > 0.5").select(
        "host", *((F.col(c) > 0.5).cast("double").alias(c) for c in ("allow", "block"))), "host-rulings")
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = written(links.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share")),
                     "link-shares")
    trust = spread(shares, seeds).select("host", F.col("allow").alias("trust"))
    back = shares.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    blocked = written(spread(back, seeds, trust).join(trust, "host", "left")
                      .where((F.col("block") > F.coalesce("trust", F.lit(0.0))) & (F.col("block") >= least_distrust))
                      .select("host", F.lit("block").alias("by_links")), "blocked-hosts")
    return judged.join(blocked, "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce("ruling", "by_links", F.lit("allow")).alias("verdict"))
