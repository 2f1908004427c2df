"""Filtering pages by URL rules and by what their hosts link to.

Rules decide about the pages that they fit.  For all other pages the links
between hosts decide: trust flows from trusted hosts to those they link to, and
distrust flows back from blocked hosts to those that link to them.  Both are a
personalised PageRank, computed by joins over the edges between hosts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from newsflow.llm.staging import written

#: Absolute link targets in HTML; relative ones stay on their host and say nothing about others.
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``(host, path)`` of ``places``; those without one are left out.

    ``rules`` has ``rule`` (host, then ``/`` and a path prefix) and ``verdict``.
    A rule fits its host and all subdomains.  Hosts are cut into their
    suffixes, so that the search is a join on equality for any number of rules.
    """
    slash = F.instr("rule", "/")
    split = rules.select("rule", "verdict", F.expr(f"substring(rule, 1, instr(rule, '/') - 1)").alias("_host"),
                         F.substring(F.col("rule"), slash, F.length("rule")).alias("_prefix"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (places.select("host", "path").distinct()
            .withColumn("_host", F.explode(suffixes)).join(split, "_host")
            .where(F.col("path").startswith(F.col("_prefix")))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source, target, links``.  ``pages`` has ``host`` and ``html``."""
    links = F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))
    found = pages.select(F.col("host").alias("source"), F.explode(links).alias("url"))
    absolute = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    return (found.select("source", host_of(absolute).alias("target"))
            .where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def host_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Trust and distrust of every host that a seed reaches: ``host, trust, distrust``.

    ``seeds`` has ``host`` and ``verdict`` (``allow`` or ``block``), a host once.  Each
    kind of seed shares a mass of 1.  In each round a host passes ``damping``
    of its trust on along its links, and of its distrust to the hosts that
    link to it.  After ``rounds`` what still moves is ``damping ** rounds`` of all.
    """
    per_source, per_target = (links.groupBy(end).agg(F.sum("links").alias("all")) for end in ("source", "target"))
    forward = links.join(per_source, "source").select(
        F.lit("allow").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("host"),
        (F.col("links") / F.col("all")).alias("share"))
    backward = links.join(per_target, "target").select(
        F.lit("block").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("host"),
        (F.col("links") / F.col("all")).alias("share"))
    steps = written(forward.union(backward), "host-steps")
    sizes = seeds.groupBy("verdict").count()
    start = written(seeds.join(sizes, "verdict").select(F.col("verdict").alias("kind"), "host", (1 / F.col("count")).alias("mass")),
                    "host-seeds")
    mass = start
    for step in range(1, rounds + 1):
        given = (mass.withColumnRenamed("host", "giver").join(steps, ["kind", "giver"])
                 .select("kind", "host", (F.col("mass") * F.col("share") * damping).alias("mass")))
        mass = (given.union(start.withColumn("mass", F.col("mass") * (1 - damping))))
        mass = mass.groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        if step % 5 == 0:
            mass = written(mass, "host-mass")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0))
    return mass.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, margin: float = 0.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every page; drops ``html``.

    A page that a rule fits gets the verdict of the longest.  Hosts whose pages
    the rules all allow, or all block, are the seeds of trust and distrust.
    Any other page is blocked if its host's distrust exceeds its trust by more
    than ``margin``, so hosts without a tie to a seed are allowed.  Null URLs,
    and those without ``://``, have an empty host, which no rule fits.  A null
    ``html`` has no links.  Equal rows stay separate rows.
    """
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    placed = pages.drop(*added).withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    narrow = written(placed.drop("html"), "page-places")
    ruled = written(fitting_rules(narrow, rules), "ruled-places")
    seeds = (ruled.groupBy("host").agg(F.min("verdict").alias("verdict"), F.max("verdict").alias("_other"))
             .where("verdict = _other").drop("_other"))
    trust = host_trust(host_links(placed), seeds)
    by_links = F.when(F.coalesce(F.col("distrust") - F.col("trust"), F.lit(0.0)) > margin, "block").otherwise("allow")
    return (narrow.join(ruled, ["host", "path"], "left").join(trust, "host", "left")
            .withColumn("verdict", F.coalesce("verdict", by_links))
            .select(*[c for c in narrow.columns if c not in added], *added))
