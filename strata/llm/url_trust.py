"""Judge URLs by rules, and all other hosts by trust that flows over links.

Trust starts at trusted hosts and follows links, as a personalised PageRank over
host edges.  Distrust goes against them: it is the chance that a walk along links
from a host ends at a blocked one, however many other hosts link there too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved
from strata.operators.joins import lookup_join

_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
#: Words in host names that mark a host as blocked from the start.
BLOCKED_NAMES = ("adult", "ads", "bet", "bets", "casino", "gambling", "pills", "porn", "spam", "tracker", "viagra", "xxx")


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` a host with its subdomains, below a path that starts with ``/``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def lower_ascii(text: Column) -> Column:
    """A to Z lower-cased, all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` and the path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # later ones win
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges ``source`` to ``target`` between hosts.

    ``pages`` holds ``host`` and ``html``.  Besides the links of its pages, every
    host is joined both ways with its parent domain, down to two labels.
    """
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK))).alias("target"))
    links = links.withColumn("target", lower_ascii(F.col("target")))
    hosts = pages.select("host").union(links.select("target")).distinct()
    labels = F.split("host", r"\.")
    above = hosts.where(F.size(labels) > 2).select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(labels) - 2),
                lambda i: F.struct(
                    F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("source"),
                    F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("target"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    both = links.union(above).union(above.select("target", "source"))
    return both.where("source <> target and source <> '' and target <> ''").distinct()


def link_weights(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """``source``, ``target`` and ``part``, the share of ``damping`` that each of a source's links gets."""
    degrees = edges.groupBy(F.col("source").alias("s")).agg(F.count(F.lit(1)).alias("degree"))
    return edges.join(degrees, F.col("source") == F.col("s")).select("source", "target", (damping / F.col("degree")).alias("part"))


def spread(weighted: DataFrame, seeds: DataFrame, steps: int = 10) -> DataFrame:
    """``kind``, ``host`` and ``rank`` after ranks of one or more kinds have moved from seeds over edges.

    ``weighted`` holds ``kind``, ``source``, ``target`` and ``part``, how much of a
    rank moves.  ``seeds`` holds ``kind``, ``host``, the first ``rank`` and ``back``,
    what a seed gets again in every step.
    """
    weighted = saved(weighted.withColumnRenamed("kind", "k"))
    start = saved(seeds)
    ranks = start.select("kind", "host", "rank")
    for step in range(1, steps + 1):
        flow = ranks.join(weighted, (F.col("kind") == F.col("k")) & (F.col("host") == F.col("source")))
        moved = flow.select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("part")).alias("rank"))
        back = start.select("kind", "host", F.col("back").alias("rank"))
        ranks = moved.union(back).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % 5 == 0:
            ranks = saved(ranks)
    return ranks


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], blocked_names: Sequence[str] = BLOCKED_NAMES, threshold: float = 0.3
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every page.

    The longest rule that fits decides.  Any other page is blocked if its host was
    blocked from the start, or has more distrust than trust and more than
    ``threshold``.  Blocked from the start are hosts under a rule that blocks a
    whole host, and those with one of ``blocked_names`` between the dots and hyphens of
    their name, also where only links name them; trusted are all others with pages that
    a rule allows.  Missing URLs have an empty host and are allowed.  Trust is a share
    times the number of hosts with pages; distrust lies between 0 and 1.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("html").cast("string").alias("html"))
    judged = split.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))

    whole = matching_rule(F.col("host"), F.lit("/"), [r for r in rules if r.path == "/"])["verdict"]
    named = F.arrays_overlap(F.split("host", r"[.-]"), F.array(*[F.lit(n) for n in blocked_names]).cast("array<string>"))
    edges = saved(host_edges(split))
    paged = judged.where("host <> ''").select("host", (F.col("_found.verdict") == "allow").alias("allowed"), F.lit(True).alias("paged"))
    linked = edges.select(F.explode(F.array("source", "target")).alias("host"), F.lit(False).alias("allowed"), F.lit(False).alias("paged"))
    every = saved(
        paged.union(linked).groupBy("host").agg(F.max("allowed").alias("allowed"), F.max("paged").alias("paged"))
        .withColumn("blocked", named | F.coalesce(whole == "block", F.lit(False)))
    )
    hosts = every.where("paged")
    count, trusted = hosts.count(), every.where("allowed and not blocked").count()
    damping, even = 0.85, count / max(1, trusted)
    seeds = every.where("blocked").select(F.lit("distrust").alias("kind"), "host", F.lit(1.0).alias("rank"), F.lit(1.0).alias("back")).union(
        every.where("allowed and not blocked").select(F.lit("trust"), "host", F.lit(even), F.lit(even * (1 - damping)))
    )
    along = link_weights(edges, damping).select(F.lit("trust").alias("kind"), "source", "target", "part")
    # A host doesn't answer for others below its parent domain, so no walk goes up there.
    links = link_weights(edges.where(~F.col("source").endswith(F.concat(F.lit("."), "target"))), damping)
    # A walk ends at the first blocked host, so no distrust moves on into one.
    blocked = every.where("blocked").select(F.col("host").alias("_blocked"))
    open_links = lookup_join(links, blocked, [F.col("source")], [F.col("_blocked")], "left_anti")
    against = open_links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "part")
    ranks = spread(along.union(against), seeds)
    of = lambda k: F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0))
    ranked = ranks.groupBy(F.col("host").alias("_host")).agg(of("trust").alias("trust"), of("distrust").alias("distrust"))
    scores = saved(
        hosts.join(ranked, F.col("host") == F.col("_host"), "left")
        .select(F.col("host").alias("_host"), "blocked", "trust", "distrust")
    )

    scored = lookup_join(judged.drop("html"), scores, [F.col("host")], [F.col("_host")])
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    verdict = F.when(F.col("blocked") | (distrust > trust) & (distrust > threshold), "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce(F.col("_found.verdict"), verdict).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"),
    )
