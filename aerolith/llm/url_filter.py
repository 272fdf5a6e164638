"""URL verdicts from host rules and from trust that flows along links.

Rules decide the URLs they fit. For the others the host decides: trust starts at
hosts with pages that the rules allow and follows links, distrust starts at
hosts with pages they block and follows links backwards, to those who link
there. Both are personalised PageRanks over the graph of hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``ruled`` to rows with ``host`` and ``path``: the longest rule that
    fits and its verdict, null if none does.

    A rule is (verdict, host and path), as ("block", "example.com/ads/"). It fits its
    host and all subdomains where the path starts with the rule's path.
    """
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, pattern in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = pattern.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, ruled = F.when(fits, F.lit(pattern)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(ruled)
    return urls.withColumns({"rule": rule, "ruled": ruled})


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (src, dst, links) found in pages (host, html)."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    found = pages.select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
    found = found.withColumn("dst", F.translate("dst", UPPER, LOWER))
    return found.where("src <> dst and src <> ''").groupBy("src", "dst").agg(F.count("*").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, work: Workspace, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """Trust and distrust of every host reached from ``seeds`` (host, kind, weight).

    ``kind`` is ``trust``, which flows from a host to those it links to, or
    ``distrust``, which flows to those that link to it. Both start
    from the weights as they are, so that a host's two scores can be compared, however
    many seeds each kind has. Returns (host, kind, score).
    """
    start = work.save(seeds.select("host", "kind", F.col("weight").alias("score")))
    flows = links.select(F.lit("trust").alias("kind"), "src", "dst", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    )
    sums = work.save(flows.groupBy("kind", "src").agg(F.sum("links").alias("_all")))
    flows = work.save(
        work.save(flows).join(sums, ["kind", "src"]).select("kind", "src", "dst", (F.col("links") / F.col("_all")).alias("share"))
    )
    scores = start
    if flows.isEmpty():
        return scores
    for _ in range(rounds):
        moved = flows.join(scores.withColumnRenamed("host", "src"), ["kind", "src"]).select(
            F.col("dst").alias("host"), "kind", (F.col("score") * F.col("share") * damping).alias("score")
        )
        kept = start.withColumn("score", F.col("score") * (1 - damping))
        scores = work.save(moved.unionByName(kept).groupBy("host", "kind").agg(F.sum("score").alias("score")))
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], work: Workspace, distrust_share: float = 0.5) -> DataFrame:
    """Verdict of every page (page_id, url, html): page_id, host, path, rule, verdict.

    The pages of a host that rules fit are the evidence for its others: their shares of
    allowed and blocked pages are its trust and distrust before any link is followed.
    Without a fitting rule a page is blocked if distrust makes up more than
    ``distrust_share`` of what its host has gathered; a host that neither trust nor
    distrust reaches is allowed, as are null and broken URLs.
    """
    urls = pages.select("page_id", url_host().alias("host"), url_path().alias("path"), "html")
    ruled = apply_rules(urls, rules)
    hosts = ruled.where("host <> '' and ruled is not null").groupBy("host").agg(
        F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("distrust"),
    )
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "weight").where("weight > 0")
    scores = propagate(host_links(urls), work.save(seeds), work)
    trust, distrust = (F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) for kind in ("trust", "distrust"))
    blocked = work.save(
        scores.groupBy("host").agg(trust.alias("good"), distrust.alias("bad"))
        .where(F.col("bad") > distrust_share * (F.col("good") + F.col("bad"))).select("host", F.lit("block").alias("_judged"))
    )
    return ruled.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "_judged", F.lit("allow")).alias("verdict")
    )
