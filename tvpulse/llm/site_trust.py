"""Judge web pages by rules on hosts and paths, and the hosts that no rule covers by their links.

Trust starts at hosts with allowed pages and follows links; distrust starts at
hosts with blocked pages and follows links backwards, to those that refer to
them. Both are personalised PageRank. Everything here is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.tables import stored

#: Rules as (host, path, verdict).
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Domains under which anyone can have a site: those of hosting services, and second-level names of countries by rule.
SHARED_DOMAINS = (
    "appspot.com", "azurewebsites.net", "blogspot.com", "cloudfront.net", "fandom.com", "firebaseapp.com", "github.io", "gitlab.io", "herokuapp.com",
    "livejournal.com", "neocities.org", "netlify.app", "pages.dev", "readthedocs.io", "s3.amazonaws.com", "sourceforge.io", "substack.com", "tumblr.com",
    "vercel.app", "web.app", "weebly.com", "wixsite.com", "wordpress.com", "workers.dev",
)
_COUNTRY_SHARED = r"^(ac|co|com|ed|edu|gen|go|gob|gov|gouv|gv|id|in|info|ltd|me|mil|ne|net|nhs|nom|or|org|plc|sch|web)\.[a-z][a-z](:[0-9]+)?$"
_ADDRESS = r"^(\[.*|[0-9]+(\.[0-9]+){3}(:[0-9]+)?)$"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that covers a host or a domain above it and begins the path, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for domain, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        rule, verdict = F.when(fits, F.lit(domain + start)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame, html: str = "html", shared: Sequence[str] = SHARED_DOMAINS) -> DataFrame:
    """Links between hosts, ``source`` to ``target``, with the number of pages that have them.

    Besides the links in the pages, each host and the domain right above it refer
    to each other, since one owner runs both. That ends below public suffixes: names like
    ``co.uk``, domains of one name and the ``shared`` domains. Numeric addresses have no domain.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(_LINK), F.lit(1)))).alias("target"))
    linked = linked.select("source", F.translate("target", _UPPER, _LOWER).alias("target"))
    linked = linked.where("source <> '' and target <> source").groupBy("source", "target").agg(F.count("*").alias("pages"))
    names = pages.select("host").distinct().unionAll(linked.select("target")).distinct()
    parts = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    steps = names.where((F.size(parts) > 2) & ~F.col("host").rlike(_ADDRESS)).select(F.explode(F.arrays_zip(F.slice(chain, 1, F.size(chain) - 1).alias("a"), F.slice(chain, 2, F.size(chain)).alias("b"))).alias("s"))
    steps = steps.select(F.col("s.a").alias("a"), F.col("s.b").alias("b")).distinct()
    steps = steps.where(~F.col("b").rlike(_COUNTRY_SHARED) & ~F.col("b").isin(*shared))
    owned = steps.select(F.col("a").alias("source"), F.col("b").alias("target")).unionAll(steps.select("b", "a"))
    return linked.unionAll(owned.withColumn("pages", F.lit(1).cast("long"))).groupBy("source", "target").agg(F.sum("pages").alias("pages"))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85, keep_every: int = 4) -> DataFrame:
    """Trust and distrust of each host: ``host``, ``trust``, ``distrust``.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, the pages that start either. Both
    spread in the same join: trust along links, distrust against them. The
    scores are checkpointed every few rounds.
    """
    def edge(kind: str, host: str, to: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(host).alias("host"), F.col(to).alias("to"))

    both = F.array(edge("trust", "source", "target"), edge("distrust", "target", "source"))
    edges = links.select(F.explode(both).alias("e"), "pages").select("e.*", "pages")
    out = edges.groupBy("kind", "host").agg(F.sum("pages").alias("all"))
    edges = stored(edges.join(out, ["kind", "host"]).select("kind", "host", "to", (damping * F.col("pages") / F.col("all")).alias("share")), "trust-edges")

    totals = seeds.agg(F.coalesce(F.sum("trust"), F.lit(0)), F.coalesce(F.sum("distrust"), F.lit(0))).first()
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), (F.col(k) / F.lit(float(n or 1))).alias("score")) for k, n in zip(("trust", "distrust"), totals, strict=True)))
    start = stored(seeds.select("host", F.explode(kinds).alias("s")).select("s.kind", "host", "s.score").where("score > 0"), "trust-seeds")
    again = start.withColumn("score", (1 - damping) * F.col("score"))
    scores = start
    for i in range(1, rounds + 1):
        moved = scores.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = moved.unionByName(again).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % keep_every == 0:
            scores = scores.checkpoint()

    def part(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)

    return scores.groupBy("host").agg(part("trust"), part("distrust"))


def judge_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", rules: Sequence[tuple[str, str, str]] = RULES, ratio: float = 1.0, shared: Sequence[str] = SHARED_DOMAINS) -> DataFrame:
    """Allow or block every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, or null),
    ``verdict``, and the host's ``trust`` and ``distrust``. A page without a rule is
    blocked if its host's distrust exceeds ``ratio`` times its trust, so hosts
    about which nothing is known are allowed. Sites under one of the ``shared`` domains don't
    affect each other. Missing urls have an empty host
    and path; missing pages have no links; repeated rows are judged each.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    judged = rows.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
    seeds = judged.where("verdict is not null").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("trust"), F.count_if(F.col("verdict") == "block").alias("distrust")
    )
    known = spread_trust(host_links(rows, shared=shared), seeds)
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    own = F.when(distrust > ratio * trust, "block").otherwise("allow")
    return judged.join(known, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
