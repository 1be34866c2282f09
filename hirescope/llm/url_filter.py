"""URL filter: stated rules first, then trust and distrust spread over the host graph.

Hosts whose pages a rule allows pass trust on to the hosts they link to; hosts
whose pages a rule blocks pass distrust back to the hosts that link to them.
Both are personalised PageRank over one table of host edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.text import lower_ascii
from hirescope.session import checkpointed, prepare_session
from hirescope.sources.tables import read_table

#: (verdict, host, path): a rule covers the host, its subdomains, and paths that start so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Under these domains anyone can register a name, so hosts there have no common owner.
PUBLIC_SUFFIXES = r"(ac|co|com|edu|gov|net|or|org)\.[a-z]{2}"
#: Share of its rank that a host passes on, and the relative change at which ranks have settled.
DAMPING, TOLERANCE = 0.5, 1e-3
#: Hosts with a larger share of distrust in what they received are blocked.
MAX_DISTRUST = 0.5

_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(host: Column, path: Column, rules: tuple, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, rule_host, rule_path = rule
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(rule_path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def host_edges(pages: DataFrame, suffixes: str = PUBLIC_SUFFIXES) -> DataFrame:
    """Distinct edges ``(src, dst)`` between hosts.

    A page's host points to each host its HTML links to, and a host and the
    domain right above it point to each other, as one owner runs both; domains
    that match the pattern ``suffixes`` have no single owner and get no such edges.
    """
    host = F.col("host")
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("dst"))
    links = links.select(host.alias("src"), lower_ascii(F.col("dst")).alias("dst"))
    above = F.regexp_extract(host, r"^[^.]+\.(.+\..+)$", 1)
    family = pages.select("host").distinct().select(host.alias("src"), above.alias("dst"))
    family = family.filter(~F.col("dst").rlike(f"^({suffixes})$"))
    both = family.unionByName(family.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return links.unionByName(both).filter("src != dst AND src != '' AND dst != ''").distinct()


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of trust along the edges and of distrust against them.

    ``seeds`` holds ``(host, kind, weight)`` with kind ``trust`` or
    ``distrust``. Rounds go on until no new host is reached and no rank changes
    by more than the share ``tolerance``. Returns ``(host, kind, rank)``.
    """
    ways = edges.select(F.lit("trust").alias("kind"), "src", "dst").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    out = ways.groupBy("kind", "src").agg((F.lit(damping) / F.count("dst")).alias("part"))
    ways = checkpointed(ways.join(out, ["kind", "src"]))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(F.broadcast(total), "kind").select(
        "host", "kind", (F.col("weight") * (1 - damping) / F.col("total")).alias("rank")
    )
    start = checkpointed(start)
    ranks, k, settled = start, 0, False
    while not settled:
        k += 1
        passed = ranks.join(ways, (ranks["host"] == ways["src"]) & (ranks["kind"] == ways["kind"])).select(
            F.col("dst").alias("host"), ranks["kind"], (F.col("rank") * F.col("part")).alias("rank")
        )
        received = start.unionByName(passed).withColumn("before", F.lit(0.0))
        if k % 3:
            ranks = received.groupBy("host", "kind").agg(F.sum("rank").alias("rank"))
            continue
        before = ranks.select("host", "kind", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
        both = received.unionByName(before).groupBy("host", "kind")
        both = checkpointed(both.agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")))
        settled = both.filter(F.abs(F.col("rank") - F.col("before")) > tolerance * F.col("rank")).isEmpty()
        # Ranks halve with each link; those too small for a double would divide by zero.
        ranks = both.filter("rank > 0").select("host", "kind", "rank")
    return ranks


def judge_urls(
    pages: DataFrame,
    rules: tuple = RULES,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_distrust: float = MAX_DISTRUST,
) -> DataFrame:
    """Each page's ``page_id, host, path, rule, verdict, distrust``.

    The longest rule that fits decides. Where none does, the host's share of
    distrust in all it received decides; a host that nothing reached is
    allowed. A NULL url, or one without ``://``, has an empty host and path.
    Rows are judged one by one: repeated rows come back repeated.
    """
    url, html = F.col("url"), F.col("html")
    at = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    host, path = F.col("host"), F.col("path")
    ruled = at.withColumn("rule", _fitting(host, path, rules, lambda r: r[1] + r[2]))
    ruled = ruled.withColumn("ruled", _fitting(host, path, rules, lambda r: r[0]))
    kind = F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = ruled.filter("rule IS NOT NULL").groupBy("host", kind).agg(F.count("rule").alias("weight"))
    edges = host_edges(pages.select(host_of(url).alias("host"), html))
    ranks = spread_trust(edges, seeds, damping, tolerance)
    bad = F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0))
    hosts = ranks.groupBy("host").agg((bad / F.sum("rank")).alias("distrust"))
    judged = F.when(F.col("distrust") > max_distrust, "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "distrust"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to keep, by rule or by the company their hosts keep."""
    prepare_session(spark)
    return judge_urls(read_table(spark, tables_dir, "pages"))
