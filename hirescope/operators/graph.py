"""Graph jobs as iterated DataFrame joins: connected components and weighted rank.

Both iterate a small state table (one row per node) against an edge table.
Every few rounds the state is checkpointed to the shared checkpoint folder,
which cuts the lineage so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import checkpoint_root, checkpointed


def _round_state(df: DataFrame) -> DataFrame:
    """Checkpoint one round's state without caching it.

    Its input is the previous checkpoint and one join, so computing it again
    for the write is cheap; the edge tables, built from staging, are
    checkpointed with caching instead (``checkpointed``).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label each linked node with the least node it can reach over ``links``.

    Alternates two steps until the links no longer change: every node hands
    its larger neighbours to its least neighbour, then gathers itself and its
    smaller neighbours there. Distances shrink geometrically, so a long chain
    takes a logarithmic number of rounds. Each step is one aggregation (with
    partial sums, so a node with very many links is no burden) and one join,
    which adaptive execution splits where a node is hot. Self links and NULLs
    are ignored. Returns ``(node, component)``, one row per linked node.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b")
    stars = checkpointed(
        pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy(F.col("hi").alias("n")).agg(F.min("lo").alias("m"))
        least = least.select("n", F.least("n", "m").alias("m"))
        # Larger neighbours of n now hang on n's least neighbour.
        large = (
            stars.join(least, stars["lo"] == least["n"])
            .select("hi", F.col("m").alias("lo"))
            .distinct()
        )
        # Smaller neighbours of a node, and the node itself, meet at the least of them.
        floor = large.groupBy(F.col("hi").alias("n")).agg(F.min("lo").alias("m"))
        small = (
            large.join(floor, large["hi"] == floor["n"])
            .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
            .filter("hi != lo")
            .distinct()
        )
        stars = _round_state(small)
        now = stars.agg(F.count("hi"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == seen:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        seen = now


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Label each node with the least node of its connected component.

    ``edges`` holds (node, link) pairs; two nodes are connected when they
    share a link value, transitively. All nodes of a link value hang on the
    least of them, which gives plain links between nodes.
    Returns ``(node, component)``.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(link).alias("l")).distinct()
    least = pairs.groupBy("l").agg(F.min("n").alias("m"))
    linked = components_of_links(pairs.join(least, "l"), "n", "m")
    return (
        pairs.select("n")
        .distinct()
        .join(linked, F.col("n") == F.col("node"), "left")
        .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
    )


def company_identity_components(postings: DataFrame) -> DataFrame:
    """Company names linked by a shared company page URL, transitively."""
    names = postings.filter(F.col("company_name").isNotNull()).select("company_name").distinct()
    edges = postings.filter(
        F.col("company_name").isNotNull() & F.col("company_url").isNotNull()
    ).select("company_name", "company_url")
    linked = connected_components(edges, "company_name", "company_url")
    labelled = names.join(linked, "company_name", "left").select(
        "company_name", F.coalesce("component", "company_name").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("company_name", "component", "component_size")


def weighted_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    check_every: int = 4,
) -> DataFrame:
    """PageRank on an undirected weighted graph ``(a, b, weight)``.

    r(v) = (1 - d)/N + d * sum over neighbours u of r(u) w(u,v) / W(u), where
    W(u) is the total weight at u. Every node has an edge, so rank mass is
    conserved and sums to 1. Stops when the L1 change over a round drops
    below ``tol``, checked (and checkpointed, which keeps each round's plan
    small) every ``check_every`` rounds. With damping below 1 the change
    shrinks geometrically, so the loop always ends.
    Returns ``(node, rank)``.
    """
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )
    out_w = directed.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = checkpointed(
        directed.join(out_w, "src").select(
            "src", "dst", (F.col("weight").cast("double") / F.col("_w")).alias("p")
        )
    )
    nodes = trans.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    ranks = _round_state(nodes.withColumn("rank", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    for i in count(1):
        flow = (
            trans.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        new = nodes.join(flow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
        )
        if i % check_every == 0:
            new = _round_state(new)
            delta = (
                new.join(ranks.withColumnRenamed("rank", "_old"), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("d"))
                .first()["d"]
            )
            ranks = new
            if delta is not None and delta < tol:
                return ranks
        else:
            ranks = new
