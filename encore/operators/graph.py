"""Graph algorithms as iterated DataFrame joins: connected components and PageRank.

Each iteration is one distributed step (join, then grouped min or sum); the
result is checkpointed to the shared checkpoint folder every iteration so the
plan stays short and a lost executor recomputes one step, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import fits_broadcast, left_join
from encore.workspace import shared_root


def linked_groups(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``links`` (columns ``a, b``, both ways).

    Returns ``node, label``; a node linked only to itself, or to NULL, isn't returned.
    Each round first ties every node's larger neighbours to its smallest one, then ties
    the nodes that a node points to together.  The links so turn into stars around the
    smallest nodes, long chains in few rounds; rounds go on until nothing changes.
    """
    shared_root(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to")
    pairs, before = pairs.distinct().checkpoint(), None
    while (state := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()) != before:
        before = state
        both = pairs.union(pairs.select("to", "node"))
        low = both.groupBy("node").agg(F.min("to").alias("low"))
        larger = both.join(low, "node").where(F.col("to") > F.col("node"))
        tied = larger.select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct()
        low = tied.groupBy("node").agg(F.min("to").alias("low"))
        # A node's own pair and those of the others it points to, in one pass.
        step = tied.join(low, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("p")
        )
        pairs = step.select("p.*").where("node != to").distinct().checkpoint()
    roots = pairs.select(F.col("to").alias("node")).distinct()
    return pairs.select("node", F.col("to").alias("label")).union(roots.select("node", F.col("node").alias("label")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest node) of every node of a bipartite graph.

    ``edges`` has columns ``node`` and ``hub``: nodes sharing a hub are linked.
    Returns ``node, label``.
    """
    shared_root(edges.sparkSession)
    edges = edges.select("node", "hub").distinct().checkpoint()
    smallest = edges.groupBy("hub").agg(F.min("node").alias("b"))
    groups = linked_groups(edges.join(smallest, "hub").select(F.col("node").alias("a"), "b"))
    nodes = edges.select("node").distinct()
    return nodes.join(groups, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iterations: int = 300) -> DataFrame:
    """Stationary PageRank of a weighted directed graph (``src, dst, weight``).

    Rank lost at nodes without out-edges is spread evenly over all nodes.
    Returns ``node, rank`` with ranks summing to 1; raises an error if the ranks still
    change by ``tol`` or more after ``max_iterations``.
    """
    spark = edges.sparkSession
    shared_root(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("__out"))
    links = (
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("__out")).alias("p"))
        .checkpoint()
    )
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left").checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    small = fits_broadcast(ranks)
    dangling = ranks.where(F.col("has_out").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        contrib = (
            left_join(links, ranks.select(F.col("node").alias("__s"), F.col("rank").alias("__r")), [("src", "__s")], broadcast=small)
            .groupBy("dst").agg(F.sum(F.col("__r") * F.col("p")).alias("__in"))
        )
        step = left_join(ranks, contrib.withColumnRenamed("dst", "__d"), [("node", "__d")], broadcast=small)
        new = step.select(
            "node", "has_out",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("__in", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            F.col("rank").alias("__old"),
        ).checkpoint()
        # One pass gives both the change (for convergence) and the next dangling mass.
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("__old"))),
            F.coalesce(F.sum(F.when(F.col("has_out").isNull(), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("__old")
        if delta is None or delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"PageRank has not converged after {max_iterations} iterations: the last change was {delta}")
