"""Weakly connected components of the link graph.

Uses the alternating large-star / small-star rounds of Kiveris et al., *Connected
Components in MapReduce and Beyond* (SoCC 2014). Every step is a per-vertex minimum
(an aggregate, combined map side) joined back onto the edges, so work per round is
linear in the edges and no vertex's neighbourhood is ever gathered in one row; the
number of rounds grows with log² of the vertex count rather than with the diameter.
When a round leaves the edge set unchanged, every edge points from a vertex to the
smallest title of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import cut_lineage, remove_own_folder
from .graph import LinkGraph

# Far beyond what log² rounds can reach; passing it means an error, not a large input.
MAX_ROUNDS = 1000


def _large_star(e: DataFrame) -> DataFrame:
    """``e``: pairs (a, b), a != b. Link every larger neighbour of u to u's smallest neighbour
    (u included). The minima are rebalanced before the join, here and below, so that both sides
    are shuffled for it and adaptive execution can split a hot vertex."""
    both = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(m.hint("rebalance"), "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """``e``: pairs (a, b) with a > b. Link u and its smaller neighbours to the smallest
    of them."""
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    moved = e.join(m.hint("rebalance"), "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), "m")
    own = m.select("a", "m")
    return moved.unionByName(own).select("a", F.col("m").alias("b")).distinct()


def _differ(old: DataFrame, new: DataFrame) -> bool:
    """Whether two distinct pair sets differ: one full outer join on the pair."""
    a = old.select("a", "b", F.lit(True).alias("_o"))
    b = new.select("a", "b", F.lit(True).alias("_n"))
    return a.join(b, ["a", "b"], "full").where(F.col("_o").isNull() | F.col("_n").isNull()).limit(1).count() > 0


def components(vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``title, component, component_size`` for each vertex (``title``), edges
    (``src, dst``) taken as undirected; ``component`` is the smallest title in it."""
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )
    spark = edges.sparkSession
    e, path = cut_lineage(e)
    for _ in range(max_rounds):
        nxt, nxt_path = cut_lineage(_small_star(_large_star(e)))
        changed = _differ(e, nxt)
        remove_own_folder(spark, path)
        e, path = nxt, nxt_path
        if not changed:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    labels = e.select(F.col("a").alias("title"), F.col("b").alias("component"))
    labelled = vertices.select("title").distinct().join(labels, "title", "left").select(
        "title", F.coalesce(F.col("component"), F.col("title")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes.hint("rebalance"), "component").select("title", "component", "component_size")


def link_graph_components(graph: LinkGraph) -> DataFrame:
    """Components over the titles of U with E as undirected edges."""
    return components(graph.ranked, graph.edges)
