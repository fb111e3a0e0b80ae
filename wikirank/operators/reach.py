"""Directed reachability and the bow-tie structure of the link graph.

*Reachability* grows outwards from a set of starts, one link at a time: the titles found last are
joined with the edges, and those not seen before are the next ones. The search ends when a step
finds nothing new, so its length is the longest shortest path. Several searches, forward and
backward, run side by side as one.

*The core* is the largest group of titles that all reach each other. Titles without a way in or out
are no part of a larger group and are trimmed. In each remaining class of titles one well linked title is
searched from in both directions. What lies both ways is its group; what lies only ahead,
only behind, or neither way are three new classes, as no group crosses from one to another. Classes
with fewer titles than the largest group found are dropped, which after the first search is
usually all of them.

Titles are numbered in their own order, so a row of an edge is three numbers, and the smallest title
of a group is its smallest number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..storage import cut_lineage, materialize, remove_own_folder
from .graph import LinkGraph

FORWARD, BACKWARD, EITHER = 0, 1, 2
MAX_ROUNDS = 100_000


def number_graph(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``title, id`` for each title, in title order, and the edges with the ids in ``src`` and ``dst``."""
    titles = materialize(number_rows(vertices.select("title"), [F.col("title")], name="id"))
    # Rebalanced, so that both sides are shuffled for the join and a hub can be split.
    ids = titles.hint("rebalance")
    carried = [c for c in edges.columns if c not in ("src", "dst")]
    by_source = edges.join(ids.select(F.col("title").alias("src"), F.col("id").alias("a")), "src")
    by_target = by_source.join(ids.select(F.col("title").alias("dst"), F.col("id").alias("b")), "dst")
    return titles, materialize(by_target.select(F.col("a").alias("src"), F.col("b").alias("dst"), *carried))


def both_ways(edges: DataFrame) -> DataFrame:
    """``way, id, to``: each edge as a step forward from its source and backward from its target."""
    steps = F.array(
        F.struct(F.lit(FORWARD).alias("way"), F.col("src").alias("id"), F.col("dst").alias("to")),
        F.struct(F.lit(BACKWARD).alias("way"), F.col("dst").alias("id"), F.col("src").alias("to")),
    )
    return edges.select(F.explode(steps).alias("s")).select("s.*")


def reach(starts: DataFrame, steps: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``way, id``: what ``starts`` (``way, id``) lead to by ``steps`` (``way, id, to``), themselves
    included."""
    spark = starts.sparkSession
    last, path = cut_lineage(starts.select("way", "id").distinct())
    found = [path]
    for _ in range(max_rounds):
        ahead = steps.join(last.hint("rebalance"), ["way", "id"]).select("way", F.col("to").alias("id")).distinct()
        last, path = cut_lineage(ahead.join(spark.read.parquet(*found), ["way", "id"], "left_anti"))
        if last.isEmpty():
            remove_own_folder(spark, path)
            return spark.read.parquet(*found)
        found.append(path)
    raise RuntimeError(f"still finding titles after {max_rounds} steps")


def _trim(state: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id, class, links`` of titles with a way in and a way out inside their class, and the edges
    between them (``src, dst, class``). Stops when a pass removes little."""
    size = state.count()
    while True:
        a, b = (state.select(F.col("id").alias(end), F.col("class").alias(f"{end}_class")).hint("rebalance") for end in ("src", "dst"))
        inner = edges.select("src", "dst").join(a, "src").join(b, "dst").where(F.col("src_class") == F.col("dst_class"))
        edges = materialize(inner.select("src", "dst", F.col("src_class").alias("class")))
        ends = F.array(*[F.struct(F.col(end).alias("id"), F.lit(end == "src").alias("out")) for end in ("src", "dst")])
        degrees = edges.select("class", F.explode(ends).alias("e")).groupBy("e.id", "class").agg(
            (F.count_if("e.out") * F.count_if(~F.col("e.out"))).alias("links")
        )
        state = materialize(degrees.where(F.col("links") > 0))
        left = state.count()
        if left >= 0.9 * size:
            return state, edges
        size = left


def largest_group(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """``id`` of the largest set of mutually reachable titles; of equally large ones, the set with the
    smallest id. ``edges`` must not link a title to itself."""
    best = titles.agg(F.min("id").alias("id")).where(F.col("id").isNotNull())
    best_size, best_first = 1, best.first()["id"] if not best.isEmpty() else None
    state = titles.select("id", F.lit(0).cast("bigint").alias("class"))
    while not state.isEmpty():
        state, edges = _trim(state, edges)
        if state.isEmpty():
            break
        pivots = state.groupBy("class").agg(F.max_by("id", F.struct("links", "id")).alias("id"))
        ways = F.explode(F.array(F.lit(FORWARD), F.lit(BACKWARD)))
        seen = reach(pivots.select("id", ways.alias("way")), materialize(both_ways(edges)))
        seen = seen.groupBy("id").agg(F.bool_or(F.col("way") == FORWARD).alias("ahead"), F.bool_or(F.col("way") == BACKWARD).alias("behind"))
        side = F.when(F.col("ahead") & F.col("behind"), 0).when(F.col("ahead"), 1).when(F.col("behind"), 2).otherwise(3)
        sides = materialize(state.join(seen, "id", "left").select("id", "class", side.alias("side")))
        sizes = materialize(sides.groupBy("class", "side").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")))
        top = sizes.where("side = 0").orderBy(F.desc("n"), "first").first()
        if top and (-top["n"], top["first"]) < (-best_size, best_first):
            best_size, best_first = top["n"], top["first"]
            best = sides.where((F.col("side") == 0) & (F.col("class") == top["class"])).select("id")
        # A class as large as the best group matters only if its smallest title comes first.
        larger = (F.col("n") > best_size) | ((F.col("n") == best_size) & (F.col("first") < best_first))
        open_classes = sizes.where((F.col("side") > 0) & larger)
        state = sides.join(open_classes.select("class", "side", "first").hint("rebalance"), ["class", "side"])
        state = materialize(state.select("id", F.col("first").alias("class")))
    return best


def bow_tie(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, part`` for each title of ``vertices``, with ``edges`` (``src, dst``) between them.

    The part is ``core`` for the largest mutually reachable group, ``in`` for titles that lead to it,
    ``out`` for titles it leads to, ``tendril`` for titles joined to it only if direction is
    ignored, and ``disconnected`` for the others."""
    titles, links = number_graph(vertices, edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    core = materialize(largest_group(titles, links))
    steps = both_ways(links)
    steps = materialize(steps.unionByName(steps.withColumn("way", F.lit(EITHER))))
    ways = F.explode(F.array(*[F.lit(way) for way in (FORWARD, BACKWARD, EITHER)]))
    seen = reach(core.select("id", ways.alias("way")), steps).groupBy("id").agg(F.collect_set("way").alias("ways"))
    ahead, behind = F.array_contains("ways", FORWARD), F.array_contains("ways", BACKWARD)
    part = F.when(ahead & behind, "core").when(ahead, "out").when(behind, "in").when(F.col("ways").isNotNull(), "tendril")
    return titles.join(seen, "id", "left").select("title", part.otherwise("disconnected").alias("part"))


def bow_tie_structure(graph: LinkGraph) -> DataFrame:
    """The bow-tie parts of the ranked titles."""
    return bow_tie(graph.ranked, graph.edges)
