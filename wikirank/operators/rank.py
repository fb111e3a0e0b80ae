"""Damped link-propagation ranking over a :class:`~wikirank.operators.graph.LinkGraph`.

One round: every page u of V with out-links sends r(u)/out_degree(u) along each of its
edges (parallel edges each carry it); every title v of U then gets
``d * (sum received) + (1 - d) / N``. Rank held by pages without out-links is not
passed on, so ranks can sum to well under 1. Round 0 is 1/N on V.

The static inputs of the rounds are laid out once (:mod:`.rounds`): either the ranks
are broadcast (U under a counted bound), or edges are bucketed by source and ranks by
title, so the edge/rank join of a round needs no exchange, with edges of very large
sources spread evenly and joined with a bounded broadcast. Each round is that join and
one aggregation (sum per target, with a zero row per title
of U so that titles nothing links to are kept) - the only shuffle is the per-title
partial sums, combined map side, so a hub target never gathers its in-edges in one
task. Rounds are written to durable storage, so lineage does not grow with the number
of rounds and a lost executor costs one round, not the whole chain.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.order import number_rows, top_rows
from ..storage import join_side, new_folder, read_committed, remove_own_folder
from .graph import LinkGraph
from .rounds import BROADCAST_RANKS
from .rounds import prepare as prepare_rounds

# The single-precision 0.85 widened to double: the damping the ranking is defined with.
DAMPING = 0.8500000238418579
ROUNDS = 8
SNAPSHOTS = (1, 8)
REPORT_FACTOR = 5.0

RANK_SCHEMA = "title string, rank double"


def rank_order() -> list[Column]:
    """Report order: rank descending, ties by title in code point order."""
    return [F.col("rank").desc(), F.col("title").asc()]


def initial_ranks(graph: LinkGraph, n: int) -> DataFrame:
    """Round 0: ``title, rank`` = 1/N for each page of V."""
    pages = graph.titles.where(F.col("has_body")).select("title")
    if n == 0:
        return pages.select("title", F.lit(None).cast("double").alias("rank"))
    return pages.select("title", F.lit(1.0 / n).alias("rank"))


def rank_contributions(weighted_edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``src, dst, edges, contribution``: what one edge of each distinct pair carries, the
    source's rank split evenly over its out-degree."""
    src_ranks = ranks.select(F.col("title").alias("src"), "rank")
    return weighted_edges.join(join_side(src_ranks), "src").select(
        "src", "dst", "edges", (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def _state_path(state_dir: str, k: int) -> str:
    return f"{state_dir.rstrip('/')}/iter{k}"


def iterate_ranks(
    graph: LinkGraph,
    n: int,
    rounds: int = ROUNDS,
    snapshots: Iterable[int] = SNAPSHOTS,
    damping: float = DAMPING,
    start: DataFrame | None = None,
    start_round: int = 0,
    state_dir: str | None = None,
    **layout,
) -> dict[int, DataFrame]:
    """Run rounds ``start_round+1 .. rounds`` and return ``{k: ranks}`` for the snapshots.

    ``start`` (``title, rank``) replaces the uniform round-0 ranks, e.g. stored ranks of
    an earlier round. With ``state_dir``, each round's ranks are written there
    (``iter<k>``, Parquet; bucketed by title in the co-partitioned layout) and read
    back; a round whose folder is
    already complete is read rather than recomputed, so a stopped job resumes where it
    stopped. Without it, each round is written to the checkpoint folder and removed once
    the next round no longer needs it (snapshots are kept). ``layout`` options go to
    :func:`~wikirank.operators.rounds.prepare`.
    """
    if n == 0:
        empty = graph.vertices.sparkSession.createDataFrame([], RANK_SCHEMA)
        return {k: empty for k in set(snapshots) if start_round <= k <= rounds}
    ranks = start if start is not None else initial_ranks(graph, n)
    return rank_links(graph.weighted_edges(), graph.ranked, ranks, n, rounds, snapshots, damping, start_round, state_dir, **layout)


def rank_links(
    weighted_edges: DataFrame,
    ranked: DataFrame,
    ranks: DataFrame,
    n: int,
    rounds: int = ROUNDS,
    snapshots: Iterable[int] = SNAPSHOTS,
    damping: float = DAMPING,
    start_round: int = 0,
    state_dir: str | None = None,
    **layout,
) -> dict[int, DataFrame]:
    """:func:`iterate_ranks` from E with out-degrees (``src, dst, edges, out_degree``), U (``title``) and
    the ranks to start from (``title, rank``). Numbers can stand for the titles; rounds then move less."""
    wanted = set(snapshots)
    out: dict[int, DataFrame] = {}
    spark = ranked.sparkSession
    schema = ranks.select("title", "rank").schema
    inputs = prepare_rounds(weighted_edges, ranked, **layout)
    if start_round in wanted:
        out[start_round] = ranks
    ranks_table: str | None = None
    scratch: str | None = None
    try:
        for k in range(start_round + 1, rounds + 1):
            stored = read_committed(spark, _state_path(state_dir, k)) if state_dir else None
            if stored is not None:
                ranks, ranks_table = stored, None
            else:
                folder = (
                    f"{_state_path(state_dir, k)}/attempt-{uuid.uuid4().hex[:12]}"
                    if state_dir
                    else new_folder(spark, "round")
                )
                ranks_table = inputs.save_ranks(inputs.step(ranks_table, ranks, n, damping), folder)
                ranks = spark.read.schema(schema).parquet(folder)
                if not state_dir:
                    if scratch:
                        remove_own_folder(spark, scratch)
                    scratch = None if k in wanted else folder
            if k in wanted:
                out[k] = ranks
    finally:
        inputs.drop()
    return out


def snapshots_frame(snaps: dict[int, DataFrame]) -> DataFrame:
    """``iteration, title, rank`` union of snapshot ranks."""
    frames = [df.select(F.lit(k).alias("iteration"), "title", "rank") for k, df in sorted(snaps.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_ranks(ranks: DataFrame, n: int, factor: float = REPORT_FACTOR) -> DataFrame:
    """Pages whose rank reaches ``factor / N`` (bound included); empty for N = 0."""
    if n == 0:
        return ranks.where(F.lit(False))
    return ranks.where(F.col("rank") >= F.lit(factor / n))


def order_ranks(ranks: DataFrame) -> DataFrame:
    """``position, title, rank``: total order by rank descending, then title."""
    return number_rows(ranks, rank_order()).select("position", "title", "rank")


def rank_until_stable(
    graph: LinkGraph,
    n: int,
    tolerance: float = 1e-12,
    max_rounds: int = 200,
    damping: float = DAMPING,
    **layout,
) -> tuple[DataFrame, int]:
    """Repeat rounds until no rank moves by more than ``tolerance`` (or ``max_rounds``).

    Returns the last ranks and the number of rounds run. Each round is one job: the new
    ranks are written to the checkpoint folder (cutting the lineage) and the largest
    change is gathered while they are written, through an observed metric - a single
    number for the driver. A round's folder is removed once the next one is written.
    Broadcast ranks pass through the driver in every round, so the more rounds may run, the
    fewer titles are broadcast.
    """
    layout.setdefault("broadcast_limit", BROADCAST_RANKS * ROUNDS // max(max_rounds, ROUNDS))
    spark = graph.vertices.sparkSession
    if n == 0:
        return spark.createDataFrame([], RANK_SCHEMA), 0
    inputs = prepare_rounds(graph.weighted_edges(), graph.ranked, **layout)
    ranks = initial_ranks(graph, n)
    ranks_table: str | None = None
    rounds = 0
    previous: str | None = None
    try:
        while rounds < max_rounds:
            rounds += 1
            seen = Observation(f"rank-change-{rounds}")
            moved = inputs.step(ranks_table, ranks, n, damping, with_change=True)
            folder = new_folder(spark, "round")
            ranks_table = inputs.save_ranks(moved.observe(seen, F.max("_d").alias("change")).drop("_d"), folder)
            ranks = spark.read.schema(RANK_SCHEMA).parquet(folder)
            if previous:
                remove_own_folder(spark, previous)
            previous = folder
            change = seen.get.get("change")
            if change is None or change <= tolerance:
                break
    finally:
        inputs.drop()
    return ranks, rounds


def rank_mass(graph: LinkGraph, snaps: dict[int, DataFrame]) -> DataFrame:
    """Per round: ``iteration, pages, rank_sum, lost_rank``; lost rank is the rank of
    titles without out-edges, which the next round drops."""
    od = graph.vertices.select("title", F.coalesce(F.col("out_degree"), F.lit(0)).alias("_od"))
    rows = None
    for k, df in sorted(snaps.items()):
        one = (
            df.join(od, "title", "left")
            .agg(
                F.count(F.lit(1)).alias("pages"),
                F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
                F.coalesce(F.sum(F.when(F.coalesce(F.col("_od"), F.lit(0)) == 0, F.col("rank")).otherwise(0.0)), F.lit(0.0)).alias("lost_rank"),
            )
            .select(F.lit(k).alias("iteration"), "pages", "rank_sum", "lost_rank")
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows



def rank_movement(first: DataFrame, last: DataFrame) -> DataFrame:
    """``title, rank_iter1, rank_iter8, position_iter1, position_iter8, rank_change``:
    each title's rank and full-order position in two rounds."""
    a = number_rows(first, rank_order()).select("title", F.col("rank").alias("rank_iter1"), F.col("position").alias("position_iter1"))
    b = number_rows(last, rank_order()).select("title", F.col("rank").alias("rank_iter8"), F.col("position").alias("position_iter8"))
    return a.join(b, "title", "full").select(
        "title",
        "rank_iter1",
        "rank_iter8",
        "position_iter1",
        "position_iter8",
        (F.col("rank_iter8") - F.col("rank_iter1")).alias("rank_change"),
    )


def top_ranked(ranks: DataFrame, graph: LinkGraph, k: int = 100) -> DataFrame:
    """The ``k`` highest ranked titles with their in-degree: ``position, title, rank,
    in_edges``. Only the top ``k`` rows are joined with the degrees."""
    top = top_rows(ranks, rank_order(), k)
    deg = graph.vertices.select("title", "in_edges")
    return top.join(deg, "title", "left").select(
        "position", "title", "rank", F.coalesce(F.col("in_edges"), F.lit(0)).cast("bigint").alias("in_edges")
    )
