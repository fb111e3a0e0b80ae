"""Rankings of several versions of the wiki in one job: as it stood at the end of each month, or
with its red links mended.

A record stands from the month it was written until the next month in which its title was written
again, so the graph is stored once, with the months in which each link holds, instead of once
per month. A title that exists stays, so a link holds from the first month of its target on.
Ranks are kept per version and title, and every round advances all versions together.

Mending a red link leaves every other link as it is, so the mended wiki is the old one with some
edges added.

The list of months is as long as the wiki's life, a few hundred at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..storage import cut_lineage, materialize, remove_own_folder
from .fixes import fixable_red_links
from .graph import LinkGraph
from .quality import newest_revision
from .rank import DAMPING, REPORT_FACTOR, ROUNDS, rank_order
from .reach import number_graph

ENDLESS = 1 << 30


def _month(time: Column) -> Column:
    """UTC months since 1970."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def standing_records(revisions: DataFrame) -> DataFrame:
    """``title, has_body, links, since, until``: each title's newest record of every month in which it was
    written, and the months in which it stands (``until`` itself not included)."""
    monthly = revisions.groupBy("title", _month(F.col("revision_time")).alias("since")).agg(newest_revision("has_body", "links").alias("r"))
    # One row per month of a title, however often it was written.
    after = F.lead("since").over(Window.partitionBy("title").orderBy("since"))
    return monthly.select("title", "r.has_body", "r.links", "since", F.coalesce(after, F.lit(ENDLESS)).alias("until"))


def _each_version(versions: list[int]) -> Column:
    """One row for each version from ``since`` until ``until``."""
    every = F.array(*[F.lit(v) for v in versions]).cast("array<int>")
    return F.explode(F.filter(every, lambda v: (v >= F.col("since")) & (v < F.col("until")))).alias("version")


def rank_versions(links: DataFrame, pages: DataFrame, versions: list[int], rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Ranks of several versions of one graph, in the same rounds: ``version, title, rank, in_edges, n``.

    ``links`` (``src, dst, edges, since, until``) and ``pages`` (``title, since, until``) hold in the versions
    from ``since`` until ``until``, which is not included; ``edges`` counts parallel ones."""
    spark = links.sparkSession
    ends = F.array(
        F.struct(F.col("src").alias("title"), F.col("edges").alias("out_degree"), F.lit(0).alias("in_edges")),
        F.struct(F.col("dst").alias("title"), F.lit(0).alias("out_degree"), F.col("edges").alias("in_edges")),
    )
    linked = links.select("src", "dst", "edges", _each_version(versions)).select("version", F.explode(ends).alias("e")).select("version", "e.*")
    bodies = pages.select(_each_version(versions), "title", F.lit(0).alias("out_degree"), F.lit(0).alias("in_edges"), F.lit(True).alias("has_body"))
    vertices = linked.withColumn("has_body", F.lit(False)).unionByName(bodies).groupBy("version", "title").agg(
        F.sum("out_degree").alias("out_degree"), F.sum("in_edges").alias("in_edges"), F.bool_or("has_body").alias("has_body")
    )
    vertices = materialize(vertices.where(F.col("has_body") | (F.col("in_edges") > 0)))
    sizes = vertices.groupBy("version").agg(F.count_if("has_body").alias("n")).where(F.col("n") > 0)
    # One row per version.
    vertices = materialize(vertices.join(F.broadcast(sizes), "version"))

    static = ["out_degree", "in_edges", "n"]
    keep = vertices.select("version", "title", F.lit(0.0).alias("c"), *static)
    ranks, path = vertices.where("has_body").select("version", "title", (1.0 / F.col("n")).alias("rank"), *static), None
    for _ in range(rounds):
        sent = ranks.where(F.col("out_degree") > 0).select(F.col("title").alias("src"), "version", (F.col("rank") / F.col("out_degree")).alias("share"))
        holds = (F.col("version") >= F.col("since")) & (F.col("version") < F.col("until"))
        # Rebalanced, so that both sides are shuffled for the join and a hot source can be split.
        received = links.join(sent.hint("rebalance"), "src").where(holds)
        received = received.select("version", F.col("dst").alias("title"), (F.col("share") * F.col("edges")).alias("c"), *[F.lit(None).cast("bigint").alias(c) for c in static])
        summed = received.unionByName(keep).groupBy("version", "title").agg(F.sum("c").alias("s"), *[F.max(c).alias(c) for c in static])
        rank = F.lit(damping) * F.col("s") + F.lit(1.0 - damping) / F.col("n")
        ranks, written = cut_lineage(summed.select("version", "title", rank.alias("rank"), *static))
        if path:
            remove_own_folder(spark, path)
        path = written
    return ranks.select("version", "title", "rank", "in_edges", "n")


def rank_snapshots(revisions: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``month, title, rank, n``: ranks after ``rounds`` rounds in each month's snapshot of ``n`` pages;
    ``month`` counts from 1970. Takes :func:`~wikirank.operators.quality.linked_revisions`."""
    records = materialize(standing_records(revisions))
    months = sorted(r["since"] for r in records.select("since").distinct().collect())
    firsts = records.groupBy(F.col("title").alias("dst")).agg(F.min("since").alias("first"))
    links = records.select(F.col("title").alias("src"), F.explode("links").alias("dst"), "since", "until")
    # Rebalanced, so that both sides are shuffled for the join and a hub can be split.
    held = links.join(firsts.hint("rebalance"), "dst").withColumn("since", F.greatest("since", "first"))
    held = held.where(F.col("since") < F.col("until")).select("src", "dst", F.lit(1).cast("bigint").alias("edges"), "since", "until")
    ranks = rank_versions(materialize(held), records.where("has_body"), months, rounds, damping)
    return ranks.select(F.col("version").alias("month"), "title", "rank", "n")


def monthly_rankings(revisions: DataFrame, factor: float = REPORT_FACTOR) -> DataFrame:
    """``month, title, rank, position, previous_position``: the thresholded ranking of each month, with
    the title's position in the snapshot before."""
    ranks = rank_snapshots(revisions)
    kept = ranks.where(F.col("rank") >= F.lit(factor) / F.col("n")).select("month", "title", "rank")
    placed = materialize(number_rows(kept, rank_order(), ["month"]))
    # The snapshot after each month; months without any revision have none.
    after = ranks.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    before = placed.join(F.broadcast(after), "month").select(F.col("next").alias("month"), "title", F.col("position").alias("previous_position"))
    first_day = F.make_date((F.col("month") / 12).cast("int") + 1970, F.col("month") % 12 + 1, F.lit(1))
    return placed.join(before, ["month", "title"], "left").select(first_day.alias("month"), "title", "rank", "position", "previous_position")


def rank_repaired_links(graph: LinkGraph, rounds: int = ROUNDS) -> DataFrame:
    """``title, in_edges_before, in_edges_after, rank_before, rank_after``: the ranking with every red
    link that has a simple fix pointed at its page, beside the ranking as it is."""
    fixes = fixable_red_links(graph).select(F.col("target").alias("red"), F.col("fixed_title").alias("dst"))
    links = graph.records.select("record_id", F.col("title").alias("src"), "links", F.explode("links").alias("red"))
    # Rebalanced, so that both sides are shuffled for the join and a hot red link can be split.
    mended = links.join(fixes.hint("rebalance"), "red")
    mended = mended.where((F.col("dst") != F.col("src")) & ~F.array_contains("links", F.col("dst")))
    added = mended.select("record_id", "src", "dst").distinct().groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edges"))
    held = graph.edges.withColumn("since", F.lit(0)).unionByName(added.withColumn("since", F.lit(1)))
    # Every round shuffles the links, so titles are numbers there.
    titles, links = number_graph(graph.titles, held.withColumn("until", F.lit(2)))
    pages = titles.join(graph.pages.select("title"), "title", "left_semi").select(F.col("id").alias("title"), F.lit(0).alias("since"), F.lit(2).alias("until"))
    ranks = rank_versions(links, pages, [0, 1], rounds)
    before, after = F.col("version") == 0, F.col("version") == 1
    found = ranks.groupBy(F.col("title").alias("id")).agg(
        F.coalesce(F.max(F.when(before, F.col("in_edges"))), F.lit(0)).alias("in_edges_before"),
        F.max(F.when(after, F.col("in_edges"))).alias("in_edges_after"),
        F.max(F.when(before, F.col("rank"))).alias("rank_before"),
        F.max(F.when(after, F.col("rank"))).alias("rank_after"),
    )
    return titles.join(found, "id").drop("id")
