"""End-to-end ranking jobs over dump records.

``build_link_graph`` is the first stage (parse, in-link index, red-link pruning, out-link
lists, page count). ``rank_corpus`` is the whole job: it adds the fixed number of rank
rounds, each stored durably so a stopped job resumes, and the thresholded rankings, and
publishes ``outlinks``, ``page_count``, ``ranking_iter1`` and ``ranking_iter8``.

The only values that reach the Python driver are N and per-partition row counts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..operators import graph as G
from ..operators import rank as R
from ..sources import layouts as L
from ..storage import materialize, move_into_place, path_exists, read_committed


@dataclass
class LinkGraphStage:
    graph: G.LinkGraph
    adjacency: DataFrame  # title, outlinks, out_degree
    n: int


def build_link_graph(records: DataFrame, out_dir: str | None = None) -> LinkGraphStage:
    """Parse dump records and store the first-stage outputs under ``out_dir``:
    ``inlinks`` (in-link lists with red marks), ``outlinks`` (out-link lists) and
    ``count`` (the ``N = <n>⇥`` line)."""
    graph = G.build_graph(records)
    adjacency = G.outlink_graph(graph).withColumn("out_degree", F.size("outlinks").cast("bigint"))
    n = graph.page_count()
    if out_dir:
        L.write_lines(L.inlink_lines(G.inlink_index(graph)), f"{out_dir}/inlinks")
        L.write_lines(L.outlink_lines(adjacency), f"{out_dir}/outlinks")
        spark = records.sparkSession
        L.write_lines(spark.range(1).select(L.count_line(F.lit(n)).alias("value")), f"{out_dir}/count")
    return LinkGraphStage(graph, adjacency, n)


def report(ranks: DataFrame, n: int, factor: float = R.REPORT_FACTOR) -> DataFrame:
    """Thresholded ranking with positions: ``title, rank, position``."""
    kept = R.filter_ranks(ranks, n, factor)
    return number_rows(kept, R.rank_order()).select("title", "rank", "position")


def rank_corpus(
    records: DataFrame,
    out_dir: str,
    rounds: int = R.ROUNDS,
    report_rounds: Sequence[int] = R.SNAPSHOTS,
    factor: float = R.REPORT_FACTOR,
    damping: float = R.DAMPING,
    single_file: bool = False,
) -> DataFrame:
    """Dump records in; published graph, count and rankings out.

    Returns ``iteration, title, rank, position``: one row per reported (round, title),
    positions 1-based within each round's report. Rank state of every round is kept
    under ``out_dir/state`` and reused when the job is run again on the same folder.
    """
    return rank_graph(G.build_graph(records), out_dir, rounds, report_rounds, factor, damping, single_file)


def rank_graph(
    graph: G.LinkGraph,
    out_dir: str,
    rounds: int = R.ROUNDS,
    report_rounds: Sequence[int] = R.SNAPSHOTS,
    factor: float = R.REPORT_FACTOR,
    damping: float = R.DAMPING,
    single_file: bool = False,
) -> DataFrame:
    """:func:`rank_corpus` from an already built graph."""
    settings = {"rounds": rounds, "report_rounds": sorted(report_rounds), "factor": factor, "damping": damping}
    check_same_input(graph.records, settings, f"{out_dir}/state/input")
    adjacency = G.outlink_graph(graph).withColumn("out_degree", F.size("outlinks").cast("bigint"))
    stage = LinkGraphStage(graph, adjacency, graph.page_count())
    snaps = R.iterate_ranks(
        stage.graph,
        stage.n,
        rounds=rounds,
        snapshots=report_rounds,
        damping=damping,
        state_dir=f"{out_dir}/state",
    )
    reports = {k: report(snaps[k], stage.n, factor) for k in sorted(snaps)}
    return publish_reports(stage.adjacency, stage.n, reports, out_dir, single_file)


def publish_reports(adjacency: DataFrame, n: int, reports: dict[int, DataFrame], out_dir: str, single_file: bool = False) -> DataFrame:
    """Publish the results (:func:`publish_results`) and return the reports as one table:
    ``iteration, title, rank, position``."""
    publish_results(adjacency, n, reports, out_dir, single_file=single_file)
    out = adjacency.sparkSession.createDataFrame([], "iteration int, title string, rank double, position bigint")
    for k, rep in reports.items():
        out = out.unionByName(rep.select(F.lit(k).cast("int").alias("iteration"), "title", "rank", "position"))
    return out


def check_same_input(records: DataFrame, settings: dict, folder: str) -> None:
    """Tie an output folder to the records and settings of its first run, and refuse others:
    a re-run reuses stored rounds and published datasets. The fingerprint of the records
    does not depend on their order."""
    spark = records.sparkSession
    row = F.xxhash64(*records.columns)
    found = records.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 30)))).first()
    now = json.dumps([list(found), settings])
    stored = read_committed(spark, folder)
    if stored is None:
        materialize(spark.createDataFrame([(now,)], "input string"), folder)
    elif stored.first()["input"] != now:
        raise ValueError(f"{folder} belongs to a run on other records or settings; use a new output folder")


def publish_results(
    adjacency: DataFrame,
    n: int,
    reports: dict[int, DataFrame],
    root: str,
    single_file: bool = False,
) -> None:
    """Write ``outlinks``, ``page_count`` and ``ranking_iter<k>`` folders under ``root``.

    Out-link lists are written in title order and rankings in report order, so reading
    the part files in name order gives the published order. A dataset is written under
    ``state`` and moved into place when complete; a re-run keeps the ones that are in place.
    """
    spark = adjacency.sparkSession

    def publish(lines: DataFrame, name: str, one_file: bool) -> None:
        path = f"{root}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return
        written = f"{root}/state/publishing/{name}-{uuid.uuid4().hex[:12]}"
        L.write_lines(lines, written, one_file)
        move_into_place(spark, written, path)

    publish(L.outlink_lines(adjacency.orderBy("title")), "outlinks", single_file)
    publish(spark.range(1).select(L.count_line(F.lit(n)).alias("value")), "page_count", True)
    for k, rep in reports.items():
        publish(L.ranking_lines(rep.orderBy("position")), f"ranking_iter{k}", single_file)


def published_frame(records: DataFrame, root: str, rounds: int = R.ROUNDS, report_rounds: Sequence[int] = R.SNAPSHOTS) -> DataFrame:
    """Run the job into ``root`` and read the four published datasets back as one table:
    ``dataset, position, title, rank, outlinks, n``."""
    rank_corpus(records, root, rounds=rounds, report_rounds=report_rounds)
    spark = records.sparkSession
    parts = []
    out = number_rows(L.read_ordered_lines(spark, f"{root}/outlinks"), [F.col("file"), F.col("block"), F.col("seq")])
    t, links = L.parse_outlink_line(F.col("line"))
    parts.append(out.select(F.lit("outlinks").alias("dataset"), "position", t.alias("title"), F.lit(None).cast("double").alias("rank"), links.alias("outlinks"), F.lit(None).cast("bigint").alias("n")))
    cnt = L.read_lines(spark, f"{root}/page_count")
    parts.append(cnt.select(F.lit("page_count").alias("dataset"), F.lit(1).cast("bigint").alias("position"), F.lit(None).cast("string").alias("title"), F.lit(None).cast("double").alias("rank"), F.lit(None).cast("array<string>").alias("outlinks"), L.parse_count_line(F.col("line")).alias("n")))
    for k in report_rounds:
        lines = number_rows(L.read_ordered_lines(spark, f"{root}/ranking_iter{k}"), [F.col("file"), F.col("block"), F.col("seq")])
        title, rank = L.parse_ranking_line(F.col("line"))
        parts.append(lines.select(F.lit(f"ranking_iter{k}").alias("dataset"), "position", title.alias("title"), rank.alias("rank"), F.lit(None).cast("array<string>").alias("outlinks"), F.lit(None).cast("bigint").alias("n")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
