"""Runnable jobs: each takes a SparkSession and the folder that holds the loader's tables
(``page_records.parquet``, ``dump_files.parquet``, ``run_files.parquet``) and returns a
DataFrame. Jobs that store files write them to a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..operators import components as CC
from ..operators import fixes as FX
from ..operators import graph as G
from ..operators import history as H
from ..operators import labels as LB
from ..operators import parse as P
from ..operators import quality as Q
from ..operators import rank as R
from ..operators import reach as RE
from ..operators import related as REL
from ..operators import reports as REP
from ..operators import sketches as S
from ..operators import snapshots as SN
from ..operators import two_hop as TH
from ..sources import layouts as L
from ..sources import run_files as RF
from ..sources.records import read_page_records
from ..storage import cut_lineage, materialize, new_folder
from ..streaming import refresh as ST
from . import corpus as C
from . import published_runs as PR
from . import stored_runs as SR


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_page_records(spark, f"{root.rstrip('/')}/page_records.parquet")


def _graph(spark: SparkSession, root: str) -> G.LinkGraph:
    return G.build_graph(_records(spark, root))


# --- parsing -------------------------------------------------------------------------


def parse_pages(spark: SparkSession, root: str) -> DataFrame:
    """Kept records with normalized title and first body."""
    return P.parse_pages(_records(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Raw link texts of each kept record, in order."""
    return P.extract_links(_records(spark, root))


def normalize_links(spark: SparkSession, root: str) -> DataFrame:
    """Normalized link targets per record."""
    return P.normalize_links(_records(spark, root))


def drop_self_links(spark: SparkSession, root: str) -> DataFrame:
    """Targets without the record's own title."""
    return P.drop_self_links(_records(spark, root))


def dedupe_links(spark: SparkSession, root: str) -> DataFrame:
    """Each target once per record, sorted."""
    return P.dedupe_links(_records(spark, root))


# --- graph ---------------------------------------------------------------------------


def remove_red_links(spark: SparkSession, root: str) -> DataFrame:
    """The edge set E with parallel counts."""
    return G.remove_red_links(_graph(spark, root))


def find_red_links(spark: SparkSession, root: str) -> DataFrame:
    """Links to titles no record has, with referrers."""
    return G.find_red_links(_graph(spark, root))


def inlink_index(spark: SparkSession, root: str) -> DataFrame:
    """In-link lists for every title and red target."""
    return G.inlink_index(_graph(spark, root))


def outlink_graph(spark: SparkSession, root: str) -> DataFrame:
    """Out-link lists of pages with a body."""
    return G.outlink_graph(_graph(spark, root))


def page_count(spark: SparkSession, root: str) -> DataFrame:
    """N, titles with a body."""
    pages = P.titled_blocks(_records(spark, root)).where("has_body").select("title").distinct()
    return pages.agg(F.count(F.lit(1)).alias("n"))


def out_degree(spark: SparkSession, root: str) -> DataFrame:
    """Surviving out-links per page."""
    return G.out_degree(_graph(spark, root))


def build_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """First stage, storing in-link lists, out-link lists and the count line."""
    stage = C.build_link_graph(_records(spark, root), new_folder(spark, "link-graph"))
    return stage.adjacency


# --- ranking -------------------------------------------------------------------------


def initial_ranks(spark: SparkSession, root: str) -> DataFrame:
    """1/N on every page with a body."""
    pages = materialize(P.titled_blocks(_records(spark, root)).where("has_body").select("title").distinct())
    return pages.select("title", F.lit(1.0 / max(pages.count(), 1)).alias("rank"))


def rank_contributions(spark: SparkSession, root: str) -> DataFrame:
    """First-round rank carried by each edge."""
    g = _graph(spark, root)
    n = g.page_count()
    return R.rank_contributions(g.weighted_edges(), R.initial_ranks(g, n))


def rank_step(spark: SparkSession, root: str) -> DataFrame:
    """Ranks after round 1."""
    g = _graph(spark, root)
    n = g.page_count()
    return R.iterate_ranks(g, n, rounds=1, snapshots=(1,))[1]


def iterate_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rounds 1 and 8 of the fixed eight."""
    g = _graph(spark, root)
    snaps = R.iterate_ranks(g, g.page_count())
    return R.snapshots_frame(snaps).withColumn("iteration", F.col("iteration").cast("int"))


def _round8(spark: SparkSession, root: str) -> tuple[G.LinkGraph, int, DataFrame]:
    g = _graph(spark, root)
    n = g.page_count()
    return g, n, R.iterate_ranks(g, n, snapshots=(R.ROUNDS,))[R.ROUNDS]


def filter_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Round-8 pages reaching 5/N."""
    _, n, ranks = _round8(spark, root)
    return R.filter_ranks(ranks, n)


def order_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Total order of round-8 ranks with positions."""
    _, _, ranks = _round8(spark, root)
    return R.order_ranks(ranks)


def rank_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Flagship end-to-end ranking with durable rounds and published results."""
    return C.rank_corpus(_records(spark, root), new_folder(spark, "rank-corpus"))


def publish_results(spark: SparkSession, root: str) -> DataFrame:
    """The four published datasets read back."""
    return C.published_frame(_records(spark, root), new_folder(spark, "publish"))


# --- ranking variants ----------------------------------------------------------------


def rank_until_stable(spark: SparkSession, root: str) -> DataFrame:
    """Rounds until no rank moves by more than 1e-12."""
    g = _graph(spark, root)
    ranks, rounds = R.rank_until_stable(g, g.page_count())
    return ranks.select("title", "rank", F.lit(rounds).cast("int").alias("rounds"))


def rank_mass_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Total and lost rank per round."""
    g = _graph(spark, root)
    snaps = R.iterate_ranks(g, g.page_count(), snapshots=range(0, R.ROUNDS + 1))
    return R.rank_mass(g, snaps).withColumn("iteration", F.col("iteration").cast("int"))


def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Rank and position after round 1 against round 8."""
    g = _graph(spark, root)
    snaps = R.iterate_ranks(g, g.page_count(), snapshots=(1, R.ROUNDS))
    return R.rank_movement(snaps[1], snaps[R.ROUNDS])


def top_ranked_pages(spark: SparkSession, root: str) -> DataFrame:
    """100 highest round-8 ranks with in-degree."""
    g, _, ranks = _round8(spark, root)
    return R.top_ranked(ranks, g)


def rank_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of round-8 ranks."""
    _, _, ranks = _round8(spark, root)
    return S.rank_quantiles(ranks)


# --- graph reports -------------------------------------------------------------------


def wanted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Red targets by number of referring pages."""
    return REP.wanted_pages(_graph(spark, root))


def orphan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages nothing links to."""
    return REP.orphan_pages(_graph(spark, root))


def dead_end_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose out-link list is empty."""
    return REP.dead_end_pages(_graph(spark, root))


def bodiless_pages(spark: SparkSession, root: str) -> DataFrame:
    """Titles that exist only without a body."""
    return REP.bodiless_pages(_graph(spark, root))


def in_degree(spark: SparkSession, root: str) -> DataFrame:
    """In-edges and referring pages of ranked titles."""
    return REP.in_degree(_graph(spark, root))


def degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree and in-degree distributions."""
    return REP.degree_histogram(_graph(spark, root))


def top_linked_pages(spark: SparkSession, root: str) -> DataFrame:
    """100 titles with most in-edges."""
    return REP.top_linked_pages(_graph(spark, root))


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Page pairs linking each other."""
    return REP.reciprocal_links(_graph(spark, root))


def broken_link_share(spark: SparkSession, root: str) -> DataFrame:
    """Red share of each page's links."""
    return REP.broken_link_share(_graph(spark, root))


def link_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected components by large-star/small-star rounds."""
    return CC.link_graph_components(_graph(spark, root))


def related_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten pages most closely related to each, judged by who links to both."""
    return REL.related_pages(P.link_records(_records(spark, root)))


def bow_tie_structure(spark: SparkSession, root: str) -> DataFrame:
    """The wiki's mutually reachable core and the pages that lead into it, out of it or past it."""
    return RE.bow_tie_structure(_graph(spark, root))


def link_history(spark: SparkSession, root: str) -> DataFrame:
    """When each link of a page appeared and vanished over the page's revisions."""
    return H.link_history(Q.linked_revisions(_records(spark, root)))


def rank_monthly_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The rankings of the wiki as it stood at the end of each month."""
    return SN.monthly_rankings(Q.linked_revisions(_records(spark, root)))


def rank_repaired_links(spark: SparkSession, root: str) -> DataFrame:
    """In-edges and ranks with the repairable red links mended, beside those of the wiki as it is."""
    return SN.rank_repaired_links(_graph(spark, root))


def link_label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Which page each link label usually means."""
    return LB.link_label_dictionary(_records(spark, root))


def two_hop_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many other titles each page reaches in one or two steps."""
    return TH.two_hop_reach(_graph(spark, root))


def two_hop_reach_estimate(spark: SparkSession, root: str) -> DataFrame:
    """About how many other titles each page reaches in one or two link steps."""
    return TH.two_hop_reach_estimate(_graph(spark, root))


def fixable_red_links(spark: SparkSession, root: str) -> DataFrame:
    """Red links one simple edit would fix."""
    return FX.fixable_red_links(_graph(spark, root))


def repeated_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles carried by several records."""
    return REP.repeated_titles(_graph(spark, root))


def corpus_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the dump's graph."""
    records = _records(spark, root)
    return REP.corpus_profile(G.build_graph(records), records)


# --- estimates -----------------------------------------------------------------------


def approx_page_count(spark: SparkSession, root: str) -> DataFrame:
    """HLL estimates of |T| and N."""
    return S.approx_page_count(P.titled_blocks(_records(spark, root)))


def approx_distinct_targets(spark: SparkSession, root: str) -> DataFrame:
    """HLL estimates of distinct and red targets."""
    return S.approx_distinct_targets(_graph(spark, root))


def approx_wanted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable Misra-Gries heavy hitters among red targets."""
    return S.approx_wanted_pages(_graph(spark, root))


# --- load quality --------------------------------------------------------------------


def record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantined records with their raw xml to a side table and returns
    ``record_id, dump_name, reason``."""
    q = Q.record_quarantine(_records(spark, root))
    side = new_folder(spark, "record-quarantine")
    q.write.parquet(side)
    return spark.read.parquet(side).select("record_id", "dump_name", "reason")


def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Blocks the loader stored more than once."""
    return Q.duplicate_loads(_records(spark, root))


def dump_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Loaded blocks per dump file against the manifest."""
    manifest = spark.read.parquet(f"{root.rstrip('/')}/dump_files.parquet")
    return Q.dump_load_audit(_records(spark, root), manifest)


def title_variants(spark: SparkSession, root: str) -> DataFrame:
    """Titles written in several raw forms."""
    return Q.title_variants(_records(spark, root))


def upsert_latest_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Merges the records into an empty current-pages table, stores it, then merges the
    same records again into the stored table (a replay), which must change nothing."""
    records = _records(spark, root)
    folder = new_folder(spark, "current-pages")
    first = materialize(Q.merge_latest_revisions(None, records), f"{folder}/v1")
    return materialize(Q.merge_latest_revisions(first, records), f"{folder}/v2")


# --- stopped runs --------------------------------------------------------------------


def _run_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/run_files.parquet")


def read_link_lists(spark: SparkSession, root: str) -> DataFrame:
    """Committed stored in-link and out-link lists."""
    return RF.link_lists(RF.committed_lines(_run_files(spark, root)))


def read_rank_state(spark: SparkSession, root: str) -> DataFrame:
    """Committed stored rank state lines."""
    return RF.rank_state(RF.committed_lines(_run_files(spark, root)))


def stored_run_inventory(spark: SparkSession, root: str) -> DataFrame:
    """How far each stopped run got."""
    return SR.stored_run_inventory(_run_files(spark, root))


def stored_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantined lines to a side table and returns them."""
    side = new_folder(spark, "line-quarantine")
    SR.stored_line_quarantine(_run_files(spark, root)).write.parquet(side)
    return spark.read.parquet(side)


def prune_stored_inlinks(spark: SparkSession, root: str) -> DataFrame:
    """Also writes the rebuilt lists per run in the out-link layout."""
    lists, _ = cut_lineage(SR.prune_stored_inlinks(_run_files(spark, root)))
    line = F.concat(F.col("title"), F.lit("\t "), F.array_join("outlinks", "\t"))
    lists.select("run_id", line.alias("value")).write.partitionBy("run_id").text(new_folder(spark, "pruned-outlinks"))
    return lists


def count_stored_pages(spark: SparkSession, root: str) -> DataFrame:
    """Also writes the count line ``N = <n>⇥`` per run."""
    counts, _ = cut_lineage(SR.count_stored_pages(_run_files(spark, root)))
    counts.select("run_id", L.count_line(F.col("n")).alias("value")).write.partitionBy("run_id").text(
        new_folder(spark, "page-counts")
    )
    return counts


def transpose_stored_outlinks(spark: SparkSession, root: str) -> DataFrame:
    """In-link lists rebuilt from stored out-link lists."""
    return SR.transpose_stored_outlinks(_run_files(spark, root))


def rank_round_from_state(spark: SparkSession, root: str) -> DataFrame:
    """Next round of each stopped run."""
    return SR.rank_round_from_state(_run_files(spark, root), new_folder(spark, "next-round"))


def iterate_from_stored_state(spark: SparkSession, root: str) -> DataFrame:
    """Each stopped run continued to round 8."""
    return SR.iterate_from_stored_state(_run_files(spark, root), new_folder(spark, "continued-rounds"))


def report_stored_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Report of each run's last stored round."""
    return SR.report_stored_ranking(_run_files(spark, root), new_folder(spark, "stored-rankings"))


def resume_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every stopped run finished through the reports."""
    return SR.resume_stopped_runs(_run_files(spark, root), new_folder(spark, "resumed-runs"))


def publish_resumed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Finishes every stopped run and publishes its graph, page count and rankings."""
    return PR.publish_resumed_runs(_run_files(spark, root), new_folder(spark, "published-runs"))


# --- streams -------------------------------------------------------------------------


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return ST.record_stream(spark, root)


def stream_parse_pages(spark: SparkSession, root: str) -> DataFrame:
    """Kept records from a stream, keyed by record_id."""
    return ST.stream_parse_pages(_stream(spark, root), new_folder(spark, "stream-parse"))


def stream_outlink_graph(spark: SparkSession, root: str) -> DataFrame:
    """Out-link lists kept current over a stream."""
    return ST.stream_outlink_graph(_stream(spark, root), new_folder(spark, "stream-outlinks"))


def stream_wanted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Red-target counts kept current over a stream."""
    return ST.stream_wanted_pages(_stream(spark, root), new_folder(spark, "stream-wanted"))


def stream_page_count(spark: SparkSession, root: str) -> DataFrame:
    """Running title count and N."""
    return ST.stream_page_count(_stream(spark, root), new_folder(spark, "stream-count"))


def stream_revisions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Revisions per day with late rows."""
    return ST.stream_revisions_per_day(_stream(spark, root), new_folder(spark, "stream-days"))


def stream_rank_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rankings republished after every batch."""
    return ST.stream_rank_refresh(_stream(spark, root), new_folder(spark, "stream-rank"))


# --- text sinks, read back -----------------------------------------------------------


def write_link_lists(spark: SparkSession, root: str) -> DataFrame:
    """Writes the dump's out-link and in-link lists as text and returns the written
    lines: ``direction, line``."""
    g = _graph(spark, root)
    folder = new_folder(spark, "link-lists")
    L.write_lines(L.outlink_lines(G.outlink_graph(g)), f"{folder}/out")
    L.write_lines(L.inlink_lines(G.inlink_index(g)), f"{folder}/in")
    out = L.read_lines(spark, f"{folder}/out").select(F.lit("out").alias("direction"), "line")
    inn = L.read_lines(spark, f"{folder}/in").select(F.lit("in").alias("direction"), "line")
    return out.unionByName(inn)


def write_rank_state(spark: SparkSession, root: str) -> DataFrame:
    """Writes the round-8 rank state with out-links and returns it as read back:
    ``title, rank, outlinks``."""
    g, _, ranks = _round8(spark, root)
    folder = new_folder(spark, "rank-state")
    L.write_lines(L.rank_state_lines(ranks, G.outlink_graph(g)), folder)
    t, rank, outlinks = L.parse_rank_state_line(F.col("line"))
    return L.read_lines(spark, folder).select(t.alias("title"), rank.alias("rank"), outlinks.alias("outlinks"))


def write_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Writes the round-8 report in order and returns it as read back in file and line
    order: ``position, title, rank``."""
    g, n, ranks = _round8(spark, root)
    folder = new_folder(spark, "ranking")
    rep = C.report(ranks, n)
    L.write_lines(L.ranking_lines(rep.orderBy("position")), folder)
    back = number_rows(L.read_ordered_lines(spark, folder), [F.col("file"), F.col("block"), F.col("seq")])
    t, rank = L.parse_ranking_line(F.col("line"))
    return back.select("position", t.alias("title"), rank.alias("rank"))


def rank_by_namespace(spark: SparkSession, root: str) -> DataFrame:
    """Ranked titles, round-8 rank mass and top page per title namespace."""
    _, _, ranks = _round8(spark, root)
    return REP.rank_by_namespace(ranks)
