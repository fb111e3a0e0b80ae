"""The link graph of a dump: titles, pages, edges, red links and per-title degrees.

Sets, as used throughout the library:

* T - titles of all kept records;
* V - titles of T with at least one kept record that has a body; N = |V|;
* E - links (src, dst) from records with a body to a target in T, self links and
  repeats within one record removed. Records sharing a title each add their links, so
  a pair can carry several parallel edges; E is stored once per distinct pair with the
  parallel count in ``edges``;
* U - ranked titles: V together with every target of E.

Scale notes. Links are counted per (src, dst) with a hash aggregate before anything is
joined, so a title carried by a third of all records (a sandbox page) is collapsed map
side. Classifying targets is a single left join of the distinct pairs with T on ``dst``;
both sides are shuffled for it, so adaptive execution broadcasts T if its measured size allows,
and else splits the partition of a hub that draws a large share of links. Degrees are
partial/final aggregates, never collected lists, so no row holds a hub's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..storage import join_side, materialize
from . import parse

_LEVEL = StorageLevel.MEMORY_AND_DISK


@dataclass
class LinkGraph:
    """Persisted building blocks of one dump's graph."""

    records: DataFrame  # record_id, title, has_body, links (per record, distinct, no self)
    titles: DataFrame  # T: title, has_body, records, with_body
    links: DataFrame  # src, dst, links, is_red: every distinct (src, dst) link pair
    vertices: DataFrame  # T with degrees: title, has_body, records, out_degree, in_edges, referring_pages, ranked

    @property
    def edges(self) -> DataFrame:
        """E: ``src, dst, edges`` (parallel count), one row per distinct pair."""
        return self.links.where(~F.col("is_red")).select("src", "dst", F.col("links").alias("edges"))

    @property
    def red_links(self) -> DataFrame:
        """Red links: ``src, dst, links`` for targets that are not in T."""
        return self.links.where(F.col("is_red")).select("src", "dst", "links")

    @property
    def pages(self) -> DataFrame:
        """V with out-degrees: ``title, out_degree``."""
        return self.vertices.where(F.col("has_body")).select("title", "out_degree")

    @property
    def ranked(self) -> DataFrame:
        """U: ``title``."""
        return self.vertices.where(F.col("ranked")).select("title")

    def weighted_edges(self) -> DataFrame:
        """E with the source's out-degree: ``src, dst, edges, out_degree``; the static part
        of every rank round."""
        od = self.vertices.where(F.col("has_body") & (F.col("out_degree") > 0)).select(
            F.col("title").alias("src"), "out_degree"
        )
        return self.edges.join(join_side(od), "src")

    def page_count(self) -> int:
        """N, the number of titles with a body (an action returning one number)."""
        return self.titles.where(F.col("has_body")).count()

    def release(self) -> None:
        for df in (self.titles, self.links, self.vertices):
            df.unpersist()


def build_graph(records: DataFrame) -> LinkGraph:
    """Parse raw blocks (``record_id, xml``) once and derive T, E, red links and degrees."""
    return graph_from_link_records(parse.link_records(records))


def graph_from_link_records(link_recs: DataFrame) -> LinkGraph:
    """Build the graph from parsed records (``record_id, title, has_body, links``, one
    row per record, as :func:`~wikirank.operators.parse.link_records` gives)."""
    # Stored, not cached: a plan that reads the source folder must not stay in the session's
    # cache, where a later job on the same folder would find it in place of new files.
    recs = materialize(link_recs)
    titles = recs.groupBy("title").agg(
        F.bool_or("has_body").alias("has_body"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("has_body")).alias("with_body"),
    )
    pairs = (
        recs.where(F.col("has_body"))
        .select(F.col("title").alias("src"), F.explode("links").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    titles = titles.persist(_LEVEL)
    known = join_side(titles.select(F.col("title").alias("dst"), F.lit(True).alias("_known")))
    links = (
        pairs.join(known, "dst", "left")
        .select("src", "dst", "links", F.col("_known").isNull().alias("is_red"))
        .persist(_LEVEL)
    )
    edges = links.where(~F.col("is_red"))
    out_deg = edges.groupBy(F.col("src").alias("title")).agg(F.sum("links").alias("_od"))
    in_deg = edges.groupBy(F.col("dst").alias("title")).agg(
        F.sum("links").alias("_ie"), F.count(F.lit(1)).alias("_rp")
    )
    vertices = (
        titles.join(out_deg, "title", "left")
        .join(in_deg, "title", "left")
        .select(
            "title",
            "has_body",
            "records",
            "with_body",
            F.when(F.col("has_body"), F.coalesce(F.col("_od"), F.lit(0)))
            .cast("bigint")
            .alias("out_degree"),
            F.coalesce(F.col("_ie"), F.lit(0)).cast("bigint").alias("in_edges"),
            F.coalesce(F.col("_rp"), F.lit(0)).cast("bigint").alias("referring_pages"),
        )
        .withColumn("ranked", F.col("has_body") | (F.col("in_edges") > 0))
        .persist(_LEVEL)
    )
    return LinkGraph(recs, titles, links, vertices)


def remove_red_links(graph: LinkGraph) -> DataFrame:
    """E: ``src, dst, edges``."""
    return graph.edges


def find_red_links(graph: LinkGraph) -> DataFrame:
    """Red links with their referrers: ``src, dst, links``."""
    return graph.red_links


def page_count(graph: LinkGraph) -> DataFrame:
    """One row ``n``: the number of titles of V (0 for an empty dump)."""
    return graph.titles.agg(F.count_if(F.col("has_body")).cast("bigint").alias("n"))


def out_degree(graph: LinkGraph) -> DataFrame:
    """``title, out_degree`` for every page of V; parallel edges counted, 0 when none."""
    return graph.pages


def outlink_graph(graph: LinkGraph) -> DataFrame:
    """Adjacency lists: ``title, outlinks`` for each page of V, targets sorted, a target
    repeated once per parallel edge, empty for pages without surviving links.

    The list of one page is built from its distinct pairs, each expanded to its parallel
    count, so the shuffle moves one row per distinct pair, not per record.
    """
    lists = graph.edges.groupBy(F.col("src").alias("title")).agg(
        F.array_sort(F.flatten(F.collect_list(F.array_repeat("dst", F.col("edges").cast("int"))))).alias("_l")
    )
    return graph.pages.join(lists, "title", "left").select(
        "title", F.coalesce(F.col("_l"), T.empty_string_array()).alias("outlinks")
    )


def inlink_index(graph: LinkGraph) -> DataFrame:
    """Inverted index: ``title, is_red, inlinks`` for every title of T and every red
    target; sources listed once per linking record, sorted; empty for unlinked titles."""
    lists = graph.links.groupBy(F.col("dst").alias("title")).agg(
        F.first("is_red").alias("is_red"),
        F.array_sort(F.flatten(F.collect_list(F.array_repeat("src", F.col("links").cast("int"))))).alias("inlinks"),
    )
    return lists.join(
        graph.titles.select("title", F.lit(False).alias("_t")), "title", "full"
    ).select(
        "title",
        F.coalesce(F.col("is_red"), F.lit(False)).alias("is_red"),
        F.coalesce(F.col("inlinks"), T.empty_string_array()).alias("inlinks"),
    )
