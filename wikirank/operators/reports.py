"""Editorial reports over a :class:`~wikirank.operators.graph.LinkGraph`.

All of them are projections, filters and aggregates of the persisted vertex table (one
row per title with its degrees) and the distinct link pairs; none gathers a title's
neighbours into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.order import number_rows, top_rows
from .graph import LinkGraph

TOP_K = 100


def wanted_pages(graph: LinkGraph) -> DataFrame:
    """Red targets by demand: ``position, title, referring_pages, referring_records``."""
    per_target = graph.red_links.groupBy(F.col("dst").alias("title")).agg(
        F.count(F.lit(1)).alias("referring_pages"), F.sum("links").alias("referring_records")
    )
    order = [F.col("referring_pages").desc(), F.col("referring_records").desc(), F.col("title").asc()]
    return number_rows(per_target, order).select("position", "title", "referring_pages", "referring_records")


def orphan_pages(graph: LinkGraph) -> DataFrame:
    """Pages of V that no edge of E reaches: ``title, out_degree``."""
    v = graph.vertices
    return v.where(F.col("has_body") & (F.col("in_edges") == 0)).select("title", "out_degree")


def red_links_per_page(graph: LinkGraph) -> DataFrame:
    """``title, red_links``: (record, target) links of each source that point outside T."""
    return graph.red_links.groupBy(F.col("src").alias("title")).agg(F.sum("links").alias("red_links"))


def dead_end_pages(graph: LinkGraph) -> DataFrame:
    """Pages of V with an empty out-link list: ``title, red_links, in_edges``."""
    dead = graph.vertices.where(F.col("has_body") & (F.col("out_degree") == 0))
    return dead.join(red_links_per_page(graph), "title", "left").select(
        "title", F.coalesce(F.col("red_links"), F.lit(0)).cast("bigint").alias("red_links"), "in_edges"
    )


def bodiless_pages(graph: LinkGraph) -> DataFrame:
    """Titles of T outside V: ``title, records, in_edges, ranked``."""
    return graph.vertices.where(~F.col("has_body")).select(
        "title", F.col("records").cast("bigint").alias("records"), "in_edges", (F.col("in_edges") > 0).alias("ranked")
    )


def in_degree(graph: LinkGraph) -> DataFrame:
    """Every title of U: ``title, in_edges, referring_pages``."""
    return graph.vertices.where(F.col("ranked")).select("title", "in_edges", "referring_pages")


def degree_histogram(graph: LinkGraph) -> DataFrame:
    """``direction, degree, pages``: out-degree over V and in-degree over U."""
    v = graph.vertices
    out = v.where(F.col("has_body")).groupBy(F.col("out_degree").alias("degree")).agg(F.count(F.lit(1)).alias("pages"))
    inn = v.where(F.col("ranked")).groupBy(F.col("in_edges").alias("degree")).agg(F.count(F.lit(1)).alias("pages"))
    return out.select(F.lit("out").alias("direction"), "degree", "pages").unionByName(
        inn.select(F.lit("in").alias("direction"), "degree", "pages")
    )


def top_linked_pages(graph: LinkGraph, k: int = TOP_K) -> DataFrame:
    """The ``k`` titles of U with most in-edges: ``position, title, in_edges, referring_pages``."""
    order = [F.col("in_edges").desc(), F.col("title").asc()]
    return top_rows(in_degree(graph), order, k).select("position", "title", "in_edges", "referring_pages")


def reciprocal_links(graph: LinkGraph) -> DataFrame:
    """Pairs linking to each other: ``title_a < title_b``. An equi-join of E with its
    reverse on the whole pair, so no key is hot."""
    e = graph.edges.select("src", "dst")
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (
        e.where(F.col("src") < F.col("dst"))
        .join(back, ["src", "dst"], "left_semi")
        .select(F.col("src").alias("title_a"), F.col("dst").alias("title_b"))
    )


def broken_link_share(graph: LinkGraph) -> DataFrame:
    """Per page of V: ``title, targets, red_targets, red_share`` over its records' links."""
    per_src = graph.links.groupBy(F.col("src").alias("title")).agg(
        F.sum("links").alias("_t"), F.sum(F.when(F.col("is_red"), F.col("links")).otherwise(0)).alias("_r")
    )
    pages = graph.vertices.where(F.col("has_body")).select("title")
    j = pages.join(per_src, "title", "left")
    targets = F.coalesce(F.col("_t"), F.lit(0)).cast("bigint")
    red = F.coalesce(F.col("_r"), F.lit(0)).cast("bigint")
    return j.select(
        "title",
        targets.alias("targets"),
        red.alias("red_targets"),
        F.when(targets > 0, red.cast("double") / targets.cast("double")).alias("red_share"),
    )


def repeated_titles(graph: LinkGraph) -> DataFrame:
    """Titles with two or more kept records: ``title, records, with_body, out_degree``."""
    return graph.vertices.where(F.col("records") >= 2).select(
        "title",
        F.col("records").cast("bigint").alias("records"),
        F.col("with_body").cast("bigint").alias("with_body"),
        "out_degree",
    )


def corpus_profile(graph: LinkGraph, records: DataFrame) -> DataFrame:
    """One row of counts: rows read, records, kept records, |T|, N, |E| (parallel
    counted), red links, pages with an empty list, |U| and the largest in-degree."""
    raw = records.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_distinct("record_id").alias("records")
    )
    v = graph.vertices.agg(
        F.sum("records").cast("bigint").alias("kept_records"),
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("has_body")).alias("pages"),
        F.count_if(F.col("has_body") & (F.col("out_degree") == 0)).alias("empty_outlink_pages"),
        F.count_if(F.col("ranked")).alias("ranked_titles"),
        F.coalesce(F.max("in_edges"), F.lit(0)).cast("bigint").alias("max_in_edges"),
    )
    links = graph.links.agg(
        F.coalesce(F.sum(F.when(~F.col("is_red"), F.col("links"))), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.sum(F.when(F.col("is_red"), F.col("links"))), F.lit(0)).cast("bigint").alias("red_links"),
    )
    cols = [
        "rows_read", "records", "kept_records", "titles", "pages", "edges",
        "red_links", "empty_outlink_pages", "ranked_titles", "max_in_edges",
    ]

    def widen(df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select(*[(F.col(c) if c in have else F.lit(None)).cast("bigint").alias(c) for c in cols])

    parts = widen(raw).unionByName(widen(v)).unionByName(widen(links))
    defaults = {"kept_records": 0}
    return parts.agg(
        *[(F.coalesce(F.max(c), F.lit(defaults[c])) if c in defaults else F.max(c)).cast("bigint").alias(c) for c in cols]
    )


# A namespace is the text before the first colon when it has only letters of any script and
# underscores (Category, File, User_talk, ...) and the name follows at once; other titles,
# "Part_one:_The_start" among them, are in the main namespace.
NAMESPACE_PATTERN = r"^([\p{L}\p{M}_]+):(?:[^_]|$)"
MAIN_NAMESPACE = "(main)"


def namespace(title):
    """Namespace of a title column, or ``(main)``."""
    ns = F.regexp_extract(title, NAMESPACE_PATTERN, 1)
    return F.when(ns == "", F.lit(MAIN_NAMESPACE)).otherwise(ns)


def rank_by_namespace(ranks: DataFrame) -> DataFrame:
    """Per namespace of the ranked titles: ``namespace, titles, rank_sum, top_title,
    top_rank`` (highest rank, ties by title). One aggregate, combined map side, so the
    main namespace holding most titles is no hot spot."""
    best = F.min(F.struct((-F.col("rank")).alias("neg"), F.col("title").alias("title")))
    agg = ranks.groupBy(namespace(F.col("title")).alias("namespace")).agg(
        F.count(F.lit(1)).alias("titles"), F.sum("rank").alias("rank_sum"), best.alias("_b")
    )
    return agg.select(
        "namespace", "titles", "rank_sum", F.col("_b.title").alias("top_title"), (-F.col("_b.neg")).alias("top_rank")
    )
