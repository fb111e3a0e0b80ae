"""How many other titles each page reaches in one or two link steps, counted or estimated.

Listing every path through a hub takes its links in times its links out. Pages with few paths are
counted from their paths; those are at most ``FEW`` per page. So are pages that have many only through one
hub: the hub's targets are known by their number, and only paths that lead elsewhere are listed. For the
others each page's targets are put together once and travel as a whole to the pages that link to it:

* *Counted*: titles are numbered with the most linked ones first, and a page's targets are cut into
  buckets of numbers. A bucket travels as a short list or, when full enough, as a bitmap, so a link
  never costs more than 4 KB a bucket. The buckets are united at each page, and their bits counted.
* *Estimated*: the targets become a sketch of bounded size. The error grows with neither the reach
  nor the number of paths.

The page itself does not count; it is subtracted for pages that a target links back to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..storage import materialize
from .graph import LinkGraph
from .reach import number_graph

#: Pages with at most this many paths are counted from their paths.
FEW = 2048
#: Sketches have 2^17 cells: a standard error of 0.3%.
SKETCH_BITS = 17
#: Buckets with more targets than this are bitmaps, which then are the smaller form.
LISTED = 1024
#: Targets of one page whose buckets are united in one place before the whole.
PIECE = 4096


def _split(links: DataFrame, few: int) -> tuple[DataFrame, DataFrame]:
    """``src, reach`` of the pages with few paths, and the links of the others. Paths through a page's
    base, its target with the most links, do not count where all of them would be too many."""
    # Rebalanced, so that both sides are shuffled for the joins and a hub can be split.
    degrees = links.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("degree"))
    onward = links.join(degrees.hint("rebalance"), "dst", "left").withColumn("degree", F.coalesce("degree", F.lit(0)))
    paths = onward.groupBy("src").agg(
        F.sum(F.col("degree") + 1).alias("paths"), F.count(F.lit(1)).alias("targets"), F.max(F.struct("degree", "dst")).alias("b")
    )
    based = F.col("paths") > few
    # A page without a base has the number 0, which no title has.
    pages = materialize(paths.select(
        "src",
        "targets",
        F.when(based, F.col("b.dst")).otherwise(0).alias("base"),
        F.when(based, F.col("b.degree") + 1).otherwise(0).alias("held"),
        "paths",
    ))
    light = F.col("paths") - F.col("held") <= few
    near = links.join(pages.where(light).select("src", "base").hint("rebalance"), "src").where(F.col("dst") != F.col("base"))

    # What a target adds to a base is found once for all pages that have both, and travels as a list.
    after = links.select(F.col("src").alias("dst"), F.col("dst").alias("end"))
    both = near.select("dst", "base").distinct()
    ends = both.join(after.hint("rebalance"), "dst").unionByName(both.withColumn("end", F.col("dst"))).where(F.col("end") != F.col("base"))
    new = ends.join(links.select(F.col("src").alias("base"), F.col("dst").alias("end")).hint("rebalance"), ["base", "end"], "left_anti")
    lists = materialize(new.groupBy("dst", "base").agg(F.collect_list("end").alias("ends")))
    met = near.join(lists.hint("rebalance"), ["dst", "base"]).select("src", "ends").repartition("src")
    met = met.select("src", F.explode("ends").alias("end")).where(F.col("end") != F.col("src")).distinct()
    added = met.groupBy("src").agg(F.count(F.lit(1)).alias("added"))
    back = links.select(F.col("src").alias("base"), F.col("dst").alias("src"), F.lit(1).alias("itself"))
    counted = pages.where(light).join(back.hint("rebalance"), ["base", "src"], "left").join(added, "src", "left")
    reach = F.col("held") + F.coalesce("added", F.lit(0)) - F.coalesce("itself", F.lit(0))
    many = links.join(pages.where(~light).select("src", "targets").hint("rebalance"), "src")
    return counted.select("src", reach.alias("reach")), many


def _linked_back(near: DataFrame, links: DataFrame) -> DataFrame:
    """``src, itself`` for the pages that one of their targets links to."""
    back = near.join(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_semi")
    return back.select("src").distinct().withColumn("itself", F.lit(1))


def count_two_hop_reach(vertices: DataFrame, edges: DataFrame, few: int = FEW) -> DataFrame:
    """``title, reach`` for each title of ``vertices``, with distinct ``edges`` (``src, dst``)
    between them, none from a title to itself."""
    titles, links = number_graph(vertices, edges)
    counted, near = _split(links, few)

    linked = links.groupBy("dst").agg(F.count(F.lit(1)).alias("links"))
    numbers = number_rows(linked, [F.col("links").desc(), F.col("dst")], name="number").select("dst", "number")
    placed = links.join(numbers.hint("rebalance"), "dst").select(
        F.col("src").alias("dst"), F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit")
    )
    cells = placed.groupBy("dst", "bucket")
    lists = cells.agg(F.count(F.lit(1)).alias("size"), F.bitmap_construct_agg("bit").alias("bits"), F.collect_list(F.col("bit").cast("smallint")).alias("list"))
    full = F.col("size") > LISTED
    buckets = materialize(lists.select("dst", "bucket", F.when(full, F.col("bits")).alias("bits"), F.when(~full, F.col("list")).alias("list")))

    # Each page meets its own buckets, which hold its targets, and those of its targets.
    piece = F.pmod(F.xxhash64("dst"), F.ceil(F.col("targets") / PIECE)).alias("piece")
    meets = near.select("src", "dst", piece).unionByName(near.select("src", F.col("src").alias("dst"), F.lit(0).cast("long").alias("piece")).distinct())
    parts = meets.join(buckets.hint("rebalance"), "dst").select("src", "bucket", "piece", "bits", "list").repartition("src", "bucket", "piece")
    parts = parts.select("src", "bucket", "piece", "bits", F.explode_outer("list").alias("bit"))
    united = parts.groupBy("src", "bucket", "piece").agg(F.bitmap_or_agg("bits").alias("a"), F.bitmap_construct_agg(F.col("bit").cast("long")).alias("b"))
    united = united.select("src", "bucket", F.explode(F.array("a", "b")).alias("bits")).groupBy("src", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("reach"))
    united = united.groupBy("src").agg(F.sum("reach").alias("all")).join(_linked_back(near, links), "src", "left")
    found = counted.unionByName(united.select("src", (F.col("all") - F.coalesce("itself", F.lit(0))).alias("reach"))).withColumnRenamed("src", "id")
    return titles.join(found, "id", "left").select("title", F.coalesce("reach", F.lit(0)).cast("long").alias("reach"))


def estimate_two_hop_reach(vertices: DataFrame, edges: DataFrame, few: int = FEW) -> DataFrame:
    """``title, reach_estimate`` for each title of ``vertices``, with distinct ``edges`` (``src, dst``)
    between them, none from a title to itself."""
    titles, links = number_graph(vertices, edges)
    counted, near = _split(links, few)

    wanted = near.select("dst").distinct()
    after = links.select(F.col("src").alias("dst"), F.col("dst").alias("end"))
    around = after.join(wanted.hint("rebalance"), "dst").unionByName(wanted.select("dst", F.col("dst").alias("end")))
    sketches = materialize(around.groupBy("dst").agg(F.hll_sketch_agg("end", SKETCH_BITS).alias("sketch")))
    united = near.join(sketches.hint("rebalance"), "dst").groupBy("src").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("all"))
    united = united.join(_linked_back(near, links), "src", "left")
    estimated = united.select("src", (F.col("all") - F.coalesce("itself", F.lit(0))).alias("reach"))

    found = counted.unionByName(estimated).withColumnRenamed("src", "id")
    return titles.join(found, "id", "left").select("title", F.coalesce("reach", F.lit(0)).cast("double").alias("reach_estimate"))


def _of_pages(graph: LinkGraph, find) -> DataFrame:
    return find(graph.titles.select("title"), graph.edges.select("src", "dst")).join(graph.pages.select("title"), "title", "left_semi")


def two_hop_reach(graph: LinkGraph) -> DataFrame:
    """``title, reach`` for each page, counted exactly."""
    return _of_pages(graph, count_two_hop_reach)


def two_hop_reach_estimate(graph: LinkGraph) -> DataFrame:
    """``title, reach_estimate`` for each page."""
    return _of_pages(graph, estimate_two_hop_reach)
