"""Related pages: titles that the same records cite.

Two titles are as similar as the sets of records that cite them (shared records over records
that cite either). Each title keeps its ten most similar ones, and the result is exact, hubs
included:

* Titles cited once cannot share two records with any other, so they are left out first. Records
  with equal citations count together.
* A record's titles lie in one array, ordered by how often each is cited. Pairs are made from
  the array itself, without a join. Arrays beyond ``PIECE`` titles are cut into pieces, and every
  two pieces may meet in another task, so a record that cites very many titles is no single task.
* The similarity of two titles is at most the ratio of their citation counts. Pairs with a ratio
  of at least ``CLOSE`` are counted first. After that a pair with a lower ratio, such as a rare
  title and a hub, is counted only if the ratio would still get it among the best ten of one of
  the two.

Pairs are summed map side before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..storage import materialize

LIMIT = 10
PIECE = 256
CLOSE = 0.25


def _cited_titles(records: DataFrame) -> DataFrame:
    """``title, id, cited``: titles of the dump cited by two records or more; ids are in title order."""
    cited = records.select(F.explode("links").alias("title")).groupBy("title").agg(F.count(F.lit(1)).alias("cited"))
    known = cited.where(F.col("cited") > 1).join(records.select("title").distinct(), "title", "left_semi")
    return materialize(number_rows(known, [F.col("title")], name="id"))


def _citations(records: DataFrame, titles: DataFrame) -> DataFrame:
    """``members, weight``: the cited titles of each record as (cited, id, bar) in ascending order,
    and how many records have them."""
    cites = records.select("record_id", F.explode("links").alias("title"))
    # Rebalanced, so that both sides are shuffled for the join and a hub can be split.
    cites = cites.join(titles.hint("rebalance"), "title")
    members = cites.groupBy("record_id").agg(F.sort_array(F.collect_list(F.struct("cited", "id", "bar"))).alias("members"))
    return members.where(F.size("members") > 1).groupBy("members").agg(F.count(F.lit(1)).alias("weight"))


def _pieces(citations: DataFrame) -> DataFrame:
    """``left, right, weight``: whole arrays twice, or every two pieces of a long one."""
    short = F.size("members") <= PIECE
    whole = citations.where(short).select(F.col("members").alias("left"), F.col("members").alias("right"), "weight")
    count = F.ceil(F.size("members") / PIECE).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice("members", i * PIECE + 1, PIECE))
    rows = citations.where(~short).select(cut.alias("pieces"), "weight")
    rows = rows.select("pieces", "weight", F.posexplode("pieces").alias("at", "left"))
    rows = rows.select("left", "weight", F.explode(F.slice("pieces", F.col("at") + 1, F.size("pieces"))).alias("right"))
    return whole.unionByName(rows.select("left", "right", "weight").hint("rebalance"))


def _related(pieces: DataFrame, wanted) -> DataFrame:
    """``id, other, shared, similarity`` both ways, for pairs whose members satisfy ``wanted``."""

    def partners(a: Column) -> Column:
        key = F.struct(a["cited"], a["id"])
        return F.filter("right", lambda b: (F.struct(b["cited"], b["id"]) > key) & wanted(a, b))

    pairs = pieces.select("right", "weight", F.explode("left").alias("a"))
    pairs = pairs.select("a", "weight", F.explode(partners(F.col("a"))).alias("b"))
    shared = pairs.groupBy(F.col("a.id").alias("x"), F.col("b.id").alias("y"), F.col("a.cited").alias("cx"), F.col("b.cited").alias("cy")).agg(
        F.sum("weight").alias("shared")
    )
    shared = shared.where(F.col("shared") > 1).withColumn("similarity", F.col("shared") / (F.col("cx") + F.col("cy") - F.col("shared")))
    ways = F.explode(F.array(F.struct(F.col("x").alias("id"), F.col("y").alias("other")), F.struct(F.col("y").alias("id"), F.col("x").alias("other"))))
    return shared.select(ways.alias("way"), "shared", "similarity").select("way.*", "shared", "similarity")


def _best(related: DataFrame, limit: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc("shared"), "other")
    return related.withColumn("position", F.row_number().over(order).cast("bigint")).where(F.col("position") <= limit)


def related_pages(records: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``title, position, related_title, shared_records, similarity`` from parsed records
    (``record_id, title, links``, one row per record)."""
    records = materialize(records.select("record_id", "title", "links"))
    titles = _cited_titles(records)

    close = _citations(records, titles.withColumn("bar", F.lit(0.0)))
    first = materialize(_best(_related(_pieces(close), lambda a, b: a["cited"] / b["cited"] >= CLOSE), limit))

    # The similarity that a further title must reach to be among the best of each.
    bars = first.where(F.col("position") == limit).select("id", F.col("similarity").alias("bar"))
    titles = titles.join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(0.0)))
    distant = _pieces(_citations(records, titles))

    def reaches(a: Column, b: Column) -> Column:
        ratio = a["cited"] / b["cited"]
        return (ratio < CLOSE) & (ratio >= F.least(a["bar"], b["bar"]))

    best = _best(first.drop("position").unionByName(_related(distant, reaches)), limit)
    names = titles.select("id", "title")
    others = titles.select(F.col("id").alias("other"), F.col("title").alias("related_title"))
    return (
        best.join(names, "id")
        .join(others.hint("rebalance"), "other")
        .select("title", "position", "related_title", F.col("shared").alias("shared_records"), "similarity")
    )
