"""The dictionary of link labels: which page a phrase usually means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.order import number_rows
from . import parse


def label(raw: Column) -> Column:
    """The text a reader sees for a raw link: what follows the first pipe, or all of it, with white
    space collapsed and trimmed."""
    plain = F.translate(raw, "[]", "")
    shown = F.substr(plain, F.instr(plain, "|") + 1)
    return F.btrim(F.regexp_replace(shown, "[ \\t\\n\\x0B\\f\\r]+", " "), F.lit(" "))


def link_label_dictionary(records: DataFrame) -> DataFrame:
    """``label, title, links, share, position``: for each label the existing pages its links lead to, the
    most frequent one first.

    Occurrences are counted per label and target before anything is joined, and the order within
    the labels comes from a sort over all tasks, so that a label on most links ("here") is not
    ranked in one task."""
    found = parse.extract_links(records)
    pairs = F.transform("raw_links", lambda x: F.struct(label(x).alias("label"), T.normalize_link(x).alias("target")))
    links = found.select("title", F.explode(pairs).alias("link")).select(F.col("title").alias("src"), "link.label", F.col("link.target").alias("title"))
    counts = links.where((F.col("label") != "") & (F.col("title") != F.col("src"))).groupBy("label", "title").agg(F.count(F.lit(1)).alias("links"))
    # Rebalanced, so that both sides are shuffled for the joins and a hub or a hot label can be split.
    counts = counts.join(found.select("title").distinct().hint("rebalance"), "title")
    placed = number_rows(counts.select("label", "title", "links"), [F.desc("links"), F.asc("title")], ["label"])
    totals = placed.groupBy("label").agg(F.sum("links").alias("all"))
    shares = placed.join(totals.hint("rebalance"), "label")
    return shares.select("label", "title", "links", (F.col("links") / F.col("all")).alias("share"), "position")
