"""Dump blocks to pages and links.

Input is a DataFrame of raw ``<page>`` blocks with at least ``record_id`` and ``xml``;
a record is one distinct ``record_id`` (a retried load can store a block twice, and the
copies are equal in every column). All parsing is per row and narrow; the one shuffle is
the de-duplication by ``record_id``, placed after the projection so that it moves parsed
columns rather than whole blocks, and done as a hash aggregate whose map-side phase
collapses many copies of one block before they leave their task. Bodies are too large to move
for a few repeats: there the repeated ids are found first, and only their rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..storage import materialize


def _complete(records: DataFrame) -> DataFrame:
    """Blocks that were not cut off: they hold a ``</page>``."""
    return records.where(F.instr(F.col("xml"), T.PAGE_END) > 0)


def _titled(df: DataFrame) -> DataFrame:
    return df.where(F.col("title") != "")


def parse_pages(records: DataFrame) -> DataFrame:
    """One row per kept record: ``record_id, title, body``.

    Cut-off blocks and blocks without a (non-blank) title are dropped. ``title`` is the
    first ``<title>`` text, Java-trimmed, spaces turned into ``_``. ``body`` is the first
    ``<text…</text>`` span or null. Nothing is decoded or case-folded.
    """
    text = T.kept_text(F.col("xml"))
    parsed = _complete(records).select(
        "record_id",
        T.page_title(text).alias("title"),
        T.body(text).alias("body"),
    )
    # Stored, so that its size is known: a short list is broadcast, a long one is not.
    repeated = materialize(records.groupBy("record_id").count().where(F.col("count") > 1).select(F.col("record_id").alias("_again")))
    again = F.col("record_id").eqNullSafe(F.col("_again"))
    pages = _titled(parsed)
    once = pages.join(repeated, again, "left_anti")
    return once.unionByName(pages.join(repeated, again, "left_semi").dropDuplicates(["record_id"]))


def _pages_with_raw_links(records: DataFrame) -> DataFrame:
    """Kept records with ``has_body`` and the raw link texts of their body; no body column,
    so the later de-duplication shuffles only the small parsed fields."""
    text = T.kept_text(F.col("xml"))
    parsed = (
        _complete(records)
        .select("record_id", T.page_title(text).alias("title"), T.body(text).alias("_body"))
        .select(
            "record_id",
            "title",
            F.col("_body").isNotNull().alias("has_body"),
            T.raw_links(F.col("_body")).alias("raw_links"),
        )
    )
    return _titled(parsed)


def titled_blocks(records: DataFrame) -> DataFrame:
    """``title, has_body`` of every kept block, repeats included: enough to count titles, and
    nothing has to be shuffled for it."""
    text = T.kept_text(F.col("xml"))
    parsed = _complete(records).select(T.page_title(text).alias("title"), T.body(text).isNotNull().alias("has_body"))
    return _titled(parsed)


def extract_links(records: DataFrame) -> DataFrame:
    """``record_id, title, raw_links``: inner text of every ``[[…]]`` of the body, in order."""
    return _pages_with_raw_links(records).select("record_id", "title", "raw_links").dropDuplicates(
        ["record_id"]
    )


def normalize_links(records: DataFrame) -> DataFrame:
    """``record_id, title, links``: normalized targets in order, repeats and self links kept."""
    return (
        _pages_with_raw_links(records)
        .select("record_id", "title", T.normalize_links(F.col("raw_links")).alias("links"))
        .dropDuplicates(["record_id"])
    )


def _self_free(links, title):
    return F.array_remove(links, title)


def drop_self_links(records: DataFrame) -> DataFrame:
    """``record_id, title, links`` without links equal to the record's own title."""
    return (
        _pages_with_raw_links(records)
        .select(
            "record_id",
            "title",
            _self_free(T.normalize_links(F.col("raw_links")), F.col("title")).alias("links"),
        )
        .dropDuplicates(["record_id"])
    )


def distinct_targets(raw, title):
    """Normalized targets of raw link texts, each once, sorted, without the page's own title."""
    return F.sort_array(F.array_distinct(_self_free(T.normalize_links(raw), title)))


def dedupe_links(records: DataFrame) -> DataFrame:
    """``record_id, title, links``: each target once per record, sorted by code point.

    Records sharing a title are not merged here; a target they share stays in both.
    """
    return (
        _pages_with_raw_links(records)
        .select("record_id", "title", distinct_targets(F.col("raw_links"), F.col("title")).alias("links"))
        .dropDuplicates(["record_id"])
    )


def link_records(records: DataFrame) -> DataFrame:
    """The parsed record set the link graph is built from.

    ``record_id, title, has_body, links``: one row per kept record, links de-duplicated per
    record with self links removed. Everything downstream (titles, pages, edges, red links)
    derives from this table, so the regexes run once per block.
    """
    return (
        _pages_with_raw_links(records)
        .select(
            "record_id",
            "title",
            "has_body",
            distinct_targets(F.col("raw_links"), F.col("title")).alias("links"),
        )
        .dropDuplicates(["record_id"])
    )
