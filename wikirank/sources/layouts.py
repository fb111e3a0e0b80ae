"""Tab-separated text layouts of the stored graph, rank state and rankings.

``⇥`` is a tab, ``␣`` a significant space.

* out-link lists  ``title⇥␣dst1⇥dst2…`` (``title⇥␣`` when empty);
* in-link lists   ``[redLinks]title⇥src1⇥src2…`` (``title⇥`` when nothing links to it);
* page count      ``N = <n>⇥``;
* rank state      ``title⇥rank⇥dst1…`` / ``title⇥rank⇥`` (a page without out-links) /
  ``title⇥rank`` (a linked title without a body);
* ranking         ``title⇥rank``, in report order.

Ranks are printed the Java way (``1.0E-4``) and read back exactly. Builders turn rows
into a ``value`` column of lines; parsers turn a ``line`` column back into rows. Both are
plain column expressions, so they work on files read with ``spark.read.text`` and on
lines already held in a table. A title or entry holding a tab or line break cannot be
written: the job fails rather than writing a line that would read back differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T

RED_PREFIX = "redLinks"


def _checked(line: Column, *fields: Column, lists: tuple[Column, ...] = ()) -> Column:
    bad = F.lit(False)
    for f in fields:
        bad = bad | F.coalesce(T.has_line_breaker(f), F.lit(False))
    for arr in lists:
        bad = bad | F.coalesce(F.exists(arr, T.has_line_breaker), F.lit(False))
    return F.when(bad, F.raise_error(F.lit("a title or link holds a tab or line break"))).otherwise(line)


def outlink_lines(lists: DataFrame) -> DataFrame:
    """``title, outlinks`` -> ``value``: ``title⇥␣dst1⇥dst2…``."""
    line = F.concat(F.col("title"), F.lit("\t "), F.array_join("outlinks", "\t"))
    return lists.select(_checked(line, F.col("title"), lists=(F.col("outlinks"),)).alias("value"))


def inlink_lines(index: DataFrame) -> DataFrame:
    """``title, is_red, inlinks`` -> ``value``: ``[redLinks]title⇥src1⇥src2…``."""
    key = F.concat(F.when(F.col("is_red"), F.lit(RED_PREFIX)).otherwise(F.lit("")), F.col("title"))
    line = F.concat(key, F.lit("\t"), F.array_join("inlinks", "\t"))
    return index.select(_checked(line, F.col("title"), lists=(F.col("inlinks"),)).alias("value"))


def count_line(n: Column) -> Column:
    """``N = <n>⇥``."""
    return F.format_string("N = %d\t", n)


def rank_state_lines(ranks: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``title, rank`` joined with ``title, outlinks`` -> ``value`` in the three shapes."""
    joined = ranks.join(adjacency, "title", "left")
    head = F.concat(F.col("title"), F.lit("\t"), T.format_rank(F.col("rank")))
    line = F.when(F.col("outlinks").isNull(), head).otherwise(
        F.concat(head, F.lit("\t"), F.array_join("outlinks", "\t"))
    )
    return joined.select(_checked(line, F.col("title"), lists=(F.coalesce(F.col("outlinks"), T.empty_string_array()),)).alias("value"))


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``title, rank`` -> ``value``: ``title⇥rank``."""
    line = F.concat(F.col("title"), F.lit("\t"), T.format_rank(F.col("rank")))
    return ranking.select(_checked(line, F.col("title")).alias("value"), "rank", "title")


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _entries(arr: Column, start: int) -> Column:
    """Non-empty fields from 1-based ``start`` on, sorted by code point."""
    rest = F.slice(arr, start, F.greatest(F.size(arr) - (start - 1), F.lit(0)))
    return F.array_sort(F.filter(rest, lambda x: x != F.lit("")))


def parse_inlink_line(line: Column) -> tuple[Column, Column, Column]:
    """``(title, is_red, links)`` of an in-link line; the bare ``redLinks`` key (pages
    without links) gives a null title, to be skipped."""
    f = _fields(line)
    key = F.get(f, 0)
    is_red = key.startswith(RED_PREFIX)
    title = F.when(key == F.lit(RED_PREFIX), F.lit(None).cast("string")).otherwise(
        F.when(is_red, F.substring(key, len(RED_PREFIX) + 1, 1 << 30)).otherwise(key)
    )
    return title, is_red, _entries(f, 2)


def parse_outlink_line(line: Column) -> tuple[Column, Column]:
    """``(title, links)`` of an out-link line; the single space that starts the list goes."""
    f = _fields(line)
    title = F.get(f, 0)
    second = F.get(f, 1)
    first = F.when(second.startswith(" "), F.substring(second, 2, 1 << 30)).otherwise(second)
    links = F.concat(F.array(first), F.slice(f, 3, F.greatest(F.size(f) - 2, F.lit(0))))
    links = F.when(F.size(f) < 2, T.empty_string_array()).otherwise(links)
    return title, F.array_sort(F.filter(links, lambda x: x != F.lit("")))


def parse_rank_state_line(line: Column) -> tuple[Column, Column, Column]:
    """``(title, rank, outlinks)``; outlinks is null for the two-field shape."""
    f = _fields(line)
    outlinks = F.when(F.size(f) <= 2, F.lit(None).cast("array<string>")).otherwise(_entries(f, 3))
    return F.get(f, 0), F.get(f, 1).try_cast("double"), outlinks


def parse_ranking_line(line: Column) -> tuple[Column, Column]:
    f = _fields(line)
    return F.get(f, 0), F.get(f, 1).try_cast("double")


def parse_count_line(line: Column) -> Column:
    """N of a ``N = <n>⇥`` line; null when the line is not in that layout."""
    return F.when(line.rlike(r"^N = [0-9]+\t$"), F.regexp_extract(line, r"^N = ([0-9]+)\t$", 1).try_cast("bigint"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False, compression: str | None = None) -> None:
    """Write a ``value`` column as text files. Row order is kept across part files (a
    sorted DataFrame writes its ranges to part files in order). ``single_file`` funnels
    everything through one task and is meant for small outputs only."""
    df = lines.select("value")
    if single_file:
        df = df.coalesce(1)
    w = df.write
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of every file under ``path``: ``file, line``."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with a sort key that gives file-name order, then line order: ``file``,
    ``block`` (start of the split the line was read from) and ``seq`` (increasing in read
    order inside a task). Splits of one file may be read by different tasks in any order;
    the block offset puts them back in sequence."""
    df = spark.read.text(path)
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )


# --- file-level readers and writers ---------------------------------------------------


def read_link_lists(spark: SparkSession, path: str, direction: str) -> DataFrame:
    """Stored link lists under ``path``: ``title, is_red, links`` (links sorted). With
    direction 'in' the ``redLinks`` prefix becomes ``is_red`` and the bare ``redLinks``
    line (pages without links) is skipped; with 'out' is_red is null."""
    lines = read_lines(spark, path)
    if direction == "in":
        t, red, links = parse_inlink_line(F.col("line"))
        return lines.select(t.alias("title"), red.alias("is_red"), links.alias("links")).where(F.col("title").isNotNull())
    if direction == "out":
        t, links = parse_outlink_line(F.col("line"))
        return lines.select(t.alias("title"), F.lit(None).cast("boolean").alias("is_red"), links.alias("links"))
    raise ValueError(f"direction must be 'in' or 'out', not {direction!r}")


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Stored rank state under ``path``: ``title, rank, outlinks`` in all three shapes."""
    t, rank, outlinks = parse_rank_state_line(F.col("line"))
    return read_lines(spark, path).select(t.alias("title"), rank.alias("rank"), outlinks.alias("outlinks"))


def write_link_lists(lists: DataFrame, path: str, direction: str) -> None:
    """Store ``title, outlinks`` ('out') or ``title, is_red, inlinks`` ('in') lists."""
    if direction == "out":
        write_lines(outlink_lines(lists), path)
    elif direction == "in":
        write_lines(inlink_lines(lists), path)
    else:
        raise ValueError(f"direction must be 'in' or 'out', not {direction!r}")


def write_rank_state(ranks: DataFrame, adjacency: DataFrame, path: str) -> None:
    """Store one round's ranks with their out-links in the three-shape layout."""
    write_lines(rank_state_lines(ranks, adjacency), path)


def write_ranking(ranking: DataFrame, path: str, single_file: bool = False) -> None:
    """Store ``title, rank`` as ``title⇥rank`` lines, highest rank first (ties by title);
    reading the part files in name order gives the report order."""
    ordered = ranking.orderBy(F.col("rank").desc(), F.col("title").asc())
    write_lines(ranking_lines(ordered), path, single_file)
