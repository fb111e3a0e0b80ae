"""When each link of a page appeared and vanished over the page's revisions.

Revisions are numbered per title by a range sort over all tasks. Then every boundary between two
revisions is looked at by itself: links on its later side only begin there, links on its
earlier side only end there. So a page with most of all revisions is spread over as many rows
as it has boundaries, and a link that stays for a thousand revisions makes two events, not a
thousand rows.

In the order of title, target and revision, beginnings and ends alternate. Numbering the events
once pairs each beginning with the end that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..functions.text import empty_string_array


def revision_order() -> list[Column]:
    """Oldest revision first: by time, then revision id (nulls first), then record id."""
    return [F.col("revision_time").asc(), F.col("revision_id").asc_nulls_first(), F.col("record_id").asc()]


def link_history(revisions: DataFrame) -> DataFrame:
    """``title, target, record_id, added_at, removed_at, revisions`` for each longest unbroken run of a
    page's revisions that hold a link; ``removed_at`` is null while the newest one holds it.

    ``revisions``: ``record_id, title, revision_id, revision_time, links``, one row per record."""
    ordered = number_rows(revisions.select("record_id", "title", "revision_id", "revision_time", "links"), revision_order(), ["title"], "place")
    row = F.struct("record_id", "revision_time", "links")
    sides = F.array(
        F.struct(F.col("place").alias("boundary"), row.alias("earlier"), F.lit(None).alias("later")),
        F.struct((F.col("place") - 1).alias("boundary"), F.lit(None).alias("earlier"), row.alias("later")),
    )
    boundaries = (
        ordered.select("title", F.explode(sides).alias("s"))
        .groupBy("title", F.col("s.boundary").alias("boundary"))
        .agg(F.max("s.earlier").alias("earlier"), F.max("s.later").alias("later"))
    )
    earlier, later = (F.coalesce(F.col(f"{side}.links"), empty_string_array()) for side in ("earlier", "later"))
    begins = F.transform(F.array_except(later, earlier), lambda t: F.struct(t.alias("target"), (F.col("boundary") + 1).alias("place"), F.lit(False).alias("ends")))
    ends = F.transform(F.array_except(earlier, later), lambda t: F.struct(t.alias("target"), F.col("boundary").alias("place"), F.lit(True).alias("ends")))
    events = boundaries.select(
        "title", F.col("later.record_id").alias("record_id"), F.col("later.revision_time").alias("time"), F.explode(F.concat(begins, ends)).alias("e")
    ).select("title", "record_id", "time", "e.*")
    numbered = number_rows(events, [F.col(c) for c in ("title", "target", "place", "ends")], name="n")
    begin, end = F.when(~F.col("ends"), F.struct("record_id", "time", "place")), F.when(F.col("ends"), F.struct("time", "place"))
    stretches = numbered.groupBy("title", "target", F.floor((F.col("n") - 1) / 2).alias("stretch")).agg(F.max(begin).alias("begin"), F.max(end).alias("end"))
    return stretches.select(
        "title",
        "target",
        F.col("begin.record_id").alias("record_id"),
        F.col("begin.time").alias("added_at"),
        F.col("end.time").alias("removed_at"),
        (F.col("end.place") - F.col("begin.place") + 1).alias("revisions"),
    )
