"""Red links that one simple edit would point at an existing title.

Each distinct red target gets its candidate corrections as column expressions (one
exploded row per fix); candidates are matched against T with a semi-join on the
candidate title, and the first matching fix in the fixed order wins (a per-target
minimum, combined map side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.unicode import nfc
from ..storage import join_side
from .graph import LinkGraph

# Corrections, tried in this order.
FIXES = ("section", "trailing_underscore", "first_letter_case", "leading_colon", "unicode_form", "spacing")


def _candidates(t: Column) -> list[tuple[str, Column]]:
    return [
        ("section", F.substring_index(t, "#", 1)),
        ("trailing_underscore", F.regexp_replace(t, r"_+\z", "")),
        ("first_letter_case", F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))),
        ("leading_colon", F.when(t.startswith(":"), F.substring(t, 2, 1 << 30)).otherwise(t)),
        ("unicode_form", nfc(t)),
        ("spacing", F.regexp_replace(t, "[_\u00a0]+", "_")),
    ]


def fixable_red_links(graph: LinkGraph) -> DataFrame:
    """``target, fixed_title, fix, referring_records`` for red targets with a fix."""
    targets = graph.red_links.groupBy(F.col("dst").alias("target")).agg(
        F.sum("links").alias("referring_records")
    )
    cands = F.array(
        *[
            F.struct(F.lit(i).alias("order"), F.lit(name).alias("fix"), c.alias("fixed_title"))
            for i, (name, c) in enumerate(_candidates(F.col("target")))
        ]
    )
    tried = (
        targets.select("target", F.explode(cands).alias("c"))
        .select("target", "c.order", "c.fix", "c.fixed_title")
        .where(F.col("fixed_title") != F.col("target"))
    )
    titles = join_side(graph.titles.select(F.col("title").alias("fixed_title")))
    hits = tried.join(titles, "fixed_title", "left_semi")
    first = hits.groupBy("target").agg(F.min(F.struct("order", "fix", "fixed_title")).alias("w"))
    return first.join(targets, "target").select(
        "target", F.col("w.fixed_title").alias("fixed_title"), F.col("w.fix").alias("fix"), "referring_records"
    )
