"""Mixing sources to target weights by systematic sampling.

Every source gets a target size in words. Its documents all have the same expected number
of copies, target / size. Within the source these expectations are summed up in order of
document size, one offset is added, and a document is taken once for each whole number its
share of the running sum crosses. A source's copies thus differ from the expected number by
less than one at every document size, which keeps its words near the target. The offset
depends on the source and the seed alone, so a rerun takes the same copies.

Nulls: a null text has size 0; rows without a source form a source of their own, ordered
last. Repeated rows are separate documents. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.order import number_rows
from .words import count_words

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of (``source``, ``size``).

    Sources by code point take ``weights`` in turn and divide ``share`` of all sizes; a
    target stops at ``most`` times its source, and the others divide the excess by weight.
    With sources ordered by the level at which they fill up, those that do form a prefix,
    so running sums give the common level. The windows see one row per source."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    )
    # Counting a source as full although it is not lowers the level, so the largest holds.
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target")
    )


def copies_to_take(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Every row of ``docs`` with its ``size``, ``source_size``, ``target`` and ``copies``.
    The columns in ``carry`` (by default all) come along in the struct ``doc``."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("doc"),
        F.col(source_col).alias("source"),
        F.col(id_col).alias("id"),
        count_words(text_col).alias("size"),
    )
    numbered = number_rows(rows, [F.col("size"), F.xxhash64("id"), F.col("id")], group=["source"], name="place")
    targets = source_targets(numbered.select("source", "size"), weights, share, most)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target").hint("rebalance")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    each = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    crossed = F.floor(offset + each * F.col("place")) - F.floor(offset + each * (F.col("place") - 1))
    return numbered.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "size", "source_size", "target", crossed.cast("bigint").alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    taken = copies_to_take(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
