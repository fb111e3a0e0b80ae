"""Distributed row numbering.

``row_number()`` over a window without ``partitionBy`` pulls every row into one task.
``number_rows`` instead range-sorts the data across all partitions, tags each row with
``monotonically_increasing_id`` (partition index in the high bits, position inside the
partition in the low bits) and turns those tags into dense positions with a table of
per-partition offsets. That table has one row per partition, so broadcasting it is safe
at any data size. Grouped numbering subtracts each group's first global position, so a
group holding a third of all rows is still spread over many tasks. The tagged rows are
written once to the checkpoint folder, so both passes over them see the same tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize

_LOCAL_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based position in ``order`` (within each ``group``) as column ``name``.

    ``order`` together with ``group`` should be a total order (end it with a unique key)
    so that positions are reproducible from run to run.
    """
    sort_cols = [F.col(g).asc() for g in group] + list(order)
    tagged = materialize(
        df.orderBy(*sort_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        "_g", F.col("_off") + F.col("_local")
    )
    if group:
        starts = numbered.groupBy(*group).agg(F.min("_g").alias("_start"))
        starts = starts.select(*[F.col(g).alias(f"_key{i}") for i, g in enumerate(group)], "_start")
        same = [F.col(g).eqNullSafe(F.col(f"_key{i}")) for i, g in enumerate(group)]
        # Rebalanced, so that both sides are shuffled for the join and a hot group can be split.
        numbered = numbered.join(starts.hint("rebalance"), same).withColumn(name, F.col("_g") - F.col("_start") + 1)
        numbered = numbered.drop("_start", *[f"_key{i}" for i in range(len(group))])
    else:
        numbered = numbered.withColumn(name, F.col("_g") + 1)
    return numbered.drop("_rid", "_part", "_local", "_off", "_g")


def top_rows(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position; each task keeps at most ``k``
    candidates, so only ``k`` rows per task ever move."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
