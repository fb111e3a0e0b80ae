"""Bounded-memory estimates: distinct counts, heavy hitters and rank quantiles.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, lgK = 16, about 0.4%
  relative standard error), whose per-task state is a fixed register array however many
  rows or repeats arrive, merged across tasks.
* Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., *Mergeable
  Summaries*, PODS 2012): every partition keeps at most ``k`` counters (a vectorized
  pandas step per Arrow batch); the summaries are merged by a keyed sum, and the merged
  summary is pruned by its (k+1)-th largest count, found with a top-(k+1) that keeps
  ``k + 1`` rows per task. With k + 1 = 1/eps every true count c and estimate e satisfy
  ``c <= e <= c + eps * R`` once the summary's known deficit is added back.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna style summary per task).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import LinkGraph

HLL_LG_K = 16
HEAVY_SHARE = 0.001
HEAVY_ERROR = 0.0005
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _distinct_estimate(c: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("double")


def approx_page_count(blocks: DataFrame) -> DataFrame:
    """``titles_estimate, pages_estimate``: sizes of T and V without an exact distinct, from
    ``title, has_body`` rows that may repeat."""
    return blocks.agg(
        _distinct_estimate(F.col("title")).alias("titles_estimate"),
        _distinct_estimate(F.when(F.col("has_body"), F.col("title"))).alias("pages_estimate"),
    )


def approx_distinct_targets(graph: LinkGraph) -> DataFrame:
    """``targets_estimate, red_targets_estimate`` over all (deduplicated) link targets."""
    return graph.links.agg(
        _distinct_estimate(F.col("dst")).alias("targets_estimate"),
        _distinct_estimate(F.when(F.col("is_red"), F.col("dst"))).alias("red_targets_estimate"),
    )


def _summaries(k: int):
    """Per partition: Misra-Gries summary of ``item`` with at most ``k`` counters, plus one
    row (item null) carrying the partition's row count."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            total += len(b)
            counts = counts.add(b["item"].value_counts(), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"item": counts.index.astype(object), "count": counts.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total]})], ignore_index=True)

    return run


def heavy_hitters(items: DataFrame, share: float = HEAVY_SHARE, error: float = HEAVY_ERROR) -> DataFrame:
    """Items (column ``item``, one row per occurrence) holding at least ``share`` of all
    rows: ``item, estimate`` with ``c <= estimate <= c + error * R``; items below
    ``share - error`` of R are never reported."""
    k = int(round(1.0 / error)) - 1
    parts = items.select(F.col("item").cast("string").alias("item")).mapInPandas(
        _summaries(k), "item string, count long"
    )
    merged = parts.groupBy("item").agg(F.sum("count").alias("count")).persist()
    total = merged.where(F.col("item").isNull()).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    counters = merged.where(F.col("item").isNotNull())
    top = counters.orderBy(F.col("count").desc()).limit(k + 1).agg(F.count(F.lit(1)), F.min("count")).first()
    cut = top[1] if top[0] > k else 0
    pruned = counters.where(F.col("count") > F.lit(cut)).select("item", (F.col("count") - F.lit(cut)).alias("est"))
    kept = pruned.agg(F.coalesce(F.sum("est"), F.lit(0))).first()[0]
    deficit = (total - kept) / (k + 1)
    return (
        pruned.select("item", F.floor(F.col("est") + F.lit(deficit)).cast("bigint").alias("estimate"))
        .where(F.col("estimate") >= F.lit(total * share))
    )


def approx_wanted_pages(graph: LinkGraph) -> DataFrame:
    """Heavy red targets: ``title, links_estimate`` over (record, target) red links."""
    occurrences = graph.records.where(F.col("has_body")).select(F.col("title").alias("src"), F.explode("links").alias("dst"))
    red = occurrences.join(graph.titles.select(F.col("title").alias("dst")), "dst", "left_anti")
    return heavy_hitters(red.select(F.col("dst").alias("item"))).select(
        F.col("item").alias("title"), F.col("estimate").alias("links_estimate")
    )


def rank_quantiles(ranks: DataFrame, accuracy: int = 100000) -> DataFrame:
    """``quantile, rank`` for 0.5, 0.9, 0.99 and 0.999 of the rank distribution."""
    qs = list(QUANTILES)
    got = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return got.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("rank"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.rank").alias("rank"))
