"""Co-partitioned inputs for repeated rank rounds.

A round joins the edges with the current ranks on the source title and sums what each
target receives. Re-shuffling the whole edge table every round would move the largest
dataset of the job once per round, so the static inputs are laid out once:

* **cold edges** - edges of ordinary sources, written as a table bucketed by ``src``;
* **ranks** - each round's ranks are written bucketed by ``title`` into the same number
  of buckets, so the edge/rank join runs bucket by bucket with no exchange at all;
* **hot edges** - edges of sources holding more than ``1 / (4 * buckets)`` of all
  edges (a sandbox page, say). A bucket holding such a source would be one huge task,
  so these edges are spread evenly instead and joined with a broadcast of just those
  sources' ranks. At most ``4 * buckets`` sources can pass that bar, which bounds what
  is broadcast whatever the data size.

The only per-round shuffle left is the per-target partial sums, combined map side.
Tables are registered in the session catalog over folders under the checkpoint folder
(external tables) and dropped when the rounds are done.

When U is small enough to broadcast (at most ``BROADCAST_RANKS`` titles, a bound
checked by counting, not estimated), the rounds skip the bucketed layout: the edges
stay where they are and each round joins them with a broadcast of the ranks, which no
hot key can skew.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import new_folder

MIN_HOT_EDGES = 1000
# Largest number of ranked titles whose ranks are broadcast (about 100 MB).
BROADCAST_RANKS = 1_000_000


def _bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def save_bucketed(df: DataFrame, key: str, buckets: int, folder: str) -> str:
    """Write ``df`` bucketed and sorted by ``key`` as an external table over ``folder``;
    returns the table name."""
    name = f"wikirank_{uuid.uuid4().hex[:16]}"
    df.write.bucketBy(buckets, key).sortBy(key).option("path", folder).saveAsTable(name)
    return name


@dataclass
class RoundInputs:
    spark: SparkSession
    buckets: int
    broadcast_ranks: bool  # U is small enough to broadcast the ranks every round
    edges: DataFrame | None  # broadcast mode: src, dst, edges, out_degree
    cold_edges: str | None  # bucketed mode: table src, dst, edges, out_degree (bucketed by src)
    hot_edges: DataFrame | None  # bucketed mode: edges of hot sources, evenly spread
    hot_sources: DataFrame | None  # bucketed mode: title, at most 4 * buckets rows
    ranked: DataFrame  # U: title
    tables: list[str]

    def contributions(self, ranks_table: str | None, ranks: DataFrame) -> DataFrame:
        """``title, c``: what each target receives from ``ranks`` (``title, rank``). With
        ``ranks_table`` (bucketed like the cold edges) the cold join needs no exchange."""
        if self.broadcast_ranks:
            e = self.edges
            return e.join(F.broadcast(ranks.select(F.col("title").alias("src"), "rank")), "src").select(
                F.col("dst").alias("title"), (F.col("rank") / F.col("out_degree") * F.col("edges")).alias("c")
            )
        r = self.spark.table(ranks_table) if ranks_table else ranks
        cold_edges = self.spark.table(self.cold_edges)
        # Merged even when small: a broadcast would send the ranks through the driver every round.
        cold = cold_edges.join(r.hint("merge"), cold_edges["src"] == r["title"]).select(
            cold_edges["dst"].alias("title"), (r["rank"] / cold_edges["out_degree"] * cold_edges["edges"]).alias("c")
        )
        if self.hot_sources is None:
            return cold
        hot_ranks = r.join(F.broadcast(self.hot_sources), "title").select(F.col("title").alias("src"), "rank")
        hot = self.hot_edges.join(F.broadcast(hot_ranks), "src").select(
            F.col("dst").alias("title"), (F.col("rank") / F.col("out_degree") * F.col("edges")).alias("c")
        )
        return cold.unionByName(hot)

    def step(self, ranks_table: str | None, ranks: DataFrame, n: int, damping: float, with_change: bool = False) -> DataFrame:
        """Ranks after one round over U (``title, rank``), plus ``_d``, each title's change
        from ``ranks``, when asked for."""
        received = self.contributions(ranks_table, ranks).withColumn("old", F.lit(None).cast("double"))
        keep = self.ranked.select("title", F.lit(0.0).alias("c"), F.lit(None).cast("double").alias("old"))
        parts = received.unionByName(keep)
        if with_change:
            before = (self.spark.table(ranks_table) if ranks_table else ranks).select(
                "title", F.lit(0.0).alias("c"), F.col("rank").alias("old")
            )
            parts = parts.unionByName(before)
        summed = parts.groupBy("title").agg(F.sum("c").alias("s"), F.max("old").alias("old"))
        new = F.lit(damping) * F.col("s") + F.lit((1.0 - damping) / n)
        cols = [F.col("title"), new.alias("rank")]
        if with_change:
            cols.append(F.abs(new - F.coalesce(F.col("old"), F.lit(0.0))).alias("_d"))
        return summed.select(*cols)

    def save_ranks(self, ranks: DataFrame, folder: str) -> str | None:
        """Store ranks under ``folder``, bucketed by title unless they are broadcast;
        returns the table name (None when not bucketed)."""
        if self.broadcast_ranks:
            ranks.write.parquet(folder)
            return None
        name = save_bucketed(ranks, "title", self.buckets, folder)
        self.tables.append(name)
        return name

    def drop(self) -> None:
        for t in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {t}")
        self.tables.clear()


def prepare(
    weighted_edges: DataFrame,
    ranked: DataFrame,
    buckets: int | None = None,
    min_hot: int = MIN_HOT_EDGES,
    broadcast_limit: int = BROADCAST_RANKS,
) -> RoundInputs:
    """Lay out the static inputs of the rounds (see the module notes)."""
    spark = weighted_edges.sparkSession
    b = buckets or _bucket_count(spark)
    root = new_folder(spark, "round-inputs")
    edges = weighted_edges.select("src", "dst", "edges", "out_degree")
    ranked_path = f"{root}/ranked"
    ranked.select("title").write.parquet(ranked_path)
    ranked = spark.read.parquet(ranked_path)
    if ranked.count() <= broadcast_limit:
        edges.write.parquet(f"{root}/edges")
        return RoundInputs(spark, b, True, spark.read.parquet(f"{root}/edges"), None, None, None, ranked, [])
    per_src = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_pairs"))
    total = per_src.agg(F.coalesce(F.sum("_pairs"), F.lit(0))).first()[0]
    bar = max(min_hot, math.ceil(total / (4 * b)))
    hot_path = f"{root}/hot-sources"
    per_src.where(F.col("_pairs") > bar).select(F.col("src").alias("title")).write.parquet(hot_path)
    hot_sources = spark.read.parquet(hot_path)
    hot_edges = None
    if hot_sources.limit(1).count() == 0:
        hot_sources = None
        cold_df = edges
    else:
        hot_src = F.broadcast(hot_sources.select(F.col("title").alias("src")))
        hot_edges_path = f"{root}/hot-edges"
        edges.join(hot_src, "src", "left_semi").repartition(b, "src", "dst").write.parquet(hot_edges_path)
        hot_edges = spark.read.parquet(hot_edges_path)
        cold_df = edges.join(hot_src, "src", "left_anti")
    cold = save_bucketed(cold_df, "src", b, f"{root}/cold-edges")
    return RoundInputs(spark, b, False, None, cold, hot_edges, hot_sources, ranked, [cold])
