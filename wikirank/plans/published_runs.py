"""Publishing the results of finished runs, all of a run or nothing.

A publish writes the text files of all its runs in one job, into a folder of its own
(``files/attempt=<id>/run_id=<run>/dataset=<name>``). Only when they are complete does it list its runs
in a small table under ``commits``. Readers look there first: for each run they take the newest publish
that lists it. A publish that broke off is listed nowhere, so nobody reads what it left, and
readers see the one before until the next one is complete.

The table also holds a fingerprint of each run's lines. Runs that are published already with the
same lines are not written again, so publishing twice leaves the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..functions.text import format_rank
from ..sources import layouts as L
from ..storage import committed_children, materialize
from .stored_runs import FinishedRuns, finish_stopped_runs

COMMIT = "run_id string, lines bigint, hash_xor bigint, hash_sum decimal(38,0), attempt string, number bigint"


def published_lines(runs: FinishedRuns) -> DataFrame:
    """``run_id, dataset, position, value``: the lines of the four datasets of each run, in order."""
    links = F.concat(F.col("title"), F.lit("\t "), F.array_join(F.sort_array("outlinks"), "\t"))
    lists = number_rows(runs.lists, [F.col("title")], ["run_id"])
    ranks = F.concat(F.col("title"), F.lit("\t"), format_rank(F.col("rank")))
    parts = [
        lists.select("run_id", F.lit("outlinks").alias("dataset"), "position", links.alias("value")),
        runs.counts.select("run_id", F.lit("page_count").alias("dataset"), F.lit(1).cast("bigint").alias("position"), L.count_line(F.col("n")).alias("value")),
        runs.report.select("run_id", F.format_string("ranking_iter%d", "iteration").alias("dataset"), "position", ranks.alias("value")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """The newest commit of each run."""
    stored = committed_children(spark, f"{root}/commits")
    found = spark.read.schema(COMMIT).parquet(*stored) if stored else spark.createDataFrame([], COMMIT)
    rest = F.struct(*[c for c in found.columns if c != "run_id"])
    return found.groupBy("run_id").agg(F.max_by(rest, "number").alias("c")).select("run_id", "c.*")


def publish_lines(lines: DataFrame, root: str) -> None:
    """Publish ``run_id, dataset, position, value`` under ``root``. One publisher at a time."""
    spark = lines.sparkSession
    lines = materialize(lines)
    row = F.xxhash64("dataset", "position", "value")
    now = lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("lines"), F.bit_xor(row).alias("hash_xor"), F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("hash_sum"))
    before = _commits(spark, root)
    fresh = materialize(now.join(before, ["run_id", "lines", "hash_xor", "hash_sum"], "left_anti"))
    if fresh.isEmpty():
        return
    attempt, last = uuid.uuid4().hex, before.agg(F.max("number")).first()[0] or 0
    new = lines.join(fresh.select("run_id").hint("rebalance"), "run_id").orderBy("run_id", "dataset", "position")
    new.select("run_id", "dataset", "value").write.partitionBy("run_id", "dataset").text(f"{root}/files/attempt={attempt}")
    fresh.select("*", F.lit(attempt).alias("attempt"), F.lit(last + 1).cast("bigint").alias("number")).write.parquet(f"{root}/commits/{attempt}")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """What is published under ``root``: ``run_id, dataset, position, title, rank, outlinks, n``."""
    commits = _commits(spark, root)
    if commits.isEmpty():
        return spark.createDataFrame([], "run_id string, dataset string, position bigint, title string, rank double, outlinks array<string>, n bigint")
    found = spark.read.schema("value string, attempt string, run_id string, dataset string").text(f"{root}/files")
    lines = found.select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
    )
    # Rebalanced, so that both sides are shuffled for the join and a large run can be split.
    lines = lines.join(commits.select("run_id", "attempt").hint("rebalance"), ["run_id", "attempt"])
    placed = number_rows(lines, [F.col(c) for c in ("file", "block", "seq")], ["run_id", "dataset"])
    value, name = F.col("value"), F.col("dataset")
    source, links = L.parse_outlink_line(value)
    ranked, rank = L.parse_ranking_line(value)
    return placed.select(
        "run_id",
        "dataset",
        "position",
        F.when(name == "outlinks", source).when(name != "page_count", ranked).alias("title"),
        F.when(name.startswith("ranking"), rank).alias("rank"),
        F.when(name == "outlinks", links).alias("outlinks"),
        F.when(name == "page_count", L.parse_count_line(value)).alias("n"),
    )


def publish_resumed_runs(run_files: DataFrame, root: str) -> DataFrame:
    """Finish every stopped run, publish its results under ``root`` and read back what is there."""
    runs = finish_stopped_runs(run_files, f"{root}/state/{uuid.uuid4().hex}")
    publish_lines(published_lines(runs), root)
    runs.remove()
    return read_published(run_files.sparkSession, root)
