"""Restarting stopped ranking runs from the files they left behind.

Every job here works on all runs at once, keyed by ``run_id``: the stages of different
runs are rows of the same DataFrames, so a thousand stopped runs are one distributed
job, not a driver loop over runs. A run that holds a third of all lines is just a large
key; aggregates combine map side and joins on (run_id, title) spread it by title.

Stages, in order: ``tmp/red`` (in-link lists) -> ``tmp/iter0`` (out-link lists) ->
``tmp/count`` (N) -> ``tmp/iter1 .. tmp/iter8`` (rank state) -> reports.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.order import number_rows
from ..operators.rank import DAMPING, REPORT_FACTOR, ROUNDS, rank_order
from ..sources import layouts as L
from ..sources import run_files as RF
from ..storage import join_side, cut_lineage, remove_own_folder

STATE_COLUMNS = ["run_id", "iteration", "title", "rank", "outlinks"]


# --- inventory and quarantine ------------------------------------------------------


def stored_run_inventory(run_files: DataFrame) -> DataFrame:
    """Per run: ``run_id, stage, last_round, n, uncommitted_lines``."""
    c = RF.classify(run_files)
    done = RF.finished_folders(c)
    per_run = done.groupBy("run_id").agg(
        F.max(F.when(F.col("kind") == "state", F.col("iteration"))).alias("last_round"),
        F.bool_or(F.col("kind") == "iter0").alias("_iter0"),
        F.bool_or(F.col("kind") == "red").alias("_red"),
    )
    counts = RF.page_counts(RF.committed_lines(run_files))
    pending = c.groupBy("run_id").agg(
        F.count_if(F.col("line").isNotNull() & F.col("uncommitted_path")).alias("uncommitted_lines")
    )
    stage = (
        F.when(F.col("last_round").isNotNull(), "ranked")
        .when(F.coalesce(F.col("_iter0"), F.lit(False)), "pruned")
        .when(F.coalesce(F.col("_red"), F.lit(False)), "parsed")
        .otherwise("empty")
    )
    return (
        pending.join(per_run, "run_id", "left")
        .join(counts, "run_id", "left")
        .select(
            "run_id",
            stage.alias("stage"),
            F.col("last_round").cast("int").alias("last_round"),
            F.col("n").cast("bigint").alias("n"),
            F.col("uncommitted_lines").cast("bigint").alias("uncommitted_lines"),
        )
    )


def stored_line_quarantine(run_files: DataFrame) -> DataFrame:
    """Lines a restart must not read: ``line_id, run_id, path, reason`` with reason
    'uncommitted' (under ``_temporary`` or in an unfinished folder) or 'malformed' (not
    in its folder's layout)."""
    classified = RF.classify(run_files)
    c = classified.where(F.col("line").isNotNull())
    done = RF.finished_folders(classified).select("run_id", "folder", F.lit(True).alias("_done"))
    j = c.join(done, ["run_id", "folder"], "left")
    f = F.split(F.col("line"), "\t", -1)
    bad_state = (F.size(f) < 2) | (F.get(f, 0) == "") | F.get(f, 1).try_cast("double").isNull()
    bad_count = ~F.col("line").rlike(r"^N = [0-9]+\t$")
    no_tab = ~F.col("line").contains("\t")
    malformed = (
        F.when(F.col("kind") == "state", bad_state)
        .when(F.col("kind") == "count", bad_count)
        .when(F.col("kind").isin("red", "iter0"), no_tab)
        .otherwise(F.lit(False))
    )
    reason = F.when(F.col("uncommitted_path") | F.col("_done").isNull(), "uncommitted").when(malformed, "malformed")
    return j.select("line_id", "run_id", "path", reason.alias("reason")).where(F.col("reason").isNotNull())


# --- graph stages ----------------------------------------------------------------------


def prune_stored_inlinks(run_files: DataFrame) -> DataFrame:
    """Out-link lists rebuilt from committed in-link lists: ``run_id, title, outlinks``.

    Every source listed under any key gets a row; its out-links are the non-red keys of
    the lines listing it, once per listing."""
    red = RF.committed_lines(run_files).where(F.col("kind") == "red")
    f = F.split(F.col("line"), "\t", -1)
    listed = red.select(
        "run_id",
        F.get(f, 0).alias("key"),
        F.explode(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0)))).alias("src"),
    ).where(F.col("src") != "")
    sources = listed.select("run_id", F.col("src").alias("title")).distinct()
    targets = (
        listed.where(~F.col("key").startswith(L.RED_PREFIX))
        .groupBy("run_id", F.col("src").alias("title"))
        .agg(F.array_sort(F.collect_list("key")).alias("_l"))
    )
    return sources.join(targets, ["run_id", "title"], "left").select(
        "run_id", "title", F.coalesce(F.col("_l"), T.empty_string_array()).alias("outlinks")
    )


def stored_outlinks(run_files: DataFrame) -> DataFrame:
    """Committed out-link lists (``tmp/iter0``): ``run_id, title, outlinks``."""
    ll = RF.link_lists(RF.committed_lines(run_files))
    return ll.where(F.col("direction") == "out").select("run_id", "title", F.col("links").alias("outlinks"))


def count_stored_pages(run_files: DataFrame) -> DataFrame:
    """``run_id, n``: lines in the committed ``tmp/iter0`` lists of each run."""
    c = RF.classify(run_files)
    runs = RF.finished_folders(c).where(F.col("kind") == "iter0").select("run_id").distinct()
    lines = RF.committed_lines(run_files).where(F.col("kind") == "iter0").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return runs.join(lines, "run_id", "left").select("run_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"))


def transpose_stored_outlinks(run_files: DataFrame) -> DataFrame:
    """In-link lists rebuilt from committed out-link lists: ``run_id, title, inlinks``
    for every title that has a list or occurs in one."""
    out = stored_outlinks(run_files)
    entries = out.select("run_id", F.col("title").alias("src"), F.explode("outlinks").alias("title"))
    lists = entries.groupBy("run_id", "title").agg(F.array_sort(F.collect_list("src")).alias("_l"))
    titles = out.select("run_id", "title").unionByName(entries.select("run_id", "title")).distinct()
    return titles.join(lists, ["run_id", "title"], "left").select(
        "run_id", "title", F.coalesce(F.col("_l"), T.empty_string_array()).alias("inlinks")
    )


# --- rank rounds -----------------------------------------------------------------------


def latest_stored_state(run_files: DataFrame) -> DataFrame:
    """Rank state of each run's highest committed round: columns of ``STATE_COLUMNS``."""
    state = RF.rank_state(RF.committed_lines(run_files))
    last = state.groupBy("run_id").agg(F.max("iteration").alias("iteration"))
    return state.join(last, ["run_id", "iteration"], "left_semi").select(*STATE_COLUMNS)


def rank_round(state: DataFrame, counts: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One round for every run in ``state`` (``STATE_COLUMNS``), with N from ``counts``
    (``run_id, n``; one row per run, passed through :func:`join_side` so that a
    run holding most of the rows does not land in one task of the join). A line with out-links sends rank/m along each of its m entries;
    every line title with out-links and every entry gets ``d * received + (1 - d) / N``;
    out-links carry over to the new state, entries without a list of their own get
    null."""
    lists = state.where(F.col("outlinks").isNotNull())
    sent = lists.select(
        "run_id", "iteration", "rank", F.size("outlinks").alias("m"), F.explode("outlinks").alias("title")
    ).select("run_id", "iteration", "title", (F.col("rank") / F.col("m")).alias("c"))
    keep = lists.select("run_id", "iteration", "title", F.lit(0.0).alias("c"))
    summed = sent.unionByName(keep).groupBy("run_id", "iteration", "title").agg(F.sum("c").alias("s"))
    ranked = summed.join(counts, "run_id").select(
        "run_id",
        (F.col("iteration") + 1).cast("int").alias("iteration"),
        "title",
        (F.lit(damping) * F.col("s") + F.lit(1.0 - damping) / F.col("n").cast("double")).alias("rank"),
    )
    adjacency = lists.select("run_id", "title", "outlinks")
    return ranked.join(adjacency, ["run_id", "title"], "left").select(*STATE_COLUMNS)


def state_lines(state: DataFrame) -> DataFrame:
    """Rank state rows as ``run_id, iteration, value`` lines in the three shapes."""
    head = F.concat(F.col("title"), F.lit("\t"), T.format_rank(F.col("rank")))
    line = F.when(F.col("outlinks").isNull(), head).otherwise(F.concat(head, F.lit("\t"), F.array_join("outlinks", "\t")))
    return state.select("run_id", "iteration", line.alias("value"))


def write_state(state: DataFrame, folder: str) -> DataFrame:
    """Store rank state as text lines under ``folder/run_id=<r>/iteration=<k>``; the
    folder is marked finished (``_SUCCESS``) only after every file is written. Returns
    the state read back from the files."""
    state_lines(state).write.partitionBy("run_id", "iteration").text(folder)
    spark = state.sparkSession
    back = spark.read.schema("value string, run_id string, iteration int").text(folder)
    t, rank, outlinks = L.parse_rank_state_line(F.col("value"))
    return back.select("run_id", "iteration", t.alias("title"), rank.alias("rank"), outlinks.alias("outlinks"))


def advance(
    state: DataFrame,
    counts: DataFrame,
    folder: str,
    until: int = ROUNDS,
    keep: tuple[int, ...] = (),
    damping: float = DAMPING,
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Run every run of ``state`` forward to round ``until``; runs may start at different
    rounds. Each round's new state is written under ``folder/round-step-<j>`` and read
    back, which also cuts the lineage. Returns the final state and the states of the
    rounds in ``keep``."""
    kept: dict[int, DataFrame] = {k: state.where(F.col("iteration") == k) for k in keep}
    step = 0
    current = state
    while True:
        active = current.where(F.col("iteration") < until)
        if active.limit(1).count() == 0:
            break
        step += 1
        moved = rank_round(active, counts, damping)
        done = current.where(F.col("iteration") >= until)
        current = write_state(moved, f"{folder}/round-step-{step}").unionByName(done)
        for k in keep:
            kept[k] = kept[k].unionByName(current.where(F.col("iteration") == k))
    return current, kept


def stored_counts(run_files: DataFrame) -> DataFrame:
    return RF.page_counts(RF.committed_lines(run_files))


def rank_round_from_state(run_files: DataFrame, folder: str, damping: float = DAMPING) -> DataFrame:
    """One round for each run with a committed count and rank state below round 8:
    ``run_id, iteration, title, rank``; no rows when every run is finished."""
    state = latest_stored_state(run_files).where(F.col("iteration") < ROUNDS)
    counts = join_side(stored_counts(run_files))
    state = state.join(counts.select("run_id"), "run_id", "left_semi")
    if state.isEmpty():
        return state.select("run_id", "iteration", "title", "rank")
    nxt = write_state(rank_round(state, counts, damping), f"{folder}/round-step-1")
    return nxt.select("run_id", "iteration", "title", "rank")


def iterate_from_stored_state(run_files: DataFrame, folder: str, damping: float = DAMPING) -> DataFrame:
    """Continue each run from its highest committed round below 8 to round 8:
    ``run_id, title, rank``."""
    counts, counts_path = cut_lineage(stored_counts(run_files))
    state = latest_stored_state(run_files).where(F.col("iteration") < ROUNDS)
    state, state_path = cut_lineage(state.join(counts.select("run_id"), "run_id", "left_semi"))
    final, _ = advance(state, join_side(counts), folder, damping=damping)
    final, final_path = cut_lineage(final)
    for p in (counts_path, state_path):
        remove_own_folder(run_files.sparkSession, p)
    return final.select("run_id", "title", "rank")


def _report(state: DataFrame, counts: DataFrame, factor: float = REPORT_FACTOR) -> DataFrame:
    kept = state.join(counts, "run_id").where(
        (F.col("n") > 0) & (F.col("rank") >= F.lit(factor) / F.col("n").cast("double"))
    )
    return number_rows(kept.select("run_id", "iteration", "title", "rank"), rank_order(), group=["run_id", "iteration"])


def write_rankings(report: DataFrame, folder: str) -> None:
    """Ordered ``title⇥rank`` lines per run and round under
    ``folder/run_id=<r>/iteration=<k>``."""
    lines = report.orderBy("run_id", "iteration", "position").select(
        "run_id", "iteration", F.concat(F.col("title"), F.lit("\t"), T.format_rank(F.col("rank"))).alias("value")
    )
    lines.write.partitionBy("run_id", "iteration").text(folder)


def write_graph(lists: DataFrame, counts: DataFrame, folder: str) -> None:
    """Out-link lists (``run_id, title, outlinks``) under ``folder/outlinks/run_id=<r>`` and
    the line ``N = <n>`` under ``folder/page_count/run_id=<r>``."""
    line = F.concat(F.col("title"), F.lit("\t "), F.array_join("outlinks", "\t"))
    lists.select("run_id", line.alias("value")).write.partitionBy("run_id").text(f"{folder}/outlinks")
    counts.select("run_id", L.count_line(F.col("n")).alias("value")).write.partitionBy("run_id").text(f"{folder}/page_count")


def report_stored_ranking(run_files: DataFrame, folder: str, factor: float = REPORT_FACTOR) -> DataFrame:
    """Thresholded, ordered ranking of each run's highest committed round:
    ``run_id, iteration, title, rank, position``."""
    counts = join_side(stored_counts(run_files))
    rep = _report(latest_stored_state(run_files), counts, factor)
    rep, path = cut_lineage(rep)
    write_rankings(rep, folder)
    return rep.select("run_id", "iteration", "title", "rank", "position")


@dataclass
class FinishedRuns:
    """Stopped runs after their last round."""

    lists: DataFrame  # run_id, title, outlinks: each run's out-link lists
    counts: DataFrame  # run_id, n
    report: DataFrame  # run_id, iteration, title, rank, position
    folders: list[str]  # what these are stored in

    def remove(self) -> None:
        for path in self.folders:
            remove_own_folder(self.report.sparkSession, path)


def finish_stopped_runs(run_files: DataFrame, folder: str, damping: float = DAMPING, factor: float = REPORT_FACTOR) -> FinishedRuns:
    """Take every stopped run from its latest committed stage through round 8 and the reports.

    Runs that stopped before round 1 start from their out-link lists (rebuilt from the
    in-link lists when only those were committed) with 1/N on each listed title, and
    report rounds 1 and 8; the others continue from their last stored round and report
    round 8. A count line that was never committed is replaced by the number of out-link
    lists. Each round's state is stored under ``folder``."""
    lines = RF.committed_lines(run_files)
    state = latest_stored_state(run_files)
    ranked_runs = state.select("run_id").distinct()
    from_iter0 = stored_outlinks(run_files).join(ranked_runs, "run_id", "left_anti")
    iter0_runs = from_iter0.select("run_id").distinct()
    from_red = prune_stored_inlinks(run_files).join(ranked_runs, "run_id", "left_anti").join(iter0_runs, "run_id", "left_anti")
    adjacency = from_iter0.unionByName(from_red)
    stored_n = RF.page_counts(lines)
    list_n = adjacency.groupBy("run_id").agg(F.count(F.lit(1)).alias("_ln"))
    state_n = state.where(F.col("outlinks").isNotNull()).groupBy("run_id").agg(F.count(F.lit(1)).alias("_ln"))
    counts, counts_path = cut_lineage(
        list_n.unionByName(state_n)
        .join(stored_n, "run_id", "left")
        .select("run_id", F.coalesce(F.col("n"), F.col("_ln")).cast("bigint").alias("n"))
    )
    start = adjacency.join(counts, "run_id").select(
        "run_id",
        F.lit(0).cast("int").alias("iteration"),
        "title",
        (F.lit(1.0) / F.col("n").cast("double")).alias("rank"),
        "outlinks",
    )
    start, start_path = cut_lineage(start)
    begin, begin_path = cut_lineage(start.unionByName(state))
    bounded = join_side(counts)
    final, kept = advance(begin, bounded, folder, keep=(1,), damping=damping)
    round1 = kept[1].join(start.select("run_id"), "run_id", "left_semi")
    rep = _report(round1.unionByName(final.where(F.col("iteration") == ROUNDS)), bounded, factor)
    rep, rep_path = cut_lineage(rep.select("run_id", "iteration", "title", "rank", "position"))
    remove_own_folder(run_files.sparkSession, start_path)
    lists = begin.where(F.col("outlinks").isNotNull()).select("run_id", "title", "outlinks")
    return FinishedRuns(lists, counts, rep, [counts_path, begin_path, rep_path])


def resume_stopped_runs(run_files: DataFrame, folder: str, damping: float = DAMPING, factor: float = REPORT_FACTOR) -> DataFrame:
    """Finish every stopped run (:func:`finish_stopped_runs`): ``run_id, iteration, title, rank, position``.

    Each call writes the out-link lists, page counts, rank state and rankings of every run to a
    new folder ``attempt-<id>`` under ``folder``, so a restart never meets the files of an earlier
    one and gives the same rows."""
    folder = f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
    runs = finish_stopped_runs(run_files, f"{folder}/state", damping, factor)
    write_graph(runs.lists, runs.counts, folder)
    write_rankings(runs.report, f"{folder}/rankings")
    return runs.report
