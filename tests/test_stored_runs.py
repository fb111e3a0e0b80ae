"""Restarting stopped runs: built from lines of made-up scratch folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import page, records
from wikirank.operators import graph as G
from wikirank.operators import rank as R
from wikirank.plans import stored_runs as SR
from wikirank.sources import layouts as L

SCHEMA = "line_id bigint, run_id string, path string, line_no int, line string, written_at timestamp"

BLOCKS = [page(f"P{i}", " ".join(f"[[P{(i * 5 + j) % 11}]]" for j in range(1, 3 + i % 3))) for i in range(11)] + [
    page("Lonely", "no links"),
    page("Src", "[[Ghost]] [[P1]] [[Nowhere]]"),
    "<page><title>Ghost</title></page>",
]


def _lines(run_id, folder, lines, ok=True, temporary=False):
    base = f"{folder}/_temporary/0/_temporary/attempt_0/part-00000" if temporary else f"{folder}/part-00000"
    rows = [(run_id, base, i + 1, x) for i, x in enumerate(lines)]
    if ok:
        rows.append((run_id, f"{folder}/_SUCCESS", None, None))
    return rows


def _run_files(spark, rows):
    data = [(i, r, p, n, x, None) for i, (r, p, n, x) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def source(spark):
    g = G.build_graph(records(spark, BLOCKS, 2))
    n = g.page_count()
    adjacency = G.outlink_graph(g)
    inlinks = [r.value for r in L.inlink_lines(G.inlink_index(g)).collect()]
    # pages without links, listed under the bare key as the first stage leaves them
    lonely = [r.title for r in adjacency.where(F.size("outlinks") == 0).collect()]
    inlinks.append("redLinks\t" + "\t".join(lonely))
    outlinks = [r.value for r in L.outlink_lines(adjacency).collect()]
    snaps = R.iterate_ranks(g, n, snapshots=(1, 3, 8))
    state = {k: [r.value for r in L.rank_state_lines(snaps[k], adjacency).collect()] for k in snaps}
    ranks = {k: {r.title: r.rank for r in snaps[k].collect()} for k in snaps}
    return {"n": n, "inlinks": inlinks, "outlinks": outlinks, "state": state, "ranks": ranks, "adjacency": adjacency}


@pytest.fixture(scope="module")
def run_files(spark, source):
    rows = []
    rows += _lines("parsed", "tmp/red", source["inlinks"])
    rows += _lines("pruned", "tmp/iter0", source["outlinks"])
    rows += _lines("ranked", "tmp/count", [f"N = {source['n']}\t"])
    rows += _lines("ranked", "tmp/iter3", source["state"][3])
    rows += _lines("ranked", "tmp/iter4", source["state"][3][:3], ok=False, temporary=True)
    rows += _lines("done", "tmp/count", [f"N = {source['n']}\t"])
    rows += _lines("done", "tmp/iter8", source["state"][8])
    rows += _lines("empty", "tmp/red", ["A\tB"], ok=False)
    return _run_files(spark, rows)


def test_inventory(run_files, source):
    got = {r.run_id: (r.stage, r.last_round, r.n, r.uncommitted_lines) for r in SR.stored_run_inventory(run_files).collect()}
    assert got == {
        "parsed": ("parsed", None, None, 0),
        "pruned": ("pruned", None, None, 0),
        "ranked": ("ranked", 3, source["n"], 3),
        "done": ("ranked", 8, source["n"], 0),
        "empty": ("empty", None, None, 0),
    }


def test_quarantine(run_files):
    got = SR.stored_line_quarantine(run_files).groupBy("run_id", "reason").count().collect()
    assert {(r.run_id, r.reason): r["count"] for r in got} == {("ranked", "uncommitted"): 3, ("empty", "uncommitted"): 1}


def test_prune_equals_outlink_lists(run_files, source):
    got = {r.title: list(r.outlinks) for r in SR.prune_stored_inlinks(run_files).where("run_id = 'parsed'").collect()}
    want = {r.title: list(r.outlinks) for r in source["adjacency"].collect()}
    assert got == want


def test_transpose_twice_gives_back_the_lists(spark, run_files):
    inv = SR.transpose_stored_outlinks(run_files).where("run_id = 'pruned'")
    back = inv.select("run_id", F.explode("inlinks").alias("title"), F.col("title").alias("dst")).groupBy("run_id", "title").agg(
        F.array_sort(F.collect_list("dst")).alias("outlinks")
    )
    orig = {r.title: list(r.outlinks) for r in SR.stored_outlinks(run_files).where("run_id = 'pruned'").collect() if r.outlinks}
    assert {r.title: list(r.outlinks) for r in back.collect()} == orig


def test_count(run_files, source):
    assert [(r.run_id, r.n) for r in SR.count_stored_pages(run_files).collect()] == [("pruned", source["n"])]


def test_three_stored_rounds_plus_five_equal_eight(run_files, source, tmp_folder):
    got = {r.title: r.rank for r in SR.iterate_from_stored_state(run_files, tmp_folder).collect()}
    assert set(got) == set(source["ranks"][8])
    for t, v in source["ranks"][8].items():
        assert got[t] == pytest.approx(v, abs=1e-15)


def test_resume_every_run(run_files, source, tmp_folder):
    rows = SR.resume_stopped_runs(run_files, tmp_folder).collect()
    n = source["n"]
    for run in ("parsed", "pruned", "ranked", "done"):
        for k in ((1, 8) if run in ("parsed", "pruned") else (8,)):
            got = [(r.title, r.rank) for r in sorted((r for r in rows if r.run_id == run and r.iteration == k), key=lambda r: r.position)]
            want = sorted(((t, v) for t, v in source["ranks"][k].items() if v >= 5.0 / n), key=lambda x: (-x[1], x[0]))
            assert [t for t, _ in got] == [t for t, _ in want], (run, k)
            for (_, a), (_, b) in zip(got, want):
                assert a == pytest.approx(b, abs=1e-15)
    assert not [r for r in rows if r.run_id == "empty"]


def test_resuming_again_gives_the_same_rows_and_stores_each_runs_graph(spark, run_files, source, tmp_folder):
    resume = lambda: SR.resume_stopped_runs(run_files, tmp_folder, factor=0.5).collect()
    first, second = ({(r.run_id, r.iteration, r.title, round(r.rank, 12)) for r in resume()} for _ in range(2))
    assert first and first == second
    counts = spark.read.text(f"{tmp_folder}/attempt-*/page_count/run_id=parsed").distinct().collect()
    assert [r.value for r in counts] == [f"N = {source['n']}\t"]
    lists = spark.read.text(f"{tmp_folder}/attempt-*/outlinks/run_id=parsed").distinct().count()
    assert lists == source["n"]


def test_no_next_round_when_every_run_is_finished(run_files, tmp_folder):
    finished = run_files.where("run_id = 'done'")
    assert SR.rank_round_from_state(finished, tmp_folder).collect() == []
