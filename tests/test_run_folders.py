"""Stopped runs read straight from scratch folders on a file system."""

from __future__ import annotations

import os

from wikirank.plans import stored_runs as SR
from wikirank.sources import run_files as RF


def _file(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(x + "\n" for x in lines))


def test_folders_give_the_same_inventory(spark, tmp_path):
    root = str(tmp_path / "runs")
    _file(root, "run-a/tmp/iter0/part-00000", ["A\t B\tC", "B\t C", "C\t "])
    _file(root, "run-a/tmp/iter0/_SUCCESS", [])
    _file(root, "run-b/tmp/count/part-00000", ["N = 3\t"])
    _file(root, "run-b/tmp/count/_SUCCESS", [])
    _file(root, "run-b/tmp/iter1/part-00000", ["A\t0.05\tB\tC", "B\t0.1\tC", "C\t0.2\t"])
    _file(root, "run-b/tmp/iter1/_SUCCESS", [])
    _file(root, "run-b/tmp/iter2/_temporary/0/_temporary/attempt_0/part-00000", ["A\t0.05\tB"])
    lines = RF.read_run_folders(spark, root)
    got = {r.run_id: (r.stage, r.last_round, r.n, r.uncommitted_lines) for r in SR.stored_run_inventory(lines).collect()}
    assert got == {"run-a": ("pruned", None, None, 0), "run-b": ("ranked", 1, 3, 1)}
    state = {(r.run_id, r.title): (r.rank, r.outlinks) for r in RF.rank_state(RF.committed_lines(lines)).collect()}
    assert state[("run-b", "A")] == (0.05, ["B", "C"])
    assert state[("run-b", "C")] == (0.2, [])
    counts = {r.run_id: r.n for r in SR.count_stored_pages(lines).collect()}
    assert counts == {"run-a": 3}
