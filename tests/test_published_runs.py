"""Publishing finished runs: whole or not at all, and the same again when repeated."""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import rows_of
from wikirank.plans import jobs
from wikirank.plans import published_runs as PR

SCHEMA = "run_id string, dataset string, position bigint, value string"


def _lines(spark, rank: str, runs=("a", "7")):
    rows = []
    for run in runs:
        rows += [(run, "outlinks", i + 1, f"T{i:03d}\t T1\tT2") for i in range(50)]
        rows += [(run, "page_count", 1, "N = 50\t"), (run, "ranking_iter8", 1, f"T2\t{rank}"), (run, "ranking_iter8", 2, "T1\t1.0E-4")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _files(root: str) -> dict[str, bytes]:
    return {str(p.relative_to(root)): p.read_bytes() for p in Path(root, "files").rglob("part-*")}


def _top(spark, root: str) -> dict[str, float]:
    rows = PR.read_published(spark, root).where("dataset = 'ranking_iter8' and position = 1")
    return {r.run_id: r.rank for r in rows.collect()}


def test_publishing_again_changes_nothing_and_new_results_replace_old_ones(spark, tmp_folder):
    PR.publish_lines(_lines(spark, "0.5"), tmp_folder)
    files, rows = _files(tmp_folder), sorted(rows_of(PR.read_published(spark, tmp_folder)), key=repr)
    assert len(rows) == 2 * 53
    PR.publish_lines(_lines(spark, "0.5"), tmp_folder)
    assert _files(tmp_folder) == files
    PR.publish_lines(_lines(spark, "0.25", runs=("a",)), tmp_folder)
    assert _top(spark, tmp_folder) == {"a": 0.25, "7": 0.5}
    assert files.items() <= _files(tmp_folder).items()


@pytest.mark.parametrize("breaks_at", ["files", "commits"])
def test_a_publish_that_breaks_off_is_not_seen(spark, tmp_folder, monkeypatch, breaks_at):
    PR.publish_lines(_lines(spark, "0.5"), tmp_folder)
    before = sorted(rows_of(PR.read_published(spark, tmp_folder)), key=repr)
    if breaks_at == "files":
        half = Path(tmp_folder, "files", "attempt=broken", "run_id=a", "dataset=outlinks")
        half.mkdir(parents=True)
        (half / "part-00000.txt").write_text("T000\t half a li")
    else:
        half = Path(tmp_folder, "commits", "broken")
        half.mkdir()
        (half / "part-00000.parquet").write_bytes(b"half a file")
    assert sorted(rows_of(PR.read_published(spark, tmp_folder)), key=repr) == before
    PR.publish_lines(_lines(spark, "0.25"), tmp_folder)
    assert _top(spark, tmp_folder) == {"a": 0.25, "7": 0.25}


def test_no_stopped_runs(spark, data_dir, tmp_folder):
    nothing = jobs._run_files(spark, f"{data_dir}/sf0.001").limit(0)
    assert rows_of(PR.publish_resumed_runs(nothing, tmp_folder)) == []
