"""Tables stored as folders, files that arrive later, and runs that start again."""

from __future__ import annotations

import pytest
from helpers import page, records

from wikirank.operators import graph as G
from wikirank.operators.components import components
from wikirank.plans import corpus as C
from wikirank.plans import jobs
from wikirank.streaming import refresh as S

BLOCKS = [page("A", "[[B]] [[C]]"), page("B", "[[A]]"), page("C", "[[A]] [[Gone]]"), page("D", "[[C]]")]


def _table(spark, folder, blocks=BLOCKS, mode="errorifexists", partitions=3):
    rows = records(spark, blocks, partitions).selectExpr("*", "timestamp '2026-01-01' loaded_at")
    rows.write.mode(mode).parquet(f"{folder}/page_records.parquet")


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_folder):
    _table(spark, tmp_folder)
    stream = S.record_stream(spark, tmp_folder)
    got = S.stream_outlink_graph(stream, f"{tmp_folder}/out").collect()
    want = jobs.outlink_graph(spark, tmp_folder).collect()
    assert len(want) == 4 and sorted(map(str, got)) == sorted(map(str, want))


def test_newest_batch_may_be_empty(spark, tmp_folder):
    table = S.BatchTable(spark, f"{tmp_folder}/t", "x bigint")
    assert table.latest().count() == 0
    table.append(spark.range(3).selectExpr("id x"), 0)
    assert table.latest().count() == 3
    table.append(spark.range(0).selectExpr("id x"), 1)
    assert table.latest().count() == 0 and table.read().count() == 3


def test_page_count_sees_files_that_arrived_later(spark, tmp_folder):
    _table(spark, tmp_folder)
    assert jobs.page_count(spark, tmp_folder).first()["n"] == 4
    later = records(spark, [page("E", "x")]).selectExpr("record_id + 100 record_id", "dump_name", "byte_offset", "xml", "timestamp '2026-01-01' loaded_at")
    later.write.mode("append").parquet(f"{tmp_folder}/page_records.parquet")
    assert jobs.page_count(spark, tmp_folder).first()["n"] == 5


def test_ranking_restarts_after_a_crash_while_publishing(spark, tmp_folder, monkeypatch):
    write, calls = C.L.write_lines, []

    def crash(lines, path, one_file):
        calls.append(path)
        write(lines, path, one_file)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    rows = records(spark, BLOCKS)
    monkeypatch.setattr(C.L, "write_lines", crash)
    with pytest.raises(RuntimeError, match="stopped"):
        C.rank_corpus(rows, tmp_folder)
    again = C.rank_corpus(rows, tmp_folder)
    assert sorted(map(str, again.collect())) == sorted(map(str, C.rank_corpus(rows, f"{tmp_folder}/fresh").collect()))


def test_an_output_folder_belongs_to_its_input(spark, tmp_folder):
    C.rank_corpus(records(spark, BLOCKS), tmp_folder)
    for blocks, damping in ((BLOCKS[:3], C.R.DAMPING), (BLOCKS, 0.5)):
        with pytest.raises(ValueError, match="other records or settings"):
            C.rank_corpus(records(spark, blocks), tmp_folder, damping=damping)
    C.rank_corpus(records(spark, BLOCKS[::1], partitions=3), tmp_folder)


def test_unfinished_components_are_an_error(spark):
    edges = spark.range(40).selectExpr("id src", "id + 1 dst")
    vertices = spark.range(41).selectExpr("id title")
    with pytest.raises(RuntimeError, match="still change"):
        components(vertices, edges, max_rounds=1)
    assert components(vertices, edges).select("component").distinct().count() == 1


def test_graph_build_leaves_no_source_plan_in_the_cache(spark, tmp_folder):
    _table(spark, tmp_folder)
    source = spark.read.parquet(f"{tmp_folder}/page_records.parquet")
    G.build_graph(source).page_count()
    plan = G.parse.link_records(source)._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" not in plan
