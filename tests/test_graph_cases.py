"""Corner cases of the graph and rank rules, each on a tiny dump built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import page, ranks_by_round, records
from wikirank.operators import graph as G
from wikirank.operators import parse as P
from wikirank.operators import rank as R


def test_lost_rank(spark):
    _, n, snaps = ranks_by_round(spark, [page("A", "[[B]]"), page("B", "none")], rounds=(1, 2, 8))
    assert n == 2
    assert snaps[1]["A"] == pytest.approx(0.07499998807907104, abs=1e-15)
    assert snaps[1]["B"] == pytest.approx(0.5, abs=1e-15)
    assert snaps[2]["B"] == pytest.approx(0.1387499797344205, abs=1e-15)
    assert snaps[8]["B"] == pytest.approx(0.1387499797344205, abs=1e-15)


def test_cycle_keeps_uniform_ranks_and_empty_reports(spark):
    g, n, snaps = ranks_by_round(spark, [page("A", "[[B]]"), page("B", "[[C]]"), page("C", "[[A]]")])
    for k in (1, 8):
        assert all(v == pytest.approx(1 / 3, abs=1e-15) for v in snaps[k].values())
    ranks8 = spark.createDataFrame(list(snaps[8].items()), "title string, rank double")
    assert R.filter_ranks(ranks8, n).count() == 0


def test_repeated_title_gives_parallel_edges(spark):
    blocks = [page("A", "[[B]] [[C]]"), page("A", "[[B]]"), page("B", "x"), page("C", "x")]
    g = G.build_graph(records(spark, blocks, 2))
    assert g.page_count() == 3
    assert {r.title: list(r.outlinks) for r in G.outlink_graph(g).collect()}["A"] == ["B", "B", "C"]
    assert {r.title: r.out_degree for r in g.pages.collect()}["A"] == 3
    assert {(r.src, r.dst): r.edges for r in g.edges.collect()}[("A", "B")] == 2


def test_threshold_inclusive_and_ties_by_title(spark):
    ranks = spark.createDataFrame([("B", 0.25), ("A", 0.25), ("C", 0.2499)], "title string, rank double")
    kept = R.filter_ranks(ranks, 20)
    assert [r.title for r in R.order_ranks(kept).orderBy("position").collect()] == ["A", "B"]


def test_marker_like_titles_are_ordinary(spark):
    blocks = [page("A", "[[redLinksX]]"), page("#", "[[A]]"), page("redLinksX", "x")]
    g = G.build_graph(records(spark, blocks))
    assert g.page_count() == 3
    assert sorted((r.src, r.dst) for r in g.edges.collect()) == [("#", "A"), ("A", "redLinksX")]


def test_blank_title_dropped(spark):
    blocks = ["<page><title> </title><text>[[A]]</text></page>", page("A", "x")]
    assert [r.title for r in P.parse_pages(records(spark, blocks)).collect()] == ["A"]


def test_empty_input(spark):
    empty = records(spark, [])
    g = G.build_graph(empty)
    assert G.page_count(g).first().n == 0
    assert g.page_count() == 0
    snaps = R.iterate_ranks(g, 0)
    assert all(df.count() == 0 for df in snaps.values())
    assert G.outlink_graph(g).count() == 0


def test_bodiless_title_is_target_but_not_counted(spark):
    blocks = [page("A", "[[S]] [[G]]"), '<page><title>S</title><text xml:space="preserve" /></page>', page("G", None)]
    g = G.build_graph(records(spark, blocks))
    assert g.page_count() == 1
    ranked = sorted(r.title for r in g.ranked.collect())
    assert ranked == ["A", "G", "S"]
    assert g.vertices.where(F.col("title") == "G").first().has_body is False


def test_parse_cut_off_and_swallowed_blocks(spark):
    blocks = [
        "<page><title>Cut</title><text>[[A]]</text>",
        "<page><title>Lost</title><text>x</text>\n  <page><title>Kept</title><text>y</text></page>",
        "<page><title>Two</title><text>first</text><text>second</text></page>",
        "<page><title>Empty</title><text></text></page>",
        "  <page>\n<title>\tSpaced \n</title><text>z</text></page>",
    ]
    rows = {r.title: r.body for r in P.parse_pages(records(spark, blocks)).collect()}
    assert set(rows) == {"Kept", "Two", "Empty", "Spaced"}
    assert rows["Two"] == "<text>first</text>"
    assert rows["Empty"] == "<text></text>"


def test_result_independent_of_partitioning_and_repeated_rows(spark):
    blocks = [page(f"P{i}", " ".join(f"[[P{(i * 7 + j) % 13}]]" for j in range(3))) for i in range(13)]
    base = ranks_by_round(spark, blocks, partitions=1)[2]
    other = ranks_by_round(spark, blocks, partitions=7)[2]
    recs = records(spark, blocks, 3)
    copies = recs.unionByName(recs.where("record_id % 2 = 0")).repartition(5)
    g = G.build_graph(copies)
    snaps = R.iterate_ranks(g, g.page_count())
    with_copies = {k: {r.title: r.rank for r in df.collect()} for k, df in snaps.items()}
    for k in (1, 8):
        assert set(other[k]) == set(base[k]) == set(with_copies[k])
        for t, v in base[k].items():
            assert other[k][t] == pytest.approx(v, abs=1e-15)
            assert with_copies[k][t] == pytest.approx(v, abs=1e-15)
