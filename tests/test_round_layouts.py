"""Rank rounds give the same ranks whether the ranks are broadcast or the edges and
ranks are co-bucketed with hot sources split off."""

from __future__ import annotations

import pytest

from helpers import page, records
from wikirank.operators import graph as G
from wikirank.operators import rank as R
from wikirank.operators import rounds as RD

# a made-up hub source linking to most pages, plus ordinary pages
BLOCKS = [page("Sandbox", " ".join(f"[[P{i}]]" for i in range(0, 60)))] + [
    page(f"P{i}", f"[[P{(i * 3 + 1) % 60}]] [[P{(i * 7 + 2) % 60}]] [[Sandbox]]") for i in range(60)
] + [page("Sandbox", "[[P1]] [[P2]] [[Missing]]")]


@pytest.fixture(scope="module")
def graph(spark):
    return G.build_graph(records(spark, BLOCKS, 3))


def _ranks(snaps):
    return {k: {r.title: r.rank for r in df.collect()} for k, df in snaps.items()}


def test_bucketed_with_hot_source_matches_broadcast(spark, graph):
    n = graph.page_count()
    base = _ranks(R.iterate_ranks(graph, n))
    inputs = RD.prepare(graph.weighted_edges(), graph.ranked, buckets=4, min_hot=10, broadcast_limit=0)
    try:
        assert not inputs.broadcast_ranks
        assert [r.title for r in inputs.hot_sources.collect()] == ["Sandbox"]
    finally:
        inputs.drop()
    bucketed = _ranks(R.iterate_ranks(graph, n, buckets=4, min_hot=10, broadcast_limit=0))
    for k in (1, 8):
        assert set(bucketed[k]) == set(base[k])
        for t, v in base[k].items():
            assert bucketed[k][t] == pytest.approx(v, abs=1e-15)


def test_bucketed_join_has_no_edge_exchange(spark, graph, tmp_folder):
    """With tables too large to broadcast, the edge/rank join reads both sides bucket by
    bucket: no shuffle of either side."""
    n = graph.page_count()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = RD.prepare(graph.weighted_edges(), graph.ranked, buckets=4, min_hot=10_000, broadcast_limit=0)
    try:
        ranks = R.initial_ranks(graph, n)
        table = inputs.save_ranks(ranks, f"{tmp_folder}/ranks")
        plan = inputs.contributions(table, ranks)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
    finally:
        inputs.drop()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_many_rounds_send_few_ranks_through_the_driver(graph, monkeypatch):
    limits = []
    prepare = R.prepare_rounds
    monkeypatch.setattr(R, "prepare_rounds", lambda *a, **layout: limits.append(layout["broadcast_limit"]) or prepare(*a, **layout))
    R.rank_until_stable(graph, graph.page_count(), tolerance=1.0)
    assert limits[0] * 200 <= RD.BROADCAST_RANKS * R.ROUNDS
