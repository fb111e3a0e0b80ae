"""Random small dumps: the ranks match a direct Python evaluation of the rank rule, and
graph invariants hold."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import records
from wikirank.operators import graph as G
from wikirank.operators import rank as R

TITLES = [f"T{i}" for i in range(8)]


def brute_force(pages: list[tuple[str, bool, list[str]]], rounds: int):
    """The rank rule evaluated directly over the records."""
    titles = {t for t, _, _ in pages}
    with_body = {t for t, b, _ in pages if b}
    n = len(with_body)
    out: dict[str, list[str]] = {t: [] for t in with_body}
    for t, b, links in pages:
        if b:
            for d in sorted(set(links)):
                if d != t and d in titles:
                    out[t].append(d)
    ranked = with_body | {d for ds in out.values() for d in ds}
    d = R.DAMPING
    ranks = {t: 1.0 / n for t in with_body}
    history = {}
    for k in range(1, rounds + 1):
        got = {t: 0.0 for t in ranked}
        for u, ds in out.items():
            for v in ds:
                got[v] += ranks.get(u, 0.0) / len(ds)
        ranks = {t: d * got[t] + (1 - d) / n for t in ranked}
        history[k] = ranks
    return n, out, history


page_st = st.tuples(st.sampled_from(TITLES), st.booleans(), st.lists(st.sampled_from(TITLES + ["Red"]), max_size=5))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(page_st, min_size=1, max_size=12), st.integers(min_value=1, max_value=4))
def test_ranks_match_direct_evaluation(spark, pages, partitions):
    blocks = [
        f"<page><title>{t}</title>" + (f"<text>{' '.join(f'[[{x}]]' for x in links)}</text>" if body else "") + "</page>"
        for t, body, links in pages
    ]
    g = G.build_graph(records(spark, blocks, partitions))
    n, out, history = brute_force(pages, 8)
    assert g.page_count() == n
    edges = {(r.src, r.dst): r.edges for r in g.edges.collect()}
    assert all(s != t for s, t in edges)
    assert all(t in {p for p, _, _ in pages} for _, t in edges)
    lists = {r.title: list(r.outlinks) for r in G.outlink_graph(g).collect()}
    assert lists == {t: sorted(ds) for t, ds in out.items()}
    if n == 0:
        return
    snaps = R.iterate_ranks(g, n, snapshots=(1, 3, 8))
    for k in (1, 3, 8):
        got = {r.title: r.rank for r in snaps[k].collect()}
        assert set(got) == set(history[k])
        for t, v in history[k].items():
            assert got[t] == pytest.approx(v, rel=1e-12, abs=1e-15)
            assert got[t] >= (1 - R.DAMPING) / n - 1e-15
    again = R.iterate_ranks(g, n, snapshots=(8,), start=snaps[3], start_round=3)[8]
    for r in again.collect():
        assert r.rank == pytest.approx(history[8][r.title], rel=1e-12, abs=1e-15)


def test_round_plan_has_no_python_or_cartesian_step(spark):
    blocks = [f"<page><title>T{i}</title><text>[[T{(i + 1) % 5}]]</text></page>" for i in range(5)]
    g = G.build_graph(records(spark, blocks))
    n = g.page_count()
    from wikirank.operators import rounds as RD

    inputs = RD.prepare(g.weighted_edges(), g.ranked)
    try:
        plan = inputs.step(None, R.initial_ranks(g, n), n, R.DAMPING)._jdf.queryExecution().executedPlan().toString()
    finally:
        inputs.drop()
    assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
