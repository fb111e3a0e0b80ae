"""Jobs without an exact result, checked on the smallest tables against exact values."""

from __future__ import annotations

import pytest

from compare import duck
from wikirank.operators import graph as G
from wikirank.operators import rank as R
from wikirank.plans import jobs
from wikirank.plans.sql import query_sql


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def _exact(con, name, select):
    sql = query_sql(name)
    return con.execute(sql[: sql.rindex("SELECT")] + select).fetchall()


def test_distinct_estimates_within_two_percent(spark, root, con):
    est = jobs.approx_page_count(spark, root).first()
    titles, pages = _exact(con, "page_count", "SELECT (SELECT count(*) FROM titles), (SELECT n FROM n)")[0]
    assert est.titles_estimate == pytest.approx(titles, rel=0.02)
    assert est.pages_estimate == pytest.approx(pages, rel=0.02)
    est2 = jobs.approx_distinct_targets(spark, root).first()
    targets, red = _exact(con, "page_count", "SELECT (SELECT count(DISTINCT dst) FROM pairs), (SELECT count(DISTINCT dst) FROM red)")[0]
    assert est2.targets_estimate == pytest.approx(targets, rel=0.02)
    assert est2.red_targets_estimate == pytest.approx(red, rel=0.02)


def test_heavy_red_targets_bounds(spark, root, con):
    got = {r.title: r.links_estimate for r in jobs.approx_wanted_pages(spark, root).collect()}
    exact = dict(_exact(con, "page_count", "SELECT dst, sum(links) FROM red GROUP BY dst"))
    total = sum(exact.values())
    for t, c in exact.items():
        if c >= 0.001 * total:
            assert t in got
        if c < 0.0005 * total:
            assert t not in got
    for t, e in got.items():
        assert exact[t] <= e <= exact[t] + 0.0005 * total


def test_rank_quantile_positions(spark, root, con):
    ranks = sorted(r[0] for r in _exact(con, "order_ranks", "SELECT rank FROM r8"))
    m = len(ranks)
    for row in jobs.rank_quantiles(spark, root).collect():
        positions = [i for i, v in enumerate(ranks, start=1) if v == pytest.approx(row.rank, rel=1e-12)]
        assert positions
        assert min(abs(p - row.quantile * m) for p in positions) <= 0.001 * m + 1


def test_stable_ranks_are_a_fixed_point(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = jobs.rank_until_stable(spark, root)
    rows = out.collect()
    assert len({r.rounds for r in rows}) == 1 and rows[0].rounds < 200
    ranks = out.select("title", "rank")
    g = G.build_graph(jobs._records(spark, root))
    n = g.page_count()
    again = {r.title: r.rank for r in R.iterate_ranks(g, n, rounds=1, snapshots=(1,), start=ranks)[1].collect()}
    for r in rows:
        assert again[r.title] == pytest.approx(r.rank, rel=1e-8)
