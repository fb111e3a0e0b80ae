"""Monthly snapshots against a separate ranking of each month's dump."""

from __future__ import annotations

import random

import pytest

from helpers import page, ranks_by_round
from wikirank.operators import snapshots as SN

SCHEMA = "record_id bigint, title string, revision_id bigint, time string, has_body boolean, links array<string>"


def test_each_month_equals_a_run_on_its_own_dump(spark):
    draw = random.Random(4)
    titles = [f"T{i}" for i in range(25)]
    times = ["2025-12-31T23:59:59Z", "2026-01-01T00:00:00Z", "2026-01-31T12:00:00Z", "2026-02-10T00:00:00Z", "2026-04-01T00:00:00Z", "2026-04-30T23:59:59Z"]
    rows = []
    for i in range(110):
        title = draw.choice(titles)
        body = draw.random() < 0.8
        links = sorted({"T0", *draw.sample(titles + ["Red"], draw.randint(0, 5))} - {title}) if body else []
        rows.append((i, title, draw.choice([None, i % 7]), draw.choice(times), body, links))
    revisions = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "to_timestamp(time) AS revision_time").repartition(3)
    got = {(r.month, r.title): (r.rank, r.n) for r in SN.rank_snapshots(revisions).collect()}
    reports = SN.monthly_rankings(revisions, factor=1.2).collect()
    before: dict[str, int] = {}
    for month in ("2025-12", "2026-01", "2026-02", "2026-04"):
        newest: dict[str, tuple] = {}
        for record, title, revision, time, body, links in rows:
            if time[:7] <= month:
                newest[title] = max(newest.get(title, ((),)), ((time, revision is not None, revision or 0, record), body, links))
        blocks = [page(t, " ".join(f"[[{x}]]" for x in links) if body else None) for t, (_, body, links) in newest.items()]
        _, n, ranks = ranks_by_round(spark, blocks, rounds=(8,))
        number = (int(month[:4]) - 1970) * 12 + int(month[5:]) - 1
        mine = {title: rank for (m, title), (rank, size) in got.items() if m == number and size == n}
        assert mine == pytest.approx(ranks[8], rel=1e-12)
        report = {r.title: r for r in reports if str(r.month) == f"{month}-01"}
        assert set(report) == {t for t, rank in ranks[8].items() if rank >= 1.2 / n}
        ordered = sorted(report, key=lambda t: (-report[t].rank, t))
        assert [report[t].position for t in ordered] == list(range(1, len(ordered) + 1))
        assert {t: r.previous_position for t, r in report.items()} == {t: before.get(t) for t in report}
        before = {t: r.position for t, r in report.items()}
    assert len(before) > 2


def test_repaired_links_equal_two_separate_runs(spark):
    draw = random.Random(6)
    titles = [f"Page_{i}" for i in range(12)]
    # Each red form and the page that one simple fix leads to.
    red = {f"{t}#Part": t for t in titles[:4]} | {f"{t}__": t for t in titles[4:7]} | {f":{t}": t for t in titles[7:9]} | {t.replace("P", "p"): t for t in titles[9:]} | {"Nowhere": "Nowhere"}
    before, after = [], []
    for _ in range(60):
        title, body = draw.choice(titles), draw.random() < 0.9
        links = draw.sample(titles + list(red), draw.randint(0, 6)) if body else []
        for blocks, targets in ((before, links), (after, [red.get(x, x) for x in links])):
            blocks.append(page(title, " ".join(f"[[{x}]]" for x in targets) if body else None))
    old, n, old_ranks = ranks_by_round(spark, before, rounds=(8,))
    new, m, new_ranks = ranks_by_round(spark, after, rounds=(8,))
    assert n == m
    got = {r.title: r for r in SN.rank_repaired_links(old).collect()}
    assert {t: r.rank_after for t, r in got.items()} == pytest.approx(new_ranks[8], rel=1e-12)
    assert {t: r.rank_before for t, r in got.items() if r.rank_before is not None} == pytest.approx(old_ranks[8], rel=1e-12)
    for graph, column in ((old, "in_edges_before"), (new, "in_edges_after")):
        degrees = {r.title: r.in_edges for r in graph.vertices.collect()}
        assert {t: r[column] for t, r in got.items()} == {t: degrees[t] for t in got}
    assert all(r.in_edges_after >= r.in_edges_before for r in got.values())
    assert any(r.in_edges_after > r.in_edges_before for r in got.values())


def test_repaired_links_are_shuffled_as_numbers(spark, monkeypatch):
    old, _, _ = ranks_by_round(spark, [page("A", "[[B]]"), page("B", "[[A#Part]]")], rounds=(1,))
    types, rank = [], SN.rank_versions
    monkeypatch.setattr(SN, "rank_versions", lambda links, *a: types.extend(t for _, t in links.dtypes) or rank(links, *a))
    assert {r.title: r.in_edges_after for r in SN.rank_repaired_links(old, rounds=1).collect()} == {"A": 1, "B": 1}
    assert types and "string" not in types
