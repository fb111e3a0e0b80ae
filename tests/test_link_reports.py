"""Related pages, bow-tie structure and link history against brute force on small random wikis
with a hub that most pages link to."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from compare import rows_of
from wikirank.operators import history, reach, related, two_hop


def _cited(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    titles = [f"T{i:02d}" for i in range(40)]
    rows = [(i, draw.choice(titles), sorted({"T00"} | set(draw.sample(titles + ["Red"], draw.randint(0, 6))))) for i in range(150)]
    return rows + [(900, "T01", sorted(titles)), (901, "T02", sorted(titles[::2])), (902, "T03", []), (903, "Alone", ["T05", "T06"])] + [(i, t, ["T07", "T08"]) for i, t in enumerate(titles, 1000)]


@pytest.mark.parametrize("piece", [3, 256])
def test_related_pages_equal_counting_every_pair(spark, monkeypatch, piece):
    monkeypatch.setattr(related, "PIECE", piece)
    rows = _cited(1)
    known = {title for _, title, _ in rows}
    citing = {t: {i for i, _, links in rows if t in links} for t in known}
    found: dict[str, list] = {}
    for a, b in combinations(sorted(known), 2):
        shared = len(citing[a] & citing[b])
        if shared > 1:
            for x, y in ((a, b), (b, a)):
                found.setdefault(x, []).append((-shared / len(citing[a] | citing[b]), -shared, y))
    want = [(t, i + 1, y, -n, -s) for t, best in found.items() for i, (s, n, y) in enumerate(sorted(best)[:4])]
    table = spark.createDataFrame(rows, "record_id bigint, title string, links array<string>").repartition(3)
    assert sorted(rows_of(related.related_pages(table, limit=4))) == sorted(want)
    assert rows_of(related.related_pages(table.limit(0))) == []


def _reachable(edges: set, start: str) -> set:
    seen, new = {start}, {start}
    while new:
        new = {b for a, b in edges if a in new} - seen
        seen |= new
    return seen


def _parts(vertices: list[str], edges: set) -> dict[str, str]:
    ahead = {v: _reachable(edges, v) for v in vertices}
    groups = {v: frozenset(w for w in ahead[v] if v in ahead[w]) for v in vertices}
    core = min(groups.values(), key=lambda g: (-len(g), min(g)))
    member = next(iter(core))
    near = _reachable(edges | {(b, a) for a, b in edges}, member)
    return {
        v: "core" if v in core else "in" if member in ahead[v] else "out" if v in ahead[member] else "tendril" if v in near else "disconnected"
        for v in vertices
    }


SHAPES = {
    "two equal groups": "ab bc ca de ef fd ad gx yz",
    "late core": "ab bc cd de ef fg ge hg",
    "no cycle": "ab bc xd",
}


@pytest.mark.parametrize("shape", [*SHAPES, 7, 8])
def test_bow_tie_equals_reachability_of_every_pair(spark, shape):
    if isinstance(shape, int):
        draw = random.Random(shape)
        names = [f"v{i:02d}" for i in range(40)]
        edges = {tuple(draw.sample(names, 2)) for _ in range(45)} | {(v, "v20") for v in names[:25] if v != "v20"}
    else:
        edges = {(e[0], e[1]) for e in SHAPES[shape].split()}
        names = sorted({v for e in edges for v in e} | {"alone"})
    table = spark.createDataFrame([(v,) for v in names], "title string")
    links = spark.createDataFrame(sorted(edges) * 2 + [(names[0], names[0])], "src string, dst string")
    got = dict(rows_of(reach.bow_tie(table, links)))
    assert got == _parts(names, edges)
    if shape == 7:
        swapped = dict(rows_of(reach.bow_tie(table, links.selectExpr("dst as src", "src as dst"))))
        assert swapped == {v: {"in": "out", "out": "in"}.get(p, p) for v, p in got.items()}


def test_bow_tie_of_nothing(spark):
    assert rows_of(reach.bow_tie(spark.createDataFrame([], "title string"), spark.createDataFrame([], "src string, dst string"))) == []


def test_link_history_equals_walking_through_the_revisions(spark):
    draw = random.Random(3)
    day = "timestamp'2026-01-01' + make_interval(0, 0, 0, cast(d as int))"
    # "Hot" has most revisions; several revisions fall on the same day.
    rows = [(i, draw.choice(["Hot"] * 8 + ["A", "B"]), draw.choice([None, draw.randint(1, 50)]), draw.randint(0, 60), sorted(draw.sample("stuvwxyz", draw.randint(0, 5)))) for i in range(300)]
    want = []
    for title in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == title), key=lambda r: (r[3], r[2] is not None, r[2] or 0, r[0]))
        open_links: dict[str, tuple] = {}
        for i, (record, _, _, time, links) in enumerate([*ordered, (None, None, None, None, None)]):
            for target in [t for t in open_links if links is None or t not in links]:
                first, added, begin = open_links.pop(target)
                want.append((title, target, first, added, time, i - begin))
            for target in links or []:
                open_links.setdefault(target, (record, time, i))
    table = spark.createDataFrame(rows, "record_id bigint, title string, revision_id bigint, d bigint, links array<string>")
    table = table.selectExpr("record_id", "title", "revision_id", f"{day} AS revision_time", "links").repartition(4)
    days = "cast(datediff({0}, date'2026-01-01') as bigint)"
    got = history.link_history(table).selectExpr("title", "target", "record_id", days.format("added_at"), days.format("removed_at"), "revisions")
    assert sorted(rows_of(got), key=repr) == sorted(want, key=repr)
    assert rows_of(history.link_history(table.limit(0))) == []


def test_two_hop_reach(spark, monkeypatch):
    draw = random.Random(9)
    names = [f"v{i:04d}" for i in range(3000)]
    # Everyone links to the hub, and the hub links to most.
    edges = {(v, "v0000") for v in names[1:2500]} | {("v0000", v) for v in names[500:]} | {tuple(draw.sample(names, 2)) for _ in range(6000)}
    ahead: dict[str, set] = {v: set() for v in names}
    for a, b in edges:
        ahead[a].add(b)
    want = {v: len((ahead[v] | set().union(*(ahead[u] for u in ahead[v]))) - {v}) for v in names}
    table, links = spark.createDataFrame([(v,) for v in names], "title string"), spark.createDataFrame(sorted(edges), "src string, dst string")
    for few in (0, 50, 10**6):
        got = dict(rows_of(two_hop.estimate_two_hop_reach(table, links, few)))
        assert set(got) == set(want)
        off = [v for v in names if abs(got[v] - want[v]) > (0.02 * want[v] if few < 10**6 else 0)]
        assert not off, (few, off[:3])
    for few, listed, piece in ((0, 1024, 4096), (50, 100, 7), (10**6, 1024, 4096)):
        monkeypatch.setattr(two_hop, "LISTED", listed)
        monkeypatch.setattr(two_hop, "PIECE", piece)
        assert dict(rows_of(two_hop.count_two_hop_reach(table, links, few))) == want
    assert rows_of(two_hop.count_two_hop_reach(table.limit(0), links.limit(0))) == []


def test_two_hop_reach_through_one_hub_copies_no_hub(spark):
    """Pages with many paths only through a hub are counted from their other paths."""
    edges = [(v, 1) for v in range(2, 200)] + [(1, v) for v in range(2, 300)] + [(v, v + 150) for v in range(2, 200)]
    ahead: dict[int, set] = {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)
    counted, many = two_hop._split(spark.createDataFrame(edges, "src bigint, dst bigint"), 10)
    want = {v: len((to | set().union(*(ahead.get(u, set()) for u in to))) - {v}) for v, to in ahead.items()}
    assert {r.src for r in many.collect()} == {1}
    assert dict(rows_of(counted)) == {v: n for v, n in want.items() if v != 1}


def test_estimated_reach_through_one_hub_is_exact(spark):
    names = [f"v{i:03d}" for i in range(300)]
    edges = [(v, "v000") for v in names[1:200]] + [("v000", v) for v in names[1:]]
    table, links = spark.createDataFrame([(v,) for v in names], "title string"), spark.createDataFrame(edges, "src string, dst string")
    got = dict(rows_of(two_hop.estimate_two_hop_reach(table, links, 10)))
    assert {got[v] for v in names[1:200]} == {299} and {got[v] for v in names[200:]} == {0}
