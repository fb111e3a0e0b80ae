"""Reports, components, red-link fixes and load checks against small brute-force
versions built in the test."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from helpers import page, records
from wikirank.operators import components as CC
from wikirank.operators import fixes as FX
from wikirank.operators import graph as G
from wikirank.operators import quality as Q
from wikirank.operators import rank as R
from wikirank.operators import reports as REP


def _components_brute(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        for v in members:
            out[v] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    # a long chain (deep for label propagation), a star, a cycle and isolated vertices
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(20)] + [(f"t{i}", "hub") for i in range(5)]
    cycle = [("x1", "x2"), ("x2", "x3"), ("x3", "x1")]
    edges = chain + star + cycle
    vertices = sorted({v for e in edges for v in e} | {"alone1", "alone2"})
    vdf = spark.createDataFrame([(v,) for v in vertices], "title string")
    edf = spark.createDataFrame(edges, "src string, dst string").repartition(4)
    got = {r.title: (r.component, r.component_size) for r in CC.components(vdf, edf).collect()}
    assert got == _components_brute(vertices, edges)


def test_fixable_red_links(spark):
    decomposed = unicodedata.normalize("NFD", "Café")
    blocks = [
        page("B", "x"),
        page("Café", "x"),
        page("Two_words", "x"),
        page("Src", f"[[B#History]] [[B |x]] [[b]] [[:B]] [[{decomposed}]] [[Two  words]] [[Nowhere]] [[B]]"),
    ]
    g = G.build_graph(records(spark, blocks))
    got = {r.target: (r.fixed_title, r.fix, r.referring_records) for r in FX.fixable_red_links(g).collect()}
    assert got == {
        "B#History": ("B", "section", 1),
        "B_": ("B", "trailing_underscore", 1),
        "b": ("B", "first_letter_case", 1),
        ":B": ("B", "leading_colon", 1),
        decomposed: ("Café", "unicode_form", 1),
        "Two__words": ("Two_words", "spacing", 1),
    }


def test_reports_on_small_graph(spark):
    blocks = [
        page("A", "[[B]] [[C]] [[Red]]"),
        page("B", "[[A]] [[Red]] [[Red2]]"),
        page("C", "nothing"),
        page("D", "[[Red]]"),
        "<page><title>G</title></page>",
        page("E", "[[G]]"),
    ]
    g = G.build_graph(records(spark, blocks, 2))
    assert sorted((r.title_a, r.title_b) for r in REP.reciprocal_links(g).collect()) == [("A", "B")]
    assert sorted(r.title for r in REP.orphan_pages(g).collect()) == ["D", "E"]
    dead = {r.title: (r.red_links, r.in_edges) for r in REP.dead_end_pages(g).collect()}
    assert dead == {"C": (0, 1), "D": (1, 0)}
    assert [(r.title, r.records, r.in_edges, r.ranked) for r in REP.bodiless_pages(g).collect()] == [("G", 1, 1, True)]
    wanted = [(r.position, r.title, r.referring_pages) for r in REP.wanted_pages(g).orderBy("position").collect()]
    assert wanted == [(1, "Red", 3), (2, "Red2", 1)]
    share = {r.title: (r.targets, r.red_targets, r.red_share) for r in REP.broken_link_share(g).collect()}
    assert share["B"] == (3, 2, pytest.approx(2 / 3))
    assert share["C"] == (0, 0, None)


def test_load_checks(spark):
    rows = [
        (1, "d1", 10, "<page><title>A</title><revision><id>5</id><timestamp>2026-01-02T00:00:00Z</timestamp></revision><text>x</text></page>", None),
        (1, "d1", 10, "<page><title>A</title><revision><id>5</id><timestamp>2026-01-02T00:00:00Z</timestamp></revision><text>x</text></page>", None),
        (2, "d1", 20, "<page><title> A </title><revision><id>9</id><timestamp>2026-01-01T00:00:00Z</timestamp></revision><text>y</text></page>", None),
        (3, "d2", 30, "<page><title>Cut</title>", None),
        (4, "d2", 40, "<page><text>no title</text></page>", None),
        (5, "d2", 50, "<page><title>  </title></page>", None),
    ]
    recs = spark.createDataFrame(rows, "record_id bigint, dump_name string, byte_offset bigint, xml string, loaded_at timestamp")
    assert [(r.record_id, r.copies) for r in Q.duplicate_loads(recs).collect()] == [(1, 2)]
    reasons = sorted((r.record_id, r.reason) for r in Q.record_quarantine(recs).collect())
    assert reasons == [(3, "cut_off"), (4, "no_title"), (5, "blank_title")]
    variants = Q.title_variants(recs).collect()
    assert [(r.title, list(r.variants), r.records) for r in variants] == [("A", [" A ", "A"], 2)]
    current = Q.merge_latest_revisions(None, recs)
    latest = {r.title: (r.record_id, r.revision_id) for r in current.collect()}
    assert latest["A"] == (1, 5)
    again = Q.merge_latest_revisions(current, recs)
    assert sorted(again.collect()) == sorted(current.collect())
    manifest = spark.createDataFrame(
        [("d1", "w", 1, 2, None, "2026-01-01 00:00:00"), ("d1", "w", 1, 3, None, "2026-02-01 00:00:00"), ("d3", "w", 1, None, None, "2026-01-01 00:00:00")],
        "dump_name string, wiki string, byte_size bigint, declared_pages bigint, compression string, listed_at string",
    ).selectExpr("dump_name", "wiki", "byte_size", "declared_pages", "compression", "cast(listed_at as timestamp) as listed_at")
    audit = {r.dump_name: (r.declared_pages, r.loaded_records, r.cut_off_records, r.status) for r in Q.dump_load_audit(recs, manifest).collect()}
    assert audit == {"d1": (3, 2, 0, "short"), "d2": (None, 3, 1, "unlisted"), "d3": (None, 0, 0, "missing")}


def test_namespaces_of_any_script(spark):
    titles = ["User_talk:Ann", "Обсуждение:Мир", "Part_one:_The_start", "Plain", "File:A:B"]
    ranks = spark.createDataFrame([(t, 0.1) for t in titles], "title string, rank double")
    found = {r.namespace: r.titles for r in REP.rank_by_namespace(ranks).collect()}
    assert found == {"User_talk": 1, "Обсуждение": 1, "(main)": 2, "File": 1}


def test_revision_fields_come_from_the_revision(spark):
    after = "<page><title>A</title><revision><text>x</text></revision><id>7</id><timestamp>2026-01-01T00:00:00Z</timestamp></page>"
    row = Q.revisions(records(spark, [after])).first()
    assert (row.revision_id, row.revision_time) == (None, None)


def test_quarantine_filters_before_it_shuffles(spark):
    plan = Q.record_quarantine(records(spark, ["<page><title> </title></page>"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [record_id") < plan.rindex("Filter")


def test_rank_mass_of_an_empty_dump_has_every_round(spark):
    graph = G.build_graph(records(spark, ["<page><title>A</title></page>"]))
    mass = R.rank_mass(graph, R.iterate_ranks(graph, 0, snapshots=range(3), rounds=2)).collect()
    assert sorted((r.iteration, r.pages, r.rank_sum) for r in mass) == [(0, 0, 0.0), (1, 0, 0.0), (2, 0, 0.0)]
