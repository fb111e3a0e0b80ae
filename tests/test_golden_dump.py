"""End-to-end ranking of a small hand-checked dump; expected ranks were worked out with
exact fractions from the rank rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import records
from wikirank.operators import graph as G
from wikirank.operators import rank as R
from wikirank.plans import corpus as C
from wikirank.sources import layouts as L

BLOCKS = [
    '<page><title>Hub</title><text xml:space="preserve">[[New York]]</text></page>',
    "<page><title> New York </title><text>[[Hub]] [[Hub|again]] [[New York]]</text></page>",
    "<page><title>A</title><text>[[Hub]] [[B]] [[Missing]] [[]]</text></page>",
    "<page><title>B</title><text>[[ Hub ]] [[Stub]] [[Sink]]</text><text>[[A]]</text></page>",
    "<page><title>Sink</title><text>no links</text></page>",
    "<page><title>Reds</title><text>[[Missing]] [[hub]] [[Hub#History]] [[Hub |x]]</text></page>",
    "<page><title>AT&amp;T</title><text>[[Hub]] [[Category:X]]</text></page>",
    "<page><title>Category:X</title><text>[[AT&amp;T]] [[File:x.png|see [[Hub]] here]]</text></page>",
    '<page><title>Stub</title><text xml:space="preserve" /></page>',
    "<page><title>Ghost</title></page>",
    "<page><text>[[Hub]]</text></page>",
] + [f"<page><title>L{i:02d}</title><text>[[Hub]]</text></page>" for i in range(1, 13)]

AFTER_1 = {
    "Hub": 0.616666682561239,
    "New_York": 0.050000000000000,
    "A": 0.007499998807907,
    "B": 0.028749999403954,
    "AT&amp;T": 0.050000000000000,
    "Category:X": 0.028749999403954,
    "Sink": 0.021666665871938,
    "Reds": 0.007499998807907,
    "Stub": 0.021666665871938,
    **{f"L{i:02d}": 0.007499998807907 for i in range(1, 13)},
}
AFTER_8 = {
    "Hub": 0.301483547954885,
    "New_York": 0.410451791434598,
    "A": 0.007499998807907,
    "B": 0.010687498390675,
    "AT&amp;T": 0.022203702178441,
    "Category:X": 0.017298474068360,
    "Sink": 0.010528123436868,
    "Reds": 0.007499998807907,
    "Stub": 0.010528123436868,
    **{f"L{i:02d}": 0.007499998807907 for i in range(1, 13)},
}
OUTLINKS = {
    "Hub": ["New_York"],
    "New_York": ["Hub"],
    "A": ["B", "Hub"],
    "B": ["Hub", "Sink", "Stub"],
    "AT&amp;T": ["Category:X", "Hub"],
    "Category:X": ["AT&amp;T"],
    "Sink": [],
    "Reds": [],
    **{f"L{i:02d}": ["Hub"] for i in range(1, 13)},
}


@pytest.fixture(scope="module")
def graph(spark):
    return G.build_graph(records(spark, BLOCKS, partitions=3))


def test_counts(graph):
    assert graph.page_count() == 20
    assert graph.titles.count() == 22
    assert graph.edges.agg(F.sum("edges")).first()[0] == 22
    assert graph.ranked.count() == 21
    assert set(r.title for r in graph.ranked.collect()) == set(AFTER_1)


def test_red_links(graph):
    red = sorted((r.src, r.dst) for r in graph.red_links.collect())
    assert red == sorted(
        [("A", "Missing"), ("Category:X", "File:x.png"), ("Reds", "Missing"), ("Reds", "hub"), ("Reds", "Hub#History"), ("Reds", "Hub_")]
    )


def test_outlinks(graph):
    got = {r.title: list(r.outlinks) for r in G.outlink_graph(graph).collect()}
    assert got == OUTLINKS


def test_ranks_after_1_and_8(graph):
    snaps = R.iterate_ranks(graph, 20)
    for k, expected in ((1, AFTER_1), (8, AFTER_8)):
        got = {r.title: r.rank for r in snaps[k].collect()}
        assert set(got) == set(expected)
        for t, v in expected.items():
            assert got[t] == pytest.approx(v, abs=1e-12), (k, t)
    assert sum(r.rank for r in snaps[8].collect()) == pytest.approx(0.888181244211396, abs=1e-12)


def test_reports_and_publish(spark, tmp_folder):
    rows = C.rank_corpus(records(spark, BLOCKS, 2), tmp_folder).orderBy("iteration", "position").collect()
    assert [(r.iteration, r.title, r.position) for r in rows] == [(1, "Hub", 1), (8, "New_York", 1), (8, "Hub", 2)]
    assert rows[0].rank == pytest.approx(0.616666682561239, abs=1e-12)
    n_line = [r.value for r in spark.read.text(f"{tmp_folder}/page_count").collect()]
    assert n_line == ["N = 20\t"]
    iter8 = [r.value for r in spark.read.text(f"{tmp_folder}/ranking_iter8").collect()]
    assert [x.split("\t")[0] for x in iter8] == ["New_York", "Hub"]
    out = {r.value.split("\t")[0]: r.value for r in spark.read.text(f"{tmp_folder}/outlinks").collect()}
    assert out["A"] == "A\t B\tHub"
    assert out["Sink"] == "Sink\t "


def test_rerun_on_same_folder_reuses_stored_rounds(spark, tmp_folder):
    import os

    first = C.rank_corpus(records(spark, BLOCKS, 2), f"{tmp_folder}/run").collect()
    attempts = {k: os.listdir(f"{tmp_folder}/run/state/iter{k}") for k in range(1, 9)}
    again = C.rank_corpus(records(spark, BLOCKS, 5), f"{tmp_folder}/run").collect()
    assert sorted(first) == sorted(again)
    assert {k: os.listdir(f"{tmp_folder}/run/state/iter{k}") for k in range(1, 9)} == attempts


def test_rank_mass_balance(graph):
    snaps = R.iterate_ranks(graph, 20, snapshots=range(0, 9))
    mass = {r.iteration: r for r in R.rank_mass(graph, snaps).collect()}
    d = R.DAMPING
    for k in range(0, 8):
        lhs = mass[k + 1].rank_sum
        rhs = d * (mass[k].rank_sum - mass[k].lost_rank) + (1 - d) * mass[k + 1].pages / 20
        assert lhs == pytest.approx(rhs, abs=1e-12)


def test_layout_line_of_a_page_without_body(spark, graph):
    snaps = R.iterate_ranks(graph, 20, snapshots=(8,))
    lines = {r.value.split("\t")[0]: r.value for r in L.rank_state_lines(snaps[8], G.outlink_graph(graph)).collect()}
    assert lines["Stub"].count("\t") == 1
    assert lines["Sink"].endswith("\t")


def test_from_dump_file_to_published_files(spark, tmp_folder):
    from wikirank.sources.records import read_tagged_records

    dump = f"{tmp_folder}/dump"
    import os

    os.makedirs(dump)
    with open(f"{dump}/wiki.xml", "w", encoding="utf-8") as f:
        f.write("<mediawiki>\n" + "\n".join(BLOCKS) + "\n</mediawiki>\n")
    recs = read_tagged_records(spark, dump).withColumn("record_id", F.xxhash64("xml"))
    rows = C.rank_corpus(recs, f"{tmp_folder}/out").orderBy("iteration", "position").collect()
    assert [(r.iteration, r.title) for r in rows] == [(1, "Hub"), (8, "New_York"), (8, "Hub")]
    back = L.read_rank_state(spark, f"{tmp_folder}/out/ranking_iter8")
    assert [r.title for r in back.collect()] == ["New_York", "Hub"]
    lists = {r.title: list(r.links) for r in L.read_link_lists(spark, f"{tmp_folder}/out/outlinks", "out").collect()}
    assert lists == OUTLINKS
