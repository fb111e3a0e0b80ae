"""The command line, and in-link versus out-link lists on random dumps."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import records
from wikirank.__main__ import main
from wikirank.operators import graph as G

TITLES = [f"T{i}" for i in range(6)]


def test_command_line_rank(spark, tmp_path):
    dumps = tmp_path / "dumps"
    os.makedirs(dumps)
    blocks = ["<page><title>A</title><text>[[B]]</text></page>", "<page><title>B</title><text>[[A]] [[C]]</text></page>"]
    blocks += [f"<page><title>L{i}</title><text>[[A]]</text></page>" for i in range(20)]
    (dumps / "w.xml").write_text("<mediawiki>\n" + "\n".join(blocks) + "\n</mediawiki>\n", encoding="utf-8")
    out = str(tmp_path / "out")
    main(["rank", "--dumps", str(dumps), "--out", out])
    assert sorted(os.listdir(out)) == ["outlinks", "page_count", "ranking_iter1", "ranking_iter8", "state"]
    assert [r.value for r in spark.read.text(f"{out}/page_count").collect()] == ["N = 22\t"]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(TITLES), st.lists(st.sampled_from(TITLES + ["Red"]), max_size=4)), min_size=1, max_size=10))
def test_inlinks_are_the_transpose_of_outlinks(spark, pages):
    blocks = [f"<page><title>{t}</title><text>{' '.join(f'[[{x}]]' for x in links)}</text></page>" for t, links in pages]
    g = G.build_graph(records(spark, blocks, 2))
    out = Counter((r.title, d) for r in G.outlink_graph(g).collect() for d in r.outlinks)
    index = G.inlink_index(g).collect()
    inn = Counter((s, r.title) for r in index if not r.is_red for s in r.inlinks)
    assert out == inn
    titles = {t for t, _ in pages}
    assert {r.title for r in index if not r.is_red} == titles
    assert all(r.title not in titles for r in index if r.is_red)
