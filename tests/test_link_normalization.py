"""Raw wikitext links to target titles, on a page titled ``Self``."""

from __future__ import annotations

import pytest

from helpers import records
from wikirank.operators import parse as P

CASES = [
    ("[[B]]", ["B"]),
    ("[[New York]]", ["New_York"]),
    ("[[ B ]]", ["B"]),
    ("[[\tB\n]]", ["B"]),
    ("[[B|x|y]]", ["B"]),
    ("[[B |label]]", ["B_"]),
    ("[[a  b]]", ["a__b"]),
    ("[[a\nb]]", ["a_b"]),
    ("[[a\u000bb]]", ["a_b"]),
    ("[[a\u00a0b]]", ["a\u00a0b"]),
    ("[[]] [[ ]] [[|x]]", []),
    ("[[Self]] [[Self|me]]", []),
    ("[[B]] [[B|again]] [[b]]", ["B", "b"]),
    ("[[B#History]]", ["B#History"]),
    ("[[Category:X]]", ["Category:X"]),
    ("[[Paris, Texas]]", ["Paris,_Texas"]),
    ("[[AT&amp;T]]", ["AT&amp;T"]),
    ("[[File:x.png|see [[B]] and [[C]]]]", ["File:x.png", "C"]),
    ("[[[B]]]", ["B"]),
    ("[[a[1]b]]", ["a1b"]),
    ("[B] [[C", []),
    ("#REDIRECT [[B]]", ["B"]),
]


@pytest.fixture(scope="module")
def deduped(spark):
    blocks = [f"<page><title>Self</title><text>{body}</text></page>" for body, _ in CASES]
    rows = P.dedupe_links(records(spark, blocks, 4)).collect()
    return {r.record_id: list(r.links) for r in rows}


def test_cases(deduped):
    for i, (body, expected) in enumerate(CASES):
        assert deduped[i] == sorted(set(expected)), body


def test_order_and_repeats_kept_before_dedupe(spark):
    blocks = ["<page><title>Self</title><text>[[C]] [[B]] [[C|x]] [[Self]]</text></page>"]
    assert P.normalize_links(records(spark, blocks)).first().links == ["C", "B", "C", "Self"]
    assert P.drop_self_links(records(spark, blocks)).first().links == ["C", "B", "C"]
    assert P.extract_links(records(spark, blocks)).first().raw_links == ["C", "B", "C|x", "Self"]
