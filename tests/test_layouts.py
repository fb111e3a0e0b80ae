"""Text layouts: exact lines, round trips and titles a layout cannot hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wikirank.sources import layouts as L


def test_exact_lines(spark):
    adj = spark.createDataFrame([("A", ["B", "Hub"]), ("Sink", [])], "title string, outlinks array<string>")
    assert sorted(r.value for r in L.outlink_lines(adj).collect()) == ["A\t B\tHub", "Sink\t "]
    idx = spark.createDataFrame(
        [("B", False, ["A"]), ("Ghost", False, []), ("Missing", True, ["A", "Reds"])],
        "title string, is_red boolean, inlinks array<string>",
    )
    assert sorted(r.value for r in L.inlink_lines(idx).collect()) == ["B\tA", "Ghost\t", "redLinksMissing\tA\tReds"]
    ranks = spark.createDataFrame([("A", 0.25), ("Sink", 1.0e-4), ("Stub", 0.5)], "title string, rank double")
    adj2 = spark.createDataFrame([("A", ["B", "Hub"]), ("Sink", [])], "title string, outlinks array<string>")
    assert sorted(r.value for r in L.rank_state_lines(ranks, adj2).collect()) == ["A\t0.25\tB\tHub", "Sink\t1.0E-4\t", "Stub\t0.5"]
    assert spark.range(1).select(L.count_line(F.lit(20))).first()[0] == "N = 20\t"


def test_rank_state_round_trip(spark, tmp_path):
    ranks = spark.createDataFrame(
        [("A", 0.1 + 0.2), ("B", 3.9e-5), ("C", 1.0 / 3), ("D", 12345678.9)], "title string, rank double"
    )
    adj = spark.createDataFrame([("A", ["C", "C", "D"]), ("B", [])], "title string, outlinks array<string>")
    path = str(tmp_path / "state")
    L.write_lines(L.rank_state_lines(ranks, adj), path)
    t, r, o = L.parse_rank_state_line(F.col("line"))
    back = {x.title: (x.rank, x.outlinks) for x in L.read_lines(spark, path).select(t.alias("title"), r.alias("rank"), o.alias("outlinks")).collect()}
    assert back == {"A": (0.1 + 0.2, ["C", "C", "D"]), "B": (3.9e-5, []), "C": (1.0 / 3, None), "D": (12345678.9, None)}


def test_link_list_parsers(spark):
    lines = spark.createDataFrame(
        [("B\tA",), ("Ghost\t",), ("redLinksMissing\tReds\tA",), ("redLinks\tX",)], "line string"
    )
    t, red, links = L.parse_inlink_line(F.col("line"))
    got = [(r.t, r.red, r.links) for r in lines.select(t.alias("t"), red.alias("red"), links.alias("links")).collect()]
    assert got == [("B", False, ["A"]), ("Ghost", False, []), ("Missing", True, ["A", "Reds"]), (None, True, ["X"])]
    outs = spark.createDataFrame([("A\t Hub\tB",), ("Sink\t ",)], "line string")
    t2, l2 = L.parse_outlink_line(F.col("line"))
    assert [(r.t, r.l) for r in outs.select(t2.alias("t"), l2.alias("l")).collect()] == [("A", ["B", "Hub"]), ("Sink", [])]


def test_title_with_tab_is_rejected(spark, tmp_path):
    # made-up title holding a tab, which the line layout cannot represent
    adj = spark.createDataFrame([("Bad\tTitle", ["A"])], "title string, outlinks array<string>")
    with pytest.raises(Exception):
        L.write_lines(L.outlink_lines(adj), str(tmp_path / "bad"))


def test_ordered_ranking_read_back(spark, tmp_path):
    from wikirank.functions.order import number_rows

    ranking = spark.createDataFrame([(f"T{i:04d}", 1.0 / (i + 1)) for i in range(3000)], "title string, rank double")
    path = str(tmp_path / "ranking")
    L.write_lines(L.ranking_lines(ranking.orderBy(F.col("rank").desc(), "title").repartitionByRange(7, F.col("rank").desc())
                                  .sortWithinPartitions(F.col("rank").desc())), path)
    back = number_rows(L.read_ordered_lines(spark, path), [F.col("file"), F.col("block"), F.col("seq")])
    t, r = L.parse_ranking_line(F.col("line"))
    rows = back.select("position", t.alias("title")).orderBy("position").collect()
    assert [x.title for x in rows] == [f"T{i:04d}" for i in range(3000)]
