"""Distributed numbering and bounded-memory estimates against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wikirank.functions.order import number_rows, top_rows
from wikirank.operators import sketches as S


def test_number_rows_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), f"t{i}", rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, title string, v int").repartition(9)
    got = number_rows(df, [F.col("v").desc(), F.col("title").asc()], group=["g"]).collect()
    for g in "abc":
        expect = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        mine = sorted((r for r in got if r.g == g), key=lambda r: r.position)
        assert [r.title for r in mine] == [r[1] for r in expect]
        assert [r.position for r in mine] == list(range(1, len(expect) + 1))
    whole = number_rows(df, [F.col("title").asc()]).collect()
    assert sorted(r.position for r in whole) == list(range(1, 2001))
    top = top_rows(df, [F.col("v").desc(), F.col("title").asc()], 10).orderBy("position").collect()
    assert [r.title for r in top] == [r[1] for r in sorted(rows, key=lambda r: (-r[2], r[1]))[:10]]


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    items = [f"hot{i}" for i in range(5) for _ in range(300 * (i + 1))]
    items += [f"warm{i}" for i in range(40) for _ in range(30)]
    items += [f"cold{rnd.randint(0, 200000)}" for _ in range(40000)]
    rnd.shuffle(items)
    truth = Counter(items)
    total = len(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(11)
    got = {r.item: r.estimate for r in S.heavy_hitters(df).collect()}
    for item, c in truth.items():
        if c >= 0.001 * total:
            assert item in got, item
        if c < 0.0005 * total:
            assert item not in got, item
    for item, est in got.items():
        assert truth[item] <= est <= truth[item] + 0.0005 * total


def test_distinct_estimate_within_two_percent(spark):
    df = spark.range(0, 150000).select((F.col("id") % 60000).cast("string").alias("title"))
    est = df.agg(S._distinct_estimate(F.col("title"))).first()[0]
    assert est == pytest.approx(60000, rel=0.02)
