"""Small builders shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikirank.operators import graph as G
from wikirank.operators import rank as R


def records(spark: SparkSession, blocks: list[str], partitions: int = 1) -> DataFrame:
    rows = [(i, "test-dump.xml", i * 100, x) for i, x in enumerate(blocks)]
    return spark.createDataFrame(rows, "record_id bigint, dump_name string, byte_offset bigint, xml string").repartition(partitions)


def page(title: str | None, body: str | None) -> str:
    t = "" if title is None else f"<title>{title}</title>"
    b = "" if body is None else f"<text>{body}</text>"
    return f"<page>{t}{b}</page>"


def ranks_by_round(spark: SparkSession, blocks: list[str], rounds=(1, 8), partitions: int = 1):
    g = G.build_graph(records(spark, blocks, partitions))
    n = g.page_count()
    snaps = R.iterate_ranks(g, n, snapshots=rounds)
    return g, n, {k: dict((r["title"], r["rank"]) for r in df.collect()) for k, df in snaps.items()}
