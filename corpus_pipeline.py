"""Prepares a corpus for training: filters, de-duplicates, decontaminates and mixes documents.

Each stage takes (spark, docs, root), ``root`` being the folder where ``labels`` and ``benchmark``
lie, and works on all that the stage before it kept. Every result is written as Parquet
under the session's checkpoint folder and read again, so a lost executor or a failed stage
costs that stage only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikirank.llm import jobs
from wikirank.storage import materialize

STAGES = [
    ("drop toxic documents", jobs.keep_civil),
    ("drop exact copies", jobs.keep_distinct),
    ("drop near copies", jobs.keep_dissimilar),
    ("drop benchmark passages", jobs.keep_unseen),
    ("mix sources", jobs.mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The mixed corpus made from the table ``documents`` in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
