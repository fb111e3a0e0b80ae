"""Small made-up documents for the text tests, odd rows included."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, key string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def passage(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeiklmnorstué") for _ in range(draw.randint(2, 7))) for _ in range(n))


def edited(text: str, every: int, shift: int = 0) -> str:
    return " ".join("xx" if i % every == shift else w for i, w in enumerate(text.split()))


def documents(spark: SparkSession) -> DataFrame:
    """Copies, near copies, shared passages, long and empty texts, null and repeated ids; the
    columns ``row`` and ``key`` have names that operators use themselves."""
    base, shared = passage(1, 120), passage(2, 45)
    texts = [(i, passage(100 + i, 60)) for i in range(12)]
    texts += [(20 + i, edited(base, 60, i)) for i in range(6)] + [(30, base), (31, base.upper()), (32, base)]
    texts += [(40 + i, f"{passage(200 + i, 30)}\n{shared}  {passage(300 + i, 20)}") for i in range(4)]
    texts += [(50, None), (51, ""), (52, " \n\t"), (53, "Two words"), (54, "two words"), (55, "word " * 3000), (56, "é" * 9000)]
    texts += [(None, passage(1, 120)), (None, None), (60, passage(7, 50)), (60, passage(8, 50)), (61, passage(9, 50)), (61, passage(9, 50))]
    rows = [(i, t, "en", None if n % 9 == 0 else f"s{n % 4}", len(t or ""), n, "k") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def pairs_of(df: DataFrame) -> list[tuple]:
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def same_rows(got, want) -> None:
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
