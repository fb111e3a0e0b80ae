"""Runnable jobs: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import secrets as random_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontaminate import drop_contaminated, find_benchmark_words
from .exact_copies import count_copies, drop_exact_copies
from .hard_negatives import mine_hard_negatives
from .language import fit_languages, predict_language
from .licenses import find_licenses
from .mixing import copies_to_take, mix_sources
from .near_copies import drop_near_copies, group_near_copies
from .pseudonyms import replace_personal_data
from .quality import describe_texts, fit_quality, quality_score
from .repeats import remove_repeats
from .search import search
from .secrets import secret_spans
from .toxicity import ToxicityModel, fit_toxicity, toxicity_score


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(parts: int = 5, part: int = 0) -> Column:
    """A part of the ids, fixed by checksum, from which no classifier learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    return fit_toxicity(docs, _table(spark, root, "labels").where(~_held_out()))


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal numbers and dates replaced by pseudonyms of the same format.
    The key is the setting ``spark.wikirank.pseudonyms.key``, else a new one for this run."""
    key = spark.conf.get("spark.wikirank.pseudonyms.key", None)
    key = key.encode() if key else random_bytes.token_bytes(32)
    return replace_personal_data(_table(spark, root, "documents"), key)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85% similar sets of 4-word shingles, and how many other
    texts each is linked with."""
    groups = group_near_copies(_table(spark, root, "documents"), n=4, percent=85, count_links=True)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    mix = copies_to_take(_table(spark, root, "documents"), carry=["doc_id"])
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside passages shared with benchmark items."""
    found = find_benchmark_words(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document and whether other owners have them too."""
    return secret_spans(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones that are not held out."""
    described = describe_texts(_table(spark, root, "documents"))
    model = fit_quality(described, _table(spark, root, "labels").where(~_held_out()))
    scored = described.select("doc_id", _held_out().alias("held_out"), quality_score("features", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    return find_licenses(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones that are not held out."""
    docs = _table(spark, root, "documents")
    score = toxicity_score("text", _toxicity_model(spark, docs, root))
    return docs.select("doc_id", _held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return count_copies(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 35 words and more that stand elsewhere too."""
    return remove_repeats(_table(spark, root, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. Every seventh label is moved on by one, so
    that near vectors of different labels exist."""
    rows = _table(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the two thirds that are not held out."""
    docs, held_out = _table(spark, root, "documents"), _held_out(3, 1)
    found = predict_language("text", fit_languages(docs, ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def keep_civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops toxic documents."""
    score = toxicity_score("text", _toxicity_model(spark, docs, root))
    return docs.where(score < 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one of each group of near copies: 80% similar sets of 5-word shingles."""
    return drop_near_copies(docs, n=5, percent=80)


def keep_unseen(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that contain a passage of a benchmark item."""
    return drop_contaminated(docs, _table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the weights of their sources ask for."""
    return mix_sources(docs)
