"""Load and data-quality checks on dump records, and the current-revision table.

All of these are per-record expressions followed by keyed aggregates; a record_id
stored many times or a title carried by many records is collapsed map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from . import parse as P

_REVISION_TIME = r"(?s)<revision>.*?<timestamp>(.*?)</timestamp>"
_REVISION_ID = r"(?s)<revision>.*?<id>(.*?)</id>"


def _upto_revision_end(text):
    """The page up to its first ``</revision>``; later ``<id>`` and ``<timestamp>`` elements
    do not describe the revision."""
    return F.substring_index(text, "</revision>", 1)


def _row_checks(records: DataFrame, *carry: str) -> DataFrame:
    text = T.kept_text(F.col("xml"))
    raw = T.raw_title(text)
    return records.select(
        "record_id",
        "dump_name",
        *carry,
        (F.instr(F.col("xml"), T.PAGE_END) == 0).alias("cut_off"),
        (F.size(F.split(F.col("xml"), T.PAGE_START, -1)) - 1).alias("page_starts"),
        raw.alias("raw_title"),
        T.normalize_title(raw).alias("title"),
    )


def record_checks(records: DataFrame) -> DataFrame:
    """Per distinct record: ``record_id, dump_name, cut_off, page_starts, raw_title,
    title`` (before any filtering)."""
    return _row_checks(records).dropDuplicates(["record_id"])


def record_quarantine(records: DataFrame) -> DataFrame:
    """Records parsing drops or cuts: ``record_id, dump_name, reason, xml`` with reasons
    ``cut_off``, ``unclosed_page``, ``no_title`` and ``blank_title``. A row shows its own
    reasons, so good records are dropped before the repeats are removed and their blocks
    are never shuffled."""
    reasons = F.when(
        F.col("cut_off"), F.array(F.lit("cut_off"))
    ).otherwise(
        F.filter(
            F.array(
                F.when(F.col("page_starts") > 1, F.lit("unclosed_page")),
                F.when(F.col("raw_title").isNull(), F.lit("no_title")),
                F.when(F.col("raw_title").isNotNull() & (F.col("title") == ""), F.lit("blank_title")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    bad = _row_checks(records, "xml").withColumn("reasons", reasons).where(F.size("reasons") > 0)
    bad = bad.select("record_id", "dump_name", "reasons", "xml").dropDuplicates(["record_id"])
    return bad.select("record_id", "dump_name", F.explode("reasons").alias("reason"), "xml")


def duplicate_loads(records: DataFrame) -> DataFrame:
    """``record_id, dump_name, copies`` for blocks stored more than once."""
    return (
        records.groupBy("record_id")
        .agg(F.first("dump_name").alias("dump_name"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dump_load_audit(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Loaded blocks per dump file against the manifest's latest declared count:
    ``dump_name, declared_pages, loaded_records, cut_off_records, status``."""
    listed = manifest.groupBy("dump_name").agg(
        F.max_by("declared_pages", "listed_at").alias("declared_pages"), F.lit(True).alias("_listed")
    )
    loaded = (
        records.select("record_id", "dump_name", (F.instr(F.col("xml"), T.PAGE_END) == 0).alias("cut"))
        .dropDuplicates(["record_id"])
        .groupBy("dump_name")
        .agg(F.count(F.lit(1)).alias("loaded_records"), F.count_if("cut").alias("cut_off_records"))
    )
    j = listed.join(loaded, "dump_name", "full")
    loaded_n = F.coalesce(F.col("loaded_records"), F.lit(0)).cast("bigint")
    declared = F.col("declared_pages").cast("bigint")
    status = (
        F.when(F.col("_listed").isNotNull() & (loaded_n == 0), "missing")
        .when(F.col("_listed").isNull(), "unlisted")
        .when(declared.isNull(), "unknown")
        .when(loaded_n < declared, "short")
        .when(loaded_n == declared, "ok")
        .otherwise("over")
    )
    return j.select(
        "dump_name",
        declared.alias("declared_pages"),
        loaded_n.alias("loaded_records"),
        F.coalesce(F.col("cut_off_records"), F.lit(0)).cast("bigint").alias("cut_off_records"),
        status.alias("status"),
    )


def title_variants(records: DataFrame) -> DataFrame:
    """Normalized titles written in several raw forms: ``title, variants, records``.
    Distinct (title, raw form) pairs are formed first, so a title's list holds only its
    distinct forms however many records carry it."""
    kept = (
        record_checks(records)
        .where(~F.col("cut_off") & F.col("title").isNotNull() & (F.col("title") != ""))
        .select("title", "raw_title")
    )
    counts = kept.groupBy("title").agg(F.count(F.lit(1)).alias("records"))
    forms = kept.distinct().groupBy("title").agg(F.array_sort(F.collect_list("raw_title")).alias("variants"))
    return forms.where(F.size("variants") >= 2).join(counts, "title").select("title", "variants", "records")


def _revisions(records: DataFrame, *extra: Column) -> DataFrame:
    text = T.kept_text(F.col("xml"))
    revision = _upto_revision_end(text)
    parsed = records.where(F.instr(F.col("xml"), T.PAGE_END) > 0).select(
        "record_id",
        T.page_title(text).alias("title"),
        # Without a match the text is empty, which is neither a time nor a number.
        F.try_to_timestamp(F.regexp_extract(revision, _REVISION_TIME, 1), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("revision_time"),
        F.regexp_extract(revision, _REVISION_ID, 1).try_cast("bigint").alias("revision_id"),
        *extra,
    )
    return parsed.where(F.col("title") != "")


def revisions(records: DataFrame) -> DataFrame:
    """Kept records with their revision: ``record_id, title, revision_id, revision_time``."""
    return _revisions(records).dropDuplicates(["record_id"])


def linked_revisions(records: DataFrame) -> DataFrame:
    """Kept records that have a revision time, with ``has_body`` and their distinct ``links`` beside
    the columns of :func:`revisions`."""
    body = T.body(T.kept_text(F.col("xml")))
    found = _revisions(records, body.isNotNull().alias("has_body"), T.raw_links(body).alias("raw"))
    links = P.distinct_targets(F.col("raw"), F.col("title")).alias("links")
    dated = found.where(F.col("revision_time").isNotNull())
    return dated.select("record_id", "title", "revision_id", "revision_time", "has_body", links).dropDuplicates(["record_id"])


def newest_revision(*carry: str) -> Column:
    """The newest of a group's revisions with the columns ``carry``: nulls are oldest, ties go to
    the larger revision_id, then the larger record_id."""
    return F.max(F.struct("revision_time", "revision_id", "record_id", *carry))


def latest_revisions(revs: DataFrame) -> DataFrame:
    """Per title the newest revision: ``title, record_id, revision_id, revision_time``. A
    maximum, so merging the same rows again, or older ones later, changes nothing."""
    best = revs.groupBy("title").agg(newest_revision().alias("b"))
    return best.select("title", "b.record_id", "b.revision_id", "b.revision_time")


def merge_latest_revisions(current: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert dump records into a current-pages table (``title, record_id, revision_id,
    revision_time``): the result keeps, per title, the newest of the stored row and the
    incoming records."""
    incoming = revisions(records).select("title", "record_id", "revision_id", "revision_time")
    both = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_revisions(both)


def revisions_per_day(revs: DataFrame) -> DataFrame:
    """``day, records, titles`` per UTC day of revision time (independent of the
    session time zone)."""
    return (
        revs.where(F.col("revision_time").isNotNull())
        .groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("revision_time") / 86400).cast("int")).alias("day"))
        .agg(F.count_distinct("record_id").alias("records"), F.count_distinct("title").alias("titles"))
    )
