"""Credentials in texts, told apart by who else has them.

Candidates are found by pattern in every whole text. Their values are then counted over the
corpus by distinct documents and distinct owners: a value that several owners carry is a
copied example, one that stays with a few is likely to be live. Token-like strings of no
known pattern count as findings only when they are owner-specific.

Only DataFrame functions are used. Matches are found with their distance from the previous
match, and running sums turn distances into places, so a text may hold any number.
Null texts hold nothing; rows without an owner share one; repeated rows are rows of their
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .words import join_lookup

_NAMES = "password|passwd|secret|token|api_?key"
#: Kind -> (pattern with the value as its first group, least length of the value).
PATTERNS = {
    "assign": (rf"""(?i:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]{16,})", 20),
    "hex": ("([0-9a-f]{24,})", 24),
    "owned": (r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])([A-Za-z0-9_-]{24,})", 24),
}
BASE = ("assign", "access", "hex")


def _matches(text: Column, pattern: str) -> Column:
    r"""Every match in order: characters skipped before it, its length, its value. ``\G``
    ties each search to the end of the previous match."""
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    part = lambda i: F.regexp_extract_all(text, whole, F.lit(i))
    found = F.zip_with(
        F.zip_with(part(1), part(2), lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("length"))),
        part(3),
        lambda at, value: F.struct(at["gap"].alias("gap"), at["length"].alias("length"), value.alias("value")),
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", copied_by: int = 3) -> DataFrame:
    """One row per document: its id and ``found``, an array ordered by place of ``kind``,
    ``start``, ``end`` (characters, end exclusive), ``documents`` and ``owners`` that have
    the value, and ``live``: fewer than ``copied_by`` owners have it."""
    text = F.coalesce(text_col, F.lit(""))
    kinds = [_matches(text, pattern).alias(kind) for kind, (pattern, _) in PATTERNS.items()]
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"), *kinds))

    hits = None
    for order, (kind, (_, least)) in enumerate(PATTERNS.items()):
        found = rows.select("row", "owner", F.lit(order).alias("order"), F.lit(least).alias("least"), F.posexplode(kind).alias("nth", "hit"))
        hits = found if hits is None else hits.unionByName(found)
    end = F.sum(F.col("hit.gap") + F.col("hit.length")).over(Window.partitionBy("row", "order").orderBy("nth"))
    hits = (
        hits.withColumn("end", end)
        .where(F.length("hit.value") >= F.col("least"))
        .select("row", "owner", "order", (F.col("end") - F.col("hit.length")).alias("start"), "end", F.sha2("hit.value", 256).alias("value"))
    )
    hits = materialize(hits)
    owners = hits.select("value", "owner").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("owners"))
    documents = hits.select("value", "row").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("documents"))
    judged = join_lookup(hits, owners.join(documents, "value"), "value", how="inner").withColumn("live", F.col("owners") < copied_by)
    judged = judged.where(F.col("live") | (F.col("order") < len(BASE)))
    kind = F.element_at(F.array(*map(F.lit, PATTERNS)), F.col("order") + 1).alias("kind")
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "order", kind, "end", "documents", "owners", "live"))).alias("found"))
    none = F.array().cast(listed.schema["found"].dataType)
    return rows.select("row", "doc_id").join(listed, "row", "left").select(F.col("doc_id").alias(id_col), F.coalesce("found", none).alias("found"))


def secret_spans(docs: DataFrame, **options) -> DataFrame:
    """Counts by kind, all spans as ``kind:start:end`` joined by commas, and a digest of
    those of the base kinds."""
    found = find_secrets(docs, **options)
    joined = lambda hits: F.array_join(F.transform(hits, lambda h: F.concat_ws(":", h["kind"], h["start"], h["end"])), ",")
    count = lambda test: F.size(F.filter("found", test)).cast("bigint")
    of = lambda kind: lambda h: h["kind"] == kind
    base = F.filter("found", lambda h: h["kind"].isin(*BASE))
    return found.select(
        found.columns[0],
        *[count(of(kind)).alias(f"n_{kind}") for kind in BASE],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        count(lambda h: h["live"]).alias("n_live"),
    )
