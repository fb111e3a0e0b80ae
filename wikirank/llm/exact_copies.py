"""Exact copies found by sorting contents.

Rows are range-partitioned on splitters that Spark samples from their sort key: the
leading bytes of the normalised text, its digest, then the row's id from the largest
down. External sorting within each range puts equal texts next to each other, and each
row is compared in full with the one before it. Because the id is part of the key, the
copies of one text may fill any number of ranges; what continues from one range into the
next is joined up from the first and the last text of each range. The sampled keys are
short whatever the length of the texts.

Two texts are equal when they are identical after turning A-Z into a-z; null counts as
the empty text. Of equal texts the row with the largest id stays, and exactly one of
rows that repeat the same id; null ids come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ..storage import materialize
from .words import join_lookup

HEAD_BYTES = 24


@F.arrow_udf(StructType().add("head", BinaryType()).add("digest", StringType()))
def _sort_key(texts: pa.Array) -> pa.Array:
    raw = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    return pa.StructArray.from_arrays(
        [pa.array([t[:HEAD_BYTES] for t in raw], pa.binary()), pa.array([hashlib.sha256(t).hexdigest() for t in raw])],
        ["head", "digest"],
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition. ``edge`` repeats the text on
    the partition's first and last row."""
    run = TaskContext.get().partitionId() << 33
    before, keep, held = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.ascii_lower(batch.column("text"))
        same = np.zeros(len(text), bool)
        same[0] = before is not None and before.equals(text[0])
        same[1:] = pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        ids = batch.column("id")
        leads = np.flatnonzero(~same)
        at = np.cumsum(~same) - 1
        keeps = pc.take(ids, pa.array(np.maximum(leads[at], 0) if len(leads) else np.zeros(len(text), int)))
        if same[0] and before is not None:
            head = int(leads[0]) if len(leads) else len(text)
            keeps = pa.concat_arrays([pa.array([keep] * head, ids.type), keeps[head:]])
        edge = pa.array([text[0].as_py() if held is None else None] + [None] * (len(text) - 1), text.type)
        out = pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text"), batch.column("digest"), pa.array(run + at + 1), keeps, pa.array(~same), edge],
            ["doc", "text", "digest", "run", "keep_id", "leads", "edge"],
        )
        if held is not None:
            yield held
        if len(text) > 1:
            yield out[:-1]
        held = out[-1:]
        run, before, keep = run + int(at[-1]) + 1, text[-1], keeps[-1].as_py()
    if held is not None:
        last = pc.ascii_lower(held.column("text"))
        yield held.set_column(6, "edge", last)


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc`` (its text beside it as ``text``, unless
    ``with_text`` is off), with ``keep_id`` (id of the row that stays), ``kept``,
    ``text_sha256`` of the normalised text and ``run``, a number shared by equal texts."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("key", _sort_key("text")).select("doc", "id", "text", F.col("key.head").alias("head"), F.col("key.digest").alias("digest"))
    order = [F.col("head"), F.col("digest"), F.col("id").desc_nulls_last()]
    out = StructType([StructField("doc", rows.schema["doc"].dataType), StructField("text", StringType()), StructField("digest", StringType())])
    out = out.add("run", "long").add("keep_id", rows.schema["id"].dataType).add("leads", "boolean").add("edge", "string")
    runs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours, out)
    runs = materialize(runs if with_text else runs.drop("text"))

    edges = runs.where(F.col("edge").isNotNull()).select("edge", "run", "keep_id")
    first = edges.groupBy("edge").agg(F.min(F.struct("run", "keep_id")).alias("first"))
    # At most two rows per partition.
    joined = edges.select("edge", "run").distinct().join(first, "edge").select("run", F.col("first").alias("first"))
    return runs.join(F.broadcast(joined), "run", "left").select(
        "doc",
        *(["text"] if with_text else []),
        F.when(F.col("first").isNull(), F.col("keep_id")).otherwise(F.col("first.keep_id")).alias("keep_id"),
        (F.col("leads") & (F.col("first").isNull() | (F.col("first.run") == F.col("run")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
        F.coalesce("first.run", "run").alias("run"),
    )


def count_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, dropped ones too: its id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``."""
    marked = mark_exact_copies(docs.select(id_col, text_col), id_col, text_col, with_text=False)
    sizes = marked.groupBy("run").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return join_lookup(marked, sizes, "run").select(
        F.col(f"doc.{id_col}").alias(id_col), "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"), "kept", "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged (a null
    text becomes the empty text)."""
    marked = mark_exact_copies(docs, id_col, text_col).where("kept")
    return marked.select(*[F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
