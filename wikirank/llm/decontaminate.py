"""Benchmark passages inside training texts, found by winnowing.

A passage counts as shared when a run of ``window`` words of a benchmark item occurs in a
text. Of every window's k-grams the one with the smallest hash is kept as a fingerprint
(ties: all of them), on both sides alike, so each shared window shares a fingerprint at the
same place in it. Fingerprints are joined, and each hit is extended word by word to both
sides as far as one window can reach; the extended hits together are exactly the words
that shared windows cover.

Items shorter than the window, if they have words, must occur whole; each such length is
looked up on its own. Null texts have no words. Items without an id cause hits but are not
listed. A text's rows are told apart by id and content, so repeated and null ids do no
harm, and repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .words import NON_ALNUM, Words, blocks, join_lookup, split_words, text_rows, without_rows

#: Slots of the table that tells whether any item has a fingerprint there (128 KB).
SLOTS = 1 << 20
_HITS = "array<struct<at: int, whole: boolean, gram: long, around: array<long>>>"


def _fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the k-grams that winnowing keeps, k = window // 2."""
    k = window // 2
    per_window = window - k + 1
    at, grams = words.runs(k)
    if not len(at):
        return at, grams
    dense = np.full(len(words.hashes) + per_window, np.iinfo(np.uint64).max, np.uint64)
    dense[at] = grams
    inside = np.zeros(len(words.hashes), bool)
    starts = np.flatnonzero(np.arange(len(inside)) + window <= words.text_end)
    least = dense[starts]
    for i in range(1, per_window):
        least = np.minimum(least, dense[starts + i])
    for i in range(per_window):
        inside[(starts + i)[dense[starts + i] == least]] = True
    kept = inside[at]
    return at[kept], grams[kept]


def _around(words: Words, at: np.ndarray, window: int, filler: int) -> np.ndarray:
    """The word hashes near each k-gram, as many as share a window with it. Places beyond the
    text hold ``filler``, which differs between texts and items."""
    k = window // 2
    places = at[:, None] + np.arange(k - window, window)
    text = np.searchsorted(words.first, at, side="right") - 1
    outside = (places < words.first[text][:, None]) | (places >= words.first[text + 1][:, None])
    near = words.hashes[np.where(outside, 0, places)]
    near[outside] = filler
    return near


def _hits(words: Words, at: np.ndarray, grams: np.ndarray, around: np.ndarray, whole: np.ndarray) -> pa.Array:
    """One list per text of the fingerprints that start in it; ``at`` is ascending."""
    first = np.searchsorted(at, words.first)
    owner = np.searchsorted(words.first, at, side="right") - 1
    near = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * around.shape[1], pa.int32()), pa.array(around.view(np.int64).ravel()))
    rows = pa.StructArray.from_arrays(
        [pa.array(at - words.first[owner], pa.int32()), pa.array(whole), pa.array(grams.view(np.int64)), near], ["at", "whole", "gram", "around"]
    )
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows)


def _find(window: int, lengths: list[int] | None, slots: np.ndarray | None):
    """Fingerprints of items (``lengths`` is None) or those of texts that some item may have."""
    filler = 1 if lengths is None else 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if slots is None else np.unpackbits(slots).astype(bool)
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"), NON_ALNUM, lower=True)
                sizes = np.diff(words.first)
                ats, grams, wholes = [], [], []
                at, gram = _fingerprints(words, window)
                for length in [0, *(range(1, window) if lengths is None else lengths)]:
                    if length:
                        at, gram = words.runs(length)
                        if lengths is None:
                            only = (words.text_end[at] - at == length) & np.isin(at, words.first[:-1])
                            at, gram = at[only], gram[only]
                    if known is not None:
                        maybe = known[gram & np.uint64(SLOTS - 1)]
                        at, gram = at[maybe], gram[maybe]
                    ats.append(at)
                    grams.append(gram)
                    wholes.append(np.full(len(at), length))
                at, gram, whole = map(np.concatenate, (ats, grams, wholes))
                order = np.argsort(at, kind="stable")
                at, gram, whole = at[order], gram[order], whole[order]
                around = _around(words, at, window, filler)
                short = np.flatnonzero(whole)
                around[short] = whole[short, None].astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("content"), pa.array(sizes, pa.int64()), _hits(words, at, gram, around, whole > 0)],
                    ["doc_id", "content", "n_words", "hits"],
                )

    return find


def _extend(window: int):
    """Spans of words that a joined pair of fingerprints covers."""
    k = window // 2
    reach = window - k

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            width = window + reach
            a, b = (batch.column(c).flatten().to_numpy().reshape(-1, width) for c in ("around", "item_around"))
            same = a == b
            left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, reach + k :], axis=1).sum(axis=1)
            at = batch.column("at").to_numpy()
            whole = batch.column("whole").to_numpy(zero_copy_only=False)
            start = np.where(whole, at, at - left)
            end = np.where(whole, at + a[:, 0], at + k + right)
            found = same[:, reach : reach + k].all(axis=1) & (whole | (end - start >= window))
            out = batch.select(["row", "item_id", "whole"]).append_column("start", pa.array(start, pa.int32())).append_column("end", pa.array(end, pa.int32()))
            yield out.filter(pa.array(found))

    return extend


def _covered(spans: Column) -> Column:
    """Number of words in a union of (start, end) spans."""
    step = lambda s, v: F.struct(
        (s["words"] + F.greatest(v["end"] - F.greatest(v["start"], s["upto"]), F.lit(0))).cast("bigint").alias("words"),
        F.greatest(s["upto"], v["end"]).alias("upto"),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(F.sort_array(spans), start, step, lambda s: s["words"])


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """One row per document: its id, ``content`` (hash of its text), ``n_words``, ``n_hit``
    (words inside shared windows), ``items`` (ids of the items, as sorted strings) and ``full``
    (whether a window of full length is shared, not only items shorter than that)."""
    kind = lambda df: df.schema["doc_id"].dataType.simpleString()
    with_content = lambda df: df.withColumn("content", F.xxhash64("text"))
    items = with_content(text_rows(benchmark, item_col, item_text))
    prints = items.mapInArrow(_find(window, None, None), f"doc_id {kind(items)}, content long, n_words long, hits {_HITS}")
    prints = materialize(prints.select(F.col("doc_id").cast("string").alias("item_id"), "n_words", F.inline("hits")).drop("at").distinct())
    filled = prints.select(F.pmod("gram", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    slots = np.zeros(SLOTS, bool)
    slots[filled.to_numpy(int)] = True
    lengths = sorted(r[0] for r in prints.where("whole").select("n_words").distinct().collect())

    texts = with_content(text_rows(docs, id_col, text_col))
    seen = materialize(texts.mapInArrow(_find(window, lengths, np.packbits(slots)), f"doc_id {kind(texts)}, content long, n_words long, hits {_HITS}"))
    row = F.struct("doc_id", "content").alias("row")
    hits = seen.where(F.size("hits") > 0).select(row, F.inline("hits")).distinct()
    pairs = join_lookup(hits, prints.select("gram", "whole", "item_id", F.col("around").alias("item_around")), "gram", "whole", how="inner")
    row_type = seen.select(row).schema["row"].dataType.simpleString()
    spans = pairs.mapInArrow(_extend(window), f"row {row_type}, item_id string, whole boolean, start int, end int")
    found = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"), F.bool_or(~F.col("whole")).alias("full"))
    found = found.select("row", _covered(F.col("spans")).alias("n_hit"), "items", "full")
    return join_lookup(seen.select(row, "n_words"), found, "row").select(
        F.col("row.doc_id").alias(id_col),
        F.col("row.content").alias("content"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("full", F.lit(False)).alias("full"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that share a full window with a benchmark item. Items shorter
    than a window, such as a single word, stand in clean texts too: they only drop a row when
    they make up more than half of its words."""
    found = find_benchmark_words(docs, benchmark, id_col, text_col, **options).where("full or n_hit * 2 > n_words")
    return without_rows(docs, found, id_col, text_col)
