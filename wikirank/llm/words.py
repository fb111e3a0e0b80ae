"""Words of whole texts and hashes of word runs, computed on Arrow buffers.

Word separators are ASCII, so words are found on the UTF-8 bytes of a column without
decoding it. Texts are handled in blocks of a few MB, which bounds a task's memory by
the block size or the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

BLOCK_BYTES = 1 << 18

_bytes = np.arange(256)
#: Bytes that separate words: white space only, or every ASCII byte but 0-9, A-Z and a-z.
BLANKS = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
NON_ALNUM = (_bytes < 128) & ~np.isin(_bytes, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)

_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` consecutive word hashes that start at each word; one value per
    start at which ``k`` words are left. Built by doubling, in about log2(k) passes."""
    if len(words) < k:
        return np.empty(0, np.uint64)
    done, size, out = 0, 1, None
    part = words
    while True:
        if k & size:
            tail = part[done:]
            out = tail if out is None else mix(out[: len(tail)] * _BASE + tail)
            done += size
        if done == k:
            return mix(out[: len(words) - k + 1] + np.uint64(k))
        part = mix(part[:-size] * _BASE + part[size:])
        size *= 2


@dataclass
class Words:
    """Words of a block of texts: word ``i`` is ``data[start[i]:end[i]]``; text ``t`` has
    the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    breaks: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        begin = self.start[0]
        values = np.where(self.breaks, np.uint64(0), _BYTE_VALUES)[self.data[begin:]]
        spans = np.diff(self.start, append=len(self.data))
        at = np.arange(begin, len(self.data)) - np.repeat(self.start, spans)
        values *= _power_table(int(spans.max()))[at]
        return mix(np.add.reduceat(values, self.start - begin))

    @cached_property
    def text_end(self) -> np.ndarray:
        """For each word, the number of the first word of the next text."""
        return np.repeat(self.first[1:], np.diff(self.first))

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``k`` words that stay inside one text."""
        h = run_hashes(self.hashes, k)
        at = np.flatnonzero(np.arange(len(h)) + k <= self.text_end[: len(h)])
        return at, h[at]


def split_words(texts: pa.Array, breaks: np.ndarray, lower: bool = False) -> Words:
    """Words of ``texts`` (null: no words) between the bytes marked in ``breaks``;
    ``lower`` turns A-Z into a-z first and leaves every other letter as it is."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, wide, len(texts) + 1, texts.offset * np.dtype(wide).itemsize).astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    edges = offsets[offsets < len(data)]
    starts = inside[1:-1] & ~inside[:-2]
    starts[edges] = inside[1:-1][edges]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[offsets > 0] - 1
    ends[edges] = inside[1:-1][edges]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets), breaks)


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` holds at most ``limit`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and total + size > limit:
            yield batch.slice(begin, i - begin)
            total, begin = 0, i
        total += size
    if begin < len(sizes):
        yield batch.slice(begin)


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column of ``values`` cut at ``first``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Number of words between white space; 0 for null."""
    column = pa.RecordBatch.from_arrays([texts], ["text"])
    counts = [np.diff(split_words(b.column("text"), BLANKS).first) for b in blocks(column, "text")]
    return pa.array(np.concatenate(counts) if counts else np.empty(0, np.int64), pa.int64())


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def join_lookup(rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left") -> DataFrame:
    """``rows`` joined with a ``lookup`` that has one row per key. The lookup is rebalanced
    first: adaptive execution splits a hot key's rows over tasks only where both sides of
    a join are shuffled for it, and a lookup fresh from a ``groupBy`` would not be."""
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def without_rows(docs: DataFrame, gone: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose id and text hash are in ``gone`` (id, ``content``)."""
    gone = gone.select(F.col(id_col).alias("gone_id"), F.col("content").alias("gone_content"))
    same = docs[id_col].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs[text_col]) == gone["gone_content"])
    return docs.join(gone, same, "left_anti")
