"""Passages that repeat anywhere in a corpus, found from fixed-block anchors.

A window of ``window`` consecutive words is removed where its words also stand elsewhere,
in another text or the same one.

1. Every text is cut into reference blocks of half a window. Any window holds a whole block
   of its own text, so a repeated window has a block that some other rolling run equals.
   All rolling runs of block length are sent, as packed hashes, to where the blocks with
   the same hash bits are; back come the blocks that occur a second time.
2. Around these anchors each window is hashed and compared across the corpus in the same
   way, which extends hits to maximal repeats: a word goes if a repeated window covers it.

Hashes found twice within a task's own batch are settled there and only two copies travel,
so a passage that a third of all texts share does not gather anywhere. Blocks travel with
40 bits beside their partition number, as a chance match only adds windows to compare.
Windows are compared by two independent hashes of 96 bits together: among 10^12 windows a chance
match is expected once in 100,000 runs.

Null texts and texts shorter than a window lose nothing. Repeated rows are texts like any
others, so all their long-enough passages go; a repeated or null id does no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize
from .words import BLANKS, Words, blocks, join_lookup, mix, run_hashes, split_words, text_rows

#: Run hashes that a task gathers before it sends them off: in all, and for each partition number.
BATCH_RUNS, PART_RUNS = 1 << 20, 16
#: Bytes of a block's hash, and of a window's two.
BLOCK_WIDTH, WINDOW_WIDTH = 5, 12
_SENT = "part int, probes binary, own binary, texts binary, places binary"


def _pack(runs: np.ndarray, checks: np.ndarray, width: int) -> bytes:
    raw = runs.astype("<u8").view(np.uint8).reshape(-1, 8)
    raw = raw[:, 8 - width :] if width <= 8 else np.hstack([raw, checks.astype("<u4").view(np.uint8).reshape(-1, 4)])
    return np.ascontiguousarray(raw).tobytes()


def _unpack(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Both hashes of each run; the second is 0 where only one was sent."""
    raw = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
    full = np.zeros((len(raw), 12), np.uint8)
    full[:, max(0, 8 - width) : max(8, width)] = raw
    return np.ascontiguousarray(full[:, :8]).view("<u8").ravel(), np.ascontiguousarray(full[:, 8:]).view("<u4").ravel()


def _alike(runs: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run the number of its group of equal ones, and one member of each group."""
    order = np.lexsort((checks, runs)) if checks.any() else np.argsort(runs)
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[order]) != 0) | (np.diff(checks[order]) != 0)
    group = np.empty(len(runs), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, order[new]


def _send(runs: np.ndarray, checks: np.ndarray, own: np.ndarray, texts: np.ndarray, places: np.ndarray, parts: int, width: int) -> pa.RecordBatch:
    """One row per partition number with the hashes that belong there. ``own`` marks the runs
    whose ``texts`` and ``places`` want to know of a second one. Those that have one here
    are settled: they go, without hashes, anywhere."""
    group, member = _alike(runs, checks)
    counts, own = np.bincount(group), np.flatnonzero(own)
    known = counts[group[own]] > 1
    part_of = (runs & np.uint64(parts - 1)).astype(np.int64)
    probes = np.repeat(member, np.minimum(counts, 2))
    open_, done = np.flatnonzero(~known), np.flatnonzero(known)
    open_ = open_[np.argsort(part_of[own[open_]], kind="stable")]
    probes = probes[np.argsort(part_of[probes], kind="stable")]
    cuts = np.arange(parts + 1)
    p, o, d = np.searchsorted(part_of[probes], cuts), np.searchsorted(part_of[own[open_]], cuts), len(done) * cuts // parts
    rows = []
    for i in np.flatnonzero(np.diff(p) + np.diff(d)).tolist():
        sent, mine = probes[p[i] : p[i + 1]], open_[o[i] : o[i + 1]]
        both = np.concatenate([mine, done[d[i] : d[i + 1]]])
        packed = (_pack(runs[x], checks[x], width) for x in (sent, own[mine]))
        rows.append((i, *packed, texts[both].tobytes(), places[both].tobytes()))
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["part", "probes", "own", "texts", "places"])


def _sender(runs_of, parts: int, width: int):
    """Applies ``runs_of`` (block -> runs, checks, own, texts, places) to whole partitions."""
    enough = max(BATCH_RUNS, PART_RUNS * parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in blocks(batch, "text"):
                held.append(runs_of(block))
                size += len(held[-1][0])
                if size >= enough:
                    yield _send(*map(np.concatenate, zip(*held, strict=True)), parts, width)
                    held, size = [], 0
        if size:
            yield _send(*map(np.concatenate, zip(*held, strict=True)), parts, width)

    return send


def _receiver(width: int):
    """``text`` and ``place`` of every own hash that was sent a second time. Rows come sorted
    by partition number; one number's rows are held at a time."""

    def settle(rows: list[dict]) -> pa.RecordBatch:
        probes = sum(len(r["probes"]) for r in rows) // width
        group, _ = _alike(*_unpack([r["probes"] for r in rows] + [r["own"] for r in rows], width))
        again = np.bincount(group[:probes], minlength=len(group))[group[probes:]] > 1
        texts, places, begin = [], [], 0
        for r in rows:
            text, place = np.frombuffer(r["texts"], np.int64), np.frombuffer(r["places"], np.int32)
            end = begin + len(r["own"]) // width
            found = np.append(again[begin:end], np.ones(len(text) - end + begin, bool))
            texts.append(text[found])
            places.append(place[found])
            begin = end
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(texts)), pa.array(np.concatenate(places))], ["key", "place"])

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[-1]["part"] != row["part"]:
                    yield settle(held)
                    held = []
                held.append(row)
        if held:
            yield settle(held)

    return receive


def _repeated(texts: DataFrame, runs_of, width: int) -> DataFrame:
    parts = 1 << (4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    sent = texts.mapInArrow(_sender(runs_of, parts, width), _SENT)
    return sent.repartition("part").sortWithinPartitions("part").mapInArrow(_receiver(width), "key long, place int")


def _block_runs(window: int):
    size = (window + 1) // 2

    def runs_of(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = split_words(block.column("text"), BLANKS)
        at, runs = words.runs(size)
        text = np.searchsorted(words.first, at, side="right") - 1
        long = np.diff(words.first)[text] >= window
        at, runs, text = at[long], runs[long], text[long]
        place = at - words.first[text]
        own = place % size == 0
        return runs, np.zeros(len(runs), np.uint32), own, block.column("key").to_numpy()[text[own]], (place[own] // size).astype(np.int32)

    return runs_of


def _marked(words: Words, column: pa.ListArray, before: int, after: int) -> np.ndarray:
    """Marks the words from ``before`` words ahead of each listed place to ``after`` behind
    it, inside the place's own text."""
    steps = np.zeros(len(words.start) + 1, np.int64)
    counts = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    text = np.repeat(np.arange(len(column)), counts)
    at = words.first[text] + column.flatten().to_numpy(zero_copy_only=False)
    np.add.at(steps, np.maximum(at - before, words.first[text]), 1)
    np.add.at(steps, np.minimum(at + after, words.first[text + 1]), -1)
    return np.cumsum(steps[:-1]) > 0


def _window_runs(window: int):
    size = (window + 1) // 2

    def runs_of(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = split_words(block.column("text"), BLANKS)
        near = _marked(words, _scaled(block.column("places"), size), window - size, 1)
        at, runs = words.runs(window)
        at, runs = at[near[at]], runs[near[at]]
        text = np.searchsorted(words.first, at, side="right") - 1
        checks = (run_hashes(mix(~words.hashes), window)[at] >> np.uint64(32)).astype(np.uint32)
        return runs, checks, np.ones(len(at), bool), block.column("key").to_numpy()[text], (at - words.first[text]).astype(np.int32)

    return runs_of


def _scaled(column: pa.ListArray, by: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(column.offsets, pa.array(column.values.to_numpy(zero_copy_only=False) * by))


def _without(window: int):
    """Counts and kept text after removing the windows that start at ``places``."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"), BLANKS)
                gone = _marked(words, block.column("places"), 0, window)
                text_ends = _ends(block.column("text"))
                # Each kept word with the one separator behind it, if its text goes on.
                stops = np.minimum(words.end + 1, np.repeat(text_ends, np.diff(words.first)))
                keep = np.zeros(len(words.data) + 1, np.int8)
                np.add.at(keep, words.start[~gone], 1)
                np.add.at(keep, stops[~gone], -1)
                kept = np.cumsum(keep[:-1]).astype(bool)
                data = np.where(BLANKS[words.data], np.uint8(32), words.data)[kept]
                upto = np.append(0, np.cumsum(kept))[text_ends]
                raw = data.tobytes()
                texts = [raw[a:b].removesuffix(b" ") for a, b in zip([0, *upto[:-1].tolist()], upto.tolist(), strict=True)]
                removed = np.append(0, np.cumsum(gone))
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(removed[words.first[1:]] - removed[words.first[:-1]], pa.int64()),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                        pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                    ],
                    ["doc_id", "n_words", "n_removed", "text", "kept_sha256"],
                )

    return remove


def _ends(texts: pa.Array) -> np.ndarray:
    return np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))


def _listed(places: DataFrame) -> DataFrame:
    return places.groupBy("key").agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed``, the kept words joined by
    single spaces as ``text``, and their digest ``kept_sha256``."""
    texts = text_rows(docs, id_col, text_col).withColumn("key", F.xxhash64("doc_id", "text"))
    anchors = materialize(_listed(_repeated(texts.select("key", "text"), _block_runs(window), BLOCK_WIDTH)))
    near = join_lookup(texts.select("key", "text"), anchors, "key", how="inner")
    windows = materialize(_listed(_repeated(near, _window_runs(window), WINDOW_WIDTH)))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return (
        join_lookup(texts, windows, "key")
        .select("doc_id", "text", "places")
        .mapInArrow(_without(window), f"doc_id {kind}, n_words long, n_removed long, text string, kept_sha256 string")
        .withColumnRenamed("doc_id", id_col)
    )
