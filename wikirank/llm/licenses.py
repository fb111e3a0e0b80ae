"""Licence notices in texts, through a positional index of rare words.

The templates are paragraphs of known licences, and their names. Their words are counted over the
whole corpus; each template is listed in the index under the rarest word of its mandatory phrase,
with the position. The words of a text are looked up there once, for all templates together. Each
find says where a template's phrase would start; the next rarest words must stand at their
positions from there, then the whole phrase. A paragraph is accepted when enough of its other words stand
around the phrase too, in whatever order, so an edited licence is still found.

The name of a licence counts wherever it stands, in a heading or without any lead-in, unless a
negation stands shortly before it ("why we do not use the MIT License").

Null texts have no words. Repeated rows and ids are scanned row by row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import PARAGRAPHS
from .words import NON_ALNUM, blocks, split_words, text_rows


@dataclass(frozen=True)
class Template:
    """A licence passage: its label, its words, the phrase in it that must be exact, and words
    that make it another licence when they stand right before the phrase. A template that is
    nothing but its phrase is a name."""

    label: str
    text: str
    phrase: str
    not_after: tuple[str, ...] = ()


def _names(label: str, *names: str, not_after: tuple[str, ...] = ()) -> list[Template]:
    return [Template(label, name, name, not_after) for name in names]


def _gpl(version: int) -> list[Template]:
    name, since = "general public license", "as published by the free software foundation"
    long = [f"{name} {v}" for v in (f"version {version}", f"v{version}", f"v {version}", f"{version} 0", f"{since} either version {version}", f"{since} version {version}")]
    short = [f"gplv{version}", f"gpl v{version}", f"gpl version {version}", f"gpl {version} 0"]
    return _names(f"gpl-{version}.0", *long, *short, not_after=("lesser", "library", "affero"))


#: Phrases that always count, wherever they stand.
BASE = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)
_VERSION_2 = ("version 2 0", "2 0", "v2 0", "v 2 0")
#: Short identifiers as file headers give them, with their labels.
_IDENTIFIERS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2.0",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "LGPL": "lgpl",
    "MPL-2.0": "mpl-2.0",
    "ISC": "isc",
    "Unlicense": "unlicense",
}
#: Names and paragraphs of common licences.
TEMPLATES = (
    *_names("apache-2.0", *(f"apache license {v}" for v in _VERSION_2), "apache 2 0 license"),
    *_names("mit", "mit license"),
    *_names("bsd", "bsd license", "bsd 2 clause", "bsd 3 clause", "redistribution and use in source and binary forms"),
    *_gpl(3),
    *_gpl(2),
    *_names("lgpl", "lesser general public license"),
    *_names("mpl", "mozilla public license"),
    *_names("mpl-2.0", *(f"mozilla public license {v}" for v in _VERSION_2), "mpl 2 0"),
    *_names("cc-by", "creative commons attribution"),
    *_names("cc-by-nc", "cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"),
    *_names("cc-by-sa", "cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"),
    *_names("isc", "isc license"),
    *(t for name, label in _IDENTIFIERS.items() for t in _names(label, f"spdx license identifier {name}")),
    *(Template(label, text, phrase) for label, parts in PARAGRAPHS.items() for phrase, text in parts),
)
#: A name does not count with one of these among the few words before it.
NEGATIONS, NEGATED = ("not", "never", "cannot"), 3


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), NON_ALNUM, lower=True).hashes


def _document_counts(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"), NON_ALNUM, lower=True)
                at = np.searchsorted(vocabulary, words.hashes) % len(vocabulary)
                hit = np.flatnonzero(vocabulary[at] == words.hashes)
                seen = np.unique(words.text_end[hit] * len(vocabulary) + at[hit])
                totals += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary)), pa.int32()), pa.array(totals)], ["word", "documents"])

    return count


@dataclass(frozen=True)
class _Index:
    """The templates by the rarest word of their phrases. ``word`` is sorted; entry ``i`` belongs to
    template ``template[i]``. The other fields have one row per template."""

    word: np.ndarray
    template: np.ndarray
    templates: Sequence[Template]
    base: np.ndarray
    phrases: np.ndarray  # word hashes, padded to the longest phrase
    sizes: np.ndarray
    anchors: np.ndarray  # places in the phrase of its rarest words, the rarest first
    before: np.ndarray  # words of the template in front of the phrase
    words: Sequence[np.ndarray]


def _index(templates: Sequence[Template], base: Sequence[Template], counts: dict[int, int], rare: int) -> _Index:
    every = (*base, *templates)
    words, phrases = [_hashes(t.text) for t in every], [_hashes(t.phrase) for t in every]
    sizes = np.array([len(p) for p in phrases])
    padded, anchors = np.zeros((len(every), sizes.max()), np.uint64), np.zeros((len(every), rare), np.int64)
    before = np.zeros(len(every), np.int64)
    for i, (text, phrase) in enumerate(zip(words, phrases, strict=True)):
        padded[i, : len(phrase)] = phrase
        order = sorted(range(len(phrase)), key=lambda j: (counts[int(phrase[j])], j))
        anchors[i] = np.resize(order[:rare], rare)
        before[i] = next(j for j in range(len(text)) if np.array_equal(text[j : j + len(phrase)], phrase))
    lead = padded[np.arange(len(every)), anchors[:, 0]]
    order = np.argsort(lead, kind="stable")
    is_base = np.arange(len(every)) < len(base)
    return _Index(lead[order], order, every, is_base, padded, sizes, anchors, before, words)


def _phrases_in(index: _Index, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, template and start of every whole phrase; ``first`` has each text's first word."""
    low, high = np.searchsorted(index.word, hashes), np.searchsorted(index.word, hashes, "right")
    at = np.flatnonzero(high > low)
    many = (high - low)[at]
    entry = np.arange(many.sum()) + np.repeat(low[at] - np.cumsum(many) + many, many)
    template, at = index.template[entry], np.repeat(at, many)
    text = np.searchsorted(first, at, side="right") - 1
    start = at - index.anchors[template, 0]
    good = (start >= first[text]) & (start + index.sizes[template] <= first[text + 1])
    for i in range(1, index.anchors.shape[1]):
        text, template, start = text[good], template[good], start[good]
        place = index.anchors[template, i]
        good = hashes[start + place] == index.phrases[template, place]
    text, template, start = text[good], template[good], start[good]
    place = np.arange(index.phrases.shape[1])
    same = hashes[np.minimum(start[:, None] + place, len(hashes) - 1)] == index.phrases[template]
    good = (same | (place >= index.sizes[template][:, None])).all(axis=1)
    return text[good], template[good], start[good]


def _scan(index: _Index, least: float):
    negations = _hashes(" ".join(NEGATIONS))
    not_after = [_hashes(" ".join(t.not_after)) for t in index.templates]

    def share(t: int, hashes: np.ndarray, begin: int, stop: int, start: int) -> float:
        """How much of template ``t`` stands around its phrase at ``start``; 0 if that makes no notice."""
        words = index.words[t]
        if start > begin and len(not_after[t]) and hashes[start - 1] in not_after[t]:
            return 0.0
        if len(words) == index.sizes[t]:
            return 1.0 - np.isin(hashes[max(begin, start - NEGATED) : start], negations).any()
        spare = len(words) // 8 + 2
        begin, stop = max(begin, start - index.before[t] - spare), min(stop, start - index.before[t] + len(words) + spare)
        found = np.isin(words, hashes[begin:stop]).mean()
        return found if found >= least else 0.0

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"), NON_ALNUM, lower=True)
                hashes, first, size = words.hashes, words.first, len(block)
                places: list[list[int]] = [[] for _ in range(size)]
                labels: list[set[str]] = [set() for _ in range(size)]
                found: list[set[str]] = [set() for _ in range(size)]
                score = np.zeros(size)
                for i, t, start in zip(*(x.tolist() for x in _phrases_in(index, hashes, first)), strict=True):
                    label, base = index.templates[t].label, index.base[t]
                    part = 1.0 if base else share(t, hashes, first[i], first[i + 1], start)
                    if part:
                        found[i].add(label)
                        score[i] = max(score[i], part)
                    if base:
                        places[i].append(start - int(first[i]))
                        labels[i].add(label)
                joined = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        pa.array(np.diff(first), pa.int64()),
                        pa.array([len(p) for p in places], pa.int64()),
                        pa.array([min(p, default=None) for p in places], pa.int64()),
                        pa.array([max(p, default=None) for p in places], pa.int64()),
                        joined(labels),
                        joined(found),
                        pa.array(score),
                    ],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    return scan


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Sequence[Template] = TEMPLATES, base: Sequence[Template] = BASE, least: float = 0.6, rare: int = 2
) -> DataFrame:
    """One row per document: its id, ``n_words``; for the base phrases ``n_base`` (places),
    ``first_word``, ``last_word`` and ``base_labels``; ``labels`` with the templates' own;
    ``score``, the largest share of a template's words that stands in the text.

    ``least`` is the share of a paragraph needed for acceptance and ``rare`` the number of rare
    words whose positions must agree first."""
    rows = text_rows(docs, id_col, text_col)
    vocabulary = np.unique(np.concatenate([_hashes(t.text) for t in (*base, *templates)]))
    counted = rows.select("text").mapInArrow(_document_counts(vocabulary), "word int, documents long")
    # One row per template word.
    counts = {int(vocabulary[r["word"]]): r["documents"] for r in counted.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}
    index = _index(templates, base, {int(w): counts.get(int(w), 0) for w in vocabulary}, rare)
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return rows.mapInArrow(_scan(index, least), schema).withColumnRenamed("doc_id", id_col)
