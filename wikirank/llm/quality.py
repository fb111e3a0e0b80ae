"""A quality classifier: an additive model with pairwise interactions over text statistics.

Each feature has a table with one value per bin, and so have the few pairs that add most to
them. Training goes round the features many times and each time adds a small step of a
shallow tree fitted to what is left to explain; the trees of a feature sum up to its table.
A text's score is the sum of the table entries of its bins, so every part of it can be read.

Features are computed once per text, in blocks. Training uses all labelled rows up to
``max_rows`` (drawn by a hash of the id). Null and empty texts have all-zero features and a
score like any other. Rows with null labels or ids teach nothing; of repeated labels for an
id the highest counts. With one class only, every score is that class's share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..storage import materialize
from .words import BLANKS, blocks, run_hashes, split_words, text_rows

FEATURES = (
    "words",
    "word_length",
    "distinct_words",
    "distinct_trigrams",
    "repeats_previous",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "non_ascii",
    "lines",
    "distinct_lines",
)
_byte = np.arange(256)
_CLASSES = {
    "capitals": (_byte >= 65) & (_byte <= 90),
    "digits": (_byte >= 48) & (_byte <= 57),
    "symbols": np.isin(_byte, np.frombuffer(b"!#$%&*+/<=>@[]^_`{|}~\\", np.uint8)),
    "stops": np.isin(_byte, np.frombuffer(b".,;:?", np.uint8)),
    "non_ascii": _byte >= 192,
}
_LINE_ENDS = _byte == 10


def _distinct(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Number of distinct ``values`` of each owner."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return np.bincount(owner[new], minlength=size)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text, columns as in ``FEATURES``; counts as logarithms, the rest as shares."""
    words = split_words(texts, BLANKS)
    lines = split_words(texts, _LINE_ENDS)
    n, size = np.diff(words.first), len(texts)
    text = np.repeat(np.arange(size), n)
    some, letters = np.maximum(n, 1), np.maximum(np.bincount(text, words.end - words.start, size), 1)
    trigrams = run_hashes(words.hashes, 3)
    same = words.hashes[1:] == words.hashes[:-1]
    same &= text[1:] == text[:-1]
    inside = np.arange(len(trigrams)) + 3 <= words.text_end[: len(trigrams)]
    n_lines = np.diff(lines.first)
    out = {
        "words": np.log1p(n),
        "word_length": letters / some,
        "distinct_words": _distinct(text, words.hashes, size) / some,
        "distinct_trigrams": _distinct(text[: len(trigrams)][inside], trigrams[inside], size) / np.maximum(n - 2, 1),
        "repeats_previous": np.bincount(text[1:][same], minlength=size) / some,
        "lines": np.log1p(n_lines),
        "distinct_lines": _distinct(np.repeat(np.arange(size), n_lines), lines.hashes, size) / np.maximum(n_lines, 1),
    }
    for name, members in _CLASSES.items():
        upto = np.append(0, np.cumsum(members[words.data]))
        out[name] = np.bincount(text, upto[words.end] - upto[words.start], size) / letters
    return np.column_stack([out[name] for name in FEATURES])


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature and per chosen pair, and a constant."""

    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.bias + sum(t[b[:, i]] for i, t in enumerate(self.tables))
        total += sum((t[b[:, i], b[:, j]] for (i, j), t in self.pairs.items()), np.zeros(len(x)))
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Value per bin of the tree that greedily splits the bins into ``leaves`` ranges."""
    s, w = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(weight))
    cuts = [0, len(slope)]
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = _gain(s[at] - s[a], w[at] - w[a]) + _gain(s[b] - s[at], w[b] - w[at]) - _gain(s[b] - s[a], w[b] - w[a])
                best = max(best, (gain.max(), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    sums, weights = np.diff(s[cuts]), np.diff(w[cuts])
    return np.repeat(sums / (weights + 1.0), np.diff(cuts))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that splits one feature and then each side by the other, and its gain."""
    best, table = 0.0, np.zeros_like(slope)
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    gains = (
        _gain(s[:-1, :-1], w[:-1, :-1])
        + _gain(s[:-1, -1:] - s[:-1, :-1], w[:-1, -1:] - w[:-1, :-1])
        + _gain(s[-1:, :-1] - s[:-1, :-1], w[-1:, :-1] - w[:-1, :-1])
        + _gain(s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1], w[-1, -1] - w[:-1, -1:] - w[-1:, :-1] + w[:-1, :-1])
    )
    if gains.size:
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        best = float(gains[i, j])
        for a in (slice(None, i + 1), slice(i + 1, None)):
            for b in (slice(None, j + 1), slice(j + 1, None)):
                table[a, b] = slope[a, b].sum() / (weight[a, b].sum() + 1.0)
    return table, best


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 200, pairs: int = 6, leaves: int = 3, rate: float = 0.1) -> AdditiveModel:
    """Fit tables to features ``x`` and labels ``y`` (0 or 1) by cyclic boosting."""
    share = min(max(y.mean() if len(y) else 0.5, 1e-6), 1 - 1e-6)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.empty(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not 0 < y.sum() < len(y):
        return model
    b, total = model.bins(x), np.full(len(y), model.bias)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            slope, weight = left()
            step = rate * _tree(np.bincount(b[:, i], slope, len(table)), np.bincount(b[:, i], weight, len(table)), leaves)
            table += step
            total += step[b[:, i]]

    def pair_sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(model.tables[i]), len(model.tables[j]))
        cell = b[:, i] * shape[1] + b[:, j]
        slope, weight = left()
        return cell, *(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (slope, weight))

    gains = {(i, j): _pair_tree(*pair_sums(i, j)[1:])[1] for i, j in combinations(range(x.shape[1]), 2)}
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            cell, slope, weight = pair_sums(i, j)
            step = rate * _pair_tree(slope, weight)[0]
            table += step
            total += step.ravel()[cell]
    return model


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "text"):
            x = text_features(block.column("text"))
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), rows], ["doc_id", "features"])


def describe_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the array ``features`` of every row, stored for training and scoring."""
    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return materialize(rows.mapInArrow(_describe, f"doc_id {kind}, features array<double>"))


def fit_quality(described: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Learn from the rows of ``labels`` (id, label 0 or 1)."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    # At most max_rows short rows.
    rows = described.join(F.broadcast(known), F.col("doc_id") == F.col("id")).select("features", "label").toPandas()
    x = np.array(rows["features"].to_list(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, rows["label"].to_numpy(float))


def quality_score(features: Column | str, model: AdditiveModel) -> Column:
    """The probability, 0 to 1, that a text with these features is labelled good."""

    @F.arrow_udf(DoubleType())
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, len(FEATURES))))

    return score(features)
