"""A toxicity classifier that does not react to whom a text is about.

Logistic regression on the presence of words and of their first ``BEGINNING`` bytes, fitted on
labelled texts; beginnings recognise a term of abuse in all its forms. Training also swaps
the identity terms in each labelled text for others of the same group and penalises the
change in score, so a neutral mention of a group does not become a sign of toxicity because
abuse often mentions it.

The vocabulary is every word and beginning that stands in toxic texts more often than chance
explains, by ``surprise`` standard deviations, so a text with none of them is not toxic. The constant term is set so that a score of
0.5 separates the classes best in a cross-check on the labelled rows. Those are all that have a label,
up to ``max_rows`` (drawn by a hash of the id); every text is then scored whole. Null and
empty texts get the score of a text without known words. Rows with null labels or ids teach
nothing; of repeated labels for an id the highest counts. Without labelled rows of both
classes every score is the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .words import NON_ALNUM, blocks, mix, split_words, text_rows

#: Terms that name people by group, exchangeable within a line.
IDENTITIES = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)


#: Bytes of a word's beginning.
BEGINNING = 6
_TERMS = [split_words(pa.array(list(line)), NON_ALNUM).hashes for line in IDENTITIES]
_IDENTITY = np.concatenate(_TERMS)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of words and beginnings with their weights, and the score of a text with none of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, word = _known_words(texts, self.words)
        return 1 / (1 + np.exp(-self.bias - np.bincount(text, self.weights[word], len(texts))))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) for the words of each text and the beginnings of longer words. Identity terms
    have no beginnings: they must count as words only, which the swaps keep in check."""
    words = split_words(texts, NON_ALNUM, lower=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    longer = (words.end - words.start > BEGINNING) & ~np.isin(words.hashes, _IDENTITY)
    letters = np.zeros((np.count_nonzero(longer), 8), np.uint8)
    letters[:, :BEGINNING] = words.data[words.start[longer][:, None] + np.arange(BEGINNING)]
    return np.append(text, text[longer]), np.append(words.hashes, mix(letters.view(np.uint64).ravel()))


def _known_words(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, vocabulary entry) for each distinct known feature of each text."""
    text, found = _features(texts)
    if not len(vocabulary) or not len(found):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
    hit = vocabulary[at] == found
    return np.divmod(np.unique(text[hit] * len(vocabulary) + at[hit]), len(vocabulary))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "text"):
            text, found = _features(block.column("text"))
            order = np.lexsort((found, text))
            text, found = text[order], found[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
            toxic = block.column("toxic").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), pa.array(toxic[text[new]], pa.int32())], ["word", "toxic"])


def _entries(vocabulary: np.ndarray):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                text, word = _known_words(block.column("text"), vocabulary)
                cuts = np.searchsorted(text, np.arange(len(block) + 1))
                yield pa.RecordBatch.from_arrays(
                    [block.column("toxic"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(word, pa.int32()))], ["toxic", "words"]
                )

    return entries


def _fit(rows: np.ndarray, words: np.ndarray, y: np.ndarray, size: int, swaps: np.ndarray, fairness: float, decay: float, steps: int) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on log loss, weight decay and the swap penalty.
    ``swaps`` has (row count, from, to): replacing one word by the other in so many texts."""
    weights, bias = np.zeros(size), float(np.log(y.mean() / (1 - y.mean())))
    ahead, ahead_bias, rate = weights.copy(), bias, 4.0
    times, old, new = swaps.T if len(swaps) else np.zeros((3, 0), int)
    scale = np.maximum(np.bincount(words, minlength=size), 1) / len(y)
    scale += 4 * fairness * (np.bincount(old, times, size) + np.bincount(new, times, size)) / len(y)
    for step in range(steps):
        p = 1 / (1 + np.exp(-ahead_bias - np.bincount(rows, ahead[words], len(y))))
        slope = np.bincount(words, (p - y)[rows], size) / len(y) + decay * ahead
        gap = fairness * times * (ahead[old] - ahead[new]) / len(y)
        slope += np.bincount(old, gap, size) - np.bincount(new, gap, size)
        momentum = step / (step + 3)
        after, after_bias = ahead - rate * slope / (scale + decay) / 4, ahead_bias - rate * (p - y).mean()
        ahead, ahead_bias = after + momentum * (after - weights), after_bias + momentum * (after_bias - bias)
        weights, bias = after, after_bias
    return weights, bias


def _best_cut(margins: np.ndarray, y: np.ndarray) -> float:
    """The margin above which texts should count as toxic, by the F-measure that weighs precision
    twice as much as recall. Of cuts that are as good as the best, but for a tenth of a percent, the one
    nearest to 0 is taken, so that clear cases stay clear."""
    order = np.argsort(-margins, kind="stable")
    margins, right = margins[order], np.cumsum(y[order])
    balance = 1.25 * right / (np.arange(1, len(y) + 1) + y.sum() / 4)
    # Cutting anywhere between a text and the next one is the same.
    after = np.append(margins[1:], -np.inf)
    good = (margins > after) & (balance >= balance.max() - 0.001)
    return min((float(np.clip(0, low, high)) for high, low in zip(margins[good], after[good], strict=True)), key=abs, default=0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    surprise: float = 4.0,
    fairness: float = 10.0,
    decay: float = 1e-4,
    steps: int = 300,
) -> ToxicityModel:
    """Learn from the rows of ``labels`` (id, label 0 or 1)."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    # At most max_rows short rows.
    texts = text_rows(docs, id_col, text_col).join(F.broadcast(known), F.col("doc_id") == F.col("id")).select("text", "toxic")
    counts = texts.mapInArrow(_distinct_words, "word long, toxic int").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("seen"))
    total = texts.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("seen")).first()
    if not total["seen"] or total["bad"] in (0, total["seen"]):
        share = (total["bad"] or 0) / max(total["seen"], 1)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))))
    # How far a word's toxic texts are from what its frequency lets expect, in deviations.
    share = total["bad"] / total["seen"]
    deviations = (F.col("bad") - F.col("seen") * share) / F.sqrt(F.col("seen") * share * (1 - share))
    telling = counts.where(deviations >= surprise).select("word").toPandas()["word"]
    vocabulary = np.unique(np.append(telling.to_numpy(np.int64).view(np.uint64), _IDENTITY))

    found = texts.mapInArrow(_entries(vocabulary), "toxic int, words array<int>").toPandas()
    sizes = found["words"].map(len).to_numpy()
    rows, words = np.repeat(np.arange(len(found)), sizes), np.concatenate(found["words"].to_list()).astype(int)
    y, places = found["toxic"].to_numpy(float), [np.searchsorted(vocabulary, line) for line in _TERMS]

    def fit(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        """Weights learned from the chosen rows."""
        some = chosen[rows]
        seen = np.bincount(words[some], minlength=len(vocabulary))
        swaps = [(seen[a], a, b) for line in places for a in line for b in line if a != b and seen[a]]
        place = np.cumsum(chosen) - 1
        return _fit(place[rows[some]], words[some], y[chosen], len(vocabulary), np.array(swaps, int).reshape(-1, 3), fairness, decay, steps)

    # Each half is scored by what the other half teaches.
    half, margins = np.where(y > 0, np.cumsum(y), np.cumsum(1 - y)) % 2 == 0, np.zeros(len(y))
    for chosen in (half, ~half):
        if 0 < y[chosen].sum() < chosen.sum():
            weights, bias = fit(chosen)
            margins[~chosen] = (bias + np.bincount(rows, weights[words], len(y)))[~chosen]
    weights, bias = fit(np.ones(len(y), bool))
    return ToxicityModel(vocabulary, weights, bias - _best_cut(margins, y))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is labelled toxic."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        column = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.empty(0), *(model.score(b.column("text")) for b in blocks(column, "text"))]))

    return score(text)
