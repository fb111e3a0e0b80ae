"""Language of a text, by cross-parsing: how few pieces it takes to build the text from pieces of
a language's sample text.

A language is known by a suffix automaton of sample text: a table that leads from any piece of
the sample to the same piece with one more byte. Walking through a text, a phrase goes on for as
long as the sample has it somewhere, and then the next one begins. A text in the sample's
language needs few, long phrases. Counts are multiplied by the logarithm of the sample's size,
as a longer sample has longer matches, and the language with the least wins; ties go to the
first in name order.

Texts are read whole, in lower case, every run of white space, digits and punctuation as one
blank. They are cut into pieces of ``PIECE`` bytes that are parsed side by side, which adds at
most one phrase per piece, for every language alike.

The fit reads a bounded sample: up to ``rows`` labelled texts per language, chosen by a hash of
their ids, and up to ``chars`` characters of each: many short pieces, so that no passage which
several texts share weighs much. A text that is null or has no letter is
``und``, as is every text when no language was learned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import NON_ALNUM, blocks

PIECE = 256
#: Bytes of text parsed at a time.
BLOCK = 1 << 20
UNKNOWN = "und"

_bytes = np.arange(256)
_BLANK = (NON_ALNUM | ((_bytes >= 48) & (_bytes <= 57))).astype(bool)


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in lower case, with one blank for each run of blanks and one in front, and
    where each text begins and the last one ends."""
    texts = pc.binary_join_element_wise("", pc.fill_null(pc.utf8_lower(texts), ""), " ").cast(pa.large_string())
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    blank = _BLANK[data]
    keep = ~blank
    keep[0:1] = True
    keep[1:] |= ~blank[:-1]
    kept = np.append(0, np.cumsum(keep))
    return np.where(blank, np.uint8(32), data)[keep], kept[offsets - offsets[0]]


def automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of the suffix automaton of ``text``; state 0 is the empty piece."""
    following, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        new, at = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and byte not in following[at]:
            following[at][byte] = new
            at = link[at]
        if at >= 0:
            target = following[at][byte]
            if length[at] + 1 < length[target]:
                # The target also ends longer pieces; those keep it, the others get a copy.
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and following[at].get(byte) == target:
                    following[at][byte] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return following


@dataclass
class Languages:
    """Languages with their automata as one table.

    Column ``columns[b]`` of a state leads on by byte ``b``, and is 0 where the piece ends. The
    last column stands for "no more text" and leads back to the state itself. ``starts`` holds,
    by language and column, the state a new phrase begins with."""

    names: list[str]
    columns: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    weights: np.ndarray

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Number of phrases by text and language, times the language's weight."""
        data, begin = plain_bytes(texts)
        sizes = np.diff(begin)
        pieces = -(-sizes // PIECE)
        text = np.repeat(np.arange(len(texts)), pieces)
        start = begin[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        left = begin[text + 1] - start
        columns = np.append(self.columns[data], np.zeros(PIECE, np.int64))
        wide = self.table.shape[1]
        # State 1 has no way on, so that the first byte begins a phrase.
        state = np.ones((len(self.names), len(text)), np.int32)
        count = np.zeros(state.shape, np.int64)
        flat = self.table.ravel()
        for i in range(min(PIECE, int(left.max(initial=0)))):
            column = np.where(left > i, columns[start + i], wide - 1)
            after = flat[state.astype(np.int64) * wide + column]
            ended = after == 0
            count += ended
            state = np.where(ended, self.starts[:, column], after)
        total = np.zeros((len(texts), len(self.names)))
        np.add.at(total, text, count.T)
        return total * self.weights


def build_languages(samples: dict[str, str]) -> Languages:
    """Automata of each language's sample text."""
    names = sorted(samples)
    texts = [plain_bytes(pa.array([samples[name]]))[0] for name in names]
    seen = np.unique(np.concatenate([*texts, np.array([32], np.uint8)]))
    # The column before the last is for bytes that no sample has.
    columns = np.full(256, len(seen))
    columns[seen] = np.arange(len(seen))
    wide = len(seen) + 2
    rows, starts = [np.zeros((2, wide), np.int32)], np.ones((len(names), wide), np.int32)
    size = 2
    for i, text in enumerate(texts):
        states = automaton(text.tobytes())
        table = np.zeros((len(states), wide), np.int32)
        for state, following in enumerate(states):
            table[state, columns[list(following)]] = [size + s for s in following.values()]
        first = table[0]
        starts[i] = np.where(first > 0, first, 1)
        rows.append(table)
        size += len(states)
    table = np.concatenate(rows)
    table[:, -1] = np.arange(len(table))
    starts[:, -1] = 1
    return Languages(names, columns, table, starts, np.array([math.log(len(t) + 2) for t in texts]))


def fit_languages(
    docs: DataFrame,
    learn: Column,
    rows: int = 800,
    chars: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> Languages:
    """Languages learned from the rows for which ``learn`` holds and that have a text and a language."""
    labelled = docs.where(learn & F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).cast("string").alias("name"),
        F.xxhash64(F.col(id_col).cast("string")).alias("order"),
        F.substring(text_col, 1, chars).alias("piece"),
    )
    # Leaves a few times ``rows`` texts of each language to order, however many there are. There is
    # one count per language, of which the model keeps a whole table anyway.
    counts = docs.groupBy(F.col(lang_col).cast("string").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    share = F.pmod("order", F.lit(1 << 32)) / F.lit(float(1 << 32))
    labelled = labelled.join(F.broadcast(counts), "name").where(share * F.col("n") <= 4 * rows)
    first = Window.partitionBy("name").orderBy("order", "piece")
    sample: dict[str, list[str]] = {}
    for row in labelled.withColumn("at", F.row_number().over(first)).where(F.col("at") <= rows).orderBy("name", "at").collect():
        sample.setdefault(row["name"], []).append(row["piece"])
    return build_languages({name: " ".join(pieces) for name, pieces in sample.items()})


def predict_language(text: str, languages: Languages) -> Column:
    """``lang_pred`` and ``score`` of the column ``text`` as a struct. The score tells how many of
    the phrases that the next best language needs are saved: 0 is a tie, 1 is certain."""
    names = pa.array([*languages.names, UNKNOWN], pa.string())

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = [np.empty(0, np.int64)], [np.empty(0)]
        for block in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", BLOCK):
            phrases = languages.phrases(block.column("text"))
            best.append(phrases.argmin(axis=1))
            least = np.sort(phrases, axis=1)[:, :2]
            score.append(1 - least[:, 0] / np.maximum(least[:, 1], 1) if len(languages.names) > 1 else np.ones(len(least)))
        return pa.StructArray.from_arrays([names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))], ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not languages.names:
        return nothing
    return F.when(F.col(text).rlike(r"\p{L}"), predict(text)).otherwise(nothing)
