"""Hard negatives for contrastive training: for each anchor and each of its nearest rows of the
same label, the nearest rows of other labels that score below a share of it.

Vectors are scaled to whole numbers, so scores are exact integers. Most of them are never
computed:

1. *Codes.* A vector is rotated at random and only the signs are kept: a one-bit code. The code
   and its alignment with the vector give a part of the vector; what is left over is rotated
   and coded the same way, a few times. The length of the last remainder is stored.
2. *Estimates.* An anchor's rotated components are cut into bit planes. Counting the common
   bits of planes and codes gives its product with the coded part of every row.
3. *Intervals.* By the Cauchy-Schwarz inequality the remainder adds at most its length times
   the anchor's, so each score lies for certain in an interval around its estimate. Rows
   whose interval cannot reach a place among the best are out.
4. The others are scored on their whole numbers.

Anchors are a set of queries against all rows. Both are dealt into blocks of bounded size by a
hash of their ids, each block of anchors meets each block of rows in one task, and only the best
few per anchor leave it. No index is sampled and no row is left out.

Rows without an id, a label or a vector, and vectors with a component that is null, not
finite or beyond ``LARGEST`` when scaled, take no part. An id that stands on several rows counts
once, with the smallest label and vector. Only vectors of equal length are compared. Equal scores
are ordered by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .words import lists

#: One-bit codes of a vector, and bit planes of an anchor's rotated components.
CODES, PLANES = 6, 6
#: Most rows and anchors that meet in one task, on average.
ROWS, ANCHORS = 1 << 17, 1 << 16
#: Scaled components stay below this, so that scores fit 64 bits.
LARGEST = 1 << 24
#: Intervals are widened by this share of the greatest possible score, far above rounding errors.
SLACK = 1e-9

CODED = "id bigint, label bigint, vector array<int>, codes array<bigint>, parts array<double>, rest double, is_anchor boolean"


def _rotations(dims: int) -> np.ndarray:
    """``CODES`` random rotations, the same ones in every task."""
    draw = np.random.default_rng(dims)
    return np.stack([np.linalg.qr(draw.standard_normal((dims, dims)))[0] for _ in range(CODES)])


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    spare = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, spare))), axis=1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, code, word), how much of the vector lies along each code's signs, and the length
    of what no code covers."""
    left, codes, parts = vectors.astype(float), [], []
    for turn in _rotations(vectors.shape[1]):
        turned = left @ turn
        signs = turned >= 0
        part = np.abs(turned).mean(axis=1)
        left = (turned - np.where(signs, part[:, None], -part[:, None])) @ turn.T
        codes.append(_pack(signs))
        parts.append(part)
    return np.stack(codes, 1), np.stack(parts, 1), np.linalg.norm(left, axis=1)


def _encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().to_numpy()
        for dims in np.unique(sizes).tolist():
            some = batch.filter(pa.array(sizes == dims))
            flat = some.column("vector").flatten().to_numpy().reshape(-1, dims)
            codes, parts, rest = encode(flat)
            n, per_row = len(flat), codes.shape[1] * codes.shape[2]
            yield pa.RecordBatch.from_arrays(
                [
                    some.column("id"),
                    some.column("label"),
                    lists(flat.ravel(), np.arange(n + 1) * dims, pa.int32()),
                    lists(codes.view(np.int64).ravel(), np.arange(n + 1) * per_row, pa.int64()),
                    lists(parts.ravel(), np.arange(n + 1) * CODES, pa.float64()),
                    pa.array(rest),
                    some.column("is_anchor"),
                ],
                ["id", "label", "vector", "codes", "parts", "rest", "is_anchor"],
            )


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


class Rows:
    """A block of coded rows that anchors are scored against."""

    def __init__(self, table: pa.Table):
        order = np.argsort(table.column("id").to_numpy())
        table = table.take(pa.array(order))
        self.ids, self.labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        self.vectors = _matrix(table, "vector").astype(np.int64)
        words = _matrix(table, "codes").view(np.uint64).reshape(len(self.ids), CODES, -1)
        self.codes = np.ascontiguousarray(words.transpose(1, 2, 0))
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.parts = np.ascontiguousarray(_matrix(table, "parts").T)
        self.rest = table.column("rest").to_numpy()
        self.lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))
        self.rotations = _rotations(self.vectors.shape[1])

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each row."""
        dims, length = len(anchor), float(np.linalg.norm(anchor))
        estimate, error = np.zeros(len(self.ids)), self.rest * length + SLACK * length * self.lengths
        for code, ones, part, turn in zip(self.codes, self.ones, self.parts, self.rotations, strict=True):
            turned = anchor @ turn
            low = turned.min()
            step = max(turned.max() - low, 1e-9) / ((1 << PLANES) - 1)
            level = np.rint((turned - low) / step).astype(np.int64)
            planes = _pack((level >> np.arange(PLANES)[:, None]) & 1 == 1)
            common = np.zeros(len(self.ids), np.int64)
            for bit, plane in enumerate(planes):
                for word, mask in zip(code, plane, strict=True):
                    common += np.bitwise_count(word & mask).astype(np.int64) << bit
            estimate += part * (low * (2 * ones - dims) + step * (2 * common - level.sum()))
            error += part * np.abs(turned - low - step * level).sum()
        return estimate - error, estimate + error

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, positions and scores of the first ``k`` allowed rows."""
        lowest, highest = self.intervals(anchor)
        reach = np.zeros(len(self.ids), bool)
        for low, high in windows:
            inside = allowed & (lowest >= low) & (highest <= high)
            if np.count_nonzero(inside) >= k:
                low = max(low, -np.partition(-lowest[inside], k - 1)[k - 1])
            reach |= allowed & (highest >= low) & (lowest <= high)
        at = np.flatnonzero(reach)
        scores = self.vectors[at] @ anchor
        found = []
        for low, high in windows:
            fits = (scores >= low) & (scores <= high)
            first = np.argsort(-scores[fits], kind="stable")[:k]
            found.append((at[fits][first], scores[fits][first]))
        return found


def _positives(k: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if rows.num_rows and anchors.num_rows:
            block = Rows(rows)
            vectors = _matrix(anchors, "vector").astype(np.int64)
            for name, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), vectors, strict=True):
                ((at, scores),) = block.best(vector, (block.labels == label) & (block.ids != name), [(-np.inf, np.inf)], k)
                for column, values in zip(out, (np.full(len(at), name), block.ids[at], scores), strict=True):
                    column.append(values)
        columns = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out]
        return pa.table(columns, ["anchor_id", "positive_id", "positive_score"])

    return find


def _negatives(k: int, low: int, high: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], [], []]
        if rows.num_rows and anchors.num_rows:
            block = Rows(rows)
            vectors = _matrix(anchors, "vector").astype(np.int64)
            columns = (anchors[c].to_pylist() for c in ("id", "label", "positive_scores"))
            for name, label, scores, vector in zip(*columns, vectors, strict=True):
                windows = [(-(-low * s // 100), high * s // 100) for s in scores]
                found = block.best(vector, block.labels != label, windows, k)
                for score, (at, negative) in zip(scores, found, strict=True):
                    values = np.full(len(at), name), np.full(len(at), score), block.ids[at], negative
                    for column, part in zip(out, values, strict=True):
                        column.append(part)
        columns = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out]
        return pa.table(columns, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    return find


def _coded_rows(rows: DataFrame, anchor: Column, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    known = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0)
    valid = rows.where(known & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.struct(F.col(label_col).cast("bigint").alias("label"), scaled.cast("array<int>").alias("vector"), anchor.alias("is_anchor")).alias("row"),
    )
    once = valid.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    return materialize(once.mapInArrow(_encode_rows, CODED))


def _meet(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, find, schema: str) -> DataFrame:
    """``find`` applied to each block of rows with each block of anchors."""
    spark = rows.sparkSession
    row_blocks = max(-(-n_rows // ROWS), 2 * spark.sparkContext.defaultParallelism)
    anchor_blocks = max(-(-n_anchors // ANCHORS), 1)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        dealt = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(other, every)
        return dealt.withColumn("dims", F.size("vector")).groupBy("row_block", "anchor_block", "dims")

    return (
        dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
        .cogroup(dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks))
        .applyInArrow(find, schema)
    )


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows for which ``anchor`` holds. Each one's positives are its ``positives``
    best other rows of the same label. For each of them come the ``negatives`` best rows of other
    labels whose score is ``low`` to ``high`` percent of the positive's."""
    coded = _coded_rows(rows, anchor, id_col, label_col, vector_col, scale)
    n_rows, n_anchors = coded.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    # Renamed to themselves, which sets the columns apart from those of the rows they come from.
    anchors = coded.where("is_anchor").select(*[F.col(c).alias(c) for c in ("id", "label", "vector")])
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _meet(coded, anchors, n_rows, n_anchors, _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    pairs = materialize(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"))

    wanted = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    found = _meet(
        coded,
        anchors.join(wanted, "id"),
        n_rows,
        n_anchors,
        _negatives(negatives, low, high),
        "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return pairs.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
