"""Ranked lexical search: the best documents for each of a set of queries.

Documents are dealt into shards, each with an inverted index of the words that queries use, and
every query runs on every shard. Within a shard a query mixes two ways of reading posting lists:

* *Term at a time.* The lists of its rare words are short. They are summed into one sorted list
  of documents with partial scores.
* *Document at a time.* That list then counts as one more posting list beside the long ones,
  with its own greatest score. Ranges of documents are read in order. A document is looked up in
  a long list only while its score so far and the greatest scores still to come can reach the
  best ``k`` found so far; lists that cannot lift a document there alone are never read through.

Only the best ``k`` of a query leave a shard. Queries meet shards in blocks, so neither has to fit
into one task.

Words are runs of letters and digits (every non-ASCII character counts as a letter), with A-Z in
lower case. They are compared by 64-bit hashes: with 10^10 different words in the documents and
10^5 in the queries, the chance that any two are mixed up is about 1 in 20,000.

A document without words, or null, is found by nothing and not counted. Rows with equal ids are
documents of their own. Queries equal in id and text count once; those with equal ids but
different texts are ranked apart. Equal scores are ordered by document id, null ids first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import materialize
from .words import NON_ALNUM, blocks, join_lookup, lists, split_words

#: Postings of a shard and queries of a block, on average.
POSTINGS, QUERIES = 1 << 22, 1 << 12
#: A list is short while it holds at most this share of the shard's documents.
SHORT = 1 / 16
#: Documents read in one go.
RANGE = 1 << 12
#: Hash values that tell which words occur in queries, in bits; they take 2^19 bytes.
MASK_BITS = 22

TERMS = "terms array<bigint>, counts array<bigint>, n_terms bigint"


def _terms(keep: bytes | None, key: str, key_type: str):
    """Each text's different words with their counts; with ``keep``, only words whose hash it marks."""
    marked = None if keep is None else np.unpackbits(np.frombuffer(keep, np.uint8), bitorder="little").astype(bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"), NON_ALNUM, lower=True)
                n = np.diff(words.first)
                hashes, text = words.hashes.view(np.int64), np.repeat(np.arange(len(n)), n)
                if marked is not None:
                    wanted = marked[hashes & ((1 << MASK_BITS) - 1)]
                    hashes, text = hashes[wanted], text[wanted]
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                first = np.searchsorted(text[at], np.arange(len(n) + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column(key),
                        lists(hashes[at], first, pa.int64()),
                        lists(np.diff(at, append=len(hashes)), first, pa.int64()),
                        pa.array(n, pa.int64()),
                    ],
                    [key, "terms", "counts", "n_terms"],
                )

    return count, f"{key} {key_type}, {TERMS}"


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy()


class Shard:
    """An inverted index of some documents, in the order of their ids."""

    def __init__(self, docs: pa.Table, n_docs: int, all_terms: int):
        docs = docs.sort_by([("doc_id", "ascending")])
        self.ids = docs.column("doc_id").combine_chunks()
        long = 75 + 25 * docs.column("n_terms").to_numpy() * n_docs // all_terms
        terms, count = _flat(docs, "terms"), _flat(docs, "counts")
        doc = np.repeat(np.arange(len(docs)), docs.column("terms").combine_chunks().value_lengths().to_numpy())
        share = 1_000_000_000 * count // (1000 * count + 12 * long[doc])
        order = np.argsort(terms, kind="stable")
        self.doc, self.share = doc[order], share[order]
        self.terms, self.first = np.unique(terms[order], return_index=True)
        self.end = np.append(self.first[1:], len(order))
        self.most = np.maximum.reduceat(self.share, self.first) if len(order) else self.share

    def lists(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int, int]]:
        """Documents, shares, weight and greatest score of each word that the shard has."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        found = zip(self.first[at[known]].tolist(), self.end[at[known]].tolist(), self.most[at[known]].tolist(), weights[known].tolist(), strict=True)
        return [(self.doc[a:b], self.share[a:b], w, w * most) for a, b, most, w in found if w > 0]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best documents."""
        postings = self.lists(terms, weights)
        short = [p for p in postings if len(p[0]) <= SHORT * len(self.ids)]
        longer = sorted((p for p in postings if len(p[0]) > SHORT * len(self.ids)), key=lambda p: p[3], reverse=True)
        summed, partial = _sum_lists(short)
        # What the long lists from each one on can still add.
        to_come = np.append(np.cumsum([p[3] for p in longer][::-1])[::-1], 0).astype(np.int64)

        # The best partial scores, completed, give the first bar.
        start = summed[np.argsort(-partial, kind="stable")[:k]]
        docs, scores = _complete(np.sort(start), summed, partial, longer, to_come, 1)
        bar = _bar(scores, k)
        docs, scores = docs[:0], scores[:0]
        for begin in range(0, len(self.ids), RANGE):
            a, b = np.searchsorted(summed, [begin, begin + RANGE])
            reachable = [summed[a:b][partial[a:b] + to_come[0] >= bar]]
            # Documents that only the other long lists have cannot reach the bar.
            for (doc, *_), rest in zip(longer, to_come[:-1].tolist(), strict=True):
                if rest < bar:
                    break
                reachable.append(doc[slice(*np.searchsorted(doc, [begin, begin + RANGE]))])
            found = np.unique(np.concatenate(reachable))
            if len(found):
                found, new = _complete(found, summed, partial, longer, to_come, bar)
                docs, scores = np.append(docs, found), np.append(scores, new)
                first = np.lexsort((docs, -scores))[:k]
                docs, scores = docs[first], scores[first]
                bar = max(bar, _bar(scores, k))
        return docs, scores


def _bar(scores: np.ndarray, k: int) -> int:
    """The score that a document must reach to be among the best ``k``."""
    return max(int(np.partition(scores, -k)[-k]), 1) if len(scores) >= k else 1


def _sum_lists(postings: list[tuple[np.ndarray, np.ndarray, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of documents with their summed scores."""
    if not postings:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    doc = np.concatenate([p[0] for p in postings])
    score = np.concatenate([p[1] * p[2] for p in postings])
    order = np.argsort(doc, kind="stable")
    doc, first = np.unique(doc[order], return_index=True)
    return doc, np.add.reduceat(score[order], first)


def _add(docs: np.ndarray, scores: np.ndarray, doc: np.ndarray, score: np.ndarray, weight: int) -> None:
    """Adds what a posting list holds for ``docs``."""
    at = np.searchsorted(doc, docs)
    at[at == len(doc)] = 0
    hit = doc[at] == docs
    scores[hit] += weight * score[at[hit]]


def _complete(docs, summed, partial, longer, to_come, bar) -> tuple[np.ndarray, np.ndarray]:
    """Full scores of ``docs``; those that fall short of ``bar`` for certain are dropped on the way."""
    scores = np.zeros(len(docs), np.int64)
    if len(summed):
        _add(docs, scores, summed, partial, 1)
    for (doc, share, weight, _), rest in zip(longer, to_come[:-1].tolist(), strict=True):
        able = scores + rest >= bar
        docs, scores = docs[able], scores[able]
        _add(docs, scores, doc, share, weight)
    able = scores >= bar
    return docs[able], scores[able]


def _search(k: int, n_docs: int, all_terms: int):
    def run(docs: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query, scores = [], [], []
        if docs.num_rows and queries.num_rows:
            shard = Shard(docs, n_docs, all_terms)
            for name, terms, weights in zip(queries["query"].to_pylist(), queries["terms"], queries["weights"], strict=True):
                found, score = shard.best(terms.values.to_numpy(), weights.values.to_numpy(), k)
                ids.append(shard.ids.take(pa.array(found)))
                scores.append(score)
                query += [name] * len(found)
        doc_ids = pa.chunked_array(ids, docs.schema.field("doc_id").type)
        return pa.table([pa.array(query, pa.int64()), doc_ids, pa.array(np.concatenate(scores) if scores else [], pa.int64())], ["query", "doc_id", "score"])

    return run


def _marked_terms(queries: DataFrame) -> bytes:
    """One bit for each of 2^22 hash values: whether a query has a word with that value."""
    place = F.col("term").bitwiseAND(F.lit((1 << MASK_BITS) - 1))
    pieces = queries.select(F.explode("terms").alias("term")).select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("piece"))
    marks = bytearray(1 << (MASK_BITS - 3))
    for row in pieces.agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect():
        marks[row["piece"] << 12 : (row["piece"] + 1) << 12] = row["bits"]
    return bytes(marks)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query with a score above
    0, best first."""
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()

    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text")).distinct()
    asked = materialize(asked.withColumn("query", F.monotonically_increasing_id()))
    count, schema = _terms(None, "query", "bigint")
    query_terms = materialize(asked.select("query", "text").mapInArrow(count, schema))

    count, schema = _terms(_marked_terms(query_terms), "doc_id", id_type)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    index = materialize(texts.mapInArrow(count, schema).where(F.col("n_terms") > 0))
    n_docs, all_terms, postings = index.agg(F.count(F.lit(1)), F.sum("n_terms"), F.sum(F.size("terms"))).first()
    n_queries = asked.count()

    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    each = query_terms.select("query", F.explode(F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("n"))).alias("t"))
    weighed = join_lookup(each.select("query", "t.*"), frequency, "term", how="inner").groupBy("query")
    weighed = weighed.agg(F.collect_list(F.struct("term", (rarity * F.col("n")).alias("weight"))).alias("t"))
    weighed = weighed.select("query", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))

    shards = max(-(-(postings or 0) // POSTINGS), 2 * spark.sparkContext.defaultParallelism)
    parts = max(-(-n_queries // QUERIES), 1)

    def dealt(df: DataFrame, own: str, own_parts: int, key: str, other: str, other_parts: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        df = df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_parts)).cast("int"))
        return df.withColumn(other, every).groupBy("shard", "part")

    # The terms spread rows with equal ids over the shards.
    spread = index.withColumn("key", F.xxhash64("doc_id", "terms"))
    found = (
        dealt(spread, "shard", shards, "key", "part", parts)
        .cogroup(dealt(weighed, "part", parts, "query", "shard", shards))
        .applyInArrow(_search(k, n_docs, all_terms), f"query bigint, doc_id {id_type}, score bigint")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.drop("text"), "query").select("item_id", "rank", "doc_id", "score")
