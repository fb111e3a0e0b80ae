"""Ranked search, language identification and hard negatives."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from texts import LOWER, PLAIN_WORDS, documents, edited, pairs_of, passage, same_rows
from wikirank.llm import hard_negatives as H
from wikirank.llm import jobs
from wikirank.llm.language import automaton, build_languages, fit_languages, predict_language
from wikirank.llm.search import search

QUERIES = "item_id bigint, text string, rank string"


def ranked(docs, queries, k: int) -> list[tuple]:
    """Every document scored for every query, word by word."""
    bags = [(i, Counter(PLAIN_WORDS.findall((t or "").translate(LOWER)))) for i, t in docs]
    bags = [(i, bag, sum(bag.values())) for i, bag in bags if bag]
    n_docs, all_terms = len(bags), sum(n for *_, n in bags)
    df = Counter(term for _, bag, _ in bags for term in bag)
    out = []
    for item, text in queries:
        scored = []
        for i, bag, n in bags:
            m = 75 + 25 * n * n_docs // all_terms
            terms = [t for t in PLAIN_WORDS.findall((text or "").translate(LOWER)) if t in bag]
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms)
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        out += [(item, r + 1, i if known else None, -s) for r, (s, known, i) in enumerate(sorted(scored)[:k])]
    return out


@pytest.mark.parametrize("k", [1, 3, 100])
def test_search_equals_scoring_every_document(spark, k):
    draw = random.Random(k)
    common = ["the", "of", "and", "to", "in"]
    rare = passage(3, 40).split()
    docs = documents(spark).select("doc_id", "text")
    more = [(1000 + i, " ".join(draw.choices(common, k=draw.randint(1, 60)) + draw.choices(rare, k=draw.randint(0, 4)))) for i in range(300)]
    docs = docs.unionByName(spark.createDataFrame(more, "doc_id bigint, text string")).withColumn("item_id", F.lit("x"))
    asked = [(i, " ".join(draw.choices(common, k=4) + draw.choices(rare, k=6)), "r") for i in range(8)]
    asked += [(20, None, "r"), (21, "", "r"), (22, "nowhere", "r"), (23, "The THE the", "r"), (24, passage(1, 120), "r"), (24, passage(1, 120), "r"), (None, "two words", "r")]
    got = search(docs, spark.createDataFrame(asked, QUERIES), k).collect()
    same_rows(got, ranked(pairs_of(docs), dict.fromkeys((i, t) for i, t, _ in asked), k))


def test_search_over_nothing(spark):
    docs, items = documents(spark), spark.createDataFrame([(1, "word", "r")], QUERIES)
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []


def test_automaton_knows_exactly_the_pieces_of_its_text():
    draw = random.Random(5)
    for _ in range(20):
        text = bytes(draw.choices(b"abc", k=40))
        states = automaton(text)
        for _ in range(200):
            piece, state = bytes(draw.choices(b"abc", k=draw.randint(1, 8))), 0
            for byte in piece:
                state = states[state].get(byte)
                if state is None:
                    break
            assert (state is not None) == (piece in text)


def test_phrases_are_the_longest_pieces_of_the_sample():
    samples = {"x": passage(1, 60), "y": passage(2, 60)}
    model = build_languages(samples)
    texts = [passage(3, 20), passage(1, 15), "ñ ß"]
    got = model.phrases(pa.array(texts)) / model.weights
    for text, counts in zip(texts, got.tolist(), strict=True):
        for name, count in zip(model.names, counts, strict=True):
            known, left, phrases = f" {samples[name]}".encode(), f" {text}".encode(), 0
            while left:
                size = next((i for i in range(len(left), 0, -1) if left[:i] in known), 1)
                left, phrases = left[size:], phrases + 1
            assert round(count) == phrases, (text, name)


def _alphabet_text(seed: int, letters: str, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "aeioulmnr", "bb": "aeiustkpz", "cc": "äöüestrnd"}
    rows = [(i, _alphabet_text(i, letters[name], 40), name, "en") for i, name in enumerate(list(letters) * 20)]
    odd = [(900, None, "aa", "x"), (901, "12 ?!", "aa", "x"), (902, "", "bb", "x"), (903, _alphabet_text(7, letters["cc"], 5000), None, "x"), (None, "Übung", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, lang_pred string").repartition(4)
    model = fit_languages(docs, F.col("doc_id") % 4 != 1)
    got = {r.doc_id: r.p for r in docs.select("doc_id", predict_language("text", model).alias("p")).collect()}
    assert [got[i].lang_pred for i, *_ in rows] == [name for *_, name, _ in rows]
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "cc"]
    assert all(0 <= p.score <= 1 for p in got.values())
    nothing = fit_languages(docs, F.lit(False))
    assert {r.p.lang_pred for r in docs.select(predict_language("text", nothing).alias("p")).collect()} == {"und"}
    assert docs.limit(0).select(predict_language("text", model)).collect() == []


def test_languages_learned_from_the_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = jobs.languages(spark, root).where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


@pytest.mark.parametrize("dims", [3, 64, 100])
def test_intervals_hold_every_score(dims):
    draw = np.random.default_rng(dims)
    vectors = np.concatenate([draw.integers(-256, 256, (200, dims)), np.zeros((1, dims), int), np.full((2, dims), 255)])
    codes, parts, rest = H.encode(vectors)
    table = pa.table({"id": np.arange(len(vectors)), "label": np.zeros(len(vectors), int), "vector": list(vectors), "codes": list(codes.view(np.int64).reshape(len(vectors), -1)), "parts": list(parts), "rest": rest})
    block = H.Rows(table)
    for anchor in vectors[::10]:
        low, high = block.intervals(anchor)
        scores = vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        assert (high - low).mean() <= 0.5 * np.linalg.norm(anchor) * np.linalg.norm(vectors, axis=1).mean() + 1e-6


def negatives(rows, positives: int, k: int) -> list[tuple]:
    """Every row scored for every anchor."""
    known = {}
    for i, vector, label, *_ in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        known[i] = min(known.get(i, row), row)
    out = []
    for a, (label, vector) in known.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for i, (other, v) in known.items() if i != a and len(v) == len(vector))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(n, j) for n, j, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p][:k]
            out += [(a, i, r + 1, j, -p, -n) for r, (n, j) in enumerate(fits)]
    return out


def test_hard_negatives_equal_scoring_every_row(spark):
    draw = random.Random(11)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(8)], i % 3, 0) for i in range(400)]
    rows += [(500 + i, [0.5] * 8, i % 2, 0) for i in range(60)] + [(i, rows[i][1], rows[i][2], 1) for i in range(0, 60, 10)]
    rows += [(600, None, 1, 0), (610, [], 1, 0), (620, [0.1, None] * 4, 1, 0), (630, [math.nan] * 8, 1, 0), (640, [math.inf] * 8, 1, 0), (650, [0.2] * 8, None, 0), (None, [0.2] * 8, 1, 0), (660, [0.2] * 5, 1, 0), (670, [-0.2] * 8, 9, 0), (0, [0.1] * 8, 0, 2)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, rank int").repartition(3)
    single = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    got = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    same_rows(got, negatives(single, 3, 4))
    assert len(got) > 100
    assert H.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
