"""The runnable jobs and the whole preparation, on small made-up tables in a folder."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from texts import BLANK_WORDS, documents, pairs_of, passage
from wikirank.llm import jobs

ABUSE = "you stupid worthless idiot shut up"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Documents 1000 and up are labelled; every third of them is abuse made up for the test."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labelled = [(i, f"{passage(i, 30)} {ABUSE if i % 3 == 0 else 'see you soon'}", "en" if i % 2 else "fr", f"s{i % 4}") for i in range(1000, 1240)]
    more = spark.createDataFrame(labelled, "doc_id bigint, text string, lang string, source string")
    docs = documents(spark).unionByName(more, allowMissingColumns=True)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 == 0), int(i % 3 != 0)) for i, *_ in labelled]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, passage(2, 45)), (2, " ".join(passage(100, 60).split()[10:22])), (3, None)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(("job", "least", "parts", "part"), [(jobs.toxicity_scores, 0.5, 5, 0), (jobs.quality_scores, 0.3, 5, 0), (jobs.languages, None, 3, 1)])
def test_held_out_rows_and_predictions(spark, root, job, least, parts, part):
    rows = job(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    for r in rows:
        held_out = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % parts == part
        assert r["held_out"] == held_out and 0 <= r["score"] <= 1
        assert least is None or r["predicted"] == int(r["score"] >= least)


def test_benchmark_overlap(spark, root):
    rows = {r["doc_id"]: r for r in jobs.benchmark_overlap(spark, root).collect()}
    assert rows[40]["n_items"] == 1 and rows[40]["n_hit"] == 45 and rows[40]["items_sha256"] == hashlib.sha256(b"1").hexdigest()
    assert rows[0]["n_hit"] == 12 and rows[0]["items_sha256"] == hashlib.sha256(b"2").hexdigest()
    assert rows[1]["items_sha256"] == hashlib.sha256(b"").hexdigest()
    assert all(r["contaminated"] == (r["n_hit"] > 0) for r in rows.values())


def test_source_mix_is_near_its_targets_and_repeatable(spark, root):
    rows = jobs.source_mix(spark, root).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, jobs.source_mix(spark, root).collect()))
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        key = (r["source_size"], r["target"])
        taken[key] += r["taken"]
        largest[key] = max(largest[key], r["size"])
        assert 0 <= r["taken"] <= 2 * r["size"]
    # Whole documents are taken, so a source can miss its target by about its largest ones.
    assert all(abs(n - key[1]) <= 0.1 * key[1] + 2 * largest[key] for key, n in taken.items())


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.exact_copies, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]),
        (jobs.repeated_passages, ["doc_id", "n_words", "n_removed", "kept_sha256"]),
        (jobs.license_notices, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]),
        (jobs.document_secrets, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
        (jobs.near_copy_groups, ["doc_id", "n_shingles", "component_id", "n_links"]),
    ],
)
def test_one_row_for_every_document(spark, root, job, columns):
    found = job(spark, root)
    ids = Counter(r["doc_id"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect())
    assert set(columns) <= set(found.columns) and Counter(r["doc_id"] for r in found.select("doc_id").collect()) == ids


def test_pipeline(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root)
    assert out.columns == docs.columns
    kept, texts = pairs_of(out), dict(pairs_of(docs))
    assert set(kept) <= set(pairs_of(docs))
    ids = {i for i, _ in kept}
    assert not any(ABUSE in (t or "") for _, t in kept)
    # One at most of each group of copies, and none with a benchmark passage. Document 31 is no copy:
    # its letters outside A-Z stay upper case.
    assert len(ids & {20, 21, 22, 23, 24, 25, 30, 32}) <= 1 and not ids & {0, 40, 41, 42, 43}
    assert all(n <= 2 for n in Counter(kept).values())
    words = lambda found: sum(len(BLANK_WORDS.findall(texts.get(i) or "")) for i in found)
    assert words(i for i, _ in kept) > 0.8 * words(i for i in texts if i and i >= 1000 and i % 3)
