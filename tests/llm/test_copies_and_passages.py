"""De-duplication and decontamination against direct evaluation in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from texts import BLANK_WORDS, LOWER, PLAIN_WORDS, documents, edited, pairs_of, passage, same_rows
from wikirank.llm import near_copies, repeats
from wikirank.llm.decontaminate import drop_contaminated, find_benchmark_words
from wikirank.llm.exact_copies import count_copies, drop_exact_copies
from wikirank.llm.near_copies import drop_near_copies, group_near_copies
from wikirank.llm.repeats import remove_repeats


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


def test_exact_copies(docs):
    groups = defaultdict(list)
    for i, t in pairs_of(docs):
        groups[(t or "").translate(LOWER)].append(i)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keep, len(ids), digest) for i in ids]
    got = count_copies(docs)
    same_rows(got.select("doc_id", "keep_id", "group_size", "text_sha256").collect(), want)
    assert got.where("kept").count() == len(groups) == got.where("kept and doc_id <=> keep_id").count()
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_one_text_over_many_partitions(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, concat('t', id), 'Same text') text").repartition(7)
    got = count_copies(rows).where("group_size > 1").groupBy("keep_id", "group_size").agg({"kept": "count", "doc_id": "max"}).collect()
    assert [tuple(r) for r in got] == [(2999, 2000, 2000, 2999)]
    assert count_copies(rows).where("kept").count() == 1001


def _groups(rows, n, percent):
    sets = []
    for i, t in rows:
        w = BLANK_WORDS.findall((t or "").translate(LOWER))
        sets.append((i, {tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b in range(a):
            y = sets[b][1]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((sets[k][0] for k in range(len(sets)) if group[k] == g and sets[k][0] is not None), default=None) for g in group}
    return [(i, len(s), least[g] if s else i) for (i, s), g in zip(sets, group, strict=True)], len(set(group))


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_near_copies(docs, n, percent):
    want, groups = _groups(pairs_of(docs), n, percent)
    same_rows(group_near_copies(docs, n=n, percent=percent).select("doc_id", "n_shingles", "component_id").collect(), want)
    left = drop_near_copies(docs, n=n, percent=percent)
    assert left.columns == docs.columns and left.count() == groups


def test_every_link_is_counted(spark, docs, monkeypatch):
    # Cuts the large group into several blocks.
    monkeypatch.setattr(near_copies, "BLOCK", 2000)
    more = [(1000 + i, edited(passage(1, 120), 40 + i, i)) for i in range(20)]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id bigint, text string"))
    sets = {}
    for _, t in pairs_of(rows):
        w = BLANK_WORDS.findall((t or "").translate(LOWER))
        sets[t] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    links = {t: sum(u != t and bool(x) and 100 * len(x & y) >= 85 * len(x | y) for u, y in sets.items()) for t, x in sets.items()}
    got = group_near_copies(rows, n=4, percent=85, count_links=True).select("doc_id", "n_links").collect()
    same_rows(got, [(i, links[t]) for i, t in pairs_of(rows)])
    assert 1 < max(links.values()) and len(set(links.values())) > 4


def test_benchmark_words(spark, docs):
    items = [(1, passage(2, 45)), (2, " ".join(passage(100, 60).split()[10:22])), (2, "Two words"), (None, passage(103, 20)), (3, None), (4, ""), (5, "word word word")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    windows = defaultdict(set)
    for i, t in items:
        w = PLAIN_WORDS.findall((t or "").translate(LOWER))
        for j in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[j : j + 10])].add(i)
    want = []
    for i, t in pairs_of(docs):
        w, hit, found = PLAIN_WORDS.findall((t or "").translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit |= set(range(j, j + n))
                    found |= windows[tuple(w[j : j + n])]
        want.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    same_rows(find_benchmark_words(docs, bench).select("doc_id", "n_words", "n_hit", "items").collect(), want)
    assert sum(x[2] > 0 for x in want) > 5
    left = drop_contaminated(docs, bench)
    assert left.columns == docs.columns and left.count() == sum(x[2] == 0 for x in want)


def test_short_benchmark_items_leave_clean_texts(spark):
    long = passage(5, 12)
    bench = spark.createDataFrame([(1, "Paris"), (2, long)], "item_id int, text string")
    rows = [(1, f"Paris {passage(6, 30)}"), (2, "paris!"), (3, f"{passage(7, 30)} {long}"), (4, passage(8, 30))]
    left = drop_contaminated(spark.createDataFrame(rows, "doc_id int, text string"), bench)
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 4]


def test_repeated_passages(docs):
    rows = [(i, BLANK_WORDS.findall(t or "")) for i, t in pairs_of(docs)]
    counts = Counter(tuple(w[j : j + 35]) for _, w in rows for j in range(len(w) - 34))
    want = []
    for i, w in rows:
        gone = {k for j in range(len(w) - 34) if counts[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    same_rows(remove_repeats(docs).select("doc_id", "n_words", "n_removed", "text").collect(), want)


def test_windows_need_both_hashes_equal(monkeypatch):
    def weak(self, k):
        at, runs = plain(self, k)
        return at, runs % np.uint64(64) if k == 35 else runs

    # Most windows now share their first hash with others; only the second tells them apart.
    rows = pa.RecordBatch.from_pylist([{"text": passage(i % 90, 60), "key": i, "places": [0, 1, 2]} for i in range(100)])
    plain = repeats.Words.runs
    monkeypatch.setattr(repeats.Words, "runs", weak)
    sent = list(repeats._sender(repeats._window_runs(35), 4, repeats.WINDOW_WIDTH)(iter([rows.slice(0, 50), rows.slice(50)])))
    got = pa.Table.from_batches(repeats._receiver(repeats.WINDOW_WIDTH)(iter(sent)))
    assert set(got.column("key").to_pylist()) == {*range(10), *range(90, 100)}


def test_empty_tables(spark, docs):
    none, bench = docs.limit(0), spark.createDataFrame([], "item_id int, text string")
    for out in (count_copies(none), group_near_copies(none), remove_repeats(none), find_benchmark_words(none, bench)):
        assert out.count() == 0
    assert drop_contaminated(docs, bench).count() == docs.count()
