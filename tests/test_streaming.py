"""Streams fed file by file, with repeated, late and out-of-order blocks and a restart,
must end with the batch result over all rows."""

from __future__ import annotations

import pytest

from compare import diff, rows_of
from wikirank.operators import graph as G
from wikirank.operators import parse as P
from wikirank.plans import corpus as C
from wikirank.streaming import refresh as ST

SCHEMA = "record_id bigint, dump_name string, byte_offset bigint, xml string, loaded_at timestamp"


def _block(title, body, ts):
    return (
        f"<page><title>{title}</title><revision><id>{abs(hash(title)) % 1000}</id>"
        f"<timestamp>{ts}</timestamp></revision><text>{body}</text></page>"
    )


def _rows():
    # made-up dump blocks; "Late" arrives last although its revision is oldest
    blocks = [
        (1, _block("A", "[[B]] [[Late]] [[Missing]]", "2026-01-02T10:00:00Z")),
        (2, _block("B", "[[A]] [[Late]]", "2026-01-03T10:00:00Z")),
        (3, _block("C", "[[A]] [[B]] [[Missing]]", "2026-01-03T23:59:59Z")),
        (4, "<page><title>Cut</title><text>[[A]]"),
        (5, _block("Late", "[[A]]", "2026-01-01T00:00:00Z")),
    ]
    return [(rid, "d.xml", rid * 10, xml, None) for rid, xml in blocks]


def _drop_files(spark, folder, batches):
    rows = _rows()
    for i, ids in enumerate(batches):
        part = [r for r in rows if r[0] in ids]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{i:03d}")


@pytest.fixture()
def fed(spark, tmp_path):
    folder = str(tmp_path)
    # arrival: block 1, then 2 with a repeat of 1, then 4 and 3, then the late block 5 and 2 again
    _drop_files(spark, folder, [[1], [2, 1], [4, 3], [5, 2]])
    return folder


def _stream(spark, folder):
    return (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(f"{folder}/in")
    )


def _whole(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def test_parse_pages_stream(spark, fed):
    got = ST.stream_parse_pages(_stream(spark, fed), f"{fed}/out")
    a, b = diff(rows_of(got), rows_of(P.parse_pages(_whole(spark))))
    assert not a and not b
    quarantined = spark.read.parquet(f"{fed}/out/quarantine").select("record_id", "reason").distinct().collect()
    assert [(r.record_id, r.reason) for r in quarantined] == [(4, "cut_off")]


def test_outlink_graph_stream_turns_red_links_into_edges(spark, fed):
    got = {r.title: list(r.outlinks) for r in ST.stream_outlink_graph(_stream(spark, fed), f"{fed}/out").collect()}
    assert got["A"] == ["B", "Late"]
    want = {r.title: list(r.outlinks) for r in G.outlink_graph(G.build_graph(_whole(spark))).collect()}
    assert got == want


def test_wanted_pages_and_count_streams(spark, fed):
    wanted = ST.stream_wanted_pages(_stream(spark, fed), f"{fed}/w")
    assert [(r.title, r.referring_pages, r.referring_records) for r in wanted.collect()] == [("Missing", 2, 2)]
    count = ST.stream_page_count(_stream(spark, fed), f"{fed}/c").first()
    assert (count.titles, count.n) == (4, 4)


def test_revisions_per_day_keeps_late_rows(spark, fed):
    got = sorted((str(r.day), r.records, r.titles) for r in ST.stream_revisions_per_day(_stream(spark, fed), f"{fed}/d").collect())
    assert got == [("2026-01-01", 1, 1), ("2026-01-02", 1, 1), ("2026-01-03", 2, 2)]


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    folder = str(tmp_path)
    _drop_files(spark, folder, [[1], [2, 1]])
    ST.stream_parse_pages(_stream(spark, folder), f"{folder}/out")
    _drop_files_more = [[4, 3], [5, 2]]
    rows = _rows()
    for i, ids in enumerate(_drop_files_more, start=2):
        spark.createDataFrame([r for r in rows if r[0] in ids], SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{i:03d}")
    got = ST.stream_parse_pages(_stream(spark, folder), f"{folder}/out")
    a, b = diff(rows_of(got), rows_of(P.parse_pages(_whole(spark))))
    assert not a and not b


def test_rank_refresh_stream_equals_batch(spark, fed):
    got = ST.stream_rank_refresh(_stream(spark, fed), f"{fed}/r")
    want = C.rank_corpus(_whole(spark), f"{fed}/batch", factor=0.5)
    got_low = C.rank_corpus(_whole(spark), f"{fed}/batch2")
    a, b = diff(rows_of(got), rows_of(got_low))
    assert not a and not b
    assert want.count() >= 1


def test_stream_reads_a_table_stored_as_one_file_or_as_a_folder(spark, tmp_path):
    folder = str(tmp_path)
    _whole(spark).coalesce(1).write.parquet(f"{folder}/many/page_records.parquet")
    (tmp_path / "one").mkdir()
    (part,) = (tmp_path / "many/page_records.parquet").glob("part-*.parquet")
    (tmp_path / "one/page_records.parquet").write_bytes(part.read_bytes())
    for form in ("many", "one"):
        got = ST.stream_page_count(ST.record_stream(spark, f"{folder}/{form}"), f"{folder}/{form}-out").first()
        assert (got.titles, got.n) == (4, 4), form


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory):
    """A table of nine files, with a block repeated in the last one."""
    folder = str(tmp_path_factory.mktemp("backlog"))
    for ids in ([1], [2], [3], [4], [5], [1], [2], [3], [5, 1]):
        part = spark.createDataFrame([r for r in _rows() if r[0] in ids], SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/page_records.parquet")
    return folder


@pytest.mark.parametrize(
    "job, table",
    [
        (ST.stream_parse_pages, "pages"),
        (ST.stream_rank_refresh, "results"),
        (ST.stream_outlink_graph, "lists"),
        (ST.stream_wanted_pages, "wanted"),
        (ST.stream_page_count, "results"),
        (ST.stream_revisions_per_day, "days"),
    ],
)
def test_a_backlog_of_many_files_takes_few_batches(spark, backlog, tmp_path, job, table):
    """Each batch looks at what is stored, so one batch per file would cost the square of the files."""
    got = rows_of(job(ST.record_stream(spark, backlog), f"{tmp_path}/many"))
    batches = list((tmp_path / f"many/{table}").glob("batch_id=*"))
    assert 1 < len(batches) <= ST.BACKLOG_BATCHES
    _whole(spark).coalesce(1).write.parquet(f"{tmp_path}/page_records.parquet")
    a, b = diff(got, rows_of(job(ST.record_stream(spark, str(tmp_path)), f"{tmp_path}/one")))
    assert not a and not b


def _batch_rows(spark, path, *cols):
    """Rows of the table at ``path``, by batch."""
    found: dict[int, list[tuple]] = {}
    for row in spark.read.parquet(path).select("batch_id", *cols).collect():
        found.setdefault(row[0], []).append(tuple(row)[1:])
    return {batch: sorted(rows) for batch, rows in found.items()}


def test_a_list_is_not_written_again_for_a_title_that_was_known(spark, fed):
    """Made-up blocks: "C" and "Late" arrive after "A" and "B", which are known by then."""
    ST.stream_outlink_graph(_stream(spark, fed), f"{fed}/out")
    got = _batch_rows(spark, f"{fed}/out/lists", "title", "outlinks")
    assert got[0] == [("A", [])]
    assert got[1] == [("A", ["B"]), ("B", ["A"])]
    assert [(t, sorted(links)) for t, links in got[2]] == [("C", ["A", "B"])]
    assert got[3] == [("A", ["Late"]), ("B", ["Late"]), ("Late", ["A"])]


def test_links_to_known_titles_are_not_counted_again(spark, fed):
    """Only red targets of a batch's links, and titles it brings first, are written."""
    ST.stream_wanted_pages(_stream(spark, fed), f"{fed}/w")
    got = _batch_rows(spark, f"{fed}/w/wanted", "title", "referring_pages", "is_red")
    assert got[1] == [("B", 0, False), ("Late", 2, True)]
    assert got[2] == [("C", 0, False), ("Missing", 2, True)]
    assert got[3] == [("Late", 0, False)]


def test_a_refresh_adds_to_the_lists_and_publishes_them_whole(spark, fed, tmp_path):
    """Each batch stores only the links it brings or mends, as titles and as their numbers; what it
    publishes covers everything seen."""
    ST.stream_rank_refresh(_stream(spark, fed), f"{fed}/r")
    names = {r.id: r.title for r in spark.read.parquet(f"{fed}/r/titles").collect()}
    assert sorted(names.values()) == ["A", "B", "C", "Late"]
    got = _batch_rows(spark, f"{fed}/r/lists", "title", "id", "outlinks", "targets")
    assert {b: [(t, sorted(links)) for t, _, links, _ in rows] for b, rows in got.items()} == {
        0: [("A", [])],
        1: [("A", ["B"]), ("B", ["A"])],
        2: [("C", ["A", "B"])],
        3: [("A", ["Late"]), ("B", ["Late"]), ("Late", ["A"])],
    }
    for title, number, links, targets in (row for rows in got.values() for row in rows):
        assert names[number] == title and sorted(names[t] for t in targets) == sorted(links)

    def published(batch):
        parts = sorted((tmp_path / f"r/published/batch_id={batch}").glob("attempt-*/outlinks/part-*"))
        return [line for part in parts for line in part.read_text().splitlines()]

    assert published(1) == ["A\t B", "B\t A"]
    assert published(3) == ["A\t B\tLate", "B\t A\tLate", "C\t A\tB", "Late\t A"]
