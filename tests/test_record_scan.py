"""Scanning raw dump files for page blocks."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest

from wikirank.sources.records import read_tagged_records


def _pages(n: int) -> list[str]:
    return [
        f"  <page>\n    <title>Page {i}</title>\n    <text>line one é\nline [[Page {i + 1}]] two</text>\n  </page>"
        for i in range(n)
    ]


def _write(folder: str, name: str, text: str, opener=open) -> None:
    os.makedirs(folder, exist_ok=True)
    with opener(os.path.join(folder, name), "wt", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture(scope="module")
def dump_text() -> str:
    return "<mediawiki>\n" + "\n".join(_pages(500)) + "\n</mediawiki>\n"


@pytest.mark.parametrize("split_bytes", [257, 1001, None])
def test_each_block_once_for_any_split(spark, tmp_path, dump_text, split_bytes):
    folder = str(tmp_path / "plain")
    _write(folder, "wiki.xml", dump_text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        rows = read_tagged_records(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = [p.strip() for p in _pages(500)]
    assert sorted(r.xml for r in rows) == sorted(expected)
    assert {r.dump_name for r in rows} == {"wiki.xml"}


@pytest.mark.parametrize("ext,opener", [("gz", gzip.open), ("bz2", bz2.open)])
def test_compressed_files(spark, tmp_path, dump_text, ext, opener):
    folder = str(tmp_path / ext)
    _write(folder, f"wiki.xml.{ext}", dump_text, opener)
    rows = read_tagged_records(spark, folder).collect()
    assert len(rows) == 500
    assert {r.dump_name for r in rows} == {"wiki.xml"}


def test_malformed_blocks(spark, tmp_path):
    text = (
        "<mediawiki>\n"
        "<page><title>A</title></page>\n"
        '<page id="1"><title>Attr</title></page>\n'
        "<page><title>Unclosed</title>\n"
        "<page><title>B</title></page>\n"
        "<<page><title>C</title></page>\n"
        "junk between\n"
        "<page><title>Cut</title><text>no end"
    )
    folder = str(tmp_path / "bad")
    _write(folder, "bad.xml", text)
    got = sorted(r.xml for r in read_tagged_records(spark, folder).collect())
    assert got == sorted(
        ["<page><title>A</title></page>", "<page><title>B</title></page>", "<page><title>C</title></page>"]
    )


@pytest.mark.parametrize("split_bytes", [64, 1 << 20])
def test_files_that_begin_inside_a_block(spark, tmp_path, split_bytes):
    folder = str(tmp_path / "inside")
    for i in range(4):
        _write(folder, f"part{i}.xml", f"<title>Fragment</title></page>\n<page><title>A{i}</title></page>\n<page><title>B{i}</title></page>")
    _write(folder, "whole.xml", "<page><title>First</title></page><page><title>Second</title></page>")
    _write(folder, "none.xml", "<title>Only a fragment</title></page>")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        got = sorted(r.xml for r in read_tagged_records(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    titles = ["First", "Second"] + [f"{x}{i}" for i in range(4) for x in "AB"]
    assert got == sorted(f"<page><title>{t}</title></page>" for t in titles)
