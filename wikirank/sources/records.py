"""Sources of dump records.

* :func:`read_page_records` - a table of raw ``<page>`` blocks as a dump loader stores
  them (``record_id, dump_name, byte_offset, xml, loaded_at``).
* :func:`read_tagged_records` - raw dump files (plain, gzip or bzip2), scanned for blocks
  between a start and an end tag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..functions.text import PAGE_END, PAGE_START

PAGE_RECORDS_SCHEMA = (
    "record_id bigint, dump_name string, byte_offset bigint, xml string, loaded_at timestamp"
)


def read_page_records(spark: SparkSession, path: str) -> DataFrame:
    """The loader's table of raw blocks (Parquet). Parsing runs on the scan's own splits;
    repeated copies of a block are collapsed later by a map-side partial aggregate, so a
    block stored many times never lands in one task."""
    return spark.read.parquet(path)


@F.arrow_udf(BooleanType())
def _follows_start_tag(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Which pieces hold a whole block: those with an end tag, but for the first piece of each
    file, which no start tag precedes. Takes each piece's file, the position of its split in
    the file, and whether it holds an end tag; a task sees its splits' pieces in file order."""
    last = None
    for files, positions, whole in batches:
        if not len(files):
            yield whole
            continue
        file = files.dictionary_encode().indices.to_numpy()
        position = positions.to_numpy()
        new_split = np.ones(len(file), bool)
        new_split[1:] = (file[1:] != file[:-1]) | (position[1:] != position[:-1])
        new_split[0] = (files[0].as_py(), position[0]) != last
        last = files[-1].as_py(), position[-1]
        yield pa.array(whole.to_numpy(zero_copy_only=False) & ~(new_split & (position == 0)))


def read_tagged_records(
    spark: SparkSession,
    path: str,
    start: str = PAGE_START,
    end: str = PAGE_END,
) -> DataFrame:
    """One row per complete block in the files under ``path``: ``dump_name, xml``.

    The text reader splits the files at every start tag, so each piece begins right
    after a start tag and a block lies wholly inside the piece it starts. A piece with
    an end tag yields ``start + text up to the first end tag + end``; a piece without one
    (an unclosed block followed by another start, or a cut-off last block) yields
    nothing, nor does text after an end tag. Input splits follow the same rule, so every
    complete block comes back once for any split size, and compressed files (``.gz``,
    ``.bz2``) are decoded by the reader. A file that begins inside a block yields nothing
    for that leading fragment. ``dump_name`` is the file's name, or the
    value of a ``dump_name=<name>`` folder when the files are laid out by dump.
    """
    pieces = spark.read.option("lineSep", start).text(path)
    if "dump_name" in pieces.columns:
        name = F.col("dump_name").cast("string")
    else:
        name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.gz|\.bz2)?$", 1)
    # Non-deterministic, so that no later filter moves below it and hides a file's first piece.
    whole = _follows_start_tag.asNondeterministic()(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.instr(F.col("value"), end) > 0
    )
    return pieces.where(whole).select(
        name.alias("dump_name"),
        F.concat(F.lit(start), F.substring_index(F.col("value"), end, 1), F.lit(end)).alias("xml"),
    )
