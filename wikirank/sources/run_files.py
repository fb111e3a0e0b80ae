"""Lines left in the scratch folders of earlier, stopped ranking runs.

A run's scratch folder holds ``tmp/red`` (in-link lists), ``tmp/iter0`` (out-link
lists), ``tmp/count`` (the page count line) and ``tmp/iter<k>`` (rank state after round
k). A folder is finished when it holds ``_SUCCESS``; output under a ``_temporary``
segment belongs to a task that never committed. Only committed lines may be read.

Input is a table of lines: ``line_id, run_id, path, line_no, line, written_at`` (a
file without lines has one row with null ``line``). The same columns come from
:func:`read_run_folders` for folders on a file system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import layouts as L

SUCCESS = "_SUCCESS"


def _has_temporary(path: Column) -> Column:
    return F.concat(F.lit("/"), path, F.lit("/")).contains("/_temporary/")


def classify(run_files: DataFrame) -> DataFrame:
    """Adds ``folder``, ``file``, ``uncommitted_path``, ``kind`` (red, iter0, count, state
    or other) and ``iteration`` (k of ``tmp/iter<k>``)."""
    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    it = F.regexp_extract(folder, r"^tmp/iter([0-9]+)$", 1)
    kind = (
        F.when(folder == "tmp/red", "red")
        .when(folder == "tmp/iter0", "iter0")
        .when(folder == "tmp/count", "count")
        .when((it != "") & (it.try_cast("int") >= 1), "state")
        .otherwise("other")
    )
    return run_files.select(
        "*",
        folder.alias("folder"),
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file"),
        _has_temporary(F.col("path")).alias("uncommitted_path"),
        kind.alias("kind"),
        F.when(it != "", it.try_cast("int")).alias("iteration"),
    )


def finished_folders(classified: DataFrame) -> DataFrame:
    """``run_id, folder, kind, iteration`` of folders holding a committed ``_SUCCESS``."""
    return (
        classified.where((F.col("file") == SUCCESS) & ~F.col("uncommitted_path"))
        .select("run_id", "folder", "kind", "iteration")
        .distinct()
    )


def committed_lines(run_files: DataFrame) -> DataFrame:
    """Lines a restart may read: in a part file of a finished folder, outside
    ``_temporary``. Columns of :func:`classify`."""
    c = classify(run_files)
    done = finished_folders(c).select("run_id", "folder")
    return (
        c.where(F.col("line").isNotNull() & ~F.col("uncommitted_path") & F.col("file").startswith("part-"))
        .join(done, ["run_id", "folder"], "left_semi")
    )


def link_lists(committed: DataFrame) -> DataFrame:
    """``run_id, direction, title, is_red, links`` of stored in-link ('in', ``tmp/red``)
    and out-link ('out', ``tmp/iter0``) lines; the bare ``redLinks`` line is skipped."""
    red = committed.where(F.col("kind") == "red")
    t, is_red, links = L.parse_inlink_line(F.col("line"))
    inn = red.select("run_id", F.lit("in").alias("direction"), t.alias("title"), is_red.alias("is_red"), links.alias("links")).where(
        F.col("title").isNotNull()
    )
    out = committed.where(F.col("kind") == "iter0")
    t2, links2 = L.parse_outlink_line(F.col("line"))
    outs = out.select(
        "run_id", F.lit("out").alias("direction"), t2.alias("title"), F.lit(None).cast("boolean").alias("is_red"), links2.alias("links")
    )
    return inn.unionByName(outs)


def rank_state(committed: DataFrame) -> DataFrame:
    """``run_id, iteration, title, rank, outlinks`` of stored rank state lines; outlinks
    is an empty list for ``title⇥rank⇥`` and null for ``title⇥rank``."""
    s = committed.where(F.col("kind") == "state")
    t, rank, outlinks = L.parse_rank_state_line(F.col("line"))
    return s.select("run_id", F.col("iteration").cast("int").alias("iteration"), t.alias("title"), rank.alias("rank"), outlinks.alias("outlinks"))


def page_counts(committed: DataFrame) -> DataFrame:
    """``run_id, n`` from committed count lines ``N = <n>⇥``."""
    c = committed.where(F.col("kind") == "count").select("run_id", L.parse_count_line(F.col("line")).alias("n"))
    return c.where(F.col("n").isNotNull()).groupBy("run_id").agg(F.max("n").alias("n"))


def _list_files(spark: SparkSession, root: str) -> list[str]:
    """Every file below ``root``, hidden names included (Spark's readers skip names that
    start with ``_``, which is where the commit markers and uncommitted output live)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        out.append(str(it.next().getPath().toString()))
    return out


def read_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file under ``root/<run_id>/...`` in the shape of the run-files
    table. Files are found by listing (names only); their lines are read by Spark."""
    files = _list_files(spark, root)
    base = files[0][: files[0].index(root.rstrip("/").split(":", 1)[-1])] if files else ""
    prefix = f"{base}{root.rstrip('/').split(':', 1)[-1]}/" if files else ""

    def rel(path: str) -> tuple[str, str]:
        run, _, inner = path[len(prefix):].partition("/")
        return run, inner

    markers = [rel(f) for f in files if f.rsplit("/", 1)[-1] == SUCCESS]
    marker_rows = spark.createDataFrame(
        [(run, inner, None, None) for run, inner in markers],
        "run_id string, path string, line_no int, line string",
    )
    data = [f for f in files if f.rsplit("/", 1)[-1] != SUCCESS]
    if data:
        text = spark.read.text(data).select(F.col("_metadata.file_path").alias("_p"), F.col("value").alias("line"))
        inner = F.substring(F.col("_p"), len(prefix) + 1, 1 << 30)
        body = text.select(
            F.substring_index(inner, "/", 1).alias("run_id"),
            F.regexp_extract(inner, r"^[^/]*/(.*)$", 1).alias("path"),
            F.lit(None).cast("int").alias("line_no"),
            "line",
        )
        marker_rows = marker_rows.unionByName(body)
    return marker_rows.withColumn("line_id", F.monotonically_increasing_id())
