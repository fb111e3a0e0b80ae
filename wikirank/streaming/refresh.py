"""Continuous jobs over dump records as a loader delivers them.

The source is a Structured Streaming file source over the loader's table; each
micro-batch goes through ``foreachBatch``:

1. its records are parsed and appended to a batch-keyed table (``batch_id=<id>``).
   A batch that is replayed after a restart finds its committed folder and writes
   nothing again; readers de-duplicate by ``record_id``, so repeated or late copies of
   a block, in any batch, count once;
2. the job's result is brought up to date over everything seen so far. A link is
   looked up once, when it arrives; links that are red then are kept, and the titles a later
   batch brings turn theirs into edges. Targets are added to out-link lists, counts of red
   targets and days are renewed for the keys a batch touches and upserted (read back as the
   newest row per key), so late revisions land in their day; the rankings are recomputed over
   everything and published as a new version (``results/batch_id=<id>``).

A batch has to look at what is stored already, so a waiting backlog is taken in a bounded number of
batches: the whole work then grows with the backlog, not with its square.

Progress is checkpointed by Spark (``_checkpoint``), so a restarted stream resumes
after the last committed batch. ``availableNow`` processes what is there and stops;
any other trigger keeps the job running.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.order import number_rows
from ..operators import parse as P
from ..operators import quality as Q
from ..operators import rank as R
from ..plans import corpus as C
from ..sources.records import PAGE_RECORDS_SCHEMA
from ..storage import committed_children, file_count, join_side, materialize, path_exists

#: Most micro-batches that the files waiting at the start of a stream are taken in.
BACKLOG_BATCHES = 4


def record_stream(spark: SparkSession, folder: str, name: str = "page_records.parquet", files_per_batch: int = 1) -> DataFrame:
    """Stream the loader's table ``name`` in ``folder``, one file or a folder of part files,
    in arrival order, ``files_per_batch`` files per micro-batch, or more if the files that are there
    would take over ``BACKLOG_BATCHES`` batches."""
    # A plain path must be a folder for a stream; a pattern may also match a single file.
    pattern = f"{name[:-1]}[{name[-1]}]"
    waiting = file_count(spark, f"{folder}/{name}")
    return (
        spark.readStream.schema(PAGE_RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", max(files_per_batch, math.ceil(waiting / BACKLOG_BATCHES)))
        .parquet(f"{folder}/{pattern}")
    )


class BatchTable:
    """A table written once per micro-batch, under ``folder/batch_id=<id>/attempt=<a>``.

    A batch whose write committed (its attempt holds ``_SUCCESS``) is never written
    again; a replay after a crash mid-write writes a new attempt, and readers take one
    committed attempt per batch, so no row is ever stored twice."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        if not path_exists(self.spark, self.folder):
            return {}
        found: dict[int, str] = {}
        for batch in committed_children(self.spark, self.folder, depth=2):
            b = int(batch.rsplit("batch_id=", 1)[1].split("/", 1)[0])
            found.setdefault(b, batch)
        return found

    def holds(self, batch_id: int) -> bool:
        """Whether the batch has been committed."""
        return batch_id in self._committed()

    def is_empty(self) -> bool:
        """Whether no batch has been committed."""
        return not self._committed()

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self.holds(batch_id):
            return
        df.write.parquet(f"{self.folder}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")

    def read(self) -> DataFrame:
        """All committed batches (``batch_id`` added as a column). The committed folders
        are listed explicitly, so each new batch gives a new plan rather than matching
        data cached for an earlier one."""
        done = sorted(self._committed().values())
        if not done:
            return self.spark.createDataFrame([], f"{self.schema}, batch_id bigint")
        df = (
            self.spark.read.schema(f"{self.schema}, batch_id bigint, attempt string")
            .option("basePath", self.folder)
            .parquet(*done)
        )
        return df.drop("attempt")

    def latest(self) -> DataFrame:
        """The rows of the newest committed batch, none if that batch is empty."""
        done = self._committed()
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(done[max(done)])


LINK_RECORD_SCHEMA = "record_id bigint, title string, has_body boolean, links array<string>"


def run(stream: DataFrame, folder: str, on_batch: Callable[[DataFrame, int], None], available_now: bool = True):
    """Start the stream into ``on_batch`` with its checkpoint under ``folder``; with
    ``available_now`` wait until everything present has been processed."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{folder}/_checkpoint")
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def unseen(table: BatchTable, rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Those of ``rows``, parsed from ``batch``, whose record_id the table does not hold yet. Only the
    stored ids that occur in the batch are looked up. They are stored, so that their size is known:
    a few repeats are broadcast, and the parsed rows are not shuffled for them."""
    if table.is_empty():
        return rows
    ids = join_side(batch.select("record_id").distinct())
    known = materialize(table.read().select("record_id").join(ids, "record_id", "left_semi"))
    return rows.join(known, "record_id", "left_anti")


# --- jobs ----------------------------------------------------------------------------


def stream_parse_pages(stream: DataFrame, folder: str, **kw) -> DataFrame:
    """Kept records keyed by record_id (``record_id, title, body``); dropped records go to
    a quarantine table with their reason and raw block."""
    spark = stream.sparkSession
    pages = BatchTable(spark, f"{folder}/pages", "record_id bigint, title string, body string")
    held = BatchTable(spark, f"{folder}/quarantine", "record_id bigint, dump_name string, reason string, xml string")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        pages.append(unseen(pages, P.parse_pages(batch), batch), batch_id)
        held.append(unseen(held, Q.record_quarantine(batch), batch), batch_id)

    run(stream, folder, on_batch, **kw)
    return pages.read().drop("batch_id")


class Incremental:
    """Records seen so far, appended once per record_id: a batch appends only records whose id has
    not been stored yet (a repeat arriving in a later batch adds nothing). Their titles can be
    stored beside them, each with the batch that brought it first."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.records = BatchTable(spark, f"{folder}/records", LINK_RECORD_SCHEMA)
        self.titles = BatchTable(spark, f"{folder}/new-titles", "title string")

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's unseen records; returns them (``LINK_RECORD_SCHEMA``)."""
        self.records.append(unseen(self.records, P.link_records(batch), batch), batch_id)
        return self.records.read().where(F.col("batch_id") == batch_id).drop("batch_id")

    def add_titles(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        """Store the titles of the batch's records ``fresh`` that no earlier batch held; returns them
        (``title``)."""
        titles = fresh.select("title").distinct()
        if not self.titles.is_empty():
            titles = titles.join(self.titles.read().select("title"), "title", "left_anti")
        self.titles.append(titles, batch_id)
        return self.titles.read().where(F.col("batch_id") == batch_id).select("title")

    def all_titles(self) -> DataFrame:
        """``title`` of everything seen, each once."""
        return self.titles.read().select("title")


def _latest_per_key(table: BatchTable, key: str) -> DataFrame:
    """Merge-on-read view of an upserted table: the newest row of each key."""
    df = table.read()
    cols = [c for c in df.columns if c not in (key, "batch_id")]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def _links_of(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("has_body")).select(F.col("title").alias("src"), F.explode("links").alias("dst"))


def _list_rows(fresh: DataFrame, lists: DataFrame, known: DataFrame, arrived: DataFrame) -> DataFrame:
    """What a batch adds to the out-link lists (``title, outlinks, targets, red``): targets of its records
    ``fresh``, and of red links in the stored ``lists`` whose target just ``arrived``. ``known`` and ``arrived``
    hold titles as ``dst``, each with what stands for it in ``targets``."""
    links = _links_of(fresh).join(join_side(known), "dst", "left").select("src", "dst", "target", F.col("target").isNull().alias("is_red"))
    red = lists.select(F.col("title").alias("src"), F.explode("red").alias("dst"))
    mended = red.join(join_side(arrived), "dst").select("src", "dst", "target", F.lit(False).alias("is_red"))
    # Pages without links have a list too.
    pages = fresh.where(F.col("has_body")).select(
        F.col("title").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(None).alias("target"), F.lit(False).alias("is_red")
    )
    return links.unionByName(mended).unionByName(pages).groupBy(F.col("src").alias("title")).agg(
        F.collect_list(F.when(~F.col("is_red"), F.col("dst"))).alias("outlinks"),
        F.collect_list("target").alias("targets"),
        F.collect_list(F.when(F.col("is_red"), F.col("dst"))).alias("red"),
    )


def stream_outlink_graph(stream: DataFrame, folder: str, **kw) -> DataFrame:
    """Out-link lists of everything seen so far (``title, outlinks``). Each batch upserts the pages
    it brings targets for: those of new records, and those of red links whose target just arrived.
    A page's row holds only what the batch adds, so no list is written again; readers merge the rows."""
    spark = stream.sparkSession
    seen = Incremental(spark, folder)
    lists = BatchTable(spark, f"{folder}/lists", "title string, outlinks array<string>, red array<string>")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.add(batch, batch_id)
        arrived = seen.add_titles(fresh, batch_id).select(F.col("title").alias("dst"), F.lit(True).alias("target"))
        known = seen.all_titles().select(F.col("title").alias("dst"), F.lit(True).alias("target"))
        lists.append(_list_rows(fresh, lists.read(), known, arrived).drop("targets"), batch_id)

    run(stream, folder, on_batch, **kw)
    return lists.read().groupBy("title").agg(F.array_sort(F.flatten(F.collect_list("outlinks"))).alias("outlinks"))


def stream_wanted_pages(stream: DataFrame, folder: str, **kw) -> DataFrame:
    """Red-link targets of everything seen so far with their demand
    (``title, referring_pages, referring_records``), upserted per batch for the targets
    a batch touches: red targets of new links, and titles that just arrived, which stop
    being red. Links to a known title never count again, so only red ones are kept."""
    spark = stream.sparkSession
    seen = Incremental(spark, folder)
    red = BatchTable(spark, f"{folder}/red-links", "src string, dst string")
    counts = BatchTable(spark, f"{folder}/wanted", "title string, referring_pages bigint, referring_records bigint, is_red boolean")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.add(batch, batch_id)
        arrived = seen.add_titles(fresh, batch_id)
        known = join_side(seen.all_titles().withColumnRenamed("title", "dst"))
        red.append(_links_of(fresh).join(known, "dst", "left_anti").select("src", "dst"), batch_id)
        links = red.read()
        touched = join_side(links.where(F.col("batch_id") == batch_id).select("dst").distinct())
        wanted = links.join(touched, "dst", "left_semi").groupBy(F.col("dst").alias("title")).agg(
            F.count_distinct("src").alias("referring_pages"),
            F.count(F.lit(1)).alias("referring_records"),
            F.lit(True).alias("is_red"),
        )
        none = F.lit(0).cast("bigint")
        found = arrived.select("title", none.alias("referring_pages"), none.alias("referring_records"), F.lit(False).alias("is_red"))
        counts.append(wanted.unionByName(found), batch_id)

    run(stream, folder, on_batch, **kw)
    current = _latest_per_key(counts, "title")
    return current.where(F.col("is_red")).select("title", "referring_pages", "referring_records")


def stream_page_count(stream: DataFrame, folder: str, **kw) -> DataFrame:
    """Running ``titles`` (size of T) and ``n`` (size of V). Each batch adds only its
    per-title summary; the count reads the small title table, not the records."""
    spark = stream.sparkSession
    titles = BatchTable(spark, f"{folder}/titles", "title string, has_body boolean")
    out = BatchTable(spark, f"{folder}/results", "titles bigint, n bigint")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        per_title = P.titled_blocks(batch).groupBy("title").agg(F.bool_or("has_body").alias("has_body"))
        titles.append(per_title, batch_id)
        merged = titles.read().groupBy("title").agg(F.bool_or("has_body").alias("has_body"))
        out.append(
            merged.agg(
                F.count(F.lit(1)).cast("bigint").alias("titles"),
                F.count_if(F.col("has_body")).cast("bigint").alias("n"),
            ),
            batch_id,
        )

    run(stream, folder, on_batch, **kw)
    return out.latest()


def stream_revisions_per_day(stream: DataFrame, folder: str, **kw) -> DataFrame:
    """Revisions per UTC day of revision time (``day, records, titles``) over everything
    seen so far; a block arriving weeks late still lands in its day. Each batch recounts
    only the days its new revisions fall on and upserts those rows."""
    spark = stream.sparkSession
    revs = BatchTable(spark, f"{folder}/revisions", "record_id bigint, title string, revision_id bigint, revision_time timestamp")
    days = BatchTable(spark, f"{folder}/days", "day date, records bigint, titles bigint")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        revs.append(unseen(revs, Q.revisions(batch), batch), batch_id)
        stored = revs.read()
        fresh = stored.where(F.col("batch_id") == batch_id)
        touched = join_side(Q.revisions_per_day(fresh).select("day"))
        recount = Q.revisions_per_day(stored.drop("batch_id")).join(touched, "day", "left_semi")
        days.append(recount, batch_id)

    run(stream, folder, on_batch, **kw)
    return _latest_per_key(days, "day")


def _number_titles(names: BatchTable, fresh: DataFrame, batch_id: int) -> None:
    """Store the titles of the batch's records ``fresh`` that no earlier batch held, each with a number
    of its own (``title, id``)."""
    if names.holds(batch_id):
        return
    known = names.read()
    titles = fresh.select("title").distinct().join(known, "title", "left_anti")
    numbered = number_rows(titles, [F.col("title")], name="id")
    names.append(numbered.select("title", (F.col("id") + F.lit(known.count())).alias("id")), batch_id)


def _rank_lists(lists: BatchTable, names: BatchTable, target: str) -> DataFrame:
    """Rank the pages of the stored ``lists`` and publish the results under ``target``. Titles are numbers
    until the reports are made."""
    rows = lists.read()
    pages = materialize(rows.groupBy(F.col("id").alias("src")).agg(F.sum(F.size("targets")).alias("out_degree")))
    n = pages.count()
    links = rows.select(F.col("id").alias("src"), F.explode("targets").alias("dst"))
    edges = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edges")).join(join_side(pages), "src")
    vertices = pages.select(F.col("src").alias("title"))
    ranked = vertices.union(links.select("dst")).distinct()
    snaps = R.rank_links(edges, ranked, vertices.withColumn("rank", F.lit(1.0 / max(n, 1))), n) if n else {}
    reports = {}
    for k in R.SNAPSHOTS:
        kept = R.filter_ranks(snaps[k], n) if n else vertices.withColumn("rank", F.lit(0.0))
        named = names.read().join(join_side(kept.withColumnRenamed("title", "id")), "id")
        reports[k] = C.report(named.select("title", "rank"), n)
    # Laid out in title order before the lists are merged, so that publishing them in that order moves them once.
    merged = rows.select("title", "outlinks").repartitionByRange("title").groupBy("title")
    adjacency = merged.agg(F.sort_array(F.flatten(F.collect_list("outlinks"))).alias("outlinks"))
    return C.publish_reports(adjacency, n, reports, target)


def stream_rank_refresh(stream: DataFrame, folder: str, **kw) -> DataFrame:
    """Re-rank everything seen so far after every batch and republish ``outlinks``,
    ``page_count`` and both rankings under ``folder/published/batch_id=<id>/attempt-*``; returns
    the newest rankings (``iteration, title, rank, position``).

    Out-link lists grow as in :func:`stream_outlink_graph`, with the targets' numbers beside their
    titles, so a link is looked up when it arrives and the rank rounds join and shuffle numbers."""
    spark = stream.sparkSession
    seen = Incremental(spark, folder)
    names = BatchTable(spark, f"{folder}/titles", "title string, id bigint")
    lists = BatchTable(spark, f"{folder}/lists", "title string, id bigint, outlinks array<string>, targets array<bigint>, red array<string>")
    out = BatchTable(spark, f"{folder}/results", "iteration int, title string, rank double, position bigint")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if out.holds(batch_id):
            return
        fresh = seen.add(batch, batch_id)
        _number_titles(names, fresh, batch_id)
        known = names.read().select(F.col("title").alias("dst"), F.col("id").alias("target"), "batch_id")
        arrived = known.where(F.col("batch_id") == batch_id).drop("batch_id")
        lists.append(_list_rows(fresh, lists.read(), known.drop("batch_id"), arrived).join(names.read().drop("batch_id"), "title"), batch_id)
        # a replayed batch publishes into a fresh attempt folder next to any partial one
        target = f"{folder}/published/batch_id={batch_id}/attempt-{uuid.uuid4().hex[:12]}"
        out.append(_rank_lists(lists, names, target), batch_id)

    run(stream, folder, on_batch, **kw)
    return out.latest()
