"""Near copies: a set-similarity join on word n-grams with rare-first prefixes.

Two texts are linked when the Jaccard similarity of their sets of n-grams reaches a
percentage. Equal sets count once, so copies never multiply pairs. Then:

1. *Screen.* In any fixed order of the n-grams, a text's first few must mostly occur in
   each partner too. One pass in hash order keeps that window of every text; texts with too
   few n-grams seen in other texts are out, which is most of a corpus.
2. *Prefixes.* The n-grams of the remaining texts are counted and each text's are ordered
   rarest first; linked texts share one within a short prefix (prefix filter).
3. *Candidates.* Texts meet on a shared prefix n-gram and pass if their sizes (length
   filter), what is left behind the shared n-gram (positional filter) and the parities of
   their n-gram counts in fixed hash ranges (suffix filter) allow the similarity.
4. *Verification*, once per pair, on the whole sets.

A prefix n-gram shared by many texts is not expanded into all pairs. First all meet one
text picked at random; afterwards only texts that are still in different groups meet. No link that would join two groups is skipped.

All links are counted on request. They lie within groups, so each group is cut into blocks
of texts, and every two blocks meet in one place where all pairs are compared on their whole
sets. A text travels once per block of its group, not once per partner.

Texts with fewer words than ``n`` have one n-gram, their whole sequence; texts without
words, and null, have none and are linked with nothing. A repeated or null id is a document
of its own for every row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..storage import materialize
from .words import BLANKS, blocks, join_lookup, lists, mix, run_hashes, split_words, text_rows, without_rows

#: Hash ranges whose parities describe a set; a multiple of 64.
RANGES = 512
#: N-grams in a block of texts whose links are counted together, and what each text adds to them.
BLOCK, PER_TEXT = 1 << 19, 512


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct n-gram hashes in ascending order."""
    words = split_words(texts, BLANKS, lower=True)
    runs = run_hashes(words.hashes, n)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            sets.append(np.unique(runs[a : b - n + 1]))
        elif b > a:
            sets.append(mix(run_hashes(words.hashes[a:b], b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _differing(size: int, percent: int) -> int:
    """Most n-grams of a set of ``size`` that a partner can lack."""
    return size - -(-percent * size // 100)


def _set_keys(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets], pa.int64())


def _windows(n: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sets = ngram_sets(block.column("text"), n)
                spare = [_differing(len(s), percent) for s in sets]
                windows = [s[: k + 1 + max(2, len(s) // 20)] for s, k in zip(sets, spare, strict=True)]
                sizes = np.array([len(w) for w in windows])
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        block.column("content"),
                        _set_keys(sets),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(sizes - np.array(spare), pa.int32()),
                        lists(np.concatenate(windows).view(np.int64), np.append(0, np.cumsum(sizes)), pa.int64()),
                    ],
                    ["doc_id", "content", "key", "size", "needed", "window"],
                )

    return describe


def _whole_sets(n: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sets, wanted = ngram_sets(block.column("text"), n), block.column("alive")
                # A repeated id can bring in a text with another set.
                keys = _set_keys(sets)
                sets = [s for s, key, w in zip(sets, keys, wanted, strict=True) if key == w]
                keys = keys.filter(pc.equal(keys, wanted))
                if not sets:
                    continue
                first = np.append(0, np.cumsum([len(s) for s in sets]))
                grams = np.concatenate(sets)
                cell = np.repeat(np.arange(len(sets)), np.diff(first)) * RANGES + (grams % np.uint64(RANGES)).astype(np.int64)
                odd = np.bincount(cell, minlength=RANGES * len(sets)).astype(np.uint8) & 1
                parity = np.packbits(odd).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [keys, lists(grams.view(np.int64), first, pa.int64()), lists(parity, np.arange(len(sets) + 1) * (RANGES // 64), pa.int64())],
                    ["key", "grams", "parity"],
                )

    return sets_of


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    return F.ceil((a + b) * percent / F.lit(100 + percent))


def _can_match(x: str, y: str, percent: int) -> Column:
    """Length, positional and suffix filters for the rows ``x`` and ``y`` of one n-gram."""
    size_x, size_y = F.col(f"{x}.size"), F.col(f"{y}.size")
    overlap = _least_overlap(size_x, size_y, percent)
    # Where the parities differ, at least one n-gram is in one set only.
    apart = sum((F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(RANGES // 64)), F.lit(0))
    return (
        (F.least(size_x, size_y) * 100 >= F.greatest(size_x, size_y) * percent)
        & (F.least(size_x - F.col(f"{x}.place"), size_y - F.col(f"{y}.place")) >= overlap)
        & (apart <= size_x + size_y - overlap * 2)
    )


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) whose whole sets reach the similarity."""
    pairs = pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    both = pairs.join(sets.select(F.col("key").alias("src"), F.col("grams").alias("a")), "src")
    both = both.join(sets.select(F.col("key").alias("dst"), F.col("grams").alias("b")), "dst")
    shared = F.size(F.array_intersect("a", "b"))
    both = both.select("src", "dst", (F.size("a") + F.size("b")).alias("total"), shared.alias("shared"))
    return materialize(both.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("src", "dst"))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Rare-first prefixes: (``gram``, ``key``, ``size``, ``place``, ``parity``). N-grams of
    one text only come first in its order and meet nobody, so they are counted, not listed."""
    grams = sets.select("key", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    common = join_lookup(grams, shared, "gram", how="inner").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("common"))
    size, own = F.size("grams"), F.size("grams") - F.size("common")
    length = size - F.ceil(size * percent / F.lit(100)) + 1 - own
    return (
        sets.join(common, "key")
        .where(length > 0)
        .select("key", size.alias("size"), own.alias("own"), "parity", F.posexplode(F.slice("common", F.lit(1), length.cast("int"))))
        .select(F.col("col.gram").alias("gram"), "key", "size", (F.col("own") + F.col("pos")).alias("place"), "parity")
    )


def _groups(keys: DataFrame, links: DataFrame) -> DataFrame:
    found = components(keys.select(F.col("key").alias("title")), links)
    return materialize(found.select(F.col("title").alias("key"), F.col("component").alias("group")))


def _meet(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs of each text with the one that comes first among those with its n-gram. The
    random order is the same for all n-grams: texts that share many meet the same text."""
    row = ["key", "size", "place", "parity"]
    picked = prefixes.groupBy("gram").agg(F.min(F.struct(F.xxhash64("key").alias("order"), *row)).alias("y"), F.count(F.lit(1)).alias("texts"))
    near = join_lookup(prefixes.select("gram", F.struct(*row).alias("x")), picked.where("texts > 1"), "gram", how="inner")
    near = near.where((F.col("x.key") != F.col("y.key")) & _can_match("x", "y", percent))
    return near.select(F.col("x.key").alias("src"), F.col("y.key").alias("dst"))


def _apart(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """The n-grams whose texts are in several groups, with each text's ``group`` and the
    n-gram's largest one, ``main``; ``texts`` counts them."""
    grouped = join_lookup(prefixes, groups, "key", how="inner")
    members = grouped.groupBy("gram", "group").agg(F.count(F.lit(1)).alias("texts"))
    main = members.groupBy("gram").agg(F.max(F.struct("texts", "group")).alias("main"), F.count(F.lit(1)).alias("groups"), F.sum("texts").alias("texts"))
    main = main.where("groups > 1").select("gram", F.col("main.group").alias("main"), "texts")
    return materialize(join_lookup(grouped, main, "gram", how="inner"))


def _across(apart: DataFrame, percent: int, some: int | None = None) -> DataFrame:
    """Pairs of texts that share an n-gram but no group. Members of an n-gram's largest
    group are not matched with each other, only with the others. With ``some``, each of the
    others meets about that many texts of an n-gram, picked at random, instead of all."""
    drawn = F.greatest(F.col("texts") / F.lit(some), F.lit(1)).cast("long") if some else F.lit(1).cast("long")
    row = F.struct("key", "size", "place", "parity", "group", "main")
    rest = apart.where("group != main").select("gram", F.pmod(F.xxhash64("gram", "key"), drawn).alias("draw"), row.alias("x"))
    near = rest.join(apart.select("gram", F.pmod(F.xxhash64("key"), drawn).alias("draw"), row.alias("y")), ["gram", "draw"])
    once = F.lit(True) if some else (F.col("y.group") == F.col("y.main")) | (F.col("x.key") < F.col("y.key"))
    near = near.where((F.col("x.group") != F.col("y.group")) & once & _can_match("x", "y", percent))
    return near.select(F.col("x.key").alias("src"), F.col("y.key").alias("dst"))


def _links(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links enough to join every two texts that any chain of links joins. Large groups are
    united by few pairs first, which leaves few texts to be matched with all others."""
    links = _verify(_meet(prefixes, percent), sets, percent)
    for some in (8, None):
        apart = _apart(prefixes, _groups(sets, links))
        links = links.unionByName(_verify(_across(apart, percent, some), sets, percent))
    return links


def _links_between(percent: int):
    """Counts the links between two blocks, ``low`` and ``high``, or within one."""

    def count(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("block").combine_chunks()
        low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
        texts, sizes = cell.column("texts").to_numpy(), pc.list_value_length(cell.column("grams")).to_numpy()
        first = np.append(0, np.cumsum(sizes))
        grams = np.unique(pc.list_flatten(cell.column("grams")).to_numpy(), return_inverse=True)[1]
        # The texts with each n-gram, in the order of the rows, and the place of each entry there.
        order = np.argsort(grams, kind="stable")
        owners, place = np.repeat(np.arange(len(sizes)), sizes)[order], np.empty_like(order)
        place[order] = np.arange(len(order))
        end = np.cumsum(np.bincount(grams))
        ahead = len(sizes)
        if low == high:
            begin = place + 1
        else:
            ahead = int((cell.column("block").to_numpy() == low).sum())
            begin = (np.append(0, end[:-1]) + np.bincount(grams[: first[ahead]], minlength=len(end)))[grams]
        links = np.zeros(len(sizes), np.int64)
        for i in range(ahead):
            own = slice(first[i], first[i + 1])
            spans = end[grams[own]] - begin[own]
            at = np.arange(spans.sum()) + np.repeat(begin[own] - np.cumsum(spans) + spans, spans)
            shared = np.bincount(owners[at], minlength=len(sizes))
            linked = np.flatnonzero((shared > 0) & (shared * 100 >= (sizes[i] + sizes - shared) * percent))
            links[i] += texts[linked].sum()
            links[linked] += texts[i]
        return pa.table({"key": cell.column("key"), "links": links})

    return count


def _count_links(seen: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """For each set its ``group``, if it has one, and ``n_links``, the number of other texts
    that a text with this set is linked with. Texts with equal sets are linked, too."""
    texts = seen.where("size > 0").select("key", "size", "content").distinct()
    texts = materialize(join_lookup(texts.groupBy("key").agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("texts")), groups, "key"))
    weights = texts.where("group is not null").groupBy("group").agg(F.sum(F.col("size") + PER_TEXT).alias("weight"), F.count(F.lit(1)).alias("sets"))
    weights = materialize(weights.where("sets > 1").select("group", "weight", F.ceil(F.col("weight") / BLOCK).alias("blocks")))
    # Groups of one block share places: no link leads from one group to another.
    places = -(-(weights.where("blocks = 1").agg(F.sum("weight")).first()[0] or 1) // BLOCK)
    home = F.when(F.col("blocks") > 1, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(places)))
    block = F.pmod(F.xxhash64("key", F.lit("block")), F.col("blocks"))
    members = join_lookup(texts, weights, "group", how="inner").select("key", "texts", "blocks", home.alias("home"), block.alias("block"))
    members = join_lookup(sets.select("key", "grams"), members, "key", how="inner")
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.select("home", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "texts", "grams")
    links = cells.groupBy("home", "low", "high").applyInArrow(_links_between(percent), "key long, links long")
    links = links.groupBy("key").agg(F.sum("links").alias("links"))
    return join_lookup(texts, links, "key").select("key", "group", (F.coalesce("links", F.lit(0)) + F.col("texts") - 1).alias("n_links"))


def group_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80, count_links: bool = False
) -> DataFrame:
    """One row per document: its id, ``content`` (hash of its text), ``n_shingles`` (size of
    its set of n-grams), ``component_id``, the smallest id that a chain of links reaches,
    itself included, and ``kept``, true for one document of each group, which has this id.
    With ``count_links`` also ``n_links``, the number of different texts, other than its own,
    that it is linked with directly; copies of a text count once."""
    docs = text_rows(docs, id_col, text_col).withColumn("content", F.xxhash64("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = docs.mapInArrow(_windows(n, percent), f"doc_id {id_type}, content long, key long, size long, needed int, window array<long>")
    seen = materialize(described.withColumn("place", F.monotonically_increasing_id()))

    window = seen.select("doc_id", "key", "needed", F.explode("window").alias("gram"))
    shared = window.groupBy("gram").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a != b").select("gram")
    found = join_lookup(window, shared, "gram", how="inner").groupBy("doc_id", "key").agg(F.count(F.lit(1)).alias("found"), F.first("needed").alias("needed"))
    alive = found.where("found >= needed").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    alive = materialize(alive.select(F.col("doc_id").alias("alive_id"), F.col("key").alias("alive")))

    # Merged at any size: the list grows with the corpus and must not be broadcast.
    texts = docs.join(alive.hint("merge"), docs["doc_id"].eqNullSafe(alive["alive_id"])).select("text", "alive")
    sets = materialize(texts.mapInArrow(_whole_sets(n), "key long, grams array<long>, parity array<long>").dropDuplicates(["key"]))
    groups = _groups(sets, _links(materialize(_prefixes(sets, percent)), sets, percent))

    if count_links:
        groups = _count_links(seen, sets, groups, percent)
    rows = join_lookup(seen.select("doc_id", "content", "place", "key", "size"), groups, "key").withColumn(
        "group", F.when(F.col("size") > 0, F.coalesce("group", "key"))
    )
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content", "place")
    smallest = rows.where("size > 0").groupBy("group").agg(F.min(first).alias("first"))
    return join_lookup(rows, smallest, "group").select(
        F.col("doc_id").alias(id_col),
        "content",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.col("first").isNull() | (F.col("first") == first)).alias("kept"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of linked texts."""
    found = group_near_copies(docs, id_col, text_col, **options).where("n_shingles > 0")
    # Rows can share both id and text with the one that is kept.
    marks = materialize(found.groupBy(id_col, "content").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows")))
    gone, repeated = marks.where("not kept"), marks.where("kept and rows > 1")
    left = without_rows(docs, gone.unionByName(repeated), id_col, text_col)
    same = docs[id_col].eqNullSafe(repeated[id_col]) & (F.xxhash64(docs[text_col]) == repeated["content"])
    return left.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
