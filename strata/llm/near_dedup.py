"""Near-duplicate documents by dart MinHash.

A document is a set of shingles (runs of five words), and how often it repeats
one doesn't matter.  Random darts fall on every shingle; each has a rank and one of ``COORDINATES``
numbers, and the same shingle gets the same darts in every document.  Of the
darts on a document, the earliest of each number makes its signature.  Only
darts up to a rank that is low for large documents need to be thrown, so a
signature costs little more than reading the text.  Two documents agree in a
number with a probability equal to the share of shingles they have in common.

Documents that agree in a whole band of the signature meet in a bucket.  Pairs
from buckets are then compared by their whole sets of shingles, and pairs that
are similar enough are linked into groups.

A bucket first compares all its texts with one of them, its hub, which settles
most groups of near copies with one pair for each text.  Texts of a bucket that
are in different groups still are compared with one another only if they share
one of their rarest shingles, as any two that are similar enough do.  So no link
between groups is lost, and texts that merely resemble each other don't meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.spatial import connected_components
from .tables import documents, rows_with_ids, saved, text_of
from .words import mix, small_batches, word_hashes

SHINGLE = 5
ROWS = 5                  # numbers of the signature in a band
COORDINATES = 20 * ROWS
DARTS = COORDINATES * 7.6  # thrown on each document at first; one in 20 needs more
HUBS = 64                 # texts that a rare shingle's others are compared with at first, and growth from then on
BATCH = 1 << 20           # bytes of text that a task works on at a time
_ODD = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: their hashes and the number of their
    text.  A text of fewer than five words is one shingle; a text without words
    has none."""
    words, begins, _ = word_hashes(column)
    length = np.diff(begins)
    owner = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(words)) - begins[owner]
    left = length[owner] - place
    at = np.flatnonzero((left >= SHINGLE) | (place == 0))
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    hashes = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        hashes = hashes * _ODD + np.where(left[at] > k, padded[at + k], np.uint64(0))
    hashes, owner = mix(hashes), owner[at]
    _, first = np.unique(hashes + mix(owner.astype(np.uint64)), return_index=True)
    return hashes[first], owner[first]


def signatures(hashes: np.ndarray, owner: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The earliest dart of each number for each of ``texts`` weighted sets, as
    rank and mark in 64 bits.  Every set must have an element."""
    cells = np.ceil(weight).astype(np.int64)
    element = np.repeat(np.arange(len(hashes)), cells)
    cell = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mix(hashes[element] + cell.astype(np.uint64) * _STEP)
    room, owner = weight[element] - cell, owner[element]  # the last cell of an element may be partly filled
    latest = DARTS / np.bincount(owner, weight[element] / cells[element], minlength=texts)
    earliest = np.full(texts * COORDINATES, np.iinfo(np.uint64).max)
    todo = np.ones(texts, bool)
    while todo.any():
        on = np.flatnonzero(todo[owner])
        state, rank = seed[on], np.zeros(len(on))
        while len(on):
            state = mix(state + _STEP)
            rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
            near = rank <= latest[owner[on]]
            on, state, rank = on[near], state[near], rank[near]
            dart = mix(state ^ _ODD)
            hit = (dart >> np.uint64(40)).astype(np.float64) / 2.0**24 < room[on]
            number = (dart & np.uint64(0xFFFF)).astype(np.int64) % COORDINATES
            value = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | (dart & np.uint64(0xFFFFFFFF))
            np.minimum.at(earliest, (owner[on] * COORDINATES + number)[hit], value[hit])
        todo = (earliest.reshape(texts, -1) == np.iinfo(np.uint64).max).any(1)
        latest = latest * 2
    return earliest.reshape(texts, -1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", BATCH):
        hashes, owner = shingles(batch.column(1))
        present, owner = np.unique(owner, return_inverse=True)
        if not len(present):
            continue
        same = np.zeros(len(present), np.uint64)
        np.add.at(same, owner, mix(hashes + np.uint64(1)))
        found = signatures(hashes, owner, np.ones(len(hashes)), len(present))
        bands = np.repeat(np.arange(COORDINATES // ROWS, dtype=np.uint64)[None], len(present), 0)
        for k in range(ROWS):
            bands = mix(bands * _ODD + found[:, k::ROWS])
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(present)), pa.array(same.view(np.int64)),
            pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), bands.shape[1]).cast(pa.list_(pa.int64())),
            pa.FixedSizeListArray.from_arrays(pa.array((found.ravel() & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)),
                                              COORDINATES).cast(pa.list_(pa.int16())),
        ], ["id", "content", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", BATCH):
        hashes, owner = shingles(batch.column(1))
        order = np.argsort(owner, kind="stable")
        begins = np.searchsorted(owner[order], np.arange(len(batch) + 1)).astype(np.int32)
        short = (hashes[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(begins), pa.array(short))],
                                         ["id", "shingles"])


def buckets(texts: DataFrame) -> DataFrame:
    """``bucket, id, reach`` for buckets that several ``texts`` (``id, bands``)
    share.  ``reach`` is the number of texts met in all buckets of an id."""
    members = texts.select("id", F.explode(F.array_distinct("bands")).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(members.join(shared, "bucket"), "shared-buckets")
    return members.join(members.groupBy("id").agg(F.sum("size").alias("reach")), "id").select("bucket", "id", "reach")


def rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """``bucket, id, size, left`` for the rarest shingles of each text of
    ``sets`` (``id, shingles``) that others share; ``left`` is the number of its
    shingles from this one on, from rare to frequent.

    Two texts with at least ``similarity`` in common meet in the bucket of their
    rarest common shingle, and what both have left there can hold all that they
    must have in common."""
    every = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket"))
    shared = every.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    text = Window.partitionBy("id")
    # Shingles that no other text has come first.
    place = F.col("size") - F.count("*").over(text) + F.row_number().over(text.orderBy("texts", "bucket"))
    return every.join(shared, "bucket").withColumn("left", F.col("size") - place + 1) \
        .where(F.col("left") >= F.col("size") * similarity - 1e-6).select("bucket", "id", "size", "left")


def still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` of buckets that hold several ``groups``, with ``component``
    and the number of texts in the bucket, ``texts``."""
    grouped = members.join(groups, "id")
    several = grouped.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.min("component").alias("least"), F.max("component").alias("most")) \
        .where("least != most").select("bucket", "texts")
    return grouped.join(several, "bucket")


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``id, component``) after ``links`` between some ids of
    different groups: only the groups are connected, not all of their ids."""
    between = links.join(groups.toDF("a", "src"), "a").join(groups.toDF("b", "dst"), "b").select("src", "dst").distinct()
    linked = between.select("src").union(between.select("dst")).distinct().toDF("id")
    whole = connected_components(linked, between).toDF("component", "whole")
    return groups.join(whole, "component", "left").select("id", F.coalesce("whole", "component").alias("component"))


def group_members(members: DataFrame, sets: DataFrame, similarity: float,
                  similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id, component`` for all ids of ``members`` (``bucket, id, reach``), whose
    shingles are in ``sets``.  ``similar`` keeps those of some pairs ``a < b``
    that are to be linked."""
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()

    ids = members.select("id").distinct()
    hubs = members.groupBy("bucket").agg(F.max(F.struct("reach", "id")).getField("id").alias("hub"))
    others = members.join(hubs, "bucket").where("id != hub")
    links = similar(ordered(others))
    groups = connected_components(ids, links.toDF("src", "dst"))
    apart = saved(still_apart(others.select("bucket", "id"), groups).select("id").distinct(), "apart")
    members, wanted = saved(rare_shingles(rows_with_ids(sets, "id", apart), similarity), "rare-shingles"), HUBS
    while True:
        members = saved(still_apart(members, groups).withColumn(
            "is_hub", F.pmod(F.xxhash64("id"), F.ceil(F.col("texts") / wanted)) == 0), "open-buckets")
        if members.isEmpty():
            return groups
        hubs = members.where("is_hub").select("bucket", *[F.col(c).alias(f"hub_{c}") for c in ("id", "size", "left", "component")])
        needed = (F.col("size") + F.col("hub_size")) * (similarity / (1 + similarity)) - 1e-6
        # Two hubs meet twice; once is enough.
        pairs = members.join(hubs, "bucket").where("component != hub_component and (not is_hub or id < hub_id)") \
            .where(F.least("left", "hub_left") >= needed)
        found = similar(ordered(pairs.withColumnRenamed("hub_id", "hub")))
        if not found.isEmpty():
            groups = saved(joined(groups, found), "groups")
        members, wanted = members.where("not is_hub").select("bucket", "id", "size", "left"), wanted * HUBS


def near_copies(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, class_id``.

    ``class_id`` is the smallest id among the documents linked with this one,
    directly or through others; two are linked when they share at least
    ``similarity`` of their distinct shingles.  Words are letters and digits,
    capital A to Z read as small.  Ids must be whole numbers.  Null, empty and
    wordless texts are in a class of their own, and so are rows without id,
    whose class is null."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    signed = saved(texts.where("id is not null").mapInArrow(
        _sign, "id long, content long, bands array<long>, sketch array<short>"), "signatures")
    # Texts with the same shingles are one text from here on.
    distinct = saved(signed.groupBy("content").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "distinct-texts")
    members = saved(buckets(distinct), "buckets")
    met = saved(members.select("id").distinct(), "met")
    sketch = saved(rows_with_ids(distinct.select("id", "sketch"), "id", met), "sketches")
    sets = saved(rows_with_ids(texts, "id", met).dropDuplicates(["id"]).mapInArrow(_sets, "id long, shingles array<int>"), "shingles")
    agree = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    # Five standard deviations below the similarity asked for.
    least = COORDINATES * similarity - 5 * (COORDINATES * similarity * (1 - similarity)) ** 0.5
    common = F.size(F.array_intersect("set_a", "set_b"))

    def similar(pairs: DataFrame) -> DataFrame:
        alike = saved(pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
                      .where(agree >= least).select("a", "b"), "candidates")
        return saved(alike.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                     .where(common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"), "links")

    groups = group_members(members, sets, similarity, similar)
    classes = distinct.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("class_id"))
    known = signed.join(classes, "content").groupBy("id").agg(F.min("class_id").alias("class_id"))
    return texts.select("id").join(known, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(documents(spark, tables_dir))
