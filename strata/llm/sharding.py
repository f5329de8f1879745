"""Sharding by a minimax contiguous partition.

Equal texts form atomic groups.  Groups are ordered by a hash of their text,
and the order is cut into shards so that the largest shard is as small as
possible: a binary search finds the smallest capacity for which filling the
shards one after another succeeds.  The search runs over the sums of at most
65,536 blocks of neighbouring groups, however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, saved, text_of

BLOCK_BITS = 16
OVERHEAD = 8


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The smallest shard capacity for groups whose running sum is ``ends``
    (starting with 0)."""
    sizes = [b - a for a, b in zip(ends, ends[1:])]
    low = max([-(-ends[-1] // shards), *sizes])
    high = low + max(sizes, default=0)
    while low < high:
        middle = (low + high) // 2
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + middle) - 1
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group: contiguous runs whose largest sum is minimal.

    Each cut is put as near to an even share of what is left as the capacity
    allows.  A group above an even share gets a shard to itself first; it sets
    the maximum anyway, and the others are then still shared out evenly."""
    alone: list[int] = []
    rest = sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if shards - len(alone) < 2 or sizes[i] * (shards - len(alone)) <= rest:
            break
        alone.append(i)
        rest -= sizes[i]
    single = set(alone)
    order = [i for i in range(len(sizes)) if i not in single]
    ends, left = [0, *accumulate(sizes[i] for i in order)], shards - len(alone)
    capacity = smallest_capacity(ends, left)
    least = [len(order)]  # from the right: where the last 0, 1, 2... shards may start at the earliest
    for _ in range(left):
        least.append(bisect_left(ends, ends[least[-1]] - capacity))
    result, start = [0] * len(sizes), 0
    for shard in range(left):
        even = ends[start] + (ends[-1] - ends[start]) / (left - shard)
        end = bisect_left(ends, even)
        if end > start and end < len(ends) and ends[end] - even > even - ends[end - 1]:
            end -= 1
        end = min(max(end, least[left - shard - 1]), bisect_right(ends, ends[start] + capacity) - 1)
        for i in order[start:end]:
            result[i] = shard
        start = end
    for shard, i in enumerate(alone, left):
        result[i] = shard
    return result


def _block(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - BLOCK_BITS).cast("int")


def _size(text: Column) -> Column:
    return (F.octet_length(text) + OVERHEAD).cast("long")


def shards_of_blocks(rows: DataFrame, shards: int) -> DataFrame:
    """``block, shard`` for rows of ``block, size``: 65,536 at most."""
    blocks = sorted(rows.groupBy("block").agg(F.sum("size")).collect())
    chosen = cut([size for _, size in blocks], shards)
    return rows.sparkSession.createDataFrame(
        [(block, shard) for (block, _), shard in zip(blocks, chosen)], "block int, shard int")


def with_shard(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``shard`` of each row, which replaces a column of that
    name.  No row moves: the shard follows from the text."""
    text = text_of(text_col)
    chosen = shards_of_blocks(docs.select(_block(text).alias("block"), _size(text).alias("size")), shards)
    columns = [c for c in docs.columns if c != "shard"]
    return docs.select(*columns).withColumn("__block", _block(text)) \
        .join(F.broadcast(chosen.toDF("__block", "__shard")), "__block") \
        .select(*columns, F.col("__shard").alias("shard"))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, id, size, text_crc32, shard, slot`` for each row of ``docs``.

    The size is the text's UTF-8 bytes and 8 for its record; a null text has
    no bytes.  Equal texts share a shard, null and empty ones too.  Slots count
    a shard's rows from 0 in a scattered order.  Repeated rows get slots of
    their own; an empty table gives an empty result."""
    text = text_of(text_col)
    rows = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        _size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        _block(text).alias("block")), "shard-rows")
    # A shard's rows are numbered bin by bin, so no task holds a whole shard.
    placed = rows.join(F.broadcast(shards_of_blocks(rows, shards)), "block").withColumn("bin", F.pmod(F.xxhash64("row"), F.lit(4096)))
    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bin").agg(F.count("*").alias("rows")).select(
        "shard", "bin", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bin").orderBy("row")
    return placed.withColumn("number", F.row_number().over(inside) - 1).join(starts, ["shard", "bin"]).select(
        "row", "id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_documents(documents(spark, tables_dir), 24).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
