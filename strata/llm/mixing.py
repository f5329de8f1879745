"""Mixing sources to target weights by capped water-filling.

Every source has a weight and may be repeated ``max_epochs`` times at most.
The mix is shared out by weight; sources that would need more repetitions are
clamped at their cap and what they can't take is shared out again among the
rest, until none is above its cap.  Each source then gives whole repetitions of
all its documents and one part of a repetition, taken from the front of a
seeded order, so its share is met to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, repeat_rows, saved, text_of

WORD = r"[^\x20\x09-\x0D]+"
BINS_BITS = 12


def share_out(sources: DataFrame, total: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources`` (``source, source_size, weight``).

    ``total`` is the size of the mix, by default that of all sources together.
    Each round asks Spark for three sums only, however many sources there are."""
    cap = F.col("source_size") * F.lit(max_epochs)
    whole = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total = float(whole[0] or 0) if total is None else total
    level, clamped = (total / whole[1] if whole[1] else 0.0), -1
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        n, taken, weight = sources.agg(F.count(F.when(above, 1)), F.sum(F.when(above, cap)),
                                       F.sum(F.when(~above, F.col("weight")))).first()
        if n == clamped or not weight:
            break
        clamped, level = n, (total - (taken or 0.0)) / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def draw(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add to ``sized`` (``row, id, source, size``) the columns of ``targets``
    and ``taken``, the words that the mix takes of each document.

    A source of S words with target T gives ``T div S`` whole repetitions and
    ``T mod S`` words of one more, from the front of an order that depends on
    the seed and the ids only.  The order is cut into bins whose sums are added
    up first, so a source with a third of all rows spreads over many tasks."""
    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), "id")) \
        .withColumn("bin", F.shiftrightunsigned("key", 64 - BINS_BITS))
    sums = keyed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("s"), F.col("bin").alias("b"),
                         F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("bin_start"))
    inside = Window.partitionBy("source", "bin").orderBy("key", "id", "size", "row") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    t = targets.select(F.col("source").alias("t"), "source_size", "target", F.round("target").cast("long").alias("words"))
    at = F.col("bin_start") + F.col("start")
    part = F.least(F.greatest(F.expr("words % source_size") - at, F.lit(0)), F.col("size"))
    return placed.join(t, F.col("source").eqNullSafe(F.col("t"))).withColumn(
        "taken", F.when(F.col("source_size") > 0, F.expr("words div source_size") * F.col("size") + part)
        .otherwise(F.lit(0)).cast("long")).select("row", "id", "source", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """``row, id, source, size, source_size, target, taken`` for each row.

    Sizes are counted in words; a null text has none and is never taken.
    Sources, in code-point order with null last, get the ``weights`` in turn;
    null is a source like any other.  Repeated rows are documents of their own.
    An empty table gives an empty result."""
    sized = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size")), "document-sizes")
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    sources = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))), "sources")
    return draw(sized, share_out(sources, max_epochs=max_epochs), seed)


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix` takes
    it.  A part of a document counts as one from half its words on; documents
    without words are left out.  Rows that share an id are taken alike."""
    whole = F.expr("taken div size + int(2 * (taken % size) >= size)")
    copies = mix(docs, id_col, **options).where("size > 0").groupBy("id").agg(F.min(whole).alias("copies"))
    return repeat_rows(docs, id_col, copies)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mix(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")
