"""Exact deduplication by a tree merge of sorted digest runs.

Every partition turns its documents into a run of digests, sorted and with one
entry per digest.  Runs are then merged ``fan_in`` at a time, round by round,
and each merge keeps one entry per digest: the best document so far and the
number of copies.  A text with millions of copies therefore shrinks to one
entry per run before anything is shuffled, and never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, saved, text_of

BLANKS = " \t\n\x0b\f\r"


def merge_runs(runs: DataFrame, count: int, fan_in: int) -> DataFrame:
    """Merge ``count`` runs ``(run, digest, length, best, copies)`` into one,
    ``fan_in`` neighbouring runs at a time.  ``best`` is the smallest entry."""
    while count > 1:
        count = -(-count // fan_in)
        runs = runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest", "length") \
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
    return runs


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after blanks (space, tab, line ends) are
    deleted; a null text counts as empty, and empty texts are copies of each
    other.  Of equal texts the row with the most characters in its original
    text stays, then the one with the smallest id (null ids last), then one of
    the repeated rows.  An entry holds the digest and the length of the text,
    and both must agree.  Other columns of ``docs`` are ignored; an empty table
    gives an empty result.
    """
    text = text_of(text_col)
    bare = F.translate(text, BLANKS, "")
    entries = saved(docs.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(bare, 256)).alias("digest"),
        F.length(bare).alias("length"), F.length(text).alias("chars"),
        F.monotonically_increasing_id().alias("row")), "digest-entries")
    leaves = entries.select(
        (F.spark_partition_id() % runs).alias("run"), "digest", "length",
        F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("unnamed"), "id", "row").alias("best"),
        F.lit(1).cast("long").alias("copies"))
    groups = merge_runs(leaves, runs, fan_in).where("copies > 1").select("digest", "length", "best", "copies")
    return entries.join(groups, ["digest", "length"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (F.col("copies").isNull() | (F.col("best.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return mark_copies(documents(spark, tables_dir))
