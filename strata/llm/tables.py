"""Tables that the corpus operators share: intermediate results written once
to the shared folder, and lookups of rows by id that fit any number of ids."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder

# Ids are sent to every executor only up to this many (16 MB of longs).
BROADCAST_IDS = 2_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of tables.

    Python workers are told where this process has the package, for sessions
    that neither ship nor install it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return table(spark, tables_dir, "documents")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read back,
    so later steps neither repeat its work nor lose it with an executor."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """A text column in which null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def repeat_rows(df: DataFrame, key: str, copies: DataFrame) -> DataFrame:
    """Each row of ``df`` as often as ``copies`` (two columns, a distinct key and
    a number) says; rows with another key are dropped.  Null is a key too."""
    copies = copies.toDF("__key", "__copies").where("__copies > 0").hint("shuffle_hash")
    return df.join(copies, F.col(key).eqNullSafe(F.col("__key"))) \
        .withColumn("__copies", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*df.columns)


def rows_with_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``ids`` (one column, distinct).

    Up to ``BROADCAST_IDS`` ids are counted and broadcast, so the wide rows
    stay where they are; more ids are joined with a shuffle."""
    ids = ids.toDF(key)
    if ids.count() <= BROADCAST_IDS:
        return df.join(F.broadcast(ids), key, "left_semi")
    return df.join(ids.hint("shuffle_hash"), key, "left_semi")


def rows_without_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is null or not in ``ids``; joined like
    in :func:`rows_with_ids`."""
    ids = ids.toDF(key)
    if ids.count() <= BROADCAST_IDS:
        return df.join(F.broadcast(ids), key, "left_anti")
    return df.join(ids.hint("shuffle_hash"), key, "left_anti")
