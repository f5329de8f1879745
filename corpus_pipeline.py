"""Turns a table of raw documents into sharded training text.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
it keeps; the last adds the shard of each.  ``run`` applies them one after
another, writing each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontamination import benchmark_table, find_leaks
from strata.llm.language_id import keep_identified, learn
from strata.llm.mixing import mixed
from strata.llm.near_dedup import near_copies
from strata.llm.sharding import with_shard
from strata.llm.tables import documents, rows_without_ids, saved


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a language that can be told."""
    return keep_identified(docs, learn(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = saved(near_copies(docs).where("class_id != doc_id").select("doc_id").distinct(), "near-copies")
    return rows_without_ids(docs, "doc_id", copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = saved(find_leaks(docs, benchmark_table(spark, tables_dir)).select("doc_id").distinct(), "leaks")
    return rows_without_ids(docs, "doc_id", leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of each document, of 24 with nearly equal bytes."""
    return with_shard(docs, 24)


STAGES = [
    ("language identification", identify_languages),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder of tables, ready for training."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
