"""Token counts from a cache of digests.

A text is known by its digest and a tokenizer by the digest of its model file.
Counts of known texts come from the cache table; of the others, each distinct
text is encoded once and its count appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from .tables import documents, rows_with_ids, rows_without_ids, saved, text_of

CACHE = "version string, digest binary, n_tokens long"


@lru_cache(maxsize=1)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=model)


def _encoder(model: bytes, version: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        for batch in batches:
            counts = [len(processor.encode(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column(0), pa.array(counts, pa.int64())],
                ["version", "digest", "n_tokens"])
    return encode


def count_tokens(docs: DataFrame, model_path: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, n_bytes, n_tokens``.

    ``model_path`` is a SentencePiece model that this process can read, and
    ``cache`` the folder of the cache table, made when missing.  Texts are
    encoded whole, without begin, end or other added tokens.  A null text
    counts as empty and has no tokens.  Rows may repeat or lack an id."""
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    keys = saved(texts.select("id", digest, F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
    misses = saved(keys.groupBy("digest").agg(F.min("id").alias("id")).join(known, "digest", "left_anti"), "misses")
    n_misses, n_rows = misses.count(), keys.count()
    if n_misses:
        wanted = misses.select("id").where("id is not null").distinct()
        if 2 * n_misses < n_rows:
            fresh = rows_with_ids(texts, "id", wanted).unionByName(texts.where("id is null"))
        else:
            fresh = rows_without_ids(texts, "id", keys.select("id").distinct().join(wanted, "id", "left_anti"))
        fresh.select(digest, "text").mapInArrow(_encoder(model, version), CACHE).write.mode("append").parquet(cache)
        known = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
    counts = known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest", "left").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None,
                          cache: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of all documents, and which exceed a context of ``limit``
    tokens.  ``tokenizers`` is the folder of tokenizer files, by default that
    of the environment variable ``TOKENIZER_DIR``."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, tables_dir), model, cache or new_run_folder(spark, "token-cache")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
