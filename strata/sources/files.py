"""Batch and streaming access to Parquet tables.

A table is addressed by a path.  It may be a folder of Parquet files (the usual
layout, and what a file sink writes) or a single Parquet file; a folder written
by a streaming file sink is read through its commit log, so readers never see
files of an unfinished micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Where a named source table lives inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of a Parquet table with an optional declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one of the named source tables under its declared schema."""
    return read_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS.get(name))


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that a job writes; it has no rows until the first are written."""
    fs, hadoop_path = file_system(spark, path)
    return read_table(spark, path, schema) if fs.exists(hadoop_path) else spark.createDataFrame([], schema)


def streamed_folder(spark: SparkSession, path: str) -> str:
    """``path``, made if missing: a stream can only start on a folder that exists."""
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path`` (local disk, HDFS or an object
    store), and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streaming file source needs a folder; a single file is read as its
    folder restricted to that file name."""
    stripped = path.rstrip("/")
    if _is_file(spark, stripped):
        folder, _, name = stripped.rpartition("/")
        return folder, name
    return stripped, None


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Streaming read of a Parquet table: existing files first, then each new
    one.  The schema is declared, never inferred."""
    folder, single = _stream_location(spark, path)
    reader = spark.readStream.schema(schema).format("parquet")
    if single:
        reader = reader.option("pathGlobFilter", single)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(folder)


def stream_source(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    """Streaming read of a named source table under its declared schema."""
    return stream_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], **options)


def source_rate(spark: SparkSession, rows_per_second: int = 5,
                rows_per_batch: int | None = None) -> DataFrame:
    """Synthetic ``(timestamp, value)`` ticks; ``value`` counts from 0.

    With ``rows_per_batch`` every micro-batch holds exactly that many ticks
    (``rate-micro-batch``), so runs are repeatable.
    """
    if rows_per_batch:
        return (spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", str(rows_per_batch)).load())
    return (spark.readStream.format("rate")
            .option("rowsPerSecond", str(rows_per_second)).load())
