"""Streaming sinks and triggers.

* ``append`` adds each micro-batch to a Parquet table.  The file sink keeps a
  commit log beside the data, so a replayed batch is never written twice.
* ``replace`` writes a whole table after every micro-batch, for running
  aggregates in complete mode, which the Parquet sink does not support.  Each
  result gets a folder of its own, which counts once it is complete, so readers
  (``read_replaced``) always see one whole result, the last before or after a
  micro-batch, and a replayed batch is harmless.

Every query gets its own checkpoint folder.  Restarting a query on the same
checkpoint resumes after the last committed batch, without loss or repeat.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..session import new_run_folder
from .files import file_system, read_written

RESULT = "result-"  # begins the name of each result's folder
KEPT = 3            # results kept for readers that have begun with an earlier one


@dataclass
class Trigger:
    """How a query is triggered: ``available_now`` drains what exists and
    stops; otherwise it runs continuously every ``interval``."""

    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet table in a fresh run folder and read back."""
    return written_together({"table": df}, label)["table"]


def written_together(tables: dict[str, DataFrame], label: str) -> dict[str, DataFrame]:
    """Several results written as Parquet tables beside each other in one fresh
    run folder, and read back."""
    root = new_run_folder(next(iter(tables.values())).sparkSession, label)
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
    return {name: df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}") for name, df in tables.items()}


def append(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
           trigger: Trigger | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append each micro-batch to the Parquet table at ``path``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = (trigger or Trigger()).apply(writer)
    return writer.start(path)


def complete_results(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete results of a replaced table, oldest first."""
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
    results = [f"{path}/{name}" for name in names if name.startswith(RESULT)]
    return [result for result in results if fs.exists(file_system(spark, f"{result}/_SUCCESS")[1])]


def read_replaced(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table at ``path``: its last complete result, or all of its files if no
    stream replaces it.  With a ``schema``, a table that no row has reached yet is
    empty."""
    results = complete_results(spark, path)
    if schema is not None and not results:
        return read_written(spark, path, schema)
    return spark.read.parquet(results[-1] if results else path)


def replacing_writer(spark: SparkSession, path: str,
                     summarise: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that makes each micro-batch's result (or what
    ``summarise`` makes of it) the content of the table at ``path``.

    Of the results that it wrote itself it deletes all but the last ones."""
    own: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/{RESULT}{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        (summarise(batch) if summarise else batch).write.parquet(target)
        own.append(target)
        while len(own) > KEPT:
            fs, folder = file_system(spark, own.pop(0))
            fs.delete(folder, True)

    return write


def replace(df: DataFrame, path: str, checkpoint: str, name: str | None = None, trigger: Trigger | None = None,
            output_mode: str = "complete", summarise: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Replace the table at ``path`` with each micro-batch's full result."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(replacing_writer(df.sparkSession, path, summarise))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = (trigger or Trigger()).apply(writer)
    return writer.start()
