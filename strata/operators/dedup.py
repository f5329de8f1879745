"""Exactly-once, first-delivery deduplication of a stream, kept in the JVM.

Each micro-batch is reduced to the earliest delivery of each id (a map-side
combined aggregate), then anti-joined against the ids the output table already
holds from the last ``window`` of arrival time, and appended.  The output is
partitioned by arrival day (days since the epoch) and its files hold
contiguous arrival ranges, so the lookup reads only the day folders and row
groups the window touches: the state consulted is bounded by the redelivery
window, not by history.

Replaying a micro-batch after a failure is harmless: rows it already wrote are
found by the anti-join and not written again, and a failed write commits
nothing.  The earliest copy is chosen inside each batch.  Should a batch bring an
earlier copy than the one stored, it is written too, and the key and arrival of
the stored one are noted beside the table; ``read_first_deliveries`` leaves those
out.  Batches that follow the order of arrival note nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..session import materialize
from ..sources.files import read_written
from .latest import earliest_per_key

PARTITION = "arrival_day"
DAY_US = 86_400_000_000
REPLACED = "_replaced"  # readers of the table skip folders that begin so


def first_delivery_writer(spark: SparkSession, path: str, key: str, arrival: str,
                          window: dt.timedelta):
    """``foreachBatch`` function appending each id's first delivery to ``path``."""
    lookback_us = int(window.total_seconds() * 1_000_000)

    def process(batch: DataFrame, batch_id: int) -> None:
        columns = batch.columns
        firsts = earliest_per_key(batch, [key], [arrival], [c for c in columns if c != key]) \
            .select(*columns)
        # The days on which other copies of this batch's rows can have arrived,
        # a few numbers, and the earliest moment among them.
        micros = F.unix_micros(arrival)
        days = batch.select(F.explode(F.array(micros - lookback_us, micros, micros + lookback_us)).alias("at")) \
            .where("at IS NOT NULL").groupBy(F.floor(F.col("at") / DAY_US).alias("day")).agg(F.min("at").alias("at")).collect()
        fresh, replaced = firsts, None
        try:
            existing = spark.read.parquet(path)
        except AnalysisException:
            existing = None
        if existing is not None:
            recent = F.col(arrival).isNull()  # rows without arrival time have a folder of their own
            if days:
                recent = recent | (F.col(PARTITION).isin([r.day for r in days])
                                   & (F.col(arrival) >= F.timestamp_micros(F.lit(min(r["at"] for r in days)))))
            seen = existing.filter(recent).select(F.col(key).alias("__seen"), F.col(arrival).alias("__arrival"))
            same = F.col(key).eqNullSafe(F.col("__seen"))
            earlier = F.coalesce(F.col(arrival) < F.col("__arrival"), F.lit(False))
            fresh = firsts.join(seen, same & ~earlier, "left_anti")
            replaced = seen.join(firsts.select(key, arrival), same & earlier).select("__seen", "__arrival")
            if not replaced.isEmpty():
                replaced = materialize(replaced)  # before the table changes
            else:
                replaced = None
        # Range-partitioning on arrival makes each task write one or two day
        # folders, each file covering a narrow arrival range.
        (fresh.withColumn(PARTITION, F.floor(F.unix_seconds(arrival) / 86400))
         .repartitionByRange(PARTITION, arrival)
         .write.mode("append").partitionBy(PARTITION).parquet(path))
        if replaced is not None:
            replaced.write.mode("append").parquet(f"{path}/{REPLACED}")

    return process


def read_first_deliveries(spark: SparkSession, path: str, schema: T.StructType, key: str, arrival: str) -> DataFrame:
    """The deduplicated table: each ``key`` once, from its earliest delivery."""
    table = read_written(spark, path, schema).select(*schema.names)
    noted = T.StructType([T.StructField("__seen", schema[key].dataType), T.StructField("__arrival", schema[arrival].dataType)])
    replaced = read_written(spark, f"{path}/{REPLACED}", noted)
    return table.join(replaced, F.col(key).eqNullSafe(F.col("__seen")) & (F.col(arrival) == F.col("__arrival")), "left_anti")


def first_deliveries(stream: DataFrame, path: str, checkpoint: str, key: str, arrival: str,
                     window: dt.timedelta, trigger) -> StreamingQuery:
    """Start the deduplicating stream into ``path``."""
    spark = stream.sparkSession
    writer = (stream.writeStream.foreachBatch(first_delivery_writer(spark, path, key, arrival, window))
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()
