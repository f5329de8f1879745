"""Spells of emptiness maintained incrementally from a stream of readings.

A spell is a maximal run of EMPTY readings of a station in reading order; late
readings may split or join spells anywhere in a station's history.  Keeping
the whole history sorted per station, or recomputing it every micro-batch,
does not scale, so the job keeps two small summaries per (station, segment),
a segment being a span of reading time (a day by default), and rebuilds only
what a micro-batch touches:

* ``pieces``: the parts of runs inside one segment (first and last EMPTY
  time, length, and the time of the reading that follows inside the
  segment), keyed by how many non-EMPTY readings precede them in the segment;
* ``segments``: per segment, its number of non-EMPTY readings and its first
  reading time.

Spells are the pieces grouped by run number, where a piece's run number is its
local number plus the non-EMPTY readings of the station's earlier segments.
A micro-batch recomputes the summaries of the (station, segment) pairs it
touched from the history of those segments only, then reassembles the spells
of the touched stations from the summaries (one row per segment or piece,
far smaller than the readings).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import stations as rules
from ..functions.time import SECONDS_PER_DAY
from ..plans import stations as batch
from ..schemas import DOCK_BRONZE
from ..session import materialize
from ..sources.files import stream_table
from .pipeline import Layout, Stage, StreamJob

KEY = "BikepointID"
ORDER = ["reading_time", "ingestion_time", "reading_id"]
SPELLS = T.StructType([
    T.StructField("BikepointID", T.StringType()), *(T.StructField(name, T.TimestampType()) for name in (
        "spell_start", "last_empty_time", "spell_end")), T.StructField("empty_readings", T.LongType())])
BUCKETS = 64


def with_segment(df: DataFrame, seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Tags each reading with its epoch-aligned time segment of ``seconds``."""
    return df.withColumn("segment", F.floor(F.unix_seconds("reading_time") / seconds).cast("long"))


def segment_summaries(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pieces, segments)`` of readings that carry a ``segment`` column and
    are once per reading id.  Rows are shuffled once on (station, segment)."""
    by_segment = readings.repartition(KEY, "segment")
    order = Window.partitionBy(KEY, "segment").orderBy(*ORDER)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    empty = F.col("Station_Status") == rules.EMPTY
    ranked = (by_segment
              .withColumn("local_run", F.sum((~empty).cast("long")).over(upto))
              .withColumn("next_time", F.lead("reading_time").over(order)))
    pieces = (ranked.filter(empty).groupBy(KEY, "segment", "local_run").agg(
        F.min("reading_time").alias("start"),
        F.max("reading_time").alias("last_empty"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct(*[F.col(o) for o in ORDER], F.col("next_time").alias("e")))["e"].alias("end_in_segment")))
    segments = by_segment.groupBy(KEY, "segment").agg(
        F.count(F.when(~empty, 1)).alias("non_empty"),
        F.min("reading_time").alias("first_time"))
    return pieces, segments


def assemble(pieces: DataFrame, segments: DataFrame) -> DataFrame:
    """Spells from segment summaries (at most one row per station-segment
    segment per window partition, so even the busiest station's windows stay
    small)."""
    by_segment = Window.partitionBy(KEY).orderBy("segment")
    offsets = segments.select(
        KEY, "segment",
        F.coalesce(F.sum("non_empty").over(by_segment.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        F.lead("first_time").over(by_segment).alias("next_first_time"))
    placed = pieces.join(offsets, [KEY, "segment"]).withColumn("run", F.col("offset") + F.col("local_run"))
    end = F.coalesce("end_in_segment", "next_first_time")
    return placed.groupBy(KEY, "run").agg(
        F.min("start").alias("spell_start"),
        F.max("last_empty").alias("last_empty_time"),
        F.max(F.struct(F.col("segment"), F.col("local_run"), end.alias("e")))["e"].alias("spell_end"),
        F.sum("n").alias("empty_readings")).select(*SPELLS.names)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _replace_partitions(spark: SparkSession, path: str, fresh: DataFrame, keep_out: DataFrame,
                        keys: list[str], partition: str, values: list) -> None:
    """Rewrite the given partitions of ``path``: their old rows except those
    matching ``keep_out`` on ``keys``, plus ``fresh``.  The new content is
    materialised first when old rows are kept, since it is then computed from
    the partitions it replaces."""
    old = _read(spark, path)
    content = fresh
    if old is not None:
        kept = old.filter(F.col(partition).isin(values)).join(keep_out, keys, "left_anti")
        content = materialize(kept.unionByName(fresh))
    # Rows are clustered by partition value so each folder gets one file.
    (content.repartition(partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))


def spell_batch_writer(spark: SparkSession, layout: Layout, segment_seconds: int = SECONDS_PER_DAY):
    """The ``foreachBatch`` function of the spell job: it may be called again
    with the same batch id after a failure without changing the result."""
    history, pieces_path, segments_path, spells_path = (
        layout.table("history"), layout.table("pieces"), layout.table("segments"), layout.table("spells"))

    def bucket() -> F.Column:
        return F.pmod(F.xxhash64(F.col(KEY)), F.lit(BUCKETS))

    def process(batch_df: DataFrame, batch_id: int) -> None:
        valid = with_segment(batch.silver_rows(batch_df).filter(F.col("reading_time").isNotNull()),
                             segment_seconds)
        # The history is partitioned by segment and batch: a replayed batch
        # overwrites its own partitions instead of adding rows twice.
        (valid.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("segment", "batch").parquet(history))
        # The touched keys are small and reused below: cached for this batch.
        touched = valid.select(KEY, "segment").distinct().persist()
        # The segments this batch touched: a short list (its span of reading time).
        spans = [r["segment"] for r in touched.select("segment").distinct().collect()]
        if not spans:
            touched.unpersist()
            return
        segment_rows = (spark.read.parquet(history).filter(F.col("segment").isin(spans))
                        .join(touched, [KEY, "segment"], "left_semi").drop("batch"))
        pieces, segments = segment_summaries(batch.once_per_reading(segment_rows))
        _replace_partitions(spark, pieces_path, pieces, touched, [KEY, "segment"], "segment", spans)
        _replace_partitions(spark, segments_path, segments, touched, [KEY, "segment"], "segment", spans)

        stations = touched.select(KEY).distinct().withColumn("bucket", bucket()).persist()
        spells = assemble(
            spark.read.parquet(pieces_path).join(stations.select(KEY), KEY, "left_semi"),
            spark.read.parquet(segments_path).join(stations.select(KEY), KEY, "left_semi"))
        buckets = [r["bucket"] for r in stations.select("bucket").distinct().collect()]
        _replace_partitions(spark, spells_path, spells.withColumn("bucket", bucket()),
                            stations.select(KEY), [KEY], "bucket", buckets)
        stations.unpersist()
        touched.unpersist()

    return process


def spell_job(spark: SparkSession, source_path: str, root: str,
              segment_seconds: int = SECONDS_PER_DAY) -> StreamJob:
    """The streaming job keeping ``root/spells`` current.  Shorter segments
    (an hour, say) keep a very busy station's segments small at the price of
    more summary rows; the length must stay the same for the life of the
    job's tables."""
    layout = Layout(root)
    process = spell_batch_writer(spark, layout, segment_seconds)

    def start(trigger):
        source = stream_table(spark, source_path, DOCK_BRONZE)
        writer = source.writeStream.foreachBatch(process).option("checkpointLocation",
                                                                 layout.checkpoint("spells"))
        return trigger.apply(writer).start()

    return StreamJob(spark, layout, [Stage("spells", start)])
