"""Streaming weather jobs: bronze landing, range-checked silver, per-minute
gold (complete, or closed windows only), deduplication and message parsing."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import weather as rules
from ..operators.dedup import first_deliveries
from ..plans import weather as batch
from ..schemas import WEATHER_BRONZE, WEATHER_SILVER
from ..sources.files import read_written, stream_table
from ..sources.sinks import append, replace
from .pipeline import Layout, Stage, StreamJob

WATERMARK = "2 minutes"
WINDOW = "1 minute"


@dataclass
class WeatherConfig:
    """Settings of the weather job: valid ranges (inclusive), length of gold's
    windows, watermark delay, and how much of a backlog is taken at once."""

    temperature: tuple[float, float] = rules.TEMPERATURE_RANGE
    humidity: tuple[float, float] = rules.HUMIDITY_RANGE
    window: str = WINDOW
    delay: str = WATERMARK
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: str | None = None


def gold(silver: DataFrame, window: str = WINDOW, delay: str = WATERMARK) -> DataFrame:
    """Per-minute city averages of a silver stream under a watermark."""
    return batch.window_summary(silver.withWatermark("event_time", delay), window)


def weather_job(spark: SparkSession, source_path: str, root: str, config: WeatherConfig | None = None,
                with_bronze: bool = True) -> StreamJob:
    """Weather medallion job: bronze as delivered, silver range-checked, gold
    per city and window kept complete (late rows still count).  Without bronze,
    silver reads the bronze table at ``source_path``."""
    layout, config = Layout(root), config or WeatherConfig()
    limits = {"max_files_per_trigger": config.max_files_per_trigger, "max_bytes_per_trigger": config.max_bytes_per_trigger}
    bronze_path = layout.table("bronze") if with_bronze else source_path

    def start_bronze(trigger):
        return append(stream_table(spark, source_path, WEATHER_BRONZE, **limits), bronze_path,
                      layout.checkpoint("bronze"), trigger=trigger)

    def start_silver(trigger):
        stream = stream_table(spark, bronze_path, WEATHER_BRONZE, **limits)
        silver = batch.to_silver(stream, temperature=config.temperature, humidity=config.humidity)
        return append(silver, layout.table("silver"), layout.checkpoint("silver"), trigger=trigger)

    def start_gold(trigger):
        stream = stream_table(spark, layout.table("silver"), WEATHER_SILVER)
        return replace(gold(stream, config.window, config.delay), layout.table("gold"), layout.checkpoint("gold"),
                       trigger=trigger)

    stages = [Stage("silver", start_silver), Stage("gold", start_gold)]
    return StreamJob(spark, layout, [Stage("bronze", start_bronze), *stages] if with_bronze else stages)


def landing_job(spark: SparkSession, stream: DataFrame, root: str) -> StreamJob:
    """Bronze from a source that doesn't say when its rows arrive.

    Rows taken in together get one ``ingestion_time``, the clock at the start of
    their micro-batch, which its checkpoint keeps for a repetition.  Should the
    clock of a restarted job be behind, rows get the last time already stored."""
    layout = Layout(root)

    def start(trigger):
        landed = read_written(spark, layout.table("bronze"), WEATHER_BRONZE)
        last = landed.agg(F.unix_micros(F.max("ingestion_time"))).first()[0] or 0
        stamp = F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit(last)))
        stamped = stream.withColumn("ingestion_time", stamp).select(*WEATHER_BRONZE.names)
        return append(stamped, layout.table("bronze"), layout.checkpoint("bronze"), trigger=trigger)

    return StreamJob(spark, layout, [Stage("bronze", start)])


def replay(table: DataFrame, arrival: str, slices: int, path: str, job: StreamJob) -> StreamJob:
    """Feed a stored table to a job that reads the folder ``path``, in slices of
    equal arrival time, so that watermarks move as they did when it arrived."""
    micros = F.unix_micros(arrival)
    least, most = table.agg(F.min(micros), F.max(micros)).first()
    if least is None:
        table.write.mode("append").parquet(path)
        return job.drain()
    step = (most - least) // slices + 1
    for begin in range(least, most + 1, step):
        slice_ = table.filter((F.col(arrival) >= F.timestamp_micros(F.lit(begin)))
                              & (F.col(arrival) < F.timestamp_micros(F.lit(begin + step))))
        slice_.write.mode("append").parquet(path)
        job.drain()
    return job


def closed_window_job(spark: SparkSession, silver: DataFrame, root: str) -> StreamJob:
    """Per-minute city averages emitted once, when the watermark closes the
    window; rows arriving after that are ignored."""
    layout = Layout(root)

    def start(trigger):
        return append(gold(silver), layout.table("closed"), layout.checkpoint("closed"),
                      trigger=trigger)

    return StreamJob(spark, layout, [Stage("closed", start)])


def distinct_job(spark: SparkSession, stream: DataFrame, root: str, key: str, arrival: str) -> StreamJob:
    """Each ``key`` once, for feeds whose repeats are identical copies.

    Copies share their ``arrival`` time, so a micro-batch is compared only with
    rows written from its own arrival times on.  Files may come in any order and
    however late: nothing is dropped but repeats."""
    layout = Layout(root)

    def start(trigger):
        return first_deliveries(stream, layout.table("distinct"), layout.checkpoint("distinct"), key, arrival,
                                dt.timedelta(0), trigger)

    return StreamJob(spark, layout, [Stage("distinct", start)])
