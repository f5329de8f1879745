"""Streaming station jobs: bronze landing, silver, gold, alerts, windowed and
running aggregates, first-delivery deduplication and spell alerts.

Every transformation is the batch function from ``strata.plans``; only the
sources and sinks differ.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import stations as rules
from ..functions.numeric import mean_2dp
from ..operators.dedup import first_deliveries
from ..plans import stations as batch
from ..schemas import DOCK_BRONZE, DOCK_SILVER
from ..sources.files import stream_table
from ..sources.sinks import append, replace
from .pipeline import Layout, Stage, StreamJob


@dataclass
class StationConfig:
    """Settings of the station job."""

    low: float = rules.LOW_THRESHOLD
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: str | None = None
    with_alerts: bool = False


# ------------------------------------------------------------- transforms ---

def empty_station_alerts(bronze: DataFrame) -> DataFrame:
    """One alert per raw reading with no bikes, valid or not."""
    return bronze.filter(F.col("No_Bikes") == 0).select(
        F.lit("empty_station").alias("rule"), "reading_id", "BikepointID", "Neighbourhood",
        "No_Bikes", "No_Empty_Docks", "reading_time")


def low_availability_alerts(silver: DataFrame, threshold: float = rules.LOW_THRESHOLD) -> DataFrame:
    """One alert per silver reading whose rounded availability is below the
    threshold (wider than LOW: empty stations alert too)."""
    return silver.filter(F.col("Availability_Pct") < threshold).select(
        F.lit("low_availability").alias("rule"), "reading_id", "BikepointID", "Neighbourhood",
        "No_Bikes", "No_Empty_Docks", "Availability_Pct", "reading_time")


def windowed_gold(silver: DataFrame, duration: str = "1 hour", delay: str = "2 minutes") -> DataFrame:
    """Gold per neighbourhood and event-time window of ``duration``."""
    timed = silver.filter(F.col("reading_time").isNotNull()).withWatermark("reading_time", delay)
    return (timed.groupBy(F.window("reading_time", duration).alias("w"), "Neighbourhood").agg(
        mean_2dp("No_Bikes", 0).alias("avg_bikes_available"),
        mean_2dp("No_Empty_Docks", 0).alias("avg_empty_docks"),
        mean_2dp("Availability_Pct").alias("avg_availability_pct"),
        F.sum("Total_Docks").alias("total_capacity"),
        F.count(F.lit(1)).alias("total_stations"),
        F.min("No_Bikes").alias("min_bikes"),
        F.max("No_Bikes").alias("max_bikes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "Neighbourhood", "avg_bikes_available", "avg_empty_docks", "avg_availability_pct",
                "total_capacity", "total_stations", "min_bikes", "max_bikes"))


def status_counts(silver: DataFrame) -> DataFrame:
    """Silver readings per neighbourhood and status, over all history."""
    return silver.groupBy("Neighbourhood", "Station_Status").agg(F.count(F.lit(1)).alias("readings"))


# ------------------------------------------------------------------ stages ---

def _source(spark: SparkSession, path: str, config: StationConfig) -> DataFrame:
    return stream_table(spark, path, DOCK_BRONZE, max_files_per_trigger=config.max_files_per_trigger,
                        max_bytes_per_trigger=config.max_bytes_per_trigger)


def station_job(spark: SparkSession, source_path: str, root: str,
                config: StationConfig | None = None, with_bronze: bool = True) -> StreamJob:
    """The station medallion job: bronze (every row as delivered), silver
    (validity rule and derived columns) and gold (per-neighbourhood running
    summary, rewritten whole after every micro-batch).  With
    ``config.with_alerts`` two more stages append empty-station alerts (from
    bronze) and low-availability alerts (from silver) to their own tables."""
    config = config or StationConfig()
    layout = Layout(root)
    bronze_path = layout.table("bronze") if with_bronze else source_path

    def start_bronze(trigger):
        return append(_source(spark, source_path, config), bronze_path,
                      layout.checkpoint("bronze"), trigger=trigger)

    def start_silver(trigger):
        stream = stream_table(spark, bronze_path, DOCK_BRONZE)
        return append(batch.to_silver(stream, config.low), layout.table("silver"),
                      layout.checkpoint("silver"), trigger=trigger)

    def start_gold(trigger):
        stream = stream_table(spark, layout.table("silver"), DOCK_SILVER)
        return replace(batch.neighbourhood_summary(stream), layout.table("gold"),
                       layout.checkpoint("gold"), trigger=trigger)

    def start_empty_alerts(trigger):
        stream = stream_table(spark, bronze_path, DOCK_BRONZE)
        return append(empty_station_alerts(stream), layout.table("alerts_empty_station"),
                      layout.checkpoint("alerts_empty_station"), trigger=trigger)

    def start_low_alerts(trigger):
        stream = stream_table(spark, layout.table("silver"), DOCK_SILVER)
        return append(low_availability_alerts(stream, config.low), layout.table("alerts_low_availability"),
                      layout.checkpoint("alerts_low_availability"), trigger=trigger)

    stages = [Stage("silver", start_silver), Stage("gold", start_gold)]
    if with_bronze:
        stages.insert(0, Stage("bronze", start_bronze))
    if config.with_alerts:
        stages += [Stage("alerts_empty_station", start_empty_alerts),
                   Stage("alerts_low_availability", start_low_alerts)]
    return StreamJob(spark, layout, stages)


def single_stage(spark: SparkSession, root: str, name: str, stream: DataFrame,
                 mode: str = "append") -> StreamJob:
    """A one-stage job writing ``stream`` to ``root/<name>``: appended, or
    replaced whole after each micro-batch (``mode="complete"``)."""
    layout = Layout(root)

    def start(trigger):
        if mode == "append":
            return append(stream, layout.table(name), layout.checkpoint(name), trigger=trigger)
        return replace(stream, layout.table(name), layout.checkpoint(name), trigger=trigger,
                       output_mode=mode)

    return StreamJob(spark, layout, [Stage(name, start)])


def dedup_job(spark: SparkSession, source_path: str, root: str,
              redelivery_window: dt.timedelta = dt.timedelta(minutes=30)) -> StreamJob:
    """Each reading id once, from its earliest delivery (see
    ``operators.dedup``)."""
    layout = Layout(root)

    def start(trigger):
        return first_deliveries(_source(spark, source_path, StationConfig()), layout.table("readings"),
                                layout.checkpoint("readings"), "reading_id", "ingestion_time",
                                redelivery_window, trigger)

    return StreamJob(spark, layout, [Stage("readings", start)])
