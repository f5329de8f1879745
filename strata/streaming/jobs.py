"""Runnable streaming jobs over a folder of source tables.

Each function starts the job's streaming queries on a fresh run folder under
the shared checkpoint root, lets them drain what is available
(``availableNow``), and returns the resulting table read back from storage.
Run continuously instead with ``StreamJob.start()`` on the same builders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import stations as rules
from ..operators.dedup import read_first_deliveries
from ..plans import stations as station_batch
from ..plans import weather as weather_batch
from ..plans.station_analytics import approx_distinct_stations_batch
from ..schemas import (DOCK_BRONZE, DOCK_GOLD, DOCK_SILVER, WEATHER_BRONZE, WEATHER_GOLD,
                       WEATHER_MESSAGES, WEATHER_SILVER)
from ..session import new_run_folder
from ..sources.files import read_written, stream_source, stream_table, table_path
from ..sources.messages import parse_messages
from ..sources.sinks import read_replaced
from . import stations as st
from . import weather as wx
from .pipeline import StreamJob
from .spells import SPELLS, spell_job


def _source(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, name)


def _read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return read_replaced(spark, path).select(*columns)


# ------------------------------------------------------------------ station ---

def run_station_job(spark: SparkSession, tables_dir: str, low: float = rules.LOW_THRESHOLD,
                    label: str = "station") -> StreamJob:
    """Bronze, silver and gold over the raw readings, drained stage by stage."""
    job = st.station_job(spark, _source(tables_dir, "dock_readings"), new_run_folder(spark, label),
                         st.StationConfig(low=low))
    return job.drain()


def dock_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading files landed into bronze as an append-only stream."""
    stream = stream_source(spark, tables_dir, "dock_readings")
    job = st.single_stage(spark, new_run_folder(spark, "dock-bronze"), "bronze", stream).drain()
    return _read(spark, job.layout.table("bronze"), DOCK_BRONZE.names)


def dock_silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze readings streamed into silver: invalid rows dropped, docks,
    availability and status derived."""
    stream = stream_source(spark, tables_dir, "dock_readings")
    job = st.single_stage(spark, new_run_folder(spark, "dock-silver"), "silver",
                          station_batch.to_silver(stream)).drain()
    return _read(spark, job.layout.table("silver"), DOCK_SILVER.names)


def neighbourhood_gold_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-neighbourhood summary of silver, rewritten each micro-batch."""
    job = st.station_job(spark, _source(tables_dir, "dock_readings"),
                         new_run_folder(spark, "dock-gold"), with_bronze=False).drain()
    return _read(spark, job.layout.table("gold"), DOCK_GOLD.names)


def station_medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station job end to end; returns gold after every stage drained."""
    job = run_station_job(spark, tables_dir, label="station-medallion")
    return _read(spark, job.layout.table("gold"), DOCK_GOLD.names)


def layer_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each layer the station job wrote, and whether its stored
    schema (names, order, types) equals the declared one."""
    job = run_station_job(spark, tables_dir, label="station-verify")
    declared = {"bronze": DOCK_BRONZE, "silver": DOCK_SILVER, "gold": DOCK_GOLD}
    tables = {layer: job.table(layer) for layer in declared}
    matches = F.lit(None).cast("boolean")
    for layer, schema in declared.items():
        stored = [(f.name, f.dataType) for f in tables[layer].schema.fields]
        wanted = [(f.name, f.dataType) for f in schema.fields]
        matches = F.when(F.col("layer") == layer, F.lit(stored == wanted)).otherwise(matches)
    counts = station_batch.layer_counts_of(tables["bronze"], tables["silver"], tables["gold"])
    return counts.withColumn("schema_ok", matches)


def reprocess_station_layers(spark: SparkSession, tables_dir: str,
                             low: float = rules.LOW_THRESHOLD) -> DataFrame:
    """Silver and gold rebuilt from the whole bronze history into fresh tables
    with fresh checkpoints (for example after changing the LOW threshold);
    returns the rebuilt silver.  Existing tables are not touched, and the new
    queries can keep running incrementally afterwards."""
    job = st.station_job(spark, _source(tables_dir, "dock_readings"),
                         new_run_folder(spark, "station-reprocess"), st.StationConfig(low=low),
                         with_bronze=False).drain()
    return _read(spark, job.layout.table("silver"), DOCK_SILVER.names)


def alert_empty_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for every raw reading with no bikes, appended to an alert table."""
    stream = stream_source(spark, tables_dir, "dock_readings")
    job = st.single_stage(spark, new_run_folder(spark, "alert-empty"), "alerts",
                          st.empty_station_alerts(stream)).drain()
    return spark.read.parquet(job.layout.table("alerts"))


def alert_low_availability(spark: SparkSession, tables_dir: str,
                           threshold: float = rules.LOW_THRESHOLD) -> DataFrame:
    """An alert for every silver reading below the availability threshold."""
    stream = stream_source(spark, tables_dir, "dock_readings")
    alerts = st.low_availability_alerts(station_batch.to_silver(stream), threshold)
    job = st.single_stage(spark, new_run_folder(spark, "alert-low"), "alerts", alerts).drain()
    return spark.read.parquet(job.layout.table("alerts"))


def reading_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading id once, from its earliest delivery, with bounded state."""
    job = st.dedup_job(spark, _source(tables_dir, "dock_readings"),
                       new_run_folder(spark, "reading-dedup")).drain()
    return read_first_deliveries(spark, job.layout.table("readings"), DOCK_BRONZE, "reading_id", "ingestion_time")


def _silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = stream_source(spark, tables_dir, "dock_readings")
    return station_batch.silver_rows(stream)


def running_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running silver count per neighbourhood and status (no window)."""
    job = st.single_stage(spark, new_run_folder(spark, "status-counts"), "counts",
                          st.status_counts(_silver_stream(spark, tables_dir)), mode="complete").drain()
    return _read(spark, job.layout.table("counts"), ["Neighbourhood", "Station_Status", "readings"])


def neighbourhood_windowed_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold per neighbourhood and event-time hour, kept complete."""
    job = st.single_stage(spark, new_run_folder(spark, "windowed-gold"), "gold",
                          st.windowed_gold(_silver_stream(spark, tables_dir)), mode="complete").drain()
    return job.table("gold")


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per neighbourhood, kept as a
    running sketch in the stream's state."""
    job = st.single_stage(spark, new_run_folder(spark, "distinct-stations"), "stations",
                          approx_distinct_stations_batch(_silver_stream(spark, tables_dir)),
                          mode="complete").drain()
    return _read(spark, job.layout.table("stations"), ["Neighbourhood", "readings", "approx_stations"])


def empty_alert_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spell alerts maintained by a stream over the raw readings."""
    job = spell_job(spark, _source(tables_dir, "dock_readings"),
                    new_run_folder(spark, "empty-spells")).drain()
    return read_written(spark, job.layout.table("spells"), SPELLS).select(*SPELLS.names)


# ------------------------------------------------------------------ weather ---

def run_weather_job(spark: SparkSession, tables_dir: str, label: str = "weather") -> StreamJob:
    """Bronze, silver and gold over the raw weather readings, drained stage by stage."""
    return wx.weather_job(spark, _source(tables_dir, "weather_readings"),
                          new_run_folder(spark, label)).drain()


def weather_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather reading files landed into bronze as an append-only stream."""
    stream = stream_source(spark, tables_dir, "weather_readings")
    job = st.single_stage(spark, new_run_folder(spark, "weather-bronze"), "bronze", stream).drain()
    return _read(spark, job.layout.table("bronze"), WEATHER_BRONZE.names)


def weather_silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather bronze streamed into silver: in-range readings, event time renamed."""
    stream = stream_source(spark, tables_dir, "weather_readings")
    job = st.single_stage(spark, new_run_folder(spark, "weather-silver"), "silver",
                          weather_batch.to_silver(stream)).drain()
    return _read(spark, job.layout.table("silver"), WEATHER_SILVER.names)


def weather_gold_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute city averages of silver, kept complete so late rows still count."""
    stream = stream_source(spark, tables_dir, "weather_readings")
    job = st.single_stage(spark, new_run_folder(spark, "weather-gold"), "gold",
                          wx.gold(weather_batch.silver_rows(stream)), mode="complete").drain()
    return _read(spark, job.layout.table("gold"), WEATHER_GOLD.names)


def weather_medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather job end to end; returns gold after every stage drained."""
    job = run_weather_job(spark, tables_dir, label="weather-medallion")
    return _read(spark, job.layout.table("gold"), WEATHER_GOLD.names)


def weather_gold_closed_windows(spark: SparkSession, tables_dir: str, slices: int = 8) -> DataFrame:
    """Per-minute city averages emitted once their window closes under the
    2-minute watermark (append mode); later rows for a closed window are
    ignored.  The stored readings are replayed in ``slices`` of arrival time."""
    root = new_run_folder(spark, "weather-closed")
    readings = weather_batch.readings(spark, tables_dir)
    readings.limit(0).write.parquet(f"{root}/arrivals")  # a stream can only start on a folder that exists
    stream = stream_table(spark, f"{root}/arrivals", WEATHER_BRONZE)
    job = wx.closed_window_job(spark, weather_batch.silver_rows(stream), root)
    wx.replay(readings, "ingestion_time", slices, f"{root}/arrivals", job)
    return read_written(spark, job.layout.table("closed"), WEATHER_GOLD)


def reprocess_weather_layers(
        spark: SparkSession, tables_dir: str, config: wx.WeatherConfig = wx.WeatherConfig(
            temperature=(5, 45), humidity=(20, 95), window="5 minutes")) -> DataFrame:
    """Weather silver and gold rebuilt from the whole bronze history under other
    settings, into fresh tables with fresh checkpoints; returns gold.  Existing
    tables are not touched."""
    job = wx.weather_job(spark, _source(tables_dir, "weather_readings"), new_run_folder(spark, "weather-reprocess"),
                         config, with_bronze=False).drain()
    return _read(spark, job.layout.table("gold"), WEATHER_GOLD.names)


def weather_source_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = 16,
                          max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Readings of a source without arrival times landed in bronze, each portion
    stamped with the time it was taken in."""
    stream = stream_source(spark, tables_dir, "weather_readings", max_files_per_trigger=max_files_per_trigger,
                           max_bytes_per_trigger=max_bytes_per_trigger).drop("ingestion_time")
    job = wx.landing_job(spark, stream, new_run_folder(spark, "weather-landing")).drain()
    return read_written(spark, job.layout.table("bronze"), WEATHER_BRONZE)


def weather_readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source reading (counter value) once, in whatever order files arrive."""
    stream = stream_source(spark, tables_dir, "weather_readings")
    job = wx.distinct_job(spark, stream, new_run_folder(spark, "weather-dedup"), "value", "ingestion_time").drain()
    return read_first_deliveries(spark, job.layout.table("distinct"), WEATHER_BRONZE, "value", "ingestion_time")


def weather_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broker message once, in whatever order files arrive."""
    stream = stream_source(spark, tables_dir, "weather_messages")
    job = wx.distinct_job(spark, stream, new_run_folder(spark, "message-dedup"), "msg_id", "enqueued_time").drain()
    return read_first_deliveries(spark, job.layout.table("distinct"), WEATHER_MESSAGES, "msg_id", "enqueued_time")


def weather_message_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages parsed into typed bronze rows; malformed text is kept in
    ``_corrupt_record`` and never fails the stream."""
    stream = stream_source(spark, tables_dir, "weather_messages")
    job = st.single_stage(spark, new_run_folder(spark, "message-ingest"), "bronze",
                          parse_messages(stream, keep=["msg_id", "enqueued_time"])).drain()
    return spark.read.parquet(job.layout.table("bronze"))
