"""Streaming jobs over all sources of a kind: one history and one summary of the
station feeds, and one clean table of sensor readings and broker messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import stations as rules
from ..functions import weather as weather_rules
from ..functions.numeric import mean_2dp_of_decimals
from ..operators.dedup import first_deliveries
from ..operators.quality import normal_form, quarantine
from ..plans import fleet
from ..plans.stations import neighbourhood_summary
from ..schemas import DOCK_BRONZE, DOCK_FEED_V2, WEATHER_BRONZE, WEATHER_MESSAGES
from ..session import new_run_folder
from ..sources.files import stream_source, stream_table, streamed_folder
from ..sources.messages import message_reasons
from ..sources.sinks import append, replace, written
from .pipeline import Layout, Stage, StreamJob

MISSING_TIME = "missing_reading_time"
SENSORS, MESSAGES = "sensors", "messages"

FLEET_BRONZE = T.StructType([*DOCK_BRONZE.fields, *[f for f in DOCK_FEED_V2 if f.name not in DOCK_BRONZE.names],
                             T.StructField("source", T.StringType())])
MERGED_SILVER = T.StructType([T.StructField(name, kind) for name, kind in (
    ("source", T.StringType()), ("id", T.LongType()), ("arrival", T.TimestampType()), ("event_time", T.TimestampType()),
    ("city", T.StringType()), ("temperature", T.DoubleType()), ("humidity", T.IntegerType()), ("wind_speed", T.DoubleType()))])
MERGED_CHECKED = T.StructType([*MERGED_SILVER.fields, T.StructField("body", T.StringType()),
                               T.StructField("reasons", T.ArrayType(T.StringType()))])
MERGED_GOLD = T.StructType([T.StructField(name, kind) for name, kind in (
    ("window_start", T.TimestampType()), ("window_end", T.TimestampType()), ("city", T.StringType()),
    ("avg_temperature", T.DoubleType()), ("avg_humidity", T.DoubleType()), ("total_readings", T.LongType()),
    ("message_readings", T.LongType()))])


# ------------------------------------------------------------------ fleet ---

def current_stations(readings: DataFrame) -> DataFrame:
    """The latest valid reading of each station, as the reading history has it."""
    latest = F.max(F.struct("reading_time", fleet.version().alias("best"))).alias("latest")
    return fleet.identified(readings).filter(rules.is_valid_reading()).groupBy("station").agg(latest)


def fleet_summary(latest: DataFrame) -> DataFrame:
    """One row per neighbourhood, in which each station counts once."""
    state = latest.select("latest.best.*").withColumn("Neighbourhood", normal_form("Neighbourhood")) \
        .withColumn("Total_Docks", rules.total_docks()).withColumn("Availability_Pct", rules.availability_pct())
    return neighbourhood_summary(state).withColumnRenamed("Neighbourhood", "neighbourhood")


def fleet_job(spark: SparkSession, older: DataFrame, newer: list[DataFrame], root: str) -> StreamJob:
    """The station job over all feeds, given as streams.

    ``bronze`` keeps every row, ``quarantine`` those that can't be used, with
    reasons.  ``versions`` gets the best versions of the readings in each
    micro-batch; ``fleet_history`` merges them.  ``gold`` holds the current summary
    per neighbourhood; its stream remembers one reading per station.  The best of
    the best is the same however rows are split, and a repeated micro-batch
    changes nothing."""
    layout = Layout(root)

    def bronze() -> DataFrame:
        return stream_table(spark, streamed_folder(spark, layout.table("bronze")), FLEET_BRONZE)

    def start_bronze(trigger):
        rows = fleet.one_format(older, *newer).select(*FLEET_BRONZE.names)
        return append(rows, layout.table("bronze"), layout.checkpoint("bronze"), trigger=trigger)

    def start_quarantine(trigger):
        untimed = F.when(F.col("reading_time").isNull(), F.array(F.lit(MISSING_TIME))).otherwise(F.array().cast("array<string>"))
        rejected = quarantine(bronze(), F.concat(rules.invalid_reasons(), untimed))
        return append(rejected, layout.table("quarantine"), layout.checkpoint("quarantine"), trigger=trigger)

    def start_versions(trigger):
        def write(batch: DataFrame, batch_id: int) -> None:
            fleet.best_versions(batch).write.mode("append").parquet(layout.table("versions"))

        return trigger.apply(fleet.identified(bronze()).writeStream.foreachBatch(write).option(
            "checkpointLocation", layout.checkpoint("versions"))).start()

    def start_gold(trigger):
        return replace(current_stations(bronze()), layout.table("gold"), layout.checkpoint("gold"), trigger=trigger,
                       summarise=fleet_summary)

    return StreamJob(spark, layout, [Stage("bronze", start_bronze), Stage("quarantine", start_quarantine),
                                     Stage("versions", start_versions), Stage("gold", start_gold)])


def fleet_history(job: StreamJob) -> DataFrame:
    """The reading history that a fleet job has gathered so far."""
    return fleet.history_of(job.table("versions").groupBy("station", "reading_time").agg(
        F.max("best").alias("best"), F.max("older").alias("older")))


def fleet_medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station job over all feeds end to end: writes the history and returns
    the current summary per neighbourhood."""
    job = fleet_job(spark, stream_source(spark, tables_dir, "dock_readings"),
                    [stream_source(spark, tables_dir, name) for name in fleet.NEWER_FEEDS],
                    new_run_folder(spark, "fleet-medallion")).drain()
    written(fleet_history(job), "fleet-history")
    return job.table("gold")


# ---------------------------------------------------------------- weather ---

def checked_weather(sensors: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of both sources in one form, with the reasons why a row can't be used."""
    ranges = weather_rules.range_reasons()
    columns = [F.col("timestamp").alias("event_time"), "city", F.col("temperature").cast("double").alias("temperature"), "humidity"]
    measured = sensors.select(F.lit(SENSORS).alias("source"), F.col("value").alias("id"), F.col("ingestion_time").alias("arrival"),
                              *columns, ranges.alias("reasons"))
    sent = message_reasons(messages).select(
        F.lit(MESSAGES).alias("source"), F.col("msg_id").alias("id"), F.col("enqueued_time").alias("arrival"), *columns,
        "wind_speed", "body", F.concat("reasons", ranges).alias("reasons"))
    return sent.unionByName(measured, allowMissingColumns=True)


def merged_gold(silver: DataFrame, window: str = "1 minute") -> DataFrame:
    """Means per city and window over both sources; late rows count too."""
    return silver.groupBy(F.window("event_time", window).alias("w"), normal_form("city").alias("city")).agg(
        mean_2dp_of_decimals("temperature").alias("avg_temperature"), mean_2dp_of_decimals("humidity").alias("avg_humidity"),
        F.count(F.lit(1)).alias("total_readings"), F.count(F.when(F.col("source") == MESSAGES, 1)).alias("message_readings")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "avg_temperature",
                "avg_humidity", "total_readings", "message_readings")


def merged_weather_job(spark: SparkSession, sensors: DataFrame, messages: DataFrame, root: str) -> StreamJob:
    """One weather job over both sources, given as streams.

    Repeats are left out first, sensor readings by counter value and messages by
    id.  ``checked`` holds what is left in one form, so that each message is parsed
    once.  From there rows go to ``silver`` or, with reasons, to ``quarantine``;
    ``gold`` has one row per city and minute."""
    layout = Layout(root)
    sources = {SENSORS: (sensors, "value", "ingestion_time", WEATHER_BRONZE),
               MESSAGES: (messages, "msg_id", "enqueued_time", WEATHER_MESSAGES)}

    def distinct(name: str) -> Stage:
        stream, key, arrival, _ = sources[name]
        return Stage(name, lambda trigger: first_deliveries(
            stream, layout.table(name), layout.checkpoint(name), key, arrival, dt.timedelta(0), trigger))

    def start_checked(trigger):
        streams = [stream_table(spark, streamed_folder(spark, layout.table(name)), schema).select(*schema.names)
                   for name, (_, _, _, schema) in sources.items()]
        return append(checked_weather(*streams).select(*MERGED_CHECKED.names), layout.table("checked"),
                      layout.checkpoint("checked"), trigger=trigger)

    def checked() -> DataFrame:
        return stream_table(spark, streamed_folder(spark, layout.table("checked")), MERGED_CHECKED)

    def start_silver(trigger):
        return append(checked().filter(F.size("reasons") == 0).select(*MERGED_SILVER.names), layout.table("silver"),
                      layout.checkpoint("silver"), trigger=trigger)

    def start_quarantine(trigger):
        return append(checked().filter(F.size("reasons") > 0), layout.table("quarantine"), layout.checkpoint("quarantine"),
                      trigger=trigger)

    def start_gold(trigger):
        silver = stream_table(spark, streamed_folder(spark, layout.table("silver")), MERGED_SILVER)
        return replace(merged_gold(silver), layout.table("gold"), layout.checkpoint("gold"), trigger=trigger)

    return StreamJob(spark, layout, [distinct(SENSORS), distinct(MESSAGES), Stage("checked", start_checked),
                                     Stage("silver", start_silver), Stage("quarantine", start_quarantine), Stage("gold", start_gold)])


def weather_merged_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather job over sensors and messages end to end; returns gold."""
    return merged_weather_job(spark, stream_source(spark, tables_dir, "weather_readings"),
                              stream_source(spark, tables_dir, "weather_messages"),
                              new_run_folder(spark, "weather-merged")).drain().table("gold", MERGED_GOLD)
