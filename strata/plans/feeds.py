"""Reports over all raw feeds: what their columns hold, and whether the two
weather sources agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import stations as station_rules
from ..functions import weather as rules
from ..functions.time import floor_to
from ..operators.quality import normal_form, profile_columns
from ..schemas import TABLE_SCHEMAS
from ..sources.files import read_source
from ..sources.messages import message_reasons
from . import weather


def feed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, distinct values and range of every column of the raw feeds, to
    notice when a feed changes or breaks."""
    return profile_columns({name: read_source(spark, tables_dir, name) for name in TABLE_SCHEMAS})


def weather_feed_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor readings beside broker messages, per city and minute of the reading.

    Each source counts once per reading and is summarised by itself, so the join
    sees one row per city and minute of either."""
    def summary(rows: DataFrame, count: str, prefix: str) -> DataFrame:
        valid = rows.filter(rules.is_valid_weather() & F.col("city").isNotNull() & F.col("timestamp").isNotNull())
        return valid.groupBy(floor_to("timestamp", 60).alias("window_start"), normal_form("city").alias("city")).agg(
            F.count(F.lit(1)).alias(count), F.avg("temperature").alias(f"{prefix}_avg_temperature"),
            F.avg("humidity").alias(f"{prefix}_avg_humidity"))

    sensors = summary(weather.readings(spark, tables_dir).dropDuplicates(["value"]), "sensor_readings", "sensor")
    messages = summary(weather.clean_messages(spark, tables_dir), "messages", "message")
    return sensors.join(messages, ["window_start", "city"], "full_outer").select(
        "window_start", "city", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sensor_readings", "messages")],
        "sensor_avg_temperature", "message_avg_temperature", "sensor_avg_humidity", "message_avg_humidity")


def smallest_covering(df: DataFrame, keys: list[str], value: str, percent: int) -> DataFrame:
    """Per ``keys``, the least ``value`` (whole microseconds) that at least
    ``percent`` % of the values don't exceed; nulls don't count.

    Values are counted by second first, and only the second that holds the answer
    is then looked at in full, so no group of rows has to fit into a task."""
    def first_reaching(counted: DataFrame, within: list[str], by: str, rank: Column) -> DataFrame:
        upto = F.sum("n").over(Window.partitionBy(*within).orderBy(by))
        return counted.withColumns({"upto": upto, "rank": rank}).where("upto >= rank AND upto - n < rank")

    known = df.where(F.col(value).isNotNull()).select(*keys, value, F.floor(F.col(value) / 1_000_000).alias("second"))
    by_second = known.groupBy(*keys, "second").agg(F.count(F.lit(1)).alias("n"))
    every = F.sum("n").over(Window.partitionBy(*keys))
    seconds = first_reaching(by_second, keys, "second", F.ceil(every * percent / 100)) \
        .select(*keys, "second", (F.col("rank") - F.col("upto") + F.col("n")).alias("left"))
    exact = known.join(seconds, [*keys, "second"]).groupBy(*keys, "left", value).agg(F.count(F.lit(1)).alias("n"))
    return first_reaching(exact, keys, value, F.col("left")).select(*keys, value)


def feed_health_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour, how much each raw feed delivered, how much of it was
    unusable, the delay that 95 % of its rows kept, and for how many hours it was
    silent afterwards."""
    bad_station = ~F.coalesce(station_rules.is_valid_reading(), F.lit(False))
    bad_weather = ~F.coalesce(rules.is_valid_weather(), F.lit(False))
    kinds = {name: ("ingestion_time", "reading_time", bad_station) for name in ("dock_readings", "dock_feed_v2", "dock_dual_feed")}
    kinds |= {"weather_readings": ("ingestion_time", "timestamp", bad_weather),
              "weather_messages": ("enqueued_time", "timestamp", F.size("reasons") > 0)}
    rows = None
    for name, (arrival, event, unusable) in kinds.items():
        table = read_source(spark, tables_dir, name)
        table = message_reasons(table) if name == "weather_messages" else table
        own = table.select(F.lit(name).alias("feed"), floor_to(arrival, 3600).alias("hour_start"), unusable.alias("unusable"),
                           (F.unix_micros(arrival) - F.unix_micros(event)).alias("delay"))
        rows = own if rows is None else rows.unionByName(own)
    keys = ["feed", "hour_start"]
    hours = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_rows"),
                                    F.count(F.when(F.col("unusable"), 1)).alias("unusable_rows"))
    hour = F.unix_seconds("hour_start") / 3600
    following = F.lead(hour).over(Window.partitionBy("feed").orderBy("hour_start"))
    latest = F.max(hour).over(Window.partitionBy())  # one row per feed and hour
    return hours.join(smallest_covering(rows, keys, "delay", 95), keys, "left").select(
        *keys, "total_rows", "unusable_rows", (F.col("delay") / 1e6).alias("p95_delay_seconds"),
        F.coalesce(following - hour - 1, latest - hour).cast("long").alias("silent_hours"))
