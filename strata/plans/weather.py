"""Weather layers and reports: range-checked silver, per-minute gold, hourly
and sliding summaries, lateness, quantiles, and broker-message jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import weather as rules
from ..functions.numeric import half_up_2dp, mean_2dp
from ..functions.time import floor_to, seconds_between
from ..operators.quality import quarantine
from ..operators.sketches import approx_quantiles
from ..operators.windows import expand_slots, slot_start
from ..schemas import WEATHER_GOLD, WEATHER_SILVER
from ..session import new_run_folder
from ..sources.files import read_source
from ..sources.messages import message_reasons, parse_messages, to_json_messages
from ..sources.sinks import written_together


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "weather_readings")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "weather_messages")


def to_silver(bronze: DataFrame, processed_time=None, temperature: tuple[float, float] = rules.TEMPERATURE_RANGE,
              humidity: tuple[float, float] = rules.HUMIDITY_RANGE) -> DataFrame:
    """Readings whose temperature (0 to 50 by default) and humidity (0 to 100)
    are in range, inclusive; nulls are dropped.  The event time is renamed and
    the source counter dropped."""
    stamp = F.current_timestamp() if processed_time is None else F.lit(processed_time).cast("timestamp")
    return (bronze.filter(rules.is_valid_weather(temperature, humidity))
            .select(F.col("timestamp").alias("event_time"), "city", "temperature", "humidity",
                    "ingestion_time", stamp.alias("processed_time"))
            .select(*WEATHER_SILVER.names))


def silver_rows(bronze: DataFrame) -> DataFrame:
    return to_silver(bronze).drop("processed_time")


def window_summary(silver: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per epoch-aligned window and exact city (null is its own group): rounded
    mean temperature and humidity, and the row count."""
    return (silver.groupBy(F.window("event_time", duration).alias("w"), "city").agg(
        mean_2dp("temperature", 0).alias("avg_temperature"),
        mean_2dp("humidity", 0).alias("avg_humidity"),
        F.count(F.lit(1)).alias("total_readings"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                *WEATHER_GOLD.names[2:]))


# ---------------------------------------------------------------- queries ---

def assign_city_from_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city label derived from the source counter (for sources that send
    no city), next to the stored city for comparison."""
    raw = readings(spark, tables_dir)
    return raw.select("value", "timestamp", "city", rules.city_from_counter().alias("assigned_city"))


def weather_range_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row the range rule rejects, with the failed checks,
    written to a table beside silver."""
    raw = readings(spark, tables_dir)
    return written_together({"silver": to_silver(raw), "quarantine": quarantine(raw, rules.range_reasons())},
                            "weather-quarantine")["quarantine"]


def weather_city_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly extremes, rounded means and counts per city over valid readings."""
    silver = silver_rows(readings(spark, tables_dir))
    return silver.groupBy(floor_to("event_time", 3600).alias("hour_start"), "city").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        mean_2dp("temperature", 0).alias("avg_temperature"),
        mean_2dp("humidity", 0).alias("avg_humidity"),
        F.count(F.lit(1)).alias("total_readings"))


def weather_sliding_average(spark: SparkSession, tables_dir: str, length_minutes: int = 5,
                            slide_minutes: int = 1) -> DataFrame:
    """City temperatures smoothed over windows of ``length_minutes`` sliding
    every ``slide_minutes``; rows are summarised per slot before they are
    copied into the overlapping windows."""
    slide, length = slide_minutes * 60, length_minutes * 60
    silver = silver_rows(readings(spark, tables_dir))
    slots = silver.groupBy(slot_start("event_time", slide).alias("__slot"), "city").agg(
        F.sum(F.col("temperature").cast("long") * 100).alias("t_h"),
        F.sum(F.col("humidity").cast("long") * 100).alias("h_h"),
        F.count(F.lit(1)).alias("n"))
    windows = expand_slots(slots, "__slot", length, slide)
    return windows.groupBy("window_start", "window_end", "city").agg(
        half_up_2dp(F.sum("t_h"), F.sum("n")).alias("avg_temperature"),
        half_up_2dp(F.sum("h_h"), F.sum("n")).alias("avg_humidity"),
        F.sum("n").alias("total_readings"))


def weather_lateness_profile(spark: SparkSession, tables_dir: str, late_seconds: int = 120) -> DataFrame:
    """How late readings arrive per city, to choose a watermark delay."""
    raw = readings(spark, tables_dir)
    delay = seconds_between("timestamp", "ingestion_time")
    agg = raw.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(delay > late_seconds, 1)).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"))
    return agg.select("city", "total_rows", "late_rows",
                      (F.col("late_rows") / F.col("total_rows")).alias("late_share"),
                      "max_delay_seconds")


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile temperature per city (valid
    readings, repeats included), in one pass with bounded memory."""
    silver = silver_rows(readings(spark, tables_dir))
    return silver.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_readings"),
        approx_quantiles("temperature").alias("__q")).select(
        "city", "total_readings", F.col("__q")[0].alias("approx_median"),
        F.col("__q")[1].alias("approx_p90"))


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names arriving in several spellings that differ only in case or
    surrounding white space, across readings and parsed messages; such
    variants split every per-city summary."""
    from ..operators.quality import spelling_variants
    cities = readings(spark, tables_dir).select("city").unionByName(
        parsed_messages(spark, tables_dir).select("city"))
    return spelling_variants(cities, "city", "normalized_city")


def weather_gold_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute city averages over all valid readings (the batch result that
    the streaming gold converges to)."""
    return window_summary(silver_rows(readings(spark, tables_dir)))


# --------------------------------------------------------- broker messages ---

def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every message, malformed ones kept with their body."""
    return parse_messages(messages(spark, tables_dir), keep=["msg_id", "enqueued_time"])


def weather_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become usable readings, with every reason, written
    to a table beside the parsed bronze."""
    rejected = message_reasons(messages(spark, tables_dir)).filter(F.size("reasons") > 0)
    return written_together({
        "bronze": parsed_messages(spark, tables_dir),
        "quarantine": rejected.select("msg_id", "partition_id", "enqueued_time", "body", "reasons"),
    }, "message-quarantine")["quarantine"]


def clean_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages once per message id, malformed ones dropped.

    Redelivered copies are identical, so any copy will do; ``dropDuplicates``
    on the id combines map-side.
    """
    raw = messages(spark, tables_dir).dropDuplicates(["msg_id"])
    parsed = parse_messages(raw, keep=["msg_id", "enqueued_time"])
    return parsed.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")


def wind_summary_from_messages(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Wind per city and epoch-aligned window of ``minutes``, each message
    counted once."""
    parsed = clean_messages(spark, tables_dir).filter(
        F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("wind_speed").isNotNull())
    return (parsed.groupBy(F.window("timestamp", f"{minutes} minutes").alias("w"), "city").agg(
        F.round(F.avg("wind_speed"), 2).alias("avg_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "city", "avg_wind_speed", "max_wind_speed", "messages"))


def weather_feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and parsed messages under one evolved schema: temperature
    widened to double, wind speed added, absent columns null."""
    from_readings = readings(spark, tables_dir).select(
        F.col("timestamp").alias("event_time"), "city",
        F.col("temperature").cast("double").alias("temperature"), "humidity",
        F.lit("readings").alias("source"))
    from_messages = clean_messages(spark, tables_dir).select(
        F.col("timestamp").alias("event_time"), "city", "temperature", "humidity", "wind_speed",
        F.lit("messages").alias("source"))
    return (from_readings.unionByName(from_messages, allowMissingColumns=True)
            .select("event_time", "city", "temperature", "humidity", "wind_speed", "source"))


EXPORT_COLUMNS = ["city", "temperature", "humidity", "timestamp"]


def export_messages(silver: DataFrame) -> DataFrame:
    """One JSON message per silver reading, beside its event time and city."""
    staged = silver.select("event_time", "city", "temperature", "humidity",
                           F.col("event_time").alias("timestamp"))
    return to_json_messages(staged, EXPORT_COLUMNS, keep=["event_time", "city"])


def weather_message_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings published as one JSON message per line in a text
    folder (the form a broker producer or a text sink consumes); returns the
    messages beside their event time and city."""
    out = export_messages(silver_rows(readings(spark, tables_dir)))
    out.select("message").write.text(f"{new_run_folder(spark, 'weather-export')}/messages")
    return out


def weather_gold_late_drops(spark: SparkSession, tables_dir: str, batch_seconds: int = 60,
                            delay_seconds: int = 120, window_seconds: int = 60) -> DataFrame:
    """Per city and event-time window, how many valid readings the
    closed-window gold would ignore if the stream were fed in micro-batches of
    ``batch_seconds`` of arrival time, with a watermark ``delay_seconds``
    behind the latest event time of earlier batches.

    A reading is ignored when its window ends at or before the watermark in
    force for its batch, the rule the streaming job applies.  The per-batch
    maxima form one row per arrival interval, so the running maximum over
    them is a small single-partition window; joining it back is left to
    adaptive execution (a broadcast at this size).
    """
    silver = silver_rows(readings(spark, tables_dir)).withColumn(
        "__batch", F.floor(F.unix_seconds("ingestion_time") / batch_seconds))
    per_batch = silver.groupBy("__batch").agg(F.max(F.unix_micros("event_time")).alias("__max_us"))
    earlier = Window.orderBy("__batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("__batch", (F.max("__max_us").over(earlier)
                                         - delay_seconds * 1_000_000).alias("__watermark_us"))
    start = F.floor(F.unix_seconds("event_time") / window_seconds) * window_seconds
    placed = silver.join(marks, "__batch").withColumn("__start", start)
    ignored = (F.col("__watermark_us").isNotNull()
               & ((F.col("__start") + window_seconds) * 1_000_000 <= F.col("__watermark_us")))
    return (placed.groupBy("__start", "city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(ignored, 1)).alias("ignored_readings"))
        .select(F.timestamp_seconds("__start").alias("window_start"),
                F.timestamp_seconds(F.col("__start") + window_seconds).alias("window_end"),
                "city", "readings", "ignored_readings"))
