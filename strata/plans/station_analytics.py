"""Time-bucketed and network-wide station analytics: hourly and hour-of-day
profiles, neighbourhood rankings and sliding windows, anomalies, the network
timeline, sketches, feed hygiene reports and the newer feed's e-bike share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import stations as rules
from ..functions.numeric import half_up_2dp, hundredths, mean_2dp, ratio_2dp
from ..functions.time import ceil_to, floor_to, seconds_between, utc_date, utc_hour_of_day
from ..operators.latest import latest_per_key
from ..operators.quality import normal_form, spelling_variants
from ..operators.sketches import approx_quantiles, heavy_hitters
from ..operators.windows import distinct_per_window, expand_slots, slot_start
from ..sources.files import read_source
from .stations import bronze, once_per_reading_spread, silver_rows
from .station_sequences import timed_readings

HOUR = 3600


def _empty(c: str = "Station_Status"):
    return F.col(c) == rules.EMPTY


def station_hourly_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC hour: readings, rounded mean availability, least
    and most bikes, and empty readings."""
    readings = timed_readings(spark, tables_dir)
    return readings.groupBy("BikepointID", floor_to("reading_time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        mean_2dp("Availability_Pct").alias("avg_availability_pct"),
        F.min("No_Bikes").alias("min_bikes"),
        F.max("No_Bikes").alias("max_bikes"),
        F.count(F.when(_empty(), 1)).alias("empty_readings"))


def station_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical daily curve per station: each UTC hour of the day, all days
    pooled."""
    readings = timed_readings(spark, tables_dir)
    return readings.groupBy("BikepointID", utc_hour_of_day("reading_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        mean_2dp("Availability_Pct").alias("avg_availability_pct"),
        (F.count(F.when(_empty(), 1)) / F.count(F.lit(1))).alias("empty_share"))


def neighbourhood_availability_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour, neighbourhoods ranked from least to most available; equal
    means share a rank."""
    readings = timed_readings(spark, tables_dir, ("Neighbourhood",)).filter(F.col("Neighbourhood").isNotNull())
    hourly = readings.groupBy(floor_to("reading_time", HOUR).alias("hour_start"), "Neighbourhood").agg(
        mean_2dp("Availability_Pct").alias("avg_availability_pct"),
        F.count(F.lit(1)).alias("readings"))
    # One window partition per hour holds one row per neighbourhood.
    by_hour = Window.partitionBy("hour_start").orderBy("avg_availability_pct")
    return hourly.withColumn("rank", F.rank().over(by_hour).cast("int"))


def neighbourhood_sliding_availability(spark: SparkSession, tables_dir: str,
                                       length_minutes: int = 15, slide_minutes: int = 5) -> DataFrame:
    """Availability per neighbourhood over windows of ``length_minutes``
    sliding every ``slide_minutes``, with distinct reporting stations.

    Readings are summarised per (slot, neighbourhood), and only those summaries
    are copied into the overlapping windows; stations are counted apart, as a
    station that reports in several slots of a window counts once.
    """
    slide, length = slide_minutes * 60, length_minutes * 60
    readings = timed_readings(spark, tables_dir, ("Neighbourhood",))
    slots = readings.groupBy(slot_start("reading_time", slide).alias("__slot"), "Neighbourhood").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(hundredths("Availability_Pct")).alias("pct_h"))
    windows = expand_slots(slots, "__slot", length, slide).drop("__slot")
    stations = distinct_per_window(readings, ["Neighbourhood"], "BikepointID", "reading_time",
                                   length, slide, "stations")
    return windows.unionByName(stations, allowMissingColumns=True).groupBy(
        "window_start", "window_end", "Neighbourhood").agg(
        F.sum("n").alias("readings"),
        F.sum("stations").alias("stations"),
        half_up_2dp(F.sum("pct_h"), F.sum("n")).alias("avg_availability_pct"))


def anomalies(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their
    station's own mean availability.

    The per-station statistics are one row per station; joining them back is a
    broadcast when adaptive execution measures them small, and a skew-split
    sort-merge join otherwise.
    """
    stats = readings.groupBy("BikepointID").agg(
        F.avg("Availability_Pct").alias("station_mean"),
        F.stddev_pop("Availability_Pct").alias("station_std"))
    joined = readings.select("reading_id", "BikepointID", "reading_time", "Availability_Pct").join(
        stats.filter(F.col("station_std") > 0), "BikepointID")
    deviation = F.col("Availability_Pct") - F.col("station_mean")
    return (joined.filter(F.abs(deviation) > sigmas * F.col("station_std"))
            .select("reading_id", "BikepointID", "reading_time", "Availability_Pct",
                    "station_mean", "station_std",
                    (deviation / F.col("station_std")).alias("z_score")))


def availability_anomalies(spark: SparkSession, tables_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Silver readings (once per reading id) far from their station's usual
    availability."""
    table = bronze(spark, tables_dir)
    return anomalies(once_per_reading_spread(silver_rows(table).select(
        "reading_id", "BikepointID", "No_Bikes", "No_Empty_Docks", "Availability_Pct", "reading_time",
        "ingestion_time"), table), sigmas)


def network_availability_timeline(spark: SparkSession, tables_dir: str,
                                  step_minutes: int = 15) -> DataFrame:
    """Network totals every ``step_minutes`` from each station's latest reading
    at that moment (however old).

    Each station's latest reading per step is found with a map-side combined
    aggregate; consecutive steps of a station are then turned into changes
    (new minus previous contribution), and the totals at each step are the
    running sum of all changes up to it.  Work grows with stations x active
    steps, never with stations x all steps.
    """
    step = step_minutes * 60
    readings = silver_rows(bronze(spark, tables_dir)).filter(F.col("reading_time").isNotNull())
    stepped = readings.withColumn("as_of", ceil_to("reading_time", step))
    latest = latest_per_key(stepped, ["BikepointID", "as_of"], rules.reading_order(),
                            ["No_Bikes", "Total_Docks", "Station_Status"])
    contrib = latest.select("BikepointID", "as_of", F.lit(1).alias("s"),
                            F.col("No_Bikes").alias("b"), F.col("Total_Docks").alias("d"),
                            _empty().cast("int").alias("e"))
    # Each station has at most one row per step, so this window is bounded by
    # the number of steps, even for the busiest station.
    per_station = Window.partitionBy("BikepointID").orderBy("as_of")
    deltas = contrib.select("as_of", *[
        (F.col(c) - F.coalesce(F.lag(c).over(per_station), F.lit(0))).alias(c)
        for c in ("s", "b", "d", "e")])
    step_changes = deltas.groupBy("as_of").agg(*[F.sum(c).alias(c) for c in ("s", "b", "d", "e")])
    bounds = readings.agg(F.min("reading_time").alias("lo"), F.max("reading_time").alias("hi"))
    first, last = ceil_to("lo", step), floor_to("hi", step)
    grid = bounds.select(F.explode(F.when(first <= last, F.sequence(
        first, last, F.expr(f"INTERVAL {step_minutes} MINUTES")))).alias("as_of"))
    # The grid has one row per step of the covered period (672 for a week), so
    # the running sum over it is a small single-partition window.
    timeline = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.join(step_changes, "as_of", "left").select(
        "as_of", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(timeline).alias(c)
                   for c in ("s", "b", "d", "e")])
    return totals.select(
        "as_of", F.col("s").cast("long").alias("stations"), F.col("b").cast("long").alias("total_bikes"),
        F.col("d").cast("long").alias("total_docks"),
        ratio_2dp("b", "d").alias("availability_pct"),
        F.col("e").cast("long").alias("empty_stations"))


def neighbourhood_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood names arriving in several spellings that differ only in
    case or surrounding white space (which split gold groups)."""
    return spelling_variants(bronze(spark, tables_dir), "Neighbourhood")


def station_id_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids arriving in several spellings that differ only in case or
    surrounding white space, in either station feed; such variants split
    latest states and per-station sequences."""
    ids = bronze(spark, tables_dir).select("BikepointID").unionByName(
        read_source(spark, tables_dir, "dock_feed_v2").select("BikepointID"))
    return spelling_variants(ids, "BikepointID", "normalized_id")


def neighbourhood_gold_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold per neighbourhood after merging spellings that differ only in
    case or surrounding white space (null stays its own group); the display
    name is the group's most frequent spelling (ties by code point).

    One pass: silver is summarised per exact spelling (sums kept exact), and
    the spelling summaries are merged per normal form.
    """
    silver = silver_rows(bronze(spark, tables_dir))
    per_spelling = silver.groupBy(normal_form("Neighbourhood").alias("normalized_name"), "Neighbourhood").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(hundredths("No_Bikes", 0)).alias("bikes_h"),
        F.sum(hundredths("No_Empty_Docks", 0)).alias("docks_h"),
        F.sum(hundredths("Availability_Pct")).alias("pct_h"),
        F.sum("Total_Docks").alias("capacity"),
        F.min("No_Bikes").alias("lo"), F.max("No_Bikes").alias("hi"))
    named = F.when(F.col("Neighbourhood").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("Neighbourhood")))
    return per_spelling.groupBy("normalized_name").agg(
        F.min(named)["Neighbourhood"].alias("display_name"),
        F.count("Neighbourhood").alias("spellings"),
        half_up_2dp(F.sum("bikes_h"), F.sum("n")).alias("avg_bikes_available"),
        half_up_2dp(F.sum("docks_h"), F.sum("n")).alias("avg_empty_docks"),
        half_up_2dp(F.sum("pct_h"), F.sum("n")).alias("avg_availability_pct"),
        F.sum("capacity").alias("total_capacity"),
        F.sum("n").alias("total_stations"),
        F.min("lo").alias("min_bikes"), F.max("hi").alias("max_bikes"))


def feed_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations (by normalised id) reporting in the older feed, the newer
    feed or both, with reading counts per feed: which stations a merge of
    the newer feed will add, update or leave alone."""
    old = (bronze(spark, tables_dir).filter(F.col("BikepointID").isNotNull())
           .groupBy(normal_form("BikepointID").alias("normalized_id"))
           .agg(F.count(F.lit(1)).alias("old_rows")))
    new = (read_source(spark, tables_dir, "dock_feed_v2").filter(F.col("BikepointID").isNotNull())
           .groupBy(normal_form("BikepointID").alias("normalized_id"))
           .agg(F.count(F.lit(1)).alias("new_rows")))
    both = old.join(new, "normalized_id", "full_outer")
    feeds = (F.when(F.col("old_rows").isNotNull() & F.col("new_rows").isNotNull(), F.lit("both"))
             .when(F.col("old_rows").isNotNull(), F.lit("old_only")).otherwise(F.lit("new_only")))
    return both.select("normalized_id", feeds.alias("feeds"),
                       F.coalesce("old_rows", F.lit(0)).alias("old_rows"),
                       F.coalesce("new_rows", F.lit(0)).alias("new_rows"))


def approx_availability_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of availability per
    neighbourhood, with the exact reading count."""
    silver = silver_rows(bronze(spark, tables_dir))
    return silver.groupBy("Neighbourhood").agg(
        F.count(F.lit(1)).alias("readings"),
        approx_quantiles("Availability_Pct").alias("__q")).select(
        "Neighbourhood", "readings", F.col("__q")[0].alias("approx_p50"),
        F.col("__q")[1].alias("approx_p90"))


def approx_distinct_stations_batch(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and approximate distinct stations per neighbourhood."""
    return silver.groupBy("Neighbourhood").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("BikepointID", rsd).alias("approx_stations"))


def approx_heavy_hitter_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations sending an outsized share of raw readings (at least 1%), with
    their counts."""
    return heavy_hitters(bronze(spark, tables_dir), "BikepointID", 0.01)


def reading_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings reach bronze, per UTC day of the reading."""
    raw = bronze(spark, tables_dir).filter(F.col("reading_time").isNotNull())
    delay = seconds_between("reading_time", "ingestion_time")
    return raw.groupBy(utc_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 120, 1)).alias("late_rows"),
        F.count(F.when(delay > 3600, 1)).alias("very_late_rows"),
        F.max(delay).alias("max_delay_seconds"))


def _feed_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows and distinct reading ids of one feed.

    Both groupings (all columns, then reading id) combine map-side before
    they shuffle, so exact repeats collapse inside each task and even an id
    repeated in a large share of the rows never lands whole in one task.
    """
    columns = df.columns
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("m"))
    per_reading = copies.groupBy("reading_id").agg(F.sum("m").alias("rows"),
                                                   F.count(F.lit(1)).alias("versions"))
    totals = per_reading.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
                             F.coalesce(F.sum("versions"), F.lit(0)).alias("distinct_rows"),
                             F.count(F.lit(1)).alias("distinct_readings"))
    return totals.select(
        F.lit(name).alias("table_name"), "total_rows", "distinct_rows", "distinct_readings",
        (F.col("total_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("distinct_readings")).alias("redeliveries"))


def duplicate_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and redeliveries in each station feed."""
    return _feed_duplicates(bronze(spark, tables_dir), "dock_readings").unionByName(
        _feed_duplicates(read_source(spark, tables_dir, "dock_feed_v2"), "dock_feed_v2"))


def ebike_share_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of electric bikes among docked bikes per neighbourhood, from the
    newer feed (valid readings with a known e-bike count, once per reading)."""
    v2 = read_source(spark, tables_dir, "dock_feed_v2")
    valid = v2.filter(rules.is_valid_reading() & F.col("No_EBikes").isNotNull())
    once = once_per_reading_spread(valid.select(
        "reading_id", "BikepointID", "Neighbourhood", "No_Bikes", "No_Empty_Docks", "No_EBikes", "reading_time",
        "ingestion_time"), v2)
    agg = once.groupBy("Neighbourhood").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("No_Bikes").alias("total_bikes"),
        F.sum("No_EBikes").alias("total_ebikes"))
    return agg.withColumn("ebike_share", F.when(F.col("total_bikes") != 0,
                                                F.col("total_ebikes") / F.col("total_bikes")))


def neighbourhood_shortage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighbourhood and UTC hour, the stations that reported in the hour
    and how many of them ended it short of bikes (their latest reading in the
    hour EMPTY or LOW), to plan rebalancing crews by hour.

    Each station's latest reading per hour is found with a map-side combined
    aggregate, so a chatty station costs one row per hour it reports in.
    """
    readings = timed_readings(spark, tables_dir, ("Neighbourhood",)).withColumn("hour_start", floor_to("reading_time", HOUR))
    latest = latest_per_key(readings, ["BikepointID", "hour_start"], rules.reading_order(),
                            ["Neighbourhood", "Station_Status"])
    short = F.col("Station_Status").isin(rules.EMPTY, rules.LOW)
    return latest.groupBy("hour_start", "Neighbourhood").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count(F.when(short, 1)).alias("short_stations")).withColumn(
        "short_share", F.col("short_stations") / F.col("stations"))
