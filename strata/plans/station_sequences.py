"""Per-station sequence analytics: spells of emptiness, status transitions,
time in each status, bike turnover, attribute history and reporting sessions.

Each station's readings are ordered by reading time, then arrival, then
message id, and scanned with ``operators.sequences.scan``, which keeps a
chatty station from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import stations as rules
from ..functions.time import seconds_between
from ..operators.sequences import Scan, adaptive_segments, scan
from .stations import bronze, once_per_reading_spread, silver_rows

KEY = ["BikepointID"]
ORDER = ["reading_time", "ingestion_time", "reading_id"]
# About this many readings per (station, segment) task at most; quiet stations
# keep one segment per day.
TARGET_SEGMENT_ROWS = 2_000_000


def station_scan(readings: DataFrame, spec: Scan, target_rows: int = TARGET_SEGMENT_ROWS) -> DataFrame:
    """``scan`` over each station's readings in reading order, with segment
    lengths adapted to each station's volume."""
    tagged, segment = adaptive_segments(readings, KEY, "reading_time", target_rows)
    return scan(tagged, KEY, ORDER, segment, spec).drop("__segsec")


def timed_readings(spark: SparkSession, tables_dir: str, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Silver readings once per reading id, with a reading time: id, counts,
    status and times, and of the station's ``attributes`` only those named."""
    table = bronze(spark, tables_dir)
    silver = silver_rows(table).filter(F.col("reading_time").isNotNull())
    return once_per_reading_spread(silver.select(
        "reading_id", "BikepointID", *attributes, "No_Bikes", "No_Empty_Docks", "Availability_Pct", "Station_Status",
        "reading_time", "ingestion_time"), table)


def _last_of_group(value: str) -> F.Column:
    """Aggregate: ``value`` on the group's last row in reading order."""
    return F.max(F.struct(*[F.col(o) for o in ORDER], F.col(value).alias("v")))["v"]


def empty_spells(readings: DataFrame) -> DataFrame:
    """One row per maximal run of EMPTY readings at a station.

    A run is numbered by how many non-EMPTY readings precede it, so no
    lookahead is needed; its end is the time of the reading after its last.
    """
    not_empty = (F.col("Station_Status") != rules.EMPTY).cast("long")
    seq = station_scan(readings, Scan(following=["reading_time"], running={"__run": not_empty}))
    spells = seq.filter(F.col("Station_Status") == rules.EMPTY)
    return (spells.groupBy(*KEY, "__run").agg(
        F.min("reading_time").alias("spell_start"),
        F.max("reading_time").alias("last_empty_time"),
        _last_of_group("next_reading_time").alias("spell_end"),
        F.count(F.lit(1)).alias("empty_readings"))
        .drop("__run"))


def status_transitions(readings: DataFrame) -> DataFrame:
    """Counts of consecutive reading pairs whose status differs."""
    seq = station_scan(readings, Scan(previous=["Station_Status"]))
    changes = seq.filter(F.col("prev_Station_Status").isNotNull()
                         & (F.col("prev_Station_Status") != F.col("Station_Status")))
    return (changes.groupBy(*KEY, F.col("prev_Station_Status").alias("from_status"),
                            F.col("Station_Status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def time_in_status(readings: DataFrame) -> DataFrame:
    """Seconds each reading stayed current (until the next reading), credited
    to its status, with each status's share of the station's total."""
    seq = station_scan(readings, Scan(following=["reading_time"]))
    # Interval lengths are summed as whole microseconds, so the totals do not
    # depend on the order in which tasks add them up.
    intervals = seq.filter(F.col("next_reading_time").isNotNull()).withColumn(
        "__us", F.unix_micros("next_reading_time") - F.unix_micros("reading_time"))
    per_status = intervals.groupBy(*KEY, "Station_Status").agg(F.sum("__us").alias("__us"))
    # The station total is a sum over at most four statuses of one station.
    station_total = F.sum("__us").over(Window.partitionBy(*KEY))
    return per_status.select(
        *KEY, "Station_Status", (F.col("__us") / 1e6).alias("seconds"),
        F.when(station_total != 0, F.col("__us") / station_total).alias("share"))


def turnover(readings: DataFrame) -> DataFrame:
    """Sum of absolute changes in docked bikes between consecutive readings,
    and the number of readings, per station."""
    seq = station_scan(readings, Scan(previous=["No_Bikes"]))
    return seq.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.abs(F.col("No_Bikes") - F.col("prev_No_Bikes"))), F.lit(0)).cast("long")
        .alias("turnover"),
        F.count(F.lit(1)).alias("readings"))


ATTRIBUTES = ["Street", "Neighbourhood", "Latitude", "Longitude"]


def attribute_history(readings: DataFrame) -> DataFrame:
    """One row per period in which a station's street, neighbourhood and
    position stayed the same (nulls compare equal); periods tile the
    station's readings.  One segmented scan numbers the periods and finds
    the reading after each."""
    def opens(cur, prev):
        # The first reading has no predecessor (reading ids are never null).
        changed = F.lit(False)
        for a in ATTRIBUTES:
            changed = changed | ~cur(a).eqNullSafe(prev(a))
        return prev("reading_id").isNull() | changed

    seq = station_scan(readings, Scan(previous=ATTRIBUTES + ["reading_id"], following=["reading_time"],
                                      starts=opens, starts_uses=ATTRIBUTES, starts_name="__period"))
    return (seq.groupBy(*KEY, "__period").agg(
        F.min("reading_time").alias("valid_from"),
        _last_of_group("next_reading_time").alias("valid_to"),
        F.first("Street").alias("Street"),
        F.first("Neighbourhood").alias("Neighbourhood"),
        F.first("Latitude").alias("Latitude"),
        F.first("Longitude").alias("Longitude"),
        F.count(F.lit(1)).alias("readings"))
        .select(*KEY, "valid_from", "valid_to", *ATTRIBUTES, "readings"))


def report_sessions(readings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Reporting sessions per station: a reading more than ``gap_minutes``
    after the previous one starts a new session (one segmented scan)."""
    gap = gap_minutes * 60

    def opens(cur, prev):
        return prev("reading_time").isNull() | (seconds_between(prev("reading_time"), cur("reading_time")) > gap)

    seq = station_scan(readings, Scan(previous=["reading_time"], starts=opens, starts_uses=["reading_time"],
                                      starts_name="__session"))
    return (seq.groupBy(*KEY, "__session").agg(
        F.min("reading_time").alias("session_start"),
        (F.max("reading_time") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("readings"))
        .drop("__session"))


# ---------------------------------------------------------------- queries ---

def empty_alert_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of emptiness per station over all readings (batch form of the
    streaming spell alerts)."""
    return empty_spells(timed_readings(spark, tables_dir))


def station_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each station moves from one status to another between
    consecutive readings."""
    return status_transitions(timed_readings(spark, tables_dir))


def station_time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each station spends empty, full, low or normal, each reading
    weighted by how long it stayed current."""
    return time_in_status(timed_readings(spark, tables_dir))


def station_turnover_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the greatest bike turnover."""
    return (turnover(timed_readings(spark, tables_dir))
            .orderBy(F.col("turnover").desc(), F.col("BikepointID").asc()).limit(k))


def station_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each station's street, neighbourhood and position
    stayed the same (moves and renames start new periods)."""
    return attribute_history(timed_readings(spark, tables_dir, tuple(ATTRIBUTES)))


def station_report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions over every report with an id and a time (valid or not), once
    per reading id: any report shows the station is alive."""
    table = bronze(spark, tables_dir)
    raw = table.filter(F.col("BikepointID").isNotNull() & F.col("reading_time").isNotNull())
    return report_sessions(once_per_reading_spread(
        raw.select("reading_id", "BikepointID", "reading_time", "ingestion_time"), table))
