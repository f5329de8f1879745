"""Station layers and the verification reports over them.

Silver is a stateless filter and projection of bronze; gold is one row per
neighbourhood.  The same functions build the batch tables and the streaming
queries in ``strata.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import stations as rules
from ..functions.numeric import mean_2dp
from ..operators.latest import earliest_per_key, latest_per_key
from ..operators.quality import quarantine
from ..schemas import DOCK_BRONZE, DOCK_GOLD, DOCK_SILVER
from ..sources.files import read_source
from ..sources.sinks import written, written_together

BRONZE_COLUMNS = DOCK_BRONZE.names
SILVER_COLUMNS = DOCK_SILVER.names
GOLD_COLUMNS = DOCK_GOLD.names


def to_silver(bronze: DataFrame, low: float = rules.LOW_THRESHOLD,
              processed_time=None) -> DataFrame:
    """Valid readings with total docks, availability and status.

    Keeps a row when the id and latitude are present and both counts are
    present and non-negative; repeats are kept and text is left as stored.
    ``processed_time`` defaults to the job's clock.
    """
    stamp = F.current_timestamp() if processed_time is None else F.lit(processed_time).cast("timestamp")
    total = rules.total_docks()
    pct = rules.availability_pct(total=total)
    return (bronze.filter(rules.is_valid_reading())
            .select(*[c for c in BRONZE_COLUMNS if c not in ("reading_time", "ingestion_time")],
                    total.alias("Total_Docks"), pct.alias("Availability_Pct"),
                    "reading_time", "ingestion_time")
            .withColumn("Station_Status", rules.station_status(low))
            .withColumn("processed_time", stamp)
            .select(*SILVER_COLUMNS))


def silver_rows(bronze: DataFrame, low: float = rules.LOW_THRESHOLD) -> DataFrame:
    """Silver without the processing stamp: the form every report reads."""
    return to_silver(bronze, low).drop("processed_time")


READINGS_A_TASK = 500_000  # compared at a time to find first deliveries, about 100 MB

# Which of several versions of a reading comes first, after its arrival.
VERSION_ORDER = ["BikepointID", "No_Bikes", "No_Empty_Docks", "reading_time", "Neighbourhood", "Street"]


def once_per_reading(df: DataFrame) -> DataFrame:
    """One row per ``reading_id``: the earliest delivery of each reading.

    Redeliveries repeat the reading with a later ``ingestion_time``; keeping
    the first arrival matches what the streaming deduplication emits.  Rows
    that share an id and an arrival time but differ elsewhere are ordered by
    ``VERSION_ORDER``, then the other columns (nulls first), so the choice is
    deterministic.  Every column given here is shuffled: leave out what isn't
    needed.  The choice is an aggregate combined map-side, so even a reading
    repeated in a large share of all rows is reduced within each task before the
    shuffle.
    """
    others = [c for c in VERSION_ORDER if c in df.columns]
    others += [c for c in df.columns if c not in ("reading_id", "ingestion_time", *others)]
    first = earliest_per_key(df, ["reading_id"], ["ingestion_time"], others + ["ingestion_time"])
    return first.select(*df.columns)


def once_per_reading_spread(df: DataFrame, table: DataFrame) -> DataFrame:
    """``once_per_reading`` of rows taken from a stored ``table``, in tasks of
    about ``READINGS_A_TASK`` rows, however large the table is.

    Nearly every reading is delivered once, so combining map-side would sort
    whole parts of the table for little.  Only readings with very many copies,
    which would fill a task of their own, are still combined map-side.
    """
    tasks = -(-table.count() // READINGS_A_TASK)
    if tasks <= 1:
        return once_per_reading(df)
    top = table.agg(F.call_function("approx_top_k", "reading_id", F.lit(min(tasks, 1000)), F.lit(10_000))).first()[0]
    busy = [r["item"] for r in top if r["count"] >= READINGS_A_TASK // 2]
    tasks = max(tasks, df.sparkSession.sparkContext.defaultParallelism)
    if not busy:
        return once_per_reading(df.repartition(tasks, "reading_id"))
    is_busy = F.col("reading_id").isin(busy)
    return once_per_reading(df.filter(~is_busy).repartition(tasks, "reading_id")).unionByName(
        once_per_reading(df.filter(is_busy)))


def neighbourhood_summary(silver: DataFrame) -> DataFrame:
    """Gold: per exact neighbourhood text (null is its own group), rounded
    means of bikes, free docks and the already rounded percentage, summed
    capacity, the number of readings, and the least and most bikes."""
    return (silver.groupBy("Neighbourhood").agg(
        mean_2dp("No_Bikes", 0).alias("avg_bikes_available"),
        mean_2dp("No_Empty_Docks", 0).alias("avg_empty_docks"),
        mean_2dp("Availability_Pct").alias("avg_availability_pct"),
        F.sum("Total_Docks").alias("total_capacity"),
        F.count(F.lit(1)).alias("total_stations"),
        F.min("No_Bikes").alias("min_bikes"),
        F.max("No_Bikes").alias("max_bikes"),
    ))


def by_availability(gold: DataFrame) -> DataFrame:
    """Least available first; ties by neighbourhood, null last."""
    return gold.orderBy(F.col("avg_availability_pct").asc(), F.col("Neighbourhood").asc_nulls_last())


def latest_state(silver: DataFrame) -> DataFrame:
    """Each station's newest valid reading (by reading time, then arrival,
    then message id).  Readings without a time are ignored."""
    timed = silver.filter(F.col("reading_time").isNotNull())
    columns = ["reading_id", "Street", "Neighbourhood", "Latitude", "Longitude", "No_Bikes",
               "No_Empty_Docks", "Total_Docks", "Availability_Pct", "Station_Status",
               "reading_time", "ingestion_time"]
    return latest_per_key(timed, ["BikepointID"], rules.reading_order(), columns)


# ---------------------------------------------------------------- queries ---

def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "dock_readings")


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver readings per status, largest first, ties by status name."""
    silver = silver_rows(bronze(spark, tables_dir))
    return (silver.groupBy("Station_Status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("Station_Status").asc()))


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` silver rows by reading id, then arrival: a repeatable
    sample (a top-n, so each task keeps only its own first ``n``)."""
    silver = silver_rows(bronze(spark, tables_dir))
    return silver.orderBy("reading_id", "ingestion_time").limit(n)


def gold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbourhood_summary(silver_rows(bronze(spark, tables_dir)))


def gold_by_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold row, least available first."""
    return by_availability(gold_table(spark, tables_dir))


def neighbourhood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes, availability and reading count per neighbourhood for business
    readers, least available first."""
    gold = gold_table(spark, tables_dir)
    return by_availability(gold).select("Neighbourhood", "avg_bikes_available",
                                        "avg_availability_pct", "total_stations")


def lowest_availability_neighbourhood(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` least available neighbourhoods (exact text; null competes)."""
    gold = gold_table(spark, tables_dir)
    return (by_availability(gold).limit(k)
            .select("Neighbourhood", "avg_availability_pct", "avg_bikes_available", "total_stations"))


def invalid_reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw reading the silver rule rejects, with all the checks it
    failed, written to a table beside silver; together they account for every
    input row."""
    raw = bronze(spark, tables_dir)
    return written_together({"silver": to_silver(raw), "quarantine": quarantine(raw, rules.invalid_reasons())},
                            "reading-quarantine")["quarantine"]


def layer_counts_of(bronze_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """``(layer, row_count)`` for three layer tables, computed in one job."""
    def count(df, name):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
    return count(bronze_df, "bronze").unionByName(count(silver_df, "silver")).unionByName(count(gold_df, "gold"))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of bronze, silver and gold built from the raw readings.

    All three come from one pass over bronze: every row, the rows passing the
    silver rule, and the distinct neighbourhood values among those (null
    counted as one value), without materialising silver or gold.
    """
    raw = bronze(spark, tables_dir)
    valid = F.coalesce(rules.is_valid_reading(), F.lit(False))
    totals = raw.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count(F.when(valid, 1)).alias("silver"),
        (F.countDistinct(F.when(valid, F.col("Neighbourhood")))
         + F.max((valid & F.col("Neighbourhood").isNull()).cast("long"))).alias("gold"))
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(layer).alias("layer"), F.coalesce(F.col(layer), F.lit(0)).cast("long").alias("row_count"))
        for layer in ("bronze", "silver", "gold")])).alias("c")).select("c.*")


def reconcile(counts: DataFrame) -> DataFrame:
    """One row: bronze and silver counts, rows filtered out, gold groups."""
    pivot = counts.agg(
        F.sum(F.when(F.col("layer") == "bronze", F.col("row_count"))).alias("bronze_rows"),
        F.sum(F.when(F.col("layer") == "silver", F.col("row_count"))).alias("silver_rows"),
        F.sum(F.when(F.col("layer") == "gold", F.col("row_count"))).alias("neighbourhoods_summarized"),
    )
    return pivot.select("bronze_rows", "silver_rows",
                        (F.col("bronze_rows") - F.col("silver_rows")).alias("rows_filtered_out"),
                        "neighbourhoods_summarized")


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filtered out between bronze and silver, and gold groups."""
    return reconcile(layer_counts(spark, tables_dir))


def neighbourhood_capacity_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes over docks as a weighted ratio per neighbourhood, beside the
    unweighted mean of rounded percentages that gold reports."""
    silver = silver_rows(bronze(spark, tables_dir))
    agg = silver.groupBy("Neighbourhood").agg(
        F.sum("No_Bikes").alias("total_bikes"),
        F.sum("Total_Docks").alias("total_docks"),
        mean_2dp("Availability_Pct").alias("mean_rounded_pct"))
    ratio = F.when(F.col("total_docks") > 0,
                   F.round(100 * F.col("total_bikes") / F.col("total_docks"), 2))
    return agg.select("Neighbourhood", "total_bikes", "total_docks",
                      ratio.alias("utilisation_pct"), "mean_rounded_pct")


def station_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every station, its newest valid reading, written as a
    table with one row per station."""
    state = latest_state(silver_rows(bronze(spark, tables_dir)))
    return written(state.select("BikepointID", "reading_id", "Street", "Neighbourhood", "Latitude",
                                "Longitude", "No_Bikes", "No_Empty_Docks", "Availability_Pct",
                                "Station_Status", "reading_time"), "station-state")


def neighbourhood_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and their current docks per neighbourhood, from each station's
    latest valid reading (a station counts once, where it last reported)."""
    state = latest_state(silver_rows(bronze(spark, tables_dir)))
    return state.groupBy("Neighbourhood").agg(
        F.count(F.lit(1)).alias("total_stations"),
        F.sum("Total_Docks").alias("total_capacity"),
        mean_2dp("No_Bikes", 0).alias("avg_bikes_available"),
        mean_2dp("Availability_Pct").alias("avg_availability_pct"),
        F.count(F.when(F.col("Station_Status") == rules.EMPTY, 1)).alias("empty_stations"))


def station_status_at_time(spark: SparkSession, tables_dir: str,
                           at: str = "2026-06-04 08:00:00") -> DataFrame:
    """Each station's state as measured at instant ``at`` (UTC): its latest
    reading taken at or before it, whenever that reading arrived."""
    instant = F.to_timestamp(F.lit(at.replace(" ", "T") + "Z"))
    silver = silver_rows(bronze(spark, tables_dir)).filter(F.col("reading_time") <= instant)
    columns = ["reading_id", "Neighbourhood", "No_Bikes", "No_Empty_Docks", "Station_Status",
               "reading_time"]
    return latest_per_key(silver, ["BikepointID"], rules.reading_order(), columns)


def top_empty_stations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stations that most often report no bikes (once per reading)."""
    table = bronze(spark, tables_dir)
    silver = once_per_reading_spread(silver_rows(table).select(
        "reading_id", "BikepointID", "No_Bikes", "No_Empty_Docks", "Station_Status", "reading_time",
        "ingestion_time"), table)
    per_station = silver.groupBy("BikepointID").agg(
        F.count(F.when(F.col("Station_Status") == rules.EMPTY, 1)).alias("empty_readings"),
        F.count(F.lit(1)).alias("total_readings"))
    return (per_station.withColumn("empty_share", F.col("empty_readings") / F.col("total_readings"))
            .orderBy(F.col("empty_readings").desc(), F.col("BikepointID").asc()).limit(k))


def station_data_quality_score(spark: SparkSession, tables_dir: str,
                               late_after_seconds: int = 300) -> DataFrame:
    """Per station (null id its own group): the share of its raw readings that
    fail the silver rule, plus late and untimed readings."""
    raw = bronze(spark, tables_dir)
    delay = F.unix_micros("ingestion_time") - F.unix_micros("reading_time")
    agg = raw.groupBy("BikepointID").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(~F.coalesce(rules.is_valid_reading(), F.lit(False)), 1)).alias("invalid_rows"),
        F.count(F.when(delay > late_after_seconds * 1_000_000, 1)).alias("late_rows"),
        F.count(F.when(F.col("reading_time").isNull(), 1)).alias("untimed_rows"))
    return agg.withColumn("invalid_share", F.col("invalid_rows") / F.col("total_rows"))
