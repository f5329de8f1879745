"""Every version of the hourly neighbourhood figures, as later arrivals changed
them, so that a past report can be reproduced and explained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import half_up_2dp, hundredths
from ..functions.time import floor_to
from ..sources.sinks import written
from .stations import bronze, silver_rows

HOUR = 3600


def gold_versions(silver: DataFrame) -> DataFrame:
    """Hourly neighbourhood figures as refreshed at every full hour from all rows
    that had arrived before it; one row for each refresh that changed a group.

    Rows are summed per group and refresh first, and versions are running totals
    over those sums, so no reading is looked at twice."""
    arrived = silver.filter(F.col("reading_time").isNotNull() & F.col("ingestion_time").isNotNull())
    changes = arrived.groupBy(
        floor_to("reading_time", HOUR).alias("window_start"), "Neighbourhood",
        (floor_to("ingestion_time", HOUR) + F.expr("INTERVAL 1 HOUR")).alias("known_from")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.sum(hundredths("No_Bikes", 0)).alias("bikes"),
        F.sum(hundredths("No_Empty_Docks", 0)).alias("free"), F.sum(hundredths("Availability_Pct")).alias("pct"),
        F.sum("Total_Docks").alias("docks"), F.min("No_Bikes").alias("least"), F.max("No_Bikes").alias("most"))
    group = Window.partitionBy("window_start", "Neighbourhood").orderBy("known_from")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = F.sum("new_rows").over(so_far)
    return changes.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "Neighbourhood",
        "known_from", F.lead("known_from").over(group).alias("known_to"), "new_rows",
        *[half_up_2dp(F.sum(total).over(so_far), rows).alias(name) for total, name in (
            ("bikes", "avg_bikes_available"), ("free", "avg_empty_docks"), ("pct", "avg_availability_pct"))],
        F.sum("docks").over(so_far).alias("total_capacity"), rows.alias("total_stations"),
        F.min("least").over(so_far).alias("min_bikes"), F.max("most").over(so_far).alias("max_bikes"))


def as_known_at(versions: DataFrame, instant) -> DataFrame:
    """The report as it stood at ``instant``."""
    at = F.lit(instant).cast("timestamp")
    return versions.filter((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def neighbourhood_gold_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the hourly neighbourhood figures, written as a table."""
    return written(gold_versions(silver_rows(bronze(spark, tables_dir))), "gold-versions")
