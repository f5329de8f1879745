"""Table upkeep jobs over the source tables: each writes a new table under the
shared checkpoint root and returns it read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import stations as rules
from ..functions.time import utc_date
from ..operators import upkeep as ops
from ..operators.latest import latest_per_key
from ..schemas import DOCK_BRONZE, DOCK_FEED_V2, DOCK_SILVER
from ..session import new_run_folder
from ..sources.files import read_source
from . import stations


def compact_dock_readings(spark: SparkSession, tables_dir: str, files: int = 8) -> DataFrame:
    """The station bronze table rewritten as at most ``files`` files in a new
    location, with exactly the same rows."""
    path = f"{new_run_folder(spark, 'compact')}/dock_readings"
    ops.compact(stations.bronze(spark, tables_dir), path, files)
    return spark.read.schema(DOCK_BRONZE).parquet(path)


def zorder_dock_readings(spark: SparkSession, tables_dir: str,
                         columns: tuple[str, ...] = ("Latitude", "Longitude"),
                         files: int = 8) -> DataFrame:
    """The station bronze table clustered on ``columns`` together, so that
    map-area filters skip most files."""
    path = f"{new_run_folder(spark, 'zorder')}/dock_readings"
    ops.z_order(stations.bronze(spark, tables_dir), path, list(columns), files, then=("reading_id",))
    return spark.read.schema(DOCK_BRONZE).parquet(path)


def table_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File count, bytes on disk and rows of each source table."""
    frames = [ops.file_stats(read_source(spark, tables_dir, name), name)
              for name in ("dock_readings", "dock_feed_v2", "weather_readings", "weather_messages")]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def schema_conformance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newer station feed, as stored, checked against the declared bronze
    schema: missing, extra and mistyped columns, and unconvertible values."""
    stored = spark.read.parquet(f"{tables_dir.rstrip('/')}/dock_feed_v2.parquet")
    return ops.conformance(stored, DOCK_BRONZE)


EVOLVED = T.StructType(DOCK_BRONZE.fields + [f for f in DOCK_FEED_V2.fields if f.name not in DOCK_BRONZE.names])


def feed_schema_evolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old-format and new-format readings in one table whose schema gained the
    new columns; old rows read back with nulls in them.  The wider schema is
    known, so readers needn't look for it in every file."""
    path = f"{new_run_folder(spark, 'evolve')}/dock_readings"
    stations.bronze(spark, tables_dir).write.parquet(path)
    ops.evolve_append(read_source(spark, tables_dir, "dock_feed_v2"), path)
    return spark.read.schema(EVOLVED).parquet(path)


STATE_COLUMNS = ["BikepointID", "reading_id", "Street", "Neighbourhood", "Latitude", "Longitude",
                 "No_Bikes", "No_Empty_Docks", "No_EBikes", "Availability_Pct", "Station_Status",
                 "reading_time", "source"]


def latest_changes(v2: DataFrame) -> DataFrame:
    """Valid, timed new-feed readings reduced to each station's newest, with
    availability and status by the silver rules."""
    valid = v2.filter(rules.is_valid_reading() & F.col("reading_time").isNotNull())
    enriched = valid.select("*", rules.availability_pct().alias("Availability_Pct"))
    enriched = enriched.withColumn("Station_Status", rules.station_status())
    columns = ["reading_id", "Neighbourhood", "Latitude", "Longitude", "No_Bikes", "No_Empty_Docks",
               "No_EBikes", "Availability_Pct", "Station_Status", "reading_time", "ingestion_time"]
    return latest_per_key(enriched, ["BikepointID"], rules.reading_order(), columns)


def station_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station state table (newest valid reading per station) with the
    newer feed's readings merged in; changes win ties.  The merged state is
    written as a new version beside the old one."""
    root = new_run_folder(spark, "state")
    target = stations.latest_state(stations.silver_rows(stations.bronze(spark, tables_dir)))
    target = target.drop("Total_Docks", "ingestion_time")
    target.write.parquet(f"{root}/v1")
    changes = latest_changes(read_source(spark, tables_dir, "dock_feed_v2")).drop("ingestion_time")
    merged = ops.upsert_latest(spark.read.parquet(f"{root}/v1"), changes, "BikepointID",
                               "reading_time", keep_from_target=["Street"])
    merged.select(*STATE_COLUMNS).write.parquet(f"{root}/v2")
    return spark.read.parquet(f"{root}/v2").select(*STATE_COLUMNS)


SILVER_DATED = DOCK_SILVER.names + ["reading_date"]


def write_silver_by_date(silver: DataFrame, path: str) -> None:
    """Write silver partitioned by the UTC date of the reading.  Only the dates
    present in ``silver`` are replaced, so rewriting one day leaves every
    other day untouched.  Rows are range-partitioned by date and time so that
    each task writes one or two date folders; readings without a time are
    spread by their id."""
    dated = silver.withColumn("reading_date", utc_date("reading_time"))
    (dated.repartitionByRange("reading_date", "reading_time", "reading_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("reading_date").parquet(path))


def read_silver_by_date(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(DOCK_SILVER.fields + [T.StructField("reading_date", T.DateType(), True)])
    return spark.read.schema(schema).parquet(path)


def silver_daily_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station silver table written partitioned by reading date and read
    back."""
    path = f"{new_run_folder(spark, 'silver-daily')}/silver"
    write_silver_by_date(stations.to_silver(stations.bronze(spark, tables_dir)), path)
    return read_silver_by_date(spark, path).select(*SILVER_DATED)

