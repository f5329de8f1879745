"""Reference SQL for the station reports, in DuckDB's dialect, over the source
tables registered as views under their own names.

Tests run each statement next to the matching DataFrame job and compare the
results.  Rounding goes through the decimal text of a double, which is how
Spark rounds half up; integer division is written out so both engines agree.
"""


def mean2(expr: str, decimals: int = 2) -> str:
    """Exact mean rounded half up to 2 places, from a sum kept in hundredths."""
    units = f"CAST(round(({expr}) * {10 ** decimals}) AS BIGINT) * {10 ** (2 - decimals)}"
    return (f"(CASE WHEN count({expr}) > 0 THEN sign(sum({units})) * "
            f"floor((2 * abs(sum({units})) + count({expr})) / (2 * count({expr}))) / 100.0 END)")


def ties(columns: str, descending: bool = False) -> str:
    """Tie-break on every remaining column, as a struct comparison in Spark
    orders them (nulls lowest), so that picking one row per key is
    deterministic even when rows sharing a key differ."""
    direction = "DESC NULLS LAST" if descending else "ASC NULLS FIRST"
    return ", ".join(f"{c.strip()} {direction}" for c in columns.split(","))


BRONZE_TIES = "BikepointID, No_Bikes, No_Empty_Docks, reading_time, Neighbourhood, Street, Latitude, Longitude"
SILVER_TIES = BRONZE_TIES  # the other columns follow from these
STATE_TIES = ("Street, Neighbourhood, Latitude, Longitude, No_Bikes, No_Empty_Docks, Total_Docks, "
              "Availability_Pct, Station_Status")


def r2(expr: str) -> str:
    """Round half up to 2 places the way Spark does (on the decimal text)."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


# Silver rows of the station readings, without the processing stamp.
SILVER_ROWS_SQL = f"""
SELECT reading_id, BikepointID, Street, Neighbourhood, Latitude, Longitude, No_Bikes,
       No_Empty_Docks, No_Bikes + No_Empty_Docks AS Total_Docks,
       CASE WHEN No_Bikes + No_Empty_Docks > 0
            THEN {r2('No_Bikes / (No_Bikes + No_Empty_Docks) * 100')} ELSE 0.0 END AS Availability_Pct,
       CASE WHEN No_Bikes = 0 THEN 'EMPTY'
            WHEN No_Empty_Docks = 0 THEN 'FULL'
            WHEN (CASE WHEN No_Bikes + No_Empty_Docks > 0
                       THEN {r2('No_Bikes / (No_Bikes + No_Empty_Docks) * 100')} ELSE 0.0 END) < 20
            THEN 'LOW' ELSE 'NORMAL' END AS Station_Status,
       reading_time, ingestion_time
FROM dock_readings
WHERE BikepointID IS NOT NULL AND Latitude IS NOT NULL AND No_Bikes >= 0 AND No_Empty_Docks >= 0
"""

def silver_once_sql(where: str = "TRUE") -> str:
    """Silver rows passing ``where``, then one row per reading id: the
    earliest delivery (remaining ties broken on every column)."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id
                               ORDER BY ingestion_time, {ties(SILVER_TIES)}) AS rn
  FROM ({SILVER_ROWS_SQL}) WHERE {where}) WHERE rn = 1
"""


SILVER_ONCE_SQL = silver_once_sql()

GOLD_SQL = f"""
SELECT Neighbourhood,
       {mean2('No_Bikes', 0)} AS avg_bikes_available,
       {mean2('No_Empty_Docks', 0)} AS avg_empty_docks,
       {mean2('Availability_Pct')} AS avg_availability_pct,
       CAST(sum(Total_Docks) AS BIGINT) AS total_capacity,
       count(*) AS total_stations,
       min(No_Bikes) AS min_bikes, max(No_Bikes) AS max_bikes
FROM ({SILVER_ROWS_SQL}) GROUP BY Neighbourhood
"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT Station_Status, count(*) AS count FROM ({SILVER_ROWS_SQL})
GROUP BY Station_Status ORDER BY count DESC, Station_Status
"""

SAMPLE_ROWS_SQL = f"""
SELECT * FROM ({SILVER_ROWS_SQL}) ORDER BY reading_id, ingestion_time LIMIT 5
"""

GOLD_BY_AVAILABILITY_SQL = f"""
SELECT * FROM ({GOLD_SQL}) ORDER BY avg_availability_pct, Neighbourhood NULLS LAST
"""

NEIGHBOURHOOD_REPORT_SQL = f"""
SELECT Neighbourhood, avg_bikes_available, avg_availability_pct, total_stations
FROM ({GOLD_SQL}) ORDER BY avg_availability_pct, Neighbourhood NULLS LAST
"""

LOWEST_AVAILABILITY_SQL = f"""
SELECT Neighbourhood, avg_availability_pct, avg_bikes_available, total_stations
FROM ({GOLD_SQL}) ORDER BY avg_availability_pct, Neighbourhood NULLS LAST LIMIT 1
"""

INVALID_READING_QUARANTINE_SQL = """
SELECT *, list_filter([
    CASE WHEN BikepointID IS NULL THEN 'missing_id' END,
    CASE WHEN Latitude IS NULL THEN 'missing_latitude' END,
    CASE WHEN No_Bikes IS NULL OR No_Bikes < 0 THEN 'bad_bikes' END,
    CASE WHEN No_Empty_Docks IS NULL OR No_Empty_Docks < 0 THEN 'bad_empty_docks' END],
  lambda x: x IS NOT NULL) AS reasons
FROM dock_readings
WHERE NOT (BikepointID IS NOT NULL AND Latitude IS NOT NULL
           AND coalesce(No_Bikes >= 0, false) AND coalesce(No_Empty_Docks >= 0, false))
"""

LAYER_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS row_count FROM dock_readings
UNION ALL SELECT 'silver', count(*) FROM ({SILVER_ROWS_SQL})
UNION ALL SELECT 'gold', count(*) FROM (SELECT DISTINCT Neighbourhood FROM ({SILVER_ROWS_SQL}))
"""

LAYER_RECONCILIATION_SQL = f"""
SELECT b AS bronze_rows, s AS silver_rows, b - s AS rows_filtered_out, g AS neighbourhoods_summarized
FROM (SELECT (SELECT count(*) FROM dock_readings) AS b,
             (SELECT count(*) FROM ({SILVER_ROWS_SQL})) AS s,
             (SELECT count(*) FROM (SELECT DISTINCT Neighbourhood FROM ({SILVER_ROWS_SQL}))) AS g)
"""

CAPACITY_UTILISATION_SQL = f"""
SELECT Neighbourhood, CAST(sum(No_Bikes) AS BIGINT) AS total_bikes,
       CAST(sum(Total_Docks) AS BIGINT) AS total_docks,
       CASE WHEN sum(Total_Docks) > 0 THEN {r2('sum(No_Bikes) / sum(Total_Docks) * 100')} END
         AS utilisation_pct,
       {mean2('Availability_Pct')} AS mean_rounded_pct
FROM ({SILVER_ROWS_SQL}) GROUP BY Neighbourhood
"""

LATEST_STATE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY BikepointID
                               ORDER BY reading_time DESC, ingestion_time DESC, reading_id DESC,
                                        {ties(STATE_TIES, True)}) AS rn
  FROM ({SILVER_ROWS_SQL}) WHERE reading_time IS NOT NULL) WHERE rn = 1
"""

STATION_LATEST_STATE_SQL = f"""
SELECT BikepointID, reading_id, Street, Neighbourhood, Latitude, Longitude, No_Bikes,
       No_Empty_Docks, Availability_Pct, Station_Status, reading_time
FROM ({LATEST_STATE_SQL})
"""

NEIGHBOURHOOD_STATION_SUMMARY_SQL = f"""
SELECT Neighbourhood, count(*) AS total_stations, CAST(sum(Total_Docks) AS BIGINT) AS total_capacity,
       {mean2('No_Bikes', 0)} AS avg_bikes_available,
       {mean2('Availability_Pct')} AS avg_availability_pct,
       count(*) FILTER (WHERE Station_Status = 'EMPTY') AS empty_stations
FROM ({LATEST_STATE_SQL}) GROUP BY Neighbourhood
"""

STATION_STATUS_AT_TIME_SQL = f"""
SELECT BikepointID, reading_id, Neighbourhood, No_Bikes, No_Empty_Docks, Station_Status, reading_time
FROM (SELECT *, row_number() OVER (PARTITION BY BikepointID
                                   ORDER BY reading_time DESC, ingestion_time DESC, reading_id DESC,
                                            {ties("Neighbourhood, No_Bikes, No_Empty_Docks, Station_Status", True)}) AS rn
      FROM ({SILVER_ROWS_SQL})
      WHERE reading_time <= TIMESTAMPTZ '2026-06-04 08:00:00+00') WHERE rn = 1
"""

TOP_EMPTY_STATIONS_SQL = f"""
SELECT BikepointID, count(*) FILTER (WHERE Station_Status = 'EMPTY') AS empty_readings,
       count(*) AS total_readings,
       count(*) FILTER (WHERE Station_Status = 'EMPTY') / count(*) AS empty_share
FROM ({SILVER_ONCE_SQL}) GROUP BY BikepointID
ORDER BY empty_readings DESC, BikepointID LIMIT 20
"""

STATION_DATA_QUALITY_SQL = """
SELECT BikepointID, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT (BikepointID IS NOT NULL AND Latitude IS NOT NULL
                                   AND coalesce(No_Bikes >= 0, false)
                                   AND coalesce(No_Empty_Docks >= 0, false))) AS invalid_rows,
       count(*) FILTER (WHERE epoch_us(ingestion_time) - epoch_us(reading_time) > 300000000) AS late_rows,
       count(*) FILTER (WHERE reading_time IS NULL) AS untimed_rows,
       count(*) FILTER (WHERE NOT (BikepointID IS NOT NULL AND Latitude IS NOT NULL
                                   AND coalesce(No_Bikes >= 0, false)
                                   AND coalesce(No_Empty_Docks >= 0, false))) / count(*) AS invalid_share
FROM dock_readings GROUP BY BikepointID
"""
