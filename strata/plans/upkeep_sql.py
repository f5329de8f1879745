"""Reference SQL (DuckDB) for the upkeep jobs: rewrites keep every row, the
evolved table is a union by name, and the upsert keeps the newest reading."""

from .stations_sql import LATEST_STATE_SQL, r2, ties

REWRITTEN_DOCK_READINGS_SQL = "SELECT * FROM dock_readings"

FEED_SCHEMA_EVOLVE_SQL = """
SELECT reading_id, BikepointID, Street, Neighbourhood, Latitude, Longitude, No_Bikes, No_Empty_Docks,
       reading_time, ingestion_time, CAST(NULL AS VARCHAR) AS Terminal_Name,
       CAST(NULL AS BIGINT) AS No_EBikes
FROM dock_readings
UNION ALL
SELECT reading_id, BikepointID, CAST(NULL AS VARCHAR), Neighbourhood, Latitude, Longitude, No_Bikes,
       No_Empty_Docks, reading_time, ingestion_time, Terminal_Name, No_EBikes
FROM dock_feed_v2
"""

LATEST_UPSERT_SQL = f"""
WITH t AS ({LATEST_STATE_SQL}),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BikepointID
                                 ORDER BY reading_time DESC, ingestion_time DESC, reading_id DESC, {ties(
                                     "Neighbourhood, Latitude, Longitude, No_Bikes, No_Empty_Docks, "
                                     "No_EBikes", True)}) AS rn,
           CASE WHEN No_Bikes + No_Empty_Docks > 0
                THEN {r2('No_Bikes / (No_Bikes + No_Empty_Docks) * 100')} ELSE 0.0 END AS pct
    FROM dock_feed_v2
    WHERE BikepointID IS NOT NULL AND Latitude IS NOT NULL AND No_Bikes >= 0 AND No_Empty_Docks >= 0
      AND reading_time IS NOT NULL) WHERE rn = 1),
j AS (
  SELECT t.*, c.BikepointID AS c_id, c.reading_id AS c_reading_id, c.Neighbourhood AS c_nb,
         c.Latitude AS c_lat, c.Longitude AS c_lon, c.No_Bikes AS c_bikes, c.No_Empty_Docks AS c_docks,
         c.No_EBikes AS c_ebikes, c.pct AS c_pct, c.reading_time AS c_time,
         c.BikepointID IS NOT NULL AND (t.BikepointID IS NULL OR c.reading_time >= t.reading_time) AS use_c
  FROM t FULL OUTER JOIN c ON t.BikepointID = c.BikepointID)
SELECT coalesce(c_id, BikepointID) AS BikepointID,
       CASE WHEN use_c THEN c_reading_id ELSE reading_id END AS reading_id,
       Street,
       CASE WHEN use_c THEN c_nb ELSE Neighbourhood END AS Neighbourhood,
       CASE WHEN use_c THEN c_lat ELSE Latitude END AS Latitude,
       CASE WHEN use_c THEN c_lon ELSE Longitude END AS Longitude,
       CASE WHEN use_c THEN c_bikes ELSE No_Bikes END AS No_Bikes,
       CASE WHEN use_c THEN c_docks ELSE No_Empty_Docks END AS No_Empty_Docks,
       CASE WHEN use_c THEN c_ebikes END AS No_EBikes,
       CASE WHEN use_c THEN c_pct ELSE Availability_Pct END AS Availability_Pct,
       CASE WHEN use_c THEN (CASE WHEN c_bikes = 0 THEN 'EMPTY' WHEN c_docks = 0 THEN 'FULL'
                                  WHEN c_pct < 20 THEN 'LOW' ELSE 'NORMAL' END)
            ELSE Station_Status END AS Station_Status,
       CASE WHEN use_c THEN c_time ELSE reading_time END AS reading_time,
       CASE WHEN use_c THEN 'changes' ELSE 'target' END AS source
FROM j
"""
