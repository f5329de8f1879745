"""Reference SQL (DuckDB) for the per-station sequence analytics, written with
plain per-station window functions: a direct statement of each result that
checks the segmented scans."""

from .stations_sql import BRONZE_TIES, silver_once_sql, ties

TIMED_SQL = silver_once_sql("reading_time IS NOT NULL")

ORDERED_SQL = f"""
SELECT *,
  lag(Station_Status) OVER w AS prev_status,
  lag(No_Bikes) OVER w AS prev_bikes,
  lead(reading_time) OVER w AS next_time,
  row_number() OVER w AS pos
FROM ({TIMED_SQL})
WINDOW w AS (PARTITION BY BikepointID ORDER BY reading_time, ingestion_time, reading_id)
"""

EMPTY_SPELLS_SQL = f"""
WITH o AS (
  SELECT *, sum(CASE WHEN Station_Status <> 'EMPTY' THEN 1 ELSE 0 END) OVER (
      PARTITION BY BikepointID ORDER BY reading_time, ingestion_time, reading_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM ({ORDERED_SQL}))
SELECT BikepointID, min(reading_time) AS spell_start, max(reading_time) AS last_empty_time,
       (list(next_time ORDER BY pos DESC))[1] AS spell_end, count(*) AS empty_readings
FROM o WHERE Station_Status = 'EMPTY' GROUP BY BikepointID, run
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT BikepointID, prev_status AS from_status, Station_Status AS to_status, count(*) AS transitions
FROM ({ORDERED_SQL}) WHERE prev_status IS NOT NULL AND prev_status <> Station_Status
GROUP BY ALL
"""

TIME_IN_STATUS_SQL = f"""
WITH s AS (
  SELECT BikepointID, Station_Status,
         CAST(sum(epoch_us(next_time) - epoch_us(reading_time)) AS BIGINT) AS us
  FROM ({ORDERED_SQL}) WHERE next_time IS NOT NULL GROUP BY ALL)
SELECT BikepointID, Station_Status, us / 1e6 AS seconds,
       CASE WHEN sum(us) OVER (PARTITION BY BikepointID) <> 0
            THEN us / sum(us) OVER (PARTITION BY BikepointID) END AS share
FROM s
"""

TURNOVER_TOPK_SQL = f"""
SELECT BikepointID, CAST(coalesce(sum(abs(No_Bikes - prev_bikes)), 0) AS BIGINT) AS turnover,
       count(*) AS readings
FROM ({ORDERED_SQL}) GROUP BY BikepointID ORDER BY turnover DESC, BikepointID LIMIT 10
"""

ATTRIBUTE_HISTORY_SQL = f"""
WITH o AS (
  SELECT *, lag(reading_id) OVER w AS prev_id, lag(Street) OVER w AS ps,
         lag(Neighbourhood) OVER w AS pn, lag(Latitude) OVER w AS plat, lag(Longitude) OVER w AS plon
  FROM ({ORDERED_SQL})
  WINDOW w AS (PARTITION BY BikepointID ORDER BY reading_time, ingestion_time, reading_id)),
f AS (
  SELECT *, sum(CASE WHEN prev_id IS NULL OR Street IS DISTINCT FROM ps
                      OR Neighbourhood IS DISTINCT FROM pn OR Latitude IS DISTINCT FROM plat
                      OR Longitude IS DISTINCT FROM plon THEN 1 ELSE 0 END) OVER (
      PARTITION BY BikepointID ORDER BY reading_time, ingestion_time, reading_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM o)
SELECT BikepointID, min(reading_time) AS valid_from, (list(next_time ORDER BY pos DESC))[1] AS valid_to,
       any_value(Street) AS Street, any_value(Neighbourhood) AS Neighbourhood,
       any_value(Latitude) AS Latitude, any_value(Longitude) AS Longitude, count(*) AS readings
FROM f GROUP BY BikepointID, period
"""

REPORT_GAPS_SQL = f"""
WITH once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingestion_time, {ties(BRONZE_TIES)}) AS rn
    FROM dock_readings WHERE BikepointID IS NOT NULL AND reading_time IS NOT NULL) WHERE rn = 1),
o AS (
  SELECT *, lag(reading_time) OVER (PARTITION BY BikepointID
                                    ORDER BY reading_time, ingestion_time, reading_id) AS prev_time
  FROM once),
f AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL
                       OR epoch_us(reading_time) - epoch_us(prev_time) > 1800000000
                     THEN 1 ELSE 0 END) OVER (
      PARTITION BY BikepointID ORDER BY reading_time, ingestion_time, reading_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM o)
SELECT BikepointID, min(reading_time) AS session_start,
       max(reading_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS readings
FROM f GROUP BY BikepointID, session
"""

__all__ = ["EMPTY_SPELLS_SQL", "STATUS_TRANSITIONS_SQL", "TIME_IN_STATUS_SQL",
           "TURNOVER_TOPK_SQL", "ATTRIBUTE_HISTORY_SQL", "REPORT_GAPS_SQL"]
