"""Reference SQL (DuckDB) for the versions of the hourly neighbourhood figures:
each version is computed anew from all rows that had arrived."""

from .stations_sql import SILVER_ROWS_SQL, mean2

GOLD_VERSIONS_SQL = f"""
WITH r AS (
  SELECT *, to_timestamp(floor(epoch(reading_time) / 3600) * 3600) AS window_start,
         to_timestamp(floor(epoch(ingestion_time) / 3600) * 3600 + 3600) AS refresh
  FROM ({SILVER_ROWS_SQL}) WHERE reading_time IS NOT NULL),
changes AS (
  SELECT window_start, Neighbourhood AS area, refresh AS known_from, count(*) AS new_rows FROM r GROUP BY ALL),
v AS (
  SELECT *, lead(known_from) OVER (PARTITION BY window_start, area ORDER BY known_from) AS known_to FROM changes)
SELECT v.window_start, v.window_start + INTERVAL 1 HOUR AS window_end, area AS Neighbourhood, known_from, known_to, new_rows,
       {mean2('No_Bikes', 0)} AS avg_bikes_available, {mean2('No_Empty_Docks', 0)} AS avg_empty_docks,
       {mean2('Availability_Pct')} AS avg_availability_pct, CAST(sum(Total_Docks) AS BIGINT) AS total_capacity,
       count(*) AS total_stations, min(No_Bikes) AS min_bikes, max(No_Bikes) AS max_bikes
FROM v JOIN r ON r.window_start = v.window_start AND r.Neighbourhood IS NOT DISTINCT FROM v.area
             AND r.ingestion_time < v.known_from
GROUP BY ALL
"""
