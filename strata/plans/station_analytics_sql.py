"""Reference SQL (DuckDB) for the station analytics."""

from .station_sequences_sql import TIMED_SQL
from .stations_sql import SILVER_ONCE_SQL, SILVER_ROWS_SQL, mean2, r2, ties

HOURLY_AVAILABILITY_SQL = f"""
SELECT BikepointID, to_timestamp(floor(epoch(reading_time) / 3600) * 3600) AS hour_start,
       count(*) AS readings, {mean2('Availability_Pct')} AS avg_availability_pct,
       min(No_Bikes) AS min_bikes, max(No_Bikes) AS max_bikes,
       count(*) FILTER (WHERE Station_Status = 'EMPTY') AS empty_readings
FROM ({TIMED_SQL}) GROUP BY ALL
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT BikepointID, CAST(floor(epoch(reading_time) / 3600) % 24 AS INTEGER) AS hour_of_day,
       count(*) AS readings, {mean2('Availability_Pct')} AS avg_availability_pct,
       count(*) FILTER (WHERE Station_Status = 'EMPTY') / count(*) AS empty_share
FROM ({TIMED_SQL}) GROUP BY ALL
"""

AVAILABILITY_RANK_SQL = f"""
WITH h AS (
  SELECT to_timestamp(floor(epoch(reading_time) / 3600) * 3600) AS hour_start, Neighbourhood,
         {mean2('Availability_Pct')} AS avg_availability_pct, count(*) AS readings
  FROM ({TIMED_SQL}) WHERE Neighbourhood IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY hour_start ORDER BY avg_availability_pct) AS INTEGER) AS rank
FROM h
"""

SLIDING_AVAILABILITY_SQL = f"""
WITH r AS (
  SELECT *, CAST(floor(epoch(reading_time) / 300) AS BIGINT) * 300 AS slot FROM ({TIMED_SQL})),
w AS (SELECT r.*, slot - k * 300 AS ws FROM r, range(0, 3) t(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 900) AS window_end, Neighbourhood,
       count(*) AS readings, count(DISTINCT BikepointID) AS stations,
       {mean2('Availability_Pct')} AS avg_availability_pct
FROM w GROUP BY ws, Neighbourhood
"""

ANOMALIES_SQL = f"""
WITH r AS (SELECT * FROM ({SILVER_ONCE_SQL})),
s AS (SELECT BikepointID, avg(Availability_Pct) AS station_mean,
             stddev_pop(Availability_Pct) AS station_std FROM r GROUP BY BikepointID)
SELECT reading_id, r.BikepointID, reading_time, Availability_Pct, station_mean, station_std,
       (Availability_Pct - station_mean) / station_std AS z_score
FROM r JOIN s USING (BikepointID)
WHERE station_std > 0 AND abs(Availability_Pct - station_mean) > 3 * station_std
"""

TIMELINE_SQL = f"""
WITH r AS (SELECT * FROM ({SILVER_ROWS_SQL}) WHERE reading_time IS NOT NULL),
g AS (
  SELECT to_timestamp(x) AS as_of FROM range(
    CAST(ceil((SELECT epoch(min(reading_time)) FROM r) / 900) AS BIGINT) * 900,
    CAST(floor((SELECT epoch(max(reading_time)) FROM r) / 900) AS BIGINT) * 900 + 1, 900) t(x)),
latest AS (
  SELECT g.as_of, r.BikepointID,
         arg_max(r.No_Bikes, (r.reading_time, r.ingestion_time, r.reading_id, r.No_Bikes,
                              r.Total_Docks, r.Station_Status)) AS b,
         arg_max(r.Total_Docks, (r.reading_time, r.ingestion_time, r.reading_id, r.No_Bikes,
                                 r.Total_Docks, r.Station_Status)) AS d,
         arg_max(r.Station_Status, (r.reading_time, r.ingestion_time, r.reading_id, r.No_Bikes,
                                    r.Total_Docks, r.Station_Status)) AS st
  FROM g JOIN r ON r.reading_time <= g.as_of GROUP BY g.as_of, r.BikepointID)
SELECT as_of, count(*) AS stations, CAST(sum(b) AS BIGINT) AS total_bikes,
       CAST(sum(d) AS BIGINT) AS total_docks,
       CASE WHEN sum(d) <> 0 THEN {r2('sum(b) / sum(d) * 100')} END AS availability_pct,
       count(*) FILTER (WHERE st = 'EMPTY') AS empty_stations
FROM latest GROUP BY as_of
"""

SPELLING_VARIANTS_SQL = """
WITH n AS (SELECT Neighbourhood, count(*) AS c FROM dock_readings
           WHERE Neighbourhood IS NOT NULL GROUP BY Neighbourhood)
SELECT lower(trim(Neighbourhood)) AS normalized_name, list_sort(list(Neighbourhood)) AS variants,
       CAST(sum(c) AS BIGINT) AS rows
FROM n GROUP BY 1 HAVING count(*) >= 2
"""

LATENESS_PROFILE_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch(reading_time) / 86400) AS INTEGER) AS day, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(ingestion_time) - epoch_us(reading_time)) / 1e6 > 120) AS late_rows,
       count(*) FILTER (WHERE (epoch_us(ingestion_time) - epoch_us(reading_time)) / 1e6 > 3600)
         AS very_late_rows,
       max((epoch_us(ingestion_time) - epoch_us(reading_time)) / 1e6) AS max_delay_seconds
FROM dock_readings WHERE reading_time IS NOT NULL GROUP BY 1
"""

DUPLICATE_REPORT_SQL = """
WITH c AS (
  SELECT 'dock_readings' AS table_name, (SELECT count(*) FROM dock_readings) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM dock_readings)) AS distinct_rows,
         (SELECT count(DISTINCT reading_id) FROM dock_readings) AS distinct_readings
  UNION ALL
  SELECT 'dock_feed_v2', (SELECT count(*) FROM dock_feed_v2),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM dock_feed_v2)),
         (SELECT count(DISTINCT reading_id) FROM dock_feed_v2))
SELECT *, total_rows - distinct_rows AS exact_repeats, distinct_rows - distinct_readings AS redeliveries
FROM c
"""

EBIKE_SHARE_SQL = f"""
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingestion_time, {ties(
        "BikepointID, Terminal_Name, Neighbourhood, Latitude, Longitude, No_Bikes, No_Empty_Docks, "
        "No_EBikes, reading_time")}) AS rn
    FROM dock_feed_v2
    WHERE BikepointID IS NOT NULL AND Latitude IS NOT NULL AND No_Bikes >= 0
      AND No_Empty_Docks >= 0 AND No_EBikes IS NOT NULL) WHERE rn = 1)
SELECT Neighbourhood, count(*) AS readings, CAST(sum(No_Bikes) AS BIGINT) AS total_bikes,
       CAST(sum(No_EBikes) AS BIGINT) AS total_ebikes,
       CASE WHEN sum(No_Bikes) <> 0 THEN sum(No_EBikes) / sum(No_Bikes) END AS ebike_share
FROM v GROUP BY Neighbourhood
"""

STATION_ID_VARIANTS_SQL = """
WITH ids AS (SELECT BikepointID FROM dock_readings UNION ALL SELECT BikepointID FROM dock_feed_v2),
n AS (SELECT BikepointID, count(*) AS c FROM ids WHERE BikepointID IS NOT NULL GROUP BY BikepointID)
SELECT lower(trim(BikepointID)) AS normalized_id, list_sort(list(BikepointID)) AS variants,
       CAST(sum(c) AS BIGINT) AS rows
FROM n GROUP BY 1 HAVING count(*) >= 2
"""

NORMALIZED_GOLD_SQL = f"""
WITH s AS (SELECT *, lower(trim(Neighbourhood)) AS normalized_name FROM ({SILVER_ROWS_SQL})),
g AS (
  SELECT normalized_name,
         {mean2('No_Bikes', 0)} AS avg_bikes_available,
         {mean2('No_Empty_Docks', 0)} AS avg_empty_docks,
         {mean2('Availability_Pct')} AS avg_availability_pct,
         CAST(sum(Total_Docks) AS BIGINT) AS total_capacity, count(*) AS total_stations,
         min(No_Bikes) AS min_bikes, max(No_Bikes) AS max_bikes
  FROM s GROUP BY normalized_name),
v AS (SELECT normalized_name, Neighbourhood, count(*) AS n FROM s
      WHERE Neighbourhood IS NOT NULL GROUP BY ALL),
d AS (SELECT normalized_name, arg_min(Neighbourhood, (-n, Neighbourhood)) AS display_name,
             count(*) AS spellings FROM v GROUP BY normalized_name)
SELECT g.normalized_name, d.display_name, coalesce(d.spellings, 0) AS spellings,
       avg_bikes_available, avg_empty_docks, avg_availability_pct, total_capacity, total_stations,
       min_bikes, max_bikes
FROM g LEFT JOIN d ON g.normalized_name IS NOT DISTINCT FROM d.normalized_name
"""

FEED_COVERAGE_SQL = """
WITH o AS (SELECT lower(trim(BikepointID)) AS normalized_id, count(*) AS old_rows FROM dock_readings
           WHERE BikepointID IS NOT NULL GROUP BY 1),
n AS (SELECT lower(trim(BikepointID)) AS normalized_id, count(*) AS new_rows FROM dock_feed_v2
      WHERE BikepointID IS NOT NULL GROUP BY 1)
SELECT coalesce(o.normalized_id, n.normalized_id) AS normalized_id,
       CASE WHEN o.old_rows IS NOT NULL AND n.new_rows IS NOT NULL THEN 'both'
            WHEN o.old_rows IS NOT NULL THEN 'old_only' ELSE 'new_only' END AS feeds,
       coalesce(o.old_rows, 0) AS old_rows, coalesce(n.new_rows, 0) AS new_rows
FROM o FULL OUTER JOIN n ON o.normalized_id = n.normalized_id
"""

SHORTAGE_HOURS_SQL = f"""
WITH r AS (SELECT *, to_timestamp(floor(epoch(reading_time) / 3600) * 3600) AS hour_start FROM ({TIMED_SQL})),
l AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY BikepointID, hour_start
                                     ORDER BY reading_time DESC, ingestion_time DESC, reading_id DESC,
                                              Neighbourhood DESC NULLS LAST, Station_Status DESC) AS rn
        FROM r) WHERE rn = 1)
SELECT hour_start, Neighbourhood, count(*) AS stations,
       count(*) FILTER (WHERE Station_Status IN ('EMPTY', 'LOW')) AS short_stations,
       count(*) FILTER (WHERE Station_Status IN ('EMPTY', 'LOW')) / count(*) AS short_share
FROM l GROUP BY ALL
"""
