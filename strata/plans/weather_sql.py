"""Reference SQL (DuckDB) for the weather reading jobs."""

from .stations_sql import mean2

WEATHER_SILVER_SQL = """
SELECT timestamp AS event_time, city, temperature, humidity, ingestion_time
FROM weather_readings WHERE temperature BETWEEN 0 AND 50 AND humidity BETWEEN 0 AND 100
"""

ASSIGN_CITY_SQL = """
SELECT value, timestamp, city,
       CASE WHEN value % 3 = 0 THEN 'Bengaluru' WHEN value % 3 = 1 THEN 'Mumbai' ELSE 'Delhi' END
         AS assigned_city
FROM weather_readings
"""

RANGE_QUARANTINE_SQL = """
SELECT *, list_filter([
    CASE WHEN NOT coalesce(temperature BETWEEN 0 AND 50, false) THEN 'bad_temperature' END,
    CASE WHEN NOT coalesce(humidity BETWEEN 0 AND 100, false) THEN 'bad_humidity' END],
  lambda x: x IS NOT NULL) AS reasons
FROM weather_readings
WHERE NOT (coalesce(temperature BETWEEN 0 AND 50, false) AND coalesce(humidity BETWEEN 0 AND 100, false))
"""

CITY_HOURLY_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, city,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       {mean2('temperature', 0)} AS avg_temperature, {mean2('humidity', 0)} AS avg_humidity,
       count(*) AS total_readings
FROM ({WEATHER_SILVER_SQL}) GROUP BY ALL
"""

SLIDING_AVERAGE_SQL = f"""
WITH r AS (SELECT *, CAST(floor(epoch(event_time) / 60) AS BIGINT) * 60 AS slot
           FROM ({WEATHER_SILVER_SQL})),
w AS (SELECT r.*, slot - k * 60 AS ws FROM r, range(0, 5) t(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, city,
       {mean2('temperature', 0)} AS avg_temperature, {mean2('humidity', 0)} AS avg_humidity,
       count(*) AS total_readings
FROM w GROUP BY ws, city
"""

LATENESS_PROFILE_SQL = """
SELECT city, count(*) AS total_rows,
       count(*) FILTER (WHERE (epoch_us(ingestion_time) - epoch_us(timestamp)) / 1e6 > 120) AS late_rows,
       count(*) FILTER (WHERE (epoch_us(ingestion_time) - epoch_us(timestamp)) / 1e6 > 120) / count(*)
         AS late_share,
       max((epoch_us(ingestion_time) - epoch_us(timestamp)) / 1e6) AS max_delay_seconds
FROM weather_readings GROUP BY city
"""

WEATHER_GOLD_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS window_start,
       to_timestamp(floor(epoch(event_time) / 60) * 60 + 60) AS window_end, city,
       {mean2('temperature', 0)} AS avg_temperature, {mean2('humidity', 0)} AS avg_humidity,
       count(*) AS total_readings
FROM ({WEATHER_SILVER_SQL}) GROUP BY ALL
"""

LATE_DROPS_SQL = f"""
WITH s AS (SELECT *, CAST(floor(epoch(ingestion_time) / 60) AS BIGINT) AS b FROM ({WEATHER_SILVER_SQL})),
m AS (SELECT b, max(epoch_us(event_time)) AS mx FROM s GROUP BY b),
w AS (SELECT b, max(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000000
             AS wm FROM m),
p AS (SELECT s.*, w.wm, CAST(floor(epoch(event_time) / 60) AS BIGINT) * 60 AS st FROM s JOIN w USING (b))
SELECT to_timestamp(st) AS window_start, to_timestamp(st + 60) AS window_end, city, count(*) AS readings,
       count(*) FILTER (WHERE wm IS NOT NULL AND (st + 60) * 1000000 <= wm) AS ignored_readings
FROM p GROUP BY st, city
"""
