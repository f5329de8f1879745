"""Reference SQL (DuckDB) for the final tables of the streaming jobs: each
states the batch result the drained stream must equal, however the input is
split into micro-batches."""

from ..plans.station_sequences_sql import EMPTY_SPELLS_SQL
from ..plans.stations_sql import GOLD_SQL, SILVER_ROWS_SQL, mean2, ties
from ..plans.weather_sql import WEATHER_GOLD_SQL

DOCK_BRONZE_SQL = "SELECT * FROM dock_readings"

STATION_GOLD_SQL = GOLD_SQL

LAYER_VERIFICATION_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS row_count, true AS schema_ok FROM dock_readings
UNION ALL SELECT 'silver', count(*), true FROM ({SILVER_ROWS_SQL})
UNION ALL SELECT 'gold', count(*), true FROM (SELECT DISTINCT Neighbourhood FROM ({SILVER_ROWS_SQL}))
"""

ALERT_EMPTY_STATION_SQL = """
SELECT 'empty_station' AS rule, reading_id, BikepointID, Neighbourhood, No_Bikes, No_Empty_Docks,
       reading_time
FROM dock_readings WHERE No_Bikes = 0
"""

ALERT_LOW_AVAILABILITY_SQL = f"""
SELECT 'low_availability' AS rule, reading_id, BikepointID, Neighbourhood, No_Bikes, No_Empty_Docks,
       Availability_Pct, reading_time
FROM ({SILVER_ROWS_SQL}) WHERE Availability_Pct < 20
"""

TABLE_ORDER = "BikepointID, Street, Neighbourhood, Latitude, Longitude, No_Bikes, No_Empty_Docks, reading_time"

READING_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingestion_time, {ties(TABLE_ORDER)}) AS rn
  FROM dock_readings) WHERE rn = 1
"""

RUNNING_STATUS_COUNTS_SQL = f"""
SELECT Neighbourhood, Station_Status, count(*) AS readings FROM ({SILVER_ROWS_SQL}) GROUP BY ALL
"""

WINDOWED_GOLD_SQL = f"""
SELECT to_timestamp(floor(epoch(reading_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(reading_time) / 3600) * 3600 + 3600) AS window_end, Neighbourhood,
       {mean2('No_Bikes', 0)} AS avg_bikes_available,
       {mean2('No_Empty_Docks', 0)} AS avg_empty_docks,
       {mean2('Availability_Pct')} AS avg_availability_pct,
       CAST(sum(Total_Docks) AS BIGINT) AS total_capacity, count(*) AS total_stations,
       min(No_Bikes) AS min_bikes, max(No_Bikes) AS max_bikes
FROM ({SILVER_ROWS_SQL}) WHERE reading_time IS NOT NULL GROUP BY ALL
"""

SPELL_ALERTS_SQL = EMPTY_SPELLS_SQL

WEATHER_BRONZE_SQL = "SELECT * FROM weather_readings"

WEATHER_STREAM_GOLD_SQL = WEATHER_GOLD_SQL

WEATHER_READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM weather_readings"

WEATHER_MESSAGE_DEDUP_SQL = "SELECT DISTINCT * FROM weather_messages"
