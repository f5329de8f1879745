"""Reference SQL (DuckDB) for the nearest station with bikes: a brute-force
comparison of every empty station with every stocked one."""

from .stations_sql import LATEST_STATE_SQL

NEAREST_STATION_SQL = f"""
WITH s AS (SELECT * FROM ({LATEST_STATE_SQL}) WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
e AS (SELECT BikepointID, Latitude, Longitude FROM s WHERE Station_Status = 'EMPTY'),
k AS (SELECT BikepointID, Latitude, Longitude, No_Bikes FROM s WHERE No_Bikes >= 5),
d AS (
  SELECT e.BikepointID, k.BikepointID AS nearest_id, k.No_Bikes AS nearest_bikes,
         2 * 6371008.8 * asin(least(1.0, sqrt(
           pow(sin((radians(k.Latitude) - radians(e.Latitude)) / 2), 2)
           + cos(radians(e.Latitude)) * cos(radians(k.Latitude))
             * pow(sin((radians(k.Longitude) - radians(e.Longitude)) / 2), 2)))) AS distance_m
  FROM e JOIN k ON e.BikepointID <> k.BikepointID),
best AS (SELECT *, row_number() OVER (PARTITION BY BikepointID ORDER BY distance_m, nearest_id) AS rn
         FROM d)
SELECT e.BikepointID, b.nearest_id, b.distance_m, b.nearest_bikes
FROM e LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (BikepointID)
"""
