"""Reference SQL (DuckDB) for the jobs over all station feeds."""

from .stations_sql import r2


def normal(column: str) -> str:
    """Text without outer white space, in lower case."""
    return f"lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))"


ALL_FEEDS_SQL = f"""
SELECT * FROM (
  SELECT reading_id, BikepointID, Street, NULL AS Terminal_Name, Neighbourhood, Latitude, Longitude, No_Bikes,
         No_Empty_Docks, NULL::BIGINT AS No_EBikes, reading_time, ingestion_time, 'older' AS source,
         {normal('BikepointID')} AS station FROM dock_readings
  UNION ALL BY NAME
  SELECT *, 'newer' AS source, {normal('BikepointID')} AS station
  FROM (SELECT * FROM dock_feed_v2 UNION ALL SELECT * FROM dock_dual_feed))
WHERE BikepointID IS NOT NULL AND reading_time IS NOT NULL
"""

FLEET_HISTORY_SQL = f"""
WITH valid AS (
  SELECT *, row_number() OVER (
      PARTITION BY station, reading_time
      ORDER BY source = 'newer' DESC, ingestion_time DESC, reading_id DESC, Neighbourhood DESC NULLS LAST,
               Latitude DESC, Longitude DESC NULLS LAST, No_Bikes DESC, No_Empty_Docks DESC, No_EBikes DESC NULLS LAST,
               Street DESC NULLS LAST) AS place
  FROM ({ALL_FEEDS_SQL}) WHERE Latitude IS NOT NULL AND No_Bikes >= 0 AND No_Empty_Docks >= 0),
streets AS (
  SELECT station, reading_time, Street FROM valid WHERE source = 'older'
  QUALIFY row_number() OVER (PARTITION BY station, reading_time ORDER BY place) = 1),
chosen AS (
  SELECT v.* EXCLUDE (Street), s.Street, No_Bikes + No_Empty_Docks AS Total_Docks,
         CASE WHEN No_Bikes + No_Empty_Docks > 0
              THEN {r2('No_Bikes / (No_Bikes + No_Empty_Docks) * 100')} ELSE 0.0 END AS Availability_Pct
  FROM valid v LEFT JOIN streets s USING (station, reading_time) WHERE place = 1)
SELECT station, reading_time, reading_id, Street, Neighbourhood, Latitude, Longitude, No_Bikes, No_Empty_Docks,
       No_EBikes, Total_Docks, Availability_Pct,
       CASE WHEN No_Bikes = 0 THEN 'EMPTY' WHEN No_Empty_Docks = 0 THEN 'FULL' WHEN Availability_Pct < 20 THEN 'LOW'
            ELSE 'NORMAL' END AS Station_Status, ingestion_time, source
FROM chosen
"""


def _last_known(column: str) -> str:
    return f"max((reading_time, {column})) FILTER (WHERE trim({column}) != '')"


STATION_REGISTRY_SQL = f"""
WITH r AS ({ALL_FEEDS_SQL}),
spelling AS (
  SELECT {normal('Neighbourhood')} AS name, Neighbourhood AS spelling, count(*) AS n
  FROM r WHERE Neighbourhood IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, Neighbourhood) = 1),
s AS (
  SELECT station, {_last_known('Terminal_Name')} AS terminal, {_last_known('Street')} AS street,
         {_last_known('Neighbourhood')} AS area,
         max((reading_time, Latitude, Longitude)) FILTER (WHERE Latitude != 0 AND Longitude IS NOT NULL) AS position,
         min(reading_time) AS first_seen, max(reading_time) AS last_seen
  FROM r GROUP BY station)
SELECT station, terminal[2] AS Terminal_Name, street[2] AS Street, spelling AS Neighbourhood, position[2] AS Latitude,
       position[3] AS Longitude, first_seen, last_seen
FROM s LEFT JOIN spelling ON name = {normal('area[2]')}
"""

FEED_CONFLICTS_SQL = f"""
WITH r AS (SELECT *, {normal('Neighbourhood')} AS area FROM ({ALL_FEEDS_SQL}))
SELECT DISTINCT o.station, o.reading_time, o.area AS older_neighbourhood, n.area AS newer_neighbourhood,
       o.Latitude AS older_latitude, n.Latitude AS newer_latitude, o.Longitude AS older_longitude,
       n.Longitude AS newer_longitude, o.No_Bikes AS older_bikes, n.No_Bikes AS newer_bikes,
       o.No_Empty_Docks AS older_empty_docks, n.No_Empty_Docks AS newer_empty_docks
FROM r o JOIN r n ON o.station = n.station AND o.reading_time = n.reading_time
WHERE o.source = 'older' AND n.source = 'newer'
  AND (o.area, o.Latitude, o.Longitude, o.No_Bikes, o.No_Empty_Docks)
      IS DISTINCT FROM (n.area, n.Latitude, n.Longitude, n.No_Bikes, n.No_Empty_Docks)
"""

REBALANCING_PLAN_SQL = f"""
WITH latest AS (
  SELECT station, {normal('Neighbourhood')} AS neighbourhood, No_Bikes, Total_Docks FROM ({FLEET_HISTORY_SQL})
  QUALIFY row_number() OVER (PARTITION BY station ORDER BY reading_time DESC) = 1),
whole AS (
  SELECT *, sum(No_Bikes) OVER w AS bikes, sum(Total_Docks) OVER w AS docks FROM latest
  WINDOW w AS (PARTITION BY neighbourhood)),
shares AS (
  SELECT *, CASE WHEN docks > 0 THEN bikes * Total_Docks // docks ELSE 0 END AS share,
         CASE WHEN docks > 0 THEN bikes * Total_Docks % docks ELSE 0 END AS remainder FROM whole),
targets AS (
  SELECT *, share + CASE WHEN row_number() OVER (PARTITION BY neighbourhood ORDER BY remainder DESC, station)
                              <= bikes - sum(share) OVER (PARTITION BY neighbourhood) THEN 1 ELSE 0 END AS target
  FROM shares)
SELECT station, neighbourhood, No_Bikes, Total_Docks, target::BIGINT AS target_bikes,
       (target - No_Bikes)::BIGINT AS bikes_to_bring FROM targets
"""
