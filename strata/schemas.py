"""Declared schemas of every layer.

Streaming sources never infer a schema, and every written table is checked
against one of these before it is accepted (see ``operators.upkeep``).
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl_fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in ddl_fields])


_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()

# Raw station readings as landed by the ingestion service (bronze).
DOCK_BRONZE = _schema([
    ("reading_id", _L), ("BikepointID", _S), ("Street", _S), ("Neighbourhood", _S),
    ("Latitude", _D), ("Longitude", _D), ("No_Bikes", _L), ("No_Empty_Docks", _L),
    ("reading_time", _TS), ("ingestion_time", _TS),
])

# Station readings in the newer firmware format: no Street, adds a terminal
# label and the number of electric bikes.
DOCK_FEED_V2 = _schema([
    ("reading_id", _L), ("BikepointID", _S), ("Terminal_Name", _S), ("Neighbourhood", _S),
    ("Latitude", _D), ("Longitude", _D), ("No_Bikes", _L), ("No_Empty_Docks", _L),
    ("No_EBikes", _L), ("reading_time", _TS), ("ingestion_time", _TS),
])

# Validated and enriched station readings.
DOCK_SILVER = _schema([
    ("reading_id", _L), ("BikepointID", _S), ("Street", _S), ("Neighbourhood", _S),
    ("Latitude", _D), ("Longitude", _D), ("No_Bikes", _L), ("No_Empty_Docks", _L),
    ("Total_Docks", _L), ("Availability_Pct", _D), ("Station_Status", _S),
    ("reading_time", _TS), ("ingestion_time", _TS), ("processed_time", _TS),
])

# Per-neighbourhood running summary.
DOCK_GOLD = _schema([
    ("Neighbourhood", _S), ("avg_bikes_available", _D), ("avg_empty_docks", _D),
    ("avg_availability_pct", _D), ("total_capacity", _L), ("total_stations", _L),
    ("min_bikes", _L), ("max_bikes", _L),
])

# Weather bronze: the sensor reading plus the time it was appended.
WEATHER_BRONZE = _schema([
    ("timestamp", _TS), ("value", _L), ("temperature", _I), ("humidity", _I),
    ("city", _S), ("ingestion_time", _TS),
])

WEATHER_SILVER = _schema([
    ("event_time", _TS), ("city", _S), ("temperature", _I), ("humidity", _I),
    ("ingestion_time", _TS), ("processed_time", _TS),
])

WEATHER_GOLD = _schema([
    ("window_start", _TS), ("window_end", _TS), ("city", _S),
    ("avg_temperature", _D), ("avg_humidity", _D), ("total_readings", _L),
])

# Raw broker messages: one JSON body per row.
WEATHER_MESSAGES = _schema([
    ("msg_id", _L), ("partition_id", _I), ("enqueued_time", _TS), ("body", _S),
])

# Fields of a weather message body.
MESSAGE_FIELDS = _schema([
    ("city", _S), ("temperature", _D), ("humidity", _I), ("wind_speed", _D), ("timestamp", _TS),
])

CORRUPT_COLUMN = "_corrupt_record"

# Typed bronze rows parsed from broker messages.
WEATHER_MESSAGE_BRONZE = _schema([
    ("msg_id", _L), ("enqueued_time", _TS), ("city", _S), ("temperature", _D),
    ("humidity", _I), ("wind_speed", _D), ("timestamp", _TS), (CORRUPT_COLUMN, _S),
])

# Schema of each stored source table, by table name.
TABLE_SCHEMAS = {
    "dock_readings": DOCK_BRONZE,
    "dock_feed_v2": DOCK_FEED_V2,
    "dock_dual_feed": DOCK_FEED_V2,
    "weather_readings": WEATHER_BRONZE,
    "weather_messages": WEATHER_MESSAGES,
}
