"""Reports over all raw feeds."""

import math
import os
from collections import Counter, defaultdict

import pytest

from strata.operators.quality import profile_columns
from strata.plans import feeds, feeds_sql, weather
from strata.schemas import TABLE_SCHEMAS
from strata.sources.files import read_source

from .oracle import compare, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_column_profile_matches_reference_sql(spark, sf01, tables):
    folder = os.path.join(os.path.dirname(sf01), tables)
    assert compare(feeds.feed_column_profile(spark, folder), duck(folder), feeds_sql.COLUMN_PROFILE_SQL) > 40


def test_profile_of_odd_values_and_empty_tables(spark):
    rows = spark.createDataFrame([(0.0, " "), (-0.0, "é "), (math.nan, None), (math.nan, ""), (None, " ")],
                                 "x double, t string")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in
           profile_columns({"a": rows, "b": rows.limit(0)}).collect()}
    x = got["a", "x"]
    assert x[:5] == (5, 1, None, 2, 0.0) and math.isnan(x[5]) and x[6:] == (None, None, None)
    assert got["a", "t"] == (5, 1, 3, 4, None, None, None, None, 2)
    assert got["b", "x"] == (0, 0, None, 0, None, None, None, None, None)
    assert got["b", "t"] == (0, 0, 0, 0, None, None, None, None, None)


def test_weather_sources_side_by_side(spark, sf01):
    """Both sources summed up in plain Python."""
    found = defaultdict(lambda: [[], []])
    sensors = {r.value: r for r in weather.readings(spark, sf01).collect()}
    messages = {r.msg_id: r for r in weather.parsed_messages(spark, sf01).filter("_corrupt_record IS NULL").collect()}
    for source, rows in enumerate((sensors, messages)):
        for r in rows.values():
            if None not in (r.city, r.timestamp, r.temperature, r.humidity) and 0 <= r.temperature <= 50 \
                    and 0 <= r.humidity <= 100:
                found[r.timestamp.replace(second=0, microsecond=0), r.city.strip().lower()][source].append(r)
    got = feeds.weather_feed_agreement(spark, sf01).collect()
    assert len(got) == len(found) > 0
    for r in got:
        for rows, count, temperature, humidity in zip(found[r.window_start, r.city], (r[2], r[3]), (r[4], r[5]), (r[6], r[7])):
            assert count == len(rows)
            if rows:
                assert math.isclose(temperature, sum(x.temperature for x in rows) / count)
                assert math.isclose(humidity, sum(x.humidity for x in rows) / count)
            else:
                assert temperature is None and humidity is None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_health_in_plain_python(spark, sf01, tables):
    folder = os.path.join(os.path.dirname(sf01), tables)
    quarantined = Counter(r.msg_id for r in weather.weather_message_quarantine(spark, folder).collect())
    found = defaultdict(list)
    for name in TABLE_SCHEMAS:
        rows = weather.parsed_messages(spark, folder) if name == "weather_messages" else read_source(spark, folder, name)
        for r in rows.collect():
            if name.startswith("dock"):
                usable = None not in (r.BikepointID, r.Latitude, r.No_Bikes, r.No_Empty_Docks) and min(r.No_Bikes, r.No_Empty_Docks) >= 0
                arrival, event = r.ingestion_time, r.reading_time
            elif name == "weather_readings":
                usable = None not in (r.temperature, r.humidity) and 0 <= r.temperature <= 50 and 0 <= r.humidity <= 100
                arrival, event = r.ingestion_time, r.timestamp
            else:
                usable, arrival, event = r.msg_id not in quarantined, r.enqueued_time, r.timestamp
            found[name, arrival.replace(minute=0, second=0, microsecond=0)].append(
                (usable, None if event is None else (arrival - event).total_seconds()))
    got = {(r.feed, r.hour_start): r for r in feeds.feed_health_timeline(spark, folder).collect()}
    assert set(got) == set(found)
    latest = max(hour for _, hour in found)
    for (name, hour), rows in found.items():
        r, delays = got[name, hour], sorted(delay for _, delay in rows if delay is not None)
        assert (r.total_rows, r.unusable_rows) == (len(rows), sum(not usable for usable, _ in rows))
        assert r.p95_delay_seconds == (delays[-(-95 * len(delays) // 100) - 1] if delays else None)
        later = [h for feed, h in found if feed == name and h > hour]
        end = min(later).timestamp() - 3600 if later else latest.timestamp()
        assert r.silent_hours == (end - hour.timestamp()) // 3600
