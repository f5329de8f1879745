"""Broker message parsing, quarantine, export and summaries, checked against a
plain Python statement of the message rules."""

import datetime as dt
import json
import math
import re
from collections import Counter

import duckdb

from strata.plans import weather
from strata.sources.messages import parse_messages

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$")
FIELDS = ("city", "temperature", "humidity", "wind_speed", "timestamp")


def reference_parse(body):
    """(city, temperature, humidity, wind_speed, timestamp micros, corrupt, not_json)."""
    if body is None or body.strip() == "":
        return (None,) * 5 + (True, True)
    try:
        obj = json.loads(body, parse_constant=int)  # NaN isn't JSON
    except ValueError:
        return (None,) * 5 + (True, True)
    if not isinstance(obj, dict):
        return (None,) * 5 + (True, True)
    out, bad = {}, False
    for name in FIELDS:
        v = obj.get(name)
        if v is None:
            out[name] = None
            continue
        ok = {
            "city": isinstance(v, str),
            "temperature": isinstance(v, (int, float)) and not isinstance(v, bool),
            "humidity": isinstance(v, int) and not isinstance(v, bool),
            "wind_speed": isinstance(v, (int, float)) and not isinstance(v, bool),
            "timestamp": isinstance(v, str) and bool(ISO.match(v)),
        }[name]
        if not ok:
            bad = True
            out[name] = None
            continue
        if name == "timestamp":
            text = v.rstrip("Z")
            stamp = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
            out[name] = round(stamp.timestamp() * 1_000_000)
        elif name in ("temperature", "wind_speed"):
            out[name] = float(v)
        else:
            out[name] = v
    return tuple(out[f] for f in FIELDS) + (bad, False)


def _bodies(tables_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT msg_id, body FROM read_parquet('{tables_dir}/weather_messages.parquet')").fetchall()


def test_parse_matches_reference(spark, sf01):
    parsed = weather.parsed_messages(spark, sf01)
    got = Counter()
    for r in parsed.selectExpr("msg_id", "city", "temperature", "humidity", "wind_speed",
                               "unix_micros(timestamp) AS ts", "_corrupt_record IS NOT NULL AS c").collect():
        got[(r.msg_id, r.city, r.temperature, r.humidity, r.wind_speed, r.ts, r.c)] += 1
    want = Counter()
    for msg_id, body in _bodies(sf01):
        p = reference_parse(body)
        want[(msg_id,) + p[:6]] += 1
    assert got == want


def test_edge_bodies(spark):
    # Made-up message bodies covering each malformation the parser handles.
    bodies = ['{"city":"Chennai","temperature":31.25,"humidity":70,"wind_speed":4.5,'
              '"timestamp":"2024-01-01T00:00:01.123456"}',
              '{"city":"Delhi","temperature":20,"humidity":40,"timestamp":"2024-01-01T00:00:02"}',
              '{"city":"Delhi","pressure":1010}', '{"city":"Delhi","humidity":21.5}', '{"city":', '{}',
              '', '   ', ' {"city":"X","timestamp":"2024-01-01T00:00:02Z"} ',
              '{"city":"X","temperature":"31.2"}', '{"city":"X","timestamp":"03/06/2026 07:16"}',
              '{"city":"Valdor\\u00eda","temperature":null}', '[1, 2]',
              '{"city":"A"} xyz', '{"city":"A"} {"city":"B"}', '{"city":"A"},{"city":"B"}', "{'city':'A'}",
              '{"city":"A","temperature":NaN}', '{"city":"A","temperature":"NaN"}', '{"city":5,"humidity":3}',
              '{"city":true}', '{"city":{"name":"A"}}', '\n', '\t', '"{}"', '\n{"city":"A"}\n']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_id long, body string")
    rows = {r.msg_id: r for r in parse_messages(df).collect()}
    for i, body in enumerate(bodies):
        ref = reference_parse(body)
        r = rows[i]
        ts = None if r.timestamp is None else round(
            r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert (r.city, r.temperature, r.humidity, r.wind_speed) == ref[:4], body
        assert (r._corrupt_record is not None) == ref[5], body
        if r._corrupt_record is not None:
            assert r._corrupt_record == body
    assert rows[0].timestamp.microsecond == 123456
    assert rows[11].city == "Valdoría"


def test_quarantine_reasons(spark, sf01):
    got = Counter((r.msg_id, tuple(r.reasons))
                  for r in weather.weather_message_quarantine(spark, sf01).collect())
    want = Counter()
    for msg_id, body in _bodies(sf01):
        city, _, _, _, ts, bad, not_json = reference_parse(body)
        reasons = []
        if not_json:
            reasons.append("not_json")
        elif bad:
            reasons.append("bad_field")
        if city is None:
            reasons.append("missing_city")
        if ts is None:
            reasons.append("missing_timestamp")
        if reasons:
            want[(msg_id, tuple(reasons))] += 1
    assert got == want


def test_wind_summary_matches_reference(spark, sf01):
    seen, groups = set(), {}
    for msg_id, body in _bodies(sf01):
        if msg_id in seen:
            continue
        seen.add(msg_id)
        city, _, _, wind, ts, bad, _ = reference_parse(body)
        if bad or city is None or ts is None or wind is None:
            continue
        start = ts // 300_000_000 * 300_000_000
        groups.setdefault((start, city), []).append(wind)
    got = {}
    for r in weather.wind_summary_from_messages(spark, sf01).selectExpr(
            "unix_micros(window_start) AS s", "city", "avg_wind_speed", "max_wind_speed",
            "messages").collect():
        got[(r.s, r.city)] = (r.avg_wind_speed, r.max_wind_speed, r.messages)
    assert set(got) == set(groups)
    for key, winds in groups.items():
        avg, mx, n = got[key]
        assert n == len(winds) and mx == max(winds)
        assert math.isclose(avg, sum(winds) / len(winds), abs_tol=0.0051)


def test_export_round_trip(spark, sf01):
    exported = weather.export_messages(weather.silver_rows(weather.readings(spark, sf01)))
    rows = exported.collect()
    assert len(rows) == weather.silver_rows(weather.readings(spark, sf01)).count()
    for r in rows[:500]:
        msg = json.loads(r.message)
        assert set(msg) == {"city", "temperature", "humidity", "timestamp"}
        assert msg["city"] == r.city
        assert isinstance(msg["temperature"], int) and isinstance(msg["humidity"], int)
        assert re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$", msg["timestamp"])
        stamp = dt.datetime.fromisoformat(msg["timestamp"]).replace(tzinfo=dt.timezone.utc)
        assert stamp == r.event_time.replace(tzinfo=dt.timezone.utc) or \
            stamp.timestamp() == r.event_time.timestamp()


def test_feed_union_keeps_every_row(spark, sf01):
    union = weather.weather_feed_union(spark, sf01)
    counts = {r.source: r["count"] for r in union.groupBy("source").count().collect()}
    assert counts["readings"] == weather.readings(spark, sf01).count()
    assert counts["messages"] == weather.clean_messages(spark, sf01).count()
    assert union.schema["temperature"].dataType.typeName() == "double"


def test_city_spelling_variants_brute_force(spark, sf01):
    con = duckdb.connect()
    cities = [r[0] for r in con.execute(
        f"SELECT city FROM read_parquet('{sf01}/weather_readings.parquet')").fetchall()]
    cities += [reference_parse(body)[0] for _, body in _bodies(sf01)]
    counts = Counter(c for c in cities if c is not None)
    groups = {}
    for name, n in counts.items():
        key = name.strip().lower()
        spellings, rows = groups.get(key, (set(), 0))
        groups[key] = (spellings | {name}, rows + n)
    want = {k: (sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    got = {r.normalized_city: (list(r.variants), r.rows)
           for r in weather.city_spelling_variants(spark, sf01).collect()}
    assert got == want and got
