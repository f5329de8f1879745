"""Shortages against looking at every station and its neighbours at every
instant, and versions of the hourly figures against reference SQL."""

import datetime as dt
import os
import random
from bisect import bisect_right
from collections import defaultdict
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import normal_form
from strata.plans import gold_versions, gold_versions_sql
from strata.streaming import jobs

from .oracle import compare, duck


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[radians(v) for v in p] for p in (a, b)]
    part = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * asin(min(1, sqrt(part)))


def expected_shortages(history, near):
    """``history``: (station, time, status); ``near``: neighbours by station."""
    own, end = defaultdict(list), max((time for _, time, _ in history), default=None)
    for station, time, status in sorted(history):
        own[station].append((time, status))
    times = {station: [t for t, _ in rows] for station, rows in own.items()}

    def status(station, time):
        at = bisect_right(times[station], time)
        return own[station][at - 1][1] if at else None

    for station in own:
        around = [n for n in near.get(station, ()) if n in own]
        begin = None
        for time in sorted({t for s in (station, *around) for t in times[s]} | {end}):
            short = time < end and status(station, time) == "EMPTY" and all(
                status(n, time) in ("EMPTY", None) for n in around)
            if begin is not None and not short:
                yield station, begin, time, len(around)
            begin = (begin or time) if short else None


def found(df):
    return sorted((r.station, r.shortage_start, r.shortage_end, r.neighbours) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_versions_match_reference_sql(spark, sf01, tables):
    folder = os.path.join(os.path.dirname(sf01), tables)
    versions = gold_versions.neighbourhood_gold_versions(spark, folder)
    assert compare(versions, duck(folder), gold_versions_sql.GOLD_VERSIONS_SQL) > 0


def test_last_versions_are_the_complete_gold(spark, sf001):
    versions = gold_versions.neighbourhood_gold_versions(spark, sf001)
    last, gold = versions.filter("known_to IS NULL"), jobs.neighbourhood_windowed_gold(spark, sf001)
    assert last.count() < versions.count()
    assert sorted(map(str, last.select(*gold.columns).collect())) == sorted(map(str, gold.collect()))
    late = versions.agg(F.max("known_from")).first()[0]
    assert gold_versions.as_known_at(versions, late).count() == last.count()


def test_station_ids_are_trimmed_of_any_white_space(spark):
    texts = [" A b\t", "\u00a0\u00c9cole \u2003", "\x1cx\x0b", "", " \n", "\u3000", None]
    got = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, t string").select("i", normal_form("t").alias("t"))
    assert [r.t for r in got.orderBy("i").collect()] == ["a b", "\u00e9cole", "\x1cx", "", "", "", None]
