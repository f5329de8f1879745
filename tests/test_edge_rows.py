"""Hand-worked edge rows for the silver, gold, quarantine and alert rules,
plus invariants on generated readings."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from strata.functions import weather as weather_rules
from strata.plans import stations
from strata.plans.station_analytics import anomalies
from strata.schemas import DOCK_BRONZE
from strata.streaming.stations import empty_station_alerts, low_availability_alerts

T0 = dt.datetime(2026, 6, 1, 8, 0)

# (id, neighbourhood, lat, lon, bikes, empty docks) -> expected (total, pct, status) or None
EDGE = [
    ("A", "North", 51.5, -0.1, 10, 10, (20, 50.0, "NORMAL")),
    ("A", "North", 51.5, -0.1, 0, 20, (20, 0.0, "EMPTY")),
    ("B", "North", 51.5, -0.1, 15, 0, (15, 100.0, "FULL")),
    ("C", "North", 51.5, -0.1, 0, 0, (0, 0.0, "EMPTY")),
    ("D", "South", 51.4, -0.2, 1, 4, (5, 20.0, "NORMAL")),
    ("E", "South", 51.4, -0.2, 1, 5, (6, 16.67, "LOW")),
    ("F", "South", 51.4, None, 2, 1, (3, 66.67, "NORMAL")),
    ("G", None, 51.4, -0.2, 4999, 20001, (25000, 20.0, "NORMAL")),
    (None, "North", 51.5, -0.1, 5, 5, None),
    ("H", "North", None, -0.1, 0, 5, None),
    ("I", "North", 51.5, -0.1, -1, 5, None),
    ("J", "North", 51.5, -0.1, 5, -1, None),
    ("K", "North", 51.5, -0.1, None, 5, None),
    ("L", "North", 51.5, -0.1, 5, None, None),
    ("M", "North", 0.0, -0.1, 1, 199, (200, 0.5, "LOW")),
    ("N", "North", 51.5, -0.1, 1, 4999, (5000, 0.02, "LOW")),
]


def _bronze(spark):
    rows = [(i, r[0], "Some Street", r[1], r[2], r[3], r[4], r[5], T0 + dt.timedelta(minutes=i),
             T0 + dt.timedelta(minutes=i, seconds=3)) for i, r in enumerate(EDGE)]
    return spark.createDataFrame(rows, DOCK_BRONZE)


def test_silver_rules(spark):
    silver = {r.reading_id: r for r in stations.silver_rows(_bronze(spark)).collect()}
    for i, row in enumerate(EDGE):
        expected = row[6]
        if expected is None:
            assert i not in silver
        else:
            got = silver[i]
            assert (got.Total_Docks, got.Availability_Pct, got.Station_Status) == expected, row


def test_gold_counts_readings_and_null_group(spark):
    silver = stations.silver_rows(_bronze(spark)).filter(F.col("reading_id") < 8)
    gold = {r.Neighbourhood: r for r in stations.neighbourhood_summary(silver).collect()}
    assert tuple(gold[None][1:]) == (4999.0, 20001.0, 20.0, 25000, 1, 4999, 4999)
    assert tuple(gold["South"][1:]) == (1.33, 3.33, 34.45, 14, 3, 1, 2)
    assert tuple(gold["North"][1:]) == (6.25, 7.5, 37.5, 55, 4, 0, 15)
    ordered = [r.Neighbourhood for r in stations.by_availability(stations.neighbourhood_summary(silver)).collect()]
    assert ordered == [None, "South", "North"]


def test_quarantine_reasons_and_law(spark):
    bronze = _bronze(spark)
    from strata.functions.stations import invalid_reasons
    from strata.operators.quality import quarantine
    q = {r.reading_id: list(r.reasons) for r in quarantine(bronze, invalid_reasons()).collect()}
    assert q == {8: ["missing_id"], 9: ["missing_latitude"], 10: ["bad_bikes"],
                 11: ["bad_empty_docks"], 12: ["bad_bikes"], 13: ["bad_empty_docks"]}
    assert len(q) + stations.silver_rows(bronze).count() == bronze.count()


def test_alert_rules(spark):
    bronze = _bronze(spark)
    empty = sorted(r.reading_id for r in empty_station_alerts(bronze).collect())
    assert empty == [1, 3, 9]
    low = sorted(r.reading_id for r in low_availability_alerts(stations.silver_rows(bronze)).collect())
    assert low == [1, 3, 5, 14, 15]


def test_weather_range_edges(spark):
    cases = [(0, 0, True), (50, 100, True), (-1, 50, False), (51, 50, False), (20, -1, False),
             (20, 101, False), (None, 50, False), (20, None, False)]
    df = spark.createDataFrame([(t, h) for t, h, _ in cases], "temperature int, humidity int")
    got = [r.ok for r in df.select(F.coalesce(weather_rules.is_valid_weather(), F.lit(False)).alias("ok"))
           .collect()]
    assert got == [ok for _, _, ok in cases]
    counter = spark.createDataFrame([(0,), (1,), (2,), (5,), (None,)], "value long")
    assert [r.c for r in counter.select(weather_rules.city_from_counter().alias("c")).collect()] == \
        ["Bengaluru", "Mumbai", "Delhi", "Delhi", "Delhi"]


def test_anomalies_flag_outliers(spark):
    # Made-up readings: one station steady at 50% with a single empty reading.
    rows = [(i, "S", "Street", "N", 51.0, 0.0, 10, 10, T0 + dt.timedelta(minutes=i), T0)
            for i in range(30)] + [(99, "S", "Street", "N", 51.0, 0.0, 0, 20, T0, T0)]
    silver = stations.silver_rows(spark.createDataFrame(rows, DOCK_BRONZE))
    out = anomalies(silver).collect()
    assert [r.reading_id for r in out] == [99] and out[0].z_score < -3


@settings(max_examples=25, deadline=None)
@given(st_.lists(st_.tuples(st_.integers(0, 60), st_.integers(0, 60), st_.sampled_from(["X", "Y", None])),
                 min_size=1, max_size=40))
def test_invariants_on_generated_readings(spark, rows):
    data = [(i, f"S{i % 3}", "St", n, 51.0, 0.0, b, e, T0, T0) for i, (b, e, n) in enumerate(rows)]
    silver = stations.silver_rows(spark.createDataFrame(data, DOCK_BRONZE))
    assert silver.filter("Availability_Pct < 0 OR Availability_Pct > 100").count() == 0
    for g in stations.neighbourhood_summary(silver).collect():
        assert g.min_bikes <= g.avg_bikes_available + 0.005
        assert g.avg_bikes_available <= g.max_bikes + 0.005
        assert 0 <= g.avg_availability_pct <= 100
