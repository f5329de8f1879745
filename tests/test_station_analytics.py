"""Station analytics against reference SQL, and sketch guarantees against
exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import station_analytics as sa
from strata.plans import station_analytics_sql as sql
from strata.plans.stations import bronze, silver_rows

from .oracle import compare, duck

CASES = [
    (sa.station_hourly_availability, sql.HOURLY_AVAILABILITY_SQL),
    (sa.station_hour_of_day_profile, sql.HOUR_OF_DAY_PROFILE_SQL),
    (sa.neighbourhood_availability_rank, sql.AVAILABILITY_RANK_SQL),
    (sa.neighbourhood_sliding_availability, sql.SLIDING_AVAILABILITY_SQL),
    (sa.availability_anomalies, sql.ANOMALIES_SQL),
    (sa.network_availability_timeline, sql.TIMELINE_SQL),
    (sa.neighbourhood_spelling_variants, sql.SPELLING_VARIANTS_SQL),
    (sa.reading_lateness_profile, sql.LATENESS_PROFILE_SQL),
    (sa.duplicate_reading_report, sql.DUPLICATE_REPORT_SQL),
    (sa.ebike_share_by_neighbourhood, sql.EBIKE_SHARE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, query):
    compare(job(spark, sf01), duck(sf01), query)


def _positions_ok(values, q, got):
    """``got`` occurs at a position within 1% of n of ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, target - math.floor(0.01 * n)), min(n, target + math.floor(0.01 * n))
    window = set(values[lo - 1:hi])
    return got in window


def test_availability_percentiles_within_rank_error(spark, sf01):
    got = {r["Neighbourhood"]: r for r in sa.approx_availability_percentiles(spark, sf01).collect()}
    silver = silver_rows(bronze(spark, sf01)).select("Neighbourhood", "Availability_Pct").collect()
    groups = {}
    for r in silver:
        groups.setdefault(r["Neighbourhood"], []).append(r["Availability_Pct"])
    assert set(got) == set(groups)
    for name, values in groups.items():
        values.sort()
        row = got[name]
        assert row["readings"] == len(values)
        assert _positions_ok(values, 0.5, row["approx_p50"])
        assert _positions_ok(values, 0.9, row["approx_p90"])
        assert row["approx_p50"] <= row["approx_p90"]


def test_heavy_hitters_bounds(spark, sf01):
    raw = bronze(spark, sf01).filter(F.col("BikepointID").isNotNull())
    exact = {r["BikepointID"]: r["count"] for r in raw.groupBy("BikepointID").count().collect()}
    n = sum(exact.values())
    got = {r["BikepointID"]: r["est_rows"] for r in sa.approx_heavy_hitter_stations(spark, sf01).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * n


def test_heavy_hitters_many_tasks(spark):
    """Summaries merged over many tasks keep the bounds; one hot key holds a
    third of the rows."""
    rows = [("hot",)] * 3000 + [(f"k{i % 400}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "BikepointID string").repartition(16)
    from strata.operators.sketches import heavy_hitters
    got = {r["BikepointID"]: r["est_rows"] for r in heavy_hitters(df, "BikepointID").collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 45


def test_streaming_distinct_stations_within_bound(spark, sf01):
    from strata.streaming import jobs
    got = {r["Neighbourhood"]: r for r in jobs.approx_distinct_stations(spark, sf01).collect()}
    silver = silver_rows(bronze(spark, sf01))
    exact = {r["Neighbourhood"]: r for r in silver.groupBy("Neighbourhood").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("BikepointID").alias("stations")).collect()}
    assert set(got) == set(exact)
    for name, row in exact.items():
        assert got[name]["readings"] == row["readings"]
        assert abs(got[name]["approx_stations"] - row["stations"]) <= math.ceil(0.05 * row["stations"])


def test_heavy_hitters_total_needs_no_window(spark):
    from strata.operators.sketches import heavy_hitters
    df = spark.createDataFrame([("a",)] * 150 + [(f"k{i}",) for i in range(50)] + [(None,)] * 9, "k string")
    got = heavy_hitters(df, "k", 0.02)
    assert [tuple(r) for r in got.collect()] == [("a", 150)]
    assert "Window" not in got._jdf.queryExecution().toString()
