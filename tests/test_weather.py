"""Weather jobs against reference SQL; quantiles against exact positions."""

import math

import pytest

from strata.plans import weather, weather_sql as sql

from .oracle import compare, duck

CASES = [
    (weather.assign_city_from_counter, sql.ASSIGN_CITY_SQL),
    (weather.weather_range_quarantine, sql.RANGE_QUARANTINE_SQL),
    (weather.weather_city_hourly, sql.CITY_HOURLY_SQL),
    (weather.weather_sliding_average, sql.SLIDING_AVERAGE_SQL),
    (weather.weather_lateness_profile, sql.LATENESS_PROFILE_SQL),
    (weather.weather_gold_batch, sql.WEATHER_GOLD_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, query):
    assert compare(job(spark, sf01), duck(sf01), query) > 0


def test_temperature_quantiles_within_rank_error(spark, sf01):
    got = {r["city"]: r for r in weather.approx_temperature_quantiles(spark, sf01).collect()}
    rows = duck(sf01).execute(sql.WEATHER_SILVER_SQL).fetchall()
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r[2])
    assert set(got) == set(groups)
    for city, values in groups.items():
        values.sort()
        n = len(values)
        row = got[city]
        assert row["total_readings"] == n
        for q, name in ((0.5, "approx_median"), (0.9, "approx_p90")):
            target = math.ceil(q * n)
            slack = math.floor(0.01 * n)
            allowed = set(values[max(0, target - 1 - slack):min(n, target + slack)])
            assert row[name] in allowed
        assert row["approx_median"] <= row["approx_p90"]
