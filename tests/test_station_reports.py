"""Station silver, gold and report jobs against reference SQL."""

import pytest

from strata.plans import stations, stations_sql as sql

from .oracle import compare, duck

CASES = [
    (stations.status_distribution, sql.STATUS_DISTRIBUTION_SQL, True),
    (stations.sample_rows, sql.SAMPLE_ROWS_SQL, True),
    (stations.gold_by_availability, sql.GOLD_BY_AVAILABILITY_SQL, True),
    (stations.neighbourhood_report, sql.NEIGHBOURHOOD_REPORT_SQL, True),
    (stations.lowest_availability_neighbourhood, sql.LOWEST_AVAILABILITY_SQL, True),
    (stations.invalid_reading_quarantine, sql.INVALID_READING_QUARANTINE_SQL, False),
    (stations.layer_counts, sql.LAYER_COUNTS_SQL, False),
    (stations.layer_reconciliation, sql.LAYER_RECONCILIATION_SQL, False),
    (stations.neighbourhood_capacity_utilisation, sql.CAPACITY_UTILISATION_SQL, False),
    (stations.station_latest_state, sql.STATION_LATEST_STATE_SQL, False),
    (stations.neighbourhood_station_summary, sql.NEIGHBOURHOOD_STATION_SUMMARY_SQL, False),
    (stations.station_status_at_time, sql.STATION_STATUS_AT_TIME_SQL, False),
    (stations.top_empty_stations, sql.TOP_EMPTY_STATIONS_SQL, True),
    (stations.station_data_quality_score, sql.STATION_DATA_QUALITY_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, query, ordered):
    assert compare(job(spark, sf01), duck(sf01), query, ordered=ordered) > 0
