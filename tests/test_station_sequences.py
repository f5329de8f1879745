"""Segmented per-station scans against plain per-station window SQL."""

import pytest
from strata.plans import station_sequences as seq
from strata.plans import station_sequences_sql as sql

from .oracle import compare, duck

CASES = [
    (seq.empty_alert_spells, sql.EMPTY_SPELLS_SQL, False),
    (seq.station_status_transitions, sql.STATUS_TRANSITIONS_SQL, False),
    (seq.station_time_in_status, sql.TIME_IN_STATUS_SQL, False),
    (seq.station_turnover_topk, sql.TURNOVER_TOPK_SQL, True),
    (seq.station_attribute_history, sql.ATTRIBUTE_HISTORY_SQL, False),
    (seq.station_report_gaps, sql.REPORT_GAPS_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, query, ordered):
    assert compare(job(spark, sf01), duck(sf01), query, ordered=ordered) > 0
