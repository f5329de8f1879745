"""Operators against Spark's direct formulations, and independence from the
session time zone."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.latest import latest_per_key
from strata.operators.windows import distinct_per_window, expand_slots
from strata.plans import station_analytics, station_sequences, stations, weather


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else
            (F.unix_date(c).alias(c) if t == "date" else F.col(c)) for c, t in df.dtypes]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_slot_windows_equal_sliding_window(spark):
    rows = [(dt.datetime(2026, 6, 3, 7, 0) + dt.timedelta(seconds=37 * i), f"c{i % 3}", i % 11)
            for i in range(400)]
    df = spark.createDataFrame(rows, "t timestamp, k string, v long")
    direct = (df.groupBy(F.window("t", "5 minutes", "1 minute").alias("w"), "k")
              .agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "k", "s", "n"))
    slots = df.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("t") / 60) * 60).alias("slot"), "k").agg(
        F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
    via_slots = (expand_slots(slots, "slot", 300, 60)
                 .groupBy("window_start", "window_end", "k").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    assert _rows(via_slots) == _rows(direct)


@pytest.mark.parametrize("length,slide", [(900, 300), (300, 300), (9000, 60)])
def test_distinct_per_window_equals_sliding_window(spark, length, slide):
    rows = [(dt.datetime(1969, 12, 31, 22, 0) + dt.timedelta(seconds=97 * i), f"k{i % 2}" if i % 5 else None,
             f"v{i * i % 7}" if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "t timestamp, k string, v string")
    direct = (df.filter("v IS NOT NULL")
              .groupBy(F.window("t", f"{length} seconds", f"{slide} seconds").alias("w"), "k")
              .agg(F.countDistinct("v").alias("n")).select("w.start", "w.end", "k", "n"))
    assert _rows(distinct_per_window(df, ["k"], "v", "t", length, slide, "n")) == _rows(direct)


def test_large_tables_are_read_in_bounded_tasks(spark, sf01, monkeypatch):
    def report():
        return _rows(station_analytics.neighbourhood_sliding_availability(spark, sf01))

    readings, want = _rows(station_sequences.timed_readings(spark, sf01)), report()
    monkeypatch.setattr(stations, "READINGS_A_TASK", 2000)
    spread = station_sequences.timed_readings(spark, sf01)
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 3000 < sum(r["count"] for r in sizes) / 5
    assert _rows(spread) == readings and report() == want


def test_a_reading_with_very_many_copies_fills_no_task(spark, monkeypatch):
    monkeypatch.setattr(stations, "READINGS_A_TASK", 500)
    table = spark.range(6000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 7, id) AS reading_id", "timestamp_seconds(id) AS ingestion_time", "id AS No_Bikes")
    spread = stations.once_per_reading_spread(table, table)
    assert _rows(spread) == _rows(stations.once_per_reading(table))
    by_id = "RepartitionByExpression [reading_id"
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and plan.count(by_id) == 1  # copies of reading 7 are combined before they are shuffled


def test_latest_per_key_equals_row_number(spark):
    # Made-up rows: one key holds most rows, with ties on the ordering.
    rows = [("hot", i // 3, i % 5, f"v{i}") for i in range(300)] + [(f"k{i}", i, 0, "x") for i in range(20)]
    df = spark.createDataFrame(rows, "k string, a long, b long, v string")
    got = latest_per_key(df, ["k"], ["a", "b"], ["v"])
    ranked = df.withColumn("r", F.row_number().over(
        Window.partitionBy("k").orderBy(F.desc("a"), F.desc("b"), F.desc("v")))).filter("r = 1")
    assert _rows(got) == _rows(ranked.select("k", "v"))


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    jobs = [station_analytics.station_hourly_availability, station_analytics.station_hour_of_day_profile,
            station_analytics.reading_lateness_profile, station_sequences.station_report_gaps,
            stations.station_status_at_time, weather.weather_city_hourly, weather.parsed_messages,
            weather.weather_message_export]
    before = {job.__name__: _rows(job(spark, sf001)) for job in jobs}
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = {job.__name__: _rows(job(spark, sf001)) for job in jobs}
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert before == after


def test_halves_round_up(spark):
    from strata.functions.numeric import half_up_2dp
    from strata.functions.stations import availability_pct
    docks = spark.createDataFrame([(23, 137), (41, 119), (0, 0)], "No_Bikes int, No_Empty_Docks int")
    assert [r[0] for r in docks.select(availability_pct()).collect()] == [14.38, 25.63, 0.0]
    sums = spark.createDataFrame([(10**17 + 1, 2), (-5, 2), (7, 0)], "total long, n long")
    assert [r[0] for r in sums.select(half_up_2dp("total", "n")).collect()] == [(5 * 10**16 + 1) / 100, -0.03, None]


def test_rejected_and_kept_readings_make_up_the_input(spark, sf001):
    from strata.plans import stations
    raw = stations.bronze(spark, sf001)
    rejected = stations.invalid_reading_quarantine(spark, sf001)
    assert rejected.inputFiles()
    assert rejected.count() + stations.silver_rows(raw).count() == raw.count()
