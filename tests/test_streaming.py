"""Streaming jobs: results independent of micro-batch boundaries, restarts on
the same checkpoint lose and repeat nothing, and late rows behave as each
output mode promises."""

import datetime as dt
import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import first_delivery_writer, read_first_deliveries
from strata.plans import station_sequences, stations, weather
from strata.schemas import DOCK_BRONZE, WEATHER_BRONZE
from strata.sources.files import stream_table
from strata.sources.sinks import KEPT, RESULT, complete_results, read_replaced, replacing_writer
from strata.streaming import jobs
from strata.streaming import stations as st
from strata.streaming import weather as wx
from strata.streaming.spells import spell_job


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _slices(tables_dir, name, parts, scratch):
    """The table cut into ``parts`` files in arrival order (one file each)."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    folder = os.path.join(scratch, f"src-{name}")
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, part))
    return folder, paths


def _land(path, part):
    pq.write_table(part, path)
    stamp = 1_700_000_000 + int(os.path.basename(path)[5:8])
    os.utime(path, (stamp, stamp))


def test_station_job_split_and_restarted_equals_batch(spark, sf001, scratch):
    folder, parts = _slices(sf001, "dock_readings", 4, scratch)
    for path, part in parts[:2]:
        _land(path, part)
    job = st.station_job(spark, folder, os.path.join(scratch, "run"), st.StationConfig(max_files_per_trigger=1))
    job.drain()
    assert not any(job.is_active.values())
    for path, part in parts[2:]:
        _land(path, part)
    job.drain()   # restarted on the same checkpoints
    raw = stations.bronze(spark, sf001)
    assert _rows(job.table("bronze")) == _rows(raw)
    assert _rows(job.table("silver").drop("processed_time")) == _rows(stations.silver_rows(raw))
    assert _rows(job.table("gold")) == _rows(stations.neighbourhood_summary(stations.silver_rows(raw)))
    # A further restart with no new input changes nothing.
    job.drain()
    assert job.table("silver").count() == stations.silver_rows(raw).count()


def test_dedup_keeps_earliest_delivery_across_batches(spark, sf001, scratch):
    folder, parts = _slices(sf001, "dock_readings", 5, scratch)
    root = os.path.join(scratch, "dedup")
    job = st.dedup_job(spark, folder, root)
    for path, part in parts:
        _land(path, part)
        job.drain()
    got = job.table("readings").select(*DOCK_BRONZE.names)
    raw = stations.bronze(spark, sf001)
    want = stations.once_per_reading(raw)
    assert _rows(got) == _rows(want)
    assert got.select("reading_id").distinct().count() == got.count()


def test_dedup_picks_earliest_within_one_batch(spark, scratch):
    # Made-up readings: a redelivery listed before its first delivery.
    rows = [(1, "A", 10, dt.datetime(2026, 6, 1, 0, 10)), (1, "A", 10, dt.datetime(2026, 6, 1, 0, 5)),
            (2, "B", 3, dt.datetime(2026, 6, 1, 0, 6))]
    df = spark.createDataFrame(rows, "reading_id long, BikepointID string, No_Bikes long, ingestion_time timestamp")
    folder = os.path.join(scratch, "src")
    df.coalesce(1).write.parquet(folder)
    from strata.operators.dedup import first_deliveries
    from strata.sources.sinks import Trigger
    stream = spark.readStream.schema(df.schema).parquet(folder)
    q = first_deliveries(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), "reading_id",
                         "ingestion_time", dt.timedelta(minutes=30), Trigger())
    q.awaitTermination()
    out = {r.reading_id: r.ingestion_time for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    assert out[1].minute == 5 and len(out) == 2


def _weather_batches(spark, folder, batches):
    paths = []
    for i, batch in enumerate(batches):
        rows = [(dt.datetime(2024, 1, 1, 0, 0, 0) + dt.timedelta(seconds=s), i * 10 + j, t, 50, "X",
                 dt.datetime(2024, 2, 1)) for j, (s, t) in enumerate(batch)]
        df = spark.createDataFrame(rows, WEATHER_BRONZE)
        path = os.path.join(folder, f"b{i}")
        df.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


LATE_BATCHES = [[(10, 10), (50, 20), (60, 30)], [(150, 40)], [(20, 30), (600, 5)], [(30, 40)]]


def _feed(spark, scratch, make_job):
    """Feed each batch in its own availableNow run on one checkpoint."""
    src = os.path.join(scratch, "weather-src")
    os.makedirs(src)
    staging = os.path.join(scratch, "staging")
    batches = _weather_batches(spark, staging, LATE_BATCHES)
    job = None
    for i, path in enumerate(batches):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(path, f), os.path.join(src, f"b{i}-{f}"))
        if job is None:
            job = make_job(stream_table(spark, src, WEATHER_BRONZE))
        job.drain()
    return job


def _summary(df):
    return sorted((r.window_start.minute, r.avg_temperature, r.total_readings) for r in df.collect())


def test_complete_gold_counts_late_rows(spark, scratch):
    root = os.path.join(scratch, "complete")
    job = _feed(spark, scratch, lambda s: st.single_stage(
        spark, root, "gold", wx.gold(weather.silver_rows(s)), mode="complete"))
    assert _summary(job.table("gold")) == [(0, 25.0, 4), (1, 30.0, 1), (2, 40.0, 1), (10, 5.0, 1)]


def test_closed_windows_drop_rows_after_close(spark, scratch):
    root = os.path.join(scratch, "closed")
    job = _feed(spark, scratch, lambda s: wx.closed_window_job(spark, weather.silver_rows(s), root))
    assert _summary(job.table("closed")) == [(0, 20.0, 3), (1, 30.0, 1), (2, 40.0, 1)]


def test_spell_stream_equals_batch(spark, sf001, scratch):
    folder, parts = _slices(sf001, "dock_readings", 3, scratch)
    job = spell_job(spark, folder, os.path.join(scratch, "spells"))
    for path, part in parts:
        _land(path, part)
        job.drain()
    got = job.table("spells").select("BikepointID", "spell_start", "last_empty_time", "spell_end",
                                     "empty_readings")
    want = station_sequences.empty_alert_spells(spark, sf001)
    assert _rows(got) == _rows(want)


def test_alert_tables_match_batch_rules(spark, sf001):
    raw = stations.bronze(spark, sf001)
    empty = jobs.alert_empty_station(spark, sf001)
    assert _rows(empty) == _rows(st.empty_station_alerts(raw))
    low = jobs.alert_low_availability(spark, sf001)
    assert _rows(low) == _rows(st.low_availability_alerts(stations.silver_rows(raw)))
    assert low.filter("Availability_Pct >= 20").count() == 0


def test_message_ingest_stream_equals_batch(spark, sf001):
    streamed = jobs.weather_message_ingest(spark, sf001)
    assert _rows(streamed) == _rows(weather.parsed_messages(spark, sf001))


def test_medallion_laws(spark, sf001):
    job = jobs.run_station_job(spark, sf001, label="laws")
    bronze, silver, gold = job.table("bronze"), job.table("silver"), job.table("gold")
    rejected = stations.invalid_reading_quarantine(spark, sf001).count()
    assert bronze.count() - silver.count() == rejected
    assert gold.agg(F.sum("total_stations")).first()[0] == silver.count()
    verification = {r.layer: r for r in jobs.layer_verification(spark, sf001).collect()}
    assert all(r.schema_ok for r in verification.values())


def test_weather_medallion_law(spark, sf001):
    gold = jobs.weather_medallion_run(spark, sf001)
    silver = weather.silver_rows(weather.readings(spark, sf001))
    assert gold.agg(F.sum("total_readings")).first()[0] == silver.count()


@pytest.mark.parametrize("job", [jobs.weather_readings_dedup, jobs.weather_message_dedup])
def test_identical_copy_dedup(spark, sf001, job):
    out = job(spark, sf001)
    assert out.count() == out.distinct().count() == stations.bronze(spark, sf001).sparkSession \
        .read.parquet(os.path.join(sf001, ("weather_readings" if "readings" in job.__name__ else
                                           "weather_messages") + ".parquet")).distinct().count()


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_distinct_rows_in_any_file_order(spark, scratch, order):
    # Made-up readings hours apart, each file repeating a row of another.
    t0 = dt.datetime(2026, 6, 1, 12, 0)
    rows = [(i, t0 + dt.timedelta(hours=5 * i)) for i in range(5)] + [(9, None)]
    files = [[rows[0], rows[1], rows[5]], [rows[1], rows[2], rows[4], rows[4]], [rows[3], rows[0], rows[5]]]
    path = os.path.join(scratch, "distinct-" + "".join(map(str, order)))
    write = first_delivery_writer(spark, path, "value", "ingestion_time", dt.timedelta(0))
    for batch_id, at in enumerate([*order, order[-1]]):  # the last one is fed again, as after a restart
        write(spark.createDataFrame(files[at], "value long, ingestion_time timestamp"), batch_id)
    assert sorted(r.value for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4, 9]


def test_spell_stream_late_readings_split_and_join(spark, scratch):
    # Made-up readings of two stations over three days; later batches bring
    # late readings that split one spell and join two others.
    t0 = dt.datetime(2026, 6, 1, 22, 0)

    def reading(i, station, minutes, bikes):
        t = t0 + dt.timedelta(minutes=minutes)
        return (i, station, "St", "N", 51.0, 0.0, bikes, 10, t, t + dt.timedelta(seconds=5 + i))

    first = [reading(1, "S", 0, 0), reading(2, "S", 60, 0), reading(3, "S", 180, 0),   # crosses midnight
             reading(4, "S", 240, 5), reading(5, "S", 300, 0), reading(6, "S", 400, 4),
             reading(7, "S", 460, 0), reading(8, "T", 10, 0), reading(9, "T", 20, 3)]
    second = [reading(10, "S", 120, 7),            # splits the first spell
              reading(11, "S", 400 + 24 * 60, 0),  # a new day, still empty
              reading(12, "T", 15, 0)]             # extends T's spell
    third = [reading(13, "S", 350, 0), reading(14, "S", 399, 0)]  # before reading 6: no change of run
    src = os.path.join(scratch, "spell-src")
    job = spell_job(spark, src, os.path.join(scratch, "spell-run"))
    seen = []
    for i, rows in enumerate((first, second, third)):
        spark.createDataFrame(rows, DOCK_BRONZE).coalesce(1).write.mode("append").parquet(src)
        seen += rows
        job.drain()
        got = job.table("spells").select("BikepointID", "spell_start", "last_empty_time", "spell_end",
                                         "empty_readings")
        want = station_sequences.empty_spells(stations.silver_rows(spark.createDataFrame(seen, DOCK_BRONZE)))
        assert _rows(got) == _rows(want), f"after batch {i}"


def test_continuous_job_handles(spark, sf001, scratch):
    from strata.sources.sinks import Trigger
    folder, parts = _slices(sf001, "dock_readings", 2, scratch)
    _land(*parts[0])
    job = st.station_job(spark, folder, os.path.join(scratch, "live"))
    job.start(Trigger(available_now=False, interval="1 second"))
    try:
        assert job.is_active == {"bronze": True, "silver": True, "gold": True}
        for name in ("bronze", "silver", "gold"):
            job.handles[name].processAllAvailable()
        job.stop("gold")
        assert job.is_active == {"bronze": True, "silver": True, "gold": False}
        _land(*parts[1])
        for name in ("bronze", "silver"):
            job.handles[name].processAllAvailable()
        gold = job.run_stage("gold", Trigger(available_now=False, interval="1 second"))
        gold.processAllAvailable()
    finally:
        job.stop()
    assert not any(job.is_active.values())
    raw = stations.bronze(spark, sf001)
    assert _rows(job.table("gold")) == _rows(stations.neighbourhood_summary(stations.silver_rows(raw)))


def test_late_drop_counts_explain_closed_windows(spark, scratch):
    """Feeding the late-data batches one arrival minute apart, the modelled
    ignored readings are exactly the rows the closed-window stream dropped."""
    rows = []
    for i, batch in enumerate(LATE_BATCHES):
        arrival = dt.datetime(2024, 2, 1, 0, i)
        rows += [(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s), i * 10 + j, t, 50, "X", arrival)
                 for j, (s, t) in enumerate(batch)]
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, WEATHER_BRONZE).coalesce(1).write.parquet(
        os.path.join(tables, "weather_readings.parquet"))
    model = {r.window_start.minute: (r.readings, r.ignored_readings)
             for r in weather.weather_gold_late_drops(spark, tables).collect()}
    assert model == {0: (4, 1), 1: (1, 0), 2: (1, 0), 10: (1, 0)}
    root = os.path.join(scratch, "closed-model")
    job = _feed(spark, scratch, lambda s: wx.closed_window_job(spark, weather.silver_rows(s), root))
    for minute, avg, n in _summary(job.table("closed")):
        assert n == model[minute][0] - model[minute][1]


def test_rate_source_city_labels(spark, scratch):
    from strata.functions.weather import city_from_counter
    from strata.sources.files import source_rate
    from strata.sources.sinks import Trigger, append
    ticks = source_rate(spark, rows_per_batch=7).select("value", city_from_counter().alias("city"))
    query = append(ticks, os.path.join(scratch, "ticks"), os.path.join(scratch, "ticks-ck"),
                   trigger=Trigger(available_now=False, interval="100 milliseconds"))
    try:
        while query.lastProgress is None or query.lastProgress["batchId"] < 2:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    rows = spark.read.parquet(os.path.join(scratch, "ticks")).collect()
    assert len(rows) >= 14
    labels = ("Bengaluru", "Mumbai", "Delhi")
    assert all(r.city == labels[r.value % 3] for r in rows)


def test_station_job_with_alert_stages(spark, sf001, scratch):
    folder, parts = _slices(sf001, "dock_readings", 2, scratch)
    for path, part in parts:
        _land(path, part)
    job = st.station_job(spark, folder, os.path.join(scratch, "with-alerts"),
                         st.StationConfig(with_alerts=True)).drain()
    assert set(job.handles) == {"bronze", "silver", "gold", "alerts_empty_station", "alerts_low_availability"}
    raw = stations.bronze(spark, sf001)
    assert _rows(job.table("alerts_empty_station")) == _rows(st.empty_station_alerts(raw))
    assert _rows(job.table("alerts_low_availability")) == _rows(
        st.low_availability_alerts(stations.silver_rows(raw)))


def test_replayed_batches_change_nothing(spark, sf001, scratch):
    """Spark re-runs a micro-batch after a failure; the writers must give the
    same tables whether a batch ran once or twice."""
    from strata.streaming.pipeline import Layout
    from strata.streaming.spells import spell_batch_writer
    raw = stations.bronze(spark, sf001)
    first, second = raw.filter("reading_id % 2 = 0"), raw.filter("reading_id % 2 = 1")

    dedup_path = os.path.join(scratch, "dedup-out")
    write = first_delivery_writer(spark, dedup_path, "reading_id", "ingestion_time", dt.timedelta(minutes=30))
    for batch_id, frame in ((0, first), (0, first), (1, second), (1, second)):
        write(frame, batch_id)
    got = spark.read.parquet(dedup_path).select(*DOCK_BRONZE.names)
    assert _rows(got) == _rows(stations.once_per_reading(raw))

    layout = Layout(os.path.join(scratch, "spell-replay"))
    process = spell_batch_writer(spark, layout)
    for batch_id, frame in ((0, first), (0, first), (1, second), (1, second)):
        process(frame, batch_id)
    spells = spark.read.parquet(layout.table("spells")).select(
        "BikepointID", "spell_start", "last_empty_time", "spell_end", "empty_readings")
    assert _rows(spells) == _rows(station_sequences.empty_alert_spells(spark, sf001))


def test_spell_stream_with_hourly_segments(spark, sf001, scratch):
    folder, parts = _slices(sf001, "dock_readings", 2, scratch)
    job = spell_job(spark, folder, os.path.join(scratch, "hourly-spells"), segment_seconds=3600)
    for path, part in parts:
        _land(path, part)
        job.drain()
    got = job.table("spells").select("BikepointID", "spell_start", "last_empty_time", "spell_end",
                                     "empty_readings")
    assert _rows(got) == _rows(station_sequences.empty_alert_spells(spark, sf001))


def test_earlier_copy_in_a_later_batch_replaces_the_stored_one(spark, scratch):
    # Made-up deliveries of two readings; each batch brings some of them.
    at = dt.datetime(2026, 6, 1, 0, 0)

    def delivery(reading_id, minute):
        return (reading_id, f"BikePoints_{reading_id}", None, None, 51.5, None, 1, 1, at, at + dt.timedelta(minutes=minute))

    write = first_delivery_writer(spark, f"{scratch}/readings", "reading_id", "ingestion_time", dt.timedelta(minutes=30))
    batches = [[delivery(1, 20), delivery(2, 3)], [delivery(1, 5), delivery(2, 9)], [delivery(1, 12)], [delivery(1, 2)]]
    for number, rows in enumerate(batches):
        for _ in range(2):  # Spark may repeat a batch
            write(spark.createDataFrame(rows, DOCK_BRONZE), number)
    got = read_first_deliveries(spark, f"{scratch}/readings", DOCK_BRONZE, "reading_id", "ingestion_time").collect()
    assert sorted((r.reading_id, r.ingestion_time.minute) for r in got) == [(1, 2), (2, 3)]


def test_landing_stamps_portions_in_order(spark, sf001, scratch):
    folder, parts = _slices(sf001, "weather_readings", 5, scratch)
    started = dt.datetime.now()
    source = stream_table(spark, folder, WEATHER_BRONZE, max_files_per_trigger=1).drop("ingestion_time")
    job = wx.landing_job(spark, source, os.path.join(scratch, "landing"))
    for path, part in parts[:3]:
        _land(path, part)
    job.drain()
    before = _rows(job.table("bronze"))
    for path, part in parts[3:]:
        _land(path, part)
    job.drain()  # restarted on its checkpoint
    table = job.table("bronze")
    assert not before - _rows(table)  # what had landed keeps its stamp
    assert _rows(table.drop("ingestion_time")) == _rows(weather.readings(spark, sf001).drop("ingestion_time"))
    stamps = {}
    for path, part in parts:
        values = set(part.column("value").to_pylist())
        times = {r.ingestion_time for r in table.filter(F.col("value").isin(list(values))).collect()}
        stamps[path] = max(times)
    assert min(stamps.values()) >= started and list(stamps.values()) == sorted(stamps.values())
    assert table.select("ingestion_time").distinct().count() == 5


def test_landing_never_goes_back(spark, sf001, scratch):
    """A clock that is behind after a restart: the table already has a later time."""
    later = dt.datetime(2099, 1, 1)
    root, readings = os.path.join(scratch, "landing"), weather.readings(spark, sf001)
    readings.limit(3).withColumn("ingestion_time", F.lit(later)).write.parquet(f"{root}/bronze")
    folder = os.path.join(scratch, "source")
    readings.drop("ingestion_time").write.parquet(folder)
    source = stream_table(spark, folder, WEATHER_BRONZE).drop("ingestion_time")
    wx.landing_job(spark, source, root).drain()
    assert spark.read.parquet(f"{root}/bronze/part-*").agg(F.min("ingestion_time")).first()[0] == later


def test_weather_reprocessed_under_other_settings(spark, sf001):
    kept = weather.readings(spark, sf001).filter("temperature BETWEEN 5 AND 45 AND humidity BETWEEN 20 AND 95")
    expected = weather.window_summary(kept.withColumnRenamed("timestamp", "event_time"), "5 minutes")
    got = jobs.reprocess_weather_layers(spark, sf001)
    assert _rows(got) == _rows(expected) and got.agg(F.sum("total_readings")).first()[0] == kept.count()
    assert _rows(jobs.reprocess_weather_layers(spark, sf001, wx.WeatherConfig())) == \
        _rows(weather.weather_gold_batch(spark, sf001))


def test_stations_reprocessed_with_another_threshold(spark, sf001):
    before = _rows(stations.bronze(spark, sf001))
    got = jobs.reprocess_station_layers(spark, sf001, low=60)
    expected = stations.silver_rows(stations.bronze(spark, sf001), low=60)
    assert _rows(got.drop("processed_time")) == _rows(expected)
    assert got.filter("Station_Status = 'LOW' AND Availability_Pct >= 20").count() > 0
    assert _rows(stations.bronze(spark, sf001)) == before


def test_closed_windows_ignore_late_readings(spark, sf001):
    """The replay against the watermark rule in plain Python."""
    slices = 8
    rows = weather.silver_rows(weather.readings(spark, sf001)).collect()
    every = [r.ingestion_time for r in weather.readings(spark, sf001).collect()]
    step = (max(every) - min(every)) // slices + dt.timedelta(microseconds=1)
    minute, watermark, windows = dt.timedelta(minutes=1), dt.datetime.min, {}
    ignored = 0
    for number in range(slices):
        batch = [r for r in rows if (r.ingestion_time - min(every)) // step == number]
        for r in batch:
            start = r.event_time.replace(second=0, microsecond=0)
            if start + minute > watermark:
                windows.setdefault((start, r.city), []).append(r)
            else:
                ignored += 1
        watermark = max([watermark, *(r.event_time - 2 * minute for r in batch)])
    closed = {key: len(batch) for key, batch in windows.items() if key[0] + minute <= watermark}
    got = {(r.window_start, r.city): r.total_readings for r in jobs.weather_gold_closed_windows(spark, sf001, slices).collect()}
    assert got == closed and ignored > 0


def test_readers_see_whole_results_while_a_table_is_replaced(spark, scratch):
    path = os.path.join(scratch, "table")
    write = replacing_writer(spark, path)
    write(spark.range(5), 0)
    begun = read_replaced(spark, path)
    os.makedirs(f"{path}/{RESULT}{1:012d}-unfinished")  # a writer that was stopped half-way
    assert read_replaced(spark, path).count() == 5
    for batch in range(1, KEPT):
        write(spark.range(batch), batch)
    assert begun.count() == 5 and read_replaced(spark, path).count() == KEPT - 1
    write(spark.range(9), KEPT)
    write(spark.range(9), KEPT)  # a repeated batch
    assert read_replaced(spark, path).count() == 9 and len(complete_results(spark, path)) == KEPT
    replacing_writer(spark, path)(spark.range(2), KEPT + 1)  # a later run leaves the results of earlier ones alone
    assert read_replaced(spark, path).count() == 2 and len(complete_results(spark, path)) == KEPT + 1
