"""Upkeep jobs: rewrites keep every row, layouts are what they promise,
schema checks refuse bad appends, upserts are idempotent."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators import upkeep as ops
from strata.plans import stations, upkeep
from strata.schemas import DOCK_BRONZE
from strata.session import materialize
from strata.sources.files import read_source


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _data_files(df):
    return {r.f for r in df.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}


def test_compaction_keeps_rows_in_few_files(spark, sf01):
    out = upkeep.compact_dock_readings(spark, sf01, files=3)
    assert _rows(out) == _rows(stations.bronze(spark, sf01))
    assert 1 <= len(_data_files(out)) <= 3


def test_zorder_files_cover_narrow_boxes(spark, sf01):
    out = upkeep.zorder_dock_readings(spark, sf01, files=8)
    assert _rows(out) == _rows(stations.bronze(spark, sf01))
    boxes = out.filter("Latitude IS NOT NULL AND Longitude IS NOT NULL").groupBy(
        F.col("_metadata.file_path")).agg(
        F.min("Latitude").alias("a"), F.max("Latitude").alias("b"),
        F.min("Longitude").alias("c"), F.max("Longitude").alias("d")).collect()
    whole = out.filter("Latitude IS NOT NULL AND Longitude IS NOT NULL").agg(
        F.expr("percentile_approx(Latitude, 0.99) - percentile_approx(Latitude, 0.01)").alias("h"),
        F.expr("percentile_approx(Longitude, 0.99) - percentile_approx(Longitude, 0.01)").alias("w")).first()
    narrow = [b for b in boxes if (b.b - b.a) * (b.d - b.c) < 0.5 * whole.h * whole.w]
    assert len(narrow) >= len(boxes) // 2


def test_file_stats_count_every_row(spark, sf01):
    got = {r.table_name: r for r in upkeep.table_file_stats(spark, sf01).collect()}
    for name in ("dock_readings", "dock_feed_v2", "weather_readings", "weather_messages"):
        path = os.path.join(sf01, f"{name}.parquet")
        assert got[name].row_count == spark.read.parquet(path).count()
        assert got[name].file_count == 1
        assert got[name].total_bytes == os.path.getsize(path)


def test_conformance_report_and_refusal(spark, sf01, scratch):
    report = {r.column_name: r for r in upkeep.schema_conformance_report(spark, sf01).collect()}
    assert report["Street"].status == "missing" and report["Street"].bad_values is None
    assert report["Terminal_Name"].status == "extra" and report["No_EBikes"].status == "extra"
    assert report["reading_id"].status == "ok" and report["reading_id"].bad_values == 0
    v2 = spark.read.parquet(os.path.join(sf01, "dock_feed_v2.parquet"))
    with pytest.raises(ops.SchemaMismatch):
        ops.append_checked(v2, os.path.join(scratch, "bronze"), DOCK_BRONZE)
    assert not os.path.exists(os.path.join(scratch, "bronze"))


def test_conformance_counts_unconvertible_values(spark):
    # Made-up rows: ids stored as text, one of which is not a number.
    df = spark.createDataFrame([("1", "A"), ("x", "B"), (None, "C")], "reading_id string, BikepointID string")
    report = {r.column_name: r for r in ops.conformance(df, DOCK_BRONZE).collect()}
    assert report["reading_id"].status == "type_mismatch"
    assert report["reading_id"].found_type == "string" and report["reading_id"].expected_type == "bigint"
    assert report["reading_id"].bad_values == 1


def test_upsert_is_idempotent(spark, sf01):
    merged = upkeep.station_latest_upsert(spark, sf01)
    again = ops.upsert_latest(merged, upkeep.latest_changes(
        spark.read.parquet(os.path.join(sf01, "dock_feed_v2.parquet"))).drop("ingestion_time"),
        "BikepointID", "reading_time", keep_from_target=["Street"])
    assert _rows(again.select(*upkeep.STATE_COLUMNS)) == _rows(merged)
    assert merged.select("BikepointID").distinct().count() == merged.count()


def test_silver_by_date_rewrites_one_day_only(spark, sf001, scratch):
    path = os.path.join(scratch, "silver")
    silver = stations.to_silver(stations.bronze(spark, sf001))
    upkeep.write_silver_by_date(silver, path)
    before = upkeep.read_silver_by_date(spark, path)
    days = sorted(r.reading_date for r in before.select("reading_date").distinct().collect()
                  if r.reading_date is not None)
    day = days[1]
    other_files = {f for f in glob.glob(os.path.join(path, "reading_date=*", "*.parquet"))
                   if f"reading_date={day}" not in f}
    one_day = silver.filter(F.date_format("reading_time", "yyyy-MM-dd") == str(day)).limit(5)
    upkeep.write_silver_by_date(one_day, path)
    after = upkeep.read_silver_by_date(spark, path)
    assert after.filter(F.col("reading_date") == day).count() == 5
    assert after.filter(F.col("reading_date") != day).count() == \
        before.filter(F.col("reading_date") != day).count()
    assert other_files <= set(glob.glob(os.path.join(path, "reading_date=*", "*.parquet")))


def test_silver_daily_partitions_read_back(spark, sf001):
    out = upkeep.silver_daily_partitions(spark, sf001)
    silver = stations.silver_rows(stations.bronze(spark, sf001))
    assert _rows(out.drop("processed_time", "reading_date")) == _rows(silver)
    assert out.filter("reading_time IS NULL AND reading_date IS NOT NULL").count() == 0


def test_file_stats_on_a_multi_file_table(spark, sf001, scratch):
    path = os.path.join(scratch, "compacted")
    ops.compact(stations.bronze(spark, sf001), path, files=3)
    files = glob.glob(os.path.join(path, "*.parquet"))
    got = ops.file_stats(spark.read.parquet(path), "compacted").first()
    assert got.file_count == len(files)
    assert got.total_bytes == sum(os.path.getsize(f) for f in files)
    assert got.row_count == stations.bronze(spark, sf001).count()


def test_later_merges_keep_what_earlier_ones_brought(spark):
    # Made-up station states: the second merge has nothing for station A.
    columns = "BikepointID string, No_Bikes long, reading_time long"
    target = spark.createDataFrame([("A", 1, 1), ("B", 2, 9)], columns)

    def merge(target, rows):
        changes = spark.createDataFrame(rows, columns + ", No_EBikes long")
        return ops.upsert_latest(target, changes, "BikepointID", "reading_time", keep_from_target=[])

    merged = merge(merge(target, [("A", 5, 2, 4), ("B", 7, 3, 6)]), [("C", 3, 1, 1), ("A", 8, 1, 0)])
    got = {r.BikepointID: (r.No_Bikes, r.No_EBikes) for r in merged.collect()}
    assert got == {"A": (5, 4), "B": (2, None), "C": (3, 1)}


def test_evolved_table_has_all_rows_and_columns(spark, sf001):
    got = upkeep.feed_schema_evolve(spark, sf001)
    old, new = stations.bronze(spark, sf001), read_source(spark, sf001, "dock_feed_v2")
    assert got.columns == DOCK_BRONZE.names + ["Terminal_Name", "No_EBikes"]
    assert _rows(got) == _rows(old.unionByName(new, allowMissingColumns=True).select(*got.columns))


def test_one_busy_place_fills_several_files(spark, scratch):
    path = os.path.join(scratch, "busy")
    rows = spark.range(4000).selectExpr("id AS reading_id", "51.5 AS Latitude", "0.1 AS Longitude")
    ops.z_order(rows, path, ["Latitude", "Longitude"], files=4, then=("reading_id",))
    assert len(_data_files(spark.read.parquet(path))) == 4


def test_large_files_are_joined_from_sorted_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(ops, "SORTED_ROWS", 500)
    sorted_parts = []
    monkeypatch.setattr(ops, "materialize", lambda df: sorted_parts.append(materialize(df)) or sorted_parts[0])
    rows = spark.range(6000).selectExpr("id AS reading_id", "51.5 AS Latitude", "0.1 AS Longitude")
    ops.z_order(rows, f"{scratch}/parts", ["Latitude", "Longitude"], files=3, then=("reading_id",))
    sizes = sorted_parts[0].groupBy("_metadata.file_path").count().collect()
    assert len(sizes) == 12 and max(r["count"] for r in sizes) < 1000
    table = spark.read.parquet(f"{scratch}/parts")
    files = table.groupBy("_metadata.file_path").agg(F.min("reading_id").alias("a"), F.max("reading_id").alias("b")).orderBy("a").collect()
    assert len(files) == 3 and all(one.b < other.a for one, other in zip(files, files[1:]))
    assert _rows(table) == _rows(rows)


def test_compaction_joins_neighbouring_parts(spark, scratch):
    ops.compact(spark.range(1000, numPartitions=6), f"{scratch}/compact", files=2)
    files = spark.read.parquet(f"{scratch}/compact").groupBy("_metadata.file_path").agg(F.min("id").alias("a"), F.max("id").alias("b"))
    assert sorted((r.a, r.b) for r in files.collect()) == [(0, 499), (500, 999)]
