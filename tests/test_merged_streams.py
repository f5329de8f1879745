"""Jobs over all sources, fed in several portions and restarted between them,
against the whole tables at once."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from strata.plans import weather
from strata.schemas import TABLE_SCHEMAS
from strata.sources.files import stream_table, streamed_folder
from strata.streaming import merged


def rows(df):
    return sorted(map(str, df.collect()))


def fed_in_parts(spark, tables, scratch, names, make_job, parts=3):
    """The job after each table came in ``parts`` files, the last rows first."""
    streams = [stream_table(spark, streamed_folder(spark, f"{scratch}/{name}"), TABLE_SCHEMAS[name]) for name in names]
    job = make_job(*streams)
    for part in reversed(range(parts)):
        for name in names:
            table = pq.read_table(f"{tables}/{name}.parquet")
            size = -(-table.num_rows // parts)
            pq.write_table(table.slice(part * size, size), f"{scratch}/{name}/part-{part}.parquet")
        job.drain()
    assert not any(job.is_active.values())
    return job


def mean(numbers):
    return float((sum(numbers) / len(numbers)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_merged_weather_job(spark, sf001, scratch, tables):
    folder = os.path.join(os.path.dirname(sf001), tables)
    job = fed_in_parts(spark, folder, scratch, ["weather_readings", "weather_messages"],
                       lambda sensors, messages: merged.merged_weather_job(spark, sensors, messages, f"{scratch}/run"))
    sensors = weather.readings(spark, folder).dropDuplicates(["value"]).collect()
    messages = weather.clean_messages(spark, folder).filter("city IS NOT NULL AND timestamp IS NOT NULL").collect()
    windows, used = defaultdict(list), 0
    for r in [*sensors, *messages]:
        if r.temperature is not None and r.humidity is not None and 0 <= r.temperature <= 50 and 0 <= r.humidity <= 100:
            windows[r.timestamp.replace(second=0, microsecond=0), r.city and r.city.strip().lower()].append(r)
            used += 1
    expected = {key: (mean([Decimal(str(r.temperature)) for r in of]), mean([Decimal(r.humidity) for r in of]), len(of),
                      sum("msg_id" in r for r in of)) for key, of in windows.items()}
    assert expected == {(r.window_start, r.city): tuple(r)[3:] for r in job.table("gold").collect()}
    all_messages = weather.messages(spark, folder).select("msg_id").distinct().count()
    assert job.table("silver").count() == used
    assert job.table("checked").count() == len(sensors) + all_messages
    assert job.table("quarantine").count() == len(sensors) + all_messages - used
