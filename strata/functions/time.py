"""Time buckets computed from epoch seconds, so results do not depend on the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)


def ceil_to(ts, seconds: int) -> Column:
    """Smallest multiple of ``seconds`` since the epoch at or after ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(-F.floor(-micros / step) * step)


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour_of_day(ts) -> Column:
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), 24).cast("int")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, fractions kept (microsecond precision)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 1e6
