"""Sliding event-time windows computed from pre-aggregated slots.

``F.window(t, length, slide)`` copies every input row into ``length/slide``
windows before aggregating.  For mergeable aggregates (counts, sums, extremes)
it is cheaper to aggregate rows into slide-sized slots first (map-side
combined) and copy only the slot summaries into the windows that hold them.
Distinct counts don't merge like that: ``distinct_per_window`` notes for each
value the windows it is seen in, as bits of a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import floor_to

BLOCK = 60  # consecutive windows whose bits share one long


def slot_start(time_column: str, slide_seconds: int) -> Column:
    return floor_to(time_column, slide_seconds)


def _windows_per_slot(length_seconds: int, slide_seconds: int) -> int:
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    return length_seconds // slide_seconds


def expand_slots(slots: DataFrame, slot_column: str, length_seconds: int,
                 slide_seconds: int) -> DataFrame:
    """Copies each slot summary into every window that contains it, adding
    ``window_start`` and ``window_end``.  Windows start at multiples of
    ``slide_seconds`` since the epoch and last ``length_seconds``."""
    copies = _windows_per_slot(length_seconds, slide_seconds)
    offset = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("__k")
    expanded = slots.select("*", offset)
    start = F.timestamp_seconds(F.unix_seconds(F.col(slot_column)) - F.col("__k") * slide_seconds)
    return (expanded.withColumn("window_start", start)
            .withColumn("window_end", F.timestamp_seconds(
                F.unix_seconds(F.col("window_start")) + length_seconds))
            .drop("__k"))


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def distinct_per_window(df: DataFrame, keys: list[str], value: str, time_column: str,
                        length_seconds: int, slide_seconds: int, name: str) -> DataFrame:
    """Exact number of distinct non-null ``value`` per ``keys`` and window, as
    ``name``, with the windows of ``expand_slots``.

    A value takes one row per ``BLOCK`` windows, however many of them it is
    seen in, so far fewer rows are grouped than there are (value, window) pairs.
    """
    last = F.floor(F.unix_seconds(time_column) / slide_seconds)
    seen = df.filter(F.col(value).isNotNull()).select(
        *keys, value, last.alias("__last"),
        (last - (_windows_per_slot(length_seconds, slide_seconds) - 1)).alias("__first"))
    blocks = seen.select("*", F.explode(F.sequence(
        F.floor(F.col("__first") / BLOCK), F.floor(F.col("__last") / BLOCK))).alias("__block"))
    start = F.col("__block") * BLOCK
    bits = (_bit(F.least(F.col("__last") - start + 1, F.lit(BLOCK)))
            - _bit(F.greatest(F.col("__first") - start, F.lit(0))))
    per_value = blocks.groupBy(*keys, value, "__block").agg(F.bit_or(bits).alias("__bits"))
    windows = per_value.select(*keys, "__block", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(BLOCK - 1)),
        lambda i: F.col("__bits").bitwiseAND(_bit(i)) != 0)).alias("__i"))
    opens = (F.col("__block") * BLOCK + F.col("__i")) * slide_seconds
    return windows.groupBy(F.timestamp_seconds(opens).alias("window_start"),
                           F.timestamp_seconds(opens + length_seconds).alias("window_end"), *keys).agg(
        F.count(F.lit(1)).alias(name))
