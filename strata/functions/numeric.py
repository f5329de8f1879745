"""Exact rounded means.

``round(avg(x), 2)`` over doubles depends on summation order, which depends on
how rows are spread over tasks: a mean that is exactly on a half (72.325) can
come out as 72.32 or 72.33 from one run to the next.  When the inputs carry at
most two decimals (percentages rounded to 2 places, integer counts) the sum can
be kept exactly as a long in hundredths, and the half-up rounding done in
integer arithmetic.  The result is the same however the data is partitioned,
in batch and in streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hundredths(column, input_decimals: int = 2) -> Column:
    """The value in hundredths as an exact long (inputs with at most 2 decimals)."""
    if input_decimals not in (0, 1, 2):
        raise ValueError("exact means need inputs with at most 2 decimals")
    return (F.round(_col(column) * (10 ** input_decimals)).cast("long")
            * (10 ** (2 - input_decimals)))


def half_up_2dp(total_hundredths, n) -> Column:
    """``total / n`` (a sum kept in hundredths) rounded half up to 2 places."""
    total, count = _col(total_hundredths), _col(n)
    rounded = F.call_function("div", F.abs(total) * 2 + count, count * 2)
    return F.when(count > 0, F.signum(total) * rounded / 100)


def mean_2dp(column, input_decimals: int = 2) -> Column:
    """Aggregate: mean of ``column`` rounded half up (away from zero) to 2
    places, exact for inputs with at most ``input_decimals`` (0 to 2) decimals.
    Null inputs are ignored; an all-null group gives null."""
    return half_up_2dp(F.sum(hundredths(column, input_decimals)), F.count(_col(column)))


def ratio_2dp(numerator, denominator) -> Column:
    """``100 * numerator / denominator`` rounded half up to 2 places, or null
    when the denominator is 0 (for non-negative integer sums)."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den != 0, F.round(100 * num / den, 2))


def mean_2dp_of_decimals(column) -> Column:
    """Aggregate: exact mean of non-negative numbers below a million with up to 12
    decimals, rounded half up to 2 places."""
    units = (_col(column).cast("decimal(18,12)") * F.lit(10 ** 12)).cast("decimal(18,0)")
    step = F.count(_col(column)).cast("decimal(15,0)") * F.lit(10 ** 10)  # a hundredth for each number
    total = F.sum(units)
    return F.when(F.count(_col(column)) > 0, F.call_function("div", total * 2 + step, step * 2) / 100)
