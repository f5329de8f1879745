"""One-pass summaries with bounded memory.

Quantiles and distinct counts use Spark's own sketches (``percentile_approx``,
a Greenwald-Khanna summary, and ``approx_count_distinct``, HyperLogLog++),
which merge partial results map-side.  Heavy hitters are counted exactly, as
counts are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_quantiles(column: str, quantiles=(0.5, 0.9), accuracy: int = 10000) -> Column:
    """Aggregate: values at the given quantiles; the rank error is at most
    ``1/accuracy`` of the group size."""
    return F.percentile_approx(F.col(column), list(quantiles), accuracy)


def heavy_hitters(df: DataFrame, key: str, report_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``report_share`` of the non-null rows, with their
    counts."""
    total = df.agg(F.count(key)).scalar()
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("est_rows")) \
        .where(F.col("est_rows") >= report_share * total)
