"""Latest row per key.

``groupBy(key).agg(max_by(...))`` reduces each input partition to one row per
key before the shuffle, so a key that holds a large share of all rows (a
chatty station) costs no more than any other key.  A ``row_number`` window
would instead send every row of that key to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Rows equal in ``order`` are expected to be copies of one another; among
    them the greatest remaining column values win, which keeps the result
    deterministic.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in columns])
    return (df.groupBy(*keys).agg(F.max(ranked).alias("__latest"))
            .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in columns]))


def earliest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                     columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    columns = columns or [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in columns])
    return (df.groupBy(*keys).agg(F.min(ranked).alias("__first"))
            .select(*keys, *[F.col(f"__first.{c}").alias(c) for c in columns]))
