"""Compare a DataFrame job with reference SQL run by DuckDB on the same
Parquet tables.  Values are normalised (timestamps to epoch microseconds,
dates to epoch days, doubles to 6 places) and compared as multisets or, when
``ordered``, as sequences."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("dock_readings", "dock_feed_v2", "dock_dual_feed", "weather_readings", "weather_messages")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_rows(df: DataFrame):
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(field.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql: str):
    body = sql.strip().rstrip(";")
    described = con.execute(f"DESCRIBE SELECT * FROM ({body})").fetchall()
    names = [row[0] for row in described]
    exprs = []
    for n, t in ((row[0], str(row[1])) for row in described):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({body})").fetchall()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def compare(df: DataFrame, con, sql: str, ordered: bool = False):
    """Assert that the job and the SQL return the same rows (and columns)."""
    names, expected = _duck_rows(con, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = [tuple(_norm(v) for v in r) for r in _spark_rows(df)]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(got)} vs {len(want)} rows; missing {list(missing.items())[:5]}; "
            f"extra {list(extra.items())[:5]}")
    return len(got)
