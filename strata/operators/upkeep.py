"""Table upkeep on plain Parquet folders: compaction, Z-order clustering, file
statistics, schema conformance, schema evolution and keyed upserts.

Rewrites always go to a new location, so streaming readers of the old table
(which follow its commit log) are never disturbed.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

SORTED_ROWS = 1_000_000  # that one task sorts at a time, a few hundred MB


class SchemaMismatch(ValueError):
    """A frame's columns do not match the declared schema of its table."""


def compact(df: DataFrame, path: str, files: int = 8) -> None:
    """Rewrite ``df`` as at most ``files`` files of similar size.

    Each is written from neighbouring parts of the input as they are stored,
    without a shuffle, which would move every row in a much larger form."""
    df.coalesce(files).write.mode("errorifexists").parquet(path)


def _quantile_splits(df: DataFrame, column: str, bits: int, relative_error: float) -> list[float]:
    """Split points of equal-count buckets of ``column`` from approximate
    quantiles, so outliers do not squeeze the rest into a few buckets.  Only
    the 2**bits - 1 boundaries reach the driver."""
    probs = [i / 2 ** bits for i in range(1, 2 ** bits)]
    bounds = sorted(set(b for b in df.approxQuantile(column, probs, relative_error) if b is not None))
    return [float("-inf")] + bounds + [float("inf")]


def z_order_key(df: DataFrame, columns: list[str], bits: int = 10,
                relative_error: float = 0.001) -> DataFrame:
    """Adds ``__z``: the bits of each column's quantile bucket interleaved, with
    rows holding a null in any clustering column placed after all others."""
    staged = df
    buckets = []
    for i, column in enumerate(columns):
        splits = _quantile_splits(df, column, bits, relative_error)
        staged = staged.withColumn(f"__v{i}", F.col(column).cast("double"))
        if len(splits) < 3:
            staged = staged.withColumn(f"__b{i}", F.lit(0).cast("long"))
        else:
            staged = Bucketizer(splits=splits, inputCol=f"__v{i}", outputCol=f"__b{i}",
                                handleInvalid="keep").transform(staged)
            staged = staged.withColumn(f"__b{i}", F.col(f"__b{i}").cast("long"))
        buckets.append(F.col(f"__b{i}"))
    n = len(columns)
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for i, b in enumerate(buckets):
            piece = F.shiftleft(F.shiftright(F.coalesce(b, F.lit(0).cast("long")), bit)
                                .bitwiseAND(F.lit(1)), bit * n + i)
            key = key.bitwiseOR(piece)
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    key = key.bitwiseOR(F.shiftleft(any_null.cast("long"), bits * n))
    return staged.withColumn("__z", key).drop(*[f"__b{i}" for i in range(n)],
                                               *[f"__v{i}" for i in range(n)])


def z_order(df: DataFrame, path: str, columns: list[str], files: int = 8, bits: int = 10,
            then: tuple[str, ...] = ()) -> None:
    """Rewrite ``df`` into ``files`` files, each covering a narrow box of the
    clustering columns: range-partition on the interleaved key, sort within.
    Rows at one place are split further by the columns ``then``, so that a busy
    place can fill several files.

    No task sorts many more than ``SORTED_ROWS`` rows.  Files of more are joined from
    neighbouring sorted parts, which are written first."""
    parts = files * max(1, -(-df.count() // (files * SORTED_ROWS)))
    placed = (z_order_key(df, columns, bits).repartitionByRange(parts, "__z", *then)
              .sortWithinPartitions("__z", *then).drop("__z"))
    if parts == files:
        placed.write.mode("errorifexists").parquet(path)
    else:
        _join_parts(materialize(placed), path, files)


def _join_parts(table: DataFrame, path: str, files: int) -> None:
    """Rewrite a stored table as ``files`` files, each of neighbouring old ones."""
    spark, old = table.sparkSession, sorted(map(unquote, table.inputFiles()))
    edges = [len(old) * i // files for i in range(files + 1)]
    joined = [spark.read.schema(table.schema).parquet(*old[a:b]).coalesce(1) for a, b in zip(edges, edges[1:]) if b > a]
    # A union of single partitions would be a single one, and so a single file.
    setting = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "false")
    try:
        reduce(DataFrame.unionAll, joined).write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def file_stats(df: DataFrame, name: str) -> DataFrame:
    """File count, stored bytes and rows of a file-based table, from the scan's
    file metadata."""
    per_file = df.select(F.col("_metadata.file_path").alias("f"),
                         F.col("_metadata.file_size").alias("s")).groupBy("f").agg(
        F.count(F.lit(1)).alias("rows"), F.max("s").alias("bytes"))
    return per_file.agg(F.count(F.lit(1)).alias("file_count"),
                        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"),
                        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count")).select(
        F.lit(name).alias("table_name"), "file_count", "total_bytes", "row_count")


def conformance(df: DataFrame, declared: T.StructType) -> DataFrame:
    """One row per column name found in the frame or the declared schema:
    expected and found types, a status (ok, missing, extra, type_mismatch)
    and how many non-null stored values would not convert to the declared
    type (counted in a single pass over the data)."""
    found = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in declared.fields}
    names = [f.name for f in declared.fields] + [f.name for f in df.schema.fields if f.name not in expected]
    counts, entries = [], []
    for name in names:
        exp, got = expected.get(name), found.get(name)
        if exp is None:
            status, bad = "extra", F.lit(None).cast("long")
        elif got is None:
            status, bad = "missing", F.lit(None).cast("long")
        elif exp == got:
            status, bad = "ok", F.lit(0).cast("long")
        else:
            status = "type_mismatch"
            alias = f"__bad{len(counts)}"
            counts.append(F.count(F.when(F.col(name).isNotNull()
                                         & F.col(name).try_cast(exp).isNull(), 1)).alias(alias))
            bad = F.col(alias)
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(exp.simpleString() if exp else None).cast("string").alias("expected_type"),
            F.lit(got.simpleString() if got else None).cast("string").alias("found_type"),
            F.lit(status).alias("status"), bad.alias("bad_values")))
    base = df.agg(*counts) if counts else df.agg(F.count(F.lit(1)).alias("__rows"))
    return base.select(F.explode(F.array(*entries)).alias("c")).select("c.*")


def check_columns(df: DataFrame, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing or an
    undeclared one is present."""
    have, want = set(df.columns), set(declared.names)
    if have != want:
        raise SchemaMismatch(f"missing {sorted(want - have)}, extra {sorted(have - want)}")


def append_checked(df: DataFrame, path: str, declared: T.StructType) -> None:
    """Append to a table only when the columns match its declared schema;
    values are converted to the declared types."""
    check_columns(df, declared)
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]) \
        .write.mode("append").parquet(path)


def evolve_append(df: DataFrame, path: str) -> None:
    """Append rows whose schema adds columns; readers merge the schemas."""
    df.write.mode("append").parquet(path)


def upsert_latest(target: DataFrame, changes: DataFrame, key: str, time: str,
                  keep_from_target: list[str]) -> DataFrame:
    """Merge one-row-per-key ``changes`` into a one-row-per-key ``target``:
    a change replaces the target row when its ``time`` is greater or equal
    (changes win ties).  A replacing change keeps ``keep_from_target``
    columns of the target.  Kept rows keep all their values; columns that only
    changes have are null on them.  Adds ``source`` ('changes' or 'target').  Replaying the same
    changes on the result gives the same table."""
    target = target.drop("source")
    t, c = target.alias("t"), changes.alias("c")
    joined = t.join(c, F.col(f"t.{key}") == F.col(f"c.{key}"), "full_outer")
    use_change = F.col(f"c.{key}").isNotNull() & (
        F.col(f"t.{key}").isNull() | (F.col(f"c.{time}") >= F.col(f"t.{time}")))
    columns = [col for col in target.columns if col != key]
    for col in changes.columns:
        if col != key and col not in columns:
            columns.append(col)
    out = [F.coalesce(F.col(f"c.{key}"), F.col(f"t.{key}")).alias(key)]
    for col in columns:
        in_t, in_c = col in target.columns, col in changes.columns
        if col in keep_from_target or not in_c:
            value = F.col(f"t.{col}") if in_t else F.lit(None)
        elif not in_t:
            value = F.when(use_change, F.col(f"c.{col}"))
        else:
            value = F.when(use_change, F.col(f"c.{col}")).otherwise(F.col(f"t.{col}"))
        out.append(value.alias(col))
    out.append(F.when(use_change, F.lit("changes")).otherwise(F.lit("target")).alias("source"))
    return joined.select(*out)
