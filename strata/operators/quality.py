"""Validation splits: the rows a rule keeps and the rows it sets aside, each
rejected row carrying the reasons it failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quarantine(df: DataFrame, reasons: Column, column: str = "reasons") -> DataFrame:
    """Rows failing at least one check, with the list of failed checks.

    ``reasons`` must be empty exactly for rows the matching keep-rule accepts,
    so quarantined rows plus kept rows equal the input as multisets.
    """
    return df.withColumn(column, reasons).filter(F.size(F.col(column)) > 0)


def normal_form(column: str) -> Column:
    """Text without surrounding white space (any Unicode white space), lower-
    cased with full Unicode case mapping.  Plain ASCII, most text by far, needs no
    pattern."""
    text = F.col(column)
    return F.lower(F.when(F.octet_length(text) == F.length(text), F.btrim(text, F.lit(" \t\n\x0b\f\r")))
                   .otherwise(F.regexp_replace(text, r"(?U)^\s+|\s+$", "")))


def spelling_variants(df: DataFrame, column: str, out: str = "normalized_name") -> DataFrame:
    """Normal forms of ``column`` that arrive in two or more exact spellings:
    the spellings (distinct, in code-point order) and the rows carrying them.

    Rows are first counted per exact spelling (a map-side combined
    aggregate), so only one row per spelling reaches the second grouping.
    """
    spellings = (df.filter(F.col(column).isNotNull())
                 .groupBy(column).agg(F.count(F.lit(1)).alias("__rows")))
    grouped = spellings.groupBy(normal_form(column).alias(out)).agg(
        F.array_sort(F.collect_list(column)).alias("variants"),
        F.sum("__rows").alias("rows"))
    return grouped.filter(F.size("variants") >= 2)


PROFILE = ["table_name", "column_name", "total_rows", "null_rows", "blank_rows", "distinct_values", "least_number",
           "greatest_number", "first_time", "last_time", "longest_text"]


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, gaps, exact distinct values and range.

    Every row is unfolded into its (column, value) pairs, which are counted
    before the shuffle; each distinct pair is then seen once.  Blank rows and the
    longest text are for text, number ranges for numbers and first and last time
    for timestamps; the others are null, and so is the range of a column without
    values.  NaN is one value, above all numbers, and -0.0 is 0.0."""
    pairs, columns = None, []
    for name, df in tables.items():
        values = []
        for field in df.schema.fields:
            value, kind = F.col(f"`{field.name}`"), "other"
            if isinstance(field.dataType, T.StringType):
                kind = "text"
            elif isinstance(field.dataType, T.NumericType):
                kind = "number"
                if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                    value = value + F.lit(0.0)  # -0.0 becomes 0.0
            elif isinstance(field.dataType, T.TimestampType):
                value, kind = F.unix_micros(value), "time"
            values.append(F.struct(F.lit(len(columns)).alias("number"), value.cast("string").alias("value")))
            columns.append((len(columns), name, field.name, kind))
        own = df.select(F.inline(F.array(*values)))
        pairs = own if pairs is None else pairs.unionByName(own)
    known = df.sparkSession.createDataFrame(columns, "number int, table_name string, column_name string, kind string")
    counted = pairs.groupBy("number", "value").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(known), "number")
    is_kind = {kind: F.col("kind") == kind for kind in ("text", "number", "time")}
    number = F.when(is_kind["number"], F.col("value").try_cast("double"))
    time = F.when(is_kind["time"], F.timestamp_micros(F.col("value").try_cast("long")))
    blank = is_kind["text"] & ~F.col("value").rlike(r"(?U)\S")
    measured = counted.groupBy("number").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(blank, F.col("n"))).alias("blank_rows"), F.count("value").alias("distinct_values"),
        F.min(number).alias("least_number"), F.max(number).alias("greatest_number"), F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.max(F.when(is_kind["text"], F.length("value"))).cast("long").alias("longest_text"))
    whole = known.join(measured, "number", "left")
    return whole.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in ("total_rows", "null_rows", "distinct_values")}
        | {"blank_rows": F.when(is_kind["text"], F.coalesce("blank_rows", F.lit(0)))}) \
        .select(*PROFILE)
