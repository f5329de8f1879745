"""Broker messages: parse JSON weather bodies into typed rows, classify bad
ones, and publish readings as JSON.

Parsing stays in the JVM (``from_json``) and works the same on batch and
streaming frames.  A body that is not a complete JSON object, or whose known
fields hold the wrong kind of value, is kept whole in ``_corrupt_record``
instead of failing the stream; fields that did parse keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import CORRUPT_COLUMN, MESSAGE_FIELDS

# ISO-8601 date-time with a T, up to six fraction digits and an optional Z.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"

# Quarantine reasons, in the order they are listed.
NOT_JSON, BAD_FIELD, MISSING_CITY, MISSING_TIMESTAMP = (
    "not_json", "bad_field", "missing_city", "missing_timestamp")


def _parse_schema(fields: T.StructType, timestamp_field: str) -> T.StructType:
    """Message fields as parsed: the timestamp is read as text and validated
    separately, so that only the strict ISO form is accepted."""
    parsed = [T.StructField(f.name, T.StringType() if f.name == timestamp_field else f.dataType, True)
              for f in fields]
    return T.StructType(parsed + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])


def _lenient_schema(fields: T.StructType) -> T.StructType:
    """Every field as text: only structural errors make a row corrupt."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in fields]
                        + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])


def _is_object(body: Column) -> Column:
    """Whether a body is one complete JSON object and nothing else.  Read as
    the only element of an array, text after the object can't go unnoticed."""
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(alone) == 1) & F.get(alone, F.lit(0)).startswith("{"), F.lit(False))


def _wrong_kind(body: Column, field: T.StructField) -> Column:
    """Whether a text field holds something else, or a number field a text;
    ``from_json`` would convert these."""
    value = F.try_variant_get(F.try_parse_json(body), f"$.{field.name}", "variant")
    kind = F.schema_of_variant(value)
    wrong = ~kind.isin("STRING", "VOID") if isinstance(field.dataType, T.StringType) else kind == "STRING"
    return F.coalesce(wrong, F.lit(False))


def _utc_timestamp(text: Column) -> Column:
    """Strict ISO text (no offset means UTC) to a timestamp; null otherwise."""
    normalised = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), normalised.try_cast("timestamp"))


def parse_messages(df: DataFrame, body: str = "body", fields: T.StructType = MESSAGE_FIELDS,
                   timestamp_field: str = "timestamp", keep: list[str] | None = None) -> DataFrame:
    """Typed rows from JSON bodies, with ``_corrupt_record`` holding the body of
    every malformed message (empty text, truncated or non-object JSON, a known
    field of the wrong kind, an unparseable timestamp)."""
    keep = keep if keep is not None else [c for c in df.columns if c != body]
    parsed = F.from_json(F.col(body), _parse_schema(fields, timestamp_field),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    typed = [f for f in fields if f.name != timestamp_field]
    staged = df.select(*keep, F.col(body).alias("__body"), parsed.alias("__m"), _is_object(F.col(body)).alias("__object"),
                       F.struct(*[_wrong_kind(F.col(body), f).alias(f.name) for f in typed]).alias("__wrong"))
    ts_text = F.col(f"__m.{timestamp_field}")
    ts = _utc_timestamp(ts_text)
    corrupt = (~F.col("__object") | F.col(f"__m.{CORRUPT_COLUMN}").isNotNull()
               | (ts_text.isNotNull() & ts.isNull()))
    for f in typed:
        corrupt = corrupt | F.col(f"__wrong.{f.name}")
    out = [F.col(c) for c in keep]
    for f in fields:
        if f.name == timestamp_field:
            out.append(F.when(F.col("__object"), ts).alias(f.name))
        else:
            out.append(F.when(F.col("__object") & ~F.col(f"__wrong.{f.name}"), F.col(f"__m.{f.name}")).alias(f.name))
    out.append(F.when(corrupt, F.col("__body")).alias(CORRUPT_COLUMN))
    return staged.select(*out)


def message_reasons(df: DataFrame, body: str = "body", fields: T.StructType = MESSAGE_FIELDS,
                    timestamp_field: str = "timestamp", city_field: str = "city") -> DataFrame:
    """Adds ``reasons``: every check a message fails, in a fixed order.

    ``not_json``: not a complete JSON object (parsing every field as text still
    fails); ``bad_field``: an object whose known field holds the wrong kind of
    value; ``missing_city`` / ``missing_timestamp``: the field is absent, null
    or unusable after parsing.
    """
    keep = df.columns
    typed = parse_messages(df, body=body, fields=fields, timestamp_field=timestamp_field,
                           keep=keep)
    lenient = F.from_json(F.col(body), _lenient_schema(fields),
                          {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    not_json = ~_is_object(F.col(body)) | lenient[CORRUPT_COLUMN].isNotNull()
    bad_field = ~not_json & F.col(CORRUPT_COLUMN).isNotNull()
    reasons = F.array_compact(F.array(
        F.when(not_json, F.lit(NOT_JSON)),
        F.when(bad_field, F.lit(BAD_FIELD)),
        F.when(F.col(city_field).isNull(), F.lit(MISSING_CITY)),
        F.when(F.col(timestamp_field).isNull(), F.lit(MISSING_TIMESTAMP)),
    ))
    return typed.withColumn("reasons", reasons)


# Text form of an event time in published messages: UTC, six fraction digits.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def to_json_messages(df: DataFrame, columns: list[str], message: str = "message",
                     keep: list[str] | None = None) -> DataFrame:
    """One JSON object per row over ``columns``; nulls are written as JSON null
    rather than dropped, and timestamps as UTC text with microseconds."""
    keep = keep or []
    encoded = F.to_json(F.struct(*[F.col(c) for c in columns]),
                        {"ignoreNullFields": "false", "timestampFormat": EXPORT_TIMESTAMP_FORMAT,
                         "timeZone": "UTC"})
    return df.select(*keep, encoded.alias(message))
