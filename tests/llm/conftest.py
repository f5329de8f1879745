"""Rows that every corpus operator must cope with."""

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
    # names that operators might use themselves
    T.StructField("row", T.StringType()), T.StructField("id", T.StringType()), T.StructField("size", T.StringType()),
])


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a small documents table from (doc_id, text, lang, source) rows."""
    def build(rows):
        return spark.createDataFrame(
            [Row(*r, len(r[1] or ""), "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, very long, repeated and without id."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    return [
        (1, "The quick brown fox, by the old river.", "en", "a"), (2, "the quick  brown fox,\nby the old river. ", "en", "a"),
        (3, None, None, None), (4, "", "en", "b"), (5, " \t\n", "fr", "b"), (6, long, "en", "b"), (7, long, "en", None),
        (8, "Thequickbrownfox,bytheoldriver.", None, "c"), (9, "a\x00b \x85 é ü K!", "fr", "c"),
        (10, "same", "en", "c"), (10, "same", "en", "c"), (None, "same", "en", "c"), (None, None, None, "d"),
    ]
