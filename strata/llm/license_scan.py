"""License scan: exact phrases, and an exact set-similarity join of blocks of text
with license notices.

A text carries a notice when a stretch of it, not much longer than the notice,
holds at least ``threshold`` of the notice's distinct words.  Texts are cut into
overlapping blocks, so that each such stretch lies in one.  The join finds every
pair without comparing all blocks with all notices: words are ordered by how few
blocks they occur in, and a pair can only qualify if the block holds one of the
notice's rarest words (prefix filter), has enough words in common with any notice
(length filter), and enough words are left after the first common one (positional
filter).
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, saved, text_of

# Phrases whose words must stand consecutively, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# License notices as they stand in published files, with their labels.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{GAP}]+"


def _places(words: Column, phrase: str) -> Column:
    """Where ``phrase`` starts in an array of words, counted from 0."""
    parts = phrase.split()

    def here(word: Column, i: Column) -> Column:
        same = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same = same & (F.get(words, i + k) == part)
        return F.when(same, i)

    return F.filter(F.transform(words, here), lambda i: i.isNotNull())


def _may_hold(lowered: Column, notices: list[tuple[str, str]], threshold: float) -> Column:
    """Whether a text can carry any notice: it then holds one of the notice's
    longest words, as fewer than these may be missing."""
    telling = set()
    for _, text in notices:
        words = sorted(set(text.split()), key=lambda w: (-len(w), w))
        telling |= set(words[:len(words) - math.ceil(threshold * len(words)) + 1])
    return reduce(or_, [lowered.contains(w) for w in sorted(telling)])


def blocks(texts: DataFrame, vocabulary: list[str], span: int) -> DataFrame:
    """``row, entries`` for overlapping blocks of ``2 * span`` words of ``texts``
    (``row, words``): places and words of those in ``vocabulary``.  Any ``span``
    neighbouring words stand together in some block."""
    places = texts.select("row", F.posexplode("words").alias("at", "word")).where(F.col("word").isin(vocabulary))
    block = F.floor(F.col("at") / span)
    return places.select("row", "at", "word", F.explode(F.array(block, block - 1)).alias("block")) \
        .groupBy("row", "block").agg(F.collect_list(F.struct("at", "word")).alias("entries")).select("row", "entries")


def similar_blocks(found: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """``row, label, share`` of every block and notice that meet the threshold
    in a stretch of at most half as many words again as the notice has."""
    words = found.withColumn("block_words", F.array_distinct("entries.word"))
    seen = dict(words.select(F.explode("block_words").alias("word")).groupBy("word").count().collect())
    order = sorted({w for _, text in notices for w in text.split()}, key=lambda w: (seen.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    prefixes = []
    for label, text in notices:
        own = sorted(set(text.split()), key=rank.get)
        needed = math.ceil(threshold * len(own))
        prefixes += [(word, label, own, at, needed, stretch(text)) for at, word in enumerate(own[:len(own) - needed + 1])]
    templates = found.sparkSession.createDataFrame(
        prefixes, "word string, label string, notice_words array<string>, notice_at int, needed int, reach int")
    ordered = F.array_intersect(F.array(*[F.lit(w) for w in order]), "block_words")
    left = F.least(F.size("block_words") - F.col("block_at"), F.size("notice_words") - F.col("notice_at"))
    own = F.filter("entries", lambda entry: F.array_contains("notice_words", entry["word"]))
    together = F.transform("own", lambda first: F.size(F.array_distinct(F.transform(
        F.filter("own", lambda entry: entry["at"].between(first["at"], first["at"] + F.col("reach") - 1)),
        lambda entry: entry["word"]))))
    return words.select("row", "entries", ordered.alias("block_words")) \
        .select("row", "entries", "block_words", F.posexplode("block_words").alias("block_at", "word")) \
        .join(F.broadcast(templates), "word") \
        .where((F.size("block_words") >= F.col("needed")) & (left >= F.col("needed"))) \
        .where(F.size(F.array_intersect("block_words", "notice_words")) >= F.col("needed")) \
        .withColumn("own", own).withColumn("common", F.array_max(together)).where("common >= needed") \
        .select("row", "label", (F.col("common") / F.size("notice_words")).alias("share"))


def stretch(notice: str) -> int:
    """How many neighbouring words a notice may be spread over."""
    return math.ceil(1.5 * len(notice.split()))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: list[tuple[str, str]] | None = None, threshold: float = 0.9) -> DataFrame:
    """One row per row of ``docs``: ``id, n_words, n_base, first_word,
    last_word, base_labels, labels, score``.

    ``n_base`` counts the places of :data:`PHRASES`, ``first_word`` and
    ``last_word`` are the word numbers of the first and last one (null without
    any).  ``labels`` adds those of notices of which a stretch of the text holds
    ``threshold`` of the distinct words, wrapped over lines or not.  ``score`` is
    the largest share of a notice found, and 1 where a phrase stands.  Null
    and empty texts have no words, labels or score; other columns are ignored.
    """
    notices = NOTICES if notices is None else notices
    vocabulary = sorted({w for _, text in notices for w in text.split()})
    text = F.col("text")
    hint = "(?i)" + "|".join(f"[{GAP}]+".join(map(re.escape, phrase.split())) for phrase in PHRASES)
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                          text_of(text_col).alias("text")).withColumn("lowered", F.lower("text")).select(
        "row", "id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(hint), F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(WORD), F.lit(0)))
        .alias("words"),
        F.when(_may_hold(F.col("lowered"), notices, threshold), F.regexp_extract_all("lowered", F.lit(WORD), F.lit(0)))
        .alias("suspect"))
    found = saved(scanned.select("row", "id", "n_words", "suspect", *[
        _places(F.col("words"), phrase).alias(f"places_{i}") for i, phrase in enumerate(PHRASES)]), "license-words")

    suspects = blocks(found.select("row", F.col("suspect").alias("words")), vocabulary,
                      max(stretch(text) for _, text in notices))
    similar = similar_blocks(suspects, notices, threshold) \
        .groupBy("row").agg(F.collect_set("label").alias("similar"), F.max("share").alias("share"))
    nothing = F.array().cast("array<int>")
    places = F.concat(*[F.coalesce(f"places_{i}", nothing) for i in range(len(PHRASES))])
    labels = F.filter(F.array(*[F.when(F.size(f"places_{i}") > 0, label) for i, label in enumerate(PHRASES.values())]),
                      lambda label: label.isNotNull())
    return found.withColumns({"places": places, "base": labels}).join(similar, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("similar", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), (F.size("places") > 0).cast("double")).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses each document mentions or carries a notice of."""
    return scan_licenses(documents(spark, tables_dir))
