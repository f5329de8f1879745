"""Language identification by compression.

Each language has a dictionary: text of that language, given to zstandard as
raw content.  A text is compressed piece by piece with every dictionary; the
language whose dictionary leaves the fewest bytes wins.  When the runner-up is
nearly as good, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, rows_with_ids, text_of
from .words import small_batches

UNKNOWN = "und"
PIECE = 4096
# ASCII characters that are no letters become blanks; the rest stays.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str) -> bytes:
    """The text in small letters, all else in ASCII replaced by single blanks;
    empty if it has no letter."""
    plain = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())
    return plain if not plain or any(map(str.isalpha, plain.decode())) else b""


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          texts: int = 96, letters_each: int = 1024) -> dict[str, bytes]:
    """A dictionary for each language of ``docs``.

    It is made of ``texts`` documents, chosen by a hash of their ids, and
    ``letters_each`` bytes of each: 96 KB a language at most, however large the
    table is.  Languages come in the order of their number of documents.  Rows
    without language, id or text teach nothing."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where("id is not null and lang is not null and text is not null")
    chosen = labelled.where(F.length("text") > 0).select("id", "lang").withColumn("n", F.row_number().over(first)) \
        .where(F.col("n") <= texts)
    rows = rows_with_ids(labelled, "id", chosen.select("id").distinct()) \
        .select("lang", "id", F.substring("text", 1, 2 * letters_each).alias("text")).collect()
    learned: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda row: (row.lang, row.id, row.text)):
        learned.setdefault(row.lang, []).append(letters(row.text)[:letters_each])
    joined = {lang: b" ".join(parts) for lang, parts in learned.items()}
    number = dict(labelled.groupBy("lang").count().collect())
    return {lang: joined[lang] for lang in sorted(joined, key=lambda lang: (-number[lang], lang)) if joined[lang].strip()}


def compressors(languages: dict[str, bytes], level: int = 6) -> dict[str, zstandard.ZstdCompressor]:
    """A compressor for each language, its dictionary prepared once."""
    made = {}
    for lang, text in languages.items():
        content = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        made[lang] = zstandard.ZstdCompressor(dict_data=content, write_content_size=False)
    return made


def classify(text: str | None, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The best language of a text, and by what share its compressed size is
    below that of the runner-up: 1 if only one language is known, and 0 for a
    tie, which the language with more documents wins."""
    plain = letters(text or "")
    if not plain or not by_language:
        return UNKNOWN, 0.0
    pieces = [plain[at:at + PIECE] for at in range(0, len(plain), PIECE)]
    sizes = {lang: sum(len(c.compress(piece)) for piece in pieces) for lang, c in by_language.items()}
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1.0 - sizes[best] / sizes[others[0]] if others else 1.0


def identify(docs: DataFrame, languages: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for each row of ``docs``, from its whole text.

    ``score`` is the margin of :func:`classify`.  A text that is null or has no
    letter is ``und`` with score 0, as are all if no language was learned.
    Repeated rows give repeated results; other columns are ignored."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language = compressors(languages)
        for batch in small_batches(batches, "text"):
            found = [classify(text.as_py(), by_language) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    return rows.mapInArrow(predict, "id long, lang_pred string, score double")


def rejected(text: str | None, by_language: dict[str, zstandard.ZstdCompressor], margin: float = 0.01,
             enough: int = 256) -> bool:
    """Whether a text has no language, or a narrow margin although it is long
    enough to tell.  Short texts are given the benefit of the doubt."""
    language, score = classify(text, by_language)
    return language == UNKNOWN or score < margin and len(text) >= enough


def keep_identified(docs: DataFrame, languages: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that aren't
    :func:`rejected`.  Nothing is kept if no language was learned."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language = compressors(languages)
        for batch in batches:
            yield batch.filter(pa.array([not rejected(text.as_py(), by_language) for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str, parts: int):
    """Whether a row is kept from learning: one part in ``parts``, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = documents(spark, tables_dir)
    return identify(docs, learn(docs.where(~held_out("doc_id", 5)))).select(
        F.col("id").alias("doc_id"), held_out("id", 5).alias("held_out"), "lang_pred", "score")
