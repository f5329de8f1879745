"""Token ids in a compact binary table, by plane shuffling.

Documents are written in ascending id order.  A row of the table is a chunk of
whole documents: its index (document ids, their lengths, and how many ids of
the part stand before the chunk) and its ids in blocks of fixed size.  The four
bytes of a block's ids are split into four planes, each compressed with
zstandard; the high bytes of small ids compress to almost nothing.  The index
columns can be read without the ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_folder
from .tables import documents, text_of
from .words import VISIBLE, small_batches, spread, text_bytes, word_hashes

BLOCK = 1 << 16           # ids in a block
CHUNK = 1 << 20           # a chunk ends with the document that reaches so many ids
KNOWN_WORDS = 1 << 21     # words whose ids a worker remembers
CHUNKS = ("part int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "blocks array<array<binary>>")


def pack(ids: np.ndarray) -> list[list[bytes]]:
    """Blocks of four compressed byte planes for an array of 32-bit ids."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    blocks = [ids[at:at + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4) for at in range(0, len(ids), BLOCK)]
    return [[squeeze(np.ascontiguousarray(block[:, plane]).tobytes()) for plane in range(4)] for block in blocks]


def unpack(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    parts = [np.stack([np.frombuffer(expand(plane), np.uint8) for plane in block], axis=1).view("<u4").ravel()
             for block in blocks]
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")


@lru_cache(maxsize=1)
def _tokenizer(model: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(model)


class WordIds:
    """Ids of the words that a worker has met, by hash, in ascending order."""

    def __init__(self, model: str):
        self.tokenizer = _tokenizer(model)
        # a token that is cut out of texts before anything else
        self.mark, self.between = min(((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                                       if not t.normalized and not (t.lstrip or t.rstrip or t.single_word)), default=(-1, ""))
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words joined, and the number of each word's.

        Words are encoded together, with the mark between them; words that hold
        its name are encoded alone."""
        plain = [not self.between or self.between in word for word in words]
        joined = self.between.join(word for word, alone in zip(words, plain) if not alone)
        flat = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids + [self.mark], np.int64)
        ends = np.flatnonzero(flat == self.mark)
        if not any(plain):
            return flat[flat != self.mark].astype("<u4"), np.diff(ends, prepend=-1) - 1
        parts = iter(np.split(flat, ends + 1)[:-1])
        alone = iter(self.tokenizer.encode_batch_fast([w for w, own in zip(words, plain) if own], add_special_tokens=False))
        ids = [np.array(next(alone).ids, np.int64) if own else next(parts)[:-1] for own in plain]
        return np.concatenate(ids).astype("<u4"), np.array([len(own) for own in ids])

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, lengths = self.encode(words)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, ids])


@lru_cache(maxsize=1)
def _word_ids(model: str) -> WordIds:
    return WordIds(model)


def _word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends, in the order of their hashes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(VISIBLE, np.uint8)[data] != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    changes = inside[1:] != inside[:-1]
    return (np.flatnonzero(inside[1:] & (changes | edge)), np.flatnonzero(inside[:-1] & (changes | edge)))


def encode_texts(model: str, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a column, joined, and where those of each begin
    (one more entry than texts).

    The tokenizer never joins characters across blanks, so each distinct word
    is encoded once and its ids remembered, by a 64-bit hash."""
    known = _word_ids(model)
    hashes, first, _ = word_hashes(column, VISIBLE)
    distinct, example, number = np.unique(hashes, return_index=True, return_inverse=True)
    if len(known.hashes) + len(distinct) > KNOWN_WORDS:
        known.forget()
    new = ~np.isin(distinct, known.hashes, assume_unique=True)
    if new.any():
        data, offsets = text_bytes(column)
        begins, ends = _word_places(data, offsets)
        text = data.tobytes()
        known.learn(distinct[new], [text[a:b].decode() for a, b in zip(begins[example[new]], ends[example[new]])])
    place = np.searchsorted(known.hashes, distinct)[number]
    lengths = known.lengths[place]
    return spread(known.ids, known.begins[place], lengths), np.append(0, np.cumsum(lengths))[first]


def _writer(model: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, encoded, held = [], [], 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            row = {"part": part, "chunk": chunk, "start": start, "n_ids": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(x) // 4 for x in encoded], "blocks": pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema=_CHUNK_SCHEMA)

        for batch in small_batches(batches, "text", 1 << 21):
            ids, first = encode_texts(model, batch.column(1))
            ids = ids.tobytes()
            for doc_id, a, b in zip(batch.column(0).to_pylist(), (4 * first).tolist(), (4 * first[1:]).tolist()):
                doc_ids.append(doc_id)
                encoded.append(ids[a:b] + end)
                held += (b - a) // 4 + 1
                if held >= CHUNK:
                    yield flush()
                    chunk, start, doc_ids, encoded, held = chunk + 1, start + held, [], [], 0
        if doc_ids:
            yield flush()
    return write


_CHUNK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.list_(pa.binary())))])


def write_tokens(docs: DataFrame, path: str, model_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode all texts and write them to a new token table at ``path``.

    Ids must be whole numbers; rows without one come first, and repeated rows
    are written as often as they stand.  A null text counts as empty: its
    document has the end id only.  An empty table writes an empty one."""
    with open(model_path, encoding="utf-8") as file:
        model = file.read()
    docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id") \
        .mapInArrow(_writer(model, end_id), CHUNKS).write.parquet(path)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            doc_ids, lengths, blocks, start = (batch.column(i)[row].as_py() for i in range(4))
            ids, ends = unpack(blocks), np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths, pa.int64()),
                 pa.array([ids[end - n:end].tobytes() for n, end in zip(lengths, ends)], pa.binary())],
                ["doc_id", "start", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each document in a token table: how many ids
    stand before it, and its own as little-endian 32-bit numbers."""
    table = spark.read.schema(CHUNKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each task that wrote the table
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return table.join(F.broadcast(parts), "part") \
        .select("doc_ids", "lengths", "blocks", F.col("before") + F.col("start")) \
        .mapInArrow(_reader, "doc_id long, start long, ids binary")


def document_token_store(spark: SparkSession, tables_dir: str, tokenizers: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Write all documents as token ids, read them back and describe each
    document's ids.  ``tokenizers`` is the folder of tokenizer files, by
    default that of the environment variable ``TOKENIZER_DIR``."""
    path = path or new_run_folder(spark, "token-store")
    write_tokens(documents(spark, tables_dir), path,
                 os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
