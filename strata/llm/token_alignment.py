"""Alignment of two tokenizers over the same texts, by sparse matrix products.

Both tokenizers cut a text into pieces of its bytes.  Which token covers which
byte is a sparse 0/1 matrix for each, held as rows of column numbers (CSR).  The
product of one with the other's transpose links tokens that overlap and tells
by how many bytes.  Where tokens of both end together, the text can be cut
into groups; the product of the two token-group matrices links the tokens that
share a group.

Over a corpus, the number of times two vocabulary entries end together tells
which entries correspond.  One of such a pair is always a suffix of the other,
so there are at most as many pairs as the entries have bytes, whatever the size
of the corpus, and their counts fit into every task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, saved, text_of
from .words import small_batches, spread

# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH = 1 << 17  # bytes of text aligned at a time

ALIGNED = "id long, n_a long, n_b long, n_groups long, groups string, links binary"
LINKS = "id long, a_place long, b_place long, weight long"

Matrix = tuple[np.ndarray, np.ndarray]  # where each row begins, and one end; column numbers


def product(left: Matrix, right: Matrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multiply two 0/1 matrices: row, column and value of all entries that are
    not zero.

    Row by row (Gustavson): a row of the result adds up the rows of ``right``
    that the row of ``left`` names.  Columns must ascend within those."""
    begins, columns = left
    times = np.diff(right[0])[columns]
    row = np.repeat(np.repeat(np.arange(len(begins) - 1), np.diff(begins)), times)
    column = spread(right[1], right[0][columns], times)
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1]))[:len(row)])
    return row[new], column[new], np.diff(np.append(new, len(row)))


def transposed(begins: np.ndarray) -> Matrix:
    """The transpose of a matrix whose rows cover the columns one after another."""
    return np.arange(begins[-1] + 1), np.repeat(np.arange(len(begins) - 1), np.diff(begins))


def tiling(begins: np.ndarray) -> Matrix:
    """A matrix whose rows cover the columns one after another."""
    return begins, np.arange(begins[-1])


class Pieces:
    """Byte strings in one array, by number."""

    def __init__(self, pieces: list[bytes]):
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.length = np.array([len(piece) for piece in pieces], np.int64)
        self.begin = np.cumsum(self.length) - self.length

    def join(self, numbers: np.ndarray) -> np.ndarray:
        return spread(self.data, self.begin[numbers], self.length[numbers])


NUMBERS = Pieces([b"%d," % number for number in range(1 << 16)])


def byte_level_vocabulary(model: str) -> dict[bytes, int]:
    """Entries of a byte-level tokenizer, without added tokens.

    In its file, bytes that print stand for themselves and the others for the
    characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*shown}))}
    parsed = json.loads(model)
    added = {token["content"] for token in parsed["added_tokens"]}
    return {bytes(byte[c] for c in entry): i for entry, i in parsed["model"]["vocab"].items() if entry not in added}


class Encoders:
    """Encode texts with both tokenizers: token ids, and the bytes of each id."""

    def __init__(self, model_a: str, model_b: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        vocabulary = byte_level_vocabulary(model_a)
        names = {i: entry for entry, i in vocabulary.items()}
        self.model_a, self.whole = model_a, None
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model_b)
        self.pieces_a = Pieces([names.get(i, b"") for i in range(max(names) + 1)])
        self.pieces_b = Pieces([bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else
                                self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))])

    def encode_a(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # blanks by the million are too many for its splitter
            if self.whole is None:
                os.environ["TOKENIZERS_PARALLELISM"] = "false"
                from tokenizers import Tokenizer
                self.whole = Tokenizer.from_str(self.model_a)
                self.whole.encode_special_tokens = True
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.int64)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text, none where a tokenizer changes its bytes."""
        a = [self.encode_a(f" {text}") for text in texts]
        b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        joined = [_split(pieces.join(np.concatenate(ids)).tobytes(), [pieces.length[i].sum() for i in ids])
                  for pieces, ids in ((self.pieces_a, a), (self.pieces_b, b))]
        none = np.zeros(0, np.int64)
        for i, text in enumerate(texts):
            if not text or not joined[0][i] == joined[1][i] == f" {text}".encode():
                a[i] = b[i] = none
        return a, b


def _split(data: bytes, sizes: list[int]) -> list[bytes]:
    ends = np.cumsum(sizes).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _encoders(model_a: str, model_b: bytes) -> Encoders:
    return Encoders(model_a, model_b)


class Alignment:
    """Tokens of some texts by both tokenizers, and how they lie to each other.

    Places of tokens, bytes and groups run on over all texts."""

    def __init__(self, encoders: Encoders, texts: list[str]):
        a, b = encoders.encode(texts)
        self.n_a, self.n_b = (np.array([len(ids) for ids in side]) for side in (a, b))
        self.a, self.b = np.concatenate(a), np.concatenate(b)
        self.bytes_a = np.append(0, np.cumsum(encoders.pieces_a.length[self.a]))
        self.bytes_b = np.append(0, np.cumsum(encoders.pieces_b.length[self.b]))

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of tokens that share bytes, and how many."""
        return product(tiling(self.bytes_a), transposed(self.bytes_b))

    def ending_together(self) -> tuple[np.ndarray, np.ndarray]:
        a, b, _ = self.overlaps()
        together = self.bytes_a[a + 1] == self.bytes_b[b + 1]
        return a[together], b[together]

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each group begins among the tokens of either side."""
        a, b = self.ending_together()
        return np.append(0, a + 1), np.append(0, b + 1)

    def group_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of tokens that share a group."""
        a, b = self.groups()
        return product(transposed(a), tiling(b))


def groups_text(aligned: Alignment, begins_a: np.ndarray, begins_b: np.ndarray) -> np.ndarray:
    """All groups as ``a1,a2|b1;a3|b2,b3;`` in one array of bytes, and the size of each."""
    sizes_a, sizes_b = np.diff(begins_a), np.diff(begins_b)
    ids = np.zeros(len(aligned.a) + len(aligned.b), np.int64)
    ids[np.arange(len(aligned.a)) + np.repeat(begins_b[:-1], sizes_a)] = aligned.a
    ids[np.arange(len(aligned.b)) + np.repeat(begins_a[1:], sizes_b)] = aligned.b
    data = NUMBERS.join(ids)
    ends = np.append(0, np.cumsum(NUMBERS.length[ids]))
    data[ends[begins_a[1:] + begins_b[:-1]] - 1] = ord("|")
    data[ends[begins_a[1:] + begins_b[1:]] - 1] = ord(";")
    return data, np.diff(ends[begins_a + begins_b])


def _align(model_a: str, model_b: bytes, digest: bool):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(model_a, model_b)
        for batch in small_batches(batches, "text", BATCH):
            aligned = Alignment(encoders, batch.column(1).to_pylist())
            begins_a, begins_b = aligned.groups()
            data, sizes = groups_text(aligned, begins_a, begins_b)
            last_a, last_b = aligned.a[begins_a[1:] - 1], aligned.b[begins_b[1:] - 1]
            links = (last_a << 16 | last_b).astype("<u4")
            edges = np.searchsorted(begins_a, np.append(0, np.cumsum(aligned.n_a)))
            ends = np.append(0, np.cumsum(sizes))[edges]
            data = data.tobytes()
            texts = [data[a:max(a, b - 1)] for a, b in zip(ends, ends[1:])]
            if digest:
                texts = [text and hashlib.sha256(text).hexdigest().encode() for text in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(aligned.n_a), pa.array(aligned.n_b), pa.array(np.diff(edges)),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array([links[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
            ], ["id", "n_a", "n_b", "n_groups", "groups", "links"])
    return align


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task has each pair of entries."""
    pairs, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        own, times = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
        pairs, number = np.unique(np.concatenate([pairs, own]), return_inverse=True)
        counts = np.bincount(number, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])


def _models(path_a: str, path_b: str) -> tuple[str, bytes]:
    with open(path_a, encoding="utf-8") as a, open(path_b, "rb") as b:
        return a.read(), b.read()


def token_links(docs: DataFrame, path_a: str, path_b: str, by: str = "overlap", id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Linked tokens of each text: ``id, a_place, b_place, weight``, with places
    from 0 within the text.

    ``by`` is ``"overlap"`` (weight: bytes in common) or ``"group"`` (weight 1).
    Texts and tokenizers are treated as in :func:`align_tokens`."""
    models = _models(path_a, path_b)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH):
            aligned = Alignment(_encoders(*models), batch.column(1).to_pylist())
            a, b, weight = aligned.overlaps() if by == "overlap" else aligned.group_links()
            text = np.searchsorted(np.cumsum(aligned.n_a), a, "right")
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), pa.array(a - (np.cumsum(aligned.n_a) - aligned.n_a)[text]),
                pa.array(b - (np.cumsum(aligned.n_b) - aligned.n_b)[text]), pa.array(weight)],
                ["id", "a_place", "b_place", "weight"])
    return docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text")) \
        .mapInArrow(links, LINKS).withColumnRenamed("id", id_col)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id, n_a, n_b, n_groups, groups, n_links,
    n_best, count_sum``.

    ``path_a`` is a byte-level tokenizer (.json) of up to 65,536 entries that gets
    a blank before each text, and ``path_b`` a SentencePiece model (.model) of as
    many that adds one itself.  Special tokens aren't added, and their names in a text
    are plain text.  ``groups`` has the ids between places where both end a
    token, as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` only the SHA-256 of
    that, for it is longer than the text.  Links are pairs of tokens that end
    together; the count of a link is how often its two ids are linked in all of
    ``docs``.  ``n_best`` is the links whose count no other partner of their
    second id exceeds, ``count_sum`` the sum of counts over links.

    A text that is null or empty, or whose bytes a tokenizer changes, has no
    tokens: all its figures are 0 and ``groups`` is empty.  Rows may repeat or
    lack an id, other columns are ignored, and an empty table gives an empty
    result.  A text is never cut: the longest must fit into a task."""
    models = _models(path_a, path_b)
    aligned = saved(docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
                    .mapInArrow(_align(*models, digest), ALIGNED), "aligned-tokens")
    # as many rows as pairs of entries, see above
    counts = aligned.select("links").mapInArrow(_count_links, "pair long, n long") \
        .groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair")
    best = counts["n"] == counts.groupby(counts["pair"] & 0xFFFF)["n"].transform("max")
    known = docs.sparkSession.sparkContext.broadcast(
        (counts["pair"].to_numpy(np.uint32), counts["n"].to_numpy(np.int64), best.to_numpy(bool)))

    @F.pandas_udf("n_best long, count_sum long")
    def score(links: pd.Series) -> pd.DataFrame:
        pairs, times, is_best = known.value
        places = [np.searchsorted(pairs, np.frombuffer(own, "<u4")) for own in links]
        return pd.DataFrame({"n_best": [int(is_best[place].sum()) for place in places],
                             "count_sum": [int(times[place].sum()) for place in places]})

    return aligned.withColumn("score", score("links")).select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "groups",
        (F.octet_length("links") / 4).cast("long").alias("n_links"), "score.n_best", "score.count_sum")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every document, with
    a digest of the groups.  ``tokenizers`` is the folder of tokenizer files, by
    default that of the environment variable ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"), digest=True).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
