"""Fast hashing of all words of a column of texts with NumPy.

Texts arrive as Arrow batches.  Their bytes are hashed in one go: the hash of a
word is a polynomial over its bytes, cut out of a running sum, so no Python
object is made per word.  Hashes are 64 bits wide and the same on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18  # bytes hashed at a time, or more if a word is longer


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    powers = np.full(size, base, np.uint64)
    inverses = np.full(size, inverse, np.uint64)
    powers[0] = inverses[0] = 1
    return np.cumprod(powers), np.cumprod(inverses)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


POWERS, INVERSES = _tables(PIECE + 1)


def _kind(between: str) -> bytes:
    """What each byte counts as: small letters for capitals A to Z, 0 for the
    characters that stand between words."""
    small = [ord(chr(b).lower()) if b < 128 else b for b in range(256)]
    small[0] = 255  # stands in no UTF-8 text
    return bytes(0 if chr(b) in between else small[b] for b in range(256))


#: Words of letters, digits and everything beyond ASCII.
ALPHANUMERIC = _kind("".join(chr(b) for b in range(128) if not chr(b).isalnum()))
#: Words of everything but blanks and line ends.
VISIBLE = _kind(" \t\n\x0b\x0c\r")


def small_batches(batches: Iterable[pa.RecordBatch], text: str, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text at most."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(size)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def spread(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these beginnings and lengths, joined."""
    ends = np.cumsum(lengths)
    return values[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins and ends."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _piece_end(data: np.ndarray, offsets: np.ndarray, at: int, kind: bytes) -> int:
    """Where a piece from ``at`` on ends: at the last end of a text or of a gap
    within :data:`PIECE` bytes, or else at the end of its only word."""
    gaps = np.frombuffer(kind, np.uint8) == 0
    end = at + PIECE
    if end >= len(data):
        return len(data)
    following = np.searchsorted(offsets, end, "right")
    found = np.flatnonzero(gaps[data[at:end]])
    last = max(int(offsets[following - 1]), at + int(found[-1]) + 1 if len(found) else at)
    if last > at:
        return last
    stop = int(offsets[following])
    while end < stop:
        found = np.flatnonzero(gaps[data[end:min(end + PIECE, stop)]])
        if len(found):
            return end + int(found[0])
        end += PIECE
    return stop


def word_hashes(column: pa.Array, kind: bytes = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words, capital A to Z read as small; where each text's
    words begin (one more entry than texts); and each word's last two bytes."""
    data, offsets = text_bytes(column)
    hashes, begins, tails, at = [], [], [], 0
    while at < len(data):
        piece = np.frombuffer(data[at:_piece_end(data, offsets, at, kind)].tobytes().translate(kind), np.uint8)
        inside = piece != 0
        powers, inverses = (POWERS, INVERSES) if len(piece) <= PIECE else _tables(len(piece) + 1)
        first = np.zeros(len(piece) + 1, bool)
        first[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(piece))] - at] = True
        start = inside.copy()
        start[1:] &= ~inside[:-1] | first[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:-1]
        start, end = np.flatnonzero(start), np.flatnonzero(last)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * powers[:len(piece)], out=total[1:])
        hashes.append(mix((total[end + 1] - total[start]) * inverses[start]))
        begins.append(start + at)
        tails.append(piece[np.maximum(end - 1, start)].astype(np.uint16) << 8 | piece[end])
        at += len(piece)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.uint16)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets), np.concatenate(tails)
