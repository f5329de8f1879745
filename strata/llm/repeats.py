"""Removal of repeated passages, by a distributed merge sort of suffixes.

A passage is a string of 50 bytes.  Of the 27 strings of 24 bytes inside it,
the one with the least hash (the leftmost of equals) is its anchor, so equal
passages have equal anchors and one suffix for each anchor stands for all
passages around it: about one for every 14 bytes of text.

Documents are packed into runs of a few megabytes.  Anchors that only one
document has are found by their hashes first.  Every run sorts the suffixes of
its other anchors and sends them front-coded, each as what it adds to the one
before.  Where runs meet, a loser tree merges them.  It knows how many bytes
each suffix shares with the last one taken and looks only at what follows, so
no known prefix is compared again.  Neighbours in the merged order share their
anchor, and among them the smallest document of each passage is found.

A run sends each distinct suffix once, however many of its documents have it.
Rows exchanged are runs times buckets: for very large corpora choose larger
ones of both (``run_bytes``, ``bucket_bytes``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, saved, text_of
from .words import mix, small_batches, text_bytes

PASSAGE = 50                      # bytes of a passage
GRAM = 24                         # bytes of an anchor
LEFT = PASSAGE - GRAM             # bytes that a passage can have before its anchor
WIDTH = PASSAGE + LEFT + 2        # a suffix, what stands before it (backwards), and two lengths
PIECE = 1 << 17                   # bytes hashed at a time
LAST = np.iinfo(np.int64).max     # stands for a missing id

RUNS = "run long, ids array<long>, ends array<long>, data binary"
KEYS = "bucket int, run long, keys binary, several binary"
SHARED = "bucket int, run long, shared binary"
SUFFIXES = "bucket int, run long, common binary, rest binary, counts binary, starts binary, ids binary"
SPANS = "run long, starts binary, lengths binary"
KEPT = "id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"


def anchor_offsets(data: np.ndarray) -> np.ndarray:
    """For each passage of ``data``, how far into it its anchor begins."""
    least, size = data.astype(np.uint32) + np.uint32(1), 1
    while size < GRAM:
        step = min(size, GRAM - size)
        least = least[:-step] * np.uint32(0x85EBCA6B) + (least[step:] ^ (least[step:] >> np.uint32(15)))
        size += step
    least ^= least >> np.uint32(16)
    least *= np.uint32(0x7FEB352D)
    offset, size = np.zeros(len(least), np.uint8), 1
    while size < LEFT + 1:
        step = min(size, LEFT + 1 - size)
        offset = np.where(least[step:] < least[:-step], offset[step:] + np.uint8(step), offset[:-step])
        least = np.minimum(least[step:], least[:-step])
        size += step
    return offset


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring passages with one anchor, over texts that end
    at ``ends``: the first passage, the number of passages, the bytes before
    the anchor, and the text of each."""
    if len(data) < PASSAGE:
        return (np.zeros(0, np.int64),) * 4
    offsets = np.concatenate([anchor_offsets(data[at:at + PIECE + PASSAGE - 1])
                              for at in range(0, len(data) - PASSAGE + 1, PIECE)])
    first = np.ones(len(offsets) + 1, bool)
    first[1:-1] = offsets[1:] + np.uint8(1) != offsets[:-1]
    begins = np.concatenate([[0], ends[:-1]])
    for edge in (begins, np.maximum(begins, ends - PASSAGE + 1)):  # a text begins, its last passage is over
        first[edge[edge < len(offsets)]] = True
    edges = np.flatnonzero(first)
    start, count = edges[:-1], np.diff(edges)
    text = np.searchsorted(ends, start, "right")
    whole = start + PASSAGE <= ends[text]
    start, count, text = start[whole], count[whole], text[whole]
    return start, count, offsets[start].astype(np.int64), text


def anchor_keys(data: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each anchor."""
    grams = np.lib.stride_tricks.sliding_window_view(data, GRAM)[anchor].view(np.uint64) if len(anchor) else \
        np.zeros((0, 3), np.uint64)
    return mix(grams[:, 0] + mix(grams[:, 1] + mix(grams[:, 2] + np.uint64(1))))


def suffix_rows(data: np.ndarray, start: np.ndarray, count: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A row of :data:`WIDTH` bytes for each stretch: the suffix from its anchor
    on, the bytes before it from right to left, both filled up with zeros, the
    number of bytes before it and the number of passages."""
    padded = np.concatenate([np.zeros(LEFT, np.uint8), data, np.zeros(PASSAGE, np.uint8)])
    anchor = start + before + LEFT
    rows = np.zeros((len(start), WIDTH), np.uint8)
    rows[:, :PASSAGE] = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE)[anchor]
    rows[:, :PASSAGE][np.arange(PASSAGE) >= (PASSAGE - 1 + count - before)[:, None]] = 0
    rows[:, PASSAGE:-2] = np.lib.stride_tricks.sliding_window_view(padded, LEFT)[anchor - LEFT][:, ::-1]
    rows[:, PASSAGE:-2][np.arange(LEFT) >= before[:, None]] = 0
    rows[:, -2], rows[:, -1] = before, count
    return rows


def passages_of(row: bytes) -> list[bytes]:
    """The passages that a row of :func:`suffix_rows` stands for, in order."""
    before, count = row[-2], row[-1]
    text = row[PASSAGE:PASSAGE + before][::-1] + row[:PASSAGE - 1 + count - before]
    return [text[at:at + PASSAGE] for at in range(count)]


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of rows with a loser tree.

    A run is its rows and how many bytes each shares with the one before.
    Yields the run and place of each row in order, and how many bytes it shares
    with the row yielded before."""
    leaves = 1 << (len(runs) - 1).bit_length()
    places = [0] * leaves
    heads = [run[0][0] for run in runs] + [b""] * (leaves - len(runs))
    common = [0] * len(runs) + [-1] * (leaves - len(runs))  # with the last row taken; -1: run is over

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser of two runs that share equally much with the last row."""
        at = common[one]
        if at < 0:
            return one, other
        a, b = heads[one], heads[other]
        if a[at:] == b[at:]:
            common[other] = WIDTH
            return one, other
        while a[at:at + 8] == b[at:at + 8]:
            at += 8
        while a[at] == b[at]:
            at += 1
        if a[at] > b[at]:
            one, other = other, one
        common[other] = at
        return one, other

    winners, losers = [0] * leaves + list(range(leaves)), [0] * leaves
    for node in range(leaves - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        if common[one] == common[other]:
            one, other = play(one, other)
        elif common[one] < common[other]:
            one, other = other, one
        winners[node], losers[node] = one, other
    best = winners[1]
    while common[best] >= 0:
        place = places[best]
        yield best, place, common[best]
        rows, shared = runs[best]
        place += 1
        if place < len(rows):
            places[best], heads[best], common[best] = place, rows[place], shared[place]
        else:
            common[best] = -1
        node = (leaves + best) >> 1
        while node:
            other = losers[node]
            if common[other] > common[best]:
                losers[node], best = best, other
            elif common[other] == common[best]:
                best, losers[node] = play(best, other)
            node >>= 1


def smallest_ids(rows: list[bytes], ids: list[int]) -> dict[bytes, list[tuple[int, int, int]]]:
    """The smallest id that has each passage of ``rows``, which have one anchor:
    for each distinct row its pieces, as first passage, number of passages and id."""
    if rows.count(rows[0]) == len(rows):
        return {rows[0]: [(0, rows[0][-1], min(ids))]}
    passages = {row: passages_of(row) for row in set(rows)}
    smallest: dict[bytes, int] = {}
    for row, one in zip(rows, ids):
        for passage in passages[row]:
            if smallest.setdefault(passage, one) > one:
                smallest[passage] = one
    pieces = {}
    for row, own in passages.items():
        found = [smallest[passage] for passage in own]
        edges = [0, *(at for at in range(1, len(found)) if found[at] != found[at - 1]), len(found)]
        pieces[row] = [(a, b - a, found[a]) for a, b in zip(edges, edges[1:])]
    return pieces


def _packed(limit: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in small_batches(batches, "text", limit):
            held.append(batch)
            size += batch.column(1).nbytes
            if size >= limit:
                yield _run_row(run, held)
                run, held, size = run + 1, [], 0
        if held:
            yield _run_row(run, held)
    return pack


def _run_row(run: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    parts = [text_bytes(batch.column(1)) for batch in batches]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    data = zstandard.ZstdCompressor(level=1).compress(np.concatenate([data for data, _ in parts]).tobytes())
    ids = [i for batch in batches for i in batch.column(0).to_pylist()]
    return pa.RecordBatch.from_pylist([{"run": run, "ids": ids, "ends": np.cumsum(sizes), "data": data}], pa.schema([
        ("run", pa.int64()), ("ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.large_binary())]))


def _texts(table: pa.Table | pa.RecordBatch, row: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a run, where each text ends, and the ids (missing ones last)."""
    ends, ids = table["ends"][row].values, table["ids"][row].values
    data = zstandard.ZstdDecompressor().decompress(table["data"][row].as_py())
    return np.frombuffer(data, np.uint8), ends.to_numpy(), pc.fill_null(ids, int(LAST)).to_numpy()


def _distinct_keys(data: np.ndarray, anchor: np.ndarray, bits: int):
    """Sorted distinct keys, the key number of each anchor, and where buckets begin."""
    keys, number = np.unique(anchor_keys(data, anchor), return_inverse=True)
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2 ** bits + 1, dtype=np.uint64))
    return keys, number, edges


def _batch(rows: list[tuple], schema: str) -> pa.Table:
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.table([pa.array(column, kinds[part.split()[1]]) for part, column in
                     zip(schema.split(", "), zip(*rows) if rows else [[]] * len(names))], names)


def _list_keys(bits: int):
    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, run in enumerate(batch["run"].to_pylist()):
                data, ends, ids = _texts(batch, row)
                start, _, before, text = stretches(data, ends)
                keys, number, edges = _distinct_keys(data, start + before, bits)
                least, most = np.full(len(keys), LAST), np.full(len(keys), -LAST)
                np.minimum.at(least, number, ids[text])
                np.maximum.at(most, number, ids[text])
                short = (keys >> np.uint64(32 - bits)).astype(np.uint32)  # what follows the bits of the bucket
                yield from _batch([(k, run, short[a:b].tobytes(), np.packbits(least[a:b] < most[a:b]).tobytes())
                                   for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a], KEYS).to_batches()
    return list_keys


def _find_shared(table: pa.Table) -> pa.Table:
    """Which keys of each run belong to several documents."""
    keys = [np.frombuffer(x.as_py(), np.uint32) for x in table["keys"]]
    several = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(k)) for x, k in zip(table["several"], keys)]
    _, number, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    known = np.bincount(number, np.concatenate(several)) > 0
    shared = np.split((known | (times > 1))[number], np.cumsum([len(k) for k in keys])[:-1])
    return _batch([(bucket, run, np.packbits(x).tobytes()) for bucket, run, x in
                   zip(table["bucket"].to_pylist(), table["run"].to_pylist(), shared)], SHARED)


def _sort_suffixes(bits: int):
    def sort_suffixes(run: pa.Table, flags: pa.Table) -> pa.Table:
        """The front-coded sorted suffixes of a run, for each bucket."""
        if not len(run):
            return _batch([], SUFFIXES)
        data, ends, ids = _texts(run)
        start, count, before, text = stretches(data, ends)
        keys, number, edges = _distinct_keys(data, start + before, bits)
        wanted = np.zeros(len(keys), bool)
        for bucket, flag in zip(flags["bucket"].to_pylist(), flags["shared"]):
            a, b = edges[bucket], edges[bucket + 1]
            wanted[a:b] = np.unpackbits(np.frombuffer(flag.as_py(), np.uint8), count=b - a)
        chosen = np.flatnonzero(wanted[number])
        bucket = np.searchsorted(edges, number[chosen], "right") - 1
        chosen = chosen[np.argsort(bucket, kind="stable")]
        cuts = np.searchsorted(np.sort(bucket), np.arange(2 ** bits + 1))
        sent = []
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                own = chosen[a:b]
                rows = suffix_rows(data, start[own], count[own], before[own])
                order = np.argsort(rows.view(f"S{WIDTH}").ravel(), kind="stable")
                rows, own = rows[order], own[order]
                differ = rows[1:] != rows[:-1]
                new = np.append(True, differ.any(axis=1))
                common = np.append(0, differ.argmax(axis=1))[new].astype(np.uint8)
                rows = rows[new]
                sent.append((k, run["run"][0].as_py(), common.tobytes(),
                             zstandard.compress(rows[np.arange(WIDTH) >= common[:, None]].tobytes(), 1),
                             np.diff(np.append(np.flatnonzero(new), len(own))).astype(np.int32).tobytes(),
                             start[own].tobytes(), ids[text[own]].tobytes()))
        return _batch(sent, SUFFIXES)
    return sort_suffixes


def _merge(table: pa.Table) -> pa.Table:
    """What each run has to remove: passages that a smaller document has."""
    runs, counts, ids, least = [], [], [], []
    for i in range(len(table)):
        common, rest = list(table["common"][i].as_py()), zstandard.decompress(table["rest"][i].as_py())
        rows, row, at = [], b"", 0
        for shared in common:
            row = row[:shared] + rest[at:at + WIDTH - shared]
            at += WIDTH - shared
            rows.append(row)
        runs.append((rows, common))
        counts.append(np.frombuffer(table["counts"][i].as_py(), np.int32))
        ids.append(np.frombuffer(table["ids"][i].as_py(), np.int64))
        least.append(np.minimum.reduceat(ids[-1], np.cumsum(counts[-1]) - counts[-1]).tolist())
    # of each run: place of the row, first passage, number of passages, smallest document
    found: list[list[tuple[int, int, int, int]]] = [[] for _ in runs]

    def settle(group: list[tuple[int, int]]) -> None:
        rows = [runs[run][0][place] for run, place in group]
        pieces = smallest_ids(rows, [least[run][place] for run, place in group])
        for (run, place), row in zip(group, rows):
            found[run] += [(place, *piece) for piece in pieces[row]]

    group: list[tuple[int, int]] = []
    for run, place, common in merge_runs(runs):
        if common < GRAM and group:
            settle(group)
            group = []
        group.append((run, place))
    settle(group)
    removed = []
    for i, pieces in enumerate(found):
        place, first, passages, smallest = np.array(pieces, np.int64).T
        times, begins = counts[i][place], (np.cumsum(counts[i]) - counts[i])[place]
        piece = np.repeat(np.arange(len(place)), times)
        entry = begins[piece] + np.arange(len(piece)) - (np.cumsum(times) - times)[piece]
        later = ids[i][entry] > smallest[piece]
        start = np.frombuffer(table["starts"][i].as_py(), np.int64)[entry] + first[piece]
        removed.append((table["run"][i].as_py(), start[later].tobytes(),
                        (passages[piece][later] + PASSAGE - 1).astype(np.uint8).tobytes()))
    return _batch(removed, SPANS)


def _cut(run: pa.Table, spans: pa.Table) -> pa.Table:
    """The texts of a run without the bytes that ``spans`` cover."""
    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct(
        [("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary())])
    if not len(run):
        return schema.empty_table()
    data, ends, _ = _texts(run)
    depth = np.zeros(len(data) + 1, np.int32)
    for starts, lengths in zip(spans["starts"], spans["lengths"]):
        starts = np.frombuffer(starts.as_py(), np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + np.frombuffer(lengths.as_py(), np.uint8), -1)
    gone = np.cumsum(depth[:-1]) > 0
    begins = np.concatenate([[0], ends[:-1]])
    first, last = gone.copy(), gone.copy()
    first[1:] &= ~gone[:-1]
    last[:-1] &= ~gone[1:]
    first[begins[begins < ends]] = gone[begins[begins < ends]]
    last[ends[begins < ends] - 1] = gone[ends[begins < ends] - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    inner = np.searchsorted(first, np.append(begins, len(data)))
    pairs = pa.StructArray.from_arrays(
        [pa.array(first - begins[np.searchsorted(ends, first, "right")]), pa.array(last - first + 1)], ["start", "length"])
    kept = np.concatenate([[0], np.cumsum(~gone)])[np.append(begins, len(data))]
    return pa.table([run["ids"][0].values, pa.array(ends - begins), pa.ListArray.from_arrays(inner.astype(np.int32), pairs),
                     pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(kept.astype(np.int64)),
                                                                         pa.py_buffer(data[~gone])]).cast(pa.binary())],
                    schema=schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_bytes: int = 1 << 23,
                   bucket_bytes: int = 1 << 24) -> DataFrame:
    """One row per row of ``docs``: ``id, n_bytes, spans, kept``.

    Every byte goes that is covered by a 50-byte string which also starts in a
    document with a smaller id.  ``spans`` are the maximal removed runs (start
    and length in bytes) and ``kept`` the remaining bytes, joined.  Texts are
    compared as UTF-8 bytes and as given, not as left after removal.

    Ids are whole numbers; rows without one count as later than all others.
    Rows that share an id don't repeat each other.  A null text counts as
    empty, other columns are ignored, and an empty table gives an empty
    result.  A text is never cut: the longest must fit into a task several
    times over."""
    runs = saved(docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
                 .mapInArrow(_packed(run_bytes), RUNS), "text-runs")
    total = runs.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    bits = max(4, (total // bucket_bytes).bit_length())
    shared = runs.mapInArrow(_list_keys(bits), KEYS).groupBy("bucket").applyInArrow(_find_shared, SHARED)
    suffixes = runs.groupBy("run").cogroup(shared.groupBy("run")).applyInArrow(_sort_suffixes(bits), SUFFIXES)
    spans = suffixes.groupBy("bucket").applyInArrow(_merge, SPANS)
    return runs.groupBy("run").cogroup(spans.groupBy("run")).applyInArrow(_cut, KEPT) \
        .withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest
    of what is left."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
