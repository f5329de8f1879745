"""Benchmark decontamination by latent semantic retrieval.

Documents and benchmark items are cut into overlapping passages.  A passage is
a TF-IDF vector over the words of the benchmark (no other word can make it
resemble an item), projected on the leading right singular vectors of all such
vectors.  These come from a randomised SVD: one pass over all documents counts how
many passages hold each two words, and random directions are multiplied by these
counts, in Spark, until they settle.  Passages that
point the same way as one of an item's are candidates; a candidate is a leak if
it holds most of the item's words in the same order, or half of them and the
item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .class_lm import look_up
from .tables import documents, saved, text_of
from .words import mix, small_batches, word_hashes

STEP = 8                 # a passage starts every so many words, fewer for short items
STEPS = 4                # and is so many steps long
AROUND = 8               # steps on either side in which repeated passages must agree
DIRECTIONS = 128
NEAR = 2                 # words on either side that tell one place of a word from another
REGISTERS = 64           # of the sketch that counts a word's distinct places, within about 13 %
COUNTED = 1 << 23        # words after which counts are passed on, before one can exceed 32 bits
PART = 1 << 16           # cells whose counts are passed on together
CELL = np.dtype([("at", np.uint16), ("rank", np.uint8), ("n", np.int32)])  # a cell's place in its part, and what is counted
ROWS = 512               # terms whose products are sent to the driver together
ITEMS = 500              # benchmark items that are searched for at once
ANSWER = 5               # last words of an item that count as its answer
ALONG = 0.4              # how far a passage must point an item's way, against the item itself
SHARED = 0.4             # share of a passage's words that an item must have
RARE = 0.15              # share of a passage that must be words from the rarer halves of items
BATCH = 1 << 19
MANY = 4096              # passages of a batch from which on it pays to leave out repeated ones


@dataclass
class Passages:
    """Passages of a column of texts: in which text each is, its first word
    (counted over all texts) and its vector along the directions."""
    owner: np.ndarray
    start: np.ndarray
    vectors: np.ndarray
    first_step: np.ndarray
    inside: np.ndarray   # whether the k-th step of a passage belongs to its text


def telling(begins: np.ndarray, term: np.ndarray, directions: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """The terms whose row in ``directions`` isn't zero, and the step of each."""
    at = np.flatnonzero(directions.any(1)[term])
    steps = -(-np.diff(begins) // step)
    owner = np.repeat(np.arange(len(steps)), np.diff(begins))[at]
    return term[at], (np.cumsum(steps) - steps)[owner] + (at - begins[owner]) // step


def project(begins: np.ndarray, term: np.ndarray, directions: np.ndarray, size: int = STEP, count: int = STEPS,
            rare: np.ndarray | None = None) -> Passages:
    """Cut texts into passages and project them.  ``term`` numbers each word's
    row in ``directions``, whose last row is zero and stands for other words.  A
    passage is ``count`` steps of ``size`` words long.  With ``rare``, which marks
    terms, only passages with enough of those are made."""
    length = np.diff(begins)
    steps = -(-length // size)
    first_step = np.cumsum(steps) - steps
    owner = np.repeat(np.arange(len(length)), steps)
    place = np.arange(len(owner)) - first_step[owner]
    start = begins[owner] + place * size
    # A step at the end of its text begins a passage only if the text is short.
    passage = np.flatnonzero((place == 0) | (place + count <= steps[owner]))
    if rare is not None:
        before = np.append(0, np.cumsum(rare[term]))
        end = np.minimum(start[passage] + size * count, begins[owner[passage] + 1])
        passage = passage[before[end] - before[start[passage]] >= RARE * (end - start[passage])]
    used = np.zeros(len(owner) + count, bool)
    for k in range(count):
        used[passage + k] = True
    slot = np.cumsum(used) - 1
    sums = np.zeros((slot[-1] + 1, directions.shape[1]), directions.dtype)
    term, step = telling(begins, term, directions, size)
    term, step = term[used[step]], slot[step[used[step]]]
    again = np.zeros(len(step), np.int64)  # how many terms of its step stand before a term
    for k in range(1, size):
        again[k:] += step[k:] == step[:-k]
    for k in range(size):
        now = again == k
        sums[step[now]] += directions[term[now]]
    inside = place[passage][:, None] + np.arange(count) < steps[owner[passage]][:, None]
    vectors = np.zeros((len(passage), directions.shape[1]), directions.dtype)
    for k in range(count):
        vectors += sums[slot[passage + k]] * inside[:, k:k + 1]
    return Passages(owner[passage], start[passage], vectors, passage, inside)


def spread(begins: np.ndarray, term: np.ndarray, directions: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The passages' matrix, transposed, times itself times ``directions``,
    which already hold the words' ``weight``."""
    found = project(begins, term, directions)
    by_step = np.zeros((int((-(-np.diff(begins) // STEP)).sum()) + STEPS, directions.shape[1]))
    for k in range(STEPS):
        np.add.at(by_step, found.first_step[found.inside[:, k]] + k, found.vectors[found.inside[:, k]])
    term, step = telling(begins, term, directions)
    result = np.zeros(directions.shape)
    np.add.at(result, term, by_step[step])
    return result * weight[:, None]


def first_of_kind(words: np.ndarray, begins: np.ndarray, found: Passages, size: int, count: int) -> np.ndarray:
    """Which passages to look at: a text that repeats itself for long has many
    with the same words, also around them, and one of these is enough."""
    length = np.diff(begins)
    steps = -(-length // size)
    owner = np.repeat(np.arange(len(steps)), steps)
    start = begins[owner] + (np.arange(len(owner)) - (np.cumsum(steps) - steps)[owner]) * size
    place = (np.arange(len(words)) - np.repeat(begins[:-1], length)) % size
    step = np.add.reduceat(mix(words + place.astype(np.uint64)), start) if len(start) else words
    around = mix(owner.astype(np.uint64))
    for k in range(-AROUND, count + AROUND):
        here, there = (slice(max(0, -k), len(step) - max(0, k)), slice(max(0, k), len(step) - max(0, -k)))
        if abs(k) < len(step):
            around[here] += mix(step[there] + np.uint64(k + AROUND)) * (owner[here] == owner[there])
    return np.sort(np.unique(around[found.first_step], return_index=True)[1])


def passage_of(words: int) -> tuple[int, int]:
    """The step and number of steps of the passages that an item of so many
    words is compared by: no longer than the item, or the words around it in a
    document would hide it."""
    size = STEP
    while size > 1 and size * STEPS > words:
        size //= 2
    return size, min(STEPS, max(words, 1))


def in_order(item: list[int], words: list[int]) -> int:
    """The length of the longest common subsequence, one bit for each word of
    ``item``."""
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    everything = free = (1 << len(item)) - 1
    for word in words:
        taken = free & where.get(word, 0)
        free = (free + taken | free - taken) & everything
    return len(item) - free.bit_count()


@dataclass
class Benchmark:
    """Benchmark items as word hashes, with the terms they are made of."""
    ids: list
    texts: pa.Array
    words: np.ndarray = field(init=False)
    begins: np.ndarray = field(init=False)
    terms: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.words, self.begins, _ = word_hashes(self.texts)
        self.terms = np.unique(self.words)

    def term(self, words: np.ndarray) -> np.ndarray:
        at, there = look_up(words, self.terms)
        return np.where(there, at, len(self.terms))


def surroundings(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A hash of each word with its neighbours in the same text."""
    around = mix(words)
    for k in range(1, NEAR + 1):
        same = owner[k:] == owner[:-k]
        around[k:] += mix(words[:-k] + np.uint64(2 * k)) * same
        around[:-k] += mix(words[k:] + np.uint64(2 * k + 1)) * same
    return mix(around)


def distinct_places(used: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """HyperLogLog's estimates, from how many registers aren't empty and the sum of
    0.5 to the power of their ranks."""
    empty = REGISTERS - used
    estimate = 0.709 * REGISTERS ** 2 / (halves + empty)
    return np.where((estimate <= 2.5 * REGISTERS) & (empty > 0), REGISTERS * np.log(REGISTERS / np.maximum(empty, 1)), estimate)


def passages_with(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last passage that holds each word.  No two texts share a
    number."""
    length = np.diff(begins)
    steps = -(-length // STEP)
    owner = np.repeat(np.arange(len(length)), length)
    step = (np.arange(len(owner)) - begins[owner]) // STEP
    first = (np.cumsum(steps) - steps)[owner]
    return first + np.maximum(step - STEPS + 1, 0), first + np.minimum(step, np.maximum(steps - STEPS, 0)[owner])


def count_pairs(pairs: np.ndarray, begins: np.ndarray, term: np.ndarray, terms: int) -> None:
    """Add to ``pairs`` how often each two of the first ``terms`` terms stand in one
    passage, in either order.  Term ``b`` with ``a``, not above it, has the cell
    ``b * (b + 1) / 2 + a``."""
    first, last = passages_with(begins)
    known = np.flatnonzero(term < terms)
    term, first, last = term[known], first[known], last[known]
    np.add.at(pairs, term * (term + 3) // 2, (last - first + 1).astype(pairs.dtype))
    for apart in range(1, STEP * STEPS):
        shared = last[:-apart] - first[apart:] + 1
        at = np.flatnonzero(shared > 0)
        if not len(at):
            break
        one, other = term[at], term[at + apart]
        above = np.maximum(one, other)
        np.add.at(pairs, above * (above + 1) // 2 + np.minimum(one, other), (2 * shared[at]).astype(pairs.dtype))


def times_pairs(cells: np.ndarray, n: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """``directions`` times the symmetric matrix of these counts of pairs."""
    begins = np.arange(len(directions) + 1) * np.arange(1, len(directions) + 2) // 2
    above = np.searchsorted(begins, cells, "right") - 1
    below = cells - begins[above]
    result = np.zeros(directions.shape)
    for to, by in ((above, below), (below, above)):
        order = np.argsort(to, kind="stable")
        for at in range(0, len(order), 1 << 14):
            part = order[at:at + (1 << 14)]
            rows, starts = np.unique(to[part], return_index=True)
            result[rows] += np.add.reduceat(directions[by[part]] * (n[part, None] / 2), starts)
    return result


def _count_documents(benchmark: Benchmark):
    """Rows ``part, cells``: the number of documents with a term, and the
    registers of the sketch of its surroundings.  Cells after these count pairs of
    terms.  A row packs those of :data:`PART` cells that aren't empty, as
    :data:`CELL`, so that few rows leave a task however many words it reads."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = len(benchmark.terms)
        size = terms + 1
        n = np.zeros(size * REGISTERS + terms * size // 2, np.int32)
        ranks, counted = np.zeros(len(n), np.uint8), 0

        def packed() -> Iterator[pa.RecordBatch]:
            for part in range(-(-len(n) // PART)):
                here = slice(part * PART, (part + 1) * PART)
                at = np.flatnonzero((n[here] > 0) | (ranks[here] > 0))
                if len(at):
                    cells = np.empty(len(at), CELL)
                    cells["at"], cells["n"], cells["rank"] = at, n[here][at], ranks[here][at]
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([cells.tobytes()], pa.binary())], ["part", "cells"])

        for batch in small_batches(batches, "text", BATCH):
            words, begins, _ = word_hashes(batch.column(0))
            if counted and counted + len(words) > COUNTED:
                yield from packed()
                n[:], ranks[:], counted = 0, 0, 0
            owner, term = np.repeat(np.arange(len(batch)), np.diff(begins)), benchmark.term(words)
            n[:size * REGISTERS:REGISTERS] += np.bincount(np.unique(owner * size + term) % size, minlength=size).astype(np.int32)
            known = np.flatnonzero(term < terms)
            place = surroundings(words, owner)[known]
            register = (place % np.uint64(REGISTERS)).astype(np.int64)
            # The rank of a hash is one more than the zeros that its upper half begins with.
            rank = 33 - np.frexp((place >> np.uint64(32)).astype(np.float64))[1]
            np.maximum.at(ranks, term[known] * REGISTERS + register, rank.astype(np.uint8))
            count_pairs(n[size * REGISTERS:], begins, term, terms)
            counted += len(words)
        yield from packed()
    return count


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``cell, n, rank`` of one part: its counts from all tasks added up, and
    the highest ranks."""
    n, ranks, part = np.zeros(PART, np.int64), np.zeros(PART, np.int64), 0
    for batch in batches:
        part = batch["part"][0].as_py()
        for packed in batch["cells"]:
            cells = np.frombuffer(packed.as_buffer(), CELL)
            n[cells["at"]] += cells["n"]
            ranks[cells["at"]] = np.maximum(ranks[cells["at"]], cells["rank"])
    at = np.flatnonzero((n > 0) | (ranks > 0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at + part * PART, n[at], ranks[at])], ["cell", "n", "rank"])


def count_cells(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """``cell, n, rank`` of all documents, for cells that aren't empty."""
    return docs.select("text").mapInArrow(_count_documents(benchmark), "part long, cells binary") \
        .groupBy("part").applyInArrow(_add_cells, "cell long, n long, rank long")


def term_weights(counted: DataFrame, size: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """How much each term tells: the less, the more of all ``total`` documents
    hold it, but never nothing.  Documents count only as far as the term stands
    among different words in them, so a passage that many documents copy doesn't
    make its own words common.  Also returns which share of each term's
    documents counts."""
    n, used, halves = np.zeros((3, size))
    for row in counted.groupBy(F.floor(F.col("cell") / REGISTERS).alias("term")).agg(
            F.sum("n").alias("n"), F.count_if(F.col("rank") > 0).alias("used"),
            F.sum(F.when(F.col("rank") > 0, F.pow(F.lit(0.5), "rank")).otherwise(0.0)).alias("halves")).collect():
        n[row.term], used[row.term], halves[row.term] = row.n, row.used, row.halves
    distinct = np.minimum(n, distinct_places(used, halves))
    weight = np.log((total + 1) / (distinct + 1)) + 0.01
    weight[-1] = 0
    return weight, distinct / np.maximum(n, 1)


def times_all_pairs(pairs: DataFrame, directions: np.ndarray) -> DataFrame:
    """Like :func:`times_pairs` for a table of counts.  Rows ``part, product`` hold
    :data:`ROWS` rows of the product each, added up over all tasks, so what reaches
    the driver doesn't grow with their number."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = np.zeros(directions.shape)
        for batch in batches:
            result += times_pairs(batch.column(0).to_numpy(), batch.column(1).to_numpy(), directions)
        starts = range(0, len(result), ROWS)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(starts)), pa.int64()), pa.array(
            [result[at:at + ROWS].tobytes() for at in starts], pa.binary())], ["part", "product"])

    def add(products: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(product.as_py()) for product in products["product"])
        return pa.table({"part": products["part"][:1], "product": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, product binary"
    return pairs.mapInArrow(multiply, schema).repartition(-(-len(directions) // ROWS), "part").groupBy("part").applyInArrow(add, schema)


def fit(docs: DataFrame, benchmark: Benchmark, rounds: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Each term's weight along the leading singular directions, and in all.  Those of more
    than the median spread are scaled down to it, or everyday words would
    outweigh the rest.

    Weights and directions come from the benchmark and all documents, which are
    read once."""
    size = len(benchmark.terms) + 1
    counted = saved(count_cells(docs, benchmark), "benchmark-terms")
    of_terms = F.col("cell") < size * REGISTERS
    weight, distinct = term_weights(counted.where(of_terms), size, docs.count())
    pairs = counted.where(~of_terms).select((F.col("cell") - size * REGISTERS).alias("cell"), "n").coalesce(8)
    # Copies of a passage count about once, or its direction would be scaled down.
    in_documents = weight * np.sqrt(distinct)
    own = benchmark.term(benchmark.words)
    directions = np.random.default_rng(0).standard_normal((size, min(DIRECTIONS, size)))
    for _ in range(rounds):
        weighted = directions * in_documents[:, None]
        product = spread(benchmark.begins, own, directions * weight[:, None], weight)
        for row in times_all_pairs(pairs, weighted).collect():
            rows = slice(row.part * ROWS, (row.part + 1) * ROWS)
            product[rows] += np.frombuffer(row.product).reshape(-1, product.shape[1]) * in_documents[rows, None]
        directions, spreads, _ = np.linalg.svd(product, full_matrices=False)
    usual = np.median(spreads[spreads > 1e-9 * spreads[0]]) if spreads[0] else 1.0
    return (directions / np.sqrt(np.maximum(spreads, usual)) * weight[:, None]).astype(np.float32), weight


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def rarer_halves(benchmark: Benchmark, weight: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Marks terms that stand in the half of one of ``items`` with more weight.

    A leak that keeps three quarters of an item keeps half of these at least, a
    quarter of the item; most other passages have far fewer."""
    rare = np.zeros(len(benchmark.terms) + 1, bool)
    own = benchmark.term(benchmark.words)
    for item in items:
        terms = own[benchmark.begins[item]:benchmark.begins[item + 1]]
        rare[terms[np.argsort(-weight[terms], kind="stable")[:-(-len(terms) // 2)]]] = True
    return rare


def _searcher(benchmark: Benchmark, directions: np.ndarray, weight: np.ndarray, cosine: float, share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [benchmark.words[a:b].tolist() for a, b in zip(benchmark.begins, benchmark.begins[1:])]
        sizes = np.diff(benchmark.begins)
        own_terms = benchmark.term(benchmark.words)
        holds = np.zeros((len(items), len(benchmark.terms) + 1), bool)
        holds[np.repeat(np.arange(len(items)), sizes), own_terms] = True
        kinds = []
        for kind in sorted({passage_of(len(item)) for item in items if item}):
            own = project(benchmark.begins, own_terms, directions, *kind)
            kept = np.array([passage_of(n) == kind for n in sizes])[own.owner]
            kinds.append((*kind, own.owner[kept], (own.start - benchmark.begins[own.owner])[kept],
                          _unit(own.vectors[kept]).T.copy(), np.linalg.norm(own.vectors[kept], axis=1) * ALONG,
                          rarer_halves(benchmark, weight, np.unique(own.owner[kept]))))
        for batch in small_batches(batches, "text", BATCH):
            words, begins, _ = word_hashes(batch.column(1))
            term, leaks = benchmark.term(words), {}
            padded = np.concatenate([term, np.full(STEP * STEPS, len(benchmark.terms))])
            for step, steps, item_of, offset, targets, enough, rare in kinds:
                width = step * steps
                found = project(begins, term, directions, step, steps, rare)
                many = len(found.start) > MANY
                fresh = first_of_kind(words, begins, found, step, steps) if many else slice(None)
                vectors, owners, starts = found.vectors[fresh], found.owner[fresh], found.start[fresh]
                length = np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
                for at in range(0, len(vectors), 2048):
                    along = vectors[at:at + 2048] @ targets
                    near = along / length[at:at + 2048]
                    # A passage with few telling words may point an item's way, but not far.
                    passages, toward = np.nonzero((near >= cosine) & (along > enough))
                    toward_item = item_of[toward]
                    shared = holds[toward_item[:, None], padded[starts[at + passages][:, None] + np.arange(width)]].sum(1)
                    close = shared >= SHARED * np.minimum(sizes[toward_item], width)
                    for passage, target in zip(passages[close], toward[close]):
                        text, item = int(owners[at + passage]), int(item_of[target])
                        if leaks.get((text, item), (0, 0))[1] >= share:
                            continue
                        size = len(items[item])
                        # The item may begin anywhere in the passage, or before a passage from its middle.
                        start = starts[at + passage]
                        end = max(start + width, start - offset[target] + size) + step + size // 4
                        there = words[max(start - offset[target] - step, begins[text]):min(end, begins[text + 1])].tolist()
                        if 2 * sum(map(set(there).__contains__, items[item])) < size:
                            continue
                        common = in_order(items[item], there) / size
                        answer = items[item][-ANSWER:]
                        if common >= share or common >= 0.5 and any(
                                there[i:i + len(answer)] == answer for i in range(len(there) - len(answer) + 1)):
                            leaks[text, item] = max(leaks.get((text, item), (0, 0)), (float(near[passage, target]), common),
                                                    key=lambda found: found[1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([text for text, _ in leaks], pa.int64())),
                pa.array([benchmark.ids[item] for _, item in leaks], pa.int64()),
                pa.array([near for near, _ in leaks.values()], pa.float64()),
                pa.array([common for _, common in leaks.values()], pa.float64())], ["id", "item_id", "cosine", "common"])
    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", cosine: float = 0.45, share: float = 0.75) -> DataFrame:
    """``id, item_id, cosine, common`` for each document that leaks an item.

    ``common`` is the share of the item's words that the document holds in
    order, ``share`` at least, or half with the item's last words as its answer.
    Items are searched for in groups of about :data:`ITEMS`, so a benchmark of
    any size fits.  Ids must be whole numbers.  Null, empty and wordless texts
    and items leak nothing; repeated rows leak each for itself."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), text_of(item_text_col).alias("text"))
    groups = -(-items.count() // ITEMS)
    leaks = docs.sparkSession.createDataFrame([], "id long, item_id long, cosine double, common double")
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group).sort("id", "text").collect()
        block = Benchmark([row.id for row in rows], pa.array([row.text for row in rows], pa.string()))
        if len(block.terms):
            leaks = leaks.unionByName(texts.mapInArrow(
                _searcher(block, *fit(texts, block), cosine, share), leaks.schema))
    return leaks.withColumnRenamed("id", id_col)


def benchmark_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``benchmark`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents leak which benchmark items."""
    return find_leaks(documents(spark, tables_dir), benchmark_table(spark, tables_dir))
