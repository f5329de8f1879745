"""A trie of conversation prefixes, by vertical bitmaps.

Conversations that begin with the same turns share the nodes of those turns, so
a model can compute each node once.  Conversations are dealt into shards by
id.  A shard indexes (position, turn) to the bitset of its conversations that
have this turn there.  From the root it goes down depth-first: the members of a
node, cut with the bitset of a following turn, are the members of a child.

Shards agree on a node by a digest of its turns, and send one row for each of
their nodes, however many conversations share it.  What a subtree holds in all
is summed from the shards as well: of a node that several shards have, only the
shard with its smallest conversation counts it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved, text_of

NODES = ("shard long, place int, parent int, size int, key binary, depth long, conv_id long, n_convs long, "
         "chars long, leaf boolean, ends string")
PARTS = ("key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long")
ENDS = "key binary, ends_sha256 string"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def shard_nodes(shard: int, ids: list[int], turns: list[list[bytes]], chars: list[list[int]]) -> list[tuple]:
    """The nodes of some conversations, parents first, as rows of :data:`NODES`.

    ``ids`` ascend; ``turns`` has a digest of each turn, ``chars`` its length."""
    index: dict[tuple[int, bytes], int] = {}
    over: dict[int, int] = {}
    for i, own in enumerate(turns):
        bit = 1 << i
        over[len(own)] = over.get(len(own), 0) | bit
        for at, turn in enumerate(own):
            index[at, turn] = index.get((at, turn), 0) | bit
    nodes, sizes = [], []
    ahead = [((1 << len(ids)) - 1, 0, None, b"")]
    while ahead:
        members, depth, parent, key = ahead.pop()
        place, first = len(nodes), (members & -members).bit_length() - 1
        ending = members & over.get(depth, 0)
        rest, ends = members ^ ending, []
        nodes.append((shard, place, parent, key, depth, ids[first], members.bit_count(),
                      chars[first][depth - 1] if depth else 0, not rest, ends))
        sizes.append(1)
        while ending:
            bit = ending & -ending
            ends.append(str(ids[bit.bit_length() - 1]))
            ending ^= bit
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & index[depth, turn]
            ahead.append((child, depth + 1, place, hashlib.blake2b(key + turn, digest_size=16).digest()))
            rest ^= child
    for place in range(len(nodes) - 1, 0, -1):
        sizes[nodes[place][2]] += sizes[place]
    return [(*node[:3], size, *node[3:-1], ",".join(node[-1])) for node, size in zip(nodes, sizes)]


def _builder(limit: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        turns: list[list[bytes]] = []
        chars: list[list[int]] = []

        def nodes() -> pa.RecordBatch:
            rows = shard_nodes(shard, ids, turns, chars)
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                               zip(zip(*rows), _schema(NODES).types)], schema=_schema(NODES))

        for batch in batches:
            for conv, turn, length in zip(*(column.to_pylist() for column in batch.columns)):
                if not ids or conv != ids[-1]:
                    if len(ids) == limit:
                        yield nodes()
                        shard, ids, turns, chars = shard + 1, [], [], []
                    ids.append(conv)
                    turns.append([])
                    chars.append([])
                if turn is not None:
                    turns[-1].append(turn)
                    chars[-1].append(length)
        if ids:
            yield nodes()
    return build


def _sum_subtrees(table: pa.Table) -> pa.Table:
    """What one shard adds to the figures of its nodes."""
    table = table.sort_by("place")
    column = {name: table[name].to_numpy(zero_copy_only=False) for name in table.column_names if name != "key"}
    place, size = column["place"], column["size"]
    parent = table["parent"].fill_null(0).to_numpy()
    own = column["conv_id"] == column["first_conv"]
    children = np.bincount(parent[1:][own[1:]], minlength=len(place))

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(np.where(own, values, 0))])
        return total[place + size] - total[place]

    return pa.table([
        table["key"], table["first_conv"], table["depth"],
        pa.array(column["first_conv"][parent], mask=column["depth"] == 0), table["all_convs"], pa.array(children),
        pa.array(below(column["all_leaf"].astype(np.int64))), pa.array(below((column["all_convs"] - 1) * column["chars"])),
    ], schema=_schema(PARTS))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each key, which come in order and in several rows."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == key:
                digest.update(b",")
            else:
                done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            digest.update(ends.encode())
        done = [pair for pair in done if pair[0] is not None]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], schema=_schema(ENDS))
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], schema=_schema(ENDS))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = 4096) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns of a conversation are
    ordered by ``turn``, nulls first, and equal numbers by a digest of the
    turn.  Two turns are equal when role and text are; null counts as empty.
    ``conversations`` (``conv_id``) adds conversations that have no turns.  Rows
    without ``conv_id`` belong to none and are left out, repeated rows are turns
    of their own, other columns are ignored, and no conversations give no rows.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``,
    the number of turns; ``parent_conv_id``, the ``conv_id`` of the node with one
    turn less; ``n_convs``, the conversations that begin so; ``n_children``;
    ``n_leaves``, how many nodes below or at it have no children;
    ``saved_tokens``, the characters that sharing saves at or below it; and
    ``ends_sha256``, a digest of the ids of conversations that end there,
    ascending and joined by commas.

    Bitsets hold ``shard`` conversations.  A conversation is never split: the
    longest must fit into a task."""
    role, text = text_of("role"), text_of("text")
    rows = turns.select(
        "conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    nodes = saved(rows.where("conv_id is not null").repartitionByRange("conv_id")
                  .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
                  .select(F.col("conv_id").cast("long"), "digest", "chars").mapInArrow(_builder(shard), NODES), "trie-nodes")
    whole = nodes.groupBy("key").agg(F.min("conv_id").alias("first_conv"), F.sum("n_convs").alias("all_convs"),
                                     F.min("leaf").alias("all_leaf"))
    parts = nodes.drop("ends", "leaf", "n_convs").join(whole, "key").groupBy("shard").applyInArrow(_sum_subtrees, PARTS)
    totals = parts.groupBy("key", "conv_id", "depth", "parent_conv_id", "n_convs") \
        .agg(*(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")))
    ends = nodes.where("ends != ''").select("key", "ends", "shard").repartition("key") \
        .sortWithinPartitions("key", "shard").select("key", "ends").mapInArrow(_digest_ends, ENDS)
    return totals.join(ends, "key", "left").drop("key") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
