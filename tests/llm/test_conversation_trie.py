"""The trie of conversation prefixes against one built node by node."""

import hashlib
import random
from collections import defaultdict

from strata.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, shard string, key string"


def brute_force(rows, ids=()):
    """Every prefix of every conversation, with all that is said about it."""
    convs = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in convs.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[convs[conv][:depth]].append(conv)
        ends[convs[conv]].append(conv)
    for node in members:
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(x[:-1] == other and x != other for x in below)]
        yield (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children),
               len(leaves), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
               hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())


def check(spark, rows, ids=(), **options):
    turns = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], TURNS).repartition(3)
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = [tuple(r) for r in prefix_trie(turns, known, **options).collect()]
    assert sorted(map(str, got)) == sorted(map(str, brute_force(rows, ids)))


def dialogues(count, pick):
    """Made-up turns from a few texts, so that many conversations begin alike."""
    for conv in range(count):
        for turn in range(pick.choice([0, 1, 2, 3, 5])):
            yield conv * 7, turn, pick.choice(["user", None]), pick.choice(["hello", "héllo ü", "", None])


def test_matches_node_by_node(spark):
    rows = list(dialogues(90, random.Random(1)))
    check(spark, rows, ids=[i * 7 for i in range(90)])
    check(spark, rows, shard=5)


def test_odd_rows(spark):
    # made-up turns: without number, repeated, without conversation, very long
    check(spark, [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a"),
                  (2, None, "user", "b"), (2, 3, None, "x" * 300_000), (3, 1, "us", "era"), (4, 1, "user", "a")]
          + [(5, i, "user", str(i % 3)) for i in range(400)], ids=[9, 1])


def test_one_beginning_for_all(spark):
    check(spark, [(i, t, "user", "same" if t < 2 else str(i)) for i in range(300) for t in range(2 + i % 2)])


def test_no_turns(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
