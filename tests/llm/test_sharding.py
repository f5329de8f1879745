"""Contiguous partitions against all partitions, and whole shards of rows."""

import zlib
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.sharding import cut, shard_documents, smallest_capacity


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=9), st.integers(1, 4))
def test_smallest_capacity_is_minimal(sizes, shards):
    ends = [sum(sizes[:i]) for i in range(len(sizes) + 1)]
    best = min(max(ends[b] - ends[a] for a, b in zip((0, *c), (*c, len(sizes))))
               for k in range(min(shards, len(sizes))) for c in combinations(range(1, len(sizes)), k))
    assert smallest_capacity(ends, shards) == best
    chosen = cut(sizes, shards)
    assert set(chosen) <= set(range(shards))
    assert max(sum(s for s, c in zip(sizes, chosen) if c == k) for k in range(shards)) <= best


def test_shares_are_even_beside_a_large_group():
    sizes = [10] * 100 + [1000] + [10] * 100
    shares = [sum(s for s, c in zip(sizes, cut(sizes, 5)) if c == k) for k in range(5)]
    assert sorted(shares) == [500, 500, 500, 500, 1000]


def test_rows_of_shards(corpus, odd_rows):
    rows = odd_rows + [(i, f"text {i // 2} " * (i % 30), "en", "a") for i in range(20, 620)]
    got = shard_documents(corpus(rows), 5).collect()
    texts = {r[0]: r[1] or "" for r in rows if r[0]}
    assert len(got) == len(rows)
    for r in got:
        if r.id:
            assert (r.size, r.text_crc32) == (len(texts[r.id].encode()) + 8, zlib.crc32(texts[r.id].encode()))
    home = {}
    for shard in range(5):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    for r in got:
        assert home.setdefault(texts.get(r.id, r.size), r.shard) == r.shard
    assert shard_documents(corpus([]), 5).count() == 0
