"""Source targets against a loop in plain Python, and what each source gives."""

import re
from collections import defaultdict

import pytest

from strata.llm.mixing import mix


def water_fill(sizes, weights, epochs=3.0):
    total, capped = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in capped}
        free = total - sum(capped.values())
        new = {s: epochs * sizes[s] for s, w in rest.items() if free * w / sum(rest.values()) > epochs * sizes[s]}
        if not new:
            return capped | {s: free * w / sum(rest.values()) for s, w in rest.items()}
        capped |= new


def test_targets_and_taken_words(corpus):
    lengths = {"a": 3, "b": 40, "c": 100, "é": 7, "z": 1, None: 60}
    rows = [(i, " ".join(["w"] * (1 + i * 7 % n)), "en", s) for s, n in lengths.items() for i in range(n)]
    got = mix(corpus(rows)).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1]))
    order = sorted([s for s in sizes if s is not None]) + [None]
    target = water_fill(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    taken = defaultdict(int)
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert len(got) == len(rows)
    assert dict(taken) == {s: round(t) for s, t in target.items()}
    again = mix(corpus(rows[::-1])).collect()
    assert sorted((str(r.source), r.id, r.taken) for r in got) == sorted((str(r.source), r.id, r.taken) for r in again)


def test_odd_rows(corpus, odd_rows):
    got = mix(corpus(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert all(r.size == r.taken == 0 for r in got if r.id in (3, 4, 5))
    assert mix(corpus([])).count() == 0
    assert [r.taken for r in mix(corpus([(1, None, "en", "a")])).collect()] == [0]
