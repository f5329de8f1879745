"""Groups of near copies against comparing all pairs, and dart signatures
against weighted similarity."""

import re
from itertools import combinations

import numpy as np
import pytest

from strata.llm.near_dedup import document_groups, near_copies, signatures


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    """The smallest id linked with each id, over all pairs."""
    sets, parent = {i: shingles(text) for i, text in texts.items()}, {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            a, b = sorted((top(a), top(b)))
            parent[b] = a
    return {i: top(i) for i in texts}


def test_documents_match_all_pairs(spark, sf01):
    texts = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())
    got = dict(document_groups(spark, sf01).collect())
    expected = groups(texts)
    assert sum(got[i] != expected[i] for i in texts) <= 2


def test_large_group_of_changed_copies(corpus):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 5000, 400)]
    rows = [(0, " ".join(base), "en", "a")]
    for i in range(1, 200):
        changed = list(base)
        for at in rng.integers(0, 400, 6):
            changed[at] = f"new{i}"
        rows.append((i, " ".join(changed), "en", "a"))
    rows += [(i, " ".join(f"w{k}" for k in rng.integers(0, 5000, 300)), "en", "a") for i in range(200, 230)]
    got = dict(near_copies(corpus(rows)).collect())
    expected = groups({r[0]: r[1] for r in rows})
    assert got == expected and len(set(got.values())) < 40


def test_odd_rows(corpus, odd_rows):
    got = near_copies(corpus(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    found = dict(got)
    assert found[2] == 1 and found[7] == 6 and found[10] == 10 and found[None] is None
    assert [found[i] for i in (3, 4, 5, 8, 9)] == [3, 4, 5, 8, 9]
    assert near_copies(corpus([])).count() == 0


@pytest.mark.parametrize("scale", [1, 40])
def test_signatures_agree_as_often_as_sets_are_similar(scale):
    rng = np.random.default_rng(5)
    n = 30 * scale
    hashes = rng.integers(0, 2**63, n).astype(np.uint64)
    one, two = 1 + 3 * rng.random(n), 1 + 3 * rng.random(n)
    same, trials = 0, 40
    for t in range(trials):
        salted = hashes + np.uint64(t * 7919)
        found = signatures(np.tile(salted, 2), np.repeat([0, 1], n), np.concatenate([one, two]), 2)
        same += (found[0] == found[1]).mean()
    assert same / trials == pytest.approx(np.minimum(one, two).sum() / np.maximum(one, two).sum(), abs=0.03)


def test_texts_unlike_their_hub_are_still_linked(corpus):
    """Copies of copies drift away from the first text, so most of them share
    buckets with texts that they aren't similar to."""
    rng = np.random.default_rng(8)
    words, rows = [f"w{i}" for i in rng.integers(0, 5000, 300)], []
    for i in range(120):
        words = list(words)
        for at in rng.integers(0, 300, 4 if i % 3 else 9):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words), "en", "a"))
    assert dict(near_copies(corpus(rows)).collect()) == groups({r[0]: r[1] for r in rows})


def test_texts_pasted_twice_are_near_copies(corpus):
    """Made-up texts, each also pasted twice and three times in a row."""
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 5000, 300)) for _ in range(40)]
    rows = [(3 * i + k, " ".join([text] * (k + 1)), "en", "a") for i, text in enumerate(texts) for k in range(3)]
    assert dict(near_copies(corpus(rows)).collect()) == {i: i - i % 3 for i in range(120)}
