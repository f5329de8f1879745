"""Repeated passages against a search for every 50-byte string."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import repeats
from strata.llm.repeats import WIDTH, merge_runs, remove_repeats


def brute_force(rows):
    """(n_bytes, spans, kept) of each row, by looking at every string of 50 bytes."""
    first = {}
    texts = [(repeats.LAST if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for i, text in texts:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(i, first.get(text[at:at + 50], i))
    for i, text in texts:
        gone = [False] * (len(text) + 1)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        starts = [at for at in range(len(text)) if gone[at] and not (at and gone[at - 1])]
        yield len(text), [(a, gone.index(False, a) - a) for a in starts], bytes(b for b, g in zip(text, gone) if not g)


def check(rows, docs, **sizes):
    got = remove_repeats(docs, **sizes).collect()
    expected = sorted(map(str, ((r[0], *found) for r, found in zip(rows, brute_force(rows)))))
    assert sorted(str((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))) for r in got) == expected
    return expected


def passages(seed):
    """Made-up texts that share passages, whole, in part and overlapping."""
    pick = random.Random(seed)
    words = ["alpha", "beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta", "ab", "c", "\x00", "==="]
    blocks = [" ".join(pick.choice(words) for _ in range(pick.randint(5, 40))) for _ in range(12)] + ["-" * 70, "ab" * 60]
    for i in range(120):
        parts = []
        for _ in range(pick.randint(0, 6)):
            block = pick.choice(blocks)
            a = pick.randint(0, len(block) // 2)
            parts.append(pick.choice([block, block[a:], block[:a], "".join(pick.choice("xyz ") for _ in range(60))]))
        yield i, " ".join(parts), "en", "a"


def test_matches_search_for_all_strings(corpus):
    rows = list(passages(1))
    random.Random(2).shuffle(rows)
    assert any("(" in r.split(",", 2)[2] for r in check(rows, corpus(rows), run_bytes=2000, bucket_bytes=1000))


def test_odd_rows(corpus, odd_rows):
    check(odd_rows, corpus(odd_rows))


def test_copies_spread_over_runs(corpus):
    text = "The same passage of more than fifty bytes stands in all of these rows."
    rows = [(i, text if i % 3 else f"{text[:49]} {i}", "en", "a") for i in range(300, 0, -1)]
    check(rows, corpus(rows), run_bytes=500, bucket_bytes=1000)


def test_empty_table(corpus):
    assert remove_repeats(corpus([])).count() == 0


def test_digests(spark, corpus, scratch):
    rows = list(passages(3))
    corpus(rows).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r[1:] for r in repeats.document_repeats(spark, scratch).collect()}
    assert got == {r[0]: (n, n - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
                   for r, (n, spans, kept) in zip(rows, brute_force(rows))}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=6), min_size=1, max_size=8), min_size=1, max_size=9))
def test_loser_tree_merges(runs):
    runs = [sorted(text.encode().ljust(WIDTH, b"\0") for text in run) for run in runs]

    def shared(a, b):
        return next((i for i in range(WIDTH) if a[i] != b[i]), WIDTH)
    coded = [(run, [0] + [shared(a, b) for a, b in zip(run, run[1:])]) for run in runs]
    merged = list(merge_runs(coded))
    rows = [runs[run][place] for run, place, _ in merged]
    assert rows == sorted(row for run in runs for row in run)
    assert [common for *_, common in merged][1:] == [shared(a, b) for a, b in zip(rows, rows[1:])]


def test_equal_passages_have_equal_anchors():
    data = np.frombuffer(random.Random(5).randbytes(400) * 2, np.uint8) % 3
    offsets = repeats.anchor_offsets(data)
    assert (offsets[:351] == offsets[400:751]).all()
