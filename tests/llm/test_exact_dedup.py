"""Exact copies against a grouping in plain Python."""

import hashlib
import re

from strata.llm.exact_dedup import mark_copies


def test_groups_match_brute_force(corpus, odd_rows):
    got = mark_copies(corpus(odd_rows)).collect()
    bare = {}
    for doc_id, text, *_ in odd_rows:
        bare.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = []
    for text, group in bare.items():
        keep = min(group)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(None if none else i, None if keep[1] else keep[2], len(group), digest) for _, none, i in group]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert sum(r.kept for r in got) == len(bare)  # of repeated rows, one stays


def test_many_copies_over_many_runs(spark, corpus):
    rows = [(i, "one text" if i % 3 else f"text {i}", "en", "a") for i in range(300)]
    got = {r.doc_id: r for r in mark_copies(corpus(rows).repartition(40), runs=16, fan_in=2).collect()}
    assert {got[i].keep_id for i in range(300) if i % 3} == {1}
    assert all(got[i].group_size == (200 if i % 3 else 1) and got[i].kept == (i % 3 == 0 or i == 1) for i in range(300))


def test_empty_table(corpus):
    assert mark_copies(corpus([])).count() == 0
