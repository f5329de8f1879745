"""Aligned tokens against a comparison of all pairs of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.token_alignment import (
    Encoders, _models, align_tokens, byte_level_vocabulary, document_alignment, product, token_links,
)

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ENCODERS = Encoders(*_models(*PATHS))
WHOLE, SENTENCE = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
WHOLE.encode_special_tokens = True
ENTRIES = {i: entry for entry, i in byte_level_vocabulary(_models(*PATHS)[0]).items()}


def tokens(text):
    """(id, begin, end) of each token by either tokenizer."""
    a = [(i, ENTRIES[i]) for i in WHOLE.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, SENTENCE.id_to_piece(i)) for i in SENTENCE.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if SENTENCE.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
    if not text or any(b"".join(p for _, p in side) != f" {text}".encode() for side in (a, b)):
        return [], []
    for side in (a, b):
        at = 0
        for n, (i, piece) in enumerate(side):
            side[n] = (i, at, at + len(piece))
            at += len(piece)
    return a, b


def brute_force(texts):
    both = [tokens(text or "") for text in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[2] == y[2]] for a, b in both]
    counts = Counter(pair for own in links for pair in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for (a, b), own in zip(both, links):
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in (a, b))
                  for start, end in zip([0, *cuts], cuts)]
        yield (len(a), len(b), len(groups), ";".join(groups), len(own), sum(counts[p] == best[p[1]] for p in own),
               sum(counts[p] for p in own))


TEXTS = ["The quick brown fox's 12345 jumps", "l'été à la plage, déjà vu", "<|endoftext|> and <s> are names", "a▁b",
         "文字と tokens \U0001f600!", "  two  blanks \n\n\tand lines ", "<0x41> \x00 \x85 ﬁ ½"]


def test_matches_all_pairs(corpus, odd_rows):
    rows = [r for r in odd_rows if len(r[1] or "") < 1000] + [(100 + i, t, "en", "a") for i, t in enumerate(TEXTS * 3)]
    got = [tuple(r) for r in align_tokens(corpus(rows), *PATHS).collect()]
    assert sorted(map(str, got)) == sorted(str((r[0], *found)) for r, found in zip(rows, brute_force([r[1] for r in rows])))


def test_very_long_texts(corpus):
    texts = [" " * 1_000_000 + "x", "word " * 200_000, "x" * 300_000]
    got = {r.doc_id: r for r in align_tokens(corpus([(i, t, "en", "a") for i, t in enumerate(texts)]), *PATHS).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_a, got[i].n_b) == tuple(map(len, tokens(text)))


def test_links_by_overlap_and_group(corpus):
    docs = corpus([(i, t, "en", "a") for i, t in enumerate(TEXTS)])
    overlap, group = set(), set()
    for i, text in enumerate(TEXTS):
        a, b = tokens(text)
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        for m, x in enumerate(a):
            for n, y in enumerate(b):
                if min(x[2], y[2]) > max(x[1], y[1]):
                    overlap.add((i, m, n, min(x[2], y[2]) - max(x[1], y[1])))
                if np.searchsorted(cuts, x[2]) == np.searchsorted(cuts, y[2]):
                    group.add((i, m, n, 1))
    assert {tuple(r) for r in token_links(docs, *PATHS).collect()} == overlap
    assert {tuple(r) for r in token_links(docs, *PATHS, by="group").collect()} == group


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aB'sé́İ \t\n\x85 .4<|>字▁"), max_size=40))
def test_ids_are_those_of_the_tokenizer(text):
    assert ENCODERS.encode_a(text).tolist() == WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sets(st.integers(0, 4)), max_size=6), st.lists(st.sets(st.integers(0, 5)), min_size=5, max_size=5))
def test_product_of_tilings(left, right):
    def dense(rows, width):
        return np.array([[c in row for c in range(width)] for row in rows], int).reshape(-1, width)

    def sparse(rows):
        return np.append(0, np.cumsum([len(r) for r in rows])).astype(int), np.array([c for r in rows for c in sorted(r)], int)
    left = [{min(row)} if row else row for row in left]  # columns of one row of the right side ascend
    got = np.zeros((len(left), 6), int)
    row, column, value = product(sparse(left), sparse(right))
    got[row, column] = value
    assert (got == dense(left, 5) @ dense(right, 6)).all()


def test_digests(spark, corpus, scratch):
    corpus([(1, TEXTS[0], "en", "a"), (2, None, "en", "a")]).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_alignment(spark, scratch).collect()}
    assert got[1].groups_sha256 == hashlib.sha256(next(brute_force(TEXTS[:1]))[3].encode()).hexdigest()
    assert tuple(got[2]) == (2, 0, 0, 0, 0, 0, 0, "")


def test_empty_table(corpus):
    assert align_tokens(corpus([]), *PATHS).count() == 0
