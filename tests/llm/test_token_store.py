"""Token tables read back against encoding each whole text."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import token_store
from strata.llm.token_store import encode_texts, pack, read_tokens, unpack, write_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=300))
def test_planes_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert unpack(pack(ids)).tolist() == ids.tolist()


def test_blocks_of_fixed_size():
    ids = np.arange(token_store.BLOCK * 2 + 5, dtype="<u4") % 49_000
    assert len(pack(ids)) == 3 and (unpack(pack(ids)) == ids).all()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([*"aB'sé́İ \t\n\x85 .4<|>", "<|startoftext|>", "<|endoftext|>"]), max_size=40).map("".join))
def test_words_encode_like_whole_texts(text):
    with open(MODEL, encoding="utf-8") as file:
        model = file.read()
    whole = Tokenizer.from_str(model) if not hasattr(test_words_encode_like_whole_texts, "t") else \
        test_words_encode_like_whole_texts.t
    test_words_encode_like_whole_texts.t = whole
    ids, first = encode_texts(model, pa.array([text, None, text[::-1]]))
    ids = [ids[a:b].tolist() for a, b in zip(first, first[1:])]
    assert ids == [whole.encode(t, add_special_tokens=False).ids for t in (text, "", text[::-1])]


def test_table_round_trip(spark, corpus, odd_rows, scratch):
    rows = odd_rows + [(i, f"<|endoftext|> text {i} it's", "en", "a") for i in range(400, 20, -1)]
    write_tokens(corpus(rows), f"{scratch}/tokens", MODEL, end_id=2)
    got = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(MODEL)
    at, seen = 0, []
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and ids[-1] == 2
        at += len(ids)
        seen.append((r.doc_id, ids))
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    expected = [(r[0], whole.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows]
    assert sorted(map(str, seen)) == sorted(map(str, expected))


def test_empty_table(spark, corpus, scratch):
    write_tokens(corpus([]), f"{scratch}/tokens", MODEL, end_id=2)
    assert read_tokens(spark, f"{scratch}/tokens").count() == 0
