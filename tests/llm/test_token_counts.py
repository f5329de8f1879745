"""Token counts from a cache that is empty, partly filled and full."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from strata.llm.token_counts import CACHE, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("known", [0, 4, 400])
def test_counts_and_cache(spark, corpus, odd_rows, scratch, known):
    rows = odd_rows + [(i, f"<s>text</s> {i % 150} is here", "en", "a") for i in range(20, 420)]
    encode = SentencePieceProcessor(model_file=MODEL).encode
    cache = f"{scratch}/cache"
    if known:
        count_tokens(corpus(rows[-known:]), MODEL, cache).count()
    got = count_tokens(corpus(rows), MODEL, cache).collect()
    expected = [(r[0], len((r[1] or "").encode()), len(encode(r[1] or ""))) for r in rows]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in got)
    stored = spark.read.schema(CACHE).parquet(cache).count()
    assert count_tokens(corpus(rows), MODEL, cache).count() == len(rows)
    assert spark.read.schema(CACHE).parquet(cache).count() == stored  # nothing was encoded again


def test_empty_table(corpus, scratch):
    assert count_tokens(corpus([]), MODEL, f"{scratch}/cache").count() == 0
