"""Words and their hashes, wherever the bytes are cut into pieces."""

import numpy as np
import pyarrow as pa

from strata.llm.words import PIECE, VISIBLE, word_hashes


def test_long_runs_without_blanks():
    """Made-up texts: words longer than a piece, and many texts of one word."""
    texts = ["x" * (PIECE - 3), "ab" * PIECE, "c " + "de" * PIECE + " f", "", *["word" * 5] * (PIECE // 10), "ab" * PIECE + "\n"]
    words, begins, tails = word_hashes(pa.array(texts), VISIBLE)
    assert np.diff(begins).tolist() == [len(text.split()) for text in texts]
    flat = [word for text in texts for word in text.split()]
    alone = {word: word_hashes(pa.array([word]), VISIBLE)[0].tolist() for word in set(flat)}
    assert words.tolist() == [alone[word][0] for word in flat] and len(set(words.tolist())) == len(alone)
    assert tails.tolist() == [ord(word[-2:][0]) << 8 | ord(word[-1]) for word in flat]
