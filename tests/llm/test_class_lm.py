"""Scores against counts in plain Python, and the model against single words."""

import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import class_lm
from strata.llm.class_lm import document_scores, exchange, score_texts


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("frequent", [4, 1 << 18])
def test_scores_match_brute_force(corpus, odd_rows, monkeypatch, frequent):
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)
    rows = odd_rows + [(i, f"The cat {i % 7} sat on Mat{i % 3} " * (i % 5), "en", "a") for i in range(20, 90)]
    learned = Counter(t for r in rows if r[0] and r[0] % 4 for t in split(r[1]))
    total, types = sum(learned.values()), len(learned)
    got = score_texts(corpus(rows), F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))).collect()
    expected = [(str(r[0]), len(split(r[1])), sum(t in learned for t in split(r[1])), total,
                 round(sum(log10((learned[t] + 0.1) / (total + 0.1 * (types + 1))) for t in split(r[1])), 4)) for r in rows]
    assert sorted(expected) == sorted((str(r[0]), *r[1:4], round(r.base_score, 4)) for r in got)
    assert all(r.score < 0 for r in got)


@pytest.mark.parametrize("frequent,units", [(1 << 18, 4), (12, 4), (1 << 18, 768)])
def test_model_scores_match_plain_computation(corpus, monkeypatch, frequent, units):
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)
    monkeypatch.setattr(class_lm, "UNITS", units)
    rows = [(i, f"the {'cat dog cow'.split()[i % 3]} {'sat ran'.split()[i % 2]} near barn{i % 11} " * (i % 4), "en", "a")
            for i in range(60)]
    docs = corpus(rows)
    model, _ = class_lm.train(docs.select("text"))
    texts = [split(r[1]) for r in rows]

    def classes(text):
        words, _, endings = class_lm.tokens(pa.array([" ".join(text[:-1])]))
        return model.classes.of(words, endings).tolist()

    pairs, words = Counter(), Counter(w for text in texts for w in text)
    of_word = {w: c for text in texts for w, c in zip(text, classes(text))}
    for text in texts:
        pairs.update(zip([0, *map(of_word.get, text)], map(of_word.get, text)))
    after, size, types = Counter(), Counter(), Counter(of_word.values())
    for (one, other), n in pairs.items():
        after[one] += n
        size[other] += n

    def score(text):
        path = [0, *map(of_word.get, text)]
        return sum(log10((pairs[a, b] + 0.1) / (after[a] + 0.1 * class_lm.CLASSES))
                   + log10((words[w] + 0.1) / (size[b] + 0.1 * (types[b] + 1))) for a, b, w in zip(path, path[1:], text))

    got = {r.doc_id: r.score for r in score_texts(docs, F.lit(True)).collect()}
    assert [round(got[r[0]], 6) for r in rows] == [round(score(text), 6) for text in texts]


def test_words_choose_the_class_of_words_in_like_places():
    follow = np.full((class_lm.CLASSES,) * 2, -3.0)
    follow[2, 5] = follow[5, 3] = follow[3, 7] = follow[7, 2] = -0.1
    places = np.array([2, 3]) * class_lm.CLASSES + np.array([3, 2])
    got = class_lm.likeliest(places, np.array([4, 6]), np.array([0, 1]), follow, np.full(class_lm.CLASSES, 100.0), np.array([1, 1]))
    assert got.tolist() == [5, 7]


def test_no_single_move_improves_the_classes():
    rng = np.random.default_rng(1)
    pairs = rng.integers(0, 9, (20, 20)) * 1.0 * rng.integers(0, 2, (20, 20))

    def likelihood(label):
        member = np.eye(4)[label]
        n = member.T @ pairs @ member
        return sum((x * np.log(np.maximum(x, 1))).sum() * sign for x, sign in ((n, 1), (n.sum(0), -1), (n.sum(1), -1)))

    label = exchange(pairs, 4, rounds=100)
    assert (label == 0).sum() == 1 and label[0] == 0
    for unit in range(1, 20):
        for other in range(1, 4):
            moved = label.copy()
            moved[unit] = other
            assert likelihood(moved) <= likelihood(label) + 1e-6


def test_exchange_finds_planted_classes():
    pairs = np.ones((21, 21))
    pairs[1:11, 11:] += 50
    pairs[11:, 1:11] += 50
    label = exchange(pairs, 3)
    assert len(set(label[1:11])) == len(set(label[11:])) == 1 and label[1] != label[11]


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf01):
    base, score = document_scores(spark, sf01).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_nothing_to_learn_from(corpus):
    assert score_texts(corpus([]), F.lit(True)).count() == 0
    got = score_texts(corpus([(1, "a b", "en", "a")]), F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(3, 0, 0)]
