"""Leaks against a search for each item's words, and altered passages."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import decontamination
from strata.llm.decontamination import (
    REGISTERS, Benchmark, count_cells, count_pairs, document_leaks, find_leaks, in_order, spread, times_all_pairs, times_pairs,
)
from strata.llm.words import word_hashes


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=7), st.lists(st.integers(0, 3), max_size=7))
def test_common_subsequence(a, b):
    def within(part):
        rest = iter(b)
        return all(x in rest for x in part)
    assert in_order(a, b) == max(n for n in range(len(a) + 1) for c in combinations(a, n) if within(c))


def test_directions_use_every_passage():
    """Made-up texts: counted pairs multiply like the passages themselves."""
    rng = np.random.default_rng(5)
    begins = np.append(0, np.cumsum([0, 3, 8, 31, 32, 33, 70, 1, 200]))
    term = rng.integers(0, 13, begins[-1])
    directions, known = rng.standard_normal((13, 4)), np.append(np.ones(12), 0)
    pairs = np.zeros(12 * 13 // 2, np.int32)
    count_pairs(pairs, begins, term, 12)
    weighted = directions * known[:, None]
    assert np.allclose(times_pairs(np.arange(len(pairs)), pairs, weighted), spread(begins, term, weighted, known))


def test_counts_leave_a_task_in_few_rows(spark, corpus, monkeypatch):
    """Made-up texts of 400 words that the benchmark has, in three partitions."""
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 400, 300)) for _ in range(40)] + [None, ""]
    benchmark = Benchmark([1], pa.array([" ".join(f"w{k}" for k in range(400))]))
    words, begins, _ = word_hashes(pa.array(texts, pa.string()))
    pairs = np.zeros(400 * 401 // 2, np.int32)
    count_pairs(pairs, begins, benchmark.term(words), 400)
    first = 401 * REGISTERS
    rows = count_cells(corpus([(i, text, "en", "a") for i, text in enumerate(texts)]), benchmark).collect()
    assert len(rows) == len({row.cell for row in rows}) > 50_000
    assert {row.cell - first: row.n for row in rows if row.cell >= first} == {int(cell): int(pairs[cell]) for cell in np.flatnonzero(pairs)}
    with_term = np.bincount(np.concatenate([np.unique(benchmark.term(words[a:b])) for a, b in zip(begins, begins[1:])]).astype(int))
    assert {row.cell // REGISTERS: row.n for row in rows if row.cell < first and row.n} == dict(enumerate(with_term.tolist()))

    def passed_on():
        batches = [pa.RecordBatch.from_arrays([pa.array([text], pa.string())], ["text"]) for text in texts]
        return list(decontamination._count_documents(benchmark)(iter(batches)))

    def added_up(parts):
        return {row["cell"]: (row["n"], row["rank"]) for number in {batch["part"][0].as_py() for batch in parts}
                for found in decontamination._add_cells(batch for batch in parts if batch["part"][0].as_py() == number)
                for row in found.to_pylist()}

    once = passed_on()
    assert sum(map(len, once)) == 2
    assert added_up(once) == {row.cell: (row.n, row.rank) for row in rows}
    monkeypatch.setattr(decontamination, "COUNTED", 1000)
    assert len(passed_on()) > 20 and added_up(passed_on()) == added_up(once)


def test_products_are_added_up_before_the_driver_gets_them(spark):
    """Made-up counts of pairs in six partitions."""
    rng = np.random.default_rng(8)
    directions, cells = rng.standard_normal((600, 4)), np.arange(0, 600 * 601 // 2, 7)
    pairs = spark.createDataFrame([(int(cell), int(cell) % 5 + 1) for cell in cells], "cell long, n long").repartition(6)
    parts = sorted(times_all_pairs(pairs, directions).collect())
    assert [row.part for row in parts] == [0, 1]
    product = np.concatenate([np.frombuffer(row.product).reshape(-1, 4) for row in parts])
    assert np.allclose(product, times_pairs(cells, cells % 5 + 1, directions))


def test_items_in_documents_are_found(spark, sf01):
    def words(text):
        return f" {' '.join(re.findall(r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+', text)).lower()} "
    docs = [(r.doc_id, words(r.text)) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    items = [(r.item_id, words(r.text)) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    expected = {(d, i) for i, item in items for d, text in docs if item in text}
    got = {(r.doc_id, r.item_id) for r in document_leaks(spark, sf01).collect()}
    assert len(expected) > 10 and len(expected & got) >= 0.95 * len(expected)
    assert len(got - expected) <= 1


def test_paraphrases_and_odd_rows(spark, corpus, odd_rows):
    rng = np.random.default_rng(2)
    text = [" ".join(f"w{k}" for k in rng.integers(0, 3000, n)) for n in (30, 12, 60, 400, 400)]
    altered = text[0].split()
    altered[5], altered[17] = "other", "changed"
    rows = odd_rows + [
        (50, text[3] + " " + text[0].upper() + " " + text[4], "en", "a"), (51, " ".join(altered), "en", "a"),
        (52, text[3] + "\n" + text[1], "en", "a"), (53, text[4], "en", "a"), (54, " ".join(text[2].split()[:20]), "en", "a"),
        (55, " ".join(text[2].split()[25:]), "en", "a")]
    rows += [(i, " ".join(f"w{k}" for k in rng.integers(0, 3000, 200)), "en", "a") for i in range(100, 500)]
    items = spark.createDataFrame([(1, text[0]), (2, text[1]), (3, text[2]), (4, None), (5, ""), (None, "?!")],
                                  "item_id int, text string")
    got = find_leaks(corpus(rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(50, 1), (51, 1), (52, 2), (55, 3)}
    assert find_leaks(corpus([]), items).count() == 0
    assert find_leaks(corpus(rows), items.limit(0)).count() == 0


def test_items_that_many_documents_leak(spark, corpus):
    """Made-up texts: one passage stands in two fifths of them, at any place."""
    rng = np.random.default_rng(4)

    def text(n):
        return " ".join(f"w{k}" for k in rng.integers(0, 3000, n))

    item = text(35)
    rows = [(i, f"{text(50 + i % 9)} {item if i % 5 < 2 else ''} {text(60)}", "en", "a") for i in range(300)]
    items = spark.createDataFrame([(1, item), (2, text(40))], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(corpus(rows), items).collect()} == {(i, 1) for i in range(300) if i % 5 < 2}


def test_short_items_among_words_of_others(spark, corpus):
    """Made-up texts, all of words that benchmark items have."""
    rng = np.random.default_rng(6)

    def text(n):
        return " ".join(f"w{k}" for k in rng.integers(0, 900, n))

    items = [(i, text(n)) for i, n in enumerate([3, 4, 5, 6, 7, 9, 12, 15, 20, 28] * 3 + [60] * 40)]
    rows = [(i, f"{text(80 + i)} {item} {text(90)}", "en", "a") for i, item in items]
    got = {(r.doc_id, r.item_id) for r in find_leaks(corpus(rows), spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert got == {(i, i) for i, _ in items}


def test_reworded_items_with_their_answer(spark, corpus):
    """Made-up items of which 55 to 80 % of the words stay, and all of the answer."""
    rng = np.random.default_rng(3)

    def text(n):
        return [f"w{k}" for k in rng.integers(0, 3000, n)]

    items = [text(int(n)) for n in rng.integers(20, 60, 60)]
    rows, expected = [], set()
    for kept in (0.55, 0.65, 0.8):
        for number, item in enumerate(items):
            reworded = [w if at >= len(item) - 5 or rng.random() < kept else text(1)[0] for at, w in enumerate(item)]
            if in_order(list(map(hash, item)), list(map(hash, reworded))) >= len(item) / 2:
                expected.add((len(rows), number))
            rows.append((len(rows), " ".join(text(60) + reworded + text(70)), "en", "a"))
    clean = [(1000 + i, " ".join(text(200)), "en", "a") for i in range(400)]
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(corpus(rows + clean), table).collect()}
    assert len(expected) > 150 and len(got & expected) >= 0.95 * len(expected)
    assert all(doc < len(rows) and doc % len(items) == item for doc, item in got)
