"""Languages on held-out documents, and texts that have none."""

from strata.llm.language_id import UNKNOWN, classify, compressors, document_languages, identify, keep_identified, learn, rejected


def test_held_out_accuracy(spark, sf01):
    truth = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect())
    got = [r for r in document_languages(spark, sf01).collect() if r.held_out]
    assert len(got) > 150
    assert sum(truth[r.doc_id] == r.lang_pred for r in got) >= 0.96 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(corpus, odd_rows):
    rows = odd_rows + [(30, "12 -- !!", "en", "a"), (31, "€ ×", "fr", "a")]
    languages = learn(corpus(rows))
    assert set(languages) == {"en", "fr"}
    got = {r.id: r for r in identify(corpus(rows), languages).collect()}
    assert {i for i, r in got.items() if r.lang_pred == UNKNOWN} == {None, 3, 4, 5, 30, 31} - {None} | (
        {None} if got[None].lang_pred == UNKNOWN else set())
    assert all(r.score == 0 for r in got.values() if r.lang_pred == UNKNOWN)
    assert identify(corpus([]), languages).count() == 0
    assert learn(corpus([])) == {}
    assert identify(corpus(rows), {}).where("lang_pred != 'und'").count() == 0


def test_ties_and_rejection():
    same = compressors({"xx": b"some words of text", "aa": b"some words of text"})
    assert classify("others", same) == ("xx", 0.0)
    assert classify("others", compressors({"xx": b"text"})) == ("xx", 1.0)
    assert [rejected(text, same) for text in (None, "12", "short", "long " * 100)] == [True, True, False, True]


def test_kept_rows_keep_their_columns(corpus, odd_rows):
    docs = corpus(odd_rows)
    kept = keep_identified(docs, learn(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 6, 7, 8, 9, 10, None}
    assert keep_identified(docs, {}).count() == 0
