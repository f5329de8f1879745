"""The whole pipeline on a small table, and on rows that are odd."""

import corpus_pipeline


def test_pipeline(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    result = corpus_pipeline.run(spark, sf01)
    assert result.columns == [*docs.columns, "shard"]
    rows = result.select("doc_id", "shard").collect()
    assert {r.shard for r in rows} == set(range(24))
    assert 0.5 * docs.count() < len(rows) < 1.2 * docs.count()


def test_odd_rows_pass_every_stage(spark, sf01, corpus, odd_rows):
    docs = corpus(odd_rows + [(i, f"text number {i} tells of {i * i} things", "en", "a") for i in range(20, 60)])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf01)
    assert docs.columns[-1] == "shard" and docs.count() > 20
    empty = corpus([])
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, sf01)
        assert empty.count() == 0
