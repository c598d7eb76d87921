from __future__ import annotations

import corpus_pipeline


def test_stages_over_the_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, sf0001)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        assert docs.count() > 0.5 * before.count()


def test_odd_rows(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
        docs.collect()
