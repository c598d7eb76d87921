from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemill.llm.mixing import document_sizes, mix_documents, mix_sources_query, source_rates

WORD = re.compile("[^\x20\x09-\x0d]+")


def targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Reshare the excess over the caps by weight until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    result, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        for s in over or open_:
            result[s] = most * sizes[s] if over else left * weight[s] / total
        left -= sum(result[s] for s in over)
        open_ -= over or set(open_)
    return result


def check(rows, source_of):
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    return expected, taken


def test_targets_and_words_taken(spark, sf001):
    rows = mix_sources_query(spark, sf001).collect()
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    expected, taken = check(rows, None)
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, rel=0.05)


def test_odd_rows_emitted_as_planned_and_again_alike(odd_documents):
    mixed = mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_documents(odd_documents).collect()))
    rates = {r.of_source: r for r in source_rates(document_sizes(odd_documents)).collect()}
    assert set(rates) == {r.source for r in odd_documents.select("source").distinct().collect()}
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id, r.text, r.source] += 1
    for (_, _, source), n in copies.items():
        assert n <= 2 * (rates[source].whole + 1)


def test_empty_table(no_documents):
    assert mix_documents(no_documents).collect() == []
    assert mix_documents(no_documents.withColumn("text", F.lit(""))).collect() == []
