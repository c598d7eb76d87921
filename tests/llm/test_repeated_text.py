from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.conftest import prose
from tidemill.llm import repeated_text
from tidemill.llm.repeated_text import LENGTH, remove_repeats


def expected(texts):
    """Remove what 100-byte strings seen before cover, one string at a time."""
    seen, results = set(), []
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            string = data[i : i + LENGTH]
            if string in seen:
                gone[i : i + LENGTH] = b"\x01" * LENGTH
            seen.add(string)
        spans = sum(g and not before for before, g in zip(b"\x00" + gone, gone))
        results.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return Counter(results)


def found(docs):
    return Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_repeats(docs).collect())


def test_against_plain_search(spark, odd_documents, odd_texts, sf0001, table_texts):
    assert found(odd_documents) == expected([r[:2] for r in odd_texts])
    assert found(spark.read.parquet(f"{sf0001}/documents.parquet")) == expected(table_texts)


@pytest.mark.parametrize("many, sort", [(3, 1 << 18), (20_000, 50), (3, 50)])
def test_frequent_passages_in_small_steps(spark, many, sort):
    passage = prose(9, 45)
    texts = [(i, prose(100 + i, 15) + passage + prose(200 + i, 10 + i)) for i in range(12)] + [(20, passage * 3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = expected(texts)

    def with_limits(batches, step):
        repeated_text.MANY, repeated_text.SORT = many, sort
        yield from step(batches)

    steps = {name: getattr(repeated_text, name) for name in ("_surroundings", "_repeats")}
    try:
        for name, step in steps.items():
            setattr(repeated_text, name, lambda batches, step=step: with_limits(batches, step))
        assert found(docs) == want
    finally:
        for name, step in steps.items():
            setattr(repeated_text, name, step)


def test_texts_without_ids_whose_hashes_agree_in_half_their_bits(spark):
    passage, after, before = prose(31, 40), prose(32, 25), prose(33, 60)
    texts = [(1, passage), (None, f"{passage} 115604 {after}"), (None, f"{before} 4234 {passage}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert docs.where("doc_id is null").selectExpr("shiftright(xxhash64(text), 32)").distinct().count() == 1
    assert found(docs) == expected(texts)


def test_empty_table(no_documents):
    assert remove_repeats(no_documents).collect() == []
