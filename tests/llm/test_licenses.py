from __future__ import annotations

import re

from tidemill.llm.licenses import NOTICES, PHRASES, license_labels

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = sorted(
        (i, label) for label, phrase in PHRASES for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )
    labels = sorted({label for _, label in places})
    return len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(labels)


def check(docs, texts):
    rows = license_labels(docs).collect()
    got = sorted((repr(r.doc_id), r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows)
    want = sorted((repr(i), *expected(t)) for i, t in texts)
    assert str(got) == str(want)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)
    return rows


def test_phrases_against_plain_search(spark, odd_documents, odd_texts, sf0001, table_texts):
    check(odd_documents, [r[:2] for r in odd_texts])
    check(spark.read.parquet(f"{sf0001}/documents.parquet"), table_texts)


def test_repeated_rows_count_alike(spark):
    texts = [(1, "under the mit"), (1, "under the mit"), (2, "CC BY-NC"), (2, "CC BY-NC"), (None, None), (None, None)]
    check(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def test_notices_with_changed_words(spark):
    notice = next(text for label, text in NOTICES if label == "bsd")
    words = notice.split()
    texts = [
        (1, "before " * 9 + notice + " after" * 9),
        (2, " ".join([*words[:8], "and", "other", *words[8:]])),
        (3, " ".join(words[:6])),
        (4, notice + " gap" * 40 + " " + notice),
    ]
    found = {r.doc_id: r for r in license_labels(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [found[i].labels for i in (1, 2, 3, 4)] == ["bsd", "bsd", "", "bsd"]
    assert found[1].score == 1.0 and found[1].n_base == 0


def test_empty_table(no_documents):
    assert license_labels(no_documents).collect() == []
