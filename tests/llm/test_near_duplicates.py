from __future__ import annotations

from collections import Counter

import numpy as np

from tests.llm.conftest import changed, prose
from tidemill.llm import near_duplicates
from tidemill.llm.near_duplicates import COORDINATES, drop_near_duplicates, near_duplicate_groups, shingle_set, sketch
from tidemill.workspace import store


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts, percent):
    sets = [shingles(t) for _, t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    named = {}
    for i, (doc_id, _) in enumerate(texts):
        if doc_id is not None:
            named[root(i)] = min(named.get(root(i), doc_id), doc_id)
    return Counter((d, len(sets[i]), named.get(root(i))) for i, (d, _) in enumerate(texts))


def test_against_all_pairs(spark, odd_documents, odd_texts, sf0001, table_texts):
    for percent in (80, 85):
        for docs, texts in ((odd_documents, [r[:2] for r in odd_texts]), (spark.read.parquet(f"{sf0001}/documents.parquet"), table_texts)):
            rows = near_duplicate_groups(docs, percent).collect()
            assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected(texts, percent)


def test_chains_link_through_the_middle(spark):
    text = prose(11, 150)
    texts = [(i, text) for i in (0,)]
    for i in range(1, 9):
        text = changed(text, 15 * i)
        texts.append((i, text))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = near_duplicate_groups(docs).collect()
    assert {r.component_id for r in rows} == {0}
    assert [r.doc_id for r in drop_near_duplicates(docs, 85).collect()] == [0]


def test_buckets_and_links_hold_numbers_of_sets(spark, monkeypatch):
    """Only the first two tables hold the long digests; all later ones are shuffled by short numbers."""
    stored = []

    def kept(df, label):
        stored.append((label, store(df, label)))
        return stored[-1][1]

    monkeypatch.setattr(near_duplicates, "store", kept)
    text = prose(14, 150)
    rows = [(5, text), (5, text), (2, changed(text, 40)), (None, text), (7, prose(15, 40)), (8, None), (None, "")]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = Counter((r.doc_id, r.component_id, r.kept) for r in groups)
    assert named == Counter([(5, 2, False)] * 2 + [(2, 2, True), (None, 2, False), (7, 7, True), (8, 8, True), (None, None, True)])
    with_digests = {label for label, table in stored if "binary" in dict(table.dtypes).values()}
    assert with_digests == {"signatures", "distinct-sets"}


def test_repeated_rows_stay_once(spark):
    text = prose(12, 40)
    rows = [(1, text), (1, text), (2, text), (3, prose(13, 40)), (4, None), (4, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 4, 4]


def test_one_stays_where_ids_are_missing_or_repeated(spark):
    nameless, repeated, mixed = prose(14, 150), prose(15, 150), prose(16, 150)
    rows = [(None, nameless), (None, changed(nameless, 3)), (None, changed(nameless, 148)), (None, prose(17, 150))]
    rows += [(5, repeated), (5, changed(repeated, 3)), (5, repeated.upper()), (6, repeated), (None, mixed), (7, changed(mixed, 3))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 5, 7]


def test_large_bucket_of_half_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    base = prose(21, 160)
    texts = []
    for i in range(60):
        text = base
        for j in range(3 + i % 3):
            text = changed(text, (37 * i + 29 * j) % 155)
        texts += [(2 * i, text), (2 * i + 1, changed(text, (37 * i + 11) % 155))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected(texts, 85)


def test_sketch_estimates_similarity_and_fills_all_coordinates():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2**63, 800, dtype=np.uint64)
    errors = []
    for size in (50, 200, 800):
        a = np.concatenate([common[:size], rng.integers(0, 2**63, size // 4, dtype=np.uint64)])
        b = np.concatenate([common[:size], rng.integers(0, 2**63, size // 4, dtype=np.uint64)])
        errors.append((sketch(a) == sketch(b)).mean() - size / (size + 2 * (size // 4)))
    assert max(map(abs, errors)) < 0.2
    one = sketch(shingle_set("single"))
    assert len(one) == COORDINATES and one.max() < 2**64 - 1


def test_empty_table(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
