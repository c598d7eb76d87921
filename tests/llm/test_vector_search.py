from __future__ import annotations

import math
import random

from tidemill.llm import vector_search
from tidemill.llm.vector_search import top_k

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, k=10):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for q, query in usable:
        if q % 100 == 0:
            scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != q)[:k]
            result += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    return sorted(result)


def test_against_all_scores(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, top_k(table, "vec_id % 100 = 0").collect())) == expected(rows)


def test_ties_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 2)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 460)]
    rows += [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (503, [float("inf")] + [0.0] * 5), (600, [0.0] * 6)]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], VECTORS)
    assert sorted(map(tuple, top_k(table, "vec_id % 100 = 0").collect())) == expected(rows)


def test_repeated_query_rows(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(1, 60)]
    one, other = (100, [0.5, 1.0, 0.25, -0.5, 0.0, 1.0]), (100, [-1.0, 0.25, 0.5, 1.0, 0.5, 0.0])
    found = lambda queries: sorted(map(tuple, top_k(spark.createDataFrame(rows + queries, "vec_id long, embedding array<float>"), "vec_id % 100 = 0").collect()))
    assert found([one] * 3) == expected([*rows, one])
    assert found([one, other]) == sorted(expected([*rows, one]) + expected([*rows, other]))


def test_large_finite_components_count(spark):
    rows = [(0, [1e3, 2.0, 1.0]), (1, [3e6, -1.0, 0.0]), (2, [1e5, 1e7, 1e7]), (3, [-3e6, 0.5, 1.0]), (100, [1e2, 1e6, 1.0])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 100 = 0")
    in_long = lambda n: max(-(2**63 - 1), min(2**63 - 1, n))
    assert sorted(map(tuple, found.collect())) == [(*row[:3], in_long(row[3])) for row in expected(rows)]


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0]), (1, [0.5])]
    assert [tuple(r) for r in top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 100 = 0").collect()] == [(0, 1, 1, 524288)]
    assert top_k(spark.createDataFrame([], VECTORS), "vec_id % 100 = 0").collect() == []
