from __future__ import annotations

import math
import random

import pytest

from tidemill.llm import hard_negatives as module
from tidemill.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, label int, embedding array<double>, rank int"


def expected(rows, scale=256):
    rows = [
        (i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, own, a in {(i, label, tuple(v)) for i, label, v in rows if i % 100 == 0}:
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            found += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(found)


def mined(table):
    return sorted(map(tuple, hard_negatives(table, "vec_id % 100 = 0").collect()))


def test_against_all_scores(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    found = mined(table)
    assert found and found == expected([(r.vec_id, r.label, r.embedding) for r in table.collect()])


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(module, "TILE_VECTORS", 50)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 3)
    monkeypatch.setattr(module, "ANCHOR_RUN", 2)


def test_ties_many_copies_and_unusable_rows(spark, small_tiles):
    rng = random.Random(8)
    rows = [(i, i % 4, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(5)]) for i in range(400)]
    rows += [(i, i % 4, [0.5] * 5) for i in range(400, 620)]
    rows += [(700, 1, None), (701, 1, [None] * 5), (702, 1, [math.nan] * 5), (703, None, [1.0] * 5), (None, 1, [1.0] * 5), (800, 2, [0.0] * 5)]
    rows += [(900, 3, [3e9, -2e9, 0.0, 1.0, 1.0]), (901, 3, [1.0, 1e8, 1e8, 0.0, 0.0]), (902, 1, [1e4, 0.0, 0.0, 0.0, 0.0])]
    rows += [rows[300]] * 3  # an anchor sent again
    assert mined(spark.createDataFrame([(*row, 1) for row in rows], VECTORS)) == expected(rows)


def test_few_and_no_vectors(spark):
    assert mined(spark.createDataFrame([], VECTORS)) == []
    rows = [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9]), (3, 2, [0.5]), (4, 2, [])]
    assert mined(spark.createDataFrame([(*row, 1) for row in rows], VECTORS)) == [(0, 1, 1, 2, 65536, 58880)]
