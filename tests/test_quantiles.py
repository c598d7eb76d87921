"""Exact quantiles with a sketch-located band, against NumPy."""

from __future__ import annotations

import random

import numpy as np

from tidemill.operators.quantiles import exact_quantiles


def test_matches_numpy_with_hot_values_and_tiny_groups(spark):
    rng = random.Random(1)
    rows = [(g, float(rng.choice([0, 0, 0, rng.random(), round(rng.random(), 2)]))) for g in range(3) for _ in range(4000)]
    rows += [(3, 1.0), (3, 2.0), (3, 3.0), (3, 4.0), (4, 7.0), (5, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert set(got) == {0, 1, 2, 3, 4}
    for g in range(5):
        values = np.array([v for gg, v in rows if gg == g and v is not None])
        assert np.allclose(got[g], np.percentile(values, [25, 50, 75]), rtol=0, atol=1e-12)


def test_extreme_probabilities(spark):
    df = spark.createDataFrame([(0, float(v)) for v in range(101)], "g int, v double")
    row = exact_quantiles(df, ["g"], "v", [0.0, 1.0, 0.333]).collect()[0]
    assert (row.q0, row.q1) == (0.0, 100.0) and abs(row.q2 - 33.3) < 1e-9
