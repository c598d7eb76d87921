"""Property tests: operators against brute force on random inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemill.functions import discounted_amount
from tidemill.operators import evaluation as ev
from tidemill.operators.features import stratified_split

FAST = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

scored_rows = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 20).map(lambda k: k / 20)), min_size=1, max_size=60
)


@FAST
@given(rows=scored_rows, ks=st.sets(st.integers(0, 20), min_size=1, max_size=6))
def test_sweep_matches_brute_force(spark, rows, ks):
    grid = sorted(k / 20 for k in ks)
    df = spark.createDataFrame(rows, "label int, score double")
    got = {r.threshold: r for r in ev.threshold_sweep(df, grid).collect()}
    pos = sum(1 for lab, _ in rows if lab == 1)
    for t in grid:
        flagged = [lab for lab, s in rows if s >= t]
        tp = sum(flagged)
        r = got[t]
        assert r.total_flagged == len(flagged)
        assert abs(r.precision - (tp / len(flagged) if flagged else 0.0)) < 1e-12
        assert abs(r.recall - (tp / pos if pos else 0.0)) < 1e-12
        den = len(flagged) + pos
        assert abs(r.f1 - (2 * tp / den if den else 0.0)) < 1e-12


@FAST
@given(rows=scored_rows)
def test_auc_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "label int, score double")
    got = ev.roc_auc(df).collect()[0]
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    if not pos or not neg:
        assert got.auc is None
    else:
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(got.auc - wins / (len(pos) * len(neg))) < 1e-12
    assert (got.n_pos, got.n_neg) == (len(pos), len(neg))


@FAST
@given(labels=st.lists(st.sampled_from([0, 1, 2, None]), min_size=1, max_size=80))
def test_split_counts_and_cover(spark, labels):
    df = spark.createDataFrame(list(enumerate(labels)), "key bigint, label int")
    rows = stratified_split(df, "label", "key", 0.2, 42, 5).collect()
    assert sorted(r.key for r in rows) == [k for k, lab in enumerate(labels) if lab is not None]
    for lab in {x for x in labels if x is not None}:
        n = labels.count(lab)
        test = [r for r in rows if r.label == lab and r.split == "test"]
        expected = int(Decimal(0.2 * n).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        assert len(test) == expected
        folds = [r.fold for r in rows if r.label == lab and r.split == "train"]
        assert all(f is not None and 0 <= f < 5 for f in folds)
        assert max(folds.count(f) for f in range(5)) - min(folds.count(f) for f in range(5)) <= 1 if folds else True


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    pairs=st.lists(
        st.tuples(st.integers(0, 10_000_000), st.integers(-10, 10)), min_size=1, max_size=200
    )
)
def test_discount_rounds_half_away_from_zero(spark, pairs):
    rows = [(Decimal(p) / 100, Decimal(d) / 100) for p, d in pairs]
    df = spark.createDataFrame(rows, "p decimal(12,2), d decimal(12,2)")
    got = [r[0] for r in df.select(discounted_amount("p", "d")).collect()]
    want = [(-(p * d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for p, d in rows]
    assert got == want
    assert df.select(F.sum(discounted_amount("p", "d"))).collect()[0][0] == sum(want)
