"""Evaluation operators on small hand-built score tables and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemill.operators import evaluation as ev

TIES = [(0, 0.1), (0, 0.2), (1, 0.2), (0, 0.5), (1, 0.5), (1, 0.9)]


@pytest.fixture()
def ties(spark):
    return spark.createDataFrame([(i, lab, s) for i, (lab, s) in enumerate(TIES)], "id bigint, label int, score double")


def _brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_with_ties(ties):
    row = ev.roc_auc(ties).collect()[0]
    assert abs(row.auc - 7 / 9) < 1e-12 and (row.n_pos, row.n_neg) == (3, 3)


def test_auc_matches_brute_force_on_many_ties(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), rng.randint(0, 40) / 40) for _ in range(3000)]
    df = spark.createDataFrame([(lab, s) for lab, s in rows], "label int, score double")
    exact = _brute_auc(rows)
    assert abs(ev.roc_auc(df).collect()[0].auc - exact) < 1e-12
    assert abs(ev.roc_auc_binned(df).collect()[0].auc - exact) < 0.005
    cont = [(rng.randint(0, 1), rng.random()) for _ in range(2500)]
    df2 = spark.createDataFrame(cont, "label int, score double")
    assert abs(ev.roc_auc(df2).collect()[0].auc - _brute_auc(cont)) < 1e-12
    assert abs(ev.roc_auc_binned(df2).collect()[0].auc - _brute_auc(cont)) < 0.005


def test_auc_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    row = ev.roc_auc(df).collect()[0]
    assert row.auc is None and (row.n_pos, row.n_neg) == (2, 0)


def test_sweep_table(ties):
    sweep = {r.threshold: r for r in ev.threshold_sweep(ties, [0.10, 0.15, 0.20, 0.50, 0.95]).collect()}
    expect = {0.10: (6, 1 / 2, 1, 2 / 3), 0.15: (5, 3 / 5, 1, 3 / 4), 0.20: (5, 3 / 5, 1, 3 / 4),
              0.50: (3, 2 / 3, 2 / 3, 2 / 3), 0.95: (0, 0, 0, 0)}
    for t, (n, p, r, f) in expect.items():
        got = sweep[t]
        assert got.total_flagged == n
        assert (round(got.precision, 12), round(got.recall, 12), round(got.f1, 12)) == (round(p, 12), round(r, 12), round(f, 12))
    best = ev.best_f1_threshold(ev.threshold_sweep(ties, [0.10, 0.15, 0.20, 0.50, 0.95])).collect()[0]
    assert best.threshold == 0.15
    rule = ev.best_precision_at_recall(ev.threshold_sweep(ties, [0.10, 0.15, 0.20, 0.50, 0.95])).collect()[0]
    assert (rule.threshold, rule.rule) == (0.15, "recall_floor")
    fallback = ev.best_precision_at_recall(ev.threshold_sweep(ties, [0.50, 0.95])).collect()[0]
    assert (fallback.threshold, fallback.rule) == (0.5, "best_f1")
    assert ev.strict_threshold(ties).collect()[0].threshold == 0.2


def test_grid_points_are_exact_decimals():
    assert ev.grid(10, 85, 5, 100)[2] == 0.2
    assert len(ev.grid(10, 85, 5, 100)) == 16 and len(ev.grid(50, 925, 25, 1000)) == 36


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "label int, score double")
    row = ev.binary_metrics(df, 0.5).collect()[0]
    assert (row.tp, row.fp, row.fn, row.tn, row.precision, row.recall, row.f1, row.accuracy) == (0, 0, 0, 2, 0.0, 0.0, 0.0, 1.0)
    assert ev.strict_threshold(df).collect()[0].asDict() == {"threshold": None, "precision": 0.0, "recall": 0.0, "f1": 0.0}


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    neg = np.round(rng.random(500), 3)
    pos = np.round(rng.random(80) * 0.5 + 0.5, 2)
    rows = [(0, float(s)) for s in neg] + [(1, float(s)) for s in pos] + [(2, 0.7), (2, 0.7)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = ev.score_histogram(df, {0: 50, 1: 20}, default_bins=4).collect()
    for label, values, bins in ((0, neg, 50), (1, pos, 20), (2, np.array([0.7, 0.7]), 4)):
        counts, edges = np.histogram(values, bins=bins)
        mine = sorted((r.bin, r.n_rows, r.bin_low, r.density) for r in got if r.label == label)
        assert [m[1] for m in mine] == counts.tolist()
        assert np.allclose([m[2] for m in mine], edges[:-1])
        dens, _ = np.histogram(values, bins=bins, density=True)
        assert np.allclose([m[3] for m in mine], dens)


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(0.5, 0.1, 400), [0.0, 1.4, 1.5]])
    df = spark.createDataFrame([(0, float(v)) for v in values], "label int, score double")
    row = ev.score_box_stats(df).collect()[0]
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    inside = values[(values >= q1 - 1.5 * iqr) & (values <= q3 + 1.5 * iqr)]
    assert np.allclose([row.q1, row.median, row.q3], [q1, med, q3])
    assert (row.lower_whisker, row.upper_whisker) == (inside.min(), inside.max())
    assert row.n_outliers == len(values) - len(inside)
    approx = ev.score_box_stats_approx(df).collect()[0]
    ranks = np.sort(values)
    for got, p in ((approx.q1, 0.25), (approx.median, 0.5), (approx.q3, 0.75)):
        pos = np.searchsorted(ranks, got)
        assert abs(pos - p * (len(values) - 1)) <= 0.01 * len(values) + 1


def test_report_and_distribution(ties):
    rep = {r["class"]: r for r in ev.classification_report(ties, 0.5).collect()}
    assert rep["1"].support == 3 and abs(rep["1"].precision - 2 / 3) < 1e-12
    assert abs(rep["accuracy"].f1 - 4 / 6) < 1e-12 and rep["accuracy"].precision is None
    dist = {r.value: r for r in ev.prediction_distribution(ties, 0.5).collect()}
    assert (dist[1].n_predicted, dist[0].n_true) == (3, 3)


def test_compare_and_winners(spark):
    rows = [(m, i, lab, s) for m, off in (("a", 0.0), ("b", 0.1)) for i, (lab, s) in enumerate(TIES)
            for s in [min(1.0, s + (off if lab == 1 else 0.0))]]
    scores = spark.createDataFrame(rows, "model string, id bigint, label int, score double")
    best = ev.best_f1_threshold(ev.threshold_sweep(scores, [0.1, 0.15, 0.2, 0.5], by=["model"]), by=["model"])
    cmp = ev.compare_models(scores, best, baseline="a")
    got = {(r.model, r.metric): r for r in cmp.collect()}
    assert got[("a", "f1")].delta_pp == 0.0
    assert got[("b", "f1")].value >= got[("a", "f1")].value
    winners = {r.metric: r.model for r in ev.best_model_per_metric(cmp, ["a", "b"]).collect()}
    assert winners["recall"] == "a"  # equal recall: the first listed model wins
