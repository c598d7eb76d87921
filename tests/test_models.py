"""Model invariants: score range, determinism, train-only fitting, importances,
and the quality floor on a learnable call table."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tidemill.operators import evaluation as ev
from tidemill.operators import models as ml
from tidemill.plans import calls as c
from tidemill.plans.call_classifier import CallClassifier, load_classifier, save_classifier

SMALL_FOREST = ml.ForestParams(num_trees=10, max_depth=5, seed=42)
SMALL_BOOSTED = ml.BoostedParams(max_iter=5, max_depth=3, seed=42)


def _calls(spark, sf001):
    return spark.read.parquet(f"{sf001}/call_records.parquet")


def test_training_rows_are_spread_by_their_count(spark):
    for rows, parts in ((0, 1), (5_000, 1), (12_000, 3), (300_000, 12), (1_300_000, 13)):
        assert ml.training_set(spark.range(rows), "id").rdd.getNumPartitions() == parts


def test_scores_are_probabilities_and_repeat(spark, sf001):
    p = c.prepare(c.overall_features(_calls(spark, sf001)))
    for params, weight in ((SMALL_FOREST, "balanced_weight"), (SMALL_BOOSTED, "fixed_weight")):
        _, first = c.train_and_score(p, p.kept, params, weight)
        _, second = c.train_and_score(p, p.kept, params, weight)
        rows = sorted(first.collect())
        assert rows == sorted(second.collect())
        assert all(0.0 <= r.score <= 1.0 and r.prediction == int(r.score > 0.5) for r in rows)
        assert {r.call_id for r in rows} == {r.call_id for r in p.test().collect()}


def test_test_rows_never_influence_fitting(spark, sf001):
    calls = _calls(spark, sf001)
    p = c.prepare(c.overall_features(calls))
    test_ids = [r.call_id for r in p.test().select("call_id").collect()]
    # Garble every test call's cells; the split, pruning and fitted state must not move.
    garbled = calls.withColumn(
        "channel_1", F.when(F.col("call_id").isin(test_ids), F.lit("{'overall': {'pitch_mean': 1e9}}")).otherwise(F.col("channel_1"))
    )
    q = c.prepare(c.overall_features(garbled))
    assert q.states == p.states
    assert sorted(q.pruning.collect()) == sorted(p.pruning.collect())
    model_a, _ = c.train_and_score(p, p.kept, SMALL_FOREST)
    model_b, _ = c.train_and_score(q, q.kept, SMALL_FOREST)
    assert len(test_ids) > 0
    def trees(model) -> str:
        return model.toDebugString.split("\n", 1)[1]  # drop the header, which names the model's uid

    assert trees(model_a) == trees(model_b)


def test_importances_sum_to_one(spark, sf001):
    p = c.prepare(c.overall_features(_calls(spark, sf001)))
    model, _ = c.train_and_score(p, p.kept, SMALL_FOREST)
    imp = c.importances_frame(spark, model, p.kept).collect()
    assert len(imp) == len(p.kept)
    assert math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-9)
    assert sorted(r.rank for r in imp) == list(range(1, len(imp) + 1))
    assert all(r.importance >= 0 for r in imp)


def test_quality_floor_on_learnable_calls(spark):
    # Made-up calls: the label follows two overall features of the customer channel.
    n = 1200
    base = spark.range(n).select(
        F.col("id").alias("call_id"),
        F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("noise"), F.rand(4).alias("z"),
    )
    cell = "{'segments': {'segment_1': {'a': %s}}, 'overall': {'a': %s, 'b': %s, 'z': %s, 'flag': %s}}"
    calls = base.select(
        "call_id",
        F.format_string(cell, "a", "a", "b", "z", F.when(F.col("z") > 0.5, "True").otherwise("False")).alias("channel_1"),
        F.format_string(cell, "z", "z", "noise", "a", F.lit("nan")).alias("channel_2"),
        F.format_string("{'segments': {}, 'overall': {'r': %s}}", "noise").alias("ratios"),
        ((F.col("a") + 0.5 * F.col("b") + 0.3 * F.col("noise")) > 1.15).cast("bigint").alias("label"),
    )
    p = c.prepare(c.overall_features(calls))
    _, scores = c.train_and_score(p, p.kept, c.BASELINE_FOREST)
    auc = ev.roc_auc(scores).collect()[0].auc
    assert auc >= 0.70
    report = c.threshold_report(scores, c.F1_GRID).collect()[0]
    assert all(0.0 <= v <= 1.0 for v in (report.accuracy, report.precision, report.recall, report.f1))


def test_large_forests_grow_as_several_at_once(spark, tmp_path):
    rows = spark.range(6_000).select("id", *[F.rand(i).alias(f"f{i}") for i in range(3)], F.lit(1.0).alias("weight"))
    rows = rows.withColumn("label", (F.col("f0") > 0.7).cast("int")).withColumn(ml.FEATURES, array_to_vector(F.array("f0", "f1", "f2")))
    params = ml.ForestParams(num_trees=14, max_depth=4)
    train = ml.training_set(rows, "id", params.partitions)
    assert train.rdd.getNumPartitions() == 1
    model = ml.fit(train, params)
    parts = ml.parts_of(model)
    assert len(parts) == ml.FORESTS and sum(part.getNumTrees for part in parts) == 14
    scores = {r.id: r.score for r in ml.score(model, rows, ["id"]).collect()}
    again = {r.id: r.score for r in ml.score(ml.fit(train, params), rows, ["id"]).collect()}
    assert scores == again and all(0.0 <= value <= 1.0 for value in scores.values())
    # every tree has the same say, whichever part it belongs to
    features = rows.where("id = 7").first()[ml.FEATURES]
    votes = [tree.predictProbability(features)[1] for part in parts for tree in part.trees]
    assert math.isclose(scores[7], sum(votes) / 14, abs_tol=1e-9)
    importances = dict(ml.feature_importances(model, ["f0", "f1", "f2"]))
    assert math.isclose(sum(importances.values()), 1.0, abs_tol=1e-9) and max(importances, key=importances.get) == "f0"
    stored = CallClassifier([], model)
    save_classifier(spark, stored, str(tmp_path))
    loaded = load_classifier(spark, str(tmp_path)).model
    assert {r.id: r.score for r in ml.score(loaded, rows, ["id"]).collect()} == scores


def test_sampled_settings_are_distinct_and_repeat():
    a = ml.sample_settings(c.FOREST_GRID, 50, 42)
    assert a == ml.sample_settings(c.FOREST_GRID, 50, 42)
    assert len({tuple(sorted(s.items(), key=lambda kv: kv[0])) for s in a}) == 50
    assert len({c._setting_text(s) for s in a}) == 50


def test_searches_and_comparison_end_to_end(spark, sf001):
    from tidemill.workspace import fresh_folder

    calls = _calls(spark, sf001)
    p = c.prepare(c.overall_features(calls))
    forest_grid = {"num_trees": [3, 5], "max_depth": [2, None], "min_instances_per_node": [1],
                   "feature_subset": ["sqrt"], "bootstrap": [True]}
    root = fresh_folder(spark, "test_search")
    table = c.forest_random_search(spark, p, f"{root}/f", forest_grid, 3).collect()
    assert sorted(r["rank"] for r in table) == [1, 2, 3]
    assert all(0.0 <= r.mean_f1 <= 1.0 for r in table)
    assert spark.read.parquet(f"{root}/f").count() == p.test().count()
    boosted_grid = {"max_iter": [2, 3], "max_depth": [2], "step_size": [0.1], "subsampling_rate": [1.0],
                    "feature_subset": ["1.0"], "positive_weight": [8, 9], "min_instances_per_node": [1],
                    "min_info_gain": [0.0]}
    table = c.boosted_random_search(spark, p, f"{root}/b", boosted_grid, 3).collect()
    assert len({r.setting for r in table}) == 3 and {r["rank"] for r in table} == {1, 2, 3}
    quick = c.ExperimentSettings(
        baseline=SMALL_FOREST, segment=SMALL_FOREST, boosted=SMALL_BOOSTED, boosted_balanced=SMALL_BOOSTED,
        forest_grid=tuple(forest_grid.items()), forest_samples=2,
        boosted_grid=tuple(boosted_grid.items()), boosted_samples=2,
    )
    cmp = c.model_comparison(spark, calls, f"{root}/cmp", include_boosted_search=True, settings=quick).collect()
    models = {r.model for r in cmp}
    assert models == {"baseline_forest", "tuned_forest", "top15_forest", "boosted", "boosted_balanced",
                      "tuned_boosted", "segment_forest"}
    assert len(cmp) == 7 * 4
    assert sum(r.winner for r in cmp) == 4
    assert all(r.delta_pp == 0.0 for r in cmp if r.model == "baseline_forest")
