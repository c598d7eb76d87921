"""A stored classifier scores new calls as the one just fitted does."""

from __future__ import annotations

import pytest

from tidemill.operators.models import ForestParams
from tidemill.plans import calls as c
from tidemill.plans.call_classifier import fit_classifier, load_classifier, save_classifier
from tidemill.sources.tables import read_source
from tidemill.workspace import fresh_folder


@pytest.fixture(scope="module")
def calls(spark, sf0001):
    return read_source(spark, sf0001, "call_records")


def test_stored_and_fitted_classifier_agree(spark, calls):
    forest = ForestParams(num_trees=5, max_depth=4)
    prepared = c.prepare(c.overall_features(calls))
    expected = {r.call_id: r.score for r in c.train_and_score(prepared, prepared.kept, forest)[1].collect()}
    split = prepared.table.select("call_id", "split")
    history = calls.join(split.where("split = 'train'"), "call_id", "left_semi")
    new = calls.join(split.where("split = 'test'"), "call_id", "left_semi").drop("label")
    root = fresh_folder(spark, "classifier")
    fitted = fit_classifier(history, forest)
    save_classifier(spark, fitted, root)
    stored = load_classifier(spark, root)
    scores = stored.score(new).collect()
    assert {r.call_id: r.score for r in scores} == expected  # the model never saw more than the history
    assert sorted(scores) == sorted(fitted.score(new).collect())
    assert all(r.prediction == int(r.score > 0.5) for r in scores)
    kept = prepared.values().join(prepared.preparation, "feature", "left_semi").where("value is null")
    missing = {r.call_id: r["count"] for r in kept.groupBy("call_id").count().collect()}
    assert {r.call_id: r.n_missing for r in scores} == {i: missing.get(i, 0) for i in expected}
    alone = new.where(new.call_id == scores[0].call_id)
    assert stored.score(alone).collect() == [scores[0]]


def test_calls_without_features(spark, calls):
    root = fresh_folder(spark, "classifier")
    fitted = fit_classifier(calls, ForestParams(num_trees=3, max_depth=3))
    save_classifier(spark, fitted, root)
    odd = [(1, None, None, None), (2, "{}", "no dict", "{'overall': {'never_seen': 1}}")]
    found = load_classifier(spark, root).score(spark.createDataFrame(odd, "call_id long, channel_1 string, channel_2 string, ratios string")).collect()
    assert len({r.score for r in found}) == 1 and {r.n_missing for r in found} == {len(fitted.states)}
