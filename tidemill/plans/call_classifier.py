"""A call classifier that is fitted once, stored, and used in later runs.

What is stored is all that scoring needs: the place of each feature in a call's
text, its fitted preparation, and the model. New calls are scored from that
alone, so the labelled calls can be gone by then.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import models as ml
from tidemill.plans.calls import (
    BASELINE_FOREST, call_cells, overall_features, prepare, raw_value, standardized_vector, state_array, train_and_score,
)
from tidemill.sources.versions import VersionedTables

STATE = "feature string, place struct<segment:string,key:string,cell:string>, median double, mean double, sd_used double"


@dataclass(frozen=True)
class CallClassifier:
    """``states``: one row per feature of the model, in its order."""

    states: list[Row]
    model: RandomForestClassificationModel | ml.JoinedForest

    def score(self, calls: DataFrame) -> DataFrame:
        """``call_id, score, prediction, n_missing`` for calls without labels.

        ``n_missing`` counts the features that a call lacks and that take the median
        of the labelled calls; a call whose text is no dict lacks them all. Features
        that the classifier doesn't know are ignored.
        """
        cells = call_cells(calls, ["call_id"])
        missing = F.size(F.filter(state_array(self.states), lambda state: raw_value(state).isNull()))
        rows = cells.select("call_id", missing.alias("n_missing"), standardized_vector(self.states).alias(ml.FEATURES))
        return ml.score(self.model, rows, ["call_id", "n_missing"]).select("call_id", "score", "prediction", "n_missing")


def fit_classifier(labelled: DataFrame, params: ml.ForestParams = BASELINE_FOREST) -> CallClassifier:
    """Fit preparation and forest on all ``labelled`` calls."""
    features = overall_features(labelled)
    everything = features.calls.select("call_id", F.lit("train").alias("split"), F.lit(None).cast("int").alias("fold"))
    prepared = prepare(features, everything)
    return CallClassifier(prepared.states, train_and_score(prepared, prepared.kept, params)[0])


def save_classifier(spark: SparkSession, classifier: CallClassifier, root: str) -> None:
    """Make ``classifier`` the current one under ``root``; until it is whole, the former one stays."""
    parts = ml.parts_of(classifier.model)
    folders = [f"{root}/models/{uuid.uuid4().hex[:12]}" for _ in parts]
    for part, folder in zip(parts, folders):
        part.save(folder)
    states = [tuple(state[name] for name in ("feature", "place", "median", "mean", "sd_used")) for state in classifier.states]
    VersionedTables(spark, root).publish({
        "preparation": spark.createDataFrame(states, STATE).coalesce(1),
        "model": spark.createDataFrame([(folder,) for folder in folders], "folder string").coalesce(1),
    })


def load_classifier(spark: SparkSession, root: str) -> CallClassifier:
    """The current classifier under ``root``."""
    stored = VersionedTables(spark, root)
    states = stored.read("preparation").orderBy("feature").collect()
    parts = tuple(RandomForestClassificationModel.load(row.folder) for row in stored.read("model").collect())
    return CallClassifier(states, parts[0] if len(parts) == 1 else ml.JoinedForest(parts))
