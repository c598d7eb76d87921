"""Tree-ensemble classifiers on a prepared feature table, with MLlib.

Training data is a DataFrame with one vector column of features, a 0/1 label and
a weight column. It is laid out canonically and checkpointed before fitting (see
``training_set``).

Scores are the model's probability of label 1; the default prediction is 1
only when the score is above 0.5 (exactly 0.5 gives 0).
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.evaluation import ratio
from tidemill.workspace import checkpoint_root

FEATURES = "features"
UNLIMITED_DEPTH = 30  # MLlib's deepest tree


#: Most rows in a partition of a training set, and fewest while it has less than ``PARTITIONS`` of them.
ROWS_PER_PARTITION = 100_000
LEAST_ROWS_PER_PARTITION = 5_000
PARTITIONS = 12
#: Most forests that are grown at the same time to make up a large one.
FORESTS = 12


def training_set(df: DataFrame, key: str, partitions: int = PARTITIONS) -> DataFrame:
    """``df`` in a canonical layout, written to the checkpoint folder.

    Bootstrap sampling and row subsampling follow partition and row order,
    so the rows are hash-partitioned on ``key`` into a number of partitions
    that depends on their count alone and sorted on ``key`` within them: the
    same rows always give the same layout, however the upstream plan was
    executed, and the same seed gives the same model. Growing a deep tree costs
    far more than reading its rows, so a few thousand are worth a task of
    their own; but every task also sums up every node, so there are no more
    than ``partitions`` until these are full.
    The checkpoint cuts the lineage, so a lost executor re-reads the
    training set instead of re-running feature extraction.
    """
    checkpoint_root(df.sparkSession)
    rows = df.count()
    parts = max(1, min(partitions, -(-rows // LEAST_ROWS_PER_PARTITION)), -(-rows // ROWS_PER_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(key).checkpoint(eager=True)


@dataclass(frozen=True)
class ForestParams:
    #: Deep trees have so many nodes that summing them up in every task costs the most: tasks share trees and not rows.
    partitions: ClassVar[int] = 1

    num_trees: int = 100
    max_depth: int = UNLIMITED_DEPTH
    min_instances_per_node: int = 1
    feature_subset: str = "sqrt"
    bootstrap: bool = True
    seed: int = 42

    def estimator(self, label: str, weight: str | None) -> RandomForestClassifier:
        est = RandomForestClassifier(
            featuresCol=FEATURES,
            labelCol=label,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_instances_per_node,
            featureSubsetStrategy=self.feature_subset,
            bootstrap=self.bootstrap,
            seed=self.seed,
            cacheNodeIds=True,  # else every level walks all trees from their roots again
        )
        if weight:
            est.setWeightCol(weight)
        return est


@dataclass(frozen=True)
class BoostedParams:
    partitions: ClassVar[int] = PARTITIONS

    max_iter: int = 200
    max_depth: int = 6
    step_size: float = 0.1
    subsampling_rate: float = 1.0
    feature_subset: str = "all"
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    seed: int = 42

    def estimator(self, label: str, weight: str | None) -> GBTClassifier:
        est = GBTClassifier(
            featuresCol=FEATURES,
            labelCol=label,
            maxIter=self.max_iter,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            subsamplingRate=self.subsampling_rate,
            featureSubsetStrategy=self.feature_subset,
            minInstancesPerNode=self.min_instances_per_node,
            minInfoGain=self.min_info_gain,
            seed=self.seed,
        )
        if weight:
            est.setWeightCol(weight)
        return est


@dataclass(frozen=True)
class JoinedForest:
    """Forests grown apart on the same rows; all their trees count alike, as in one forest."""

    parts: tuple[RandomForestClassificationModel, ...]


def parts_of(model) -> tuple:
    """The MLlib models that ``model`` consists of."""
    return model.parts if isinstance(model, JoinedForest) else (model,)


def fit(train: DataFrame, params: ForestParams | BoostedParams, label: str = "label", weight: str | None = "weight"):
    """Fit on an assembled training set (``features``, label and weight).

    With more than ``LEAST_ROWS_PER_PARTITION`` rows, a forest is grown as up to
    ``FORESTS`` smaller ones at the same time.
    """
    forests = min(FORESTS, params.num_trees) if isinstance(params, ForestParams) else 1
    if forests == 1 or train.count() <= LEAST_ROWS_PER_PARTITION:
        return fit_at_once(train, params, label, weight)
    seeds = random.Random(params.seed).sample(range(1 << 31), forests)
    shares = [replace(params, num_trees=(params.num_trees + i) // forests, seed=seed) for i, seed in enumerate(seeds)]
    with ThreadPoolExecutor(max_workers=forests) as pool:
        return JoinedForest(tuple(pool.map(lambda share: fit_at_once(train, share, label, weight), shares)))


def fit_at_once(train: DataFrame, params: ForestParams | BoostedParams, label: str = "label", weight: str | None = "weight"):
    """Fit one MLlib model.

    Returns a copy of the fitted model without its training summary: the
    summary refers to the session, which must not travel with the model's
    scoring function to the executors.
    """
    data = train.withColumn(label, F.col(label).cast("double"))
    return params.estimator(label, weight).fit(data).copy()


def score(model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep..., score, prediction`` with the probability of label 1."""
    parts = parts_of(model)
    if len(parts) == 1:
        df, p = parts[0].transform(df), vector_to_array(F.col("probability"))[1]
    else:
        votes = []
        for i, part in enumerate(parts):
            df = part.transform(df, {part.probabilityCol: f"probability_{i}", part.rawPredictionCol: "", part.predictionCol: ""})
            votes.append(vector_to_array(F.col(f"probability_{i}"))[1] * part.getNumTrees)
        p = sum(votes[1:], votes[0]) / sum(part.getNumTrees for part in parts)
    return df.select(
        *keep, p.alias("score"), (p > F.lit(0.5)).cast("int").alias("prediction")
    )


def feature_importances(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """``(feature, importance)`` pairs from the fitted model; they sum to 1."""
    parts = parts_of(model)
    if len(parts) == 1:
        return list(zip(features, parts[0].featureImportances.toArray().tolist()))
    values = sum(part.featureImportances.toArray() * part.getNumTrees for part in parts)
    return list(zip(features, (values / (values.sum() or 1.0)).tolist()))


# ---------------------------------------------------------------- search


def sample_settings(grid: Mapping[str, Sequence], n: int, seed: int = 42) -> list[dict]:
    """``n`` distinct settings drawn without replacement from the full grid."""
    keys = list(grid)
    combos = list(itertools.product(*[grid[k] for k in keys]))
    picked = random.Random(seed).sample(combos, min(n, len(combos)))
    return [dict(zip(keys, c)) for c in picked]


def positive_f1(scored: DataFrame) -> float:
    """Positive-class F1 of the default predictions."""
    pos = F.col("label") == 1
    hit = F.col("prediction") == 1
    row = scored.agg(
        ratio(2 * F.count_if(pos & hit), 2 * F.count_if(pos & hit) + F.count_if(~pos & hit) + F.count_if(pos & ~hit)).alias("f1")
    ).collect()[0]
    return float(row["f1"])


def cross_validated_f1(
    data: DataFrame,
    settings: Sequence[ForestParams | BoostedParams],
    folds: int,
    weight: str | None,
    parallelism: int = 8,
) -> list[float]:
    """Mean positive-class F1 over ``folds`` folds (column ``fold``) per setting.

    Each (setting, fold) fit is a separate Spark job; they are submitted from
    a thread pool so several fits share the cluster at once.
    """
    tasks = [(i, k) for i in range(len(settings)) for k in range(folds)]

    def run(task: tuple[int, int]) -> tuple[int, float]:
        i, k = task
        model = fit_at_once(data.where(F.col("fold") != k), settings[i], weight=weight)
        return i, positive_f1(score(model, data.where(F.col("fold") == k), ["label"]))

    sums = [0.0] * len(settings)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for i, f1 in pool.map(run, tasks):
            sums[i] += f1
    return [s / folds for s in sums]
