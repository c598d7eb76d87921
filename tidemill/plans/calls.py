"""Sales calls: dict-literal cells to features, profiles, a stratified split,
fitted preparation, tree-ensemble models and their evaluation.

Each call has three text cells (``channel_1`` for the customer, ``channel_2``
for the agent, ``ratios``) holding ``{'segments': {...}, 'overall': {...}}``.
Features are named ``<column>_overall_<key>`` for every overall key seen in
that column over the whole table, and ``<column>_<segment>_<key>`` for the
channel segments. The cells are parsed once, into maps. Features stay data: a
small table lists their names, values are rows ``call_id, feature, value``, and
models get one vector per call.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.functions.payloads import accept_repeated_keys
from tidemill.functions.literals import (
    NUMBERS, dict_of, map_key_count, number_dicts_at, numbers_at, parse_dict_cell,
)
from tidemill.operators import evaluation as ev
from tidemill.operators import models as ml
from tidemill.operators.features import (
    approx_medians,
    class_weights,
    fit_preparation,
    impute,
    prune_features,
    scaled,
    standardize,
    stratified_split,
    with_weight,
)
from tidemill.operators.profiling import class_distribution, feature_profile, preview, table_shape, table_shape_sql
from tidemill.sources.tables import read_source, spread
from tidemill.workspace import fresh_folder, store

CELL_COLUMNS = ["channel_1", "channel_2", "ratios"]
SEGMENT_COLUMNS = ["channel_1", "channel_2"]

SPLIT_SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
SPARSE_LIMIT = 0.95


# ---------------------------------------------------------------- parsing


def parse_dicts(calls: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep...`` and per cell column ``dict_<column>``, a variant that is NULL unless the text is a dict."""
    accept_repeated_keys(calls.sparkSession)
    parsed = spread(calls).select(*keep, *[parse_dict_cell(F.col(c)).alias(f"dict_{c}") for c in CELL_COLUMNS])
    return parsed.select(*keep, *[dict_of(F.col(f"dict_{c}")).alias(f"dict_{c}") for c in CELL_COLUMNS])


def dict_parse_report(calls: DataFrame) -> DataFrame:
    """One row per call and cell: whether it parsed, key counts, corrupt text."""
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("cell"),
            F.col(f"dict_{c}").isNotNull().alias("parsed"),
            map_key_count(_entries(f"dict_{c}", "overall")).alias("n_overall_keys"),
            map_key_count(_entries(f"dict_{c}", "segments")).alias("n_segments"),
            F.when(F.col(f"dict_{c}").isNull(), F.col(c)).alias("corrupt_text"),
        )
        for c in CELL_COLUMNS
    ])
    return parse_dicts(calls, ["call_id", *CELL_COLUMNS]).select("call_id", F.inline(cells))


def _entries(found: str, key: str) -> Column:
    return F.try_variant_get(F.col(found), f"$.{key}", "map<string,variant>")


# ---------------------------------------------------------------- features


def _value(cell: Column, name: Column) -> Column:
    """The number in a cell (``overall``, ``segments``) at a feature's place (``segment``, ``key``)."""
    in_segment = F.try_element_at(F.try_element_at(cell["segments"], name["segment"]), name["key"])
    return F.when(name["segment"].isNull(), F.try_element_at(cell["overall"], name["key"])).otherwise(in_segment)


@dataclass(frozen=True)
class CallFeatures:
    """``calls``: call_id, label and a map from cell column to its numbers.
    ``names``: each feature with its place: cell, segment (NULL: overall) and key."""

    calls: DataFrame
    names: DataFrame

    def values(self, calls: DataFrame | None = None, keep: Sequence[str] = ("call_id",)) -> DataFrame:
        """``keep..., feature, value``: every feature for every call (of ``calls``, if given)."""
        cells = (self.calls if calls is None else calls).select(*keep, F.explode("cells").alias("cell", "numbers"))
        value = _value(F.col("numbers"), F.col("place"))
        return cells.join(self.names, "cell").select(*keep, "feature", value.alias("value"))


def call_cells(calls: DataFrame, keep: Sequence[str], segment_columns: Sequence[str] = ()) -> DataFrame:
    """``keep...`` and ``cells``, a map from cell column to its numbers, stored."""
    no_segments = F.lit(None).cast(f"map<string,{NUMBERS}>")
    cells = []
    for c in CELL_COLUMNS:
        found = F.col(f"dict_{c}")
        segments = number_dicts_at(found, "segments") if c in segment_columns else no_segments
        cells += [F.lit(c), F.struct(numbers_at(found, "overall").alias("overall"), segments.alias("segments"))]
    return store(parse_dicts(calls, keep).select(*keep, F.create_map(*cells).alias("cells")), "call-cells")


def _features(calls: DataFrame, segment_columns: Sequence[str]) -> CallFeatures:
    parsed = call_cells(calls, ["call_id", "label"], segment_columns)
    numbers = parsed.select(F.explode("cells").alias("cell", "numbers"))
    overall = numbers.select("cell", F.lit(None).cast("string").alias("segment"), F.explode(F.map_keys("numbers.overall")).alias("key"))
    segments = numbers.select("cell", F.explode("numbers.segments").alias("segment", "found"))
    places = overall.union(segments.select("cell", "segment", F.explode(F.map_keys("found")).alias("key"))).distinct()
    feature = F.concat_ws("_", "cell", F.coalesce("segment", F.lit("overall")), "key")
    # a name with two places means the overall one: NULL sorts first
    place = F.min(F.struct("segment", "key", "cell")).alias("place")
    names = places.groupBy(feature.alias("feature")).agg(place).select("feature", "place.cell", "place")
    return CallFeatures(parsed, store(names, "feature-names"))


def overall_features(calls: DataFrame) -> CallFeatures:
    """Features from the overall dicts of all cells."""
    return _features(calls, ())


def segment_features(calls: DataFrame) -> CallFeatures:
    """Overall features plus those of each channel segment that is a dict."""
    return _features(calls, SEGMENT_COLUMNS)


# ---------------------------------------------------------------- profiles


def null_counts(features: CallFeatures) -> DataFrame:
    """Missing values per feature, plus a total row with feature NULL."""
    profile = feature_profile(features.values())
    per_feature = profile.select(
        "feature", F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
    )
    total = profile.agg(
        F.lit(None).cast("string").alias("feature"),
        F.sum("n_missing").cast("bigint").alias("n_missing"),
        (F.sum("n_missing") / F.sum("n_rows")).alias("missing_share"),
    )
    return per_feature.unionByName(total)


def constant_features(features: CallFeatures) -> DataFrame:
    return feature_profile(features.values()).where("n_distinct_le1").select(
        "feature", F.col("n_distinct_capped").alias("n_distinct")
    )


def sparse_features(features: CallFeatures, limit: float = SPARSE_LIMIT) -> DataFrame:
    share = F.col("n_missing") / F.col("n_rows")
    return feature_profile(features.values()).where(share > F.lit(limit)).select("feature", share.alias("missing_share"))


def boolean_features(features: CallFeatures) -> DataFrame:
    return feature_profile(features.values()).where("is_boolean").select("feature")


def top_missing(features: CallFeatures, k: int = 10) -> DataFrame:
    """The ``k`` features with the most missing values, ranked from 1."""
    counts = null_counts(features).where(F.col("feature").isNotNull())
    order = Window.orderBy(F.desc("n_missing"), "feature")
    top = counts.orderBy(F.desc("n_missing"), "feature").limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "n_missing")


# ---------------------------------------------------------------- split & preparation


def split_calls(calls: DataFrame) -> DataFrame:
    """``call_id, label, split, fold`` for every call with a label."""
    return stratified_split(calls.select("call_id", "label"), "label", "call_id", TEST_SHARE, SPLIT_SEED, FOLDS)


@dataclass(frozen=True)
class PreparedCalls:
    """Calls with their split, the pruning decision and fitted preparation."""

    features: CallFeatures
    table: DataFrame  # call_id, label, split, fold, cells
    pruning: DataFrame
    preparation: DataFrame  # one row per kept feature
    states: list[Row]  # the same with each feature's place, by name

    @property
    def kept(self) -> list[str]:
        return [s.feature for s in self.states]

    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.table.where(F.col("split") == "test")

    def values(self) -> DataFrame:
        """``call_id, split, feature, value`` before preparation."""
        return self.features.values(self.table, ["call_id", "split"])

    def vector(self, features: Sequence[str]) -> Column:
        """The standardized ``features`` of a row of ``table``, in name order."""
        wanted = set(features)
        return standardized_vector([s for s in self.states if s.feature in wanted])


def raw_value(state: Row | Column) -> Column:
    """A call's value of the feature that ``state`` describes, before preparation."""
    return _value(F.try_element_at(F.col("cells"), state["cell"]), state)


def state_array(states: Sequence[Row]) -> Column:
    """Place and fitted preparation of features, one element each."""
    return F.array(*[
        F.struct(
            F.lit(s.place.cell).alias("cell"), F.lit(s.place.segment).cast("string").alias("segment"),
            F.lit(s.place.key).alias("key"),
            *[F.lit(s[name]).cast("double").alias(name) for name in ("median", "mean", "sd_used")],
        )
        for s in states
    ])


def standardized_vector(states: Sequence[Row]) -> Column:
    """A call's prepared features, from its ``cells``."""
    number = lambda state: scaled(raw_value(state), state["median"], state["mean"], state["sd_used"])
    return array_to_vector(F.transform(state_array(states), number))


def prepare(features: CallFeatures, split: DataFrame | None = None) -> PreparedCalls:
    """Split, prune on train, and fit medians, means and sds on train.

    ``split`` holds ``call_id, split, fold`` where the split is given.
    The split calls are stored: pruning, fitting and every model read them again.
    """
    split = split_calls(features.calls).select("call_id", "split", "fold") if split is None else split
    table = store(features.calls.join(split, "call_id"), "split-calls")
    train = features.values(table.where(F.col("split") == "train"))
    pruning = store(prune_features(train, SPARSE_LIMIT), "pruning")
    preparation = fit_preparation(train.join(pruning.where("kept"), "feature", "left_semi"))
    states = preparation.join(features.names, "feature").orderBy("feature").collect()
    return PreparedCalls(features, table, pruning, preparation, states)


# ---------------------------------------------------------------- models

BASELINE_FOREST = ml.ForestParams(num_trees=100, max_depth=ml.UNLIMITED_DEPTH, feature_subset="sqrt", seed=42)
SEGMENT_FOREST = ml.ForestParams(num_trees=200, max_depth=20, feature_subset="sqrt", seed=42)
BOOSTED = ml.BoostedParams(max_iter=200, max_depth=6, step_size=0.1, seed=42)
# About 31 leaves per tree: a depth-5 tree has at most 32.
BOOSTED_BALANCED = ml.BoostedParams(max_iter=200, max_depth=5, step_size=0.1, seed=42)
TOP_K = 15

F1_GRID = ev.grid(10, 85, 5, 100)
FINE_F1_GRID = ev.grid(50, 925, 25, 1000)
SEGMENT_GRID = ev.grid(5, 94, 1, 100)
RECALL_FLOOR = 0.999

# Forest search space (minimum split size has no MLlib equal and is left out).
FOREST_GRID = {
    "num_trees": [100, 200, 300],
    "max_depth": [10, 20, 30, None],  # None: unlimited, MLlib's deepest trees
    "min_instances_per_node": [1, 2, 4],
    "feature_subset": ["sqrt", "log2", "all"],
    "bootstrap": [True, False],
}
FOREST_SAMPLES = 50
#: A grid small enough to try in full: 9 settings, 45 fits.
SMALL_FOREST_GRID = {
    "num_trees": [100],
    "max_depth": [10],
    "min_instances_per_node": [1, 2, 4],
    "feature_subset": ["sqrt", "log2", "all"],
    "bootstrap": [True],
}
SMALL_FOREST_SETTINGS = 9

# Boosted search space. L1/L2 leaf penalties have no MLlib equal and are not offered.
BOOSTED_GRID = {
    "max_iter": [100, 200, 300, 500],
    "max_depth": [3, 4, 5, 6, 7, 8],
    "step_size": [0.01, 0.05, 0.1, 0.15, 0.2],
    "subsampling_rate": [0.8, 0.9, 1.0],
    "feature_subset": ["0.8", "0.9", "1.0"],
    "positive_weight": [8, 9, 10, 11, 12],
    "min_instances_per_node": [1, 3, 5, 7],
    "min_info_gain": [0.0, 0.1, 0.2, 0.5],
}
BOOSTED_SAMPLES = 100


def _model_sets(p: PreparedCalls, features: list[str], weight: str, partitions: int, positive_weight: float = 9.0):
    """(train, test) frames with the vector of standardized ``features`` and a weight column."""
    weights = class_weights(p.train(), "label", positive_weight)
    table = with_weight(p.table, weights, "label", weight)
    rows = table.select("call_id", "label", "split", "fold", "weight", p.vector(features).alias(ml.FEATURES))
    train = ml.training_set(rows.where(F.col("split") == "train"), "call_id", partitions)
    return train, rows.where(F.col("split") == "test")


def train_and_score(p: PreparedCalls, features: list[str], params, weight: str = "balanced_weight"):
    """Fit on train calls only and score the test calls: (model, scores)."""
    train, test = _model_sets(p, features, weight, params.partitions)
    model = ml.fit(train, params)
    return model, ml.score(model, test, ["call_id", "label"])


def importances_frame(spark: SparkSession, model, features: list[str]) -> DataFrame:
    rows = ml.feature_importances(model, features)
    df = spark.createDataFrame(rows, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int")
    return df.select("feature", "importance", rank.alias("rank"))


def top_k_features(importances: DataFrame, k: int = TOP_K) -> list[str]:
    return [r["feature"] for r in importances.where(F.col("rank") <= k).orderBy("feature").collect()]


def retrain_top_features(p: PreparedCalls, model, k: int = TOP_K) -> tuple[DataFrame, float]:
    """Test scores of a baseline forest on the ``k`` features most important to
    ``model``, and the share of the kept features that this removes."""
    top = top_k_features(importances_frame(p.table.sparkSession, model, p.kept), k)
    return train_and_score(p, top, BASELINE_FOREST)[1], 1 - len(top) / len(p.kept)


def threshold_report(scores: DataFrame, grid: list[float], rule: str = "best_f1") -> DataFrame:
    """One row: the chosen threshold and its test metrics, with the test AUC.

    The scores are persisted while the sweep, the metrics and the AUC read
    them; the chosen threshold and the AUC are single numbers.
    """
    scores = scores.persist()
    try:
        sweep = ev.threshold_sweep(scores, grid)
        chosen = ev.best_f1_threshold(sweep) if rule == "best_f1" else ev.best_precision_at_recall(sweep, RECALL_FLOOR)
        t = chosen.collect()[0]["threshold"]
        metrics = ev.binary_metrics(scores, t).collect()[0]
        auc = ev.roc_auc(scores).collect()[0]["auc"]
    finally:
        scores.unpersist()
    row = (float(t), metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"], auc)
    return scores.sparkSession.createDataFrame(
        [row], "threshold double, accuracy double, precision double, recall double, f1 double, auc double"
    )


def _forest_setting(values: dict) -> ml.ForestParams:
    depth = ml.UNLIMITED_DEPTH if values["max_depth"] is None else values["max_depth"]
    return ml.ForestParams(
        num_trees=values["num_trees"], max_depth=depth, min_instances_per_node=values["min_instances_per_node"],
        feature_subset=values["feature_subset"], bootstrap=values["bootstrap"], seed=42,
    )


def _setting_text(values: dict) -> str:
    return ",".join(f"{k}={'unlimited' if v is None else str(v).lower()}" for k, v in values.items())


def _search_table(spark: SparkSession, texts: list[str], means: list[float]) -> DataFrame:
    df = spark.createDataFrame(list(zip(texts, means)), "setting string, mean_f1 double")
    rank = F.row_number().over(Window.orderBy(F.desc("mean_f1"), "setting")).cast("int")
    return df.select("setting", "mean_f1", rank.alias("rank"))


def forest_random_search(
    spark: SparkSession,
    p: PreparedCalls,
    scores_path: str | None = None,
    grid: dict = FOREST_GRID,
    samples: int = FOREST_SAMPLES,
) -> DataFrame:
    """``samples`` forest settings from ``grid`` (50 by default) scored by 5-fold
    positive-class F1; the best is refitted on all train calls and its test
    scores written to ``scores_path``."""
    values = ml.sample_settings(grid, samples, SPLIT_SEED)
    settings = [_forest_setting(v) for v in values]
    texts = [_setting_text(v) for v in values]
    train, test = _model_sets(p, p.kept, "balanced_weight", ml.ForestParams.partitions)
    means = ml.cross_validated_f1(train, settings, FOLDS, weight="weight")
    table = _search_table(spark, texts, means)
    best = settings[texts.index(table.where("rank = 1").collect()[0]["setting"])]
    scores = ml.score(ml.fit(train, best), test, ["call_id", "label"])
    if scores_path:
        scores.write.mode("overwrite").parquet(scores_path)
    return table


def _boosted_setting(values: dict) -> tuple[ml.BoostedParams, float]:
    params = ml.BoostedParams(
        max_iter=values["max_iter"], max_depth=values["max_depth"], step_size=values["step_size"],
        subsampling_rate=values["subsampling_rate"], feature_subset=values["feature_subset"],
        min_instances_per_node=values["min_instances_per_node"], min_info_gain=values["min_info_gain"], seed=42,
    )
    return params, float(values["positive_weight"])


def boosted_random_search(
    spark: SparkSession,
    p: PreparedCalls,
    scores_path: str | None = None,
    grid: dict = BOOSTED_GRID,
    samples: int = BOOSTED_SAMPLES,
) -> DataFrame:
    """``samples`` boosted-tree settings from ``grid`` (100 by default) scored by
    5-fold positive-class F1; the best is refitted on all train calls and its
    test scores written. Each positive weight gets its own weighted training
    set."""
    values = ml.sample_settings(grid, samples, SPLIT_SEED)
    sampled = [_boosted_setting(v) for v in values]
    by_weight: dict[float, list[int]] = {}
    for i, (_, w) in enumerate(sampled):
        by_weight.setdefault(w, []).append(i)
    means = [0.0] * len(sampled)
    sets = {}
    for w, idx in by_weight.items():
        train, test = _model_sets(p, p.kept, "fixed_weight", ml.BoostedParams.partitions, positive_weight=w)
        sets[w] = (train, test)
        got = ml.cross_validated_f1(train, [sampled[i][0] for i in idx], FOLDS, weight="weight")
        for i, m in zip(idx, got):
            means[i] = m
    texts = [_setting_text(v) for v in values]
    table = _search_table(spark, texts, means)
    best_i = texts.index(table.where("rank = 1").collect()[0]["setting"])
    params, w = sampled[best_i]
    train, test = sets[w]
    scores = ml.score(ml.fit(train, params), test, ["call_id", "label"])
    if scores_path:
        scores.write.mode("overwrite").parquet(scores_path)
    return table


@dataclass(frozen=True)
class ExperimentSettings:
    """Trainer settings of the model experiments."""

    baseline: ml.ForestParams = BASELINE_FOREST
    segment: ml.ForestParams = SEGMENT_FOREST
    boosted: ml.BoostedParams = BOOSTED
    boosted_balanced: ml.BoostedParams = BOOSTED_BALANCED
    forest_grid: tuple = tuple(FOREST_GRID.items())
    forest_samples: int = FOREST_SAMPLES
    boosted_grid: tuple = tuple(BOOSTED_GRID.items())
    boosted_samples: int = BOOSTED_SAMPLES


def model_comparison(
    spark: SparkSession,
    calls: DataFrame,
    workspace: str,
    include_boosted_search: bool = False,
    settings: ExperimentSettings = ExperimentSettings(),
) -> DataFrame:
    """Run the model experiments, choose each one's threshold on its test scores,
    and compare accuracy, precision, recall and F1 against the baseline forest.

    Experiments: baseline forest, tuned forest, top-15 forest, boosted,
    boosted with balanced weights, segment forest, and with
    ``include_boosted_search`` the tuned boosted trees (500 boosted fits).

    Returns ``model, metric, threshold, value, delta_pp, winner`` where
    ``winner`` marks the best model per metric (the first listed wins ties).
    """
    cfg = settings
    overall = prepare(overall_features(calls))
    experiments: list[tuple[str, DataFrame, list[float], str]] = []
    base_model, base = train_and_score(overall, overall.kept, cfg.baseline)
    experiments.append(("baseline_forest", base, F1_GRID, "best_f1"))
    forest_random_search(
        spark, overall, f"{workspace}/tuned_forest", dict(cfg.forest_grid), cfg.forest_samples
    )
    experiments.append(("tuned_forest", spark.read.parquet(f"{workspace}/tuned_forest"), F1_GRID, "best_f1"))
    top = top_k_features(importances_frame(spark, base_model, overall.kept))
    experiments.append(("top15_forest", train_and_score(overall, top, cfg.baseline)[1], F1_GRID, "best_f1"))
    experiments.append(
        ("boosted", train_and_score(overall, overall.kept, cfg.boosted, "fixed_weight")[1], F1_GRID, "best_f1")
    )
    experiments.append(
        ("boosted_balanced", train_and_score(overall, overall.kept, cfg.boosted_balanced)[1], F1_GRID, "best_f1")
    )
    if include_boosted_search:
        boosted_random_search(
            spark, overall, f"{workspace}/tuned_boosted", dict(cfg.boosted_grid), cfg.boosted_samples
        )
        experiments.append(
            ("tuned_boosted", spark.read.parquet(f"{workspace}/tuned_boosted"), FINE_F1_GRID, "recall_floor")
        )
    seg = prepare(segment_features(calls))
    experiments.append(
        ("segment_forest", train_and_score(seg, seg.kept, cfg.segment)[1], SEGMENT_GRID, "recall_floor")
    )

    scores = None
    chosen = None
    for name, sc, grid, rule in experiments:
        s = sc.select(F.lit(name).alias("model"), "call_id", "label", "score")
        sweep = ev.threshold_sweep(s, grid, by=["model"])
        if rule == "best_f1":
            pick = ev.best_f1_threshold(sweep, by=["model"]).select("model", "threshold")
        else:
            pick = ev.best_precision_at_recall(sweep.drop("model"), RECALL_FLOOR).select(
                F.lit(name).alias("model"), "threshold"
            )
        scores = s if scores is None else scores.unionByName(s)
        chosen = pick if chosen is None else chosen.unionByName(pick)
    comparison = ev.compare_models(scores, chosen, baseline="baseline_forest")
    order = [name for name, *_ in experiments]
    winners = ev.best_model_per_metric(comparison, order).select("metric", "model", F.lit(True).alias("winner"))
    return comparison.join(winners, ["metric", "model"], "left").select(
        "model", "metric", "threshold", "value", "delta_pp", F.coalesce("winner", F.lit(False)).alias("winner")
    )


# ---------------------------------------------------------------- queries


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "call_records")


def call_dict_parse_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dict_parse_report(_calls(spark, tables_dir))


def call_overall_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overall_features(_calls(spark, tables_dir)).values()


def call_segment_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_features(_calls(spark, tables_dir)).values()


def call_table_shape_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_shape(_calls(spark, tables_dir))


def call_class_distribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_distribution(_calls(spark, tables_dir), "label")


def call_feature_null_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(overall_features(_calls(spark, tables_dir)))


def call_constant_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constant_features(overall_features(_calls(spark, tables_dir)))


def call_sparse_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sparse_features(overall_features(_calls(spark, tables_dir)))


def call_boolean_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boolean_features(overall_features(_calls(spark, tables_dir)))


def call_top_missing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_missing(overall_features(_calls(spark, tables_dir)))


def call_records_preview_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(_calls(spark, tables_dir), "call_id", 5)


def call_stratified_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_calls(_calls(spark, tables_dir)).select("call_id", "label", "split")


def call_cv_folds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_calls(_calls(spark, tables_dir)).where(F.col("split") == "train").select("call_id", "label", "fold")


def call_prune_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = overall_features(_calls(spark, tables_dir))
    train = split_calls(f.calls).where(F.col("split") == "train").select("call_id")
    return prune_features(f.values(f.calls.join(train, "call_id")), SPARSE_LIMIT)


def call_preprocessor_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(overall_features(_calls(spark, tables_dir))).preparation


def call_impute_median_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return impute(p.values(), p.preparation)


def call_standardize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return standardize(p.values(), p.preparation)


def call_impute_median_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return approx_medians(p.values().where("split = 'train'").join(p.preparation, "feature", "left_semi"))


def call_class_weights_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = split_calls(_calls(spark, tables_dir)).where(F.col("split") == "train")
    return class_weights(train, "label")


# ---------------------------------------------------------------- expected-result SQL
#
# DuckDB statements over ``call_records``. Dict literals become JSON by the
# same token rewrite, then single quotes are swapped for double quotes (the
# cells hold no apostrophes inside keys or text values).

_CELLS_SQL = r"""
cells AS (
    SELECT call_id, label, 'channel_1' AS cell, channel_1 AS txt FROM call_records
    UNION ALL SELECT call_id, label, 'channel_2', channel_2 FROM call_records
    UNION ALL SELECT call_id, label, 'ratios', ratios FROM call_records),
norm AS (
    SELECT *, replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(txt,
              '(?i)\bnan\b', 'null', 'g'), '\bNone\b', 'null', 'g'), '\bTrue\b', '1', 'g'),
              '\bFalse\b', '0', 'g'), '''', '"') AS js
    FROM cells),
parsed AS (
    SELECT call_id, label, cell, txt,
           CASE WHEN json_valid(js) AND json_type(js) = 'OBJECT' THEN js END AS doc
    FROM norm),
okeys AS (
    SELECT DISTINCT cell, unnest(json_keys(doc, '$.overall')) AS key
    FROM parsed WHERE json_type(doc, '$.overall') = 'OBJECT'),
overall_long AS (
    SELECT c.call_id, c.label, k.cell || '_overall_' || k.key AS feature,
           TRY_CAST(json_extract_string(p.doc, '$.overall."' || k.key || '"') AS DOUBLE) AS value
    FROM (SELECT DISTINCT call_id, label FROM call_records) c
    CROSS JOIN okeys k
    LEFT JOIN parsed p ON p.call_id = c.call_id AND p.cell = k.cell)
"""

DICT_PARSE_SQL = "WITH " + _CELLS_SQL + """
SELECT call_id, cell, doc IS NOT NULL AS parsed,
       CAST(CASE WHEN json_type(doc, '$.overall') = 'OBJECT' THEN len(json_keys(doc, '$.overall')) END AS INTEGER)
           AS n_overall_keys,
       CAST(CASE WHEN json_type(doc, '$.segments') = 'OBJECT' THEN len(json_keys(doc, '$.segments')) END AS INTEGER)
           AS n_segments,
       CASE WHEN txt IS NOT NULL AND doc IS NULL THEN txt END AS corrupt_text
FROM parsed
"""

OVERALL_FEATURES_SQL = "WITH " + _CELLS_SQL + "SELECT call_id, feature, value FROM overall_long"

SEGMENT_FEATURES_SQL = "WITH " + _CELLS_SQL + """,
segs AS (
    SELECT p.call_id, p.cell, s.seg
    FROM parsed p, unnest(json_keys(p.doc, '$.segments')) s(seg)
    WHERE p.cell IN ('channel_1', 'channel_2') AND json_type(p.doc, '$.segments') = 'OBJECT'),
skeys AS (
    SELECT DISTINCT s.cell, s.seg, k.key
    FROM segs s JOIN parsed p ON p.call_id = s.call_id AND p.cell = s.cell,
         unnest(json_keys(p.doc, '$.segments."' || s.seg || '"')) k(key)
    WHERE json_type(p.doc, '$.segments."' || s.seg || '"') = 'OBJECT'),
seg_long AS (
    SELECT c.call_id, k.cell || '_' || k.seg || '_' || k.key AS feature,
           CASE WHEN json_type(p.doc, '$.segments."' || k.seg || '"') = 'OBJECT' THEN
               TRY_CAST(json_extract_string(p.doc, '$.segments."' || k.seg || '"."' || k.key || '"') AS DOUBLE)
           END AS value
    FROM (SELECT DISTINCT call_id FROM call_records) c
    CROSS JOIN skeys k
    LEFT JOIN parsed p ON p.call_id = c.call_id AND p.cell = k.cell)
SELECT call_id, feature, value FROM overall_long
UNION ALL
SELECT call_id, feature, value FROM seg_long WHERE feature NOT IN (SELECT feature FROM overall_long)
"""

_PROFILE_SQL = "WITH " + _CELLS_SQL + """,
profile AS (
    SELECT feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           count(DISTINCT value) AS n_distinct,
           coalesce(bool_and(value IN (0, 1)), true) AS is_boolean
    FROM overall_long GROUP BY feature)
"""

FEATURE_NULL_COUNTS_SQL = _PROFILE_SQL + """
SELECT feature, CAST(n_missing AS BIGINT) AS n_missing, n_missing / n_rows AS missing_share FROM profile
UNION ALL
SELECT NULL, CAST(sum(n_missing) AS BIGINT), sum(n_missing) / sum(n_rows) FROM profile
"""

CONSTANT_FEATURES_SQL = _PROFILE_SQL + """
SELECT feature, CAST(n_distinct AS BIGINT) AS n_distinct FROM profile WHERE n_distinct <= 1
"""

SPARSE_FEATURES_SQL = _PROFILE_SQL + """
SELECT feature, n_missing / n_rows AS missing_share FROM profile WHERE n_missing / n_rows > 0.95
"""

BOOLEAN_FEATURES_SQL = _PROFILE_SQL + "SELECT feature FROM profile WHERE is_boolean"

TOP_MISSING_SQL = _PROFILE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, feature) AS INTEGER) AS rank, feature,
       CAST(n_missing AS BIGINT) AS n_missing
FROM profile ORDER BY n_missing DESC, feature LIMIT 10
"""

CALL_TABLE_SHAPE_SQL = table_shape_sql("call_records")

CALL_CLASS_DISTRIBUTION_SQL = """
SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM call_records WHERE label IS NOT NULL GROUP BY label
"""

CALL_PREVIEW_SQL = "SELECT * FROM call_records ORDER BY call_id LIMIT 5"

_SPLIT_SQL = """
ranked AS (
    SELECT call_id, label,
           row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(call_id AS VARCHAR))) - 1 AS r,
           count(*) OVER (PARTITION BY label) AS n
    FROM call_records WHERE label IS NOT NULL),
split AS (
    SELECT call_id, label, CASE WHEN r < round(0.2 * n) THEN 'test' ELSE 'train' END AS split,
           CASE WHEN r >= round(0.2 * n) THEN CAST((r - round(0.2 * n)) % 5 AS INTEGER) END AS fold
    FROM ranked)
"""

STRATIFIED_SPLIT_SQL = "WITH " + _SPLIT_SQL + "SELECT call_id, label, split FROM split"
CV_FOLDS_SQL = "WITH " + _SPLIT_SQL + "SELECT call_id, label, fold FROM split WHERE split = 'train'"

CLASS_WEIGHTS_SQL = "WITH " + _SPLIT_SQL + """
SELECT label, count(*) AS n_rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight,
       CASE WHEN label = 1 THEN 9.0 ELSE 1.0 END AS fixed_weight
FROM split WHERE split = 'train' GROUP BY label
"""

_PREPARE_SQL = "WITH " + _CELLS_SQL + "," + _SPLIT_SQL + """,
train_long AS (
    SELECT o.* FROM overall_long o JOIN split s ON o.call_id = s.call_id WHERE s.split = 'train'),
prune AS (
    SELECT feature,
           count(DISTINCT value) <= 1 AS is_constant,
           (count(*) - count(value)) / count(*) > 0.95 AS is_sparse
    FROM train_long GROUP BY feature),
medians AS (
    SELECT t.feature, median(t.value) AS median
    FROM train_long t JOIN prune p ON p.feature = t.feature
    WHERE NOT p.is_constant AND NOT p.is_sparse GROUP BY t.feature),
state AS (
    SELECT m.feature, m.median, avg(coalesce(t.value, m.median)) AS mean,
           stddev_pop(coalesce(t.value, m.median)) AS sd
    FROM medians m JOIN train_long t ON t.feature = m.feature GROUP BY m.feature, m.median),
prepared AS (
    SELECT o.call_id, s.split, o.feature, coalesce(o.value, st.median) AS imputed,
           (coalesce(o.value, st.median) - st.mean) / CASE WHEN st.sd = 0 THEN 1 ELSE st.sd END AS scaled
    FROM overall_long o JOIN split s ON o.call_id = s.call_id JOIN state st ON st.feature = o.feature)
"""

PRUNE_FEATURES_SQL = _PREPARE_SQL + """
SELECT feature, NOT (is_constant OR is_sparse) AS kept,
       CASE WHEN is_constant AND is_sparse THEN 'constant,sparse' WHEN is_constant THEN 'constant'
            WHEN is_sparse THEN 'sparse' END AS reason
FROM prune
"""

PREPROCESSOR_STATE_SQL = _PREPARE_SQL + """
SELECT feature, median, mean, sd, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS sd_used FROM state
"""

IMPUTED_FEATURES_SQL = _PREPARE_SQL + "SELECT call_id, split, feature, imputed AS value FROM prepared"
STANDARDIZED_FEATURES_SQL = _PREPARE_SQL + "SELECT call_id, split, feature, scaled AS value FROM prepared"


def call_forest_baseline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return train_and_score(p, p.kept, BASELINE_FOREST)[1]


def call_boosted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return train_and_score(p, p.kept, BOOSTED, "fixed_weight")[1]


def call_boosted_balanced_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return train_and_score(p, p.kept, BOOSTED_BALANCED)[1]


def call_feature_importances_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    model, _ = train_and_score(p, p.kept, BASELINE_FOREST)
    return importances_frame(spark, model, p.kept)


def call_top15_forest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    model, _ = train_and_score(p, p.kept, BASELINE_FOREST)
    scores, removed = retrain_top_features(p, model)
    logging.getLogger(__name__).warning("the refit leaves out %.1f %% of the kept features", 100 * removed)
    return scores


def call_segment_forest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(segment_features(_calls(spark, tables_dir)))
    return train_and_score(p, p.kept, SEGMENT_FOREST)[1]


def call_classifier_baseline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole baseline job: one row of test metrics at the best-F1 threshold."""
    p = prepare(overall_features(_calls(spark, tables_dir)))
    _, scores = train_and_score(p, p.kept, BASELINE_FOREST)
    report = threshold_report(scores, F1_GRID)
    return report.select("*", F.lit(len(p.kept)).cast("int").alias("n_features"))


def call_forest_random_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return forest_random_search(spark, p, fresh_folder(spark, "forest_search_scores"))


def call_forest_grid_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated F1 of every setting of a small forest grid, best first."""
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return forest_random_search(spark, p, fresh_folder(spark, "forest_grid_scores"), SMALL_FOREST_GRID, SMALL_FOREST_SETTINGS)


def call_boosted_random_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = prepare(overall_features(_calls(spark, tables_dir)))
    return boosted_random_search(spark, p, fresh_folder(spark, "boosted_search_scores"))


def call_model_comparison_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_comparison(spark, _calls(spark, tables_dir), fresh_folder(spark, "model_comparison"))
