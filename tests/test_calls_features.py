"""Call-cell parsing, features, profiles, split and fitted preparation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidemill.functions.literals import dict_of, number_dicts_at, numbers_at, parse_dict_cell
from tidemill.operators.features import approx_medians, fit_preparation, prune_features, stratified_split
from tidemill.plans import calls as c
from tests.oracle import assert_matches_sql

CASES = [
    (c.call_dict_parse_query, c.DICT_PARSE_SQL),
    (c.call_overall_features_query, c.OVERALL_FEATURES_SQL),
    (c.call_segment_features_query, c.SEGMENT_FEATURES_SQL),
    (c.call_feature_null_counts_query, c.FEATURE_NULL_COUNTS_SQL),
    (c.call_constant_features_query, c.CONSTANT_FEATURES_SQL),
    (c.call_sparse_features_query, c.SPARSE_FEATURES_SQL),
    (c.call_boolean_features_query, c.BOOLEAN_FEATURES_SQL),
    (c.call_top_missing_query, c.TOP_MISSING_SQL),
    (c.call_table_shape_query, c.CALL_TABLE_SHAPE_SQL),
    (c.call_class_distribution_query, c.CALL_CLASS_DISTRIBUTION_SQL),
    (c.call_records_preview_query, c.CALL_PREVIEW_SQL),
    (c.call_stratified_split_query, c.STRATIFIED_SPLIT_SQL),
    (c.call_cv_folds_query, c.CV_FOLDS_SQL),
    (c.call_class_weights_query, c.CLASS_WEIGHTS_SQL),
    (c.call_prune_features_query, c.PRUNE_FEATURES_SQL),
    (c.call_preprocessor_state_query, c.PREPROCESSOR_STATE_SQL),
    (c.call_impute_median_query, c.IMPUTED_FEATURES_SQL),
    (c.call_standardize_query, c.STANDARDIZED_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, sf001, odd_dir, query, sql):
    for d in (sf001, odd_dir):
        assert_matches_sql(query(spark, d), d, sql, digits=6)


def test_parse_tokens_and_corrupt_text(spark):
    # Cell texts made up for the test.
    texts = [
        "{'segments': {'segment_1': {'f0': 2}}, 'overall': {'f0': 1.5, 'flag': True, 'db_max': nan, 'resonance': NaN}}",
        "{'segments': {'segment_1': None, 'segment_2': 'oops'}, 'overall': {'f0': NAN, 'x': None, 'no': False}}",
        "{'segments': {}, 'overall': {'f0': 1",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(dict_of(parse_dict_cell(F.col("t"))).alias("d"))
    rows = df.select(numbers_at(F.col("d"), "overall").alias("overall"), number_dicts_at(F.col("d"), "segments").alias("segments")).collect()
    assert rows[0].overall == {"f0": 1.5, "flag": 1.0, "db_max": None, "resonance": None}
    assert rows[1].overall == {"f0": None, "x": None, "no": 0.0}
    assert rows[1].segments == {"segment_1": None, "segment_2": None}
    assert rows[2].overall is None and rows[3].overall is None


def _made_up_calls(spark, cells):
    """Calls made up for the test, with the given texts in the first cell."""
    rows = [(i, 0, text, None, None) for i, text in enumerate(cells)]
    return spark.createDataFrame(rows, "call_id long, label long, channel_1 string, channel_2 string, ratios string")


def test_only_one_whole_dict_parses(spark):
    texts = {
        "{'segments': 'text', 'overall': {'q': 2}}": True,
        "{'overall': {'q': 2}} and more": False,
        "{'overall': {'q': 2}}, {'overall': {}}": False,
        "{'overall': {'q': 2}}], [{}": False,
        "'text'": False,
        "[1]": False,
        "": False,
        "{}": True,
    }
    report = c.dict_parse_report(_made_up_calls(spark, texts)).where("cell = 'channel_1'").orderBy("call_id").collect()
    assert [r.parsed for r in report] == list(texts.values())
    assert [r.corrupt_text for r in report] == [None if ok else text for text, ok in texts.items()]
    assert (report[0].n_overall_keys, report[0].n_segments) == (1, None)


def test_names_apart_by_case_and_segments_that_are_no_dicts(spark):
    calls = _made_up_calls(spark, [
        "{'overall': {'x': 1, 'X': 2}, 'segments': {'s': {'q': 5}}}",
        "{'overall': {'x': 3}, 'segments': {'s': '{\\'q\\': 3}', 'overall': {'X': 9}}}",
    ])
    got = {(r.call_id, r.feature): r.value for r in c.segment_features(calls).values().collect()}
    assert got == {
        (0, "channel_1_overall_x"): 1, (0, "channel_1_overall_X"): 2, (0, "channel_1_s_q"): 5,
        (1, "channel_1_overall_x"): 3, (1, "channel_1_overall_X"): None, (1, "channel_1_s_q"): None,
    }


def _long(spark, values, feature="x"):
    return spark.createDataFrame([(feature, v) for v in values], "feature string, value double")


def test_median_and_population_sd(spark):
    state = fit_preparation(_long(spark, [1.0, 2.0, 3.0, 4.0])).collect()[0]
    assert (state.median, state.mean) == (2.5, 2.5)
    assert round(state.sd, 6) == 1.118034
    state = fit_preparation(_long(spark, [1.0, 2.0, 3.0, 4.0, None])).collect()[0]
    assert state.median == 2.5
    assert math.isclose(state.sd, 1.0)  # the NULL is imputed with 2.5 before scaling statistics


def test_prune_bounds(spark):
    # 100 rows: a has 95 NULLs (kept), b has 96 (dropped); both vary.
    a = _long(spark, [float(i) if i >= 95 else None for i in range(100)], "a")
    b = _long(spark, [float(i) if i >= 96 else None for i in range(100)], "b")
    got = {r.feature: (r.kept, r.reason) for r in prune_features(a.union(b).union(_long(spark, [7.0] * 100, "k"))).collect()}
    assert got == {"a": (True, None), "b": (False, "sparse"), "k": (False, "constant")}


def test_split_is_exact_and_stable(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("key"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    split = stratified_split(df, "label", "key", 0.2, 42, 5)
    counts = {(r.label, r.split): r.n for r in split.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    assert counts == {(0, "test"): 180, (0, "train"): 722, (1, "test"): 20, (1, "train"): 81}
    again = stratified_split(df, "label", "key", 0.2, 42, 5)
    assert sorted(split.collect()) == sorted(again.collect())
    folds = split.where("split = 'train'").groupBy("label", "fold").count().collect()
    assert {r["count"] for r in folds if r.label == 0} <= {144, 145}


def test_approx_median_rank_bound(spark):
    df = spark.range(0, 2001).select(F.lit("x").alias("feature"), (F.col("id") * 7 % 2001).cast("double").alias("value"))
    m = approx_medians(df).collect()[0]["median"]
    assert abs(m - 1000) <= 0.01 * 2001 + 1
