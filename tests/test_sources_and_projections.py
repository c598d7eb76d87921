"""Generic sources, sinks, projections and table contracts."""

from __future__ import annotations

import os
import tempfile

import pytest
from tidemill.operators.profiling import class_distribution, table_shape
from tidemill.operators.projections import filter_equals, select_features, select_rename
from tidemill.operators.quality import TableContract
from tidemill.sources.tables import materialize_table, materialize_view, read_table
from tidemill.workspace import fresh_folder


def test_projections(spark):
    df = spark.createDataFrame([("A", "RED", 1), ("a", "RED", 2), (None, "RED", 3)], "`Name` string, `Violation Type` string, x int")
    renamed = select_rename(df, {"Name": "name", "Violation Type": "violation_type"})
    assert renamed.columns == ["name", "violation_type"]
    assert [r.name for r in filter_equals(renamed, "name", "A").collect()] == ["A"]
    assert select_features(df, keep=["x", "Name"]).columns == ["x", "Name"]
    assert select_features(df, drop=["x"]).columns == ["Name", "Violation Type"]


def test_shape_and_distribution(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (3, None, 1), (4, "d", None)], "id bigint, s string, label bigint")
    shape = {r.data_type: (r.n_columns, r.n_rows) for r in table_shape(df).collect()}
    assert shape == {"bigint": (2, 4), "string": (1, 4)}
    dist = {r.label: (r.n_rows, r.share) for r in class_distribution(df, "label").collect()}
    assert dist == {0: (1, 1 / 3), 1: (2, 2 / 3)}


def test_catalog_table_and_view(spark):
    root = fresh_folder(spark, "test_catalog")
    df = spark.createDataFrame([(1, "x")], "id bigint, s string")
    assert materialize_table(df, "tidemill_test_table", f"{root}/t").count() == 1
    assert materialize_table(df.union(df), "tidemill_test_table", f"{root}/t").count() == 2
    materialize_view(df, "tidemill_test_view")
    assert spark.sql("SELECT count(*) FROM tidemill_test_view").collect()[0][0] == 1


def test_table_contract(spark):
    contract = TableContract(not_null=("a", "n"), max_length=(("a", 3),), defaults=(("n", 7),), unique=("a",))
    rows = spark.createDataFrame(
        [(1, "abc", None, ["n"]), (1, "abcd", 2, []), (2, "abc", None, []), (3, None, 1, [])],
        "batch bigint, a string, n bigint, omitted array<string>",
    )
    got = sorted((r.batch, r.rule) for r in contract.violations(rows, ["batch"]).collect())
    assert got == [(1, "too_long:a"), (1, "unique:a"), (2, "not_null:n"), (2, "unique:a"), (3, "not_null:a")]
    assert contract.with_defaults(rows).where("batch = 1 AND a = 'abc'").collect()[0].n == 7
    assert contract.loadable(rows, "batch").count() == 0
