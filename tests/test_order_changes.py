"""The order mart from change feeds: latest versions, updates and history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, rows_of
from tidemill.plans import order_changes as oc
from tidemill.sources.tables import read_source
from tidemill.workspace import fresh_folder

HEADERS = "change_id long, load_no int, changed_at timestamp, o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice decimal(12,2), o_orderdate date"
LINES = "change_id long, load_no int, changed_at timestamp, l_orderkey long, l_linenumber int, l_partkey long, l_quantity decimal(12,2), l_extendedprice decimal(12,2), l_discount decimal(12,2)"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (oc.latest_version_mart_query, oc.LATEST_MART_SQL),
        (oc.incremental_mart_query, oc.INCREMENTAL_MART_SQL),
        (oc.order_history_query, oc.ORDER_HISTORY_SQL),
    ],
)
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    assert_matches_sql(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def header(change, load, key, status="O", price=10):
    return change, load, dt.datetime(2026, 1, 1) + dt.timedelta(hours=change), key, 1, status, Decimal(price), dt.date(2026, 1, 1)


def line(change, load, key, number, price, discount="0.10"):
    return change, load, dt.datetime(2026, 1, 1), key, number, 5, Decimal(1), Decimal(price), None if discount is None else Decimal(discount)


@pytest.fixture
def feeds(spark):
    """Made-up changes: a correction, an outdated version that comes late, a line before its header, rows without a key."""
    headers = [header(1, 1, 10), header(2, 1, 20), header(4, 2, 20, "F"), header(3, 3, 20, "P"), header(5, 3, 30), header(6, 4, None)]
    lines = [line(1, 1, 10, 1, "1.25"), line(2, 1, 20, 1, "5"), line(3, 2, 30, 1, "7"), line(4, 3, 10, 1, "2.50", None), line(5, 3, 10, 2, "1")]
    return spark.createDataFrame(headers, HEADERS), spark.createDataFrame(lines, LINES)


def test_updates_equal_a_full_build(spark, feeds):
    full = rows_of(oc.build_latest_mart(*feeds, fresh_folder(spark, "mart")))
    assert [row[0] for row in full] == [10, 20, 30]
    assert next(row for row in full if row[0] == 20)[2] == "F"
    root = fresh_folder(spark, "mart")
    rebuilt = []
    for load in (1, 2, 3, 4):
        mart = oc.update_order_mart(spark, root, *feeds, through=load, parts=3)
        rebuilt.append(sorted(row.order_key for row in mart.where("rebuilt").collect()))
    assert rebuilt == [[10, 20], [20], [10, 20, 30], []]
    assert rows_of(mart.drop("rebuilt")) == full
    again = oc.update_order_mart(spark, root, *feeds)
    assert rows_of(again.drop("rebuilt")) == full and again.where("rebuilt").isEmpty()


def test_only_touched_parts_are_rewritten(spark, sf001):
    root = fresh_folder(spark, "mart")
    headers, lines = (read_source(spark, sf001, name) for name in ("order_header_changes", "order_line_changes"))
    oc.update_order_mart(spark, root, headers, lines, through=20)
    before = {row.part: row.folder for row in _parts(spark, root)}
    key = headers.where("o_orderkey is not null").first().o_orderkey
    one = headers.where(F.col("o_orderkey") == key).limit(1).withColumn("load_no", F.lit(99))
    mart = oc.update_order_mart(spark, root, one, lines.limit(0))
    after = {row.part: row.folder for row in _parts(spark, root)}
    assert sum(before[part] != after[part] for part in before) == 1
    assert [row.order_key for row in mart.where("rebuilt").collect()] in ([key], [])


def _parts(spark, root):
    log = spark.read.parquet(f"{root}/versions").where("name = 'mart'")
    latest = log.agg(F.max("version")).first()[0]
    return log.where(F.col("version") == latest).select("folder", F.explode("parts").alias("part")).collect()


def test_no_changes_at_all(spark):
    headers, lines = spark.createDataFrame([], HEADERS), spark.createDataFrame([], LINES)
    root = fresh_folder(spark, "mart")
    assert oc.update_order_mart(spark, root, headers, lines).collect() == []
    assert oc.update_order_mart(spark, root, headers, lines).collect() == []


def test_a_state_that_returns_is_new(spark):
    versions = [header(1, 1, 1, "O"), header(2, 2, 1, "O"), header(3, 1, 1, "P"), header(4, 1, 1, "O"), header(5, 9, 1, "O"), header(6, 1, 2, None)]
    found = oc.order_history(spark.createDataFrame(versions, HEADERS)).orderBy("order_key", "state_no").collect()
    hours = lambda t: None if t is None else (t - dt.datetime(2026, 1, 1)).total_seconds() / 3600
    assert [(r.order_key, r.state_no, r.status_code, hours(r.valid_from), hours(r.valid_to)) for r in found] == [
        (1, 1, "O", 1, 3), (1, 2, "P", 3, 4), (1, 3, "O", 4, None), (2, 1, None, 6, None)
    ]
