"""The order mart against its expected-result SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemill.functions import discounted_amount, surrogate_key
from tidemill.plans import order_mart as om
from tests.oracle import assert_matches_sql

CASES = [
    (om.stg_orders_query, om.STAGED_ORDERS_SQL),
    (om.stg_line_items_query, om.STAGED_LINE_ITEMS_SQL),
    (om.order_items_query, om.ORDER_ITEMS_SQL),
    (om.order_items_summary_query, om.ORDER_ITEMS_SUMMARY_SQL),
    (om.order_mart_build_query, om.FCT_ORDERS_SQL),
    (om.order_item_key_collisions_query, om.ITEM_KEY_COLLISIONS_SQL),
    (om.source_order_key_duplicates_query, om.SOURCE_KEY_DUPLICATES_SQL),
    (om.source_order_key_nulls_query, om.SOURCE_KEY_NULLS_SQL),
    (om.orphan_line_items_query, om.ORPHAN_LINES_SQL),
    (om.fct_order_key_duplicates_query, om.FCT_KEY_DUPLICATES_SQL),
    (om.fct_order_key_nulls_query, om.FCT_KEY_NULLS_SQL),
    (om.fct_order_key_not_staged_query, om.FCT_KEY_NOT_STAGED_SQL),
    (om.fct_status_not_accepted_query, om.FCT_STATUS_NOT_ACCEPTED_SQL),
    (om.fct_order_date_out_of_range_query, om.FCT_DATE_OUT_OF_RANGE_SQL),
    (om.fct_discount_positive_query, om.FCT_DISCOUNT_POSITIVE_SQL),
    (om.order_mart_check_report_query, om.MART_CHECK_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_surrogate_key_values(spark):
    df = spark.createDataFrame([(1001, 1), (1, None), (None, 1)], "a bigint, b int")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == "827f60638f0b694fe9c2a8f49b142cbb"
    assert keys[1] != keys[2]


def test_discount_rounds_each_line_then_sums(spark):
    df = spark.createDataFrame(
        [(1, Decimal("1.25"), Decimal("0.10")), (1, Decimal("1.25"), Decimal("0.10")), (2, Decimal("5.00"), None)],
        "k bigint, p decimal(12,2), d decimal(12,2)",
    )
    amounts = df.select("k", discounted_amount("p", "d").alias("a"))
    assert [r.a for r in amounts.orderBy("k").collect()] == [Decimal("-0.13"), Decimal("-0.13"), None]
    sums = {r.k: r.s for r in amounts.groupBy("k").agg(F.sum("a").alias("s")).collect()}
    assert sums == {1: Decimal("-0.26"), 2: None}


def test_summary_counts_lines_once_per_header_row(spark):
    headers = spark.createDataFrame(
        [(1, 10, "F", Decimal("1.00"), dt.date(1995, 1, 1))] * 2 + [(2, 11, "O", Decimal("2.00"), dt.date(1996, 1, 1))]
        + [(3, 12, "P", Decimal("3.00"), dt.date(1997, 1, 1)), (None, 13, "P", Decimal("1.00"), None)],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(12,2), o_orderdate date",
    )
    lines = spark.createDataFrame(
        [(1, 5, 1, Decimal("1.25"), Decimal("0.10"), Decimal("1")), (2, 5, 1, Decimal("4.00"), Decimal("0.05"), Decimal("1")),
         (9, 5, 1, Decimal("4.00"), Decimal("0.05"), Decimal("1")), (None, 5, 1, Decimal("4.00"), Decimal("0.05"), Decimal("1"))],
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_extendedprice decimal(12,2), l_discount decimal(12,2), "
        "l_tax decimal(12,2)",
    ).withColumn("l_quantity", F.lit(Decimal("1.00")))
    staged, items = om.stg_orders(headers), om.stg_line_items(lines)
    fast = om.summarize_order_lines(staged, items)
    slow = om.summarize_order_items(om.order_items(staged, items))
    assert sorted(fast.collect()) == sorted(slow.collect())
    got = {r.order_key: (r.gross_item_sales_amount, r.item_discount_amount) for r in fast.collect()}
    assert got == {1: (Decimal("2.50"), Decimal("-0.26")), 2: (Decimal("4.00"), Decimal("-0.20"))}
    fct = om.fct_orders(staged, fast)
    assert fct.count() == 3  # the header sent twice gives two fact rows; order 3 has no lines


def test_checks_catch_planted_faults(spark):
    fct = spark.createDataFrame(
        [(1, "F", dt.date(1989, 12, 31), Decimal("1.00")), (1, "x", dt.date(1990, 1, 1), Decimal("0")),
         (None, None, dt.date(2027, 1, 2), None), (4, "O", None, Decimal("-1"))],
        "order_key bigint, status_code string, order_date date, item_discount_amount decimal(38,2)",
    )
    from tidemill.operators import quality as q

    assert [r.order_key for r in q.check_unique(fct, "order_key", "n").collect()] == [1]
    assert q.check_not_null(fct, "order_key").count() == 1
    assert [r.status_code for r in q.check_accepted_values(fct, "status_code", ["P", "O", "F"]).collect()] == ["x"]
    bad = q.check_date_range(fct, "order_date", dt.date(1990, 1, 1), dt.date(2027, 1, 1))
    assert sorted(str(r.order_date) for r in bad.collect()) == ["1989-12-31", "2027-01-02"]
    assert q.check_positive(fct, "item_discount_amount").count() == 1
    report = q.check_report([q.Check("u", q.check_unique(fct, "order_key")), q.Check("w", fct, "warn"),
                             q.Check("ok", fct.where("false"))])
    assert {r.check_name: r.status for r in report.collect()} == {"u": "error", "w": "warn", "ok": "pass"}


def rows_shuffled_with(node, column):
    """Rows that a finished query has sent through exchanges that carry ``column``."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return rows_shuffled_with(node.executedPlan(), column)
    if node.nodeName().endswith("QueryStage"):
        return rows_shuffled_with(node.plan(), column)
    sent = node.nodeName() == "Exchange" and f"{column}#" in node.output().mkString(" ")
    rows = node.metrics().apply("shuffleRecordsWritten").value() if sent else 0
    return rows + sum(rows_shuffled_with(node.children().apply(i), column) for i in range(node.children().size()))


def test_only_orphan_lines_are_shuffled_whole(spark):
    lines = spark.range(5000).select(
        F.when(F.col("id") % 100 > 0, F.col("id") % 1000).alias("l_orderkey"), F.concat(F.lit("line "), "id").alias("l_comment")
    )
    lines = lines.union(lines.where("l_comment = 'line 7'"))  # a line sent twice
    headers = spark.range(10, 1000).select(F.when(F.col("id") != 500, F.col("id")).alias("o_orderkey"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orphans = om.orphan_lines(lines, headers)
        found = orphans.collect()
        sent = rows_shuffled_with(orphans._jdf.queryExecution().executedPlan(), "l_comment")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expected = [(i % 1000, f"line {i}") for i in range(5000) if 0 < i % 1000 < 10] + [(7, "line 7")]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert len(expected) <= sent < 2 * len(expected)


def test_written_tables_are_sorted_by_order_date(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    from tidemill.sources.tables import read_source
    from tidemill.workspace import fresh_folder

    root = fresh_folder(spark, "test_sorted")
    om.build_order_mart(spark, read_source(spark, sf001, "order_headers"), read_source(spark, sf001, "order_lines"), root)
    for table in ("order_items", "fct_orders"):
        parts = sorted(glob.glob(f"{root}/{table}/part-*.parquet"))
        dates = [d for p in parts for d in pq.read_table(p, columns=["order_date"]).column(0).to_pylist()]
        present = [d for d in dates if d is not None]
        assert present == sorted(present) and len(dates) > 0
    report = {r.check_name: r.status for r in spark.read.parquet(f"{root}/check_report").collect()}
    assert len(report) == 9 and report["source_orders_key_unique"] == "error"


def test_rerun_replaces_tables_with_same_content(spark, sf001):
    from tidemill.sources.tables import read_source
    from tidemill.workspace import fresh_folder

    root = fresh_folder(spark, "test_rerun")
    headers, lines = read_source(spark, sf001, "order_headers"), read_source(spark, sf001, "order_lines")
    first = sorted(om.build_order_mart(spark, headers, lines, root).collect())
    second = sorted(om.build_order_mart(spark, headers, lines, root).collect())
    assert first == second
    assert spark.read.parquet(f"{root}/order_items").count() == om.order_items(
        om.stg_orders(headers), om.stg_line_items(lines)
    ).count()


def test_line_corrections(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_matches_sql(om.order_line_corrections_query(spark, d), d, om.LINE_CORRECTIONS_SQL)
    lines = spark.createDataFrame(
        [(1, 1, Decimal("2.00"), Decimal("20.00")), (1, 1, Decimal("2.00"), Decimal("20.00")),
         (1, 2, Decimal("1.00"), Decimal("5.00")), (1, 2, Decimal("3.00"), Decimal("15.00")), (None, 1, Decimal("1"), Decimal("1"))],
        "l_orderkey bigint, l_linenumber int, l_quantity decimal(12,2), l_extendedprice decimal(12,2)",
    )
    got = [(r.l_orderkey, r.l_linenumber, r.n_records, r.n_versions) for r in om.line_corrections(lines).collect()]
    assert got == [(1, 2, 2, 2)]
