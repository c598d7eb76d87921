"""Values with line breaks and JSON followed by other text; all rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tidemill.functions.payloads import parse_payload
from tidemill.plans import inspections, sales_report, students
from tidemill.workspace import fresh_folder


def test_only_one_whole_json_value_parses(spark):
    texts = ['{"a": 1}', ' [1, 2] ', "null", '{"a": 1} more', '{"a": 1}] more', '{"a": 1}, {"b": 2}', "", "{", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = dict(rows.select("i", F.schema_of_variant(parse_payload("t"))).collect())
    assert [parsed[i] is not None for i in range(len(texts))] == [True, True, True, *[False] * 6]


def test_reports_against_sql(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        assert_matches_sql(students.student_incremental_load_query(spark, tables), tables, students.STORED_EMAILS_SQL)
        assert_matches_sql(sales_report.nation_sales_report_query(spark, tables), tables, sales_report.NATION_SALES_SQL)
        assert_matches_sql(inspections.repeat_red_violations_query(spark, tables), tables, inspections.REPEAT_RED_SQL)


def test_emails_of_an_earlier_run_are_reported(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/student_inserts.parquet")
    path = fresh_folder(spark, "students-twice")
    students.load_more_students(spark, rows, path)
    held = {r.email for r in spark.read.parquet(path).collect()}
    again = students.load_more_students(spark, rows, path).collect()
    assert {r.email for r in again} >= held and held
