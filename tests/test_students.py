"""Student contract checks and batch-wise loading."""

from __future__ import annotations

import datetime as dt

from tidemill.plans import students as st
from tidemill.workspace import fresh_folder
from tests.oracle import assert_matches_sql

SCHEMA = (
    "batch_id bigint, row_no int, loaded_at timestamp, student_id bigint, fname string, lname string, "
    "email string, subject string, score bigint, omitted array<string>"
)


def _rows(spark):
    # Students, names and addresses made up for the test.
    t = dt.datetime(2024, 1, 1)
    long_name = "x" * 256
    edge_name = "y" * 255
    return spark.createDataFrame(
        [
            (1, 1, t, 1, "Ann", "Lee", "a@x.org", "Math", None, ["score"]),  # default 0
            (1, 2, t, 2, "Bo", edge_name, "b@x.org", "Física", 5, []),
            (2, 1, t, 3, "Cy", long_name, "c@x.org", "Math", 5, []),  # too long -> batch 2 rejected
            (2, 2, t, 4, "Di", "Ng", "d@x.org", "Math", None, []),  # explicit NULL score
            (3, 1, t, 5, None, "Ro", "A@x.org", "Art", 1, []),
            (4, 1, t, 6, " Ed ", "Fu", "a@x.org", "Art", 2, []),  # repeats an email exactly
            (4, 1, t, 6, " Ed ", "Fu", "a@x.org", "Art", 2, []),  # the same batch loaded twice
        ],
        SCHEMA,
    )


def test_violations(spark):
    got = sorted((r.batch_id, r.row_no, r.rule) for r in st.contract_violations(_rows(spark)).collect())
    assert got == sorted(
        [
            (1, 1, "unique:email"),
            (2, 1, "too_long:lname"),
            (2, 2, "not_null:score"),
            (3, 1, "not_null:fname"),
            (4, 1, "unique:email"),
            (4, 1, "unique:email"),
        ]
    )


def test_load_rejects_failing_batches_whole(spark):
    root = fresh_folder(spark, "test_students")
    table = st.load_students(spark, _rows(spark), f"{root}/t", f"{root}/v")
    got = sorted((r.student_id, int(r.score)) for r in table.collect())
    assert got == [(1, 0), (2, 5), (6, 2), (6, 2)]
    # existing rows stay when the table is loaded again
    again = st.load_students(spark, _rows(spark).where("batch_id = 1"), f"{root}/t", f"{root}/v")
    assert again.count() == 6
    assert dict(zip(again.columns, [f.dataType.simpleString() for f in again.schema])) == {
        "student_id": "bigint", "fname": "string", "lname": "string", "email": "string",
        "subject": "string", "score": "decimal(38,0)",
    }


def test_matches_expected_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_matches_sql(st.student_contract_violations_query(spark, d), d, st.STUDENT_VIOLATIONS_SQL)
        assert_matches_sql(st.student_load_job_query(spark, d), d, st.STUDENT_TABLE_SQL)


def test_repeated_batches(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_matches_sql(st.student_repeated_batches_query(spark, d), d, st.REPEATED_BATCHES_SQL)
    got = [(r.batch_id, r.n_loads, r.rows_per_load) for r in st.repeated_batches(_rows(spark)).collect()]
    assert got == [(4, 2, 1)]
