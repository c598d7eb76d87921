"""Students: a constrained table loaded one insert statement (batch) at a time.

Declared rules: ``student_id``, ``fname``, ``lname``, ``email``, ``subject``
and ``score`` are NOT NULL; names and subject hold at most 255 characters and
email at most 300; ``score`` defaults to 0 when the statement leaves it out
(an explicit NULL is still a violation); email is declared UNIQUE but the
store does not enforce it on insert.

The rules are declared once as a ``TableContract``. Row rules are column
expressions; email repeats take one aggregate. A batch is loaded only if none
of its rows breaks a NOT NULL or length rule, which is an anti join against
the failing batch ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from tidemill.operators.quality import TableContract
from tidemill.sources.tables import append_rows, ensure_table, read_source, read_table
from tidemill.workspace import fresh_folder, store

STUDENT_TABLE_SCHEMA = StructType(
    [
        StructField("student_id", LongType(), False),
        StructField("fname", StringType(), False),
        StructField("lname", StringType(), False),
        StructField("email", StringType(), False),
        StructField("subject", StringType(), False),
        StructField("score", DecimalType(38, 0), False),
    ]
)

# The student table's declared rules.
STUDENT_CONTRACT = TableContract(
    not_null=("student_id", "fname", "lname", "email", "subject", "score"),
    max_length=(("fname", 255), ("lname", 255), ("email", 300), ("subject", 255)),
    defaults=(("score", 0),),
    unique=("email",),
)


def contract_violations(rows: DataFrame) -> DataFrame:
    """One row per input row and broken rule: ``batch_id, row_no, rule``."""
    return STUDENT_CONTRACT.violations(rows, ["batch_id", "row_no"])


def loadable_rows(rows: DataFrame) -> DataFrame:
    """Rows of batches in which no row breaks a NOT NULL or length rule, as table rows."""
    good = STUDENT_CONTRACT.loadable(rows, "batch_id")
    return good.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STUDENT_TABLE_SCHEMA.fields]
    )


def load_students(spark: SparkSession, rows: DataFrame, table_path: str, report_path: str) -> DataFrame:
    """Create the table if absent, insert every passing batch whole, write the
    violation report, and return the table's rows.

    Passing batches are appended by one write job, committed as a whole;
    batches loaded twice are stored twice, as repeated inserts are.
    """
    ensure_table(spark, table_path, STUDENT_TABLE_SCHEMA)
    contract_violations(rows).write.mode("overwrite").parquet(report_path)
    append_rows(loadable_rows(rows), table_path)
    return read_table(spark, table_path, STUDENT_TABLE_SCHEMA)


def stored_email_reports(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Incoming emails that the table already holds when their row arrives.

    Batches run by their earliest ``loaded_at``, then ``batch_id``; rows present k
    times belong to loads 1 to k of their batch. A batch with a row that breaks a
    NOT NULL or length rule is stored in none of its loads, yet its emails are
    compared too. ``stored`` holds students loaded by earlier runs; their batch is
    unknown and reported as NULL.

    Returns ``batch_id, row_no, load_no, email, stored_batch_id``. Each email's
    first storage is one aggregate row, so a hot email is combined before the
    shuffle.
    """
    turns = rows.groupBy("batch_id").agg(F.min("loaded_at").alias("first_loaded"))
    in_batch = Window.partitionBy("batch_id", "row_no").orderBy("loaded_at")
    loads = rows.withColumn("load_no", F.row_number().over(in_batch)).join(turns, "batch_id")
    turn = F.struct("first_loaded", "batch_id", "load_no")
    accepted = STUDENT_CONTRACT.loadable(loads, "batch_id").where("email is not null")
    first = accepted.groupBy("email").agg(F.min(turn).alias("stored"))
    if stored is not None:
        never = F.struct(*(F.lit(None).cast(t).alias(c) for c, t in (("first_loaded", "timestamp"), ("batch_id", "bigint"), ("load_no", "int"))))
        known = stored.select("email").distinct().withColumn("before", F.lit(True))
        first = first.join(known, "email", "full").select(
            "email", F.when(F.col("before").isNull(), F.col("stored")).otherwise(never).alias("stored")
        )
    held_before = F.col("stored.batch_id").isNull() | (F.col("stored") < turn)
    return loads.join(first, "email").where(held_before).select(
        "batch_id", "row_no", "load_no", "email", F.col("stored.batch_id").alias("stored_batch_id")
    )


def load_more_students(spark: SparkSession, rows: DataFrame, table_path: str) -> DataFrame:
    """Append the passing batches to the table at ``table_path`` and return the reports on emails it held already."""
    ensure_table(spark, table_path, STUDENT_TABLE_SCHEMA)
    reports = store(stored_email_reports(rows, read_table(spark, table_path, STUDENT_TABLE_SCHEMA)), "stored-emails")
    append_rows(loadable_rows(rows), table_path)
    return reports


def student_incremental_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the insert batches into a new table; returns incoming emails stored by an earlier batch or load."""
    return load_more_students(spark, read_source(spark, tables_dir, "student_inserts"), fresh_folder(spark, "students"))


def repeated_batches(rows: DataFrame) -> DataFrame:
    """Insert batches loaded more than once: ``batch_id, n_loads, rows_per_load``.

    Rows equal in ``(batch_id, row_no)`` are copies of one statement's row,
    so a batch's load count is the most copies of any of its rows. Both
    steps are partial aggregates.
    """
    copies = rows.groupBy("batch_id", "row_no").agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("batch_id")
        .agg(F.max("copies").alias("n_loads"), F.count(F.lit(1)).alias("rows_per_load"))
        .where(F.col("n_loads") > 1)
    )


def student_repeated_batches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student insert batches that were loaded more than once."""
    return repeated_batches(read_source(spark, tables_dir, "student_inserts"))


REPEATED_BATCHES_SQL = """
SELECT batch_id, max(copies) AS n_loads, count(*) AS rows_per_load
FROM (SELECT batch_id, row_no, count(*) AS copies FROM student_inserts GROUP BY batch_id, row_no)
GROUP BY batch_id HAVING max(copies) > 1
"""


def student_contract_violations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the student insert rows."""
    return contract_violations(read_source(spark, tables_dir, "student_inserts"))


def student_load_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the student insert rows into a fresh table; returns the table."""
    root = fresh_folder(spark, "students")
    return load_students(
        spark, read_source(spark, tables_dir, "student_inserts"), f"{root}/students", f"{root}/violations"
    )


_STUDENT_RULES_SQL = """
WITH r AS (
    SELECT batch_id, row_no, student_id, fname, lname, email, subject,
           CASE WHEN list_contains(omitted, 'score') THEN 0 ELSE score END AS score
    FROM student_inserts),
rules AS (
    SELECT batch_id, row_no, 'not_null:student_id' AS rule FROM r WHERE student_id IS NULL
    UNION ALL SELECT batch_id, row_no, 'not_null:fname' FROM r WHERE fname IS NULL
    UNION ALL SELECT batch_id, row_no, 'not_null:lname' FROM r WHERE lname IS NULL
    UNION ALL SELECT batch_id, row_no, 'not_null:email' FROM r WHERE email IS NULL
    UNION ALL SELECT batch_id, row_no, 'not_null:subject' FROM r WHERE subject IS NULL
    UNION ALL SELECT batch_id, row_no, 'not_null:score' FROM r WHERE score IS NULL
    UNION ALL SELECT batch_id, row_no, 'too_long:fname' FROM r WHERE length(fname) > 255
    UNION ALL SELECT batch_id, row_no, 'too_long:lname' FROM r WHERE length(lname) > 255
    UNION ALL SELECT batch_id, row_no, 'too_long:email' FROM r WHERE length(email) > 300
    UNION ALL SELECT batch_id, row_no, 'too_long:subject' FROM r WHERE length(subject) > 255)
"""

STUDENT_VIOLATIONS_SQL = _STUDENT_RULES_SQL + """
SELECT * FROM rules
UNION ALL
SELECT batch_id, row_no, 'unique:email' FROM r
WHERE email IN (SELECT email FROM r WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
"""

STUDENT_TABLE_SQL = _STUDENT_RULES_SQL + """
SELECT student_id, fname, lname, email, subject, CAST(score AS DECIMAL(38,0)) AS score
FROM r WHERE batch_id NOT IN (SELECT batch_id FROM rules)
"""

STORED_EMAILS_SQL = _STUDENT_RULES_SQL + """,
loads AS (
    SELECT batch_id, row_no, email, row_number() OVER (PARTITION BY batch_id, row_no ORDER BY loaded_at) AS load_no,
           min(loaded_at) OVER (PARTITION BY batch_id) AS first_loaded
    FROM student_inserts)
SELECT l.batch_id, l.row_no, CAST(l.load_no AS INTEGER) AS load_no, l.email,
       (SELECT arg_min(s.batch_id, (s.first_loaded, s.batch_id, s.load_no)) FROM loads s
        WHERE s.email = l.email AND s.batch_id NOT IN (SELECT batch_id FROM rules)) AS stored_batch_id
FROM loads l
WHERE EXISTS (SELECT 1 FROM loads s
              WHERE s.email = l.email AND s.batch_id NOT IN (SELECT batch_id FROM rules)
                AND (s.first_loaded, s.batch_id, s.load_no) < (l.first_loaded, l.batch_id, l.load_no))
"""
