"""Inspections: RED violations per business from an inspection export.

The export is a header CSV whose columns are all strings. Only ``name`` and
``violation_type`` are read, so the CSV scan prunes every other column. The
count per name is a partial-then-final aggregate: a chain name holding a
large share of the rows is combined map-side before the shuffle on ``name``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.operators.profiling import table_shape, table_shape_sql
from tidemill.operators.projections import filter_equals, select_rename
from tidemill.sources.files import read_csv_strings, write_parquet
from tidemill.sources.tables import read_source

log = logging.getLogger(__name__)

RED = "RED"


def red_violations(
    inspections: DataFrame, name_column: str = "name", type_column: str = "violation_type"
) -> DataFrame:
    """``name, total_red_violations``: rows whose type is exactly ``RED``, per exact name.

    Names are compared exactly; NULL is its own group. Businesses without a
    RED row are absent. The source column names may be given as in the file
    header (for example ``Name`` and ``Violation Type``).
    """
    rows = select_rename(inspections, {name_column: "name", type_column: "violation_type"})
    return (
        filter_equals(rows, "violation_type", RED)
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("total_red_violations"))
    )


def red_violations_job(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Read the export, count RED violations per name, overwrite the Parquet output.

    The number of result rows is counted by an observation during the write,
    so the plan runs once; it is logged and the written table is returned.
    """
    counts = Observation("red_violations")
    result = red_violations(read_csv_strings(spark, csv_path)).observe(
        counts, F.count(F.lit(1)).alias("rows")
    )
    write_parquet(result, output_path)
    log.info("red violations: %d businesses written to %s", counts.get["rows"], output_path)
    return spark.read.parquet(output_path)


def repeat_red_violations(inspections: DataFrame) -> DataFrame:
    """RED violations that a business's next visit found again.

    A visit is one business on one date (``MM/DD/YYYY``; other text is left out).
    Returns ``business_id, inspection_date, violation_description, previous_date,
    visits_in_a_row`` for each description cited at a visit and at the one directly
    before it. Repeated rows change nothing.
    """
    date = F.when(
        F.col("inspection_date").rlike(r"^\d{2}/\d{2}/\d{4}$"),
        F.try_to_timestamp("inspection_date", F.lit("MM/dd/yyyy")).cast("date"),
    )
    cited = F.when(F.col("violation_type") == RED, F.col("violation_description"))
    rows = inspections.select("business_id", date.alias("date"), cited.alias("cited")).where("date is not null").distinct()
    of_business = Window.partitionBy("business_id")
    visits = rows.withColumn("visit", F.dense_rank().over(of_business.orderBy("date")))
    of_violation = Window.partitionBy("business_id", "cited").orderBy("visit")
    runs = visits.where("cited is not null").select(
        "*", F.lag("date").over(of_violation).alias("previous_date"),
        (F.col("visit") - F.row_number().over(of_violation)).alias("run"),
    )
    in_run = Window.partitionBy("business_id", "cited", "run").orderBy("visit")
    counted = runs.withColumn("visits_in_a_row", F.row_number().over(in_run)).where("visits_in_a_row > 1")
    return counted.select(
        "business_id", F.col("date").alias("inspection_date"), F.col("cited").alias("violation_description"),
        "previous_date", "visits_in_a_row",
    )


def repeat_red_violations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RED violations still open at the next visit, for follow-up."""
    return repeat_red_violations(read_source(spark, tables_dir, "inspection_rows"))


REPEAT_RED_SQL = r"""
WITH seen AS (
    SELECT DISTINCT business_id, CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) AS d,
           CASE WHEN violation_type = 'RED' THEN violation_description END AS v
    FROM inspection_rows
    WHERE regexp_full_match(inspection_date, '\d{2}/\d{2}/\d{4}') AND try_strptime(inspection_date, '%m/%d/%Y') IS NOT NULL),
visits AS (
    SELECT business_id, d, row_number() OVER w AS n, lag(d) OVER w AS previous
    FROM (SELECT DISTINCT business_id, d FROM seen) WINDOW w AS (PARTITION BY business_id ORDER BY d)),
cited AS (
    SELECT s.business_id, s.d, s.v, n, previous,
           n - row_number() OVER (PARTITION BY s.business_id, s.v ORDER BY n) AS run
    FROM seen s JOIN visits USING (business_id, d) WHERE s.v IS NOT NULL)
SELECT business_id, d AS inspection_date, v AS violation_description, previous AS previous_date,
       CAST(row_number() OVER (PARTITION BY business_id, v, run ORDER BY n) AS INTEGER) AS visits_in_a_row
FROM cited
QUALIFY row_number() OVER (PARTITION BY business_id, v, run ORDER BY n) > 1
"""


def inspection_table_shape_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and columns per data type of the inspection rows."""
    return table_shape(read_source(spark, tables_dir, "inspection_rows"))


def name_variants(inspections: DataFrame, name_column: str = "name") -> DataFrame:
    """Business names that differ only in letter case or outer blanks.

    One row per normalised name (lower case, outer blanks removed) held by
    more than one distinct raw name: ``normalized_name, n_variants, variants``
    (the raw names, sorted) and ``n_rows``. Counting violations per exact
    name splits such businesses; this lists them for review. The distinct
    variants are gathered with a partial aggregate, so a chain name on a
    large share of rows adds only its few spellings.
    """
    name = F.col(name_column)
    return (
        inspections.where(name.isNotNull())
        .groupBy(F.lower(F.trim(name)).alias("normalized_name"))
        .agg(
            F.count_distinct(name).alias("n_variants"),
            F.sort_array(F.collect_set(name)).alias("variants"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_variants") > 1)
    )


def inspection_name_variants_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business names in the inspection rows that differ only in case or outer blanks."""
    return name_variants(read_source(spark, tables_dir, "inspection_rows"))


NAME_VARIANTS_SQL = """
SELECT lower(trim(name)) AS normalized_name, count(DISTINCT name) AS n_variants,
       list_sort(list(DISTINCT name)) AS variants, count(*) AS n_rows
FROM inspection_rows WHERE name IS NOT NULL
GROUP BY lower(trim(name)) HAVING count(DISTINCT name) > 1
"""

RED_VIOLATIONS_SQL = """
SELECT name, count(*) AS total_red_violations
FROM inspection_rows WHERE violation_type = 'RED' GROUP BY name
"""

INSPECTION_TABLE_SHAPE_SQL = table_shape_sql("inspection_rows")
