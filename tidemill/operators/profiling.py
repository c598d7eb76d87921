"""Profiles of a table: shape, class shares, missing values and column kinds.

Feature profiles (missing counts, constant, sparse and boolean features) are one
aggregate over values in long form.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def table_shape(df: DataFrame) -> DataFrame:
    """One row per data type among the columns: ``data_type, n_columns, n_rows``.

    The type counts come from the schema; the row count is one aggregate over
    the table, and the per-type rows are generated from it with ``inline``.
    """
    per_type = Counter(field.dataType.simpleString() for field in df.schema.fields)
    types = F.array(
        *[
            F.struct(F.lit(t).alias("data_type"), F.lit(n).cast("bigint").alias("n_columns"))
            for t, n in sorted(per_type.items())
        ]
    )
    return (
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.inline(types), "n_rows")
        .select("data_type", "n_columns", "n_rows")
    )


def table_shape_sql(table: str) -> str:
    """DuckDB statement of ``table_shape`` for a table registered as a view."""
    return f"""
WITH cols AS (
    SELECT CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name = '{table}')
SELECT data_type, count(*) AS n_columns, (SELECT count(*) FROM {table}) AS n_rows FROM cols GROUP BY data_type
"""


def class_distribution(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Count and share of each non-null value of ``column``.

    The grouped counts are few (one per class); the total is a window over
    that small result.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("share", F.col(count_name) / total)


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-n, computed per partition then merged)."""
    return df.orderBy(key).limit(n)


def feature_profile(values: DataFrame) -> DataFrame:
    """``feature, n_rows, n_missing, n_distinct_le1, n_distinct_capped, is_boolean`` of long-form values.

    ``values`` has one row ``feature, value`` per row and feature. One aggregate
    with partial results per partition gives everything. ``n_distinct_le1`` is
    true when a feature has at most one distinct non-null value (min equals max,
    NULL-safe), which avoids exact distinct counts; ``n_distinct_capped`` is 0, 1,
    or 2 for "two or more". ``is_boolean`` is true when every non-null value is 0
    or 1 (all-NULL features qualify).
    """
    value = F.col("value")
    stats = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.coalesce(F.bool_and(value.isin(0, 1)), F.lit(True)).alias("is_boolean"),
    )
    return stats.select(
        "feature",
        "n_rows",
        "n_missing",
        F.col("lo").eqNullSafe(F.col("hi")).alias("n_distinct_le1"),
        F.when(F.col("lo").isNull(), F.lit(0))
        .when(F.col("lo") == F.col("hi"), F.lit(1))
        .otherwise(F.lit(2))
        .cast("bigint")
        .alias("n_distinct_capped"),
        "is_boolean",
    )
