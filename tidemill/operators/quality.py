"""Data checks that return the offending rows; no rows means the check passes.

Every check is a lazy DataFrame, so several checks over one table can run in
one job, and ``check_report`` counts all of them in a single action.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """One row per non-null value of ``column`` held by more than one row, with its count.

    The count is a partial-then-final aggregate, so a value held by a large
    share of the rows is combined map-side before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``field`` of ``parent``.

    A left anti join: the parent side only contributes its key column, and
    Spark broadcasts it when its measured size allows, else sorts both sides.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str], count_name: str = "n_records"
) -> DataFrame:
    """One row per non-null value outside ``values`` (exact comparison), with its count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_date_range(df: DataFrame, column: str, low: dt.date, as_of: dt.date) -> DataFrame:
    """Rows dated before ``low`` or after ``as_of``; both bounds and NULL pass."""
    day = F.to_date(F.col(column))
    return df.where((day < F.lit(low)) | (day > F.lit(as_of)))


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is above zero; zero and NULL pass."""
    return df.where(F.col(column) > 0)


@dataclass(frozen=True)
class Check:
    """A named check: the failing rows, and ``error`` or ``warn`` when any exist."""

    name: str
    failures: DataFrame
    severity: str = "error"


def check_report(checks: Iterable[Check]) -> DataFrame:
    """One row per check: ``check_name, failures, severity, status``.

    ``status`` is ``pass`` when a check returns no rows, else its severity.
    The per-check counts are stacked with ``unionByName`` and computed by one
    job when the report is collected or written.
    """
    parts: list[DataFrame] = []
    for check in checks:
        if check.severity not in ("error", "warn"):
            raise ValueError(f"severity must be 'error' or 'warn', got {check.severity!r}")
        parts.append(
            check.failures.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(check.name).alias("check_name"),
                F.col("failures").cast("bigint").alias("failures"),
                F.lit(check.severity).alias("severity"),
            )
        )
    if not parts:
        raise ValueError("no checks given")
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    status: Column = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status)


@dataclass(frozen=True)
class TableContract:
    """Declared rules of a table, checked on rows before they are written.

    * ``not_null``: columns that must hold a value;
    * ``max_length``: text columns with a limit in characters (blanks count);
    * ``defaults``: values used for a column the insert left out, where the
      rows carry the left-out column names in the array ``omitted_column``
      (an explicit NULL is not defaulted);
    * ``unique``: columns whose non-null values may not repeat across rows.
    """

    not_null: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    defaults: tuple[tuple[str, object], ...] = ()
    unique: tuple[str, ...] = ()
    omitted_column: str = "omitted"

    def with_defaults(self, rows: DataFrame) -> DataFrame:
        """Rows with the declared defaults filled in where the column was left out."""
        if not self.defaults:
            return rows
        replaced = {}
        for column, value in self.defaults:
            left_out = F.coalesce(F.array_contains(F.col(self.omitted_column), column), F.lit(False))
            replaced[column] = F.when(left_out, F.lit(value).cast(rows.schema[column].dataType)).otherwise(
                F.col(column)
            )
        return rows.withColumns(replaced)

    def row_rules(self) -> Column:
        """Array of the NOT NULL and length rules a row breaks (empty when none)."""
        checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in self.not_null]
        checks += [F.when(F.length(F.col(c)) > n, F.lit(f"too_long:{c}")) for c, n in self.max_length]
        if not checks:
            return F.array().cast("array<string>")
        return F.filter(F.array(*checks), lambda r: r.isNotNull())

    def violations(self, rows: DataFrame, ids: Sequence[str]) -> DataFrame:
        """One row per input row and broken rule: ``ids..., rule``.

        Row rules are column expressions. A unique column is checked by
        counting each non-null value (a partial aggregate, safe for a hot
        value) and semi-joining the repeated values back; a verbatim repeated
        row counts as another holder.
        """
        rows = self.with_defaults(rows)
        out = rows.select(*ids, F.explode(self.row_rules()).alias("rule"))
        for column in self.unique:
            repeated = (
                rows.where(F.col(column).isNotNull())
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("__holders"))
                .where(F.col("__holders") > 1)
                .select(column)
            )
            dup = rows.join(repeated, column, "left_semi").select(*ids, F.lit(f"unique:{column}").alias("rule"))
            out = out.unionByName(dup)
        return out

    def loadable(self, rows: DataFrame, batch: str) -> DataFrame:
        """Rows of the batches in which no row breaks a NOT NULL or length rule.

        Unique rules are reported by ``violations`` but not enforced here.
        """
        rows = self.with_defaults(rows)
        failing = rows.where(F.size(self.row_rules()) > 0).select(batch).distinct()
        return rows.join(failing, batch, "left_anti")
