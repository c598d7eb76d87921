"""Projections and simple predicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed (``{"Violation Type": "violation_type"}``).

    Column names may hold spaces; the scan then reads only these columns.
    """
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive); NULL rows drop."""
    return df.where(F.col(f"`{column}`") == F.lit(value))


def select_features(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None
) -> DataFrame:
    """Apply one computed column list: keep ``keep`` (in order) or drop ``drop``."""
    if keep is not None:
        return df.select(*[F.col(f"`{c}`") for c in keep])
    return df.drop(*(drop or []))
