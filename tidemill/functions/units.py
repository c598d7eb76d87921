"""Unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kelvin_to_fahrenheit(kelvin: str | Column) -> Column:
    """``(K - 273.15) x 1.8 + 32`` in doubles, unrounded (273.15 gives 32.0)."""
    k = F.col(kelvin) if isinstance(kelvin, str) else kelvin
    return (k.cast("double") - F.lit(273.15)) * F.lit(1.8) + F.lit(32.0)
