"""Dates, zoneless local times and run stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(epoch_seconds: str | Column, offset_seconds: str | Column) -> Column:
    """Epoch seconds plus an offset as a zoneless timestamp.

    Adding seconds to a zoneless epoch keeps the result independent of the
    session time zone (1700000000 with offset -21600 is 2023-11-14 16:13:20).
    """
    epoch = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    offset = F.col(offset_seconds) if isinstance(offset_seconds, str) else offset_seconds
    seconds = epoch.cast("bigint") + offset.cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def as_date(c: str | Column) -> Column:
    """Truncate to the calendar day."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def run_stamp(ts: str | Column, prefix: str) -> Column:
    """``prefix`` followed by the time as day, month, year, hour, minute, second."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.lit(prefix), F.date_format(t, "ddMMyyyyHHmmss"))
