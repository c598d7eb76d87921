"""Joins against lookup tables whose size is known before the join, and filters of fixed size ahead of a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.workspace import store

#: Size of the filter on rows that are fetched by a key: 8 MB.
FILTER_BITS = 1 << 26


def join_lookup(facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``facts`` to a lookup table on ``on``.

    The lookup is computed once and written, so Spark plans the join with its
    size in bytes: within ``spark.sql.autoBroadcastJoinThreshold`` every executor
    joins its fact rows locally and a hot fact key costs nothing extra. A larger
    lookup is joined by a shuffle, where adaptive execution splits skewed
    partitions.
    """
    return facts.join(store(lookup, "lookup"), on, how)


def marked_rows(rows: DataFrame, key: list[str | Column], keys: DataFrame) -> DataFrame:
    """Each of ``rows`` as the struct ``row``, with ``marked``: false only where its key is not among ``keys``.

    A map of ``FILTER_BITS`` bits, the same size for any input, holds the hashes
    of the keys, so rows that are not marked need no shuffle to be told apart.
    """
    hashed = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS)).alias("hash")
    maps = (
        keys.select(hashed(keys.columns))
        .groupBy(F.bitmap_bucket_number("hash").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("hash")).alias("bits"))
    )
    place = F.bitmap_bit_position("hash").cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.call_function("shiftright", byte, place % 8).bitwiseAND(F.lit(1)) == 1
    return (
        rows.select(F.struct("*").alias("row"), hashed(key))
        .join(F.broadcast(maps), F.bitmap_bucket_number("hash") == F.col("bucket"), "left")  # FILTER_BITS at most
        .select("row", F.coalesce(is_marked, F.lit(False)).alias("marked"))
    )


def possibly_in(rows: DataFrame, key: list[str | Column], keys: DataFrame) -> DataFrame:
    """The rows whose key may be among ``keys``; most others are left out."""
    return marked_rows(rows, key, keys).where("marked").select("row.*")
