"""Parquet tables addressed by folder, and the raw source tables.

A table here is a folder of Parquet files with a declared schema. Creating it
writes an empty file set with that schema, so later reads see the declared
types even before the first append. Overwrite and append are single Spark
write jobs, committed as a whole by the output committer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a raw source table ``<tables_dir>/<name>.parquet`` by its logical name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with ``schema`` at ``path`` unless one exists; existing rows stay.

    Save mode ``ignore`` writes nothing when the folder already holds a table,
    which is ``CREATE TABLE IF NOT EXISTS``.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``; a rerun adds the rows again."""
    df.write.mode("append").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the content of the table at ``path`` with ``df``.

    The old files go first, so a write that breaks off leaves no table. Where
    readers can't wait for a rerun, use ``versions.replace_table``.
    """
    df.write.mode("overwrite").parquet(path)


def materialize_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Rebuild the catalog table ``name`` in full from ``df`` (at ``path`` if given)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation so SQL can query it; nothing is stored."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    For CPU-heavy row work (parsing JSON or dict text) on an input that was
    scanned as a few large splits. An input that already has enough
    partitions is returned unchanged, so large scans are never reshuffled, and
    so is a stream, whose batches are dealt out as they come.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
