"""Where jobs keep the tables and files they write.

A job that writes needs a folder every executor can reach. The session names
one in ``spark.checkpoint.dir``; where that is unset, the session's checkpoint
folder or its warehouse folder serves. Jobs create a fresh sub-folder there for
each run, so reruns never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's option to delete what a query has shuffled as soon as the query ends, not when the driver next collects garbage.
DELETE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tidemill/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and return that table.

    Later steps start from the written rows: a lost executor costs a re-read
    and not a recomputation, several readers share one computation, and Spark
    knows the table's size when it picks a join. What was shuffled for the
    table is no longer needed then and leaves the executors' disks.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    before = spark.conf.get(DELETE_SHUFFLED, None)
    spark.conf.set(DELETE_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DELETE_SHUFFLED)
        else:
            spark.conf.set(DELETE_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)
