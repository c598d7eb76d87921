from __future__ import annotations

from pyspark.sql import functions as F

from tidemill.workspace import DELETE_SHUFFLED, store


def test_stored_tables_leave_no_shuffled_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        blocks = manager.getAllBlocks()
        return {name for i in range(blocks.size()) if (name := blocks.apply(i).name()).startswith("shuffle_")}

    before = shuffled()
    option = spark.conf.get(DELETE_SHUFFLED, None)
    counts = store(spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count(), "counts")
    assert not shuffled() - before
    assert spark.conf.get(DELETE_SHUFFLED, None) == option
    assert counts.where("count = 100").count() == 100
