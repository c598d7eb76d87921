"""Tables that stay readable while and after a replacement fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemill.sources.versions import VersionedTables, read_current, replace_table
from tidemill.workspace import fresh_folder


def test_a_failed_write_leaves_the_former_table(spark):
    root = fresh_folder(spark, "table")
    replace_table(spark.range(5), root)
    breaks_off = spark.range(0, 100, numPartitions=4).withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        replace_table(breaks_off, root)
    assert sorted(row.id for row in read_current(spark, root).collect()) == [0, 1, 2, 3, 4]
    # a table can be replaced by rows made from itself
    replace_table(read_current(spark, root).where("id > 2"), root)
    assert sorted(row.id for row in read_current(spark, root).collect()) == [3, 4]


def test_parts_and_empty_tables(spark):
    root = fresh_folder(spark, "parts")
    rows = spark.range(6).withColumn("part", (F.col("id") % 3).cast("int"))
    tables = VersionedTables(spark, root)
    assert tables.version == 0 and tables.mark is None
    tables.publish({"a": rows, "b": rows.limit(0)}, [0, 1, 2], mark=7)
    tables.publish({"a": rows.where("part = 1").withColumn("id", F.col("id") + 10)}, [1, 2], mark=8)
    for found in (tables, VersionedTables(spark, root)):
        assert (found.version, found.mark) == (2, 8)
        assert sorted(row.id for row in found.read("a").collect()) == [0, 3, 11, 14]
        assert sorted(row.id for row in found.read("a", [0, 2]).collect()) == [0, 3]
        assert found.read("b").collect() == [] and found.read("b").columns == ["id"]
