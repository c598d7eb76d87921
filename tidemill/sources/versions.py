"""Tables that are replaced safely, as a whole or by parts.

Every write goes into a new folder. One small log entry, written last, makes it
the current version. A write that fails half-way leaves no entry, so readers
keep finding the version before. Several tables can change with one entry, and
an entry carries a mark, such as the last load taken in, that is therefore never
ahead of the data or behind it.

Rows are dealt into a fixed number of parts by their key. A new version may
replace some parts only; the others stay in the folders they are in. Folders of
earlier versions are left for the owner of the storage to remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sources.tables import append_rows, ensure_table, read_table

LOG_SCHEMA = "version long, name string, folder string, columns string, parts array<int>, mark long"
WHOLE = [0]


def part_of(*keys: str, parts: int) -> Column:
    """The part that a row belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


@dataclass
class VersionedTables:
    """The tables under one folder, as of the version found when this was created or last published."""

    spark: SparkSession
    root: str
    entries: list[Row] = field(init=False)

    def __post_init__(self):
        schema = self.spark.createDataFrame([], LOG_SCHEMA).schema
        ensure_table(self.spark, f"{self.root}/versions", schema)
        log = read_table(self.spark, f"{self.root}/versions", schema)
        latest = log.groupBy("version").agg(F.collect_list(F.struct(*log.columns)).alias("entries")).orderBy(F.desc("version")).first()
        self.entries = latest.entries if latest else []

    @property
    def version(self) -> int:
        """The number of the current version; 0 before the first one."""
        return self.entries[0].version if self.entries else 0

    @property
    def mark(self) -> int | None:
        return self.entries[0].mark if self.entries else None

    def read(self, name: str, parts: Sequence[int] | None = None) -> DataFrame:
        """A table of the current version, or some of its parts; only their files are read."""
        found = []
        for entry in self.entries:
            if entry.name == name:
                rows = self.spark.read.schema(StructType.fromJson(json.loads(entry.columns))).parquet(entry.folder)
                if "part" in rows.columns:
                    wanted = entry.parts if parts is None else [part for part in entry.parts if part in parts]
                    rows = rows.where(F.col("part").isin(wanted)).drop("part")
                found.append(rows)
        return reduce(DataFrame.unionByName, found)

    def publish(self, tables: dict[str, DataFrame], parts: Sequence[int] = WHOLE, mark: int | None = None) -> None:
        """Make ``tables`` the content of ``parts``; their rows carry their ``part``, or are all there is.

        Other parts, and tables not named, stay as they are.
        """
        version = self.version + 1
        log = []
        for entry in self.entries:
            left = [part for part in entry.parts if entry.name not in tables or part not in parts]
            if left:
                log.append((version, entry.name, entry.folder, entry.columns, left, mark))
        for name, rows in tables.items():
            folder = f"{self.root}/data/{name}-{uuid.uuid4().hex[:12]}"
            rows.write.partitionBy([column for column in rows.columns if column == "part"]).parquet(folder)
            log.append((version, name, folder, rows.schema.json(), list(parts), mark))
        entries = self.spark.createDataFrame(log, LOG_SCHEMA).coalesce(1)  # one file: all or nothing
        append_rows(entries, f"{self.root}/versions")
        self.entries = entries.collect()


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Make ``df`` the whole content of the table under ``root``, and return it as written."""
    tables = VersionedTables(df.sparkSession, root)
    tables.publish({"table": df})
    return tables.read("table")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The table that ``replace_table`` wrote last."""
    return VersionedTables(spark, root).read("table")
