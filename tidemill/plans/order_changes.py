"""The order mart from change feeds, in which a corrected row is sent again as a new version.

Only the latest version of each header and of each line counts, so a corrected
line counts once. The mart is either built in full or brought up to date: then
the latest versions are kept beside it, and a run reads the new rows and the
parts of the stored tables that they touch. Header versions also give the
history of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions import discounted_amount
from tidemill.plans.order_mart import FCT_COLUMNS, sort_by_order_date
from tidemill.sources.tables import read_source
from tidemill.sources.versions import VersionedTables, part_of, replace_table
from tidemill.workspace import fresh_folder, store

HEADER_VALUES = ["customer_key", "status_code", "total_price", "order_date"]
LINE_VALUES = ["extended_price", "discount"]
#: Parts of a stored mart. A run rewrites the parts it touches, so they should stay within some gigabytes.
PARTS = 16
#: Tasks that share the writing of a part, so that a large one is no single task's work.
TASKS_PER_PART = 8


def header_versions(changes: DataFrame, *more: str) -> DataFrame:
    """Header versions under business names, with the columns ``more``; those without an order key are left out."""
    return changes.where("o_orderkey is not null").select(
        F.col("o_orderkey").alias("order_key"), "change_id",
        F.col("o_custkey").alias("customer_key"), F.col("o_orderstatus").alias("status_code"),
        F.col("o_totalprice").cast("decimal(12,2)").alias("total_price"), F.to_date("o_orderdate").alias("order_date"), *more,
    )


def line_versions(changes: DataFrame) -> DataFrame:
    """Line versions under business names; versions without an order key are left out."""
    return changes.where("l_orderkey is not null").select(
        F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"), "change_id",
        F.col("l_extendedprice").cast("decimal(12,2)").alias("extended_price"), F.col("l_discount").cast("decimal(12,2)").alias("discount"),
    )


def latest_versions(versions: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The version with the highest ``change_id`` of each key.

    Rows are dealt out by order, which also serves whatever is grouped or joined
    by order afterwards.
    """
    latest = F.max_by(F.struct("change_id", *values), "change_id").alias("latest")
    return versions.repartition("order_key").groupBy(*key).agg(latest).select(*key, "latest.*")


def latest_headers(versions: DataFrame) -> DataFrame:
    return latest_versions(versions, ["order_key"], HEADER_VALUES)


def latest_lines(versions: DataFrame) -> DataFrame:
    return latest_versions(versions, ["order_key", "line_number"], LINE_VALUES)


def order_facts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order that has a header and a line, from their latest versions."""
    sums = lines.groupBy("order_key").agg(
        F.sum("extended_price").cast("decimal(38,2)").alias("gross_item_sales_amount"),
        F.sum(discounted_amount("extended_price", "discount")).cast("decimal(38,2)").alias("item_discount_amount"),
    )
    return headers.join(sums, "order_key").select(FCT_COLUMNS)


def build_latest_mart(header_changes: DataFrame, line_changes: DataFrame, path: str) -> DataFrame:
    """Build the whole mart and make it the content of the table at ``path``, sorted by order date."""
    facts = order_facts(latest_headers(header_versions(header_changes)), latest_lines(line_versions(line_changes)))
    return replace_table(sort_by_order_date(facts), path)


# ---------------------------------------------------------------- updates


def update_order_mart(
    spark: SparkSession, root: str, header_changes: DataFrame, line_changes: DataFrame, through: int | None = None, parts: int = PARTS
) -> DataFrame:
    """Take in the loads after the last one stored, up to ``through``, and return the mart with ``rebuilt``.

    Orders with a header or a line among the new rows are rebuilt, all others
    stay as stored. The tables under ``root`` hold the latest versions and the
    mart. They change together with the record of the last load, so a run that
    breaks off is simply repeated. ``parts`` counts for the first run only.
    """
    stored = VersionedTables(spark, root)
    new = F.lit(True) if stored.mark is None else F.col("load_no") > stored.mark
    new = new if through is None else new & (F.col("load_no") <= through)
    new_headers, new_lines = header_changes.where(new), line_changes.where(new)
    last_load = new_headers.select("load_no").union(new_lines.select("load_no")).agg(F.max("load_no")).first()[0]
    if last_load is None and stored.version:
        return _with_rebuilt(stored, None)
    if stored.version:
        parts = 1 + max(part for entry in stored.entries for part in entry.parts)

    part = part_of("order_key", parts=parts).alias("part")
    headers, lines = header_versions(new_headers), line_versions(new_lines)
    changed = store(headers.select("order_key").union(lines.select("order_key")).distinct(), "changed-orders")
    touched = [row.part for row in changed.select(part).distinct().collect()] if stored.version else list(range(parts))
    if stored.version:
        headers, lines = stored.read("headers", touched).unionByName(headers), stored.read("lines", touched).unionByName(lines)
    headers, lines = store(latest_headers(headers), "latest-headers"), store(latest_lines(lines), "latest-lines")
    of_changed = lambda rows: rows.join(changed, "order_key", "left_semi")
    run = F.lit(stored.version + 1).cast("long").alias("run")
    facts = order_facts(of_changed(headers), of_changed(lines)).select("*", run)
    if stored.version:
        facts = facts.unionByName(stored.read("mart", touched).join(changed, "order_key", "left_anti"))
    share = F.pmod(F.hash("order_key"), F.lit(TASKS_PER_PART))
    laid_out = lambda rows: rows.select("*", part).repartition("part", share).sortWithinPartitions("part", "order_key")
    tables = {"headers": laid_out(headers), "lines": laid_out(lines), "mart": laid_out(facts)}
    stored.publish(tables, touched, mark=last_load if through is None else through)
    return _with_rebuilt(stored, stored.version)


def _with_rebuilt(stored: VersionedTables, run: int | None) -> DataFrame:
    """The stored mart, with ``rebuilt`` true for the orders that ``run`` built."""
    return stored.read("mart").select(*FCT_COLUMNS, (F.col("run") == run if run else F.lit(False)).alias("rebuilt"))


# ---------------------------------------------------------------- history


def order_history(header_changes: DataFrame) -> DataFrame:
    """Every state of each order, with the time from which and until which it held.

    Successive versions with the same values are one state. A state that comes
    back later is a new one, and an order's last state has no end.
    """
    versions = header_versions(header_changes, "changed_at")
    by_change = Window.partitionBy("order_key").orderBy("change_id")
    state = F.struct(*HEADER_VALUES)
    starts = versions.withColumn("starts", ~state.eqNullSafe(F.lag(state).over(by_change))).where("starts")
    return starts.select(
        "order_key", F.row_number().over(by_change).cast("int").alias("state_no"), *HEADER_VALUES,
        F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(by_change).alias("valid_to"),
    )


# ---------------------------------------------------------------- queries


def _changes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, tables_dir, "order_header_changes"), read_source(spark, tables_dir, "order_line_changes")


def latest_version_mart_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order mart in which only the latest version of each header and line counts."""
    return build_latest_mart(*_changes(spark, tables_dir), fresh_folder(spark, "latest-order-mart"))


def incremental_mart_query(spark: SparkSession, tables_dir: str, built_through: int = 28) -> DataFrame:
    """The mart as built from the loads up to ``built_through`` and then brought up to date with all later ones."""
    root = fresh_folder(spark, "incremental-order-mart")
    changes = _changes(spark, tables_dir)
    update_order_mart(spark, root, *changes, through=built_through)
    return update_order_mart(spark, root, *changes)


def order_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All states of every order header."""
    return order_history(read_source(spark, tables_dir, "order_header_changes"))


# ---------------------------------------------------------------- expected-result SQL

_LATEST_SQL = """
WITH h AS (
    SELECT * FROM order_header_changes WHERE o_orderkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY change_id DESC) = 1),
l AS (
    SELECT *, -(sign(l_extendedprice * l_discount) * floor(abs(l_extendedprice * l_discount) * 100 + 0.5) / 100) AS off
    FROM order_line_changes WHERE l_orderkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY change_id DESC) = 1),
s AS (
    SELECT l_orderkey, CAST(sum(l_extendedprice) AS DECIMAL(38,2)) AS gross_item_sales_amount,
        CAST(sum(CAST(off AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS item_discount_amount
    FROM l GROUP BY l_orderkey)
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
    o_totalprice AS total_price, o_orderdate AS order_date, gross_item_sales_amount, item_discount_amount"""

LATEST_MART_SQL = _LATEST_SQL + " FROM h JOIN s ON o_orderkey = l_orderkey"

INCREMENTAL_MART_SQL = _LATEST_SQL + """,
    o_orderkey IN (SELECT o_orderkey FROM order_header_changes WHERE load_no > 28 AND o_orderkey IS NOT NULL)
    OR o_orderkey IN (SELECT l_orderkey FROM order_line_changes WHERE load_no > 28 AND l_orderkey IS NOT NULL) AS rebuilt
FROM h JOIN s ON o_orderkey = l_orderkey"""

ORDER_HISTORY_SQL = """
WITH v AS (
    SELECT *, (o_custkey, o_orderstatus, o_totalprice, o_orderdate) IS DISTINCT FROM
            lag((o_custkey, o_orderstatus, o_totalprice, o_orderdate)) OVER w
        OR row_number() OVER w = 1 AS starts
    FROM order_header_changes WHERE o_orderkey IS NOT NULL
    WINDOW w AS (PARTITION BY o_orderkey ORDER BY change_id))
SELECT o_orderkey AS order_key, CAST(row_number() OVER w AS INTEGER) AS state_no, o_custkey AS customer_key,
    o_orderstatus AS status_code, o_totalprice AS total_price, o_orderdate AS order_date,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM v WHERE starts WINDOW w AS (PARTITION BY o_orderkey ORDER BY change_id)"""
