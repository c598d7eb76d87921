"""Order mart: staged order headers and lines, the order fact table, and its
nine data checks.

Data flow::

    order_headers -> stg_orders -------+-----------------------------+
                                       v                             v
    order_lines -> stg_line_items -> order_items -> summary -> fct_orders -> checks

Money stays exact: measures are ``decimal(12,2)``, each line's discount amount
is rounded once to ``decimal(16,2)`` and the per-order sums are ``decimal(38,2)``.
Nothing is deduplicated: a header sent twice joins its lines twice, exactly as
an inner join over the raw rows does, and the checks report it.

Every join and aggregate here is keyed on ``order_key``. The summary is
computed from line totals aggregated before the shuffle (map-side partial
sums), then scaled by the number of header rows holding the key, which equals
summing over every joined (header, line) pair without materialising the pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import discounted_amount, surrogate_key
from tidemill.operators.joins import possibly_in
from tidemill.operators.quality import (
    Check,
    check_accepted_values,
    check_date_range,
    check_not_null,
    check_positive,
    check_relationship,
    check_report,
    check_unique,
)
from tidemill.sources.tables import overwrite_table, read_source
from tidemill.workspace import fresh_folder, store

ACCEPTED_STATUS = ("P", "O", "F")
EARLIEST_ORDER_DATE = dt.date(1990, 1, 1)
DEFAULT_AS_OF = dt.date(2027, 1, 1)

FCT_COLUMNS = [
    "order_key",
    "customer_key",
    "status_code",
    "total_price",
    "order_date",
    "gross_item_sales_amount",
    "item_discount_amount",
]


# ---------------------------------------------------------------- staging


def stg_orders(order_headers: DataFrame) -> DataFrame:
    """Order headers under business names; money exact, dates as calendar days."""
    return order_headers.select(
        F.col("o_orderkey").cast("bigint").alias("order_key"),
        F.col("o_custkey").cast("bigint").alias("customer_key"),
        F.col("o_orderstatus").cast("string").alias("status_code"),
        F.col("o_totalprice").cast("decimal(12,2)").alias("total_price"),
        F.to_date("o_orderdate").alias("order_date"),
    )


def stg_line_items(order_lines: DataFrame) -> DataFrame:
    """Line items with a surrogate item key and exact measures.

    The key hashes ``order key - line number``; it is not unique, because
    replayed and corrected lines share it.
    """
    return order_lines.select(
        surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        F.col("l_orderkey").cast("bigint").alias("order_key"),
        F.col("l_partkey").cast("bigint").alias("part_key"),
        F.col("l_linenumber").cast("int").alias("line_number"),
        F.col("l_quantity").cast("decimal(12,2)").alias("quantity"),
        F.col("l_extendedprice").cast("decimal(12,2)").alias("extended_price"),
        F.col("l_discount").cast("decimal(12,2)").alias("discount_percentage"),
        F.col("l_tax").cast("decimal(12,2)").alias("tax_rate"),
    )


# ---------------------------------------------------------------- marts


def order_items(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Every (header, line) pair with equal non-null order key, with the line's
    negative discount amount. Unmatched headers and orphan lines drop."""
    header = orders.select("order_key", "customer_key", "order_date")
    return line_items.join(header, "order_key", "inner").select(
        "order_item_key",
        "part_key",
        "line_number",
        "extended_price",
        "order_key",
        "customer_key",
        "order_date",
        discounted_amount("extended_price", "discount_percentage").alias("item_discount_amount"),
    )


def summarize_order_items(items: DataFrame) -> DataFrame:
    """Per order key, the sum of line prices and of already rounded discounts."""
    return items.groupBy("order_key").agg(
        F.sum("extended_price").cast("decimal(38,2)").alias("gross_item_sales_amount"),
        F.sum("item_discount_amount").cast("decimal(38,2)").alias("item_discount_amount"),
    )


def summarize_order_lines(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """The same figures as ``summarize_order_items(order_items(...))``, computed
    without building the joined pairs.

    Lines are summed per key first (partial aggregation before the shuffle),
    headers are counted per key, and the two aggregates, both already
    partitioned on the key, are joined and multiplied.
    """
    line_totals = line_items.where(F.col("order_key").isNotNull()).groupBy("order_key").agg(
        F.sum("extended_price").alias("price_total"),
        F.sum(discounted_amount("extended_price", "discount_percentage")).alias("discount_total"),
    )
    header_counts = (
        orders.where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("n_headers"))
    )
    return line_totals.join(header_counts, "order_key", "inner").select(
        "order_key",
        (F.col("price_total") * F.col("n_headers")).cast("decimal(38,2)").alias("gross_item_sales_amount"),
        (F.col("discount_total") * F.col("n_headers")).cast("decimal(38,2)").alias("item_discount_amount"),
    )


def fct_orders(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per header row whose key has lines, with the key's two sums."""
    return orders.join(summary, "order_key", "inner").select(*FCT_COLUMNS)


def sort_by_order_date(df: DataFrame) -> DataFrame:
    """Ascending by ``order_date``; applied only to written output.

    The order key (and line number, where present) break ties, which lets
    the range partitioner split a date that holds a large share of the rows
    across several tasks instead of one.
    """
    keys = ["order_date", "order_key"] + (["line_number"] if "line_number" in df.columns else [])
    return df.orderBy(*keys)


# ---------------------------------------------------------------- checks


def mart_checks(
    order_headers: DataFrame,
    order_lines: DataFrame,
    staged_orders: DataFrame,
    fct: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> list[Check]:
    """The nine checks of the order mart, in report order."""
    return [
        Check("source_orders_key_unique", check_unique(order_headers, "o_orderkey")),
        Check("source_orders_key_not_null", check_not_null(order_headers, "o_orderkey")),
        Check(
            "source_lines_order_exists",
            check_relationship(order_lines, "l_orderkey", order_headers, "o_orderkey"),
        ),
        Check("fct_orders_key_unique", check_unique(fct, "order_key")),
        Check("fct_orders_key_not_null", check_not_null(fct, "order_key")),
        Check(
            "fct_orders_key_in_staging",
            check_relationship(fct, "order_key", staged_orders, "order_key"),
            severity="warn",
        ),
        Check("fct_orders_status_accepted", check_accepted_values(fct, "status_code", ACCEPTED_STATUS)),
        Check("fct_orders_date_valid", check_date_range(fct, "order_date", EARLIEST_ORDER_DATE, as_of)),
        Check("fct_orders_discount_non_positive", check_positive(fct, "item_discount_amount")),
    ]


def orphan_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Whole line rows whose non-null order key has no header.

    The keys without a header are found first, from the key columns alone. Then
    only the lines that may hold one of them are shuffled with all their columns.
    """
    keys = order_lines.select("l_orderkey").distinct()
    missing = check_relationship(keys, "l_orderkey", order_headers, "o_orderkey")
    return check_relationship(
        possibly_in(order_lines, ["l_orderkey"], missing), "l_orderkey", order_headers, "o_orderkey"
    )


def line_corrections(order_lines: DataFrame) -> DataFrame:
    """Line keys sent in more than one version.

    One row per ``(l_orderkey, l_linenumber)`` whose rows differ in quantity
    or price: ``n_records`` (rows, verbatim repeats included), ``n_versions``
    (distinct quantity and price pairs), and the smallest and largest
    quantity. Late corrections re-send a line with a larger quantity and
    price; verbatim replays alone do not appear here.
    """
    version = F.struct("l_quantity", "l_extendedprice")
    return (
        order_lines.where(F.col("l_orderkey").isNotNull())
        .groupBy("l_orderkey", "l_linenumber")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct(version).alias("n_versions"),
            F.min("l_quantity").alias("min_quantity"),
            F.max("l_quantity").alias("max_quantity"),
        )
        .where(F.col("n_versions") > 1)
    )


# ---------------------------------------------------------------- the job


def build_order_mart(
    spark: SparkSession,
    order_headers: DataFrame,
    order_lines: DataFrame,
    warehouse: str,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build and check the mart under ``warehouse``; return the fact table.

    Staging models are temporary views. ``order_items`` is written sorted by
    order date, ``order_items_summary`` is aggregated from that written table,
    and ``fct_orders`` is written sorted by order date. Each write replaces the
    previous content, so a rerun gives the same tables. Reading each written
    table back cuts the lineage: a lost executor recomputes from the table,
    not from the raw sources. The check report is written beside the tables.
    """
    stg_orders(order_headers).createOrReplaceTempView("stg_orders")
    stg_line_items(order_lines).createOrReplaceTempView("stg_line_items")
    staged_orders = spark.table("stg_orders")
    staged_lines = spark.table("stg_line_items")

    items_path = f"{warehouse}/order_items"
    overwrite_table(sort_by_order_date(order_items(staged_orders, staged_lines)), items_path)
    items = spark.read.parquet(items_path)

    summary_path = f"{warehouse}/order_items_summary"
    overwrite_table(summarize_order_items(items), summary_path)
    summary = spark.read.parquet(summary_path)

    fct_path = f"{warehouse}/fct_orders"
    overwrite_table(sort_by_order_date(fct_orders(staged_orders, summary)), fct_path)
    fct = spark.read.parquet(fct_path)

    report = check_report(mart_checks(order_headers, order_lines, staged_orders, fct, as_of))
    overwrite_table(report.coalesce(1), f"{warehouse}/check_report")
    return fct


# ---------------------------------------------------------------- queries


def _sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, tables_dir, "order_headers"), read_source(spark, tables_dir, "order_lines")


def _fct(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    headers, lines = _sources(spark, tables_dir)
    staged = stg_orders(headers)
    fct = fct_orders(staged, summarize_order_lines(staged, stg_line_items(lines)))
    return headers, lines, staged, fct


def stg_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order headers, one row per raw header row."""
    return stg_orders(read_source(spark, tables_dir, "order_headers"))


def stg_line_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged line items, one row per raw line row."""
    return stg_line_items(read_source(spark, tables_dir, "order_lines"))


def order_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined order items, written as a table sorted by order date and read back."""
    headers, lines = _sources(spark, tables_dir)
    path = fresh_folder(spark, "order_items")
    overwrite_table(sort_by_order_date(order_items(stg_orders(headers), stg_line_items(lines))), path)
    return spark.read.parquet(path)


def order_items_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order sums of line prices and rounded discounts."""
    headers, lines = _sources(spark, tables_dir)
    return summarize_order_lines(stg_orders(headers), stg_line_items(lines))


def order_mart_build_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mart job into a fresh warehouse folder; returns ``fct_orders``."""
    headers, lines = _sources(spark, tables_dir)
    return build_order_mart(spark, headers, lines, fresh_folder(spark, "order_mart"))


def order_line_corrections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order line keys re-sent with another quantity or price."""
    return line_corrections(read_source(spark, tables_dir, "order_lines"))


def order_item_key_collisions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate item keys held by more than one staged line."""
    return check_unique(stg_line_items(read_source(spark, tables_dir, "order_lines")), "order_item_key")


def source_order_key_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated non-null source order keys with their counts."""
    return check_unique(read_source(spark, tables_dir, "order_headers"), "o_orderkey")


def source_order_key_nulls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source order header rows without a key."""
    return check_not_null(read_source(spark, tables_dir, "order_headers"), "o_orderkey")


def orphan_line_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows whose order key has no header."""
    headers, lines = _sources(spark, tables_dir)
    return orphan_lines(lines, headers)


def fct_order_key_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact-table order keys held by more than one fact row."""
    return check_unique(_fct(spark, tables_dir)[3], "order_key")


def fct_order_key_nulls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows without an order key."""
    return check_not_null(_fct(spark, tables_dir)[3], "order_key")


def fct_order_key_not_staged_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose key is missing from staged orders (a warning check)."""
    _, _, staged, fct = _fct(spark, tables_dir)
    return check_relationship(fct, "order_key", staged, "order_key")


def fct_status_not_accepted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact status codes other than P, O and F, with their counts."""
    return check_accepted_values(_fct(spark, tables_dir)[3], "status_code", ACCEPTED_STATUS)


def fct_order_date_out_of_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows dated before 1990-01-01 or after the run date."""
    return check_date_range(_fct(spark, tables_dir)[3], "order_date", EARLIEST_ORDER_DATE, DEFAULT_AS_OF)


def fct_discount_positive_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose summed discount amount is above zero."""
    return check_positive(_fct(spark, tables_dir)[3], "item_discount_amount")


def order_mart_check_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count and status of each of the nine mart checks.

    Six checks read the fact table, so it is written once as a table, and each
    check scans only the columns it needs.
    """
    headers, lines, staged, fct = _fct(spark, tables_dir)
    return check_report(mart_checks(headers, lines, staged, store(fct, "checked-facts")))


# ---------------------------------------------------------------- expected-result SQL
#
# DuckDB statements over the raw tables registered as views under their own
# names. Tests run them beside the Spark jobs and compare the results.

_STAGED_SQL = """
stg_orders AS (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
           CAST(o_totalprice AS DECIMAL(12,2)) AS total_price, CAST(o_orderdate AS DATE) AS order_date
    FROM order_headers),
stg_line_items AS (
    SELECT md5(coalesce(CAST(l_orderkey AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(CAST(l_linenumber AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_item_key,
           l_orderkey AS order_key, l_partkey AS part_key, l_linenumber AS line_number,
           CAST(l_quantity AS DECIMAL(12,2)) AS quantity, CAST(l_extendedprice AS DECIMAL(12,2)) AS extended_price,
           CAST(l_discount AS DECIMAL(12,2)) AS discount_percentage, CAST(l_tax AS DECIMAL(12,2)) AS tax_rate
    FROM order_lines),
order_items AS (
    SELECT li.order_item_key, li.part_key, li.line_number, li.extended_price, o.order_key,
           o.customer_key, o.order_date,
           CAST(-1 * li.extended_price * li.discount_percentage AS DECIMAL(16,2)) AS item_discount_amount
    FROM stg_orders o JOIN stg_line_items li ON o.order_key = li.order_key),
order_items_summary AS (
    SELECT order_key, CAST(sum(extended_price) AS DECIMAL(38,2)) AS gross_item_sales_amount,
           CAST(sum(item_discount_amount) AS DECIMAL(38,2)) AS item_discount_amount
    FROM order_items GROUP BY order_key),
fct_orders AS (
    SELECT o.order_key, o.customer_key, o.status_code, o.total_price, o.order_date,
           s.gross_item_sales_amount, s.item_discount_amount
    FROM stg_orders o JOIN order_items_summary s ON o.order_key = s.order_key)
"""

STAGED_ORDERS_SQL = "WITH " + _STAGED_SQL + "SELECT * FROM stg_orders"
STAGED_LINE_ITEMS_SQL = "WITH " + _STAGED_SQL + "SELECT * FROM stg_line_items"
ORDER_ITEMS_SQL = "WITH " + _STAGED_SQL + "SELECT * FROM order_items"
ORDER_ITEMS_SUMMARY_SQL = "WITH " + _STAGED_SQL + "SELECT * FROM order_items_summary"
FCT_ORDERS_SQL = "WITH " + _STAGED_SQL + "SELECT * FROM fct_orders"
ITEM_KEY_COLLISIONS_SQL = (
    "WITH " + _STAGED_SQL + "SELECT order_item_key, count(*) AS n_records FROM stg_line_items "
    "GROUP BY order_item_key HAVING count(*) > 1"
)
SOURCE_KEY_DUPLICATES_SQL = (
    "SELECT o_orderkey, count(*) AS n_records FROM order_headers WHERE o_orderkey IS NOT NULL "
    "GROUP BY o_orderkey HAVING count(*) > 1"
)
SOURCE_KEY_NULLS_SQL = "SELECT * FROM order_headers WHERE o_orderkey IS NULL"
ORPHAN_LINES_SQL = (
    "SELECT * FROM order_lines l WHERE l_orderkey IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM order_headers h WHERE h.o_orderkey = l.l_orderkey)"
)
FCT_KEY_DUPLICATES_SQL = (
    "WITH " + _STAGED_SQL + "SELECT order_key, count(*) AS n_records FROM fct_orders "
    "WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1"
)
FCT_KEY_NULLS_SQL = "WITH " + _STAGED_SQL + "SELECT * FROM fct_orders WHERE order_key IS NULL"
FCT_KEY_NOT_STAGED_SQL = (
    "WITH " + _STAGED_SQL + "SELECT * FROM fct_orders f WHERE order_key IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM stg_orders s WHERE s.order_key = f.order_key)"
)
FCT_STATUS_NOT_ACCEPTED_SQL = (
    "WITH " + _STAGED_SQL + "SELECT status_code, count(*) AS n_records FROM fct_orders "
    "WHERE status_code IS NOT NULL AND status_code NOT IN ('P', 'O', 'F') GROUP BY status_code"
)
FCT_DATE_OUT_OF_RANGE_SQL = (
    "WITH " + _STAGED_SQL + "SELECT * FROM fct_orders "
    "WHERE order_date < DATE '1990-01-01' OR order_date > DATE '2027-01-01'"
)
FCT_DISCOUNT_POSITIVE_SQL = "WITH " + _STAGED_SQL + "SELECT * FROM fct_orders WHERE item_discount_amount > 0"
MART_CHECK_REPORT_SQL = (
    "WITH " + _STAGED_SQL + """,
counts AS (
    SELECT 'source_orders_key_unique' AS check_name, 'error' AS severity,
           (SELECT count(*) FROM (SELECT o_orderkey FROM order_headers WHERE o_orderkey IS NOT NULL
                                  GROUP BY o_orderkey HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'source_orders_key_not_null', 'error',
           (SELECT count(*) FROM order_headers WHERE o_orderkey IS NULL)
    UNION ALL SELECT 'source_lines_order_exists', 'error',
           (SELECT count(*) FROM order_lines l WHERE l_orderkey IS NOT NULL AND NOT EXISTS
               (SELECT 1 FROM order_headers h WHERE h.o_orderkey = l.l_orderkey))
    UNION ALL SELECT 'fct_orders_key_unique', 'error',
           (SELECT count(*) FROM (SELECT order_key FROM fct_orders WHERE order_key IS NOT NULL
                                  GROUP BY order_key HAVING count(*) > 1))
    UNION ALL SELECT 'fct_orders_key_not_null', 'error',
           (SELECT count(*) FROM fct_orders WHERE order_key IS NULL)
    UNION ALL SELECT 'fct_orders_key_in_staging', 'warn',
           (SELECT count(*) FROM fct_orders f WHERE order_key IS NOT NULL AND NOT EXISTS
               (SELECT 1 FROM stg_orders s WHERE s.order_key = f.order_key))
    UNION ALL SELECT 'fct_orders_status_accepted', 'error',
           (SELECT count(DISTINCT status_code) FROM fct_orders
            WHERE status_code IS NOT NULL AND status_code NOT IN ('P', 'O', 'F'))
    UNION ALL SELECT 'fct_orders_date_valid', 'error',
           (SELECT count(*) FROM fct_orders
            WHERE order_date < DATE '1990-01-01' OR order_date > DATE '2027-01-01')
    UNION ALL SELECT 'fct_orders_discount_non_positive', 'error',
           (SELECT count(*) FROM fct_orders WHERE item_discount_amount > 0))
SELECT check_name, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts"""
)

LINE_CORRECTIONS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS n_records,
       count(DISTINCT (l_quantity, l_extendedprice)) AS n_versions,
       min(l_quantity) AS min_quantity, max(l_quantity) AS max_quantity
FROM order_lines WHERE l_orderkey IS NOT NULL
GROUP BY l_orderkey, l_linenumber HAVING count(DISTINCT (l_quantity, l_extendedprice)) > 1
"""
