"""Order sales per customer nation and order year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.money import discounted_amount
from tidemill.sources.tables import read_source


def nation_sales(orders: DataFrame, lines: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """``nation, order_year, region``, the number of orders with lines, and their sales, discounts and net sales.

    Orders of unknown customers or nations are reported under NULL. Lines are
    summed per order before any join, so each order is joined once.
    """
    money = "decimal(38,2)"
    per_order = lines.where("l_orderkey is not null").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.coalesce(F.sum(F.col("l_extendedprice").cast("decimal(12,2)")), F.lit(0)).cast(money).alias("gross"),
        F.coalesce(F.sum(discounted_amount("l_extendedprice", "l_discount")), F.lit(0)).cast(money).alias("discount"),
    )
    places = nations.join(regions, nations["n_regionkey"] == regions["r_regionkey"], "left").select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"), F.col("r_name").alias("region")
    )
    homes = customers.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey").join(places, "c_nationkey")
    sold = orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year")).join(per_order, "o_orderkey")
    return sold.join(homes, "o_custkey", "left").groupBy("nation", "order_year", "region").agg(
        F.count("*").alias("n_orders"),
        F.sum("gross").cast(money).alias("gross_sales_amount"),
        F.sum("discount").cast(money).alias("discount_amount"),
        (F.sum("gross") + F.sum("discount")).cast(money).alias("net_sales_amount"),
    )


def nation_sales_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales, discounts and net sales per customer nation and order year."""
    return nation_sales(*(read_source(spark, tables_dir, name) for name in ("orders", "lineitem", "customer", "nation", "region")))


NATION_SALES_SQL = """
SELECT n_name AS nation, CAST(year(o_orderdate) AS INTEGER) AS order_year, r_name AS region,
       count(DISTINCT o_orderkey) AS n_orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS gross_sales_amount,
       CAST(coalesce(sum(cut), 0) AS DECIMAL(38,2)) AS discount_amount,
       CAST(coalesce(sum(price), 0) + coalesce(sum(cut), 0) AS DECIMAL(38,2)) AS net_sales_amount
FROM (SELECT l_orderkey, CAST(l_extendedprice AS DECIMAL(12,2)) AS price,
             CAST(round(-1 * CAST(l_extendedprice AS DECIMAL(12,2)) * CAST(l_discount AS DECIMAL(12,2)), 2) AS DECIMAL(16,2)) AS cut
      FROM lineitem)
JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN (customer JOIN nation ON c_nationkey = n_nationkey) ON o_custkey = c_custkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
"""
