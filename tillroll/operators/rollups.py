"""Sales by category and month at several levels at once: subtotals and rolling quarters.

Both reports first reduce the fact to one row per product, month and customer, map-side,
so a product with many sales costs no more than others in the join with the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import money, round_cents
from tillroll.functions.times import month_start

QUARTER_MONTHS = 3


def customer_months(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """``(category, sales_month, cust_id, units, amount)`` over the inner join of sales and products.

    Every pair of a sale and a dimension row with its product id counts.
    """
    per_product = fact.groupBy("product_id", month_start(F.col("transaction_date")).alias("sales_month"), "cust_id").agg(
        F.sum("qty").alias("units"), F.sum(money(F.col("total_amt"))).alias("amount"))
    products = dim.select("product_id", "category").where(F.col("product_id").isNotNull())
    return per_product.join(products, "product_id").groupBy("category", "sales_month", "cust_id").agg(
        F.sum("units").alias("units"), F.sum("amount").alias("amount"))


def sales_rollup(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Units, revenue and distinct customers by category and month, with all subtotals and the total.

    ``level`` tells a subtotal from a group whose category or month is unknown.
    """
    level = F.element_at(F.array(*map(F.lit, ["category_month", "category", "month", "total"])),
                         F.grouping_id().cast("int") + 1)
    return customer_months(fact, dim).cube("category", "sales_month").agg(
        level.alias("level"), F.sum("units").alias("units"), round_cents(F.sum("amount")).alias("revenue"),
        F.count_distinct("cust_id").alias("customers"),
    ).select("level", "category", "sales_month", "units", "revenue", "customers")


SALES_ROLLUP_SQL = """
WITH pairs AS (
  SELECT category, CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS sales_month, qty,
         CAST(total_amt AS DECIMAL(38,6)) AS amt, cust_id
  FROM fact_sales JOIN dim_products USING (product_id)
)
SELECT ['category_month', 'category', 'month', 'total'][grouping(category, sales_month) + 1] AS level,
       category, sales_month, CAST(sum(qty) AS BIGINT) AS units, CAST(round(sum(amt), 2) AS DOUBLE) AS revenue,
       count(DISTINCT cust_id) AS customers
FROM pairs GROUP BY CUBE (category, sales_month) HAVING count(*) > 0
"""


def units_rolling_quarter(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each category's units and active customers over the month and the two before it.

    Every category has a row for each month from the first to the last month with
    sales, also for months in which it sold nothing.
    """
    sold = customer_months(fact.where(F.col("transaction_date").isNotNull()), dim)
    everywhere = Window.partitionBy()
    spans = sold.groupBy("category").agg(F.min("sales_month").alias("first"), F.max("sales_month").alias("last")).select(
        "category", F.min("first").over(everywhere).alias("first"), F.max("last").over(everywhere).alias("last"))
    months = F.sequence("first", "last", F.make_ym_interval(F.lit(0), F.lit(1)))
    calendar = spans.select("category", F.explode(months).alias("sales_month"), F.lit(True).alias("listed"))
    # A customer is active in the month of a purchase and in those whose quarter still holds it.
    later = F.explode(F.sequence(F.lit(0), F.lit(QUARTER_MONTHS - 1)))
    active = sold.select("category", "sales_month", "cust_id", later.alias("later")).groupBy(
        "category", F.add_months("sales_month", F.col("later")).cast("timestamp_ntz").alias("sales_month")).agg(
        F.count_distinct("cust_id").alias("active"))
    units = sold.groupBy("category", "sales_month").agg(F.sum("units").alias("units"))
    months = calendar.unionByName(units, True).unionByName(active, True).groupBy("category", "sales_month").agg(
        F.max("listed").alias("listed"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.max("active"), F.lit(0)).alias("active_customers_3m")).where("listed")
    quarter = Window.partitionBy("category").orderBy("sales_month").rowsBetween(1 - QUARTER_MONTHS, 0)
    return months.select("category", "sales_month", "units", F.sum("units").over(quarter).alias("units_3m"),
                         "active_customers_3m")


UNITS_ROLLING_QUARTER_SQL = """
WITH pairs AS (
  SELECT category, CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS m, qty, cust_id
  FROM fact_sales JOIN dim_products USING (product_id) WHERE transaction_date IS NOT NULL
), months AS (
  SELECT unnest(generate_series((SELECT min(m) FROM pairs), (SELECT max(m) FROM pairs), INTERVAL 1 MONTH)) AS m
), grid AS (SELECT category, months.m FROM (SELECT DISTINCT category FROM pairs), months)
SELECT g.category, g.m AS sales_month,
       CAST(coalesce(sum(p.qty) FILTER (p.m = g.m), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(p.qty), 0) AS BIGINT) AS units_3m, count(DISTINCT p.cust_id) AS active_customers_3m
FROM grid g LEFT JOIN pairs p
  ON p.category IS NOT DISTINCT FROM g.category AND p.m BETWEEN g.m - INTERVAL 2 MONTH AND g.m
GROUP BY g.category, g.m
"""
