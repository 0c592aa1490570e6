"""The customer dimension, derived from the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money, round_cents


def customer_dimension(sales: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per customer of ``sales``, which holds each sale once.

    Purchase dates, orders, units and revenue cover all sales; ``favourite_category``
    is the category with the most units among known products, the first by name of
    equal ones. Sales are reduced to units per customer and product before the join.
    """
    bought = sales.where(F.col("cust_id").isNotNull())
    totals = bought.groupBy("cust_id").agg(
        F.min("transaction_date").alias("first_sale"), F.max("transaction_date").alias("last_sale"),
        F.count_distinct("sales_id").alias("orders"), F.sum("qty").alias("units"),
        round_cents(F.sum(money(F.col("total_amt")))).alias("revenue"))
    products = dim.select("product_id", "category").where(F.col("product_id").isNotNull() & F.col("category").isNotNull())
    per_product = bought.groupBy("cust_id", "product_id").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("n"))
    per_category = per_product.join(products, "product_id").groupBy("cust_id", "category").agg(F.sum("n").alias("n"))
    favourites = per_category.groupBy("cust_id").agg(F.min(F.struct(-F.col("n"), "category")).alias("best"))
    return totals.join(favourites, "cust_id", "left").select(*totals.columns, F.col("best.category").alias("favourite_category"))


BUILD_DIM_CUSTOMERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales),
per_category AS (
  SELECT cust_id, category, sum(coalesce(qty, 0)) AS n FROM s JOIN dim_products USING (product_id)
  WHERE category IS NOT NULL AND cust_id IS NOT NULL GROUP BY cust_id, category
), favourites AS (
  SELECT cust_id, category FROM per_category
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY n DESC, category) = 1
)
SELECT cust_id, min(transaction_date) AS first_sale, max(transaction_date) AS last_sale,
       count(DISTINCT sales_id) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(round(sum(CAST(total_amt AS DECIMAL(38,6))), 2) AS DOUBLE) AS revenue, any_value(f.category) AS favourite_category
FROM s LEFT JOIN favourites f USING (cust_id) WHERE cust_id IS NOT NULL GROUP BY cust_id
"""
