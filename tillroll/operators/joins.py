"""Joins of the star schema.

Each side is read once. Skew on a key (one product with a large share of sales,
or many rows without a product) is left to adaptive execution, which broadcasts
a small side and splits oversized join partitions at run time; it can do so for
left and anti-joins, but not for full outer joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = ["sales_id", "product_id", "qty", "unit_price", "total_amt", "transaction_date", "cust_id"]


def star_join(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each sale paired with each dimension row of the same non-null product id.

    Sales with a null or unknown product, and products without sales, drop out;
    repeated rows on either side multiply.
    """
    products = dim.select("product_id", "title", "category", F.col("price").alias("dim_price"))
    return fact.select(*FACT_COLUMNS).join(products, "product_id", "inner").select(
        *FACT_COLUMNS, "title", "category", "dim_price"
    )


def price_lookup_join(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each sale with the catalogue price of its product; unknown products give null."""
    prices = dim.select("product_id", F.col("price").alias("catalogue_price"))
    sales = fact.select("sales_id", "product_id", "unit_price")
    return sales.join(prices, "product_id", "left").select(
        "sales_id", "product_id", "unit_price", "catalogue_price"
    )


def orphan_sales(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Sales whose product id is null or absent from the dimension, per product id.

    The fact is first reduced to one row per product id (a partial, map-side
    aggregation, so a hot product costs nothing extra), and only those rows
    meet the dimension's keys in an anti-join.
    """
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("qty").alias("units")
    )
    known = dim.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return per_product.join(known, "product_id", "left_anti").select("product_id", "sales_rows", "units")


def merge_match_join(source: DataFrame, target: DataFrame, target_columns: Sequence[str] = ()) -> DataFrame:
    """Split upsert inputs into matched pairs, source-only and target-only rows.

    ``source`` is product staging (``id``, ``title``, ...), with exact repeated
    rows counted once; ``target`` is the dimension (``product_id``, ``title``,
    ...). Equal non-null keys pair up as ``matched``; other source rows are
    ``insert`` and other target rows ``keep``. Null keys never match.
    ``target_columns`` names extra dimension columns to carry along (null for
    ``insert`` rows).
    """
    extra = list(target_columns)
    out = ["product_id", "branch", "source_title", "target_title", *extra]
    src = source.distinct().select(F.col("id").alias("product_id"), F.col("title").alias("source_title"))
    tgt = target.select("product_id", F.col("title").alias("target_title"), *extra)
    branch = F.when(F.col("_held"), "matched").otherwise("insert").alias("branch")
    from_source = src.join(tgt.withColumn("_held", F.lit(True)), "product_id", "left").select(
        "product_id", branch, "source_title", "target_title", *extra
    )
    target_only = tgt.join(source.select(F.col("id").alias("product_id")), "product_id", "left_anti").select(
        "product_id", F.lit("keep").alias("branch"), F.lit(None).cast("string").alias("source_title"),
        "target_title", *extra,
    )
    return from_source.unionByName(target_only).select(*out)


# DuckDB reference SQL for merge_match_join over the stored tables.
MERGE_MATCH_JOIN_SQL = """
WITH src AS (SELECT DISTINCT * FROM stg_products_raw),
paired AS (
  SELECT coalesce(s.id, t.product_id) AS product_id,
         CASE WHEN s.id IS NOT NULL AND t.product_id IS NOT NULL THEN 'matched'
              WHEN s.id IS NOT NULL THEN 'insert' ELSE 'keep' END AS branch,
         s.title AS source_title, t.title AS target_title
  FROM (SELECT * FROM src WHERE id IS NOT NULL) s
  FULL OUTER JOIN (SELECT * FROM dim_products WHERE product_id IS NOT NULL) t ON s.id = t.product_id
)
SELECT * FROM paired
UNION ALL SELECT id, 'insert', title, NULL FROM src WHERE id IS NULL
UNION ALL SELECT product_id, 'keep', NULL, title FROM dim_products WHERE product_id IS NULL
"""
