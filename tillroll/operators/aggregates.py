"""Aggregations over the sales fact, the product dimension and the query log.

Reports that join the fact to the dimension first reduce the fact to one row
per product id (or per product and month). That partial aggregation runs
map-side, so a product with a large share of all sales is combined inside each
task before anything is shuffled, and the join then sees one row per product
instead of one per sale. Because every joined pair counts, a product's partial
sums are simply added once per matching dimension row, which gives the same
totals as joining first. Distinct customer counts are the exception: there the
join comes first, because (category, customer) pairs are far fewer than
(product, customer) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money, round_cents
from tillroll.functions.times import month_start

# Precision of the distinct-customer sketches: 2^14 registers, about 0.8%
# standard error, well inside the 5% a dashboard estimate may be off.
HLL_LG_K = 14


def _products(dim: DataFrame, *cols: str) -> DataFrame:
    return dim.select("product_id", *cols).filter(F.col("product_id").isNotNull())


def units_by_product(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Units sold per (category, title) over the fact-dimension inner join.

    Products sharing a title in one category are summed together; null
    category or title are groups of their own; the sum is null when every
    ``qty`` is null.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("qty").alias("units"))
    joined = per_product.join(_products(dim, "category", "title"), "product_id", "inner")
    return joined.groupBy("category", F.col("title").alias("product_name")).agg(
        F.sum("units").alias("total_units_sold")
    )


def category_totals(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per category: sale ids counted (not distinct), units, and revenue in cents.

    Revenue adds ``total_amt`` values rounded to six places as exact decimals
    and rounds the sum half away from zero to two places.
    """
    per_product = fact.groupBy("product_id").agg(
        F.count("sales_id").alias("orders"),
        F.sum("qty").alias("units"),
        F.sum(money(F.col("total_amt"))).alias("amount"),
    )
    joined = per_product.join(_products(dim, "category"), "product_id", "inner")
    return joined.groupBy("category").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("units").alias("total_items_sold"),
        round_cents(F.sum("amount")).alias("total_revenue"),
    )


def category_month_units(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Units per category and calendar month over the fact-dimension inner join."""
    per_product_month = fact.groupBy("product_id", month_start(F.col("transaction_date")).alias("sales_month")).agg(
        F.sum("qty").alias("units")
    )
    joined = per_product_month.join(_products(dim, "category"), "product_id", "inner")
    return joined.groupBy("category", "sales_month").agg(F.sum("units").alias("total_units"))


def monthly_totals(fact: DataFrame, measure: str = "qty") -> DataFrame:
    """Units per calendar month of the sale time, from the fact alone.

    Every row counts, unknown products and repeated rows included; null
    sale times form one group with a null month. With ``measure="total_amt"``
    the month's money total in cents is returned instead.
    """
    month = month_start(F.col("transaction_date")).alias("sales_month")
    if measure == "qty":
        return fact.groupBy(month).agg(F.sum("qty").alias("total_units"))
    if measure == "total_amt":
        return fact.groupBy(month).agg(F.round(F.sum(money(F.col("total_amt"))), 2).alias("total_units"))
    raise ValueError(f"unknown measure {measure!r}; use 'qty' or 'total_amt'")


def distinct_categories(dim: DataFrame) -> DataFrame:
    """Every distinct category of the dimension, sold or not, null included."""
    return dim.select("category").distinct()


def _customers_with_category(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """(category, customer) of every joined sale; only the two key columns are read.

    Distinct counts are not reduced by product first: (product, customer)
    pairs are nearly as many as sales, while (category, customer) pairs are
    few, so the join comes first (the dimension is broadcast when small) and
    each task reduces its rows to distinct (category, customer) pairs before
    the shuffle.
    """
    return fact.select("product_id", "cust_id").join(_products(dim, "category"), "product_id", "inner")


def distinct_customers_by_category(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Exact count of distinct non-null customers per category of the inner join.

    A category whose joined sales all lack a customer still gets a row with 0.
    """
    return _customers_with_category(fact, dim).groupBy("category").agg(
        F.countDistinct("cust_id").alias("customers")
    )


def approx_distinct_customers_by_category(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Estimated distinct customers per category from mergeable HLL sketches.

    Each task builds one small sketch per category; sketches merge in the
    final aggregation, so the shuffle carries sketches, not customers.
    """
    return _customers_with_category(fact, dim).groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("c"), "cust_id"), HLL_LG_K)).cast("double").alias("customers_est")
    )


def query_count_avg(query_log: DataFrame) -> DataFrame:
    """Queries and mean elapsed milliseconds per (schema, type), exact repeats once."""
    return query_log.distinct().groupBy("schema_name", "query_type").agg(
        F.count(F.lit(1)).alias("total_queries"),
        (F.sum("total_elapsed_time") / F.count("total_elapsed_time")).alias("avg_elapsed_ms"),
    )


def query_runtime_quantiles(query_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of elapsed time per (schema, type).

    ``percentile_approx`` returns values of the group whose rank is within
    ``n / accuracy`` of the exact one; both are null for a group without
    values. Exact repeated rows count once.
    """
    quantiles = F.percentile_approx("total_elapsed_time", [0.5, 0.95], accuracy)
    return (
        query_log.distinct()
        .groupBy("schema_name", "query_type")
        .agg(F.count("total_elapsed_time").alias("n"), quantiles.alias("_q"))
        .select(
            "schema_name",
            "query_type",
            "n",
            F.col("_q").getItem(0).cast("bigint").alias("p50_ms"),
            F.col("_q").getItem(1).cast("bigint").alias("p95_ms"),
        )
    )
