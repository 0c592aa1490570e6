"""Window functions: ranking within a category and the previous month's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_pct_change


def dense_rank_in_category(units: DataFrame) -> DataFrame:
    """Add ``sales_rank``: dense rank of ``total_units_sold`` within the category.

    Largest first, null totals last; equal totals share a rank and the next
    distinct total gets the next integer. A dense rank depends only on the
    distinct totals, so the window runs over the distinct (category, total)
    pairs, which are far fewer than titles when a category is large, and the
    ranks are joined back on both columns (null-safe, so a null category or
    total matches itself).
    """
    values = units.select("category", "total_units_sold").distinct()
    by_units = Window.partitionBy("category").orderBy(F.col("total_units_sold").desc_nulls_last())
    ranked = values.select(
        F.col("category").alias("_category"),
        F.col("total_units_sold").alias("_total"),
        F.dense_rank().over(by_units).alias("sales_rank"),
    )
    same = units["category"].eqNullSafe(ranked["_category"]) & units["total_units_sold"].eqNullSafe(ranked["_total"])
    return units.join(ranked, same, "inner").select("category", "product_name", "total_units_sold", "sales_rank")


def top_ranks_in_category(units: DataFrame, n: int = 3) -> DataFrame:
    """Rows whose dense rank within the category is at most ``n``, with ``sales_rank``.

    The rank filter sits directly on the window, so Spark applies a group
    limit inside each task before the shuffle by category: only each task's
    top candidates move, however many titles a category has.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    by_units = Window.partitionBy("category").orderBy(F.col("total_units_sold").desc_nulls_last())
    ranked = units.select(
        "category", "product_name", "total_units_sold", F.dense_rank().over(by_units).alias("sales_rank")
    )
    return ranked.filter(F.col("sales_rank") <= n)


def filter_on_rank(ranked: DataFrame, n: int = 3) -> DataFrame:
    """Keep rows of a ranked report whose ``sales_rank`` is at most ``n``."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    return ranked.filter(F.col("sales_rank") <= n)


def with_previous(monthly: DataFrame, value: str, previous: str) -> DataFrame:
    """Add the value of the row just before in month order (null month last).

    Months without sales have no row, so the previous row may be several
    months earlier. This window has no partition key and runs in one task; its
    input is one row per month, a few hundred rows at most.
    """
    in_month_order = Window.orderBy(F.col("sales_month").asc_nulls_last())
    return monthly.withColumn(previous, F.lag(value, 1).over(in_month_order))


def lag_previous_month(monthly_totals: DataFrame) -> DataFrame:
    """Monthly unit totals with the previous row's total."""
    return with_previous(monthly_totals, "total_units", "previous_units").select(
        "sales_month", "total_units", "previous_units"
    )


def safe_pct_change(lagged: DataFrame) -> DataFrame:
    """Percent change to the previous row, two places, null for a zero or missing base."""
    return lagged.withColumn("pct_change", exact_pct_change(F.col("total_units"), F.col("previous_units")))
