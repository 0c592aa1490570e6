"""Repeatable ordering, top-k and numbering of report rows.

Every sort states its tie-breakers and where nulls go, so the same input gives
the same order however it is partitioned. Top-k uses ``orderBy().limit()``,
which Spark runs as a per-task top-k followed by a final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def category_totals_order() -> tuple[Column, ...]:
    """Revenue largest first (nulls last), then category in binary order (nulls last)."""
    return (F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` and number its rows from 1 in that order.

    Numbering needs one ordered pass, so it is meant for report-sized inputs
    (aggregates or the output of ``top_k``).
    """
    position = F.row_number().over(Window.orderBy(*order))
    return df.select(position.alias(name), *df.columns).orderBy(name)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in the given order."""
    if k < 0:
        raise ValueError("k must be a non-negative integer")
    return df.orderBy(*order).limit(k)


def head_numbered(df: DataFrame, n: int, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The first ``n`` rows in order, numbered from 1."""
    if n < 0:
        raise ValueError("n must be a non-negative integer")
    return numbered(top_k(df, n, order), order, name)


def order_category_totals(totals: DataFrame) -> DataFrame:
    """Category totals by revenue (largest first, nulls last), then category, numbered."""
    return numbered(totals, category_totals_order()).select(
        F.col("position").cast("bigint").alias("position"),
        "category",
        "total_orders",
        "total_items_sold",
        "total_revenue",
    )
