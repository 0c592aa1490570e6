"""The two reporting views of the analytics layer.

Views are stored as SQL over the catalog tables, so each read resolves the
current version of ``core.fact_sales`` and ``core.dim_products``: a later
append or a newly published dimension shows up without recreating the view.
The SQL states the same plans as ``reports.top_products_by_category`` and
``reports.month_over_month`` (the fact is reduced per product before the join),
and the tests check that the two agree.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.plans.reports import MONTH_OVER_MONTH_SQL, TOP_PRODUCTS_BY_CATEGORY_SQL
from tillroll.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

TOP_PRODUCTS_VIEW = "vw_sales_by_prod_ctgry"
MONTH_OVER_MONTH_VIEW = "vw_month_to_month_revenue"

TOP_PRODUCTS_VIEW_SQL = """
WITH per_product AS (
  SELECT product_id, SUM(qty) AS units FROM {core}.fact_sales GROUP BY product_id
), units AS (
  SELECT d.category, d.title AS product_name, SUM(p.units) AS total_units_sold
  FROM per_product p JOIN {core}.dim_products d ON p.product_id = d.product_id
  GROUP BY d.category, d.title
), ranked AS (
  SELECT category, total_units_sold, product_name,
         DENSE_RANK() OVER (PARTITION BY category ORDER BY total_units_sold DESC NULLS LAST) AS sales_rank
  FROM units
)
SELECT category, total_units_sold, product_name, sales_rank FROM ranked WHERE sales_rank <= 3
"""

MONTH_OVER_MONTH_VIEW_SQL = """
WITH monthly AS (
  SELECT CAST(trunc(CAST(transaction_date AS DATE), 'MM') AS TIMESTAMP_NTZ) AS sales_month, SUM(qty) AS cur
  FROM {core}.fact_sales GROUP BY 1
), lagged AS (
  SELECT sales_month, cur, LAG(cur, 1) OVER (ORDER BY sales_month ASC NULLS LAST) AS prev FROM monthly
), parts AS (
  SELECT sales_month, cur, prev,
         CAST(cur AS DECIMAL(38,6)) - CAST(prev AS DECIMAL(38,6)) AS diff,
         CAST(prev AS DECIMAL(38,6)) AS base
  FROM lagged
)
SELECT sales_month, cur AS current_month_revenue, prev AS previous_month_revenue,
       CASE WHEN prev IS NULL OR prev = 0 OR cur IS NULL THEN NULL
            ELSE CAST(
                   CASE WHEN (diff < 0) <> (base < 0) AND diff <> 0 THEN -1 ELSE 1 END
                   * ((abs(diff) * 20000 + abs(base)) div (abs(base) * 2)) AS DOUBLE) / 100.0
       END AS mom_grwth_pct
FROM parts
"""


def create_reporting_views(store: Warehouse) -> DataFrame:
    """Create or replace both views and return each view's row count right after."""
    store.create_layers()
    store.create_view("analytics", TOP_PRODUCTS_VIEW, TOP_PRODUCTS_VIEW_SQL)
    store.create_view("analytics", MONTH_OVER_MONTH_VIEW, MONTH_OVER_MONTH_VIEW_SQL)
    counts = []
    for view in (TOP_PRODUCTS_VIEW, MONTH_OVER_MONTH_VIEW):
        n = store.table("analytics", view).count()
        log.info("view %s shows %d rows", view, n)
        counts.append((view, n))
    schema = T.StructType([T.StructField("view_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return store.spark.createDataFrame(counts, schema)


def _view_counts_sql() -> str:
    return (
        f"SELECT '{TOP_PRODUCTS_VIEW}' AS view_name, COUNT(*) AS row_count FROM ({TOP_PRODUCTS_BY_CATEGORY_SQL}) a "
        f"UNION ALL SELECT '{MONTH_OVER_MONTH_VIEW}', COUNT(*) FROM ({MONTH_OVER_MONTH_SQL}) b"
    )


# DuckDB reference SQL: each view's row count right after creation.
CREATE_REPORTING_VIEWS_SQL = _view_counts_sql()
