"""The reporting queries of the sales dashboard and the load checks.

Each report is a function from DataFrames to a DataFrame. Where a report's
result can be stated in plain SQL, a DuckDB query computing the same rows over
the stored tables sits beside it (``*_SQL``); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_pct_change, money, seconds_floor_zero
from tillroll.functions.times import month_label, month_start, timestamp_text
from tillroll.operators import aggregates, ordering, windows

DEFAULT_ROLE = "INGESTOR_ROLE"


# -- top products per category -------------------------------------------------

def top_products_by_category(fact: DataFrame, dim: DataFrame, n: int = 3) -> DataFrame:
    """Titles in each category's top ``n`` dense ranks by units sold.

    Inner join on product id; products sharing a title within a category are
    summed together; ties share a rank, so a category may return more than
    ``n`` rows.
    """
    top = windows.top_ranks_in_category(aggregates.units_by_product(fact, dim), n)
    return top.select("category", "total_units_sold", "product_name", "sales_rank")


UNITS_BY_PRODUCT_SQL = """
SELECT d.category, d.title AS product_name, CAST(SUM(f.qty) AS BIGINT) AS total_units_sold
FROM fact_sales f JOIN dim_products d ON f.product_id = d.product_id
GROUP BY d.category, d.title
"""

DENSE_RANK_IN_CATEGORY_SQL = f"""
SELECT category, product_name, total_units_sold,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY total_units_sold DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM ({UNITS_BY_PRODUCT_SQL}) u
"""

FILTER_ON_RANK_SQL = f"SELECT * FROM ({DENSE_RANK_IN_CATEGORY_SQL}) r WHERE sales_rank <= 3"

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT category, total_units_sold, product_name, sales_rank FROM ({DENSE_RANK_IN_CATEGORY_SQL}) r
WHERE sales_rank <= 3
"""

UPPERCASE_COLUMNS_SQL = f"""
SELECT category AS "CATEGORY", total_units_sold AS "TOTAL_UNITS_SOLD", product_name AS "PRODUCT_NAME",
       sales_rank AS "SALES_RANK"
FROM ({TOP_PRODUCTS_BY_CATEGORY_SQL}) t
"""


def filter_bound_param(top: DataFrame, category: str | None) -> DataFrame:
    """Rows of the top-products report for one category passed as a value.

    The value is bound as a literal in the plan, never spliced into query
    text, so apostrophes and quotes are ordinary characters. A null category
    matches nothing.
    """
    if category is None:
        return top.limit(0)
    return top.filter(F.col("category") == F.lit(category))


def filter_bound_param_sql(category: str) -> str:
    """DuckDB reference SQL for ``filter_bound_param`` with a fixed category."""
    quoted = category.replace("'", "''")
    return f"SELECT * FROM ({TOP_PRODUCTS_BY_CATEGORY_SQL}) t WHERE category = '{quoted}'"


def leader_order() -> tuple[Column, ...]:
    """Rank, then title in binary order, nulls last."""
    return (F.col("sales_rank").asc_nulls_last(), F.col("product_name").asc_nulls_last())


def category_leaders(top: DataFrame, category: str | None, n: int = 3) -> DataFrame:
    """At most ``n`` best sellers of one category, numbered by position 1..n.

    Ordered by rank, then title in binary order; ties beyond ``n`` are cut.
    """
    chosen = filter_bound_param(top, category)
    return ordering.head_numbered(chosen, n, leader_order()).select(
        F.col("position").cast("int").alias("position"), "product_name", "total_units_sold"
    )


def category_leaders_sql(category: str) -> str:
    quoted = category.replace("'", "''")
    return f"""
SELECT CAST(position AS INTEGER) AS position, product_name, total_units_sold FROM (
  SELECT product_name, total_units_sold,
         ROW_NUMBER() OVER (ORDER BY sales_rank ASC NULLS LAST, product_name ASC NULLS LAST) AS position
  FROM ({TOP_PRODUCTS_BY_CATEGORY_SQL}) t WHERE category = '{quoted}'
) x WHERE position <= 3
"""


def category_leaders_all(top: DataFrame, n: int = 3) -> DataFrame:
    """The top-``n`` panel of every category at once, null category included."""
    position = F.row_number().over(Window.partitionBy("category").orderBy(*leader_order()))
    return (
        top.select("category", position.alias("position"), "product_name", "total_units_sold")
        .filter(F.col("position") <= n)
        .select("category", F.col("position").cast("int").alias("position"), "product_name", "total_units_sold")
    )


CATEGORY_LEADERS_ALL_SQL = f"""
SELECT category, CAST(position AS INTEGER) AS position, product_name, total_units_sold FROM (
  SELECT category, product_name, total_units_sold,
         ROW_NUMBER() OVER (PARTITION BY category ORDER BY sales_rank ASC NULLS LAST, product_name ASC NULLS LAST)
           AS position
  FROM ({TOP_PRODUCTS_BY_CATEGORY_SQL}) t
) x WHERE position <= 3
"""


# -- month over month ----------------------------------------------------------

def month_over_month(fact: DataFrame, measure: str = "qty") -> DataFrame:
    """Each month's total, the previous month with sales, and the growth percent.

    From the fact alone, so sales of unknown products count. ``measure`` is
    ``qty`` (units, as the dashboard shows) or ``total_amt`` (money, summed
    exactly and rounded to cents). Growth is rounded half away from zero to
    two places and is null when the previous total is null or zero.
    """
    monthly = aggregates.monthly_totals(fact, measure).withColumnRenamed("total_units", "current_month_revenue")
    lagged = windows.with_previous(monthly, "current_month_revenue", "previous_month_revenue")
    out = lagged.select(
        "sales_month",
        "current_month_revenue",
        "previous_month_revenue",
        exact_pct_change(F.col("current_month_revenue"), F.col("previous_month_revenue")).alias("mom_grwth_pct"),
    )
    if measure == "total_amt":
        out = out.select(
            "sales_month",
            F.col("current_month_revenue").cast("double").alias("current_month_revenue"),
            F.col("previous_month_revenue").cast("double").alias("previous_month_revenue"),
            "mom_grwth_pct",
        )
    return out


def _pct_sql(cur: str, prev: str) -> str:
    return (
        f"CASE WHEN {prev} IS NULL OR {prev} = 0 OR {cur} IS NULL THEN NULL ELSE "
        f"CAST(sign({cur} - {prev}) * sign({prev}) * "
        f"((abs({cur} - {prev}) * 20000 + abs({prev})) // (2 * abs({prev}))) AS DOUBLE) / 100 END"
    )


MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS sales_month,
       CAST(SUM(qty) AS BIGINT) AS total_units
FROM fact_sales GROUP BY 1
"""

LAG_PREVIOUS_MONTH_SQL = f"""
SELECT sales_month, total_units,
       LAG(total_units) OVER (ORDER BY sales_month ASC NULLS LAST) AS previous_units
FROM ({MONTHLY_TOTALS_SQL}) m
"""

SAFE_PCT_CHANGE_SQL = f"""
SELECT sales_month, total_units, previous_units,
       {_pct_sql("CAST(total_units AS HUGEINT)", "CAST(previous_units AS HUGEINT)")} AS pct_change
FROM ({LAG_PREVIOUS_MONTH_SQL}) l
"""

MONTH_OVER_MONTH_SQL = f"""
SELECT sales_month, total_units AS current_month_revenue, previous_units AS previous_month_revenue,
       {_pct_sql("CAST(total_units AS HUGEINT)", "CAST(previous_units AS HUGEINT)")} AS mom_grwth_pct
FROM ({LAG_PREVIOUS_MONTH_SQL}) l
"""

MONTH_OVER_MONTH_REVENUE_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS sales_month,
         ROUND(SUM(CAST(total_amt AS DECIMAL(38,6))), 2) AS cur
  FROM fact_sales GROUP BY 1
), l AS (
  SELECT sales_month, cur, LAG(cur) OVER (ORDER BY sales_month ASC NULLS LAST) AS prev FROM m
)
SELECT sales_month, CAST(cur AS DOUBLE) AS current_month_revenue, CAST(prev AS DOUBLE) AS previous_month_revenue,
       {_pct_sql("CAST(cur * 100 AS HUGEINT)", "CAST(prev * 100 AS HUGEINT)")} AS mom_grwth_pct
FROM l
"""


def growth_series(mom: DataFrame) -> DataFrame:
    """Growth percent in month order (null month last) with labels like 'Mar 2024'."""
    return mom.select(
        "sales_month", month_label(F.col("sales_month")).alias("month_label"), "mom_grwth_pct"
    ).orderBy(F.col("sales_month").asc_nulls_last())


GROWTH_SERIES_SQL = f"""
SELECT sales_month, strftime(sales_month, '%b %Y') AS month_label, mom_grwth_pct
FROM ({MONTH_OVER_MONTH_SQL}) m ORDER BY sales_month ASC NULLS LAST
"""

def month_order() -> tuple[Column, ...]:
    return (F.col("sales_month").asc_nulls_last(),)


def head_numbered_months(mom: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` months of the month-over-month report, numbered from 1."""
    return ordering.head_numbered(mom, n, month_order()).select(
        F.col("position").cast("int").alias("position"),
        "sales_month", "current_month_revenue", "previous_month_revenue", "mom_grwth_pct",
    )


HEAD_NUMBERED_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, sales_month, current_month_revenue, previous_month_revenue,
       mom_grwth_pct FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY sales_month ASC NULLS LAST) AS position FROM ({MONTH_OVER_MONTH_SQL}) m
) x WHERE position <= 5
"""


# -- category totals, the star-schema check ------------------------------------

CATEGORY_TOTALS_SQL = """
SELECT d.category, CAST(COUNT(f.sales_id) AS BIGINT) AS total_orders, CAST(SUM(f.qty) AS BIGINT) AS total_items_sold,
       CAST(ROUND(SUM(CAST(f.total_amt AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_products d ON f.product_id = d.product_id
GROUP BY d.category
"""

ORDER_BY_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST) AS position,
       category, total_orders, total_items_sold, total_revenue
FROM ({CATEGORY_TOTALS_SQL}) c
"""

TOP_K_SQL = f"""
SELECT category, total_orders, total_items_sold, total_revenue
FROM ({CATEGORY_TOTALS_SQL}) c ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST LIMIT 5
"""

VALIDATE_STAR_SCHEMA_SQL = TOP_K_SQL


def validate_star_schema(fact: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the largest revenue over the fact-dimension join."""
    return ordering.top_k(aggregates.category_totals(fact, dim), k, ordering.category_totals_order())


# -- the query log -------------------------------------------------------------

def query_history_scan(query_log: DataFrame) -> DataFrame:
    """The query log as a typed table: exact repeats from overlapping exports once."""
    return query_log.distinct().select(
        "query_id", "schema_name", "query_type", "role_name", "execution_status", "start_time", "total_elapsed_time"
    )


QUERY_HISTORY_SCAN_SQL = """
SELECT query_id, schema_name, query_type, role_name, execution_status, start_time, total_elapsed_time
FROM (SELECT DISTINCT * FROM query_history) q
"""


def filter_role_not_null(query_log: DataFrame, role: str = DEFAULT_ROLE) -> DataFrame:
    """One role's logged queries that have a schema, repeats kept."""
    return query_log.filter((F.col("role_name") == F.lit(role)) & F.col("schema_name").isNotNull()).select(
        "query_id", "schema_name", "query_type", "role_name", "total_elapsed_time"
    )


FILTER_ROLE_NOT_NULL_SQL = """
SELECT query_id, schema_name, query_type, role_name, total_elapsed_time FROM query_history
WHERE role_name = 'INGESTOR_ROLE' AND schema_name IS NOT NULL
"""


def greatest_seconds(query_log: DataFrame) -> DataFrame:
    """Elapsed milliseconds as seconds with a floor of zero, per logged query."""
    return query_log.select(
        "query_id", "total_elapsed_time", seconds_floor_zero(F.col("total_elapsed_time")).alias("elapsed_sec")
    )


GREATEST_SECONDS_SQL = """
SELECT query_id, total_elapsed_time,
       CASE WHEN total_elapsed_time IS NULL THEN NULL
            ELSE greatest(0.0, CAST(total_elapsed_time AS DOUBLE) / 1000.0) END AS elapsed_sec
FROM query_history
"""

QUERY_COUNT_AVG_SQL = """
SELECT schema_name, query_type, COUNT(*) AS total_queries,
       CAST(SUM(total_elapsed_time) AS DOUBLE) / COUNT(total_elapsed_time) AS avg_elapsed_ms
FROM (SELECT DISTINCT * FROM query_history) q GROUP BY 1, 2
"""

def audit_order() -> tuple[Column, ...]:
    """Busiest first, then schema and type in binary order, nulls last."""
    return (F.col("total_queries").desc(), F.col("schema_name").asc_nulls_last(), F.col("query_type").asc_nulls_last())


def query_audit_unordered(query_log: DataFrame, role: str = DEFAULT_ROLE) -> DataFrame:
    """Per (schema, type) for one role: query count and mean seconds, repeats once.

    The role and schema filter runs before the de-duplication (they commute),
    so only the role's rows are shuffled.
    """
    rows = query_log.filter((F.col("role_name") == F.lit(role)) & F.col("schema_name").isNotNull()).distinct()
    return rows.groupBy("schema_name", "query_type").agg(
        F.count(F.lit(1)).alias("total_queries"),
        seconds_floor_zero(F.sum("total_elapsed_time") / F.count("total_elapsed_time")).alias(
            "average_query_run_time_sec"
        ),
    )


def query_audit(query_log: DataFrame, role: str = DEFAULT_ROLE) -> DataFrame:
    """The audit page: busiest (schema, type) first, then schema and type."""
    return query_audit_unordered(query_log, role).orderBy(*audit_order())


QUERY_AUDIT_UNORDERED_SQL = """
SELECT schema_name, query_type, COUNT(*) AS total_queries,
       CASE WHEN COUNT(total_elapsed_time) = 0 THEN NULL
            ELSE greatest(0.0, CAST(SUM(total_elapsed_time) AS DOUBLE) / COUNT(total_elapsed_time) / 1000.0)
       END AS average_query_run_time_sec
FROM (SELECT DISTINCT * FROM query_history WHERE role_name = 'INGESTOR_ROLE' AND schema_name IS NOT NULL) q
GROUP BY 1, 2
"""

QUERY_AUDIT_SQL = QUERY_AUDIT_UNORDERED_SQL + (
    "ORDER BY total_queries DESC, schema_name ASC NULLS LAST, query_type ASC NULLS LAST"
)


# -- simple per-row reports ----------------------------------------------------

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM dim_products"

CATEGORY_MONTH_UNITS_SQL = """
SELECT d.category, CAST(date_trunc('month', f.transaction_date) AS TIMESTAMP) AS sales_month,
       CAST(SUM(f.qty) AS BIGINT) AS total_units
FROM fact_sales f JOIN dim_products d ON f.product_id = d.product_id
GROUP BY 1, 2
"""

ORPHAN_SALES_SQL = """
SELECT product_id, COUNT(*) AS sales_rows, CAST(SUM(qty) AS BIGINT) AS units
FROM fact_sales f
WHERE product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)
GROUP BY product_id
"""

DISTINCT_CUSTOMERS_BY_CATEGORY_SQL = """
SELECT d.category, COUNT(DISTINCT f.cust_id) AS customers
FROM fact_sales f JOIN dim_products d ON f.product_id = d.product_id
GROUP BY d.category
"""

DEDUPE_FACT_SALES_SQL = "SELECT DISTINCT * FROM fact_sales"

STAR_JOIN_SQL = """
SELECT f.sales_id, f.product_id, f.qty, f.unit_price, f.total_amt, f.transaction_date, f.cust_id,
       d.title, d.category, d.price AS dim_price
FROM fact_sales f JOIN dim_products d ON f.product_id = d.product_id
"""

PRICE_LOOKUP_JOIN_SQL = """
SELECT f.sales_id, f.product_id, f.unit_price, d.price AS catalogue_price
FROM fact_sales f LEFT JOIN dim_products d ON f.product_id = d.product_id
"""


def format_timestamp(fact: DataFrame) -> DataFrame:
    """Each sale time as 'YYYY-MM-DD HH:MM:SS' text and as a month label."""
    ts = F.col("transaction_date")
    return fact.select("sales_id", timestamp_text(ts).alias("sale_time_text"), month_label(ts).alias("month_label"))


FORMAT_TIMESTAMP_SQL = """
SELECT sales_id, strftime(transaction_date, '%Y-%m-%d %H:%M:%S') AS sale_time_text,
       strftime(transaction_date, '%b %Y') AS month_label
FROM fact_sales
"""


def date_trunc_month(fact: DataFrame) -> DataFrame:
    """Each sale time with the first instant of its calendar month."""
    return fact.select("sales_id", "transaction_date", month_start(F.col("transaction_date")).alias("sales_month"))


DATE_TRUNC_MONTH_SQL = """
SELECT sales_id, transaction_date, CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS sales_month
FROM fact_sales
"""


def round_amount(fact: DataFrame) -> DataFrame:
    """Recompute each line total as qty x unit price in cents and flag mismatches."""
    exact = F.col("qty").cast("decimal(20,0)") * money(F.col("unit_price"))
    line_total = F.round(exact, 2)
    stored = F.round(money(F.col("total_amt")), 2)
    return fact.select(
        "sales_id", "qty", "unit_price", "total_amt",
        line_total.cast("double").alias("line_total"),
        (stored == line_total).alias("total_matches"),
    )


ROUND_AMOUNT_SQL = """
SELECT sales_id, qty, unit_price, total_amt,
       CAST(ROUND(CAST(qty AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(38,6)), 2) AS DOUBLE) AS line_total,
       ROUND(CAST(total_amt AS DECIMAL(38,6)), 2)
         = ROUND(CAST(qty AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(38,6)), 2) AS total_matches
FROM fact_sales
"""


CAST_TIMESTAMP_NTZ_SQL = """
SELECT sales_id, transaction_date AS date_text, CAST(transaction_date AS TIMESTAMP) AS ts FROM stg_sales_raw
"""


# Execution statuses that count as a failed query.
FAILED_STATUSES = ["FAIL", "INCIDENT"]


def query_failures_by_type(query_log: DataFrame) -> DataFrame:
    """Per (schema, type): logged queries, failed and still running ones, and the failure share.

    Exact repeated log rows count once; null schema or type are groups of
    their own. ``failure_pct`` is failed / all in percent, two places, half
    away from zero, computed exactly.
    """
    rows = query_log.distinct()
    counts = rows.groupBy("schema_name", "query_type").agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.count(F.when(F.col("execution_status").isin(*FAILED_STATUSES), 1)).alias("failed_queries"),
        F.count(F.when(F.col("execution_status") == F.lit("RUNNING"), 1)).alias("running_queries"),
    )
    return counts.withColumn(
        "failure_pct",
        exact_pct_change(F.col("failed_queries") + F.col("total_queries"), F.col("total_queries")),
    )


QUERY_FAILURES_BY_TYPE_SQL = """
WITH counts AS (
  SELECT schema_name, query_type, COUNT(*) AS total_queries,
         COUNT(*) FILTER (WHERE execution_status IN ('FAIL', 'INCIDENT')) AS failed_queries,
         COUNT(*) FILTER (WHERE execution_status = 'RUNNING') AS running_queries
  FROM (SELECT DISTINCT * FROM query_history) q GROUP BY 1, 2
)
SELECT schema_name, query_type, total_queries, failed_queries, running_queries,
       CAST((failed_queries * 20000 + total_queries) // (2 * total_queries) AS DOUBLE) / 100 AS failure_pct
FROM counts
"""
