"""Read-only reports compared with their DuckDB reference SQL at two scales."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of, spark_rows
from tillroll import jobs
from tillroll.operators import quality as Q
from tillroll.plans import reports as R

CASES = {
    "top_products_by_category": (jobs.top_products_by_category, R.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "units_by_product": (jobs.units_by_product, R.UNITS_BY_PRODUCT_SQL),
    "dense_rank_in_category": (jobs.dense_rank_in_category, R.DENSE_RANK_IN_CATEGORY_SQL),
    "filter_on_rank": (jobs.filter_on_rank, R.FILTER_ON_RANK_SQL),
    "filter_bound_param": (jobs.filter_bound_param, R.filter_bound_param_sql(jobs.DEFAULT_CATEGORY)),
    "category_leaders": (jobs.category_leaders, R.category_leaders_sql(jobs.DEFAULT_CATEGORY)),
    "category_leaders_all": (jobs.category_leaders_all, R.CATEGORY_LEADERS_ALL_SQL),
    "uppercase_columns": (jobs.uppercase_columns, R.UPPERCASE_COLUMNS_SQL),
    "category_totals": (jobs.category_totals, R.CATEGORY_TOTALS_SQL),
    "order_by": (jobs.order_by, R.ORDER_BY_SQL),
    "top_k": (jobs.top_k, R.TOP_K_SQL),
    "validate_star_schema": (jobs.validate_star_schema, R.VALIDATE_STAR_SCHEMA_SQL),
    "category_month_units": (jobs.category_month_units, R.CATEGORY_MONTH_UNITS_SQL),
    "orphan_sales": (jobs.orphan_sales, R.ORPHAN_SALES_SQL),
    "distinct_customers_by_category": (jobs.distinct_customers_by_category, R.DISTINCT_CUSTOMERS_BY_CATEGORY_SQL),
    "star_join": (jobs.star_join, R.STAR_JOIN_SQL),
    "price_lookup_join": (jobs.price_lookup_join, R.PRICE_LOOKUP_JOIN_SQL),
    "distinct_categories": (jobs.distinct_categories, R.DISTINCT_CATEGORIES_SQL),
    "monthly_totals": (jobs.monthly_totals, R.MONTHLY_TOTALS_SQL),
    "lag_previous_month": (jobs.lag_previous_month, R.LAG_PREVIOUS_MONTH_SQL),
    "safe_pct_change": (jobs.safe_pct_change, R.SAFE_PCT_CHANGE_SQL),
    "month_over_month": (jobs.month_over_month, R.MONTH_OVER_MONTH_SQL),
    "month_over_month_revenue": (jobs.month_over_month_revenue, R.MONTH_OVER_MONTH_REVENUE_SQL),
    "growth_series": (jobs.growth_series, R.GROWTH_SERIES_SQL),
    "head_numbered": (jobs.head_numbered, R.HEAD_NUMBERED_SQL),
    "format_timestamp": (jobs.format_timestamp, R.FORMAT_TIMESTAMP_SQL),
    "date_trunc_month": (jobs.date_trunc_month, R.DATE_TRUNC_MONTH_SQL),
    "round_amount": (jobs.round_amount, R.ROUND_AMOUNT_SQL),
    "query_history_scan": (jobs.query_history_scan, R.QUERY_HISTORY_SCAN_SQL),
    "filter_role_not_null": (jobs.filter_role_not_null, R.FILTER_ROLE_NOT_NULL_SQL),
    "greatest_seconds": (jobs.greatest_seconds, R.GREATEST_SECONDS_SQL),
    "query_count_avg": (jobs.query_count_avg, R.QUERY_COUNT_AVG_SQL),
    "query_audit": (jobs.query_audit, R.QUERY_AUDIT_SQL),
    "dedupe_rows": (lambda s, f: jobs._tables(s, f).fact_sales.distinct(), R.DEDUPE_FACT_SALES_SQL),
    "price_drift_by_product": (jobs.price_drift_by_product, Q.PRICE_DRIFT_BY_PRODUCT_SQL),
    "duplicate_sales_audit": (jobs.duplicate_sales_audit, Q.DUPLICATE_SALES_AUDIT_SQL),
    "cast_timestamp_ntz": (jobs.cast_timestamp_ntz, R.CAST_TIMESTAMP_NTZ_SQL),
    "repeat_customers_by_month": (jobs.repeat_customers_by_month, Q.REPEAT_CUSTOMERS_BY_MONTH_SQL),
    "query_failures_by_type": (jobs.query_failures_by_type, R.QUERY_FAILURES_BY_TYPE_SQL),
    "query_with_fallback": (jobs.query_with_fallback, R.filter_bound_param_sql(jobs.DEFAULT_CATEGORY)),
}

ORDERED = {"growth_series", "query_audit"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    df = job(spark, folder)
    expected = rows_of(duck(folder, sql))
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)
