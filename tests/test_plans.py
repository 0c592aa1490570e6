"""Physical plan shapes that the reports rely on to scale."""

from __future__ import annotations

import re
import tempfile

import pytest

from conftest import data_dir
from tillroll import jobs


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_reads_two_fact_columns_and_aggregates_before_shuffling(spark):
    plan = plan_text(jobs.top_products_by_category(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<product_id:bigint,qty:bigint>" in plan
    assert "partial_sum(qty" in plan
    assert re.search(r"dense_rank\(total_units_sold#\d+L\), 3, Partial", plan)
    assert re.search(r"dense_rank\(total_units_sold#\d+L\), 3, Final", plan)


def test_category_filter_reaches_the_dimension_scan(spark):
    plan = plan_text(jobs.filter_bound_param(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(category,kid's toys\)", plan)


def test_top_k_is_a_bounded_sort(spark):
    plan = plan_text(jobs.validate_star_schema(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_month_filter_free_report_prunes_columns(spark):
    plan = plan_text(jobs.monthly_totals(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<qty:bigint,transaction_date:timestamp_ntz>" in plan


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    "top_products_by_category", "category_totals", "month_over_month", "month_over_month_revenue", "query_audit",
    "distinct_customers_by_category", "approx_distinct_customers_by_category", "price_lookup_join",
    "rest_json_source", "rest_fetch_retry", "json_path_cast", "sales_load_reconciliation", "merge_match_join",
    "dense_rank_in_category", "orphan_sales", "round_amount", "format_timestamp", "duplicate_sales_audit",
    "warehouse_credit_burn", "query_sessions", "audit_anomalies", "sales_rollup", "units_rolling_quarter",
    "sales_at_valid_price",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_runs_on_executors(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_load_probes_the_fact_by_key_and_leaves_the_join_to_its_size(spark):
    from tillroll.operators.dedupe import keys_held
    from tillroll.sources.tables import read_table

    folder = data_dir("sf0.01")
    fact = read_table(spark, folder, "fact_sales")
    staged = read_table(spark, folder, "stg_sales_raw")
    assert "ReadSchema: struct<sales_id:string>" in plan_text(keys_held(fact, staged, "sales_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = plan_text(keys_held(fact, staged, "sales_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_price_lookup_reads_the_fact_once_and_the_merge_match_each_table_twice(spark):
    lookup = plan_text(jobs.price_lookup_join(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Location: .*fact_sales", lookup)) == 1
    match = plan_text(jobs.merge_match_join(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Location: .*dim_products", match)) <= 2
    assert len(re.findall(r"Location: .*stg_products_raw", match)) <= 2


def test_the_merge_reads_each_table_at_most_twice(spark):
    from tillroll.operators.merge import merge_into, merge_source
    from tillroll.sources.tables import read_table

    folder = data_dir("sf0.01")
    source = merge_source(read_table(spark, folder, "stg_products_raw"))
    assert len(re.findall(r"Location: .*stg_products_raw", plan_text(source))) <= 2
    written = tempfile.mkdtemp(prefix="merge-source-") + "/rows"
    source.write.parquet(written)
    merged = merge_into(spark.read.parquet(written), read_table(spark, folder, "dim_products"), "2024-01-01 00:00:00")
    assert len(re.findall(r"Location: .*dim_products", plan_text(merged))) <= 2
