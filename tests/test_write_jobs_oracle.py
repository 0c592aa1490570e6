"""Jobs that write into a table store, compared with reference SQL over the input tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of, spark_rows
from tillroll import jobs
from tillroll.operators.joins import MERGE_MATCH_JOIN_SQL
from tillroll.plans import loads
from tillroll.plans.generate import generate_sales_sql
from tillroll.plans.warehouse import CREATE_OR_REPLACE_TABLE_SQL


def test_fact_append_idempotent_matches_reference_sql(spark):
    folder = data_dir("sf0.001")
    got = spark_rows(jobs.fact_append_idempotent(spark, folder))
    assert_same_rows(got, rows_of(duck(folder, loads.FACT_APPEND_IDEMPOTENT_SQL)))


def test_fact_append_idempotent_refuses_conflicting_staged_rows(spark):
    # The odd tables stage two different rows under one sales id.
    with pytest.raises(Exception, match="sales staging: different rows share the key"):
        jobs.fact_append_idempotent(spark, data_dir("odd")).collect()


def test_generated_sales_match_reference_sql(spark):
    folder = data_dir("sf0.001")
    got = spark_rows(jobs.generate_sales(spark, folder))
    sql = generate_sales_sql(5000, 1001, jobs.GENERATOR_SEED, jobs.GENERATOR_AS_OF)
    assert_same_rows(got, rows_of(duck(folder, sql)))
