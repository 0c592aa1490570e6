"""The offline dashboard serves what the live queries return; late sales match SQL."""

from __future__ import annotations

import json

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of, spark_rows
from tillroll import jobs
from tillroll.operators import quality


def test_each_panel_offline_equals_its_live_query(spark):
    folder = data_dir("sf0.001")
    served = jobs.offline_dashboard(spark, folder).cache()
    for name, job in jobs.DASHBOARD_PANELS.items():
        live = job(spark, folder)
        panel = served.where(served.panel == name).select(*live.columns)
        assert panel.dtypes == live.dtypes
        assert_same_rows(spark_rows(panel), spark_rows(live))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_late_sales_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(jobs.late_sales_by_load(spark, folder)), rows_of(duck(folder, quality.LATE_SALES_BY_LOAD_SQL)))


def test_live_pages_are_fetched_and_staged(spark):
    def transport(url: str, timeout: float) -> tuple[int, str]:
        return 200, json.dumps([{"id": 1, "title": "A", "price": 2.5, "description": "d", "category": "c", "image": "i",
                                 "rating": {"rate": 4.0, "count": 3}}])

    rows = jobs.ingest_products_live(spark, data_dir("sf0.001"), "https://api.example.invalid/", transport).collect()
    assert {row.id for row in rows} == {1}
