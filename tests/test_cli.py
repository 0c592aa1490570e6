"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from conftest import data_dir
from tillroll.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "top_products_by_category" in names and "stream_sales_files" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_and_writes_its_result(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "categories")
    assert main(["run", "distinct_categories", data_dir("sf0.001"), "--output", out, "--show", "3"]) == 0
    assert "category" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir('sf0.001')}/dim_products.parquet").select(
        "category").distinct().count()
