"""Landed files with odd headers and names, one-column CSV data, and text after a rating."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, spark_rows
from tillroll import jobs
from tillroll.functions.ratings import parse_rating
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import LANDED_FILES
from tillroll.sources import csv_files, landed_csv


def landed(spark, *files: tuple[str, str]):
    rows = [(i, name, dt.datetime(2024, 1, 1 + i), content) for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, LANDED_FILES)


def test_repeated_and_broken_header_names_lose_nothing(spark):
    files = landed(
        spark,
        ("a.csv", '﻿"first\nname",qty,qty,,QTY\r\nx,1,2,y,5\r\n'),
        ("b.csv", "qty,first\nname\n7\n"),
        ("c.csv", "qty,qty_2,line_no\n8,9,10\n"))
    result = csv_files.csv_scan_inferred(files)
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = {(r["file_name"], r["line_no"]): r.asDict() for r in result.collect()}
    assert rows["a.csv", 3]["first\nname"] == "x" and rows["a.csv", 3]["qty"] == 1 and rows["a.csv", 3]["qty_2"] == 2
    assert rows["a.csv", 3]["column"] == "y" and 5 in rows["a.csv", 3].values()
    assert rows["b.csv", 2]["_corrupt_record"] == "name" and rows["b.csv", 3]["_corrupt_record"] == "7"
    assert {8, 9, 10} <= set(rows["c.csv", 2].values())


def test_column_names_stay_apart_from_each_other():
    keys = [("qty", 1), ("qty", 2), ("qty_2", 1), ("QTY", 1), ("line_no", 1)]
    names = csv_files.column_names(keys, ("line_no",))
    assert names[:2] == ["qty", "qty_2"] and len({n.lower() for n in names} | {"line_no"}) == 6


def test_files_landed_under_one_name_are_counted_apart(spark):
    head = "sales_id,product_id,qty,unit_price,total_amt,sale_date,cust_id\n"
    good = "1,2,3,4.0,12.0,2024-01-01 00:00:00,101000\n"
    files = landed(spark, ("sales_raw_1.csv", head + good * 2), ("sales_raw_1.csv", head + good + "bad\n"), ("sales_raw_2.csv", ""))
    counted = landed_csv.reconciliation(landed_csv.landed_records(files), files)
    assert sorted(map(tuple, counted.collect())) == [
        ("sales_raw_1.csv", 2, 1, 1), ("sales_raw_1.csv", 2, 2, 0), ("sales_raw_2.csv", 0, 0, 0)]


@pytest.mark.parametrize("kind, values", [
    ("string", ["a", None, "b,c", None]), ("long", [1, None, 3]), ("timestamp_ntz", [dt.datetime(2024, 1, 2, 3, 4, 5), None])])
def test_one_column_csv_data_keeps_its_null_rows(spark, kind, values):
    store = Warehouse.for_run(spark, "test-one-column")
    df = spark.createDataFrame([(value,) for value in values], f"only {kind}")
    assert_same_rows(spark_rows(csv_files.csv_sink(df, f"{store.root}/one")), [(value,) for value in values])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_snapshots_hold_every_row_of_the_live_panels(spark, scale):
    folder = data_dir(scale)
    served = jobs.offline_dashboard(spark, folder)
    for panel, job in jobs.DASHBOARD_PANELS.items():
        live = job(spark, folder)
        assert_same_rows(spark_rows(served.where(F.col("panel") == panel).select(*live.columns)), spark_rows(live))


@pytest.mark.parametrize("text, valid", [
    ("{'rate': 1, 'count': 2}", True), (' {"rate": "1", "count": 2} ', True), ("{'rate': 1, 'count': 2}, 2]", False),
    ("{'rate': 1, 'count': 2}]", False), ("{'rate': 1, 'count': 2}, 2", False), ("{'rate': 1, 'count': 2} x", False),
    ("{'rate': 1, 'count': 2}{}", False), ("2, {'rate': 1, 'count': 2}", False), ("", True), (None, True), ("None", False)])
def test_a_rating_is_one_object_and_nothing_after_it(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_rating(F.col("t")).alias("r")).first()["r"]
    assert row["valid"] is valid
    assert (row["rate"], row["count"]) == ((1.0, 2) if valid and text else (None, None))
