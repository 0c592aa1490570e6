"""Landed records are never lost, appends copy nothing, and odd text is refused."""

from __future__ import annotations

import datetime as dt
import http.client
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_whole_number
from tillroll.functions.ratings import parse_rating
from tillroll.functions.times import strict_timestamp_text
from tillroll.operators import aggregates
from tillroll.plans import loads
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import LANDED_FILES
from tillroll.sources.csv_files import csv_scan_inferred
from tillroll.sources.http_fetch import fetch_with_retry
from tillroll.streaming.query_audit import row_key

NOW = dt.datetime(2024, 1, 1)
PRODUCTS = "id,title,price,description,category,image,rating\n1,A,2.5,d,c,i,\nx,B,1,d,c,i,\n"


def _files(spark, *rows):
    return spark.createDataFrame([(i, name, NOW, text) for i, (name, text) in enumerate(rows)], LANDED_FILES)


def test_a_file_of_any_name_loads(spark):
    store = Warehouse.for_run(spark, "test-any-name")
    store.create_layers()
    rows = loads.copy_into_products(store, _files(spark, ("catalogue.csv", PRODUCTS)), "catalogue.csv").collect()
    assert [row.id for row in rows] == [1]


def test_bad_records_of_two_files_with_one_name_are_both_quarantined(spark):
    store = Warehouse.for_run(spark, "test-relanded")
    store.create_layers()
    files = _files(spark, ("products_raw_1.csv", PRODUCTS), ("products_raw_1.csv", PRODUCTS.replace("x,B", "y,C")))
    loads.load_product_files(store, files.where("file_id = 0"))
    loads.load_product_files(store, files)
    held = store.table("staging", loads.QUARANTINE_TABLE).collect()
    assert sorted(row.raw_text[0] for row in held) == ["x", "y"]


def test_scan_by_name_returns_ragged_records_as_text(spark):
    files = _files(spark, ("a.csv", '"n, m",k\n1,2\n3\n'), ("b.csv", "k,z\n5,u\n"))
    result = csv_scan_inferred(files)
    assert result.columns == ["file_name", "line_no", "n, m", "k", "z", "_corrupt_record"]
    assert sorted(map(tuple, result.select("`n, m`", "k", "z", "_corrupt_record").collect()), key=str) == [
        (1, 2, None, None), (None, 5, "u", None), (None, None, None, "3")]


def test_an_append_to_adopted_data_writes_only_the_new_rows(spark):
    outside = tempfile.mkdtemp(prefix="adopted-")
    spark.range(1000).write.parquet(f"{outside}/t")
    store = Warehouse.for_run(spark, "test-delta")
    store.create_layers()
    store.adopt("core", "t", f"{outside}/t", spark.range(1).schema)
    store.create_view("analytics", "v", "SELECT count(*) AS n FROM {core}.t")
    store.append("core", "t", spark.range(1000, 1002))
    store.append("core", "t", spark.range(1002, 1003))
    root = store.root.removeprefix("file:")
    written = [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]
    assert sum(spark.read.parquet(f"file:{path}").count() for path in written) == 3
    assert store.table("analytics", "v").first().n == 1003
    store.publish("core", "t", store.table("core", "t").where("id < 5"))
    store.append("core", "t", spark.range(7, 8))
    assert store.table("core", "t").count() == 6


def test_text_with_anything_after_the_value_is_refused(spark):
    row = spark.range(1).select(
        strict_timestamp_text(F.lit("2024-01-01 00:00:00\n")).alias("time"), to_whole_number(F.lit("12\n")).alias("n"),
        *[parse_rating(F.lit(text)).valid.alias(f"r{i}") for i, text in enumerate(
            ["{'rate': 1} junk", "{'rate': 1}, {}", "{'rate': 1}]", " {'rate': 1} ", '{"rate": 1, "count": 2}'])]).first()
    assert tuple(row) == (None, None, False, False, False, True, True)


def test_log_rows_a_microsecond_apart_have_keys_of_their_own_in_any_zone(spark):
    rows = spark.sql("SELECT timestamp_micros(1700000000000000 + id) AS start_time, 'q' AS query_id FROM range(2)")
    zone, keys = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            keys.append({row[0] for row in rows.select(row_key(rows)).collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(keys[0]) == 2 and keys[0] == keys[1]


def test_an_empty_customer_id_counts_in_the_estimate(spark):
    fact = spark.createDataFrame([(1, ""), (1, "a")], "product_id long, cust_id string")
    dim = spark.createDataFrame([(1, "c")], "product_id long, category string")
    assert aggregates.approx_distinct_customers_by_category(fact, dim).first().customers_est == pytest.approx(2, rel=0.05)


def test_a_truncated_reply_is_retried():
    replies = iter([http.client.IncompleteRead(b"["), (200, "[]")])

    def transport(url, timeout):
        reply = next(replies)
        if isinstance(reply, Exception):
            raise reply
        return reply

    attempts = fetch_with_retry("https://api.example.invalid/products", transport, lambda seconds: None)
    assert [attempt[2] for attempt in attempts] == [None, 200]
