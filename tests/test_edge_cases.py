"""Edge cases the shipped tables do not exercise, on small rows built here."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, spark_rows
from tillroll.operators.merge import audit_timestamps, merge_products
from tillroll.plans import loads, reports
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import DIM_PRODUCTS, FACT_SALES, LANDED_FILES, QUERY_HISTORY, STG_PRODUCTS_RAW
from tillroll.sources.http_fetch import fetch_with_retry

# A product file made up for this test: quoting, a multi-line field, every rating style and four
# deliberately broken records.
PRODUCTS_CSV = (
    "id,title,price,description,category,image,rating\n"
    "1,\"Kite, large\",10.0,\"says \"\"hi\"\", twice\",kid's toys,i1,\"{'rate': 4.2, 'count': 7}\"\n"
    "2,Top ,2.5,plain,kid's toys,i2,\"{'rate': 3, 'count': 9}\"\n"
    "3,Drum,20.0,\"two\nlines\",kid's toys,i3,\"{'rate': 1.5}\"\n"
    "4,Yoyo,1.25,café,kid's toys,i4,\n"
    "5,Ball,4.0,plain,kid's toys,i5,\"{\"\"rate\"\": 5, \"\"count\"\": 1}\"\n"
    "6,Lamp,30.0,plain,home,i6,\"{'rate': '2.5', 'count': '2'}\"\n"
    "7,Lamp,35.0,plain,home,i7,\"{'rate': 4.0, 'count': 3}\"\n"
    "8,Rake,15.0,plain,garden,i8,\"{'rate': 3.5, 'count': 4}\"\n"
    "x,Bad id,1.0,plain,home,i9,\"{'rate': 1.0, 'count': 1}\"\n"
    "10,Too short\n"
    "11,Bad rating,1.0,plain,home,i11,junk\n"
    "12,Too long,1.0,plain,home,i12,\"{'rate': 1.0, 'count': 1}\",extra\n"
)

SALES = [
    ("1001", 1, 5, 10.0, 50.0, "2024-01-05 10:00:00", "101000"),
    ("1002", 2, 5, 2.5, 12.5, "2024-01-31 23:59:59", "101001"),
    ("1003", 3, 3, 20.0, 60.0, "2024-02-01 00:00:00", "101002"),
    ("1004", 4, 2, 1.25, 2.5, "2024-02-29 12:00:00", "101003"),
    ("1005", 5, 1, 4.0, 4.0, "2024-04-10 08:00:00", "101004"),
    ("1006", 6, 2, 30.0, 60.0, "2024-04-11 08:00:00", "101005"),
    ("1007", 99, 4, 1.0, 4.0, "2024-04-12 08:00:00", "101006"),
    ("1008", 7, 0, 35.0, 0.0, "2024-05-01 09:00:00", "101007"),
    ("1009", 7, 1, 35.0, 35.0, "2024-06-01 09:00:00", "101008"),
]

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
T1 = dt.datetime(2024, 2, 1, 12, 0, 0)


def _landed(spark, name: str, content: str):
    return spark.createDataFrame([(1, name, dt.datetime(2024, 1, 1), content)], LANDED_FILES)


def _fact(spark, rows=SALES):
    parsed = [r[:5] + (dt.datetime.fromisoformat(r[5]),) + r[6:] for r in rows]
    return spark.createDataFrame(parsed, FACT_SALES)


def _dim(spark):
    products = [
        (1, "Kite, large", 10.0, "kid's toys"), (2, "Top ", 2.5, "kid's toys"), (3, "Drum", 20.0, "kid's toys"),
        (4, "Yoyo", 1.25, "kid's toys"), (5, "Ball", 4.0, "kid's toys"), (6, "Lamp", 30.0, "home"),
        (7, "Lamp", 35.0, "home"), (8, "Rake", 15.0, "garden"),
    ]
    rows = [(i, t, p, c, "plain", None, None, T0, None) for i, t, p, c in products]
    return spark.createDataFrame(rows, DIM_PRODUCTS)


def test_product_file_loads_eight_records_and_rejects_four(spark):
    store = Warehouse.for_run(spark, "test-products-csv")
    good = loads.load_product_files(store, _landed(spark, "products_raw_test.csv", PRODUCTS_CSV))
    got = {r["id"]: r for r in good.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert (got[1]["title"], got[1]["description"]) == ("Kite, large", 'says "hi", twice')
    assert got[2]["title"] == "Top "
    assert (got[2]["rating_rate"], got[2]["rating_count"]) == (3.0, 9)
    assert (got[3]["rating_rate"], got[3]["rating_count"], got[3]["description"]) == (1.5, None, "two\nlines")
    assert (got[4]["rating_rate"], got[4]["rating_count"], got[4]["description"]) == (None, None, "café")
    assert (got[6]["rating_rate"], got[6]["rating_count"]) == (2.5, 2)
    assert got[4]["line_no"] == 6 and got[3]["line_no"] == 4
    rejected = store.table("staging", loads.QUARANTINE_TABLE).orderBy("line_no").collect()
    assert [r["line_no"] for r in rejected] == [11, 12, 13, 14]
    assert rejected[1]["raw_text"] == "10,Too short"
    assert store.table("staging", "stg_products_raw").count() == 8


def test_sales_file_rules_and_line_ends(spark):
    # Made up for this test: CRLF line ends, a byte-order mark, an empty line and broken values.
    content = (
        "﻿sales_id,product_id,qty,unit_price,total_amt,sale_date,cust_id\r\n"
        "1,7,2,3.5,7.0,2024-02-29 10:00:00,101000\r\n"
        "2,7,two,3.5,7.0,2024-02-29 10:00:00,101000\r\n"
        "\r\n"
        "3,7,1,\"12,50\",7.0,2024-02-30 10:00:00,101000\r\n"
        "4,-7,1,3.5,,2024-03-01 10:00:00,\r\n"
        "\"5\",\"7\",\"1\",\"3.5\",\"3.5\",\"2024-03-01 10:00:60\",\"101000\"\r\n"
        ",7,1,3.5,3.5,,101000"
    )
    records = loads.landed_csv.sales_records(loads.landed_csv.landed_records(_landed(spark, "sales_raw_t.csv", content)))
    by_line = {r["line_no"]: r for r in records.collect()}
    assert sorted(by_line) == [2, 3, 4, 5, 6, 7, 8]
    assert by_line[2]["reason"] is None and by_line[2]["transaction_ts"] == dt.datetime(2024, 2, 29, 10)
    assert by_line[3]["reason"] == "qty is not a whole number"
    assert by_line[4]["reason"] == "empty line"
    assert by_line[5]["reason"] == "unit_price is not a decimal number"
    assert by_line[6]["reason"] is None and by_line[6]["product_id"] == -7 and by_line[6]["total_amt"] is None
    assert by_line[7]["reason"].startswith("sale time")
    assert by_line[8]["reason"] == "missing sales_id"


def test_top_products_ties_titles_and_orphans(spark):
    top = reports.top_products_by_category(_fact(spark), _dim(spark))
    expected = [
        ("home", 3, "Lamp", 1),
        ("kid's toys", 5, "Kite, large", 1),
        ("kid's toys", 5, "Top ", 1),
        ("kid's toys", 3, "Drum", 2),
        ("kid's toys", 2, "Yoyo", 3),
    ]
    assert_same_rows(spark_rows(top), expected)
    leaders = reports.category_leaders(top, "kid's toys").collect()
    assert [(r["position"], r["product_name"]) for r in leaders] == [(1, "Kite, large"), (2, "Top "), (3, "Drum")]
    assert reports.category_leaders(top, "kid's toy").count() == 0


def test_month_over_month_gaps_and_zero_months(spark):
    mom = reports.month_over_month(_fact(spark)).orderBy("sales_month").collect()
    got = [(r[0].date().isoformat(), r[1], r[2], r[3]) for r in mom]
    assert got == [
        ("2024-01-01", 10, None, None),
        ("2024-02-01", 5, 10, -50.0),
        ("2024-04-01", 7, 5, 40.0),
        ("2024-05-01", 0, 7, -100.0),
        ("2024-06-01", 1, 0, None),
    ]


def test_growth_percent_is_exact_for_large_totals(spark):
    # (2_000_101 - 2_000_001) / 2_000_001 is 0.49999975 hundredths of a percent: it must round
    # down to 0.0, which a quotient first rounded to six places would push up to 0.01.
    rows = [("a", 1, 2_000_001, 1.0, 1.0, "2024-01-01 00:00:00", "1"),
            ("b", 1, 2_000_101, 1.0, 1.0, "2024-02-01 00:00:00", "1")]
    mom = reports.month_over_month(_fact(spark, rows)).orderBy("sales_month").collect()
    exact = Fraction(2_000_101 - 2_000_001, 2_000_001) * 100
    assert mom[1]["mom_grwth_pct"] == float((exact * 100 + Fraction(1, 2)) // 1) / 100 == 0.0


def test_category_totals_check(spark):
    got = reports.validate_star_schema(_fact(spark), _dim(spark)).collect()
    assert [tuple(r) for r in got] == [("kid's toys", 5, 16, 129.0), ("home", 3, 3, 95.0)]


def test_query_audit_nulls_negatives_and_roles(spark):
    rows = [
        ("CORE", "SELECT", "INGESTOR_ROLE", 1000), ("CORE", "SELECT", "INGESTOR_ROLE", 2000),
        ("CORE", "SELECT", "INGESTOR_ROLE", None), ("CORE", "MERGE", "INGESTOR_ROLE", None),
        ("STAGING", "COPY", "INGESTOR_ROLE", -500), (None, "SELECT", "INGESTOR_ROLE", 10),
        ("CORE", "SELECT", "ANALYST_ROLE", 9000),
    ]
    start = dt.datetime(2024, 1, 1)
    full = [(f"q{i}", "select 1", "db", s, t, r, "u", "wh", "SUCCESS", None, start, start, ms, 0)
            for i, (s, t, r, ms) in enumerate(rows)]
    got = reports.query_audit(spark.createDataFrame(full, QUERY_HISTORY)).collect()
    assert [tuple(r) for r in got] == [("CORE", "SELECT", 3, 1.5), ("CORE", "MERGE", 1, None), ("STAGING", "COPY", 1, 0.0)]


def _merge_inputs(spark):
    target = spark.createDataFrame(
        [(1, "Kite", 10.0, "toys", "d", 4.0, 1, T0, None), (2, "Top", 2.5, "toys", "d", 3.0, 1, T0, None),
         (3, "Drum", 20.0, "toys", "d", 2.0, 1, T0, None), (4, "Yoyo", 1.25, "toys", "d", 1.0, 1, T0, None)],
        DIM_PRODUCTS,
    )
    source = spark.createDataFrame(
        [(1, "KITE", 12.0, "d", "toys", "i", "{'rate': 4.5, 'count': 2}"),
         (2, "Top", 2.5, "d", "toys", "i", "{'rate': 3.0, 'count': 1}"),
         (2, "Top", 2.5, "d", "toys", "i", "{'rate': 3.0, 'count': 1}"),
         (3, "Drum", None, "d", "toys", "i", None),
         (5, "Ball", 4.0, "d", "toys", "i", "{'rate': 5, 'count': 1}"),
         (None, "Ghost", 1.0, "d", "toys", "i", None)],
        STG_PRODUCTS_RAW,
    )
    return source, target


def test_merge_branches(spark):
    source, target = _merge_inputs(spark)
    got = {(r["product_id"], r["title"]): r for r in merge_products(source, target, T1).collect()}
    assert len(got) == 6
    kite = got[(1, "Kite")]
    assert (kite["price"], kite["rating_score"], kite["created_at"], kite["updated_at"]) == (12.0, 4.5, T0, T1)
    assert got[(2, "Top")]["updated_at"] == T1
    assert got[(3, "Drum")]["price"] is None and got[(3, "Drum")]["rating_score"] is None
    assert (got[(4, "Yoyo")]["price"], got[(4, "Yoyo")]["updated_at"]) == (1.25, None)
    assert (got[(5, "Ball")]["created_at"], got[(5, "Ball")]["updated_at"]) == (T1, None)
    assert (got[(None, "Ghost")]["created_at"], got[(None, "Ghost")]["updated_at"]) == (T1, None)
    stamps = {(r["product_id"], r["branch"]): (r["created_at"], r["updated_at"])
              for r in audit_timestamps(source, target, T1).collect()}
    assert stamps[(1, "matched")] == (T0, T1)
    assert stamps[(4, "keep")] == (T0, None)
    assert stamps[(5, "insert")] == (T1, None)


def test_second_merge_changes_only_updated_at(spark):
    source, target = _merge_inputs(spark)
    once = merge_products(source, target, T1)
    twice = merge_products(source, once, T1 + dt.timedelta(days=1))
    drop = [c for c in once.columns if c != "updated_at"]
    keyed = once.filter(F.col("product_id").isNotNull()).select(*drop)
    keyed_twice = twice.filter(F.col("product_id").isNotNull()).select(*drop)
    assert_same_rows(spark_rows(keyed_twice), spark_rows(keyed))


def test_merge_with_conflicting_source_rows_fails_and_keeps_the_dimension(spark):
    source, target = _merge_inputs(spark)
    conflicting = source.unionByName(
        spark.createDataFrame([(1, "KITE", 99.0, "d", "toys", "i", None)], STG_PRODUCTS_RAW)
    )
    store = Warehouse.for_run(spark, "test-merge-conflict")
    store.publish("core", "dim_products", target)
    before = store.location("core", "dim_products")
    with pytest.raises(Exception, match="different rows share the key 1"):
        store.publish("core", "dim_products", merge_products(conflicting, store.table("core", "dim_products"), T1))
    assert store.location("core", "dim_products") == before
    assert store.table("core", "dim_products").count() == 4


def test_fact_loads_twice(spark):
    staged = spark.createDataFrame(SALES, "sales_id string, product_id bigint, qty bigint, unit_price double, "
                                          "total_amt double, transaction_date string, cust_id string")
    store = Warehouse.for_run(spark, "test-fact-twice")
    store.publish("staging", "stg_sales_raw", staged)
    store.create_or_replace_table("core", "fact_sales", FACT_SALES)
    loads.fact_append(store)
    assert loads.fact_append(store).count() == 18
    other = Warehouse.for_run(spark, "test-fact-idempotent")
    other.publish("staging", "stg_sales_raw", staged)
    other.create_or_replace_table("core", "fact_sales", FACT_SALES)
    assert loads.fact_append_idempotent(other).count() == 9
    assert loads.fact_append_idempotent(other).count() == 0
    assert other.table("core", "fact_sales").count() == 9


def test_fact_append_fails_on_a_bad_date_and_appends_nothing(spark):
    staged = spark.createDataFrame(
        [("1", 1, 1, 1.0, 1.0, "2024-01-01 00:00:00", "1"), ("2", 1, 1, 1.0, 1.0, "2024-02-30 00:00:00", "1")],
        "sales_id string, product_id bigint, qty bigint, unit_price double, total_amt double, "
        "transaction_date string, cust_id string",
    )
    store = Warehouse.for_run(spark, "test-fact-bad-date")
    store.publish("staging", "stg_sales_raw", staged)
    store.create_or_replace_table("core", "fact_sales", FACT_SALES)
    with pytest.raises(Exception, match="not a valid sale time"):
        loads.fact_append(store)
    assert store.table("core", "fact_sales").count() == 0


class ScriptedTransport:
    """Replays scripted responses; an ``OSError`` entry stands for a network error."""

    def __init__(self, script):
        self.script = list(script)

    def __call__(self, url, timeout):
        step = self.script.pop(0)
        if isinstance(step, Exception):
            raise step
        return step


@pytest.mark.parametrize(
    "script, attempts, sleeps",
    [
        ([(200, "[]")], 1, []),
        ([(429, ""), (503, ""), (200, "[]")], 3, [1, 2]),
        ([TimeoutError("timed out"), (200, "[]")], 2, [1]),
        ([(500, "")] * 5, 5, [1, 2, 4, 8]),
        ([(404, "")], 1, []),
        ([(200, "<html>")], 1, []),
    ],
)
def test_fetch_retry_policy(script, attempts, sleeps):
    slept = []
    made = fetch_with_retry("http://example.invalid/products", ScriptedTransport(script), slept.append)
    assert len(made) == attempts
    assert slept == sleeps


def test_inferred_scan_binds_columns_by_header_name(spark):
    from tillroll.sources.csv_files import csv_scan_inferred

    files = spark.createDataFrame(
        [
            (1, "sales_raw_a.csv", dt.datetime(2024, 1, 1), "sales_id,qty,note\n1,2,x\n2,3,y\n"),
            (2, "sales_raw_b.csv", dt.datetime(2024, 1, 2), "﻿qty,sales_id,note\r\n5,3,\"z, w\"\r\n"),
        ],
        LANDED_FILES,
    )
    rows = csv_scan_inferred(files, "sales_raw_")
    assert rows.columns == ["file_name", "line_no", "sales_id", "qty", "note", "_corrupt_record"]
    assert dict(rows.dtypes)["sales_id"] == "bigint" and dict(rows.dtypes)["note"] == "string"
    got = {(r["sales_id"], r["qty"], r["note"]) for r in rows.collect()}
    assert got == {(1, 2, "x"), (2, 3, "y"), (3, 5, "z, w")}


def test_csv_sink_replaces_and_keeps_on_empty_input(spark):
    from tillroll.sources.csv_files import csv_sink, read_csv_folder, stage_gzip

    store = Warehouse.for_run(spark, "test-csv-sink")
    schema = "id bigint, note string"
    first = spark.createDataFrame([(1, "a, b"), (2, ' "q" ')], schema)
    second = spark.createDataFrame([(3, "line\nbreak")], schema)
    target = f"{store.root}/export/notes"
    assert_same_rows(spark_rows(csv_sink(first, target)), [(1, "a, b"), (2, ' "q" ')])
    assert_same_rows(spark_rows(csv_sink(second, target)), [(3, "line\nbreak")])
    assert_same_rows(spark_rows(csv_sink(spark.createDataFrame([], schema), target)), [(3, "line\nbreak")])
    stage = f"{store.root}/stage"
    stage_gzip(first, stage, "a")
    stage_gzip(second, stage, "b")
    assert_same_rows(spark_rows(read_csv_folder(spark, f"{stage}/a", first.schema)), spark_rows(first))
    files = spark.read.format("binaryFile").load(f"{stage}/a/*/part-*").select("path").collect()
    assert files and all(r["path"].endswith(".csv.gz") for r in files)


def test_sales_load_rerun_appends_nothing(spark):
    from tillroll.sources.tables import read_table

    folder = data_dir("sf0.001")
    store = Warehouse.for_run(spark, "test-sales-rerun")
    store.adopt("core", "fact_sales", f"{folder}/fact_sales.parquet", FACT_SALES)
    files = read_table(spark, folder, "landed_files")
    first = loads.load_sales_files(store, files).count()
    after_first = store.table("core", "fact_sales").count()
    assert first > 0
    assert loads.load_sales_files(store, files).count() == 0
    assert store.table("core", "fact_sales").count() == after_first
    quarantined = store.table("staging", loads.QUARANTINE_TABLE).count()
    staged = store.table("staging", "stg_sales_raw").count()
    records = sum(r["records"] for r in loads.landed_csv.reconciliation(
        loads.landed_csv.landed_records(files), files).collect() if r["file_name"].startswith("sales_raw_"))
    assert staged + quarantined == records


def test_query_falls_back_to_the_snapshot_with_the_same_filter(spark):
    from tillroll.functions.columns import upper_case_columns
    from tillroll.sources.csv_files import write_csv_folder
    from tillroll.sources.fallback import query_with_fallback

    store = Warehouse.for_run(spark, "test-fallback")
    top = reports.top_products_by_category(_fact(spark), _dim(spark))
    snapshot = f"{store.root}/snapshots/top"
    write_csv_folder(upper_case_columns(top), snapshot)

    def only_toys(df):
        return reports.filter_bound_param(df, "kid's toys")

    def broken():
        return spark.read.parquet(f"{store.root}/no-such-table")

    live = query_with_fallback(spark, lambda: top, snapshot, top.schema, only_toys)
    offline = query_with_fallback(spark, broken, snapshot, top.schema, only_toys)
    assert_same_rows(spark_rows(offline), spark_rows(live))
    assert len(spark_rows(live)) == 4
    empty = query_with_fallback(spark, None, f"{store.root}/snapshots/none", top.schema, only_toys)
    assert empty.count() == 0 and empty.columns == top.columns
