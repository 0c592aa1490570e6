"""Savings of a result cache and masked copies of the warehouse."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, rows_of, spark_rows
from tillroll import jobs
from tillroll.functions.masking import keyed_token
from tillroll.operators import result_cache
from tillroll.plans import masked_copy, views
from tillroll.schemas import QUERY_HISTORY
from tillroll.sources.tables import read_table

START = dt.datetime(1969, 12, 30, 23, 50, tzinfo=dt.timezone.utc)
WRITES = ("INSERT", "MERGE", "COPY", "CALL", "CREATE_TABLE")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_cache_savings_match_reference(spark, scale):
    folder = data_dir(scale)
    result = spark_rows(jobs.result_cache_savings(spark, folder))
    assert result
    assert_same_rows(result, rows_of(duck(folder, result_cache.RESULT_CACHE_SAVINGS_SQL)))


def plain_savings(rows: list[dict], hours: int) -> list[tuple]:
    done = [(r, r["start_time"], max(r["start_time"], r["end_time"] or r["start_time"]))
            for r in rows if r["execution_status"] == "SUCCESS"]
    written = [end for r, _, end in done if r["query_type"] in WRITES]
    runs = [(tuple(r[c] for c in ("query_text", "database_name", "schema_name")), r, start, end)
            for r, start, end in done if r["query_type"] == "SELECT"]
    counts, cached, saved = Counter(), Counter(), Counter()
    for query, row, start, _ in runs:
        counts[query] += 1
        if any(other == query and earlier < start and end <= start and start - earlier <= dt.timedelta(hours=hours)
               and not any(earlier <= w <= start for w in written) for other, _, earlier, end in runs):
            cached[query] += 1
            saved[query] += max(row["total_elapsed_time"] or 0, 0)
    return [(*query, n, cached[query], saved[query] / 1000) for query, n in counts.items()]


@pytest.mark.parametrize("minutes, hours", [(25, 1), (4000, 24), (4000, 7)])
def test_cache_savings_of_random_logs_match_a_plain_search(spark, minutes, hours):
    draw = random.Random(minutes + hours)
    rows = []
    for i in range(500):
        start = START + dt.timedelta(seconds=30 * draw.randrange(minutes * 2))
        rows.append({
            "query_id": str(i), "query_text": draw.choice("aaab"), "database_name": draw.choice(["d", None]), "schema_name": "s",
            "query_type": draw.choice(["SELECT"] * 150 + ["DROP", *WRITES]), "user_name": draw.choice("xy"),
            "execution_status": draw.choice(["SUCCESS"] * 5 + ["FAIL"]), "start_time": start,
            "end_time": draw.choice([None, start, start - dt.timedelta(1), start + dt.timedelta(seconds=30 * draw.randrange(9))]),
            "total_elapsed_time": draw.choice([None, -5, 0, 700, 1300])})
    names = QUERY_HISTORY.fieldNames()
    log = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows + rows[:40]], QUERY_HISTORY)
    expected = plain_savings(rows, hours)
    assert sum(row[4] for row in expected) > 20
    assert_same_rows(spark_rows(result_cache.result_cache_savings(log, hours)), expected)
    assert result_cache.result_cache_savings(log.limit(0)).collect() == []


@pytest.mark.parametrize("secret", ["k", "long " * 40])
def test_tokens_are_keyed_digests(spark, secret):
    values = ["101234", "", "é", None]
    tokens = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(keyed_token(F.col("v"), secret)).collect()]
    assert tokens == [v if v is None else hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values]
    with pytest.raises(ValueError):
        keyed_token(F.col("v"), "")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_masked_copy_keeps_all_but_the_customers(spark, scale):
    folder = data_dir(scale)
    store = jobs._seeded_store(spark, folder, "test-masked", jobs.STAGING_TABLES + jobs.CORE_TABLES)
    views.create_reporting_views(store)
    copy = masked_copy.clone_masked_warehouse(store, "dev", "first")
    again = masked_copy.clone_masked_warehouse(store, "other", "second")
    for layer, table in masked_copy.COPIED:
        original = read_table(spark, folder, table)
        assert_same_rows(spark_rows(store.table(layer, table)), spark_rows(original))
        assert_same_rows(spark_rows(copy.table(layer, table).drop("cust_id")), spark_rows(original.drop("cust_id")))
    for view in (views.TOP_PRODUCTS_VIEW, views.MONTH_OVER_MONTH_VIEW):
        assert_same_rows(spark_rows(copy.table("analytics", view)), spark_rows(store.table("analytics", view)))

    def customers(tables) -> Counter:
        return Counter(r.cust_id for layer, table in masked_copy.SALES_TABLES for r in tables.table(layer, table).collect())

    plain, masked, other = customers(store), customers(copy), customers(again)
    assert masked == Counter({v if v is None else hmac.new(b"first", v.encode(), hashlib.sha256).hexdigest(): n
                              for v, n in plain.items()})
    assert not (set(masked) & set(other)) - {None}
    with pytest.raises(ValueError):
        masked_copy.clone_masked_warehouse(store, "no`name", "first")


def test_masked_sales_agree_within_a_session(spark):
    folder = data_dir("sf0.001")
    once = spark_rows(jobs.clone_masked_warehouse(spark, folder))
    assert len(once) == sum(read_table(spark, folder, t).count() for t in ("fact_sales", "stg_sales_raw"))
    assert_same_rows(spark_rows(jobs.clone_masked_warehouse(spark, folder)), once)
