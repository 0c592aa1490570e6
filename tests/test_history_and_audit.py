"""Price history, customers, rollups, query-log reports and the product stream against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, rows_of, spark_rows
from tillroll import jobs
from tillroll.operators import customers, prices, query_log, rollups
from tillroll.plans import loads
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import DIM_PRODUCTS, LANDED_FILES, QUERY_HISTORY
from tillroll.sources import landed_csv
from tillroll.sources.tables import read_table
from tillroll.streaming.common import table_stream
from tillroll.streaming.product_files import merge_batch, run_product_files

NOON = dt.datetime(2024, 3, 9, 12)

REFERENCE = {
    "warehouse_credit_burn": query_log.WAREHOUSE_CREDIT_BURN_SQL,
    "query_sessions": query_log.QUERY_SESSIONS_SQL,
    "audit_anomalies": query_log.AUDIT_ANOMALIES_SQL,
    "sales_rollup": rollups.SALES_ROLLUP_SQL,
    "units_rolling_quarter": rollups.UNITS_ROLLING_QUARTER_SQL,
    "build_dim_customers": customers.BUILD_DIM_CUSTOMERS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    result = spark_rows(getattr(jobs, name)(spark, folder))
    assert result
    assert_same_rows(result, rows_of(duck(folder, REFERENCE[name])))


def log_rows(spark, rows: list[dict]):
    names = QUERY_HISTORY.fieldNames()
    full = [{"query_id": str(i), "query_text": "q", "query_type": "SELECT", "execution_status": "SUCCESS", **row}
            for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in full], QUERY_HISTORY)


def at(minutes: float) -> dt.datetime:
    return NOON.replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_running_time_is_split_at_midnight_and_overlaps_count_once(spark):
    log = log_rows(spark, [
        {"user_name": "u", "warehouse_name": "W", "start_time": at(719), "end_time": at(721)},
        {"user_name": "u", "warehouse_name": "W", "start_time": at(719.5), "end_time": at(700)},
        {"user_name": "u", "warehouse_name": "W", "start_time": at(730), "end_time": None},
        {"user_name": "u", "warehouse_name": None, "start_time": at(0), "end_time": at(9)}])
    rows = spark_rows(query_log.warehouse_credit_burn(log, credits_per_hour=60))
    assert sorted(rows) == [("W", dt.datetime(2024, 3, 9), 60.0, 1.0), ("W", dt.datetime(2024, 3, 10), 180.0, 3.0)]
    assert spark_rows(query_log.warehouse_credit_burn(log.where("end_time is null and warehouse_name = 'W'"), idle_sec=0)) == []


def test_reports_on_random_logs_match_plain_passes(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(400):
        start = draw.uniform(0, 60 * 24 * 12)
        rows.append({"user_name": draw.choice("aab"), "warehouse_name": draw.choice(["W", "X", None]), "start_time": at(start),
                     "end_time": draw.choice([None, at(start - 5), at(start + draw.expovariate(0.1))]),
                     "schema_name": draw.choice(["CORE", "core", "S", None]), "rows_produced": draw.choice([None, 1, 10, 500]),
                     "execution_status": draw.choice(["FAIL", "SUCCESS", "INCIDENT"])})
    log = log_rows(spark, rows)
    sessions = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["start_time"]):
        end = max(row["start_time"], row["end_time"] or row["start_time"])
        mine = sessions[row["user_name"]]
        if not mine or (row["start_time"] - mine[-1][1]) > dt.timedelta(minutes=30):
            mine.append([row["start_time"], end, 0, 0, set(), 0])
        session = mine[-1]
        session[1] = max(session[1], end)
        session[2] += 1
        session[3] += row["execution_status"] != "SUCCESS"
        session[4] |= {row["schema_name"]} - {None}
        session[5] += row["rows_produced"] or 0
    expected = [(user, s[0].replace(tzinfo=None), s[1].replace(tzinfo=None), s[2], s[3], len(s[4]), s[5])
                for user, mine in sessions.items() for s in mine]
    assert_same_rows(spark_rows(query_log.query_sessions(log.union(log.limit(50)))), expected)


def test_exactly_the_multiple_of_the_mean_is_no_spike(spark):
    day = 60 * 24
    log = log_rows(spark, [{"user_name": "u", "start_time": at(day * d), "rows_produced": n}
                           for d, n in [(0, 10), (1, 0), (7, 15), (8, 23), (20, 999)]])
    rows = spark_rows(query_log.audit_anomalies(log))
    assert rows == [("volume_spike", dt.datetime(2024, 3, 17), "u", None, 1, 23, 7.5)]


def plain_versions(observed: list[tuple]) -> list[tuple]:
    best = {}
    for product, price, seen in observed:
        if product is not None:
            known = best.get((product, seen))
            best[product, seen] = price if known is None else known if price is None else max(price, known)
    history = defaultdict(list)
    for (product, seen), price in sorted(best.items()):
        if not history[product] or history[product][-1][0] != price:
            history[product].append((price, seen))
    return [(product, price, seen, versions[i + 1][1] if i + 1 < len(versions) else None)
            for product, versions in history.items() for i, (price, seen) in enumerate(versions)]


def test_price_history_and_sales_match_a_plain_search(spark):
    draw = random.Random(2)
    observed = [(draw.choice([1, 1, 1, 2, 3, None]), draw.choice([None, 1.0, 2.5, 9.99]), NOON + dt.timedelta(hours=draw.randrange(90)))
                for _ in range(300)]
    versions = prices.price_versions(spark.createDataFrame(observed, "product_id long, price double, seen_at timestamp_ntz"))
    expected = plain_versions(observed)
    assert_same_rows(spark_rows(versions), expected)

    sales = [(str(i), draw.choice([1, 1, 1, 1, 2, 4, None]), draw.choice([None, 1, 3]), draw.choice([None, 1.005, 2.5]), 1.0,
              draw.choice([None, NOON - dt.timedelta(days=9), *[NOON + dt.timedelta(minutes=draw.randrange(9000))] * 5]), "c")
             for i in range(500)]
    fact = spark.createDataFrame(sales, "sales_id string, product_id long, qty long, unit_price double, total_amt double, "
                                        "transaction_date timestamp_ntz, cust_id string")
    result = []
    for sale, product, qty, unit, _, when, _ in sales + sales[:20]:
        price, since = next(((p, a) for who, p, a, b in expected
                             if who == product and when and a <= when and (b is None or when < b)), (None, None))
        over = None
        if None not in (qty, unit, price):
            over = float((qty * (Decimal(str(unit)) - Decimal(str(price)))).quantize(Decimal("0.01"), ROUND_HALF_UP))
        result.append((sale, product, when, qty, unit, price, since, over))
    assert_same_rows(spark_rows(prices.sales_at_valid_price(fact.union(fact.where("int(sales_id) < 20")), versions)), result)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_history_covers_dimension_files_and_pages(spark, scale):
    folder = data_dir(scale)
    observed = [(r.product_id, r.price, r.updated_at or r.created_at) for r in read_table(spark, folder, "dim_products").collect()]
    landed = {r.file_name: r.landed_at for r in read_table(spark, folder, "landed_files").collect()}
    if len(landed) == read_table(spark, folder, "landed_files").count():
        observed += [(r.id, r.price, landed[r.file_name]) for r in jobs.load_products_csv(spark, folder).collect()]
        outcomes = {r.endpoint: r.attempts for r in jobs.rest_fetch_retry(spark, folder).collect()}
        first = {}
        for r in read_table(spark, folder, "api_responses").orderBy("response_id").collect():
            first.setdefault((r.endpoint, r.attempt), r.requested_at)
        observed += [(r.id, r.price, first[r.endpoint, outcomes[r.endpoint]]) for r in jobs.ingest_products_api(spark, folder).collect()]
        assert_same_rows(spark_rows(jobs.product_price_history(spark, folder)), plain_versions(observed))
    sales = spark_rows(jobs.sales_at_valid_price(spark, folder))
    assert len(sales) == read_table(spark, folder, "fact_sales").count()


def plain_merge(dim: list[tuple], records: list) -> list[tuple]:
    rows = [list(row) for row in dim]
    for r in records:
        mine = [row for row in rows if r.id is not None and row[0] == r.id]
        for row in mine:
            row[2], row[5], row[6], row[8] = r.price, r.rating_rate, r.rating_count, r.landed_at
        if not mine:
            rows.append([r.id, r.title, r.price, r.category, r.description, r.rating_rate, r.rating_count, r.landed_at, None])
    return [tuple(row) for row in rows]


@pytest.mark.parametrize("files_per_batch, stops", [(1, 0), (3, 2), (100, 0)])
def test_product_stream_equals_merging_one_by_one(spark, files_per_batch, stops):
    folder = data_dir("odd")
    dim = read_table(spark, folder, "dim_products")
    files = read_table(spark, folder, "landed_files").where("file_name like 'products%'").orderBy(
        "landed_at", "file_name", "file_id").limit(7).collect()
    # Landed again under another name, so that later records meet products inserted by earlier ones.
    files += [(100 + i, f"products_raw_again{i}.csv", dt.datetime(2031, 1, 1 + i), f.content) for i, f in enumerate(files[:3])]
    incoming = tempfile.mkdtemp(prefix="catalogue-")
    store = Warehouse.for_run(spark, "test-product-stream")
    store.publish("core", "dim_products", dim)
    checkpoint = f"{store.root}/_checkpoints/products"
    for i, row in enumerate(files):
        scratch = tempfile.mkdtemp(prefix="land-")
        spark.createDataFrame([row], LANDED_FILES).coalesce(1).write.parquet(scratch + "/out")
        part = next(f for f in os.listdir(scratch + "/out") if f.endswith(".parquet"))
        os.replace(f"{scratch}/out/{part}", f"{incoming}/f{i:03d}.parquet")
        os.utime(f"{incoming}/f{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        if stops and i % 4 == stops:
            run_product_files(store, table_stream(spark, incoming, LANDED_FILES, files_per_batch), checkpoint)
    result = run_product_files(store, table_stream(spark, incoming, LANDED_FILES, files_per_batch), checkpoint)

    every = spark.createDataFrame(files, LANDED_FILES)
    records = landed_csv.product_records(landed_csv.landed_records(every))
    good = records.where("reason is null").orderBy("landed_at", "file_name", "file_id", "line_no").collect()
    assert_same_rows(spark_rows(result), spark_rows(spark.createDataFrame(plain_merge(dim.collect(), good), DIM_PRODUCTS)))
    rejected = store.table("staging", loads.QUARANTINE_TABLE)
    assert rejected.count() == records.where("reason is not null").count()


def test_a_replayed_product_batch_changes_nothing(spark):
    folder = data_dir("sf0.001")
    store = Warehouse.for_run(spark, "test-product-replay")
    store.adopt("core", "dim_products", f"{folder}/dim_products.parquet", DIM_PRODUCTS)
    files = read_table(spark, folder, "landed_files")
    merge_batch(store, files, "stream.0")
    once = spark_rows(store.table("core", "dim_products"))
    merge_batch(store, files, "stream.0")
    assert_same_rows(spark_rows(store.table("core", "dim_products")), once)
    merge_batch(store, files, "stream.1")
    assert store.version_label("core", "dim_products") == "stream.1"
    assert store.table("core", "dim_products").where(F.col("product_id").isNotNull()).count() == sum(r[0] is not None for r in once)


def test_empty_tables_give_no_rows(spark):
    folder = data_dir("sf0.001")
    fact, dim = (read_table(spark, folder, name).limit(0) for name in ("fact_sales", "dim_products"))
    log = read_table(spark, folder, "query_history").limit(0)
    for result in (rollups.sales_rollup(fact, dim), rollups.units_rolling_quarter(fact, dim), customers.customer_dimension(fact, dim),
                   query_log.query_sessions(log), query_log.warehouse_credit_burn(log), query_log.audit_anomalies(log)):
        assert result.collect() == []
