"""Streams fed in several arriving files, stopped and restarted, equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, rows_of, spark_rows
from tillroll.plans import loads
from tillroll.plans.reports import MONTHLY_TOTALS_SQL, QUERY_AUDIT_UNORDERED_SQL
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import FACT_SALES, LANDED_FILES, QUERY_HISTORY
from tillroll.sources.tables import read_table
from tillroll.streaming.common import table_stream
from tillroll.streaming.monthly_units import run_monthly_units
from tillroll.streaming.query_audit import run_query_audit
from tillroll.streaming.sales_files import run_sales_files


def _land(df, folder: str, name: str) -> None:
    """Write ``df`` as one new Parquet file in the stream's input folder."""
    scratch = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.mode("append").parquet(scratch + "/out")
    part = [f for f in os.listdir(scratch + "/out") if f.endswith(".parquet")][0]
    os.replace(f"{scratch}/out/{part}", f"{folder}/{name}.parquet")


def test_monthly_units_stream_resumes_without_loss_or_double_count(spark):
    folder = data_dir("odd")
    fact = read_table(spark, folder, "fact_sales")
    incoming = tempfile.mkdtemp(prefix="fact-stream-")
    store = Warehouse.for_run(spark, "test-stream-monthly")
    checkpoint = f"{store.root}/_checkpoints/monthly"
    # Rows arrive in three batches split by hash, so old months keep changing after newer ones.
    bucket = F.pmod(F.xxhash64("sales_id", "transaction_date", "qty"), F.lit(3))
    _land(fact.filter(bucket == 0), incoming, "b0")
    run_monthly_units(store, table_stream(spark, incoming, FACT_SALES, 1), checkpoint)
    _land(fact.filter(bucket == 1), incoming, "b1")
    _land(fact.filter(bucket == 2), incoming, "b2")
    result = run_monthly_units(store, table_stream(spark, incoming, FACT_SALES, 1), checkpoint)
    assert_same_rows(spark_rows(result), rows_of(duck(folder, MONTHLY_TOTALS_SQL)))


def test_query_audit_stream_counts_repeats_across_batches_once(spark):
    folder = data_dir("sf0.001")
    log_rows = read_table(spark, folder, "query_history")
    incoming = tempfile.mkdtemp(prefix="log-stream-")
    store = Warehouse.for_run(spark, "test-stream-audit")
    checkpoint = f"{store.root}/_checkpoints/audit"
    _land(log_rows, incoming, "export1")
    run_query_audit(store, table_stream(spark, incoming, QUERY_HISTORY, 1), checkpoint)
    # An overlapping export repeats every row in a later batch.
    _land(log_rows, incoming, "export2")
    result = run_query_audit(store, table_stream(spark, incoming, QUERY_HISTORY, 1), checkpoint)
    assert_same_rows(spark_rows(result), rows_of(duck(folder, QUERY_AUDIT_UNORDERED_SQL)))


def test_sales_files_stream_equals_batch_load(spark):
    folder = data_dir("sf0.01")
    files = read_table(spark, folder, "landed_files").orderBy("landed_at", "file_name").collect()
    incoming = tempfile.mkdtemp(prefix="landing-stream-")
    store = Warehouse.for_run(spark, "test-stream-sales")
    store.publish("core", "fact_sales", read_table(spark, folder, "fact_sales"))
    checkpoint = f"{store.root}/_checkpoints/sales"
    for i, row in enumerate(files):
        _land(spark.createDataFrame([row], LANDED_FILES), incoming, f"f{i:03d}")
        streamed = run_sales_files(store, table_stream(spark, incoming, LANDED_FILES, 1), checkpoint)
    # Running again with nothing new appends nothing.
    streamed = run_sales_files(store, table_stream(spark, incoming, LANDED_FILES, 1), checkpoint)

    batch_store = Warehouse.for_run(spark, "test-batch-sales")
    batch_store.publish("core", "fact_sales", read_table(spark, folder, "fact_sales"))
    expected = loads.load_sales_files(batch_store, read_table(spark, folder, "landed_files"))
    assert_same_rows(spark_rows(streamed), spark_rows(expected))


def test_a_replayed_sales_batch_changes_nothing(spark):
    from tillroll.plans.loads import QUARANTINE_TABLE
    from tillroll.streaming.sales_files import APPENDED_TABLE, load_batch

    folder = data_dir("sf0.01")
    store = Warehouse.for_run(spark, "test-stream-replay")
    store.publish("core", "fact_sales", read_table(spark, folder, "fact_sales"))
    batch = read_table(spark, folder, "landed_files")
    load_batch(store, batch)
    counts = [store.table(layer, t).count() for layer, t in
              (("core", "fact_sales"), ("staging", QUARANTINE_TABLE), ("staging", APPENDED_TABLE))]
    load_batch(store, batch)
    again = [store.table(layer, t).count() for layer, t in
             (("core", "fact_sales"), ("staging", QUARANTINE_TABLE), ("staging", APPENDED_TABLE))]
    assert counts == again and counts[2] > 0
    # Intermediate results of finished batches are gone.
    assert not os.listdir(f"{store.root.removeprefix('file:')}/_scratch")


def test_a_batch_replayed_after_a_partial_write_completes_once(spark):
    from tillroll.streaming.sales_files import APPENDED_TABLE, load_batch

    folder = data_dir("sf0.01")
    store = Warehouse.for_run(spark, "test-stream-partial")
    store.publish("core", "fact_sales", read_table(spark, folder, "fact_sales"))
    batch = read_table(spark, folder, "landed_files")
    load_batch(store, batch)
    full = spark_rows(store.table("staging", APPENDED_TABLE))
    fact_rows = store.table("core", "fact_sales").count()

    # A second store where the batch stopped after the log write but before the fact append.
    partial = Warehouse.for_run(spark, "test-stream-partial-2")
    partial.publish("core", "fact_sales", read_table(spark, folder, "fact_sales"))
    partial.publish("staging", APPENDED_TABLE, store.table("staging", APPENDED_TABLE))
    load_batch(partial, batch)
    assert_same_rows(spark_rows(partial.table("staging", APPENDED_TABLE)), full)
    assert partial.table("core", "fact_sales").count() == fact_rows


def test_a_continuously_running_stream_picks_up_new_files(spark):
    from tillroll.streaming.monthly_units import RESULT_TABLE, start_monthly_units

    folder = data_dir("sf0.001")
    fact = read_table(spark, folder, "fact_sales")
    incoming = tempfile.mkdtemp(prefix="fact-continuous-")
    store = Warehouse.for_run(spark, "test-stream-continuous")
    half = F.pmod(F.xxhash64("sales_id", "qty"), F.lit(2))
    _land(fact.filter(half == 0), incoming, "first")
    query = start_monthly_units(store, table_stream(spark, incoming, FACT_SALES), f"{store.root}/_ck",
                                {"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _land(fact.filter(half == 1), incoming, "second")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(spark_rows(store.table("analytics", RESULT_TABLE)), rows_of(duck(folder, MONTHLY_TOTALS_SQL)))
