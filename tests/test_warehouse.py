"""The layered table store: versions, adoption without writes, resets."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from conftest import assert_same_rows, spark_rows
from tillroll.plans.warehouse import Warehouse

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def _listing(folder: str) -> dict[str, int]:
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs}


def test_appending_to_an_adopted_table_never_writes_its_folder(spark):
    outside = tempfile.mkdtemp(prefix="adopted-")
    spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA).write.parquet(f"{outside}/t")
    before = _listing(outside)
    store = Warehouse.for_run(spark, "test-adopt")
    store.adopt("core", "t", f"{outside}/t", SCHEMA)
    assert not store.owns("core", "t")
    store.append("core", "t", spark.createDataFrame([(3, "c")], SCHEMA))
    assert store.owns("core", "t")
    assert _listing(outside) == before
    assert_same_rows(spark_rows(store.table("core", "t")), [(1, "a"), (2, "b"), (3, "c")])


def test_publish_switches_versions_and_views_follow(spark):
    store = Warehouse.for_run(spark, "test-publish")
    store.publish("core", "t", spark.createDataFrame([(1, "a")], SCHEMA))
    first = store.location("core", "t")
    store.create_view("analytics", "v", "SELECT k, v FROM {core}.t WHERE k > 0")
    store.publish("core", "t", spark.createDataFrame([(2, "b"), (3, "c")], SCHEMA))
    assert store.location("core", "t") != first
    assert_same_rows(spark_rows(store.table("analytics", "v")), [(2, "b"), (3, "c")])
    assert os.path.isdir(first.replace("file:", "", 1)), "the old version stays on disk"


def test_reset_replaces_rows_and_schema(spark):
    store = Warehouse.for_run(spark, "test-reset")
    store.publish("staging", "t", spark.createDataFrame([(1, "a")], SCHEMA))
    other = T.StructType([T.StructField("x", T.DoubleType())])
    reset = store.create_or_replace_table("staging", "t", other)
    assert reset.count() == 0 and reset.schema == other
    store.append("staging", "t", spark.createDataFrame([(1.5,)], other))
    assert spark_rows(store.table("staging", "t")) == [(1.5,)]


def test_stores_in_one_session_do_not_share_tables(spark):
    a = Warehouse.for_run(spark, "test-iso-a")
    b = Warehouse.for_run(spark, "test-iso-b")
    a.publish("core", "t", spark.createDataFrame([(1, "a")], SCHEMA))
    assert a.exists("core", "t") and not b.exists("core", "t")


def test_intermediate_results_go_after_a_failure_too_and_others_stay(spark):
    store = Warehouse.for_run(spark, "test-scratch")
    other = store.scratch_dir("other")
    rows = spark.createDataFrame([(1, "a")], SCHEMA)
    rows.write.parquet(other)
    with pytest.raises(RuntimeError, match="stopped"):
        with store.scratch() as keep:
            assert_same_rows(spark_rows(keep("part", rows)), [(1, "a")])
            raise RuntimeError("stopped")
    assert os.listdir(os.path.dirname(other.removeprefix("file:"))) == [os.path.basename(other)]
