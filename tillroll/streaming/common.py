"""Shared pieces of the streams: file sources and an upsert sink for aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.warehouse import Warehouse


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of new Parquet files of a table.

    ``path`` is a folder of part files (each new file is new rows) or a single
    Parquet file, which is then read as the one file of its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def upsert(store: Warehouse, layer: str, table: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` in ``table`` by ``updates`` and publish a new version.

    Keys compare null-safely, so a null key is one group. Applying the same
    updates twice gives the same table, which makes a replayed batch harmless.
    ``updates`` is read twice, so it is cached while the new version is
    written; a micro-batch's stateful plan then runs once.
    """
    updates = updates.persist()
    try:
        if not store.exists(layer, table):
            store.publish(layer, table, updates)
            return
        current = store.table(layer, table)
        condition = None
        for key in keys:
            clause = current[key].eqNullSafe(updates[key])
            condition = clause if condition is None else condition & clause
        kept = current.join(updates, condition, "left_anti")
        store.publish(layer, table, kept.unionByName(updates.select(*current.columns)))
    finally:
        updates.unpersist()


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

