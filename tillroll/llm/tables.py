"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_run_dir

#: Spark's setting for the rows that it sends to a Python worker at once, and what suits whole documents.
BATCH_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Send documents to Python in smaller batches, unless the session sets their size itself.

    An executor holds each running task's batch several times over outside its heap,
    and Spark's default of 10,000 rows is meant for short ones.
    """
    if BATCH_ROWS[0] not in spark.conf.getAll:
        spark.conf.set(*BATCH_ROWS)


def broadcast(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """Send a model of bounded size to all executors; call the result there to get it.

    The model's class travels with it, so executors need not have it installed.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(sent.value)


def keep(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a result once to the shared folder, a folder for each value of ``by``, and read it back.

    Later steps then read files instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
