"""Session settings and shared folders.

Jobs that write (table versions, checkpoints, streaming state) need a folder
that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the helpers here read it from the session and only
fill it in when it is unset (local runs and tests).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings that suit the workload at any scale: adaptive execution re-plans
# joins and partition counts from real sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (de-duplication keys, running totals) kept in RocksDB
    # off the JVM heap, so it can grow past executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tillroll"
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` and ``shuffle_partitions`` are set only when given, so values
    from ``spark-submit`` or the cluster's defaults are kept otherwise.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (the folder a cluster names for all
    executors); without it a cluster session is refused. In local runs a folder under
    the session's warehouse directory is registered as the checkpoint folder,
    so that later ``DataFrame.checkpoint()`` calls use the same place.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_dir = warehouse.rstrip("/") + "/_tillroll_shared"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tillroll-runs/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def utc_now() -> _dt.datetime:
    """The current UTC wall-clock time in whole seconds, without zone."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
