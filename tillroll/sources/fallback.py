"""Running a report live, with a stored CSV snapshot when the live query cannot run.

Spark raises analysis errors when a plan is built but read errors only when it
runs, so the live result is materialized inside the ``try`` with a reliable
checkpoint (in the session's shared checkpoint folder). On failure, or with no
live source at all, the snapshot is read by column name (case-insensitive) and
gets the same filter and the same columns as the live query. Without a
snapshot the result is empty, with the report's schema.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import shared_dir
from tillroll.sources.csv_files import READ_OPTIONS, latest_version

log = logging.getLogger(__name__)


def read_snapshot(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame | None:
    """The newest snapshot under ``target``, columns matched by name and cast to ``schema``."""
    version = latest_version(spark, target)
    if version is None:
        return None
    raw = spark.read.options(**{**READ_OPTIONS, "mode": "PERMISSIVE"}).csv(version)
    by_name = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        log.error("snapshot %s lacks columns %s", version, missing)
        return None
    return raw.select(*[F.col(by_name[f.name.lower()]).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def query_with_fallback(
    spark: SparkSession,
    live: Callable[[], DataFrame] | None,
    snapshot: str,
    schema: T.StructType,
    where: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run ``where(live())``; if that cannot run, ``where`` over the snapshot.

    ``live`` is None when there is no connection to the live tables.
    """
    if live is not None:
        try:
            shared_dir(spark)
            result = where(live()).select(*schema.fieldNames())
            return result.checkpoint(eager=True)
        except Exception as exc:
            log.warning("live query failed, using the snapshot: %s", str(exc).splitlines()[0])
    stored = read_snapshot(spark, snapshot, schema)
    if stored is None:
        log.error("no snapshot at %s; returning no rows", snapshot)
        return spark.createDataFrame([], schema)
    return where(stored).select(*schema.fieldNames())
