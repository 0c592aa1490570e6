"""Load checks: table row counts and the star-join sample.

Each check returns its outcome as a row instead of only logging it, and a
check that cannot run reports a failure without stopping the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.plans import reports

log = logging.getLogger(__name__)

RECORD_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

LOAD_CHECK_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def _count(name: str, load: Callable[[], DataFrame]) -> int | None:
    try:
        return load().count()
    except Exception as exc:
        log.error("record count of %s failed: %s", name, exc)
        return None


def validate_record_count(
    spark: SparkSession, names: Iterable[str], load: Callable[[str], DataFrame]
) -> DataFrame:
    """One row per table name: all rows counted, passed when above zero.

    ``load(name)`` returns the table; a table that cannot be read gives a null
    count and ``passed`` false.
    """
    rows = []
    for name in names:
        n = _count(name, lambda name=name: load(name))
        passed = n is not None and n > 0
        if passed:
            log.info("%s holds %d rows", name, n)
        else:
            log.warning("record count check of %s failed", name)
        rows.append((name, n, passed))
    return spark.createDataFrame(rows, RECORD_COUNT_SCHEMA)


def validate_load(spark: SparkSession, load: Callable[[str], DataFrame]) -> DataFrame:
    """Staging row counts and the star-join sample, one outcome row per check."""
    rows = []
    for name in ("stg_products_raw", "stg_sales_raw"):
        n = _count(name, lambda name=name: load(name))
        rows.append(("record_count", name, n, n is not None and n > 0))
    try:
        sample = reports.validate_star_schema(load("fact_sales"), load("dim_products")).collect()
        log.info("star-schema sample: %d rows", len(sample))
        for row in sample:
            log.info("  %s", row)
        rows.append(("star_schema", "fact_sales", len(sample), True))
    except Exception as exc:
        log.error("star-schema check failed: %s", exc)
        rows.append(("star_schema", "fact_sales", None, False))
    return spark.createDataFrame(rows, LOAD_CHECK_SCHEMA)


# DuckDB reference SQL for the checks over the stored tables.
VALIDATE_RECORD_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, COUNT(*) > 0 AS passed FROM {name}"
    for name in ("stg_products_raw", "stg_sales_raw", "dim_products", "fact_sales", "api_responses",
                 "landed_files", "query_history")
)

VALIDATE_LOAD_SQL = f"""
SELECT 'record_count' AS check_name, 'stg_products_raw' AS table_name, COUNT(*) AS row_count,
       COUNT(*) > 0 AS passed FROM stg_products_raw
UNION ALL
SELECT 'record_count', 'stg_sales_raw', COUNT(*), COUNT(*) > 0 FROM stg_sales_raw
UNION ALL
SELECT 'star_schema', 'fact_sales', COUNT(*), true FROM ({reports.VALIDATE_STAR_SCHEMA_SQL}) s
"""
