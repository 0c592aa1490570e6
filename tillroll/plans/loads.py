"""Loading landed files into staging, and staging into the fact table.

Each load parses its files once and writes the checked records to a scratch
folder of the table store; everything after (staging rows, quarantine, the
rows returned) reads that one materialized result, so a retry or a second
action never re-parses or re-evaluates against a table that has since changed.
Folders that no returned rows read are removed when the load is done.
Appends go through Spark's commit protocol, so a failing load appends nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.dedupe import distinct_rows, not_yet_held, staged_sales_as_fact, unique_staged_sales
from tillroll.operators.joins import FACT_COLUMNS
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import QUARANTINE, STG_PRODUCTS_RAW, STG_SALES_RAW
from tillroll.sources import landed_csv

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "load_rejects"

PRODUCT_LOAD_COLUMNS = [
    "file_name", "line_no", "id", "title", "price", "description", "category", "image", "rating_rate", "rating_count",
]
SALES_COPY_COLUMNS = [
    "file_name", "line_no", "sales_id", "product_id", "qty", "unit_price", "total_amt", "transaction_date", "cust_id",
]

_COLUMN_TYPES = {
    "file_name": T.StringType(), "line_no": T.LongType(), "id": T.LongType(), "title": T.StringType(),
    "price": T.DoubleType(), "description": T.StringType(), "category": T.StringType(),
    "image": T.StringType(), "rating_rate": T.DoubleType(), "rating_count": T.LongType(),
    "sales_id": T.StringType(), "product_id": T.LongType(), "qty": T.LongType(),
    "unit_price": T.DoubleType(), "total_amt": T.DoubleType(), "transaction_date": T.StringType(),
    "cust_id": T.StringType(),
}


def _materialize(store: Warehouse, label: str, df: DataFrame) -> DataFrame:
    path = store.scratch_dir(label)
    df.write.parquet(path)
    return store.spark.read.parquet(path)


def _ensure_table(store: Warehouse, layer: str, table: str, schema) -> None:
    if not store.exists(layer, table):
        store.create_or_replace_table(layer, table, schema)


def quarantine(store: Warehouse, rejected: DataFrame) -> None:
    """Add rejected records (file, line, raw text, reason) to the quarantine table.

    Records already held (same landed file and line) are skipped, so loading
    the same files again, or replaying a stream batch, quarantines nothing
    twice. A file landed again under an old name is a file of its own.
    """
    _ensure_table(store, "staging", QUARANTINE_TABLE, QUARANTINE)
    batch = rejected.select(*QUARANTINE.fieldNames())
    new = not_yet_held(batch, store.table("staging", QUARANTINE_TABLE), ["file_id", "line_no"])
    with store.scratch() as keep:
        store.append("staging", QUARANTINE_TABLE, keep("quarantine", new))


def _files_named(files: DataFrame, file_name: str) -> DataFrame | None:
    chosen = files.filter(F.col("file_name") == F.lit(file_name))
    if chosen.isEmpty():
        log.error("landed file %s does not exist; nothing loaded", file_name)
        return None
    return chosen


# -- products ------------------------------------------------------------------

def load_product_files(store: Warehouse, files: DataFrame) -> DataFrame:
    """Load every landed product file into product staging by position.

    Good records are appended to ``staging.stg_products_raw``; bad records go
    to the quarantine table. Returns the good records with their file and
    first line, the rating split into rate and count.
    """
    return _load_products(store, files.filter(F.col("file_name").startswith(landed_csv.PRODUCT_FILE_PREFIX)))


def _load_products(store: Warehouse, product_files: DataFrame) -> DataFrame:
    checked = _materialize(
        store, "product-records", landed_csv.product_records(landed_csv.landed_records(product_files))
    )
    good = checked.filter(F.col("reason").isNull())
    _ensure_table(store, "staging", "stg_products_raw", STG_PRODUCTS_RAW)
    store.append("staging", "stg_products_raw", good.select(*STG_PRODUCTS_RAW.fieldNames()))
    quarantine(store, checked.filter(F.col("reason").isNotNull()))
    return good.select(*PRODUCT_LOAD_COLUMNS)


def copy_into_products(store: Warehouse, files: DataFrame, file_name: str) -> DataFrame:
    """Load one landed product file by exact name, whatever it is; a missing file is logged and skipped."""
    chosen = _files_named(files, file_name)
    if chosen is None:
        return store.spark.createDataFrame([], _empty_schema(PRODUCT_LOAD_COLUMNS))
    return _load_products(store, chosen)


# -- sales ---------------------------------------------------------------------

def _sales_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").startswith(landed_csv.SALES_FILE_PREFIX))


def _checked_sales(store: Warehouse, sales_files: DataFrame, strict: bool = True) -> DataFrame:
    checked = landed_csv.sales_records(landed_csv.landed_records(sales_files), strict)
    return _materialize(store, "sales-records", checked)


def copy_into_sales(store: Warehouse, files: DataFrame, file_name: str) -> DataFrame:
    """Append one landed sales file to sales staging by position, date kept as text.

    The header's ``sale_date`` binds to ``transaction_date`` by position. The
    copy checks the field count and the numbers only; sales id and sale time
    stay unchecked text until the fact load. A missing file is logged and
    gives no rows.
    """
    chosen = _files_named(files, file_name)
    if chosen is None:
        return store.spark.createDataFrame([], _empty_schema(SALES_COPY_COLUMNS))
    checked = _checked_sales(store, chosen, strict=False)
    good = checked.filter(F.col("reason").isNull())
    _ensure_table(store, "staging", "stg_sales_raw", STG_SALES_RAW)
    store.append("staging", "stg_sales_raw", good.select(*STG_SALES_RAW.fieldNames()))
    quarantine(store, checked.filter(F.col("reason").isNotNull()))
    return good.select(*SALES_COPY_COLUMNS)


def earliest_per_sales_id(good: DataFrame) -> DataFrame:
    """One good record per sales id: the earliest landed file, then file name, then line.

    ``min_by`` is a partial aggregate, so a sales id repeated across many
    files is reduced map-side before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in ["product_id", "qty", "unit_price", "total_amt", "transaction_ts", "cust_id"]])
    order = F.struct("landed_at", "file_name", "line_no")
    picked = good.groupBy("sales_id").agg(F.min_by(row, order).alias("_row"))
    return picked.select(
        "sales_id",
        *[F.col("_row").getField(c).alias(c) for c in ["product_id", "qty", "unit_price", "total_amt"]],
        F.col("_row").getField("transaction_ts").alias("transaction_date"),
        F.col("_row").getField("cust_id").alias("cust_id"),
    )


def load_sales_files(store: Warehouse, files: DataFrame) -> DataFrame:
    """Load landed sales files: staging, quarantine, and the fact append.

    Sales staging is reset to the good records; bad records are quarantined;
    the sales ids the fact does not hold yet are appended to it, one row each,
    taken from the earliest file and line. Returns the appended rows. A rerun
    appends nothing, because every returned id is then in the fact.
    """
    checked = _checked_sales(store, _sales_files(files))
    good = checked.filter(F.col("reason").isNull())
    store.publish("staging", "stg_sales_raw", good.select(*STG_SALES_RAW.fieldNames()))
    quarantine(store, checked.filter(F.col("reason").isNotNull()))
    with store.scratch() as keep:
        candidates = keep("sales-candidates", earliest_per_sales_id(good).select(*FACT_COLUMNS))
        new = not_yet_held(candidates, store.table("core", "fact_sales"), "sales_id")
        appended = _materialize(store, "sales-to-append", new)
    store.append("core", "fact_sales", appended)
    return appended


def reject_bad_records(store: Warehouse, files: DataFrame) -> DataFrame:
    """Quarantine every landed product or sales record that cannot load; return them."""
    rejected = _materialize(store, "rejected", landed_csv.rejected_records(landed_csv.landed_records(files)))
    quarantine(store, rejected)
    return rejected.drop("file_id")


# -- staging to fact -----------------------------------------------------------

def fact_append(store: Warehouse) -> DataFrame:
    """Append every staged sale to the fact, date text cast, without de-duplication.

    A non-null date that is not a real 'YYYY-MM-DD HH:MM:SS' time fails the
    write, and a failed write commits nothing. Returns the fact table afterwards.
    """
    store.append("core", "fact_sales", staged_sales_as_fact(store.table("staging", "stg_sales_raw")))
    return store.table("core", "fact_sales")


def fact_append_idempotent(store: Warehouse) -> DataFrame:
    """Append the staged sales the fact does not hold yet; return the appended rows.

    A rerun right after appends nothing.
    """
    with store.scratch() as keep:
        unique = keep("staged-unique", unique_staged_sales(store.table("staging", "stg_sales_raw")))
        new = not_yet_held(unique, store.table("core", "fact_sales"), "sales_id")
        batch = _materialize(store, "fact-append", new)
    store.append("core", "fact_sales", batch)
    return batch


def dedupe_fact(store: Warehouse) -> DataFrame:
    """Publish the fact without exact repeated rows as its new version."""
    return store.publish("core", "fact_sales", distinct_rows(store.table("core", "fact_sales")))


def _empty_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _COLUMN_TYPES[c]) for c in columns])


# -- DuckDB reference SQL over the stored tables -------------------------------

_STAGED_AS_FACT = """
SELECT sales_id, product_id, qty, unit_price, total_amt,
       CAST(transaction_date AS TIMESTAMP) AS transaction_date, cust_id
FROM stg_sales_raw
"""

FACT_APPEND_SQL = f"SELECT * FROM fact_sales UNION ALL {_STAGED_AS_FACT}"

FACT_APPEND_IDEMPOTENT_SQL = f"""
SELECT DISTINCT * FROM ({_STAGED_AS_FACT}) s
WHERE s.sales_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sales_id = s.sales_id)
"""

DEDUPE_FACT_SALES_SQL = "SELECT DISTINCT * FROM fact_sales"
