"""The batch ELT job and its named routines.

``run_transformation`` is the product upsert as a routine without arguments
that reports a status line. ``ingest_products_api`` fetches (or replays)
product pages, lands them as CSV, stages them as gzip and refills product
staging. ``run_elt`` runs every step in order against one table store and
raises when a step fails, after recording each step's outcome.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.ratings import rating_to_json
from tillroll.operators.merge import merge_into, merge_source
from tillroll.plans import checks, loads, views
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import API_RESPONSES, STG_PRODUCTS_RAW
from tillroll.session import utc_now
from tillroll.sources import api
from tillroll.sources.csv_files import read_csv_folder, write_csv_folder
from tillroll.sources.http_fetch import Transport, fetch_endpoints

log = logging.getLogger(__name__)

MERGE_SUCCESS = "Success: Products merged successfully."

STATUS_SCHEMA = T.StructType([T.StructField("status", T.StringType())])
STEP_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
OBJECT_SCHEMA = T.StructType([T.StructField("object_name", T.StringType()), T.StructField("row_count", T.LongType())])

# The table that holds the outcome of each step of the last run.
RUN_LOG_TABLE = "elt_run_log"
# What a run leaves behind: layer and name.
RESULT_OBJECTS = [
    ("staging", "stg_products_raw"), ("core", "dim_products"), ("staging", "stg_sales_raw"), ("core", "fact_sales"),
    ("analytics", views.TOP_PRODUCTS_VIEW), ("analytics", views.MONTH_OVER_MONTH_VIEW),
]


def _error_text(exc: Exception) -> str:
    text = str(exc).strip().splitlines()
    return text[0] if text else type(exc).__name__


def merge_into_dimension(store: Warehouse, run_time: _dt.datetime | None = None) -> DataFrame:
    """Upsert ``staging.stg_products_raw`` into ``core.dim_products`` and publish it.

    On failure (for example two different staged rows with one id) nothing
    is published and the exception propagates.
    """
    now = run_time or utc_now()
    with store.scratch() as keep:
        # Written once: the merge reads it several times, and staging only here.
        source = keep("merge-source", merge_source(store.table("staging", "stg_products_raw")))
        return store.publish("core", "dim_products", merge_into(source, store.table("core", "dim_products"), now))


def run_transformation(store: Warehouse, run_time: _dt.datetime | None = None) -> DataFrame:
    """The merge routine: one status row, 'Success: ...' or 'Error: <reason>'."""
    try:
        merge_into_dimension(store, run_time)
        status = MERGE_SUCCESS
        log.info("product merge published")
    except Exception as exc:
        status = f"Error: {_error_text(exc)}"
        log.error("product merge failed; the dimension is unchanged: %s", status)
    return store.spark.createDataFrame([(status,)], STATUS_SCHEMA)


def latest_record_per_id(records: DataFrame, responses: DataFrame) -> DataFrame:
    """One record per product id: the one from the most recently requested page.

    Ties go to the larger response id, then the later position. Records
    without an id are all kept. ``max_by`` is a partial aggregate, so a
    product repeated on many pages is reduced map-side.
    """
    sent = responses.select("response_id", "requested_at")
    dated = records.join(sent, "response_id", "left")
    order = F.struct("requested_at", "response_id", "position")
    keyed = dated.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*records.columns), order).alias("_r")
    ).select("_r.*")
    return keyed.unionByName(records.filter(F.col("id").isNull()))


def ingest_products_api(store: Warehouse, responses: DataFrame, one_record_per_id: bool = False) -> DataFrame:
    """Replay the API attempts, land the products as CSV, stage them as gzip, refill staging.

    Endpoint outcomes go to ``staging.api_fetch_log``. Records of endpoints
    that succeeded are written as one header-CSV data set (rating as JSON
    text), copied into the gzip stage, and loaded into a freshly reset
    ``staging.stg_products_raw``. Nothing is written when there are no
    records. Returns one row per record with its endpoint and position.

    A product can appear on several pages with different values, which the
    merge refuses. With ``one_record_per_id`` only the record from the most
    recently requested page is landed and staged for each product id.
    """
    outcomes = store.publish("staging", "api_fetch_log", api.replay_fetches(responses))
    for row in outcomes.groupBy("outcome").count().collect():
        log.info("endpoints with outcome %s: %d", row["outcome"], row["count"])
    fetched = api.fetched_products(responses, outcomes)
    if one_record_per_id:
        fetched = latest_record_per_id(fetched, responses)
    records = store.publish("staging", "api_products", fetched)
    csv_rows = records.select(
        "id", "title", "price", "description", "category", "image", rating_to_json(F.col("rating")).alias("rating")
    )
    landing = f"{store.root}/landing/products_raw.csv"
    stage = f"{store.root}/stage/api_landing_zone/products_raw.csv.gz"
    store.create_or_replace_table("staging", "stg_products_raw", STG_PRODUCTS_RAW)
    if write_csv_folder(csv_rows, landing) is not None:
        landed = read_csv_folder(store.spark, landing, STG_PRODUCTS_RAW)
        write_csv_folder(landed, stage, compression="gzip")
        store.append("staging", "stg_products_raw", read_csv_folder(store.spark, stage, STG_PRODUCTS_RAW))
    return records.select(
        "endpoint", "position", "id", "title", "price", "description", "category", "image",
        F.col("rating").getField("rate").alias("rating_rate"),
        F.col("rating").getField("count").alias("rating_count"),
    )


def ingest_products_live(
    store: Warehouse,
    endpoints: DataFrame,
    base_url: str,
    transport: Transport | None = None,
    sleep: Callable[[float], None] = time.sleep,
    one_record_per_id: bool = False,
) -> DataFrame:
    """Fetch product pages on the executors, then ingest them like recorded attempts.

    The attempts are written once to ``staging.api_attempts`` before anything
    reads them, so no later action repeats an HTTP call.
    """
    attempts = fetch_endpoints(endpoints, base_url, transport, sleep).withColumn(
        "response_id", F.monotonically_increasing_id()
    )
    recorded = store.publish("staging", "api_attempts", attempts.select(*API_RESPONSES.fieldNames()))
    return ingest_products_api(store, recorded, one_record_per_id)


def run_elt(
    store: Warehouse,
    responses: DataFrame,
    landed_files: DataFrame,
    run_time: _dt.datetime | None = None,
    strict: bool = True,
    one_record_per_id: bool = True,
) -> DataFrame:
    """Fetch, stage and merge products, load sales, append to the fact, publish views, check.

    The store must already hold ``core.dim_products`` and ``core.fact_sales``.
    Returns one row per table and view with the rows it then holds. The outcome of
    each step and load check goes to ``staging.elt_run_log``. A failed merge leaves the
    dimension as it was and the later steps still run; with ``strict`` the run
    then raises, after every step's outcome has been logged.
    ``one_record_per_id`` stages only the latest fetched record of each
    product (see ``ingest_products_api``), so pages that disagree about a
    product do not stop the merge.
    """
    steps: list[tuple[str, str, int | None]] = []

    def record(step: str, status: str, rows: int | None) -> None:
        log.info("step %s: %s (%s rows)", step, status, rows)
        steps.append((step, status, rows))

    products = ingest_products_api(store, responses, one_record_per_id)
    record("fetch and stage products", "ok", products.count())
    status = run_transformation(store, run_time).first()["status"]
    record("merge products", status, store.table("core", "dim_products").count())
    appended = loads.load_sales_files(store, landed_files)
    record("load sales and append to fact", "ok", appended.count())
    counts = {r["view_name"]: r["row_count"] for r in views.create_reporting_views(store).collect()}
    record("publish views", "ok", sum(counts.values()))
    outcome = checks.validate_load(store.spark, lambda name: store.table(_layer_of(name), name))
    checked = outcome.collect()
    for row in checked:
        record(f"check {row['check_name']} of {row['table_name']}", "ok" if row["passed"] else "failed", row["row_count"])
    store.publish("staging", RUN_LOG_TABLE, store.spark.createDataFrame(steps, STEP_SCHEMA))
    if strict and (not status.startswith("Success") or not all(row["passed"] for row in checked)):
        raise RuntimeError(f"the ELT run failed: {steps}")
    return store.spark.createDataFrame(
        [(name, store.table(layer, name).count()) for layer, name in RESULT_OBJECTS], OBJECT_SCHEMA)


def _layer_of(table: str) -> str:
    return "staging" if table.startswith("stg_") else "core"
