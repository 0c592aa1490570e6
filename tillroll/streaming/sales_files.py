"""Landed sales files loaded continuously as they arrive.

Each micro-batch takes the newly landed files (in landing order), parses and
checks their records like the batch load, quarantines the bad ones, and
appends to the fact the sales ids it does not hold yet, one row each from the
earliest file and line. Every write skips what its table already holds, so a
batch replayed after a stop appends nothing twice; progress is the stream's
checkpoint. Every appended row is also logged in
``staging.sales_stream_appended``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.joins import FACT_COLUMNS
from tillroll.operators.dedupe import not_yet_held
from tillroll.plans.loads import earliest_per_sales_id, quarantine
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import FACT_SALES
from tillroll.sources import landed_csv
from tillroll.streaming.common import run_available

APPENDED_TABLE = "sales_stream_appended"


def _ensure(store: Warehouse, layer: str, table: str, schema) -> None:
    if not store.exists(layer, table):
        store.create_or_replace_table(layer, table, schema)


def load_batch(store: Warehouse, files: DataFrame) -> None:
    """Load one batch of landed files into the fact and the quarantine table."""
    sales_files = files.filter(F.col("file_name").startswith(landed_csv.SALES_FILE_PREFIX))
    _ensure(store, "staging", APPENDED_TABLE, FACT_SALES)
    with store.scratch() as keep:
        checked = keep("stream-sales-records", landed_csv.sales_records(landed_csv.landed_records(sales_files)))
        quarantine(store, checked.filter(F.col("reason").isNotNull()))

        good = checked.filter(F.col("reason").isNull())
        candidates = keep("stream-sales-candidates", earliest_per_sales_id(good).select(*FACT_COLUMNS))
        new = keep("stream-sales-new", not_yet_held(candidates, store.table("core", "fact_sales"), "sales_id"))
        # The log is written before the fact, each skipping what it holds, so a
        # replay after a stop between the two writes completes both exactly once.
        unlogged = not_yet_held(new, store.table("staging", APPENDED_TABLE), "sales_id")
        store.append("staging", APPENDED_TABLE, keep("stream-sales-log", unlogged))
        store.append("core", "fact_sales", new)


def start_sales_files(
    store: Warehouse, files: DataFrame, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start loading landed sales files as they arrive; returns the running query.

    ``files`` is a streaming DataFrame of the landing catalogue; the store
    must hold ``core.fact_sales``. ``trigger`` takes the keyword of
    ``DataStreamWriter.trigger``, by default all available files once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        load_batch(store, batch)

    return (
        files.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_sales_files(store: Warehouse, files: DataFrame, checkpoint: str) -> DataFrame:
    """Process every landed file available now; return all rows the stream appended."""
    run_available(start_sales_files(store, files, checkpoint))
    _ensure(store, "staging", APPENDED_TABLE, FACT_SALES)
    return store.table("staging", APPENDED_TABLE)
