"""Monthly unit totals kept current while sales rows stream in.

A streaming aggregation by calendar month with no watermark: a late sale in
an old month still updates that month, and the state holds one row per month.
Each micro-batch emits the months it changed (update mode), and the sink
upserts them into ``analytics.monthly_units``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import month_start
from tillroll.plans.warehouse import Warehouse
from tillroll.streaming.common import run_available, upsert

RESULT_TABLE = "monthly_units"


def monthly_units_query(sales: DataFrame) -> DataFrame:
    """The streaming aggregation: units per calendar month of the sale time."""
    return sales.groupBy(month_start(F.col("transaction_date")).alias("sales_month")).agg(
        F.sum("qty").alias("total_units")
    )


def start_monthly_units(
    store: Warehouse, sales: DataFrame, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start keeping ``analytics.monthly_units`` current; returns the running query.

    ``sales`` is a streaming DataFrame of fact rows; ``trigger`` takes the
    keyword of ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "1 minute"}``), by default all available data once.
    Starting again with the same ``checkpoint`` continues from the last
    committed batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(store, "analytics", RESULT_TABLE, batch, ["sales_month"])

    return (
        monthly_units_query(sales)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_monthly_units(store: Warehouse, sales: DataFrame, checkpoint: str) -> DataFrame:
    """Process every sale available now; return the current monthly totals."""
    run_available(start_monthly_units(store, sales, checkpoint))
    return store.table("analytics", RESULT_TABLE)
