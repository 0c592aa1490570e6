"""The role's query audit kept current while query-log rows stream in.

Exact repeated log rows (overlapping exports) must count once even when they
arrive in different batches, so the stream drops duplicates on a key that
identifies the whole row: SHA-256 of the row's JSON text. The key is 32
bytes however long the query text is, which keeps the de-duplication state
small; two different rows sharing a key would need a SHA-256 collision. The
de-duplicated rows are then counted per (schema, type) in an update-mode
aggregation, and the sink upserts the changed groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.ids import row_key
from tillroll.functions.numbers import seconds_floor_zero
from tillroll.plans.reports import DEFAULT_ROLE
from tillroll.plans.warehouse import Warehouse
from tillroll.streaming.common import run_available, upsert

RESULT_TABLE = "query_audit_totals"


def query_audit_totals(log_rows: DataFrame, role: str = DEFAULT_ROLE) -> DataFrame:
    """Streaming count and elapsed-time sums per (schema, type) for one role."""
    mine = log_rows.filter((F.col("role_name") == F.lit(role)) & F.col("schema_name").isNotNull())
    unique = mine.withColumn("_row_key", row_key(mine)).dropDuplicates(["_row_key"])
    return unique.groupBy("schema_name", "query_type").agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.sum("total_elapsed_time").alias("elapsed_ms_sum"),
        F.count("total_elapsed_time").alias("elapsed_ms_count"),
    )


def start_query_audit(
    store: Warehouse, log_rows: DataFrame, checkpoint: str, role: str = DEFAULT_ROLE, trigger: dict | None = None
) -> StreamingQuery:
    """Start keeping ``analytics.query_audit_totals`` current; returns the running query.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, by default
    all available data once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(store, "analytics", RESULT_TABLE, batch, ["schema_name", "query_type"])

    return (
        query_audit_totals(log_rows, role)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def query_audit_report(store: Warehouse) -> DataFrame:
    """The audit as it stands in the store: count and mean seconds per (schema, type)."""
    totals = store.table("analytics", RESULT_TABLE)
    return totals.select(
        "schema_name",
        "query_type",
        "total_queries",
        seconds_floor_zero(F.col("elapsed_ms_sum") / F.col("elapsed_ms_count")).alias("average_query_run_time_sec"),
    )


def run_query_audit(store: Warehouse, log_rows: DataFrame, checkpoint: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Process every log row available now; return the audit for ``role``."""
    run_available(start_query_audit(store, log_rows, checkpoint, role))
    return query_audit_report(store)
