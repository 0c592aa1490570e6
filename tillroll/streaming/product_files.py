"""The product dimension kept current while catalogue files land.

Each micro-batch merges the records of the newly landed product files in landing order
and publishes a new version of the dimension. The version's name says which batch it
holds. A batch that is replayed after a stop finds its own name there and is skipped, so
no record is merged twice, and a stop before the new version leaves the old one in place.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.merge import merge_landed_products
from tillroll.plans.loads import quarantine
from tillroll.plans.warehouse import Warehouse
from tillroll.sources import landed_csv
from tillroll.streaming.common import run_available


def merge_batch(store: Warehouse, files: DataFrame, label: str) -> None:
    """Merge one batch of landed files into ``core.dim_products``, unless ``label`` says that it is merged."""
    if store.version_label("core", "dim_products") == label:
        return
    product_files = files.filter(F.col("file_name").startswith(landed_csv.PRODUCT_FILE_PREFIX))
    with store.scratch() as keep:
        checked = keep("stream-products", landed_csv.product_records(landed_csv.landed_records(product_files)))
        quarantine(store, checked.filter(F.col("reason").isNotNull()))
        good = checked.filter(F.col("reason").isNull())
        if not good.isEmpty():
            store.publish("core", "dim_products", merge_landed_products(good, store.table("core", "dim_products")), label)


def start_product_files(
    store: Warehouse, files: DataFrame, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start merging landed product files as they arrive; returns the running query.

    ``files`` is a streaming DataFrame of the landing catalogue, whose files arrive in
    landing order; the store must hold ``core.dim_products``. ``trigger`` takes the
    keyword of ``DataStreamWriter.trigger``, by default all available files once.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(store, batch, f"{stream}.{batch_id}")

    return (
        files.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_product_files(store: Warehouse, files: DataFrame, checkpoint: str) -> DataFrame:
    """Merge every product file available now; return the dimension."""
    run_available(start_product_files(store, files, checkpoint))
    return store.table("core", "dim_products")
