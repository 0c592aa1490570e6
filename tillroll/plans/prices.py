"""The price history of products, gathered from everywhere a price was seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import utc_wall_clock
from tillroll.operators.prices import price_versions
from tillroll.plans.warehouse import Warehouse
from tillroll.sources import api, landed_csv


def observed_prices(dim: DataFrame, files: DataFrame, responses: DataFrame) -> DataFrame:
    """``(product_id, price, seen_at)`` of the dimension, landed product files and fetched pages.

    A dimension row was seen when it was last updated or else created, a landed record
    when its file landed, and a fetched one when its page was requested.
    """
    current = dim.select("product_id", "price", F.coalesce("updated_at", "created_at").alias("seen_at"))
    product_files = files.where(F.col("file_name").startswith(landed_csv.PRODUCT_FILE_PREFIX))
    records = landed_csv.product_records(landed_csv.landed_records(product_files)).where(F.col("reason").isNull())
    landed = records.select(F.col("id").alias("product_id"), "price", F.col("landed_at").alias("seen_at"))
    requested = responses.select("response_id", utc_wall_clock(F.col("requested_at")).alias("seen_at"))
    fetched = api.fetched_products(responses, api.replay_fetches(responses)).join(requested, "response_id").select(
        F.col("id").alias("product_id"), "price", "seen_at")
    return current.unionByName(landed).unionByName(fetched)


def publish_price_history(store: Warehouse, files: DataFrame, responses: DataFrame) -> DataFrame:
    """Publish ``core.product_price_history``: every price of each product with the time it was valid."""
    observed = observed_prices(store.table("core", "dim_products"), files, responses)
    return store.publish("core", "product_price_history", price_versions(observed))
