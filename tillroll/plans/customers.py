"""Publishing the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.customers import customer_dimension
from tillroll.operators.dedupe import distinct_rows
from tillroll.plans.warehouse import Warehouse


def publish_customers(store: Warehouse) -> DataFrame:
    """Publish ``core.dim_customers``, derived from the fact with sales of reruns counted once."""
    with store.scratch() as keep:
        sales = keep("distinct-sales", distinct_rows(store.table("core", "fact_sales")))
        return store.publish("core", "dim_customers", customer_dimension(sales, store.table("core", "dim_products")))
