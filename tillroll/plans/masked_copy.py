"""A copy of the warehouse for development and tests that does not show who bought."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.masking import keyed_token
from tillroll.plans.views import create_reporting_views
from tillroll.plans.warehouse import Warehouse

COPIED = (("core", "dim_products"), ("staging", "stg_products_raw"), ("core", "fact_sales"), ("staging", "stg_sales_raw"))
SALES_TABLES = (("core", "fact_sales"), ("staging", "stg_sales_raw"))


def clone_masked_warehouse(store: Warehouse, name: str, secret: str) -> Warehouse:
    """Copy the products and sales of ``store`` whole into a store called ``name``, customers masked.

    Each ``cust_id`` becomes a token (see ``keyed_token``), the same in both sales tables and
    in every copy made with one secret, so joins and distinct counts stay right. Both
    reporting views are created over the copy. Copying again under the same name publishes
    new versions; the tables and views of ``store`` stay as they are.
    """
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"a copy's name has letters, digits and underscores only, not {name!r}")
    copy = Warehouse(store.spark, f"{store.root}/_copies/{name}", prefix=f"{store.prefix}{name}_")
    copy.create_layers()
    for layer, table in COPIED:
        rows = store.table(layer, table)
        if "cust_id" in rows.columns:
            rows = rows.withColumn("cust_id", keyed_token(F.col("cust_id"), secret))
        copy.publish(layer, table, rows)
    create_reporting_views(copy)
    return copy


def masked_sales(copy: Warehouse) -> DataFrame:
    """The sales of both tables of a copy, with the table that each row is from."""
    fact, staged = (copy.table(layer, table).select(
        F.lit(table).alias("table_name"), "sales_id", "product_id", "qty", "unit_price", "total_amt", "cust_id")
        for layer, table in SALES_TABLES)
    return fact.unionByName(staged)
