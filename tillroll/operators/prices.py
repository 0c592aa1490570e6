"""Versions of product prices over time, and the price that was valid at each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import money, round_cents


def price_versions(observed: DataFrame) -> DataFrame:
    """``(product_id, price, valid_from, valid_to)`` from ``observed(product_id, price, seen_at)``.

    A version starts at a product's first observation and wherever its price changes; it
    ends where the next one starts. Of several prices seen at one instant the highest
    counts. A null price is a price of its own. What one window sorts is a row for each
    instant at which a product was seen: at most one per load.
    """
    at_once = observed.where(F.col("product_id").isNotNull()).groupBy("product_id", "seen_at").agg(F.max("price").alias("price"))
    in_order = Window.partitionBy("product_id").orderBy("seen_at")
    before = at_once.withColumn("before", F.lag(F.struct("price")).over(in_order))
    starts = before.where(F.col("before").isNull() | ~F.col("price").eqNullSafe(F.col("before.price")))
    return starts.select("product_id", "price", F.col("seen_at").alias("valid_from"),
                         F.lead("seen_at").over(in_order).alias("valid_to"))


def sales_at_valid_price(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale with the catalogue price in force at its time, and what it charged too much.

    A product's versions are few and join as one sorted array, so each sale meets one row
    and adaptive execution can split a product with very many sales.
    """
    histories = versions.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "price"))).alias("history"))
    started = F.filter("history", lambda version: version["valid_from"] <= F.col("transaction_date"))
    priced = fact.join(histories, "product_id", "left").withColumn("valid", F.element_at(
        F.when(F.size(started) > 0, started), -1))
    charged = F.col("qty") * (money(F.col("unit_price")) - money(F.col("valid.price")))
    return priced.select("sales_id", "product_id", "transaction_date", "qty", "unit_price",
                         F.col("valid.price").alias("valid_price"), "valid.valid_from", round_cents(charged).alias("overcharge"))
