"""Removing repeated rows and selecting the sales a fact table does not hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import parse_timestamp_text
from tillroll.operators.joins import FACT_COLUMNS
from tillroll.operators.merge import checked_unique_key


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, nulls equal to nulls.

    Copies are combined map-side before the shuffle, so a row repeated many
    times costs one row of shuffle per task.
    """
    return df.distinct()


def staged_sales_as_fact(staged: DataFrame) -> DataFrame:
    """Staged sales in fact shape: the date text becomes a timestamp without zone.

    Any non-null date that is not exactly 'YYYY-MM-DD HH:MM:SS' naming a real
    time fails the job.
    """
    return staged.select(
        "sales_id", "product_id", "qty", "unit_price", "total_amt",
        parse_timestamp_text(F.col("transaction_date"), "sale time").alias("transaction_date"),
        "cust_id",
    )


def keys_held(table: DataFrame, candidates: DataFrame, key: str | list[str]) -> DataFrame:
    """The distinct ``key`` values of ``candidates`` that ``table`` already holds.

    Spark chooses the join by the size of the candidates' keys: few are
    broadcast, and the table streams past them without a shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    probe = candidates.select(*keys).dropna().distinct()
    return table.select(*keys).join(probe, keys, "left_semi").distinct()


def not_yet_held(candidates: DataFrame, table: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``candidates`` whose ``key`` ``table`` does not hold yet."""
    keys = [key] if isinstance(key, str) else list(key)
    return candidates.join(keys_held(table, candidates, keys), keys, "left_anti")


def unique_staged_sales(staged: DataFrame) -> DataFrame:
    """Staged sales in fact shape, one row per non-null sales id.

    Exact repeated staged rows count once; staged rows that share a sales id
    but differ fail the job. Rows with a null sales id are left out.
    """
    converted = staged_sales_as_fact(staged.filter(F.col("sales_id").isNotNull()))
    attrs = [c for c in FACT_COLUMNS if c != "sales_id"]
    return checked_unique_key(converted, "sales_id", attrs, "sales staging").select(*FACT_COLUMNS)
