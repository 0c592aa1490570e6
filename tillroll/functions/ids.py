"""Text identifiers: of generated sales and customers, and of whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sequential_id(row: Column, first_id: int) -> Column:
    """Decimal text of ``first_id - 1 + row`` for 1-based ``row``."""
    return (F.lit(first_id - 1).cast("bigint") + row).cast("string")


def customer_id(number: Column) -> Column:
    """A customer number: '10' followed by ``number`` (four digits, 1000 to 9999)."""
    return F.concat(F.lit("10"), number.cast("string"))


def row_key(df: DataFrame) -> Column:
    """A fixed-size key identifying a whole row, to the microsecond and in any session time zone."""
    exact = [F.unix_micros(name).alias(name) if kind == "timestamp" else F.col(name) for name, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)
