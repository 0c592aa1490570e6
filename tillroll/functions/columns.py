"""Column-name helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its upper-case name, keeping order and values."""
    return df.toDF(*[c.upper() for c in df.columns])
