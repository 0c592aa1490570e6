"""Reading the stored tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files).
Reads use the declared schema, so a column that drifts in type fails loudly
instead of changing a report, and Catalyst can prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLE_SCHEMAS

TABLE_NAMES = tuple(TABLE_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; known tables get their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class TableSet:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
