"""The product upsert: shaping staged products and merging them into the dimension.

Type-1 semantics on three attributes: a staged product whose id is already in
the dimension overwrites the dimension's price and rating (nulls included) and
stamps ``updated_at``; a new id is inserted with ``created_at``; nothing is
deleted. Parquet tables cannot be updated in place, so the merge produces the
whole new dimension, which the table store publishes as a new version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ratings import parse_rating
from tillroll.functions.times import wall_clock_literal
from tillroll.operators.joins import merge_match_join

DIM_COLUMNS = [
    "product_id", "title", "price", "category", "description",
    "rating_score", "rating_count", "created_at", "updated_at",
]
SOURCE_COLUMNS = ["product_id", "title", "price", "category", "description", "rating_score", "rating_count"]
UPDATED_COLUMNS = ["price", "rating_score", "rating_count"]


def project_rename(staged: DataFrame) -> DataFrame:
    """Staged products in dimension shape: ``id`` renamed, image dropped, rating flattened."""
    rating = parse_rating(F.col("rating"))
    return staged.select(
        F.col("id").alias("product_id"),
        "title",
        "price",
        "category",
        "description",
        rating.getField("rate").alias("rating_score"),
        rating.getField("count").alias("rating_count"),
    )


def _ts(value: _dt.datetime | str) -> Column:
    return wall_clock_literal(value)


def checked_unique_key(df: DataFrame, key: str, columns: list[str], what: str) -> DataFrame:
    """One row per non-null ``key``; fails the job if two different rows share a key.

    Exact repeats collapse first, so a key that is left with more than one row
    has different ones. The key column itself is computed through the check,
    so the check cannot be pruned away from any plan that uses the result.
    """
    rows = df.filter(F.col(key).isNotNull()).select(key, *columns).distinct()
    counted = rows.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    checked_key = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.concat(F.lit(f"{what}: different rows share the key "), F.col(key).cast("string"))),
    ).otherwise(F.col(key))
    return counted.select(checked_key.cast(df.schema[key].dataType).alias(key), *columns)


def merge_source(staged: DataFrame) -> DataFrame:
    """The rows to merge: staged products in dimension shape, exact repeats once.

    Fails (raising from the executors) when two different rows share a non-null id.
    """
    source = project_rename(staged).distinct()
    attrs = [c for c in SOURCE_COLUMNS if c != "product_id"]
    keyed = checked_unique_key(source, "product_id", attrs, "product staging")
    return keyed.unionByName(source.filter(F.col("product_id").isNull()))


def merge_into(source: DataFrame, dim: DataFrame, run_time: _dt.datetime | str) -> DataFrame:
    """The whole new dimension after upserting ``source``, the result of ``merge_source``, at ``run_time``.

    Repeated target keys stay repeated; every source row with a null id is inserted.
    """
    now = _ts(run_time)
    changes = source.select("product_id", F.struct(*UPDATED_COLUMNS, now.alias("updated_at")).alias("_new"))
    # A left join keeps every target row, also those without an id, and lets adaptive
    # execution split a hot target key. New keys are found by probing the target with
    # the staged keys, the small side, so the dimension is not shuffled for it.
    updated = dim.join(changes, "product_id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
        if c in (*UPDATED_COLUMNS, "updated_at") else c for c in DIM_COLUMNS])
    held = dim.select("product_id").join(source.select("product_id"), "product_id", "left_semi").distinct()
    inserted = source.join(held, "product_id", "left_anti").select(
        *SOURCE_COLUMNS, now.alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    return updated.unionByName(inserted)


def merge_products(staged: DataFrame, dim: DataFrame, run_time: _dt.datetime | str) -> DataFrame:
    """The whole new dimension after upserting ``staged`` at ``run_time`` (see the two steps above)."""
    return merge_into(merge_source(staged), dim, run_time)


def merge_landed_products(records: DataFrame, dim: DataFrame) -> DataFrame:
    """The whole dimension after merging landed product ``records`` one after another.

    Records are taken by landing time, file name, file id and line. One whose id is in the
    dimension sets price and rating of all rows with that id, nulls included, and
    ``updated_at``; any other is inserted and then updated by later ones. So only the first
    and the last record of each id matter, and both are found map-side.
    """
    order = F.struct("landed_at", "file_name", "file_id", "line_no")
    rating = [F.col("rating_rate").alias("rating_score"), F.col("rating_count")]
    row = F.struct(F.col("id").alias("product_id"), "title", "price", "category", "description", *rating,
                   F.col("landed_at").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    changes = records.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("product_id")).agg(
        F.min_by(row, order).alias("_first"),
        F.max_by(F.struct("price", *rating, F.col("landed_at").alias("updated_at")), order).alias("_last"),
        F.count(F.lit(1)).alias("_records"))

    def updated(rows: DataFrame, changed: Column) -> DataFrame:
        return rows.select(*[
            F.when(changed, F.col("_last")[c]).otherwise(F.col(c)).alias(c) if c in (*UPDATED_COLUMNS, "updated_at") else c
            for c in DIM_COLUMNS])

    held = dim.select("product_id").join(changes.select("product_id"), "product_id", "left_semi").distinct()
    new = changes.join(held, "product_id", "left_anti").select("_first.*", "_last", "_records")
    keyless = records.filter(F.col("id").isNull()).select(row.alias("_row")).select("_row.*")
    return (updated(dim.join(changes, "product_id", "left"), F.col("_last").isNotNull())
            .unionByName(updated(new, F.col("_records") > 1)).unionByName(keyless))


def audit_timestamps(staged: DataFrame, dim: DataFrame, run_time: _dt.datetime | str) -> DataFrame:
    """``created_at`` and ``updated_at`` after the merge, per row of the match join.

    ``matched`` keeps the target's ``created_at`` and gets ``updated_at`` =
    run time; ``insert`` gets the run time and a null ``updated_at``; ``keep``
    keeps both target values.
    """
    now = _ts(run_time)
    pairs = merge_match_join(staged, dim, ["created_at", "updated_at"])
    branch = F.col("branch")
    return pairs.select(
        "product_id",
        "branch",
        F.when(branch == "insert", now).otherwise(F.col("created_at")).alias("created_at"),
        F.when(branch == "matched", now)
        .when(branch == "insert", F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
    )
