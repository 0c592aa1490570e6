"""Prepares a training corpus: filter, de-duplicate, decontaminate, mix.

Each stage takes the documents that the one before it kept. Its result is written
to the shared folder and read again, so a failure repeats one stage at most.
Every stage reads whole texts in Python, so the session is set to send them in
smaller batches if it does not say how large they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontaminate, mixing, quality_rank, quality_rules, simhash
from tillroll.llm.tables import keep, limit_batches, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def reads_texts(stage: Stage) -> Stage:
    """Have a stage send its documents to Python in batches that suit them."""
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        limit_batches(spark)
        return stage(spark, docs, folder)

    return limited


@reads_texts
def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    ranking = quality_rank.learn_ranking(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_rank.quality_score(docs, ranking) >= 0.5)


@reads_texts
def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the repetition, length and perplexity rules."""
    return quality_rules.drop_rejected(docs)


@reads_texts
def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


@reads_texts
def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


@reads_texts
def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row for each time that the mix of sources takes a document."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("quality rules", apply_rules),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminated),
    ("source mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
