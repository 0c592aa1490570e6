"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Classifiers are fitted to at most this many labelled documents, chosen by hash.
MOST_LABELLED = 20_000


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """``(text, label)`` of at most ``most`` labelled ids; the bounded list of ids is broadcast.

    Rows without id or label are left out; an id labelled more than once counts
    with its largest label.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
