"""Corpus jobs: each takes ``(spark, tables folder)`` and covers its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    collocations, decontaminate, language, licenses, line_dedup, maxent, mixing, quality_rank, quality_rules, simhash,
    toxicity, url_filter,
)
from tillroll.llm.tables import read_table

#: Sites and folders that are allowed or blocked: host, beginning of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts by its id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is in benchmark passages, and from which items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and symbol counts of each document, and whether the rules keep it."""
    return quality_rules.rule_verdicts(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with target weights per source."""
    return mixing.mix(read_table(spark, folder, "documents")).select("doc_id", "_mix.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter is held out from learning."""
    docs = read_table(spark, folder, "documents")
    learned = language.learn_languages(docs.where(~in_fold(4, 2)))
    return language.predict_language(docs, learned).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a third of the labels is held out from learning."""
    docs = read_table(spark, folder, "documents")
    ranking = quality_rank.learn_ranking(docs, read_table(spark, folder, "labels").where(~in_fold(3, 1)))
    scored = docs.select("doc_id", quality_rank.quality_score(docs, ranking).alias("score"))
    return scored.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document; a tenth is held out from learning."""
    docs = read_table(spark, folder, "documents")
    scored = maxent.score_texts(docs, docs.where(~in_fold(10, 0)))
    return scored.select("doc_id", in_fold(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
                     for h, p, v in URL_RULES])
    return url_filter.judge_urls(read_table(spark, folder, "pages"), spark.range(1).select(F.inline(rows)))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxicity grade of each document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return toxicity.toxicity(docs, toxicity.learn_severity(docs, read_table(spark, folder, "labels")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines in all and dropped ones, and a digest of what is left."""
    rest = line_dedup.drop_shared_lines(read_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
