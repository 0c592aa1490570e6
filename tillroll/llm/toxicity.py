"""Toxicity severity by cumulative-link ordinal regression on words.

The features are words, and stems of words for their inflected forms, that
labelled toxic documents hold far more often than others. One set of weights serves all ordered thresholds between grades, so a
document's probabilities of exceeding each grade never cross. The result is the
expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import MOST_LABELLED, labelled_documents
from tillroll.llm.tables import broadcast, keep
from tillroll.llm.text import ALPHANUMERIC, Block, blocks, by_block, mix

GRADES = 4
#: The words that set toxic documents apart most clearly; the model has a weight for each.
MOST_WORDS = 4096
LEAST_DOCUMENTS = 3
#: The first bytes of a longer word are its stem.
STEM_BYTES = 4
#: How many standard errors a word's log-odds must lie above zero.
LEAST_EVIDENCE = 4.0
STEPS = 1500
PENALTY = 1e-5


def _distinct_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct word and stem of each text."""
    words = block.words(ALPHANUMERIC)
    longer = words.ends - words.starts > STEM_BYTES
    stems = ~block.hashes(words, lower=True, most=STEM_BYTES)[longer]
    hashes = np.concatenate([block.hashes(words, lower=True), stems])
    owners = np.concatenate([words.owners(), words.owners()[longer]])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    fresh = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[:len(hashes)])
    return owners[fresh], hashes[fresh], np.diff(np.append(fresh, len(hashes)))


@dataclass
class Severity:
    """Sorted word hashes with a weight each, and ascending thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def matches(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, word number and weight of occurrence of the known words in each text."""
        if not len(self.words):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        owners, hashes, counts = _distinct_words(block)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return owners[known], at[known], np.log1p(counts[known])

    def predict(self, block: Block) -> list[np.ndarray]:
        owners, at, values = self.matches(block)
        total = np.bincount(owners, self.weights[at] * values, minlength=len(block))
        above = 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -60, 60)))
        return [above.sum(axis=1), above[:, 0]]


def _telling_words(sample: DataFrame) -> np.ndarray:
    """Hashes of words whose log-odds of being in a toxic document are clearly above zero."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, begin = batch.column("label").to_numpy() > 0, 0
            for block in blocks(batch.column("text")):
                owners, hashes, _ = _distinct_words(block)
                words, place = np.unique(hashes, return_inverse=True)
                bad = np.bincount(place, toxic[begin + owners], minlength=len(words))
                every = np.bincount(place, minlength=len(words))
                begin += len(block)
                yield pa.RecordBatch.from_pydict({
                    "word": words.view(np.int64), "bad": bad.astype(np.int64), "good": (every - bad).astype(np.int64)})

    totals = sample.agg(F.coalesce(F.sum(F.when(F.col("label") > 0, 1)), F.lit(0)).alias("bad"), F.count("*").alias("n")).first()
    odds = F.log((F.col("bad") + 0.5) / (totals.bad + 1)) - F.log((F.col("good") + 0.5) / (totals.n - totals.bad + 1))
    error = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    words = (sample.mapInArrow(count, "word long, bad long, good long").groupBy("word")
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where(F.col("bad") >= LEAST_DOCUMENTS).withColumn("evidence", odds / error)
             .where(F.col("evidence") >= F.least(F.lit(LEAST_EVIDENCE), F.sqrt(F.lit(float(totals.bad))) / 2))
             .orderBy(F.desc("evidence"), "word").limit(MOST_WORDS))
    return np.sort(words.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def learn_severity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Severity:
    """Fit to at most ``most`` documents labelled by ``labels(doc_id, toxic)``.

    Labels above 1 are grades already. Where toxic documents are only marked 1,
    the grade also says how many telling words they hold, in thirds.
    """
    sample = keep(labelled_documents(docs, labels, "toxic", most), "labelled")
    blank = Severity(_telling_words(sample), np.empty(0), np.empty(0))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for block in blocks(batch.column("text")):
                owners, at, values = blank.matches(block)
                cuts = np.searchsorted(owners, np.arange(len(block) + 1))
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column("label").slice(begin, len(block)),
                    "at": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(at, pa.int32())),
                    "value": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.float64()))})
                begin += len(block)

    rows = sample.mapInArrow(match, "label double, at array<int>, value array<double>").toArrow()
    labels_, lists = rows["label"].to_numpy(), rows["at"].to_pylist()
    lengths = np.array([len(x) for x in lists], np.int64)
    at = np.array([x for row in lists for x in row], np.int64)
    values = np.array([x for row in rows["value"].to_pylist() for x in row], float)
    owners = np.repeat(np.arange(len(lists)), lengths)
    return _fit(blank.words, owners, at, values, _grades(labels_, np.bincount(owners, values, minlength=len(lists))))


def _grades(labels: np.ndarray, hits: np.ndarray) -> np.ndarray:
    if not (labels > 0).any() or labels.max() > 1:
        return np.clip(np.round(labels), 0, GRADES - 1)
    cuts = np.quantile(hits[labels > 0], [1 / 3, 2 / 3])
    return np.where(labels > 0, 1 + (hits > cuts[0]) + (hits > cuts[1]), 0)


def _fit(words: np.ndarray, owners: np.ndarray, at: np.ndarray, values: np.ndarray, grades: np.ndarray) -> Severity:
    """Gradient ascent on the likelihood of the grades; steps adapt to each parameter."""
    weights, gaps = np.zeros(len(words)), np.array([3.0, *[0.0] * (GRADES - 2)])
    seen = np.zeros(len(words) + len(gaps))
    for _ in range(STEPS if len(grades) else 0):
        # Thresholds are a first value plus positive gaps, so they stay in order.
        thresholds = np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))
        total = np.bincount(owners, weights[at] * values, minlength=len(grades))
        above = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -60, 60)))
        edges = np.column_stack([np.ones(len(grades)), above, np.zeros(len(grades))])
        rows, grade = np.arange(len(grades)), grades.astype(int)
        chance = np.maximum(edges[rows, grade] - edges[rows, grade + 1], 1e-12)
        bends = edges * (1 - edges)
        up, down = bends[rows, grade] / chance, bends[rows, grade + 1] / chance
        by_threshold = np.array([(down[grade == k].sum() - up[grade == k + 1].sum()) for k in range(GRADES - 1)])
        tail = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.append(np.bincount(at, (up - down)[owners] * values, minlength=len(words)) / len(grades)
                          - PENALTY * weights, tail * np.append(1, np.exp(gaps[1:])) / len(grades))
        seen = 0.9 * seen + 0.1 * slope ** 2
        step = 0.05 * slope / (np.sqrt(seen) + 1e-6)
        weights, gaps = weights + step[:len(words)], gaps + step[len(words):]
    return Severity(words, weights, np.cumsum(np.append(gaps[0], np.exp(gaps[1:]))))


def toxicity(docs: DataFrame, severity: Severity) -> DataFrame:
    """``(doc_id, severity, toxic_probability, toxic)`` for every row of ``docs(doc_id, text)``.

    ``severity`` is the expected grade from 0 to ``GRADES - 1``; ``toxic`` says
    whether any grade above 0 is likelier than not. Null or empty texts have no
    words, and score as any text without telling words.
    """
    model = broadcast(docs.sparkSession, severity)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = model().predict
        for texts in batches:
            yield by_block(texts, predict, ["severity", "chance"])

    scored = docs.select("doc_id", F.arrow_udf(compute, "struct<severity:double,chance:double>")("text").alias("s"))
    return scored.select("doc_id", "s.severity", F.col("s.chance").alias("toxic_probability"),
                         (F.col("s.chance") >= 0.5).alias("toxic"))
