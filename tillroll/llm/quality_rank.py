"""Quality scores learned from preference pairs (Bradley-Terry).

Each pair is a document labelled good and one labelled bad. The weights
maximise the chance that the good one wins, a logistic function of the
difference of their features. A document is accepted if its score exceeds a
quantile of the training scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import MOST_LABELLED, labelled_documents
from tillroll.llm.tables import broadcast
from tillroll.llm.text import NOT_SPACE, Block, by_block, mix, range_sums

PAIRS = 200_000
STEPS = 30
PENALTY = 1e-3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_SENTENCE = np.isin(_BYTES, np.frombuffer(b".,;:'\"-()", np.uint8))
_MARK = NOT_SPACE & ~(_UPPER | _LOWER | _DIGIT | _SENTENCE | (_BYTES >= 0x80))


def features(block: Block) -> np.ndarray:
    """One row per text: shares of capitals, digits, sentence marks and other marks, repetition, length."""
    words = block.words(NOT_SPACE)
    owners, hashes = words.owners(), block.hashes(words, lower=True)
    solid = np.maximum(block.sums(NOT_SPACE[block.data]), 1)
    letters = np.maximum(block.sums((_UPPER | _LOWER)[block.data]), 1)
    n = np.maximum(words.counts, 1)
    same_next = np.append((hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1]), [False] * min(1, len(hashes)))
    keys = mix(hashes + owners.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    fresh = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    distinct = np.bincount(owners[order][fresh], minlength=len(block))
    return np.column_stack([
        np.sqrt(block.sums(_UPPER[block.data]) / letters),
        np.sqrt(block.sums(_MARK[block.data]) / solid),
        np.sqrt(block.sums(_SENTENCE[block.data]) / solid),
        np.sqrt(block.sums(_DIGIT[block.data]) / solid),
        np.sqrt(range_sums(same_next, words.offsets) / n),
        np.log(np.maximum(distinct, 1)) / np.log(n + 1),
        np.minimum(solid / n, 30) / 10,
        np.log1p(words.counts) / 5,
        words.counts < 10,
    ]).astype(float)


@dataclass
class Ranking:
    """Weights of the features and the score that a document has to exceed."""

    weights: np.ndarray
    threshold: float

    def score(self, block: Block) -> np.ndarray:
        """The chance that a text is preferred to one at the threshold."""
        return 1 / (1 + np.exp(np.clip(self.threshold - features(block) @ self.weights, -60, 60)))


def _fit(rows: np.ndarray, good: np.ndarray) -> Ranking:
    if good.all() or not good.any():
        return Ranking(np.zeros(rows.shape[1]), 1.0 if len(good) and not good.any() else -1.0)
    chance = np.random.default_rng(5)
    pairs = rows[chance.choice(np.flatnonzero(good), PAIRS)] - rows[chance.choice(np.flatnonzero(~good), PAIRS)]
    weights = np.zeros(rows.shape[1])
    for _ in range(STEPS):  # Newton's method on the mean logistic loss of the differences
        lost = 1 / (1 + np.exp(np.clip(pairs @ weights, -60, 60)))
        slope = PENALTY * weights - pairs.T @ lost / len(pairs)
        bend = (pairs * (lost * (1 - lost))[:, None]).T @ pairs / len(pairs) + PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    scores = rows @ weights
    cuts = np.quantile(scores, np.linspace(0, 1, 1001))
    right = np.array([((scores >= cut) == good).mean() for cut in cuts])
    best = cuts[right == right.max()]
    return Ranking(weights, float((best[0] + best[-1]) / 2))


def learn_ranking(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Ranking:
    """Fit to at most ``most`` documents that ``labels(doc_id, quality)`` marks 1 (good) or 0.

    If only one kind of label occurs, every text gets that verdict; without labels all are accepted.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = by_block(batch.column("text"), lambda block: [list(features(block))], ["row"])
            yield pa.RecordBatch.from_arrays([done.field("row"), batch.column("label")], names=["row", "label"])

    sample = labelled_documents(docs, labels, "quality", most).mapInArrow(compute, "row array<double>, label double")
    table = sample.toArrow()
    if not table.num_rows:
        return Ranking(np.zeros(len(features(Block(np.empty(0, np.uint8), np.array([0, 0])))[0])), -1.0)
    rows = np.array(table["row"].to_pylist(), float)
    order = np.lexsort(rows.T)
    return _fit(rows[order], table["label"].to_numpy()[order] >= 0.5)


def quality_score(docs: DataFrame, ranking: Ranking) -> Column:
    """A score from 0 to 1 for the text of ``docs``; 0.5 and more is accepted. Null counts as empty."""
    model = broadcast(docs.sparkSession, ranking)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranked = model()
        for texts in batches:
            yield by_block(texts, lambda block: [ranked.score(block)], ["score"]).field("score")

    return F.arrow_udf(compute, "double")("text")
