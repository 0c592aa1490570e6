"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting makes one small table of languages by n-gram buckets, whose size does
not depend on the corpus; its log-probabilities are broadcast and each batch of
texts is scored with array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast
from tillroll.llm.text import LOWER, Block, blocks, by_block

BUCKETS = 1 << 16
UNKNOWN = "und"
_LETTERS = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)) | (np.arange(256) >= 128)
#: A-Z lower-cased, other bytes that are not part of a letter as spaces.
_FOLDED = np.where(_LETTERS[LOWER], LOWER, 0x20).astype(np.uint32)


def _buckets(block: Block) -> np.ndarray:
    """For each byte, the bucket of the three folded bytes that end there."""
    codes = _FOLDED[block.data]
    value = codes.copy()
    value[1:] |= codes[:-1] << np.uint32(8)
    value[2:] |= codes[:-2] << np.uint32(16)
    begins = block.offsets[:-1][np.diff(block.offsets) > 0]
    value[begins] = codes[begins] | np.uint32(0x202000)
    second = begins[begins + 1 < len(codes)] + 1
    value[second] = value[second] & np.uint32(0xFFFF) | np.uint32(0x200000)
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(16)


class Languages:
    """Log-probabilities of each bucket in each language."""

    def __init__(self, counts: pa.Table):
        self.names = sorted(set(counts["lang"].to_pylist()))
        place = {name: i for i, name in enumerate(self.names)}
        table = np.full((len(self.names), BUCKETS), 0.5)
        rows = np.array([place[x] for x in counts["lang"].to_pylist()], np.int64)
        table[rows, counts["bucket"].to_numpy()] += counts["n"].to_numpy()
        self.log = np.log(table / table.sum(axis=1, keepdims=True)) if self.names else table

    def predict(self, block: Block) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        filled = np.flatnonzero(np.diff(block.offsets) > 0)
        lettered = block.sums(_LETTERS[LOWER[block.data]] & (block.data < 128)) > 0
        for text in filled[~lettered[filled]]:
            content = block.data[block.offsets[text]:block.offsets[text + 1]].tobytes().decode("utf-8", "replace")
            lettered[text] = any(c.isalpha() for c in content)
        if not self.names:
            return [UNKNOWN] * len(block), np.zeros(len(block))
        totals = np.zeros((len(block), len(self.names)))
        if len(filled):
            buckets = _buckets(block)
            for column, log in enumerate(self.log):
                totals[filled, column] = np.add.reduceat(log[buckets], block.offsets[filled])
        best = totals.argmax(axis=1)
        chance = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return ([self.names[i] if known else UNKNOWN for i, known in zip(best, lettered)],
                np.where(lettered, chance, 0.0))


def learn_languages(docs: DataFrame) -> Languages:
    """Count the n-grams of every text of ``docs(text, lang)`` whose ``lang`` is not null.

    Each task sends one count per language and bucket. The driver gets at most
    ``BUCKETS`` numbers per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_numpy(zero_copy_only=False)
            begin = 0
            for block in blocks(batch.column("text")):
                own = names[begin:begin + len(block)]
                begin += len(block)
                buckets, lengths = _buckets(block), np.diff(block.offsets)
                for name in set(own):
                    chosen = buckets[np.repeat(own == name, lengths)]
                    totals[name] = totals.get(name, 0) + np.bincount(chosen, minlength=BUCKETS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * len(seen), pa.string()), "bucket": pa.array(seen, pa.int32()),
                "n": pa.array(total[seen], pa.int64())})

    counts = docs.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
    return Languages(counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())


def predict_language(docs: DataFrame, languages: Languages) -> DataFrame:
    """``(doc_id, lang_pred, score)``: score is the language's probability among the learned ones.

    Only the text counts. A null text or one without a letter is ``und`` with score 0;
    so is every text if nothing was learned. Ties go to the first language by name.
    """
    model = broadcast(docs.sparkSession, languages)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = model().predict
        for texts in batches:
            yield by_block(texts, predict, ["lang_pred", "score"])

    guess = F.arrow_udf(compute, "struct<lang_pred:string,score:double>")("text")
    return docs.select("doc_id", guess.alias("guess")).select("doc_id", "guess.lang_pred", "guess.score")
