"""Mines phrases whose words occur together more often than apart.

Words and pairs of words are first counted by hash, which is cheap and never too low.
Phrases are then counted by their text, but only where all pairs in them are frequent. The
frequent phrases form one stream of counts. It is merge-joined with itself three times: in
prefix order to find how often the first part of each phrase occurs, in suffix order for
the last part, and in phrase order for the most frequent longer phrase around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast, keep
from tillroll.llm.text import Block, blocks, mix

#: Bytes that end a piece of text; no phrase goes across them.
PIECE_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
#: Bytes of words: all but those and blanks.
WORD_BYTES = ~(PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09]))
LONGEST = 3
LEAST = 10
#: A phrase is dropped if a longer one around it has at least this share of its count, in percent.
ABSORBED_PERCENT = 50
TOP = 2000
#: Texts are counted in blocks of this size before their counts are shuffled.
COUNT_BYTES = 2 << 20
#: The filter of frequent hashes has 16 bits for each, but no more than 2**28 (32 MB).
#: A fuller filter lets more rare phrases pass to the exact count.
FILTER_BITS = (20, 28)


class Phrases:
    """The words of a block of texts and the phrases that they form."""

    def __init__(self, block: Block, langs: pa.Array | None = None):
        inside = WORD_BYTES[block.data]
        self.block, self.spans, self.langs = block, block.runs(inside), langs
        self.owners = self.spans.owners()
        self.words = block.strings(self.spans, inside)
        ends = np.append(0, np.cumsum(PIECE_ENDS[block.data]))
        starts = self.spans.starts
        #: Whether each word and the next one stand in one piece.
        self.joined = (self.owners[1:] == self.owners[:-1]) & (ends[starts[1:]] == ends[self.spans.ends[:-1]])

    def places(self, length: int) -> np.ndarray:
        """Where phrases of ``length`` words begin."""
        whole = np.ones(max(len(self.spans) - max(length, 1) + 1, 0), bool)
        for step in range(length - 1):
            whole &= self.joined[step:step + len(whole)]
        return np.flatnonzero(whole)

    def hashes(self, length: int) -> np.ndarray:
        """A hash of every run of ``length`` words, also across pieces."""
        words = self.block.hashes(self.spans, lower=True)
        value = np.zeros(max(len(words) - length + 1, 0), np.uint64)
        for step in range(length):
            value = mix(value + words[step:step + len(value)])
        return value

    def hash_counts(self) -> pa.RecordBatch:
        """``(hash, n)`` of the block's words and pairs of words."""
        hashes, n = np.unique(np.append(self.hashes(1), self.hashes(2)[self.places(2)]), return_counts=True)
        return pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "n": n})

    def counts(self, longest: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``(lang, length, phrase, n)`` of phrases that can be frequent; length 0 stands for all words of a language."""
        if not len(self.spans):
            return
        encoded, langs = self.words.dictionary_encode(), self.langs.dictionary_encode()
        names = encoded.indices.to_numpy().astype(np.int64)
        lang = langs.indices.to_numpy().astype(np.int64)[self.owners]
        # Numbers are made unique word by word, so that two phrases never share one.
        number, sizes = lang, len(encoded.dictionary)
        alone, paired = passes(frequent, self.hashes(1)), passes(frequent, self.hashes(2))
        for length in range(longest + 1):
            at = self.places(length)
            if length:
                if (int(number.max()) + 1) * sizes >= 1 << 63:
                    number = np.unique(number, return_inverse=True)[1]
                number = number[:len(names) - length + 1] * sizes + names[length - 1:]
                if not len(number):
                    return
                at = at[alone[at]]
                for step in range(length - 1):
                    at = at[paired[at + step]]
            _, first, n = np.unique(number[at], return_index=True, return_counts=True)
            first = at[first]
            phrase = pa.array([""] * len(n), pa.large_string())
            if length:
                phrase = pc.binary_join_element_wise(
                    *[encoded.dictionary.take(pa.array(names[first + step])) for step in range(length)],
                    pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_pydict({
                "lang": langs.dictionary.take(pa.array(lang[first])).cast(pa.string()),
                "length": pa.array(np.full(len(n), length), pa.int32()), "phrase": phrase.cast(pa.string()), "n": n})


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is marked in a filter."""
    at = hashes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_hashes(docs: DataFrame, least: int) -> np.ndarray:
    """Bits that mark the hashes of words and pairs found at least ``least`` times in ``docs(text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), COUNT_BYTES):
                yield Phrases(block).hash_counts()

    counted = docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = keep(counted.where(F.col("n") >= least).select("hash"), "frequent-hashes")
    smallest, largest = FILTER_BITS
    size = min(largest, max(smallest, (16 * frequent.count()).bit_length()))
    at = F.shiftrightunsigned("hash", 64 - size)
    marked = frequent.groupBy(F.shiftright(at, 6).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    filled = np.zeros(1 << size - 6, "<u8")
    filled[marked["slot"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return filled.view(np.uint8)


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, length, phrase, n)`` of phrases found at least ``least`` times in ``docs(lang, text)``.

    Length 0 stands for all words of a language, however few.
    """
    sent = broadcast(docs.sparkSession, frequent_hashes(docs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sent()
        for batch in batches:
            done = 0
            for block in blocks(batch.column("text"), COUNT_BYTES):
                yield from Phrases(block, batch.column("lang")[done:done + len(block)]).counts(longest, bits)
                done += len(block)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        count, "lang string, length int, phrase string, n long")
    counted = rows.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("length") == 0))


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact beyond 64 bits."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST,
                 absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP) -> DataFrame:
    """The best phrases of each language of ``docs(lang, text)``.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``: the phrase's count, the
    counts of its two parts at the cut that scores lowest, the words of the
    language in all, and ``floor(1000000 * a * a / (l * r))``. Phrases have two to
    ``longest`` words and occur ``least`` times or more. One that stands inside a
    longer phrase with ``absorbed_percent`` of its count or more is left out.
    Ties go to the more frequent phrase, then to the first in byte order.

    A null ``lang`` counts as ``und``, null texts as empty; repeated rows count
    each time and other columns are ignored.
    """
    stream = keep(count_phrases(docs, longest, least), "phrases")
    words, size = F.split("phrase", " "), F.col("length")
    phrases = stream.where("length >= 2").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"))
    parts = stream.where("length >= 1")
    prefixes = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    suffixes = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    cuts = cuts.join(prefixes.hint("merge"), ["lang", "left"]).join(suffixes.hint("merge"), ["lang", "right"])
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest)

    # All shorter phrases inside each phrase, with the count of the most frequent one around them.
    inner = phrases.where("length >= 3").select("lang", "a", "words", "length", F.explode(
        F.sequence(F.lit(2), size - 1)).alias("of")).select("lang", "a", "words", "of", F.explode(
            F.sequence(F.lit(1), size - F.col("of") + 1)).alias("at"))
    around = inner.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("of")), " ").alias("phrase")).agg(
        F.max("a").alias("around"))
    alone = scored.join(around.hint("merge"), ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < absorbed_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = stream.where("length = 0").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
