"""Quality rules: repetition counts and the perplexity of character n-grams.

Spark counts every run of five characters in the corpus, and from the counts finds
its chance under a modified Kneser-Ney model. Tasks hold the chances of the most
common runs. If the corpus has more, texts get those of the others by a join, so
every run counts however large the corpus is. Each language has a band of usual
perplexities, and documents outside it are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast, keep
from tillroll.llm.text import (
    FIRST_OF_CHARACTER, NOT_SPACE, SMALL_BLOCK_BYTES, Block, blocks, by_block, mix, range_sums, window_hashes,
)

ORDER = 5
#: Characters are told apart by this many bits; those of an n-gram stand side by side in one whole number.
CHARACTER_BITS = 12
KINDS = 1 << CHARACTER_BITS
#: Tasks hold about this many n-grams of each length, the most common ones. The others are joined.
HELD = 1 << 20
#: As many different n-grams are combined within a task before they are sent.
COMBINED = 1 << 20
WINDOW = 8
LEAST_WORDS = 20
#: Largest share of words in repeated windows, in percent.
MOST_REPEATED = 30
#: Bands reach this many times the middle half's width beyond it.
BAND_REACH = 3.0
#: Short texts vary more: bands are wider by this divided by the root of the word count.
SHORT_REACH = 1.0
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _kinds() -> np.ndarray:
    """White space 0, a-z 1 to 26, A-Z 27, digits 28, symbols 30, other marks 31."""
    kinds = np.full(256, 31)
    kinds[~NOT_SPACE] = 0
    kinds[ord("a"):ord("z") + 1] = np.arange(1, 27)
    kinds[ord("A"):ord("Z") + 1] = 27
    kinds[ord("0"):ord("9") + 1] = 28
    kinds[_SYMBOLS] = 30
    return kinds


_KINDS = _kinds()


def characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The kind of each character, with every one beyond ASCII by its code point, and each text's first character."""
    starts = np.flatnonzero(FIRST_OF_CHARACTER[block.data])
    kinds = _KINDS[block.data[starts]]
    wide = np.flatnonzero(block.data[starts] >= 0x80)
    code = block.data[starts[wide]].astype(np.int64)
    for step in (1, 2, 3):
        byte = block.data[np.minimum(starts[wide] + step, len(block.data) - 1)]
        more = ~FIRST_OF_CHARACTER[byte] & (code >= (0, 0xC0, 0xE0 << 6, 0xF0 << 12)[step])
        code = np.where(more, code << 6 | byte & 63, code)
    kinds[wide] = 32 + code % (KINDS - 32)
    return kinds, np.searchsorted(starts, block.offsets)


def grams(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each character, the ``ORDER`` ones that end there; a text begins after spaces."""
    value = kinds.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(kinds)
        earlier[back:] = kinds[:-back]
        for step in range(back):
            places = np.minimum(offsets[:-1] + step, offsets[1:])
            earlier[places[places < len(kinds)]] = 0
        value |= earlier << (CHARACTER_BITS * back)
    return value


def _suffix(grams: np.ndarray | Column, order: int) -> np.ndarray | Column:
    """The last ``order`` characters."""
    last = (1 << (CHARACTER_BITS * order)) - 1
    return grams.bitwiseAND(last) if isinstance(grams, Column) else grams & last


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in sorted ``values``, and whether each wanted value is there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities of the last character given those before it.

    Per length it holds n-grams, sorted, with the logarithm of their probability,
    and their contexts, sorted, with that of the weight of shorter ones. It is ``whole``
    if it holds all that occur repeatedly, which gives the chances of all others, too.
    """

    def __init__(self):
        self.orders: list[tuple[np.ndarray, ...]] = []
        self.whole = True

    def add_order(self, seen: np.ndarray, chances: np.ndarray, rest: np.ndarray) -> None:
        """Add sorted n-grams one character longer than those before; ``rest`` is the weight of shorter ones."""
        contexts, first = np.unique(seen >> CHARACTER_BITS, return_index=True)
        self.orders.append((seen, np.log(chances), contexts, np.log(rest[first])))

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each n-gram."""
        found = np.zeros(len(grams))
        left = np.arange(len(grams))
        for order in range(len(self.orders), 0, -1):
            seen, chance, contexts, rest = self.orders[order - 1]
            part = _suffix(grams[left], order)
            at, known = _find(seen, part)
            found[left[known]] += chance[at[known]]
            left, part = left[~known], part[~known]
            at, known = _find(contexts, part >> CHARACTER_BITS)
            found[left[known]] += rest[at[known]]
        found[left] -= np.log(KINDS)
        return found


class FrequentGrams:
    """Gives the chances of a model's longest n-grams at once and asks the model for others.

    Each has its place in a table by hash. Of those with the same place one is held.
    """

    def __init__(self, model: KneserNey):
        self.model = model
        seen, chance = model.orders[-1][:2]
        self.shift = np.uint64(64 - max(1, 1 + len(seen).bit_length()))
        self.seen = np.full(1 << (64 - int(self.shift)), -1)
        self.chance = np.zeros(len(self.seen))
        places = self._places(seen)
        self.seen[places], self.chance[places] = seen, chance

    def _places(self, grams: np.ndarray) -> np.ndarray:
        return ((grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def log_chances(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities, and the places of n-grams that the model cannot tell, which have 0."""
        places = self._places(grams)
        found = self.chance[places]
        others = np.flatnonzero(self.seen[places] != grams)
        if self.model.whole:
            found[others] = self.model.log_chances(grams[others])
            return found, others[:0]
        seen, chance = self.model.orders[-1][:2]
        at, known = _find(seen, grams[others])
        found[others] = 0
        found[others[known]] = chance[at[known]]
        return found, others[~known]


def _combined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal n-grams."""
    seen, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(seen)
    first = np.flatnonzero(np.append(True, np.diff(seen[order]) != 0))
    return seen[order][first], np.add.reduceat(counts[order], first)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for batch in batches:
        for block in blocks(batch.column("text")):
            if len(block.data):
                parts.append(np.unique(grams(*characters(block)), return_counts=True))
                held += len(parts[-1][0])
            if held > 2 * COMBINED:
                parts = [_combined(parts)]
                held = len(parts[0][0])
                if held > COMBINED:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, parts.pop())), ["gram", "n"])
                    held = 0
    if parts:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _combined(parts))), ["gram", "n"])


def _with_chances(counted: DataFrame, order: int, shorter: DataFrame | None, by_count: list[int]) -> DataFrame:
    """``(gram, n, chance, rest)`` for all n-grams; ``rest`` is the weight that shorter ones have after its context.

    ``by_count`` says how many n-grams were counted once, twice, three and four times.
    """
    n = np.maximum(by_count, 1)
    share = n[0] / (n[0] + 2 * n[1])
    two, more = (float(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0, k - 0.1)) for k in (2, 3))
    # One seen once may come from the very text to judge, which must not make itself likely: all of it is cut.
    cut = F.when(F.col("n") == 1, 1.0).when(F.col("n") == 2, two).otherwise(more)
    # A context is followed by at most KINDS different characters.
    context = Window.partitionBy(F.shiftright("gram", CHARACTER_BITS))
    total = F.sum("n").over(context)
    cuts = sum(F.count_if(seen).over(context) * size for seen, size in (
        (F.col("n") == 1, 1.0), (F.col("n") == 2, two), (F.col("n") > 2, more)))
    own = counted.select("gram", "n", ((F.col("n") - cut) / total).alias("own"), F.greatest(cuts / total, F.lit(1e-9)).alias("rest"))
    if shorter is None:
        below = own.withColumn("below", F.lit(1 / KINDS))
    else:
        below = own.withColumn("end", _suffix(F.col("gram"), order - 1)).join(
            shorter.select(F.col("gram").alias("end"), F.col("chance").alias("below")), "end")
    return below.select("gram", "n", (F.col("own") + F.col("rest") * F.col("below")).alias("chance"), "rest")


def character_chances(docs: DataFrame) -> tuple[KneserNey, DataFrame]:
    """The model of all texts of ``docs(text)``, and the ``chance`` of each longest ``gram`` in them."""
    longest = docs.select("text").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counted = {ORDER: keep(longest, "character-runs")}
    for order in range(ORDER - 1, 0, -1):  # shorter ones count the different characters seen before
        shorter = counted[order + 1].groupBy(_suffix(F.col("gram"), order).alias("gram")).agg(F.count("*").alias("n"))
        counted[order] = keep(shorter, "character-runs")
    model, chances = KneserNey(), None
    for order in range(1, ORDER + 1):
        repeated, *by_count = counted[order].agg(
            F.count_if(F.col("n") > 1), *[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        chances = keep(_with_chances(counted[order], order, chances, by_count), "character-chances")
        above = 1
        if repeated > HELD:
            model.whole = False
            above = chances.where("n > 1").agg(F.percentile_approx("n", 1 - HELD / repeated, 10_000)).first()[0]
        table = chances.where(F.col("n") > above).select("gram", "chance", "rest").toArrow().sort_by("gram")
        model.add_order(*[column.to_numpy() for column in table.columns])
    return model, chances


def learn_perplexity(docs: DataFrame) -> KneserNey:
    """Count the n-grams of all texts of ``docs(text)`` and fit the model to them."""
    return character_chances(docs)[0]


def _repeats(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur at least twice in their text, and which equal an earlier one."""
    keys = mix(hashes + owners.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = np.append(False, keys[order][1:] == keys[order][:-1])
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    again[order] = same | np.append(same[1:], False)[:len(same)]
    return again, later


def measure_block(block: Block, model: FrequentGrams) -> list[np.ndarray]:
    words = block.words(NOT_SPACE)
    inside = NOT_SPACE[block.data]
    lines = block.lines()
    with_word = range_sums(inside, np.append(lines.starts, len(inside))) > 0 if len(lines) else np.empty(0, bool)
    _, later = _repeats(lines.owners(), block.hashes(lines))
    dup_lines = range_sums(later & with_word, lines.offsets)
    starts, hashes = window_hashes(block.hashes(words), words.offsets, WINDOW)
    again, _ = _repeats(words.owners()[starts], hashes)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts[again]] += 1
    change[starts[again] + WINDOW] -= 1
    repeated = range_sums(np.cumsum(change)[:-1] > 0, words.offsets)
    kinds, offsets = characters(block)
    runs = grams(kinds, offsets)
    chances, rare = model.log_chances(runs)
    total = np.append(0, np.cumsum(chances))
    n_characters = np.diff(offsets)
    surprise = (total[offsets[:-1]] - total[offsets[1:]]) / np.maximum(n_characters, 1)
    return [words.counts, block.sums(inside & FIRST_OF_CHARACTER[block.data]), block.sums(_SYMBOLS[block.data]),
            dup_lines, repeated, surprise, n_characters,
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, offsets), pa.int32()), pa.array(runs[rare]))]


def measures(docs: DataFrame, model: KneserNey) -> Column:
    """A struct of the counts in ``MEASURES`` and ``log_perplexity`` per character of ``docs``' text.

    The n-grams in ``rare`` are still to be added to it, as a part of ``n_characters``.
    """
    shared = broadcast(docs.sparkSession, model)
    names = [*MEASURES, "log_perplexity", "n_characters", "rare"]

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = FrequentGrams(shared())
        for texts in batches:
            yield by_block(texts, lambda block: measure_block(block, known), names, SMALL_BLOCK_BYTES)

    kinds = [*["bigint"] * len(MEASURES), "double", "bigint", "array<bigint>"]
    return F.arrow_udf(compute, f"struct<{','.join(map(':'.join, zip(names, kinds)))}>")("text")


def measured_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` of each row of ``docs(text)`` with ``MEASURES`` and ``log_perplexity``.

    Written once, so each text is scored only once.
    """
    model, chances = character_chances(docs)
    found = docs.select(*[column.alias(name) for name, column in columns.items()], measures(docs, model).alias("m"))
    results = [*columns, *MEASURES, "log_perplexity"]
    if model.whole:
        return keep(found.select(*columns, "m.*").select(results), "quality-measures")
    found = keep(found.select(F.monotonically_increasing_id().alias("row"), *columns, "m.*"), "common-runs")
    rare = found.select("row", F.explode("rare").alias("gram")).join(chances, "gram").groupBy("row").agg(
        F.sum(F.log("chance")).alias("log_chance"))
    added = F.coalesce(F.col("log_chance") / F.col("n_characters"), F.lit(0.0))
    whole = found.join(rare, "row", "left").withColumn("log_perplexity", F.col("log_perplexity") - added)
    return keep(whole.select(results), "quality-measures")


def fails_counts(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < LEAST_WORDS) | (n_repeat_words * 100 > n_words * MOST_REPEATED)


def perplexity_bands(measured: DataFrame) -> DataFrame:
    """``(band_lang, low, high)``: the usual log-perplexities of each language.

    From the middle half of its documents that pass the count rules, widened by
    ``BAND_REACH`` on both sides; documents without language form one group.
    """
    quarters = F.percentile_approx("log_perplexity", [0.25, 0.75], 1000)
    return (measured.where(~fails_counts(F.col("n_words"), F.col("n_repeat_words")))
            .groupBy(F.col("lang").alias("band_lang")).agg(quarters.alias("q")).select(
                "band_lang", (F.col("q")[0] - (F.col("q")[1] - F.col("q")[0]) * BAND_REACH).alias("low"),
                (F.col("q")[1] + (F.col("q")[1] - F.col("q")[0]) * BAND_REACH).alias("high")))


def judge(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` (count rules) and ``kept`` (also within its language's band)."""
    failed = fails_counts(F.col("n_words"), F.col("n_repeat_words"))
    short = SHORT_REACH / F.sqrt(F.greatest("n_words", F.lit(1)))
    usual = F.col("log_perplexity").between(F.col("low") - short, F.col("high") + short)
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        *measured.columns, failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept"))


def rule_verdicts(docs: DataFrame) -> DataFrame:
    """``(doc_id, *MEASURES, log_perplexity, base_failed, kept)`` for every row of ``docs(doc_id, text, lang)``.

    A null text counts as empty and fails the rules. The model and the bands are
    learned from all of ``docs``.
    """
    measured = measured_documents(docs, doc_id=F.col("doc_id"), lang=F.col("lang"))
    return judge(measured, perplexity_bands(measured)).drop("lang")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    measured = measured_documents(docs, lang=F.col("lang"), whole=F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    return judge(measured, perplexity_bands(measured)).where("kept").select("whole.*")
