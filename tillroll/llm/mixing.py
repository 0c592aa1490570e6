"""Mixes sources to target weights by cutting each at its exact budget of words.

Every document gets a hash-random key. Within a source, documents are taken in the
order of their keys until the source's budget is reached; a budget beyond the source's
size takes it again from the start. So one key per source, where its budget ends, decides
about every document. It is found from keys and sizes alone: running totals over ranges of
keys give the range that holds it, and only that range is sorted. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import keep
from tillroll.llm.text import NOT_SPACE, by_block

WEIGHTS = (5, 2, 1)
#: Words to take in all, as a share of all words there are.
SHARE = 1.5
#: No source gives more than this many times its size.
MOST_EPOCHS = 2
#: Keys have 63 bits, and each source's keys are cut into 2**RANGE_BITS ranges.
KEY_BITS = 63
RANGE_BITS = 12
SEED = 17


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_block(texts, lambda block: [block.words(NOT_SPACE).counts], ["n"]).field("n").cast(pa.int64())

    return F.arrow_udf(compute, "long")(text)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """Adds ``target``, the words to take, to ``sizes(source, source_size)``, one row per source.

    Sources in code-point order, null last, get the weights in turn and share
    ``share`` times all words. A target above ``most`` times its source's size
    stops there, and the rest is shared anew by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)
                                .cast("double")).withColumn("most", F.col("source_size") * float(most))
    # Sources fill up in the order of most / weight: those before the first one that stays below are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total * float(share) - full_before) / weight_left
    levels = weighted.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    first_level = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(
        first_level * F.col("weight")).alias("target"))


def source_cuts(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Where the budget of each source of ``sized(source, key, size)`` ends.

    ``(source, source_size, target, whole, cut, part)``: documents are taken ``whole``
    times, those with a key below ``cut`` once more, and ``part`` words of that at ``cut``.
    """
    sized = sized.withColumn("range", F.shiftright("key", KEY_BITS - RANGE_BITS))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budget = F.round("target").cast("long")
    whole = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    targets = keep(source_targets(sizes, weights, share, most).select(
        "*", whole.alias("whole"), (budget - whole * F.col("source_size")).alias("rest")), "targets")

    of = targets.select(F.col("source").alias("of"), "rest")
    cut_ranges = ranges.join(of, F.col("source").eqNullSafe(F.col("of"))).where(
        "before <= rest and rest < before + range_size").select("of", F.col("range").alias("cut_range"), F.expr("rest - before as rest"))
    inside = sized.join(cut_ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
    # Repeated rows share a key; they share the words left for it, too.
    keys = inside.groupBy("of", "key", "rest").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    start = F.coalesce(F.sum("size").over(
        Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = keys.withColumn("start", start).where("start <= rest and rest < start + size").select(
        "of", F.col("key").alias("cut"), F.expr("(rest - start) div copies as part"))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", "cut", "part")


def _mixed(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(doc, mix)``: each row of ``docs`` as a struct, beside what the mix takes of it."""
    size, key = word_count(F.col("text")), F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text"), 64 - KEY_BITS)
    sized = keep(docs.select("source", key.alias("key"), size.alias("size")), "sizes")
    # One row per source, written first so that its size is known: Spark broadcasts it if it is small.
    cuts = keep(source_cuts(sized, weights, share, most), "cuts").withColumnRenamed("source", "of")
    whole_row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    joined = docs.select(whole_row, F.col("source").alias("from"), key.alias("key"), size.alias("size")).join(
        cuts, F.col("from").eqNullSafe(F.col("of")))
    once_more = F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.col("part"))
    taken = F.col("whole") * F.col("size") + F.coalesce(once_more, F.lit(0))
    return joined.select("doc", F.struct("size", "source_size", "target", taken.alias("taken")).alias("mix"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        most: float = MOST_EPOCHS) -> DataFrame:
    """``docs(doc_id, text, source)`` with ``_mix``: a struct of size, source_size, target and taken.

    ``taken`` counts the words that the mix takes of the document, repeats
    included; the one at the cut gives only some of its words. Null or empty
    texts have size 0. The choice depends only on ids and texts, so reruns
    agree. An input column ``_mix`` is left out.
    """
    rest = [F.col("doc")[name].alias(name) for name in docs.columns if name != "_mix"]
    return _mixed(docs, weights, share, most).select(*rest, F.col("mix").alias("_mix"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each time that the mix takes it, with the ``epoch`` from 1.

    The document at a source's cut is taken whole if at least half of it lies
    before the cut. If ``docs`` has a column ``epoch``, it stays, and the new one is
    called ``_epoch``, with as many more underscores as it needs.
    """
    name = "epoch"
    while name in docs.columns:
        name = "_" + name
    times = F.round(F.try_divide(F.col("mix.taken"), F.col("mix.size"))).cast("int")
    return _mixed(docs, WEIGHTS, SHARE, MOST_EPOCHS).where(times > 0).select(
        "doc.*", F.explode(F.sequence(F.lit(1), times)).alias(name))
