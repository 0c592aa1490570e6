"""SimHash near-duplicates: fingerprints that differ in at most three bits.

Every fingerprint emits the points around it within half the distance, the
points are shuffled, and fingerprints that meet at a point are linked. A point
links each fingerprint to one representative, never all pairs, so a large
group of near copies costs a number of rows in proportion to its size.

Fingerprints two bits apart meet one flip away from both. Three bits are an odd
distance, so one side would have to emit all its two-bit variants. To avoid
that, the first meeting ignores one third of the bits at a time, and only the
few fingerprints that then meet one of another group emit exact points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import keep
from tillroll.llm.text import LOWER, NOT_SPACE, SMALL_BLOCK_BYTES, Block, by_block

BITS = 64
SEED = 42
#: Bit ranges that are ignored in turn when looking for fingerprints three bits apart.
THIRDS = ((0, 22), (22, 43), (43, 64))


def block_fingerprints(block: Block, shingle: int) -> np.ndarray:
    """SimHash of each text over its runs of ``shingle`` words, repeats included."""
    words = block.words(NOT_SPACE)
    inside = NOT_SPACE[block.data]
    kept = inside.copy()
    kept[words.ends[words.ends < len(kept)]] = True
    plain = np.where(inside, LOWER[block.data], 0x20).astype(np.uint8)[kept]
    # A word may end exactly where the next text begins; then no space was kept.
    lengths = words.ends - words.starts
    place = np.cumsum(kept) - kept
    starts = place[words.starts]
    ends = starts + lengths
    content = plain.tobytes()
    result = np.zeros(len(block), np.uint64)
    weights = np.left_shift(np.uint64(1), np.arange(BITS, dtype=np.uint64))
    digest = xxhash.xxh64_intdigest
    for text in np.flatnonzero(words.counts):
        first, end = words.offsets[text], words.offsets[text + 1]
        size = min(shingle, end - first)
        spans = zip(starts[first:end - size + 1].tolist(), ends[first + size - 1:end].tolist())
        hashes = np.array([digest(content[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        result[text] = weights[2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)].sum(dtype=np.uint64)
    return result


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text column, as a signed long.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words than ``shingle`` is one shingle; a null text or one without words has
    the fingerprint zero.
    """
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            done = by_block(texts, lambda block: [block_fingerprints(block, shingle).view(np.int64)], ["value"],
                            SMALL_BLOCK_BYTES)
            yield done.field("value")

    return F.arrow_udf(compute, "long")(text)


def to_hex(value: Column) -> Column:
    """A 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _signed(value: int) -> int:
    """An unsigned 64-bit number as the signed long of the same bits."""
    return value - (1 << BITS if value >> (BITS - 1) else 0)


def _flips(begin: int, end: int) -> list[int]:
    """Masks of one bit each, as signed longs."""
    return [_signed(1 << bit) for bit in range(begin, end)]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(value).cast("long") for value in values])


def _meet(points: DataFrame) -> DataFrame:
    """Links of the fingerprints at each point to the smallest that is at most one flip away."""
    at_point = F.expr("min(case when near then fp end) over (partition by point)")
    return (points.withColumn("other", at_point)
            .where("other <> fp and bit_count(fp ^ other) <= 3")
            .select(F.col("fp").alias("a"), F.col("other").alias("b")))


def links_within_two(fingerprints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` up to two bits apart."""
    flips = _longs([0, *_flips(0, BITS)])
    points = fingerprints.select("fp", F.explode(flips).alias("flip")).selectExpr(
        "fp", "fp ^ flip as point", "true as near")
    return _meet(points)


def links_at_three(groups: DataFrame) -> DataFrame:
    """Links between fingerprints three bits apart that are in different groups.

    ``groups(fp, component)`` holds each fingerprint once. A key is a
    fingerprint with at most one flip and one third of its bits set to zero.
    Keys that hold a single group are done; the others emit exact points.
    """
    variants = []
    for third, (begin, end) in enumerate(THIRDS):
        mask = _signed(((1 << BITS) - 1) ^ sum(1 << bit for bit in range(begin, end)))
        variants += [F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(third).alias("third"),
                              F.lit(flip).cast("long").alias("flip"))
                     for flip in [0, *_flips(0, begin), *_flips(end, BITS)]]
    emitted = groups.select("fp", "component", F.explode(F.array(*variants)).alias("v")).selectExpr(
        "fp", "component", "(fp ^ v.flip) & v.mask as key", "v.third", "v.flip")
    mixed = emitted.selectExpr(
        "*", "min(component) over (partition by key, third) as low", "max(component) over (partition by key, third) as high"
    ).where("low < high").select("fp", "third", "flip")
    inside = F.element_at(F.array(*[_longs(_flips(*bounds)) for bounds in THIRDS]), F.col("third") + 1)
    mixed = mixed.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"), "flip", inside.alias("inside"))
    one_flip = mixed.selectExpr("fp", "at", "flip", "inside", "explode(array_append(inside, 0L)) as flip1")
    near = one_flip.selectExpr("fp", "at ^ flip1 as point", "(flip = 0 or flip1 = 0) as near")
    # Differences that all lie in the ignored third: two flips there, one on the other side.
    two_flips = one_flip.where("flip = 0 and flip1 <> 0").selectExpr(
        "fp", "at", "flip1", "explode(filter(inside, x -> x > flip1 or x < 0)) as flip2").where(
        "flip1 <> flip2").selectExpr("fp", "at ^ flip1 ^ flip2 as point", "false as near")
    return _meet(near.unionByName(two_flips).distinct())


def near_duplicate_groups(fingerprints: DataFrame) -> DataFrame:
    """``(fp, component)`` for each distinct ``fp``: the smallest one that links of up to three bits reach."""
    distinct = keep(fingerprints.select("fp").where("fp is not null").distinct(), "fingerprints")
    close = keep(links_within_two(distinct).distinct(), "links")
    first = components(close).withColumnRenamed("node", "fp")
    groups = keep(distinct.join(first, "fp", "left").withColumn("component", F.coalesce("component", "fp")), "groups")
    far = components(close.unionByName(links_at_three(groups).distinct())).withColumnRenamed("node", "fp")
    return distinct.join(far, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` among the documents that can be
    reached over fingerprints at most three bits apart, the document itself
    included; it is null where none of them has an id. Repeated rows each give
    a row, and other columns are ignored.
    """
    marked = keep(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "simhash")
    grouped = marked.join(near_duplicate_groups(marked), "fp")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select("doc_id", to_hex(F.col("fp")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns.

    The one with the smallest ``doc_id`` stays (a document without an id only
    if no other has one). Of exactly repeated rows one stays.
    """
    row_key = F.xxhash64("doc_id", "text")
    marked = keep(docs.select("doc_id", row_key.alias("row_key"), fingerprint(F.col("text"), shingle).alias("fp")),
                  "simhash")
    grouped = marked.join(near_duplicate_groups(marked), "fp")
    first = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    stays = first.select("first.row_key", F.lit(True).alias("stays"))
    # Most documents are the only one of their group. The others are far fewer, so they are
    # what the texts are joined with: Spark broadcasts them up to its size limit.
    key = "_row_key"
    while key in docs.columns:
        key = "_" + key
    others = keep(marked.groupBy("row_key").count().join(stays, "row_key", "left").where(
        "stays is null or count > 1").select(F.col("row_key").alias(key), "stays"), "others")
    keyed = docs.withColumn(key, row_key)
    single = keyed.join(others.select(key), key, "left_anti")
    repeated = keyed.join(others.where("stays").select(key), key, "left_semi")
    return single.unionByName(repeated.dropDuplicates([key])).select(*[F.col(f"`{c}`") for c in docs.columns])
