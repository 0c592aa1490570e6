"""Groups spelling variants: words one edit apart, of which one is much more common.

Two words one edit apart differ within one quarter of their letters and agree on the
rest. So each word is listed under its letters without each quarter in turn, and every
list is sorted by what the quarter holds. A list is scanned by dynamic programming: the
words that share a prefix share the rows of the edit matrix for it, and where a shared
prefix already needs more than one edit, all words with it are skipped at once. As words
in a list differ in a quarter of their letters only, no list grows with the corpus for long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import keep
from tillroll.llm.text import Block, blocks

LETTERS = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
#: First byte of the letters from U+00C0 to U+00FF.
ACCENTED = 0xC3
SHORTEST = 6
LEAST = 5
#: How many times as common as a word its form has to be.
RATIO = 5
SEGMENTS = 4
#: Stands for the left-out letters of a word.
GAP = "*"


def block_words(block: Block, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The distinct words of a block, A-Z as a-z, and their counts."""
    accented = block.data == ACCENTED
    inside = LETTERS[block.data] | accented
    inside[1:] |= accented[:-1]
    counted = pc.value_counts(block.strings(block.runs(inside), inside))
    counted = counted.filter(pc.greater_equal(pc.utf8_length(counted.field("values")), shortest))
    return counted.field("values").cast(pa.string()), counted.field("counts")


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """``(word, n)`` of words with ``shortest`` letters or more that occur ``least`` times in ``docs(text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, n = block_words(block, shortest)
                yield pa.RecordBatch.from_pydict({"word": words, "n": n})

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least)


def one_edit_apart(lists: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows whose words are one edit apart and in the same list, in both orders.

    ``lists`` numbers the list of each row; rows are distinct and sorted by list and word.
    """
    n = len(words)
    length = pc.utf8_length(words).to_numpy().astype(np.int64)
    offsets = np.append(0, np.cumsum(length))[:-1]
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le") + bytes(4), np.uint32)
    # Letters that each word shares with the one before it in its list; -1 where a list begins.
    shared = np.where(np.append(True, lists[1:] != lists[:-1]), -1, 0)
    alike = np.flatnonzero(shared == 0)
    while len(alike):
        depth = shared[alike]
        longer = np.minimum(length[alike], length[alike - 1]) > depth
        alike, depth = alike[longer], depth[longer]
        alike = alike[letters[offsets[alike] + depth] == letters[offsets[alike - 1] + depth]]
        shared[alike] += 1

    begins = np.append(np.flatnonzero(shared < 0), n)
    sizes = np.diff(begins)
    # Each word looks for others in ranges of its list, from the whole list on.
    word = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    begin, end = np.repeat(begins[:-1], sizes)[word], np.repeat(begins[1:], sizes)[word]
    # The matrix row after ``depth`` letters of the range, at one letter less, as many and one more of the word.
    row = np.stack([np.full(len(word), 2), np.zeros(len(word), np.int64), np.where(length[word] > 0, 1, 2)])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    depth = 0
    while len(word):
        behind = length[word] - depth
        complete = (length[begin] == depth) & (np.abs(behind) <= 1)
        complete[complete] = row[behind[complete] + 1, np.flatnonzero(complete)] == 1
        found.append((word[complete], begin[complete]))
        # Ranges that share one letter more.
        starts = np.append(np.flatnonzero(shared <= depth), n)
        first, last = np.searchsorted(starts, begin), np.searchsorted(starts, end)
        parent = np.repeat(np.arange(len(word)), last - first)
        inner = np.arange(len(parent)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[parent]
        begin, end = starts[inner], starts[inner + 1]
        open_ended = length[begin] > depth
        parent, begin, end = parent[open_ended], begin[open_ended], end[open_ended]
        word, before = word[parent], row[:, parent]
        letter, row = letters[offsets[begin] + depth], np.full((3, len(parent)), 2)
        for k in range(3):
            at = depth + k - 1
            inside = (at >= 0) & (at < length[word])
            differs = letters[np.where(inside, offsets[word] + at, 0)] != letter
            row[k] = np.where(inside, before[k] + differs, 2)
            if k < 2:
                row[k] = np.minimum(row[k], before[k + 1] + 1)
            if k > 0:
                row[k] = np.minimum(row[k], np.where(inside, row[k - 1] + 1, 2))
        near = row.min(axis=0) <= 1
        word, begin, end, row = word[near], begin[near], end[near], np.minimum(row[:, near], 2)
        depth += 1
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for words of ``words(word, n)`` that are one edit apart; pairs may repeat."""
    size, part = F.length("word"), F.col("segment") % SEGMENTS
    # A word meets others of its length or one letter more, then those of one letter less.
    common = F.when(F.col("segment") < SEGMENTS, size).otherwise(size - 1)
    begin, end = F.floor(part * common / SEGMENTS), F.floor((part + 1) * common / SEGMENTS)
    listed = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.lit(2 * SEGMENTS - 1))).alias("segment")).select(
        "word", "n", begin.cast("int").alias("begin"), (common - end).cast("int").alias("after")).select(
        F.concat(F.substring("word", F.lit(1), F.col("begin")), F.lit(GAP),
                 F.substring("word", size - F.col("after") + 1, F.col("after"))).alias("rest"),
        F.substring("word", F.col("begin") + 1, size - F.col("after") - F.col("begin")).alias("part"), "n")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables(
                [waiting, pa.Table.from_batches([batch])])
            whole = pc.index(rows["rest"], rows["rest"][-1]).as_py() if len(rows) else 0
            waiting = rows.slice(whole)
            yield from pairs(rows.slice(0, whole))
        if waiting is not None:
            yield from pairs(waiting)

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        rows = rows.combine_chunks()
        lists = rows["rest"].combine_chunks().dictionary_encode().indices.to_numpy()
        parts = rows["part"].combine_chunks()
        word, near = one_edit_apart(lists, parts)
        word, near = pa.array(word), pa.array(near)
        yield pa.RecordBatch.from_pydict({
            "rest": rows["rest"].combine_chunks().take(word), "part": parts.take(word), "near": parts.take(near),
            "near_n": rows["n"].combine_chunks().take(near)})

    found = listed.groupBy("rest", "part").agg(F.max("n").alias("n")).repartition("rest").sortWithinPartitions(
        "rest", "part").mapInArrow(scan, "rest string, part string, near string, near_n long")
    return found.select(F.replace("rest", F.lit(GAP), "part").alias("word"),
                        F.replace("rest", F.lit(GAP), "near").alias("near"), "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``forms(word, form)`` lead in the end.

    Every pass doubles the steps taken. A form is ``RATIO`` times as common as its
    word, so there are few steps.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = keep(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of the words in ``docs(text)``.

    Words are runs of letters from A to Z, a to z and U+00C0 to U+00FF, with A-Z as
    a-z. Of the words one edit away, ``n_near`` in number, the most common one is the
    word's ``form`` if it occurs ``ratio`` times as often, else null; of equally common
    ones it is the first in code-point order. ``root`` is where forms lead in the end.

    Null texts hold no words; repeated rows count each time and other columns are ignored.
    """
    words = keep(count_words(docs, shortest, least), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count_distinct("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    judged = keep(words.join(nearest, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
