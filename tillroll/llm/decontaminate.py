"""Finds passages of benchmark items in training documents.

Every batch of documents is a training shard with an FM-index of its own, which
is searched for all phrases of the benchmark. No document is shuffled, and a lost
task repeats only its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.llm.fm_index import FMIndex
from tillroll.llm.tables import broadcast
from tillroll.llm.text import ALPHANUMERIC, FIRST_OF_CHARACTER, SMALL_BLOCK_BYTES, Block, blocks

PHRASE_WORDS = 13
#: A document is contaminated if at least one in this many words is in a benchmark phrase.
CONTAMINATED_PART = 20
#: Benchmarks are searched in parts of at most this many bytes of text, one after the other.
BENCHMARK_PART_BYTES = 16 << 20

FOUND = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:bigint,length:bigint>>,items:array<string>>"


class Phrases:
    """The runs of ``PHRASE_WORDS`` words of benchmark items; a shorter item is one phrase."""

    def __init__(self, items: list[Row]):
        rows: dict[tuple[int, ...], set[str]] = {}
        for item in items:
            for block in blocks(pa.array([item.text], pa.string())):
                hashes = block.hashes(block.words(ALPHANUMERIC), lower=True).tolist()
                for start in range(max(1, len(hashes) - PHRASE_WORDS + 1) if hashes else 0):
                    rows.setdefault(tuple(hashes[start:start + PHRASE_WORDS]), set()).add(item.item_id)
        self.hashes = np.zeros((len(rows), PHRASE_WORDS), np.uint64)
        self.lengths = np.array([len(words) for words in rows], np.int64)
        for row, words in enumerate(rows):
            self.hashes[row, PHRASE_WORDS - len(words):] = words
        self.items = [sorted(x for x in ids if x is not None) for ids in rows.values()]


def find_in_block(block: Block, phrases: Phrases) -> list[dict]:
    """Per text: its words, the merged spans of phrases in it (in characters) and their items."""
    words = block.words(ALPHANUMERIC)
    found = [{"n_words": int(n), "n_hit": 0, "spans": [], "items": []} for n in words.counts]
    if not len(words):
        return found
    index = FMIndex(words, block.hashes(words, lower=True))
    phrase, position = index.search(phrases.hashes, phrases.lengths)
    if not len(phrase):
        return found
    first = index.word_of(position)
    owners = np.searchsorted(words.offsets, first, "right") - 1
    for text, row in set(zip(owners.tolist(), phrase.tolist())):
        found[text]["items"] += phrases.items[row]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + phrases.lengths[phrase], -1)
    hit = np.cumsum(change)[:-1] > 0
    edge = np.append(True, hit[1:] != hit[:-1])
    edge[words.offsets[:-1][words.counts > 0]] = True
    begins = np.flatnonzero(edge)
    ends = np.append(begins[1:], len(words))
    begins, ends = begins[hit[begins]], ends[hit[begins]]
    characters = np.append(0, np.cumsum(FIRST_OF_CHARACTER[block.data]))
    for text, a, b in zip((np.searchsorted(words.offsets, begins, "right") - 1).tolist(), begins, ends):
        start, end = characters[words.starts[a]], characters[words.ends[b - 1]]
        found[text]["n_hit"] += int(b - a)
        found[text]["spans"].append(
            {"start": int(start - characters[block.offsets[text]]), "length": int(end - start)})
    for text in set(owners.tolist()):
        found[text]["items"] = sorted(set(found[text]["items"]))
    return found


def _merge(one: dict, other: dict) -> dict:
    """Join what two parts of a benchmark found in the same text."""
    spans: list[dict] = []
    for span in sorted(one["spans"] + other["spans"], key=lambda s: s["start"]):
        end = span["start"] + span["length"]
        if spans and span["start"] < spans[-1]["start"] + spans[-1]["length"]:
            spans[-1]["length"] = max(end - spans[-1]["start"], spans[-1]["length"])
        else:
            spans.append(dict(span))
    return {"n_words": one["n_words"], "spans": spans, "items": sorted({*one["items"], *other["items"]})}


def _benchmark_parts(benchmark: DataFrame) -> Iterator[list[Row]]:
    """The benchmark's items in lists of bounded size, one at a time on the driver."""
    part, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if part and size + len(item.text or "") > BENCHMARK_PART_BYTES:
            yield part
            part, size = [], 0
        part.append(item)
        size += len(item.text or "")
    yield part


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> Column:
    """What of ``benchmark(item_id, text)`` each text of ``docs`` contains, as a struct.

    ``n_words`` and ``n_hit`` count words, ``spans`` are the passages to remove
    in characters from 0, ``items`` the sorted ids (as text) of the items found.
    Words are compared with A-Z lower-cased. A null or empty text has no words;
    an item without id marks words but is not listed; items that repeat count once.
    """
    sent = [broadcast(docs.sparkSession, Phrases(items)) for items in _benchmark_parts(benchmark)]

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = [part() for part in sent]
        for texts in batches:
            found = []
            for block in blocks(texts, SMALL_BLOCK_BYTES):
                results = [find_in_block(block, part) for part in parts]
                found += results[0] if len(results) == 1 else [_combine(block, text, many)
                                                               for text, many in enumerate(zip(*results))]
            yield pa.array(found, pa.struct([
                ("n_words", pa.int64()), ("n_hit", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(compute, FOUND)("text")


def _combine(block: Block, text: int, many: tuple[dict, ...]) -> dict:
    merged = many[0]
    for other in many[1:]:
        merged = _merge(merged, other)
    data = block.data[block.offsets[text]:block.offsets[text + 1]]
    words = Block(data, np.array([0, len(data)])).words(ALPHANUMERIC)
    starts = np.cumsum(FIRST_OF_CHARACTER[data])[words.starts] - 1
    merged["n_hit"] = int(sum(((starts >= s["start"]) & (starts < s["start"] + s["length"])).sum()
                              for s in merged["spans"]))
    return merged


def is_contaminated(found: Column) -> Column:
    return (found["n_hit"] > 0) & (found["n_hit"] * CONTAMINATED_PART >= found["n_words"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, spans, items, contaminated)`` for every row of ``docs(doc_id, text)``."""
    found = F.col("found")
    return docs.select("doc_id", benchmark_passages(docs, benchmark).alias("found")).select(
        "doc_id", "found.*", is_contaminated(found).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; all others stay as they are."""
    return docs.where(~is_contaminated(benchmark_passages(docs, benchmark)))
