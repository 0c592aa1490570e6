"""Language-model scores from a hashed maximum-entropy model with word classes.

The chance of a word is the chance of its class given the words before it, times
its chance within that class given the same words. Both are softmaxes over hashed
n-gram and skip features, trained by gradient steps that run in every task and are
averaged after each pass over the corpus. The tables of features grow with the
corpus. The softmax within a class is taken as choices down a binary tree of its
words, and starts from their exact counts. Rare words share leaves of that tree,
each about as common as a frequent word, and are told apart there by their counts.

Counts of words frequent enough to be a fixed part of the corpus are broadcast:
there can be at most ``FREQUENT`` of them. All other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import broadcast, keep
from tillroll.llm.text import NOT_SPACE, Block, blocks, mix

CLASSES = 32
FEATURES = 4
#: Least and most buckets of each hashed feature of classes, and training tokens for each.
CLASS_BUCKETS = (1 << 12, 1 << 16, 1 << 12)
#: The same for the one table that all features of words share.
WORD_BUCKETS = (1 << 18, 1 << 24, 1 << 5)
FREQUENT = 1 << 21
PASSES = 2
RATE = 0.3
WORD_RATE = 0.5
#: A copy of the model that is trained on its own gets at least so many tokens, and so many for each
#: bucket of words. What copies exchange then grows with the corpus, not faster.
COPY_TOKENS = (1 << 22, 4)
#: Tokens of a gradient step.
STEP_TOKENS = 1 << 15
#: Sums of weights are cut to this size before taking their exponential.
LARGEST = 40.0
#: Added to each word's count, and once for all words that never occurred.
SMOOTHING = 0.1
#: Stands for the end of a text, which counts as a word of class 0.
END = np.uint64(0x243F6A8885A308D3)


def buckets_for(tokens: int, limits: tuple[int, int, int]) -> int:
    """A power of two that grows with the training tokens."""
    least, most, each = limits
    return min(most, max(least, 1 << (tokens // each).bit_length()))


@dataclass
class Tokens:
    """The words of a block, lower-cased, with an end after each text."""

    words: np.ndarray
    classes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Tokens:
        spans = block.words(NOT_SPACE)
        texts = np.arange(len(block) + 1)
        at = np.arange(len(spans)) + spans.owners()
        words = np.full(len(spans) + len(block), END)
        words[at] = block.hashes(spans, lower=True)
        # Words that end alike share a class, as endings tell most about what may follow.
        last = block.data[spans.ends - 1].astype(np.uint64)
        before = block.data[np.maximum(spans.ends - 2, spans.starts)].astype(np.uint64)
        classes = np.zeros(len(words), np.int64)
        classes[at] = mix(before << np.uint64(8) | last) % np.uint64(CLASSES - 1) + np.uint64(1)
        return cls(words, classes, spans.offsets + texts)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def _earlier(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the last token and of the one before it, 0 where the text has none."""
        place = np.arange(len(values)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))
        one, two = np.zeros_like(values), np.zeros_like(values)
        one[1:], two[2:] = values[:-1], values[:-2]
        one[place < 1], two[place < 2] = 0, 0
        return one, two

    def contexts(self) -> np.ndarray:
        """Hashes of what stands before each token: last word, last two, the one before last."""
        one, two = self._earlier(self.words)
        return np.stack([mix(one), mix(one * np.uint64(3) + two), mix(two + np.uint64(1))])

    def features(self, contexts: np.ndarray, buckets: int) -> np.ndarray:
        """Rows of the class weights for each token: one for each context, and one for the last two classes."""
        one, two = self._earlier(self.classes)
        return np.column_stack([*[(h % np.uint64(buckets)).astype(np.int64) + i * buckets for i, h in enumerate(contexts)],
                                one * CLASSES + two + 3 * buckets])


class ClassModel:
    """Softmax over word classes: a bias each, and a weight for each feature bucket."""

    def __init__(self, mass: np.ndarray, buckets: int):
        self.buckets = buckets
        self.bias = np.log(mass / mass.sum()).astype(np.float32)
        self.weights = np.zeros((3 * buckets + CLASSES * CLASSES, CLASSES), np.float32)

    def _odds(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unscaled chances of each class, and their sum."""
        total = np.take(self.weights, rows[:, 0], axis=0)
        for feature in range(1, FEATURES):
            total += np.take(self.weights, rows[:, feature], axis=0)
        total += self.bias
        np.exp(np.clip(total, -LARGEST, LARGEST, out=total), out=total)
        return total, total @ np.ones(CLASSES, np.float32)

    def log_chances(self, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Logarithm of the chance of the class that each token has."""
        odds, total = self._odds(rows)
        return np.log(odds[np.arange(len(rows)), classes] / total)

    def learn(self, tokens: Tokens, contexts: np.ndarray, seen: np.ndarray) -> None:
        """Gradient steps over the tokens; ``seen`` sums each row's squared gradients, to adapt its step."""
        rows = tokens.features(contexts, self.buckets)
        for begin in range(0, len(rows), STEP_TOKENS):
            part, classes = rows[begin:begin + STEP_TOKENS], tokens.classes[begin:begin + STEP_TOKENS]
            error, total = self._odds(part)
            error /= total[:, None]
            error[np.arange(len(part)), classes] -= 1
            by_class = np.ascontiguousarray(error.T)
            for feature in range(FEATURES):
                bucket = part[:, feature] - feature * self.buckets
                found = np.bincount(bucket) > 0
                at, place = np.flatnonzero(found), np.take(np.cumsum(found) - 1, bucket)
                slope = np.empty((CLASSES, len(at)), np.float32)
                for one, sums in zip(by_class, slope):
                    sums[:] = np.bincount(place, one)
                at += feature * self.buckets
                size = np.take(seen, at) + np.einsum("ij,ij->j", slope, slope) / np.float32(CLASSES)
                seen[at] = size
                slope *= RATE / FEATURES / np.sqrt(size + 1)
                self.weights[at] -= slope.T


class WordModel:
    """Softmax over the words of each class, as choices down a binary tree.

    Leaves are numbered by class. A node parts the leaves below its number from
    the others, at about half of their mass, so common words take few choices.
    Each choice has a bias from the masses and a weight for each hashed pair of
    node and context; without weights a leaf's chance is its share of the class.
    """

    def __init__(self, classes: np.ndarray, mass: np.ndarray, buckets: int):
        total, self.n = np.append(0.0, np.cumsum(mass)), len(mass)
        self.weights = np.zeros(buckets, np.float32)
        self.bias = np.zeros(self.n, np.float32)
        #: The node after each choice, then the first node of each class; 0 at a leaf.
        self.next = np.zeros(2 * self.n + CLASSES, np.int32)
        every = np.arange(CLASSES)
        begin, end, slot = np.searchsorted(classes, every), np.searchsorted(classes, every, "right"), 2 * self.n + every
        while (parted := end - begin > 1).any():
            begin, end, slot = begin[parted], end[parted], slot[parted]
            node = np.clip(np.searchsorted(total, (total[begin] + total[end]) / 2), begin + 1, end - 1)
            self.next[slot] = node
            self.bias[node] = np.log((total[end] - total[node]) / (total[node] - total[begin]))
            begin, end = np.append(begin, node), np.append(node, end)
            slot = np.append(2 * node, 2 * node + 1)

    def _choices(self, leaves: np.ndarray, classes: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Level by level: tokens with a choice, its sign, their weights' buckets, and the signed log-odds."""
        shift = np.uint64(65 - len(self.weights).bit_length())
        at, node = np.arange(len(leaves)), self.next[2 * self.n + classes]
        while len(inner := np.flatnonzero(node)):
            if len(inner) < len(node):
                at, node, leaves = np.take(at, inner), np.take(node, inner), np.take(leaves, inner)
                contexts = np.take(contexts, inner, axis=1)
            upper = leaves >= node
            where = contexts ^ node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            where *= np.uint64(0xD6E8FEB86659FD93)
            where >>= shift
            where = where.view(np.int64)
            sign = np.where(upper, np.float32(1), np.float32(-1))
            odds = np.take(self.bias, node)
            for bucket in where:
                odds += np.take(self.weights, bucket)
            odds *= sign
            yield at, sign, where, np.clip(odds, -LARGEST, LARGEST, out=odds)
            node = np.take(self.next, 2 * node + upper)

    def log_chances(self, leaves: np.ndarray, classes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Logarithm of the chance of each token's leaf within its class."""
        total = np.zeros(len(leaves))
        for at, _, _, odds in self._choices(leaves, classes, contexts):
            total[at] -= np.log1p(np.exp(-odds))
        return total

    def learn(self, leaves: np.ndarray, classes: np.ndarray, contexts: np.ndarray, seen: np.ndarray) -> None:
        """Gradient steps as for classes; ``seen`` sums the sizes of each weight's gradients, to adapt its step."""
        for begin in range(0, len(leaves), STEP_TOKENS):
            part = slice(begin, begin + STEP_TOKENS)
            for _, sign, where, odds in self._choices(leaves[part], classes[part], contexts[:, part]):
                size = 1 / (1 + np.exp(odds))
                step = WORD_RATE * sign * size
                for bucket in where:
                    np.add.at(seen, bucket, size)
                    np.add.at(self.weights, bucket, step / (np.take(seen, bucket) + 1))


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, class, n)``: how often each word, by hash, occurs in all texts of ``docs(text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [Tokens.of(block) for block in blocks(batch.column("text"))]
            if not parts:
                continue
            words, first, n = np.unique(np.concatenate([t.words for t in parts]), return_index=True, return_counts=True)
            classes = np.concatenate([t.classes for t in parts])[first]
            yield pa.RecordBatch.from_pydict({
                "word": words.view(np.int64), "class": pa.array(classes, pa.int32()), "n": n})

    return docs.select("text").mapInArrow(count, "word long, class int, n long").groupBy("word").agg(
        F.first("class").alias("class"), F.sum("n").alias("n"))


def _train(docs: DataFrame, model: LanguageModel, with_words: bool) -> None:
    """One pass: every task trains a copy on its texts, and the copies are averaged.

    Class weights count by tokens seen, word weights by the size of their gradients,
    as most pairs of words occur in few tasks. The number of copies follows from the
    training tokens, not from the machines or files at hand.
    """
    spark = docs.sparkSession
    sent = broadcast(spark, model)
    names = [f"w{i}" for i in range(CLASSES)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = sent(), 0
        classes, words = own.classes, own.within
        before, words_before = classes.weights.copy(), words.weights
        # A fresh array: numpy adds at places several times slower in one that was unpickled.
        words.weights = words_before.astype(np.float32)
        seen, words_seen = np.zeros(len(before), np.float32), np.zeros(len(words_before), np.float32)
        for batch in batches:
            for block in blocks(batch.column("text")):
                tokens = Tokens.of(block)
                contexts = tokens.contexts()
                classes.learn(tokens, contexts, seen)
                if with_words:
                    words.learn(own.leaves(tokens)[0], tokens.classes, contexts, words_seen)
                total += len(tokens.words)
        first = 0
        for change in ((classes.weights - before) * np.float32(total), (words.weights - words_before) * words_seen, words_seen):
            change = change.reshape(-1, CLASSES)
            moved = np.flatnonzero(change.any(axis=1))
            yield pa.RecordBatch.from_pydict({
                "at": pa.array(moved + first, pa.int32()), "tokens": np.zeros(len(moved), np.int64),
                **{name: pa.array(change[moved, i]) for i, name in enumerate(names)}})
            first += len(change)
        yield pa.RecordBatch.from_pydict({"at": pa.array([first], pa.int32()), "tokens": pa.array([total], pa.int64()),
                                          **{name: pa.array([0], pa.float32()) for name in names}})

    copies = -(-model.tokens // max(COPY_TOKENS[0], COPY_TOKENS[1] * len(model.within.weights)))
    sums = docs.select("text").coalesce(copies).mapInArrow(
        learn, "at int, tokens long, " + ", ".join(f"{n} float" for n in names)).groupBy("at").agg(
        F.sum("tokens").alias("tokens"), *[F.sum(name).cast("float").alias(name) for name in names]).toArrow()
    at = sums["at"].to_numpy()
    ends = np.cumsum([len(model.classes.weights), *[len(model.within.weights) // CLASSES] * 2])
    change = np.zeros((ends[-1] + 1, CLASSES), np.float32)  # the last row is that of the tokens
    for i, name in enumerate(names):
        change[at, i] = sums[name].to_numpy()
    by_class, by_word, seen = np.split(change[:-1], ends[:-1])
    model.classes.weights += by_class / np.float32(max(pc.sum(sums["tokens"]).as_py(), 1))
    model.within.weights += (by_word / np.where(seen > 0, seen, 1)).ravel()


class LanguageModel:
    """Chances of classes and of words within them, with the counts of frequent words; ``counts`` has all words."""

    def __init__(self, counts: DataFrame, train: DataFrame, passes: int):
        sizes = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
        self.tokens, self.distinct = sizes.n or 0, sizes.words
        # No more than FREQUENT words can each be this large a part of all tokens.
        self.frequent_from = max(1, -(-self.tokens // FREQUENT))
        frequent = counts.where(F.col("n") >= self.frequent_from).select("word", "class", "n").toArrow()
        words = frequent["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.words, self.counts = words[order], frequent["n"].to_numpy()[order]
        # The other words of a class share leaves by hash, each about as common as a frequent word.
        rare = self.tokens - int(self.counts.sum())
        self.groups = 1 << (rare // (self.frequent_from * CLASSES)).bit_length()
        shared = counts.where(F.col("n") < self.frequent_from).groupBy(
            "class", F.col("word").bitwiseAND(F.lit(self.groups - 1)).alias("group")).agg(
            F.sum(F.col("n") + SMOOTHING).alias("mass")).toArrow()
        mass = np.full(CLASSES * self.groups, SMOOTHING)
        mass[shared["class"].to_numpy() * self.groups + shared["group"].to_numpy()] += shared["mass"].to_numpy()
        mass = np.append(mass, self.counts + SMOOTHING)
        classes = np.append(np.repeat(np.arange(CLASSES), self.groups), frequent["class"].to_numpy()[order])
        by_class = np.lexsort((mass, classes))
        self.leaf = np.empty(len(mass), np.int32)
        self.leaf[by_class] = np.arange(len(mass))
        self.mass = mass[by_class]
        self.classes = ClassModel(np.bincount(classes, mass, CLASSES), buckets_for(self.tokens, CLASS_BUCKETS))
        self.within = WordModel(classes[by_class], self.mass, buckets_for(self.tokens, WORD_BUCKETS))
        for done in range(passes if self.tokens else 0):
            # Word weights see each text once: a second time fits them to single texts, and others score worse.
            _train(train, self, with_words=not done)

    def leaves(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's leaf, its place among the frequent words, and whether it is one of them."""
        words, place = np.unique(tokens.words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        frequent = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        group = (words & np.uint64(self.groups - 1)).astype(np.int64)
        shared = tokens.classes * self.groups + group[place]
        known = frequent[place]
        return self.leaf[np.where(known, at[place] + CLASSES * self.groups, shared)], at[place], known

    def score(self, block: Block) -> dict[str, np.ndarray | pa.Array]:
        """Per text: tokens, known ones, the sums that need no join, and the other words with their counts."""
        tokens = Tokens.of(block)
        owners, texts = tokens.owners(), len(block)
        contexts = tokens.contexts()
        rows = tokens.features(contexts, self.classes.buckets)
        leaves, at, frequent = self.leaves(tokens)
        chances = np.zeros(len(rows))
        for begin in range(0, len(rows), STEP_TOKENS):
            part = slice(begin, begin + STEP_TOKENS)
            classes = tokens.classes[part]
            chances[part] = self.classes.log_chances(rows[part], classes) + self.within.log_chances(
                leaves[part], classes, contexts[:, part])
        logs = np.zeros(len(rows))
        logs[frequent] = np.log10(self.counts[at[frequent]] + SMOOTHING)
        rare = np.flatnonzero(~frequent)
        return {
            "n_tokens": np.diff(tokens.offsets), "n_known": np.bincount(owners, frequent, texts).astype(np.int64),
            "word_part": np.bincount(owners, logs, texts),
            "model_part": np.bincount(owners, chances / np.log(10) - np.log10(self.mass[leaves]), texts),
            "rest": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rare, tokens.offsets), pa.int32()), pa.array(tokens.words[rare].view(np.int64)))}


def score_texts(docs: DataFrame, train: DataFrame, passes: int = PASSES) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs(doc_id, text)``.

    Learns from all texts of ``train(text)``. ``base_score`` is the log10
    probability of the text by word counts alone, ``score`` that of the model.
    ``n_known`` counts tokens that occur in ``train``. A null or empty text is
    just its end. Repeated rows each give a row.
    """
    counts = keep(count_words(train), "word-counts")
    model = LanguageModel(counts, train, passes)
    sent = broadcast(docs.sparkSession, model)
    kind = "n_tokens:bigint,n_known:bigint,word_part:double,model_part:double"

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shared = sent()
        for texts in batches:
            parts = [shared.score(block) for block in blocks(texts)]
            yield pa.StructArray.from_arrays(
                [pa.concat_arrays([pa.array(part[name]) for part in parts]) for name in parts[0]], names=list(parts[0]))

    scored = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.arrow_udf(
        compute, f"struct<{kind},rest:array<bigint>>")("text").alias("s"))
    # One row per document carries its sums, under a word of its own; the others carry a rare word each.
    own = F.struct("doc_id", "s.n_tokens", "s.n_known", "s.word_part", "s.model_part")
    spread = scored.select("row", own.alias("own"), F.posexplode(F.concat(F.array(F.xxhash64("row")), "s.rest")).alias("at", "word"))
    spread = spread.select("row", "word", F.when(F.col("at") == 0, F.col("own")).alias("own"))
    rare = counts.where(F.col("n") < model.frequent_from).select("word", "n")
    n = F.when(F.col("own").isNull(), F.coalesce("n", F.lit(0)))
    by_row = spread.join(rare, "word", "left").groupBy("row").agg(
        F.max("own").alias("own"), F.coalesce(F.sum(F.log10(n + SMOOTHING)), F.lit(0.0)).alias("rest_part"),
        F.count(F.when(n > 0, 1)).alias("rest_known"))
    words = F.col("own.word_part") + F.col("rest_part")
    every = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return by_row.select(
        "own.doc_id", "own.n_tokens", (F.col("own.n_known") + F.col("rest_known")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (words - F.col("own.n_tokens") * every).alias("base_score"), (words + F.col("own.model_part")).alias("score"))
