"""Finds license notices: exact phrases, and text blocks that contain most of a notice's words.

The second is a set-similarity join. The notices' words are ordered from rare to
frequent in the corpus. A block that contains enough of a notice must share one
of its rarest words, so only those are joined; length and position then rule out
most candidates before the exact comparison. Blocks are sentences, so that words
scattered over a text do not add up to a notice. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import keep

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices, and their labels.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("this work is licensed under the gnu general public license version 2", "gpl-2.0"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation", "gpl"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("cc by 4 0", "cc-by-4.0"),
    ("cc by nc 4 0", "cc-by-nc-4.0"),
    ("cc by sa 4 0", "cc-by-sa-4.0"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by-4.0"),
)
#: Share of a notice's different words that a block has to contain.
CONTAINMENT = 0.9
#: Sentences of more words are cut into blocks of this many, each overlapping the next by half.
BLOCK_WORDS = 64

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SENTENCE_END = r"(?<=[.!?])\s+|\n[ \t\r]*\n"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NO_WORD), "")


def _places(words: Column, phrase: str) -> Column:
    """Where in an array of words those of a phrase stand one after the other, from 0."""
    parts = phrase.split()

    def here(word: Column, at: Column) -> Column:
        fits = word == parts[0]
        for step, part in enumerate(parts[1:], 1):
            fits = fits & F.coalesce(F.get(words, at + step) == part, F.lit(False))
        return F.when(fits, at)

    found = F.filter(F.transform(words, here), lambda at: at.isNotNull())
    return F.when(F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]), found).otherwise(
        F.array().cast("array<int>"))


def notices_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Notices as ``(notice, label, words)`` with their different words."""
    rows = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text"))
                     for i, (text, label) in enumerate(notices)])
    return spark.range(1).select(F.inline(rows)).select("notice", "label", F.array_distinct(_words(F.col("text"))).alias("words"))


def _by_frequency(docs: DataFrame, notices: DataFrame) -> Column:
    """An array of the notices' words, from the rarest to the most frequent in ``docs``."""
    listed = notices.select(F.explode("words").alias("word")).distinct()
    # Only the notices' words are counted: as many rows as they have words leave each task.
    seen = docs.select(F.explode(_words(F.col("text"))).alias("word")).join(F.broadcast(listed), "word").groupBy("word").count()
    ranked = listed.join(seen, "word", "left").select(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word").alias("w"))
    return F.array(*[F.lit(w.word) for w in ranked.agg(F.array_sort(F.collect_list("w"))).first()[0]])


def _rarest(notices: DataFrame, order: Column, threshold: float) -> DataFrame:
    """A row for each of a notice's rarest words, one of which any block that holds enough of the notice has."""
    ordered = notices.withColumn("words", F.array_intersect(order, "words")).withColumn(
        "needed", F.ceil(F.size("words") * threshold - 1e-9).cast("int"))
    return ordered.select("*", F.posexplode(F.slice("words", 1, F.size("words") - F.col("needed") + 1)).alias("at", "word"))


def containing_blocks(blocks: DataFrame, notices: DataFrame, order: Column, threshold: float) -> DataFrame:
    """Every pair of a block and a notice of which it holds at least ``threshold`` of the different words.

    ``blocks(shared, ...)`` has each block's words that occur in any notice, in
    the same order from rare to frequent as ``order``. Returns the columns of both,
    with ``both``, the words of the notice in the block, and ``containment``, their share.
    """
    both = F.array_intersect("words", "shared")
    return (blocks.select("*", F.posexplode("shared").alias("block_at", "word"))
            .join(F.broadcast(_rarest(notices, order, threshold)), "word")
            .where(F.size("shared") >= F.col("needed"))
            .where(F.least(F.size("words") - F.col("at"), F.size("shared") - F.col("block_at"))
                   + F.least("at", "block_at") >= F.col("needed"))
            .withColumn("both", both)
            # A pair can share several rare words; it counts at the first.
            .where((F.size("both") >= F.col("needed")) & (F.col("word") == F.get("both", F.lit(0))))
            .select(*blocks.columns, *notices.columns, "both", (F.size("both") / F.size("words")).alias("containment")))


def _blocks(text: Column, order: Column) -> Column:
    """The notice words in each sentence of a text, from rare to frequent; sentences without any are left out."""
    half = BLOCK_WORDS // 2

    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - half - 1), F.lit(half))
        return F.transform(starts, lambda start: F.array_intersect(order, F.slice(words, start + 1, BLOCK_WORDS)))

    sentences = F.transform(F.split(text, _SENTENCE_END), _words)
    return F.filter(F.flatten(F.transform(sentences, cut)), lambda shared: F.size(shared) > 0)


def scan_licenses(docs: DataFrame, threshold: float = CONTAINMENT,
                  notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """License phrases and notices in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``,
    the number and the outermost word positions of phrases; ``base_labels``;
    ``labels``, which adds those of contained notices; and ``score``, 1 where a
    phrase occurs, else the largest containment that meets the threshold, else 0.
    A notice whose words found in a block all belong to another one there, such as
    another version of the same license, gives its label only if the text has it
    word for word. A null text counts as empty; repeated rows each give a row.
    """
    listed = keep(notices_table(docs.sparkSession, notices), "notices")
    order = _by_frequency(docs, listed)
    # At most as many as the notices have words.
    rarest = F.array(*[F.lit(row.word) for row in _rarest(listed, order, threshold).select("word").distinct().collect()])
    words = F.col("all_words")
    places = {label: _places(words, phrase) for phrase, label in PHRASES.items()}
    labels = F.array_compact(F.array(*[F.when(F.size(F.col(f"places.`{label}`")) > 0, label) for label in places]))
    spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    verbatim = F.array_compact(F.array(*[
        F.when(F.contains(spaced, F.concat(F.lit(" "), F.array_join(_words(F.lit(text)), " "), F.lit(" "))), i)
        for i, (text, _) in enumerate(notices)]))
    may_match = F.arrays_overlap(words, rarest)
    scanned = keep(
        docs.select("doc_id", "text", _words(F.coalesce("text", F.lit(""))).alias("all_words"))
        .select("doc_id", F.size(words).alias("n_words"), F.struct(*[p.alias(k) for k, p in places.items()]).alias("places"),
                F.when(may_match, _blocks(F.col("text"), order)).alias("blocks"), F.when(may_match, verbatim).alias("verbatim"))
        .select(F.monotonically_increasing_id().alias("doc"), "doc_id", "n_words", "blocks", "verbatim",
                F.concat(*[F.col(f"places.`{label}`") for label in places]).alias("places"), labels.alias("base")),
        "licenses")
    found = containing_blocks(
        scanned.select("doc", "verbatim", F.posexplode("blocks").alias("block", "shared")), listed, order, threshold)
    # A block's matches are at most as many as there are notices.
    match = F.struct("label", "both", "containment", F.array_contains("verbatim", F.col("notice")).alias("verbatim"))
    together = found.groupBy("doc", "block").agg(F.collect_list(match).alias("matches"))
    own = F.expr("""filter(matches, x -> x.verbatim or not exists(matches, y ->
        size(y.both) > size(x.both) and size(array_except(x.both, y.both)) = 0))""")
    by_doc = together.select("doc", F.inline(own)).groupBy("doc").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    text = lambda column: F.array_join(F.array_sort(column), ",")
    return scanned.join(by_doc, "doc", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        text(F.col("base")).alias("base_labels"),
        text(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
