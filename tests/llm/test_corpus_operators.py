"""Corpus operators against plain Python versions, over small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (
    decontaminate, language, licenses, maxent, mixing, quality_rank, quality_rules, simhash, toxicity, url_filter,
)

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "ve", "dor", "pi", "an"]


def _text(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(n))


LONG = _text(1, 60)
TEXTS = [
    None, "", " \n\t ", "One", "One", "É ñ ß! 12", LONG, LONG, LONG.replace(" ", "  ", 5), LONG + " more",
    "A line\nA line\n\n\nB\n", _text(2, 3000), "x" * 40_000, *[_text(10 + i, 30 + i) for i in range(12)],
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a repeated row, a missing id and columns named like results."""
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "aa", 0.5, "k") for i, text in enumerate(TEXTS)]
    rows += [rows[6], (None, _text(3, 40), "s1", None, 0.5, "k")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score double, size string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _by_text(docs, result) -> list[tuple]:
    """Texts and result rows of the documents with an id that occurs once."""
    texts = {row.doc_id: row.text for row in docs.collect()}
    rows = result.collect()
    assert len(rows) == docs.count()
    return [(texts[row.doc_id], row) for row in rows if row.doc_id is not None]


def test_contamination_matches_a_search_of_every_phrase(spark, docs, empty):
    items = [("a", " ".join(LONG.split()[5:30])), ("b", "One"), ("b", "one"), (None, "more"), ("c", None), ("d", "§ -")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    phrases = collections.defaultdict(set)
    for item, text in items:
        words = _plain_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            phrases[tuple(words[i:i + 13])].add(item)
    for text, row in _by_text(docs, decontaminate.contamination(docs, benchmark)):
        words, hit, found = _plain_words(text), set(), set()
        for phrase, ids in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i:i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found |= ids - {None}
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        passages = " ".join(text[s.start:s.start + s.length] for s in row.spans) if row.spans else ""
        assert _plain_words(passages) == [words[i] for i in sorted(hit)]
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert not decontaminate.contamination(docs, benchmark.where("false")).where("contaminated").count()


def test_a_benchmark_in_parts_finds_the_same(spark, docs, monkeypatch):
    items = [("a", " ".join(LONG.split()[5:30])), ("b", " ".join(LONG.split()[20:45]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    whole = sorted(map(str, decontaminate.contamination(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BENCHMARK_PART_BYTES", 10)
    assert sorted(map(str, decontaminate.contamination(docs, benchmark).collect())) == whole


def test_license_phrases_and_notices(spark, docs, empty):
    texts = ["Code. Licensed under CC BY-NC 4.0.", "under the MIT License, MIT license", "mit der license", None,
             "This work is licensed under the GNU General Public License, version 3.\n\nApache-License"]
    found = {row.doc_id: row for row in licenses.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (found[0].base_labels, found[0].labels, found[0].first_word) == ("cc-by", "cc-by,cc-by-nc-4.0", 3)
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].n_words) == (2, 2, 4, 6)
    assert (found[2].n_base, found[2].labels, found[2].score) == (0, "", 0.0)
    assert (found[3].n_words, found[3].first_word) == (0, None)
    assert found[4].labels == "apache,gpl,gpl-3.0"
    for text, row in _by_text(docs, licenses.scan_licenses(docs)):
        assert (row.n_words, row.n_base) == (len(_plain_words(text)), 0)
    assert licenses.scan_licenses(empty).count() == 0


def test_licenses_side_by_side_and_words_scattered_over_a_text(spark):
    texts = {
        "Data: licensed under CC BY-NC 4.0, code under CC BY 4.0": "cc-by,cc-by-4.0,cc-by-nc-4.0",
        "A licensed guide. Go under 4 trees! Wait 0 days. The cc line? Sent by me.": "",
        "word " * 100 + "released under the MIT\nLicense " + "word " * 100: "mit",
        "cc " + "word " * 100 + "by 4 0": "",
        "This work is licensed under the GNU General Public License, version 2. Not version 3.": "gpl,gpl-2.0",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [row.labels for row in sorted(found)] == list(texts.values())
    short = licenses.scan_licenses(spark.createDataFrame([(1, "It is copyleft.")], "doc_id long, text string"),
                                   notices=(("copyleft", "free"),)).first()
    assert (short.labels, short.score) == ("free", 1.0)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_containing_blocks_match_a_comparison_of_all_pairs(spark, threshold):
    chance = random.Random(8)
    letters = "abcdefghijkl"
    notices = [(i, f"n{i}", chance.sample(letters, chance.randint(1, 7))) for i in range(12)]
    blocks = [(i, sorted(chance.sample(letters, chance.randint(0, 9)))) for i in range(150)]
    found = licenses.containing_blocks(
        spark.createDataFrame(blocks, "block int, shared array<string>"),
        spark.createDataFrame(notices, "notice int, label string, words array<string>"),
        F.array(*map(F.lit, letters)), threshold)
    expected = sorted((b, n, len({*words} & {*shared}) / len(words)) for b, shared in blocks for n, _, words in notices
                      if len({*words} & {*shared}) >= threshold * len(words) - 1e-9)
    assert sorted((row.block, row.notice, row.containment) for row in found.collect()) == expected


def test_quality_counts_match_plain_ones(docs, empty):
    for text, row in _by_text(docs, quality_rules.rule_verdicts(docs)):
        words, lines = _words(text), [line for line in (text or "").split("\n") if _words(line)]
        windows = collections.defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality_rules.drop_rejected(docs).columns == docs.columns
    assert quality_rules.rule_verdicts(empty).count() == 0


def test_kneser_ney_chances_sum_to_one_and_unlikely_text_is_rejected(spark):
    rows = [(i, _text(i, 60), "aa") for i in range(80)] + [(99, " ".join("Q7zXw9" + c * 3 for c in "qjzxwvkyhgfbcnmplutr"), "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    import numpy as np
    model = quality_rules.learn_perplexity(docs)
    for before in ("", "k", "ka", "kalo", "zzzz", "a lo"):
        context = sum(int(quality_rules._KINDS[ord(c)]) << 12 * i for i, c in enumerate(reversed(before), 1))
        assert np.exp(model.log_chances(context + np.arange(quality_rules.KINDS))).sum() == pytest.approx(1)
    assert [row.doc_id for row in quality_rules.rule_verdicts(docs).where("not kept").collect()] == [99]


def test_rare_runs_count_in_a_large_corpus(spark):
    """Runs of four texts are as likely beside millions of other characters as without them."""
    texts = [(i, _text(40, 60), "aa") for i in range(4)]
    filler = [(9, "0 " * 4_000_000, "bb")]
    schema = "doc_id long, text string, lang string"
    alone, beside = (
        quality_rules.rule_verdicts(spark.createDataFrame(rows, schema)).where("doc_id = 0").first().log_perplexity
        for rows in (texts, texts + filler))
    assert beside == pytest.approx(alone, abs=0.1)


@pytest.mark.parametrize("held", [0, 300])
def test_runs_that_tasks_do_not_hold_are_joined(spark, docs, monkeypatch, held):
    whole = {row.doc_id: row for row in quality_rules.rule_verdicts(docs).collect()}
    kept = sorted(map(str, quality_rules.drop_rejected(docs).collect()))
    monkeypatch.setattr(quality_rules, "HELD", held)
    for text, row in _by_text(docs, quality_rules.rule_verdicts(docs)):
        assert row.log_perplexity == pytest.approx(whole[row.doc_id].log_perplexity), text
        assert row.kept == whole[row.doc_id].kept
    assert sorted(map(str, quality_rules.drop_rejected(docs).collect())) == kept


def test_rules_keep_whole_rows_whatever_their_columns(spark):
    words = [" ".join(f"w{(i * k) % 97}" for k in range(1, 60)) for i in range(1, 12)]
    rows = [(i, text, "en", i, i, "x") for i, text in enumerate([*words, words[0], "too short", None])]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, n_words long, whole long, `a.b` string")
    kept = {row.doc_id for row in quality_rules.rule_verdicts(docs).where("kept").collect()}
    assert kept and not kept & {12, 13}
    assert sorted(map(tuple, quality_rules.drop_rejected(docs).collect())) == sorted(r for r in rows + rows[:2] if r[0] in kept)


@pytest.mark.parametrize("first_letter, letters", [("а", 32), ("ا", 28), ("一", 400), ("α", 24)])
def test_random_letters_of_any_script_are_rejected(spark, first_letter, letters):
    chance = random.Random(9)
    alphabet = [chr(ord(first_letter) + i) for i in range(letters)]
    vocabulary = ["".join(chance.choices(alphabet, k=chance.randint(2, 7))) for _ in range(150)]
    texts = [" ".join(chance.choices(vocabulary, k=80)) for _ in range(150)]
    texts.append(" ".join("".join(chance.choices(alphabet, k=chance.randint(2, 7))) for _ in range(80)))
    docs = spark.createDataFrame([(i, text, "aa") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert [row.doc_id for row in quality_rules.rule_verdicts(docs).where("not kept").collect()] == [150]


def test_shuffled_words_are_less_likely_than_sentences(spark):
    chance = random.Random(10)
    phrases = [_text(1000 + i, 6).split() for i in range(40)]
    real = [[word for phrase in chance.choices(phrases, k=12) for word in phrase] for _ in range(100)]
    texts = [" ".join(words) for words in real] + [" ".join(chance.sample(words, len(words))) for words in real[:20]]
    docs = spark.createDataFrame([(i, text, "aa") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    score = {row.doc_id: row.log_perplexity for row in quality_rules.rule_verdicts(docs).collect()}
    assert all(score[100 + i] > score[i] for i in range(20))


def test_mix_meets_every_budget(docs, empty):
    rows = mixing.mix(docs).select("source", "_mix.*").collect()
    sizes = collections.Counter()
    for row in rows:
        sizes[row.source] += row.size
        assert 0 <= row.taken <= 2 * row.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    targets, open_sources, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] >= 2 * sizes[s]}
        for source in full or open_sources:
            targets[source] = 2 * sizes[source] if full else level * weights[source]
            left -= targets[source]
        open_sources -= full or set(open_sources)
    for source in order:
        own = [row for row in rows if row.source == source]
        assert {row.source_size for row in own} == {sizes[source]}
        assert own[0].target == pytest.approx(targets[source])
        assert sum(row.taken for row in own) == pytest.approx(targets[source], abs=1)
    assert sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(empty).count() == 0


def test_mixing_keeps_all_columns_and_shuffles_no_text(docs):
    named = docs.withColumns({"epoch": F.lit(7), "_plan": F.lit("p"), "_mix": F.lit("m"), "a.b": F.lit("x"), "doc": F.lit(1)})
    mixed = mixing.mixed_documents(named)
    assert mixed.columns == [*named.columns, "_epoch"]
    assert {(row["epoch"], row["_plan"], row["_mix"], row["a.b"], row["doc"]) for row in mixed.collect()} == {(7, "p", "m", "x", 1)}
    known = {row.text for row in docs.select("text").collect()}
    assert {row.text for row in mixed.collect()} <= known
    assert "_mix" in mixing.mix(named).columns
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_languages_are_told_apart_on_texts_not_learned(spark, docs, empty):
    words = {"aa": ["kalo", "miren", "tusa"], "bb": ["woxy", "quzz", "jhef"]}
    rows = [(i, " ".join(random.Random(i).choices(words[lang], k=8)), lang) for i in range(30) for lang in words]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(texts.where("doc_id < 20"))
    held = spark.createDataFrame([(i, text) for i, (k, text, _) in enumerate(rows) if k >= 20], "doc_id long, text string")
    guesses = {row.doc_id: row.lang_pred for row in language.predict_language(held, learned).collect()}
    assert all(guesses[i] == lang for i, (k, _, lang) in enumerate(rows) if k >= 20)
    for text, row in _by_text(docs, language.predict_language(docs, learned)):
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= row.score <= 1
    nothing = language.learn_languages(empty)
    assert {row.lang_pred for row in language.predict_language(docs, nothing).collect()} == {"und"}


def test_quality_and_toxicity_on_held_out_documents(spark, docs, empty):
    rows, labels = [], []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = _text(i, 40)
        text = text.upper().replace(" ", "!! ") if bad else text
        rows.append((i, text + (" grumblewort snarf" if toxic else "")))
        labels.append((i, int(not bad), int(toxic)))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train = marks.where("doc_id < 300")
    ranking = quality_rank.learn_ranking(texts, train)
    scored = texts.withColumn("accepted", quality_rank.quality_score(texts, ranking) >= 0.5).join(marks, "doc_id")
    assert scored.where("accepted <> (quality = 1)").count() == 0
    severity = toxicity.learn_severity(texts, train)
    judged = toxicity.toxicity(texts, severity).withColumnRenamed("toxic", "found").join(marks, "doc_id")
    assert judged.where("found <> (toxic = 1)").count() == 0
    assert toxicity.toxicity(docs, severity).where("not toxic").count() == docs.count()
    none = quality_rank.learn_ranking(empty, train)
    assert docs.where(quality_rank.quality_score(docs, none) >= 0.5).count() == docs.count()
    assert toxicity.toxicity(docs, toxicity.learn_severity(empty, train)).where("toxic").count() == 0


@pytest.mark.parametrize("frequent", [1 << 21, 50])
def test_base_scores_match_counting_and_the_model_beats_them(docs, empty, monkeypatch, frequent):
    monkeypatch.setattr(maxent, "FREQUENT", frequent)
    train = docs.where("doc_id % 4 <> 0")
    counts = collections.Counter()
    for row in train.collect():
        counts.update([*_words(_lower(row.text)), None])
    total = sum(counts.values())
    results = _by_text(docs, maxent.score_texts(docs, train))
    for text, row in results:
        tokens = [*_words(_lower(text)), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert row.base_score == pytest.approx(base)
    assert sum(row.score for _, row in results) > sum(row.base_score for _, row in results)
    assert maxent.score_texts(empty, empty).count() == 0


def test_language_model_scores_hardly_depend_on_the_number_of_tasks(spark):
    texts = spark.createDataFrame([(i, _text(i, 120)) for i in range(300)], "doc_id long, text string")
    one, many = ({row.doc_id: row.score for row in maxent.score_texts(texts, texts.repartition(n)).collect()} for n in (1, 4))
    assert all(many[i] == pytest.approx(one[i], rel=0.02) for i in one)


def test_the_words_before_tell_words_of_one_class_apart(spark):
    chance = random.Random(5)
    pairs = {"red": "kalo", "blue": "milo"}  # both second words end alike, so they share a class
    texts = [" ".join(f"{w} {pairs[w]}" for w in chance.choices(list(pairs), k=40)) for _ in range(200)]
    train = spark.createDataFrame([(text,) for text in texts], "text string")
    asked = spark.createDataFrame([(0, "red kalo"), (1, "red milo"), (2, "blue milo"), (3, "blue kalo")], "doc_id long, text string")
    score = {row.doc_id: row.score for row in maxent.score_texts(asked, train).collect()}
    # How common each word is cancels out, so only what stands before it is left.
    assert score[0] > score[1] and score[2] > score[3]
    assert score[0] - score[1] + score[2] - score[3] > 0.4


def test_chances_within_a_class_sum_to_one():
    import numpy as np
    chance = np.random.default_rng(6)
    classes = np.sort(chance.integers(0, 4, 300))
    mass = chance.pareto(1, 300) + 0.1
    model = maxent.WordModel(classes, mass, 1 << 10)
    context = np.repeat(chance.integers(0, 1 << 63, (3, 1), np.uint64), 300, axis=1)
    plain = np.exp(model.log_chances(np.arange(300), classes, context))
    assert plain == pytest.approx(mass / np.bincount(classes, mass)[classes], rel=1e-4)
    model.weights[:] = chance.normal(size=1 << 10)
    assert np.bincount(classes, np.exp(model.log_chances(np.arange(300), classes, context))) == pytest.approx(1, rel=1e-4)


def test_urls_follow_the_longest_rule(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), (None, "/", "block")]
    urls = ["http://A.com/en/x?q", "https://www.a.com/en/", "http://b.a.com/en", "http://xa.com/en/1#t", "a.com/en/", None,
            "http://a.com", "http://a.com/en/x?q", "http://b.org/en/"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert [(row.host, row.path, row.rule, row.verdict) for row in found.orderBy("page_id").collect()] == [
        ("a.com", "/en/x", "a.com/en/", "block"), ("www.a.com", "/en/", "www.a.com/en/", "allow"),
        ("b.a.com", "/en", "com/", "allow"), ("xa.com", "/en/1", "com/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("a.com", "", None, "allow"), ("a.com", "/en/x", "a.com/en/", "block"),
        ("b.org", "/en/", None, "allow")]


@pytest.mark.parametrize("sent_bits", [21, 0])
def test_the_url_filter_grows_with_the_list(spark, monkeypatch, sent_bits):
    monkeypatch.setattr(url_filter, "SENT_BITS", sent_bits)
    keys = spark.range(400_000).select(F.concat(F.lit("h"), "id").alias("rule_host"), F.lit("/").alias("rule_path"), "id")
    passed = url_filter.possibly_listed(keys, keys.where("id < 300000").drop("id"), 300_000)
    assert passed.where("id < 300000").count() == 300_000
    assert passed.where("id >= 300000").count() < 2_000


def _simhash(text: str | None) -> int:
    words = _words(_lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values: list[int]) -> set[frozenset[int]]:
    groups = [{value} for value in values]
    for i, a in enumerate(values):
        near = [g for g in groups if any((a ^ b).bit_count() <= 3 for b in g)]
        groups = [g for g in groups if g not in near] + [set().union(*near)]
    return {frozenset(g) for g in groups}


def test_fingerprints_and_groups(docs, empty):
    results = _by_text(docs, simhash.near_duplicates(docs))
    for text, row in results:
        assert row.fingerprint == format(_simhash(text), "016x")
    prints = {row.doc_id: int(row.fingerprint, 16) for _, row in results}
    group_of = {value: group for group in _groups(sorted(set(prints.values()))) for value in group}
    for _, row in results:
        assert row.component_id == min(i for i, value in prints.items() if value in group_of[prints[row.doc_id]])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len({row.component_id for _, row in results})
    assert simhash.near_duplicates(empty).count() == 0


def test_links_of_up_to_three_bits_anywhere_are_found(spark):
    chance = random.Random(4)
    values = {chance.getrandbits(64) for _ in range(25)}
    for value in list(values):
        for _ in range(10):
            bits = chance.sample(range(64), 4) if chance.random() < 0.5 else chance.sample(range(43, 64), 4)
            values.add(value ^ sum(1 << b for b in bits[:chance.randint(1, 4)]))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = collections.defaultdict(set)
    for row in simhash.near_duplicate_groups(spark.createDataFrame(signed, "fp long")).collect():
        found[row.component].add(row.fp % (1 << 64))
    assert set(map(frozenset, found.values())) == _groups(sorted(values))


def test_stages_send_documents_to_python_in_small_batches(spark, docs):
    import pyarrow as pa
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"

    def most_rows() -> int:
        """The largest batch that Python gets after a stage of the pipeline."""
        assert corpus_pipeline.mixed(spark, docs, "").count() > 0
        rows = spark.range(0, 9000, 1, 1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [batch.num_rows]}) for batch in batches), "n long")
        return rows.agg(F.max("n")).first()[0]

    before = spark.conf.getAll.get(name)
    try:
        spark.conf.unset(name)
        assert most_rows() <= 2000
        spark.conf.set(name, "4500")  # what the session sets itself stays
        assert most_rows() == 4500
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
