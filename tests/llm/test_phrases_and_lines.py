"""Collocations, spelling variants and shared lines compared with plain versions of their rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import collocations, line_dedup, spelling

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n long, score double, line string, word string, batch int"


def frame(spark, rows: list[tuple]):
    """Documents with columns that clash with names used inside the operators."""
    return spark.createDataFrame([(*row, 1, 0.5, "x", None, 7) for row in rows], SCHEMA).repartition(3)


def plain_collocations(rows, longest=3, least=10, absorbed=50, top=2000):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(AZ)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    around = defaultdict(int)
    for (lang, *words), n in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, *words[i:i + size])
                around[inner] = max(around[inner], n)
    found = defaultdict(list)
    for (lang, *words), a in candidates.items():
        if 100 * around[(lang, *words)] >= absorbed * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, ranked in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1))


def plain_lines(rows, least=10):
    documents = Counter(key for _, text, _ in rows for key in {
        line.strip(" \t\n\v\f\r").translate(AZ) for line in (text or "").split("\n")} if key)
    result = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if documents[line.strip(" \t\n\v\f\r").translate(AZ)] < least]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(rows, shortest=6, least=5, ratio=5):
    counts = Counter(w.translate(AZ) for _, text, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    result = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        result.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(result)


def random_documents(seed: int) -> list[tuple]:
    """Made-up texts of few words, with odd rows among them."""
    draw = random.Random(seed)
    words = ["the", "The", "new", "york", "ÉTÉ", "été", "café", "a\tb", "x", "日本", "\x00z", " ", "of"]
    marks = [" ", " ", " ", "  ", ", ", ".", "\n", "\r\n", " \n\n"]
    rows = [(i, "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60))),
             draw.choice(["en", "en", "fr", None, "und"])) for i in range(80)]
    long_text = "new york city " * 3000
    return rows + [(None, None, None), (None, "", "en"), rows[0], rows[0], (500, long_text, "en"), (501, "\n", "fr")]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_match_plain_counts(spark, longest):
    rows = random_documents(longest)
    found = collocations.collocations(frame(spark, rows), longest=longest, top=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest=longest, top=25)


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    a, left, right = 3_000_000_019, 3_000_000_021, 4_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    score = row.select(collocations._score(F.col("a"), F.col("l"), F.col("r"))).first()[0]
    assert score == 1000000 * a * a // (left * right)


def test_shared_lines_match_plain_rule(spark):
    rows = random_documents(9)
    rows += [(600 + i, f"Only here {i}\n\t Read MORE \v\nshared\nshared", "en") for i in range(12)]
    rows += [(700 + i, "Nine times\nread more", None) for i in range(9)]
    found = line_dedup.drop_shared_lines(frame(spark, rows))
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_lines(rows)


def test_lines_become_shared_over_many_batches(spark):
    with line_dedup.LineRuns(spark, enough=5) as runs:
        for batch in range(7):
            rows = [(b"every", 1)] + [(b"own %d" % batch, 4)] + ([(b"late", 2)] if batch > 3 else [])
            runs.add(spark.createDataFrame(rows, "line binary, n long"))
        assert [len(level) for level in runs.levels] == [1, 1, 1]
        assert sorted(bytes(r.line) for r in runs.shared().collect()) == [b"every", b"late"]
    assert not spark.catalog.databaseExists(runs.database)


def test_runs_are_merged_without_shuffling_them(spark):
    with line_dedup.LineRuns(spark, fanout=3) as runs:
        for _ in range(2):
            runs.add(spark.createDataFrame([(b"a", 1)], "line binary, n long"))
        plan = runs.shared()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_spelling_variants_match_plain_distances(spark):
    draw = random.Random(4)
    common = ["receive", "retreat", "internationally", "éléphant", "aaaaaaa", "banana"]
    words = []
    for word in common:
        words += [word] * 200
        for _ in range(12):
            at, letter = draw.randrange(len(word)), draw.choice("aeé")
            variant = draw.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
            words += [variant] * draw.choice([5, 6, 39, 40, 41])
            words += [variant + letter] * draw.choice([4, 5])
    draw.shuffle(words)
    rows = [(i, "×1 ".join(words[i::40]).replace("ban", "BAN"), None) for i in range(40)]
    rows += [(None, None, None), (None, "", None), (50, "z" * 5000 + " " + "z" * 5001, None)] + [rows[0]] * 2
    rows += [(60 + i, "z" * 5000 + " " + "z" * 5001, None) for i in range(5)]
    found = spelling.spelling_variants(frame(spark, rows))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    result = sorted(map(tuple, found.collect()))
    assert result == plain_variants(rows)
    assert any(root not in (word, form) for word, form, root, *_ in result)


def test_scan_finds_all_words_one_edit_apart():
    draw = random.Random(1)
    for _ in range(300):
        words = sorted({(draw.randrange(3), "".join(draw.choice("abé") for _ in range(draw.randrange(5))))
                        for _ in range(draw.randrange(1, 25))})
        lists = np.array([number for number, _ in words])
        pairs = spelling.one_edit_apart(lists, pa.array([word for _, word in words], pa.string()))
        expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if a[0] == b[0] and one_edit(a[1], b[1])}
        assert sorted(zip(*(side.tolist() for side in pairs))) == sorted(expected)


@pytest.mark.parametrize("operator", [
    collocations.collocations, line_dedup.drop_shared_lines, spelling.spelling_variants])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(frame(spark, []).limit(0)).collect() == []
