"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gapfill.llm import phrases

WORD, BREAK = "[^ \t]+", "[.,;:!?\n-\r]"


def all_collocations(rows, least, longest, top):
    """The result by counting every phrase of every text."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        count = counts.setdefault(lang, Counter())
        for piece in re.split(BREAK, lowered):
            words = tuple(re.findall(WORD, piece))
            totals[lang] += len(words)
            count.update(words[i : i + k] for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= count[q[i : i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Invented texts of a few common words, a passage that many share, and odd rows; made up for the test."""
    rng = random.Random(5)
    common = ["the", "The", "of", "sea", "münze", "a", "-", "é\x00x"]
    rows = []
    for i in range(300):
        words = rng.choices(common, weights=range(8, 0, -1), k=rng.randint(0, 60))
        for k in range(5, len(words), 9):
            words[k] += rng.choice(".,;:!?\n\x0b\r")
        passage = " once upon  a\ttime there was a king" if i % 3 else ""
        rows.append((" ".join(words) + passage, ["en", "de", None, "und"][i % 4]))
    return rows + rows[:20] + [(None, "en"), ("", None), (" \t. ", "xx"), ("same " * 3000, "en")]


@pytest.mark.parametrize("common", [phrases.COMMON, 40])
def test_phrases_equal_a_full_count(spark, texts, common):
    docs = spark.createDataFrame([(*r, "x", 1) for r in texts], "text string, lang string, word string, codes int").repartition(5)
    got = phrases.frequent_phrases(docs, least=20, common=common)
    assert got.groupBy("codes").count().where("count > 1").isEmpty()
    if common == phrases.COMMON:
        found = phrases.collocations(docs, least=20, top=40)
        assert sorted(map(tuple, found.collect())) == all_collocations(texts, 20, 5, 40)
    else:  # spreading the suffixes of common pairs changes no count
        usual = phrases.frequent_phrases(docs, least=20)
        assert sorted((r.codes, r.n) for r in got.collect()) == sorted((r.codes, r.n) for r in usual.collect())


def test_each_core_sends_a_frequent_phrase_once_and_no_rare_one(spark, texts):
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(40)
    frequent = {tuple(r.codes) for r in phrases.frequent_phrases(docs, least=20).collect()}
    sent = Counter(tuple(r.codes) for r in phrases._suffixes(docs, "text", "lang", 20, 5, phrases.COMMON)[0].collect())
    assert set(sent) <= frequent
    assert max(sent.values()) <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_suffixes_handed_on_early_change_no_count(spark, texts, monkeypatch, longest):
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(5)
    usual = sorted((r.codes, r.n) for r in phrases.frequent_phrases(docs, least=20).collect() if len(r.codes) <= longest + 1)
    monkeypatch.setattr(phrases, "HELD_ROWS", 30)
    monkeypatch.setattr(phrases, "PIECE_BYTES", 500)
    assert sorted((r.codes, r.n) for r in phrases.frequent_phrases(docs, least=20, longest=longest).collect()) == usual


def test_no_phrases_without_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(spark.createDataFrame([(None, None), ("one two", "en")], docs.schema)).collect() == []
