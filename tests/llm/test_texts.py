"""Text operators against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from gapfill.llm import bpe, line_rules, minhash, repeats
from gapfill.llm.pretokens import pretokens
from gapfill.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, source string, ids string"


def invented_docs(seed: int = 5) -> list[tuple]:
    """Random sentences with copies, near copies, shared passages, nulls and a repeated row; made up for the test."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, rows = text(70), []
    for i in range(60):
        body = text(rng.randint(1, 250))
        if i % 6 == 1:
            words = rows[-1][1].split(" ")
            words[len(words) // 2] = "changed"
            body = " ".join(words)
        if i % 10 == 3:
            body = f"{body}\n{passage} {text(5)}"
        if i % 9 == 4:
            body = rows[-2][1]
        rows.append((i, body, "host", "clash"))
    rows += [(100, None, None, None), (101, "", "host", ""), (102, "  \t\n", "host", ""), (103, "One two", "host", ""), (104, "one TWO", "host", "")]
    return [*rows, rows[0], (105, "x" * 3000, "host", ""), (106, "ab " * 4000, "host", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_docs(), SCHEMA)


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(2000):
        s = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 20))]
        order = suffix_array(s)
        assert order == sorted(range(len(s)), key=lambda i: s[i:])
        for k, shared in enumerate(common_prefixes(s, order)):
            if k:
                a, b = s[order[k - 1] :], s[order[k] :]
                assert a[:shared] == b[:shared] and a[shared : shared + 1] != b[shared : shared + 1]


@pytest.mark.parametrize("most,piece_bytes", [(3, repeats.PIECE_BYTES), (4096, 500)])
def test_repeated_strings_match_all_windows(docs, monkeypatch, most, piece_bytes):
    compare = repeats._shared_batches

    def bounded(length):
        def watched(batches):
            for batch in batches:
                assert max(Counter(batch.column(0).to_pylist()).values(), default=0) <= most
                yield batch

        return lambda batches: compare(length)(watched(batches))

    monkeypatch.setattr(repeats, "_shared_batches", bounded)
    monkeypatch.setattr(repeats, "IN_TASK", most, raising=False)
    length = 200
    rows = invented_docs()
    windows = Counter(raw[i : i + length] for r in rows for raw in [(r[1] or "").encode()] for i in range(len(raw) - length + 1))
    got = Counter((r.doc_id, r.n_removed, bytes(r.kept_bytes)) for r in repeats.remove_repeats(docs, piece_bytes=piece_bytes).collect())
    expected = Counter()
    for r in rows:
        raw = (r[1] or "").encode()
        gone = set()
        for i in range(len(raw) - length + 1):
            if windows[raw[i : i + length]] > 1:
                gone.update(range(i, i + length))
        expected[r[0], len(gone), bytes(b for i, b in enumerate(raw) if i not in gone)] += 1
    assert got == expected


def groups_by_all_pairs(rows) -> dict[int, tuple]:
    """Shingle count, group and verdict of each id, from comparing all pairs."""
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}
    linked = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in linked:
            group[a] = min(group[a], group[b])
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs):
    got = minhash.near_duplicates(docs, shingle=3, percent=85).collect()
    assert len(got) == len(invented_docs())
    assert {r.id: (r.n_shingles, r.component, r.kept) for r in got} == groups_by_all_pairs(invented_docs())


@pytest.mark.parametrize("block", [2000, 10])
def test_chains_of_near_duplicates_stay_whole(spark, monkeypatch, block):
    # Made-up texts: each is like its neighbours only, so groups hang on links between documents that are nobody's centre.
    rng = random.Random(9)
    rows = []
    for chain in range(4):
        words = [str(rng.random()) for _ in range(1000)]
        rows += [(chain * 100 + i, " ".join(words[7 * i : 7 * i + 110]), "host", "") for i in range(60)]
    monkeypatch.setattr(minhash, "BLOCK", block)
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=3, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component, r.kept) for r in got} == groups_by_all_pairs(rows)


def test_a_text_stored_twice_is_kept_once(spark):
    # Made-up texts: a row stored twice, one without an id stored twice, and one id with two texts.
    rng = random.Random(4)
    one, two, three, four = (" ".join(str(rng.random()) for _ in range(40)) for _ in range(4))
    rows = [(1, one), (1, one), (None, two), (None, two), (3, three), (3, four), (4, three), (5, one + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    got = corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(1, one), (0, two), (3, three), (3, four)])


def test_pretokens_match_the_pattern():
    rng = random.Random(2)
    for _ in range(200):
        texts = ["".join(rng.choices("  \n\t'''strvemldab12.,!éß字٣²", k=rng.randint(0, 12))) for _ in range(20)]
        raw = [t.encode() for t in texts]
        starts, ends, n = pretokens(np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)]))
        pieces = [b"".join(raw)[a:b].decode() for a, b in zip(starts, ends)]
        assert pieces == [p for t in texts for p in regex.findall(bpe.PATTERN, t)]
        assert n.tolist() == [len(regex.findall(bpe.PATTERN, t)) for t in texts]


@pytest.mark.parametrize("frequent", [0, 50, 1 << 18])
def test_encoding_is_that_of_the_vocabulary_and_comes_back(docs, frequent):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    got = bpe.decode(bpe.encode(docs, ranks, frequent=frequent), ranks).collect()
    assert len(got) == len(invented_docs())
    for r in got:
        assert r.ids == bpe._encoding(ranks).encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_word_statistics(docs):
    rows = docs.withColumn("w", line_rules.words(F.col("text")))
    rows = rows.select("text", *(c.alias(k) for k, c in line_rules.word_statistics(F.col("text"), F.col("w")).items())).collect()
    for r in rows:
        words = regex.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        under = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (r.text or "").split("\n") if line.split()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(under))


def test_common_lines_go_and_copies_do_not_count(spark):
    # Made-up pages: a footer that all pages of one host share, and copies of one page.
    rows = [(i, f"own text number {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}\nFooter 20{i}", "a", None) for i in range(40)]
    rows += [(100 + i, "the same page", "b", None) for i in range(40)] + [(200, None, "a", None), (201, "Footer 7", "a", None)]
    got = {r.doc_id: r for r in line_rules.remove_common_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3].clean_text == "own text number dk" and not got[3].depleted
    assert got[201].depleted and not got[200].depleted
    assert not any(got[100 + i].n_common_lines for i in range(40))


def test_empty_tables(docs):
    none = docs.where("false")
    assert repeats.remove_repeats(none).count() == 0
    assert minhash.near_duplicates(none).count() == 0
    assert line_rules.remove_common_lines(none).count() == 0


def test_digest_of_nothing(docs):
    empty = repeats.remove_repeats(docs.where("doc_id = 100")).select(F.sha2("kept_bytes", 256)).first()[0]
    assert empty == hashlib.sha256(b"").hexdigest()
