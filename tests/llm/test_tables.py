"""Classifiers, sharding, mixing, revisits and vectors on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gapfill.llm import mixing, quality, revisits, sharding, toxicity, vectors

SCHEMA = "doc_id long, text string, source string, lang string, score string"


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: every third is spoilt with symbols, every fourth insults; made up for the test."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(40, 120))
        if i % 4 == 0:
            for k in range(0, len(words), 9):
                words[k] = rng.choice(["zonkface", "zonkhead", "blorp"])
        rows.append((i, " ".join(f"{w}###" if i % 3 == 0 else w for w in words), f"s{i % 5}", "ab"[i % 7 == 0], "x"))
        labels.append((i, int(i % 3 != 0), int(i % 4 == 0)))
    rows += [(1000, None, None, None, None), (1001, "", "s1", "a", "")]
    labels += [(1000, None, None), (5000, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_held_out_accuracy(labelled, name):
    docs, labels = labelled
    score = quality.score_quality if name == "quality" else toxicity.score_toxicity
    got = {r.doc_id: r.score for r in score(docs, labels.where("doc_id % 5 <> 0"), label_col=name).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    held = [r for r in labels.where("doc_id % 5 = 0 and doc_id < 600").collect()]
    assert sum((got[r.doc_id] >= 0.7) == bool(r[name]) for r in held) >= 0.95 * len(held)


@pytest.mark.parametrize("name", ["quality", "toxic"])
def test_without_labels_every_text_scores_one_half(labelled, name):
    docs, labels = labelled
    score = quality.score_quality if name == "quality" else toxicity.score_toxicity
    assert {round(r.score, 6) for r in score(docs.limit(5), labels.where("false"), label_col=name).collect()} == {0.5}


def test_segments_match_the_definition():
    def recursive(scores, at):
        """The best segment, then those of what stands on both sides."""
        best = max(((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a = -best[2]
        b = a - best[1]
        return [*recursive(scores[:a], at), (at + a, at + b, best[0]), *recursive(scores[b:], at + b)]

    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-7, -5, -3, -1, 2, 4, 6]) + rng.random() for _ in range(rng.randint(0, 12))]
        assert [(a, b, round(s, 6)) for a, b, s in toxicity.segments(np.array(scores))] == [(a, b, round(s, 6)) for a, b, s in recursive(scores, 0)]


def test_shards_are_even_gapless_and_repeatable(labelled):
    docs = labelled[0]
    docs = docs.unionByName(docs.limit(3))  # repeated rows stay
    run = lambda seed: Counter((r.doc_id, r.shard, r.slot) for r in sharding.shuffled(docs, shards=7, seed=seed, bucket_bytes=20_000).collect())
    got = run(1)
    slots = defaultdict(list)
    for _, shard, slot in got.elements():
        slots[shard].append(slot)
    assert sum(map(len, slots.values())) == 605 and {len(s) for s in slots.values()} <= {86, 87}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert run(1) == got != run(2)
    assert sharding.shuffled(docs.where("false")).count() == 0


def test_kept_documents_meet_their_targets(spark):
    """Invented documents of uneven sources, languages and topics; every share of the kept ones is near its target."""
    rng, powers = random.Random(1), {"source": 0.7, "lang": 0.8, "topic": 0.9}
    rows = []
    for i in range(12_000):
        lang = rng.choices(["en", "de", None], weights=[7, 2, 1])[0]
        rows.append((i, rng.choices("abcd", weights=[8, 4, 2, 1])[0], lang, rng.choices([0, 1, 2], weights=[6, 3, 1])[0], rng.choice([0, 10, 100, 1000, None])))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic int, n_tokens long")
    got = mixing.mix(docs, powers, within={"topic": "lang"}, keep_share=0.9).collect()
    assert len(got) == len(rows) and max(r.probability for r in got) <= 1 + 1e-9

    def shares(chosen, key):
        out = defaultdict(float)
        for r in chosen:
            out[key(r)] += max(r.n_tokens or 0, 1)
        return {k: v / sum(out.values()) for k, v in out.items()}

    def evened(parts, power):
        total = sum(s**power for s in parts.values())
        return {k: s**power / total for k, s in parts.items()}

    kept = [r for r in got if r.kept]
    langs = evened(shares(got, lambda r: r.lang), powers["lang"])
    targets = {("source", k): s for k, s in evened(shares(got, lambda r: r.source), powers["source"]).items()} | {("lang", k): s for k, s in langs.items()}
    for lang, share in langs.items():
        topics = evened(shares([r for r in got if r.lang == lang], lambda r: r.topic), powers["topic"])
        targets |= {("topic", (lang, k)): share * s for k, s in topics.items()}
    found = {("source", k): s for k, s in shares(kept, lambda r: r.source).items()} | {("lang", k): s for k, s in shares(kept, lambda r: r.lang).items()}
    found |= {("topic", k): s for k, s in shares(kept, lambda r: (r.lang, r.topic)).items()}
    assert all(abs(found[k] - t) < 0.01 for k, t in targets.items())
    # No larger share would do: the documents that are needed most are all kept.
    assert max(r.probability for r in got) > 0.999 or abs(len(kept) / len(got) - 0.9) < 0.01
    assert mixing.mix(docs.where("false"), {"source": 0.5}).count() == 0


def test_topics_are_fitted_on_all_texts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FIRST_ROWS", 40)
    # Made-up texts: two languages of their own with topics of 30 words each, and a rare one.
    rng = random.Random(8)
    words = {(lang, k): [f"{lang}{k}w{i}" for i in range(30)] for lang in "ab" for k in range(3)}
    rows = [(" ".join(rng.choices(words[lang, i % 3], k=60)), lang) for lang in "ab" for i in range(300)] + [("some rare words", "c"), ("", "a"), (None, None)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    centres = mixing._fit_topics(docs.na.fill("", ["lang"]), 3, 0)
    assert set(centres) == {"a", "b", ""}
    got = mixing.with_topics(docs, topics=3).collect()
    for lang in "ab":
        own = [r for r in got if r.lang == lang and r.text]
        assert len({(r.text.split()[0].split("w")[0], r.topic) for r in own}) == 3
        # Each centre is the direction of the sum of all its texts, not of a few.
        profiles = mixing._word_profiles(*mixing.utf8(pa.array([r.text for r in own])))[0]
        for topic in range(3):
            mean = profiles[[r.topic == topic for r in own]].sum(axis=0)
            assert np.allclose(centres[lang][topic], mean / np.linalg.norm(mean), atol=1e-4)


def test_revisits(spark):
    # Made-up captures of one page.
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [
        (1, "http://www.Example.com:80/a/?b=2&a=1#x", day(1), "response", {"ETag": '"1"', "Age": "0", "Content-Length": "4"}, "body"),
        (2, "https://example.com/a?a=1&b=2&utm_source=mail", day(2), "revisit", {"etag": 'W/"1"', "age": "9", "content-length": "0"}, None),
        (3, "https://example.com/a?a=1&b=2", day(3), "revisit", {"ETag": '"2"'}, None),
        (4, "https://example.com/other", day(3), "revisit", None, None),
        (5, "https://example.com/a?a=1&b=2", day(1), "revisit", {}, None),
        (6, None, day(3), "revisit", {}, None),
    ]
    captures = spark.createDataFrame([*rows, rows[1]], "record_id long, url string, fetched_at timestamp, kind string, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: r.outcome for k, r in got.items()} == {2: "resolved", 3: "changed", 4: "missing", 5: "missing"}
    assert got[2].body == "body" and got[2].headers == {"etag": 'W/"1"', "age": "9", "content-length": "4"}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    points = rng.standard_normal((700, 16))
    points[350:] = points[:350] + 0.1 * rng.standard_normal((350, 16))
    rows = [(i, p.tolist(), i % 350 % 2) for i, p in enumerate(points)] + [(900, points[0].tolist(), 0), (901, points[0].tolist(), None), (902, [0.0] * 16, 0), (903, None, 0), (904, [float("nan")] * 16, 0)]
    monkeypatch.setattr(vectors, "LEAF_ROWS", 400)
    got = {r.id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].component == i for i in (901, 902, 903, 904))
    unit = {i: np.array(p, dtype=np.float32).astype(float) / np.linalg.norm(np.array(p, dtype=np.float32).astype(float)) for i, p, _ in rows[:701]}
    label = {i: k for i, _, k in rows}
    for i in (0, 1, 350, 351, 900):
        assert got[i].n_links == sum(j != i and label[j] == label[i] and unit[i] @ unit[j] >= 0.93 for j in unit)


def test_links_of_a_group_larger_than_a_leaf_are_all_counted(spark, monkeypatch):
    # Made-up vectors: one large group of near copies among small ones.
    rng = np.random.default_rng(8)
    points = np.repeat(rng.standard_normal((41, 16)), [1500] + 40 * [5], axis=0)
    points += 0.22 * rng.standard_normal(points.shape)
    monkeypatch.setattr(vectors, "LEAF_ROWS", 64)
    rows = [(i, p.tolist(), "a") for i, p in enumerate(points)]
    got = {r.id: r.n_links for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert [got[i] for i in range(len(rows))] == ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()


def test_scaled_copies_of_a_vector_are_one_group(spark):
    rows = [(k, [3.0 * k, 4.0 * k], "a") for k in range(1, 700)] + [(700, [4.0, -3.0], "a"), (701, [3.0, 4.0], "b"), (702, [0.0, 0.0], "a")]
    got = {r["id"]: (r["n_links"], r["component"]) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    assert got == {k: (698, 1) for k in range(1, 700)} | {k: (0, k) for k in (700, 701, 702)}
