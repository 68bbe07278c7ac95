"""Stages of the corpus pipeline do what they are for."""

from __future__ import annotations

import random

import corpus_pipeline


def test_the_mix_is_evened_out(spark):
    # Made-up texts, four fifths of them from one source.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=50)), "small" if i % 5 == 0 else "large", "a") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = corpus_pipeline.even_out_mix(spark, docs, "")
    assert kept.columns == docs.columns
    sources = [r.source for r in kept.collect()]
    target = 0.8**0.8 / (0.8**0.8 + 0.2**0.8)
    assert len(sources) > 1500 and abs(sources.count("large") / len(sources) - target) < 0.01
