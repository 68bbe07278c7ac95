"""Every operator and pipeline stage leaves room for columns of any name."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gapfill.llm import line_rules, manifest, minhash, mixing, phrases, quality, repeats, sharding, toxicity

#: Names that operators use for columns of their own.
OTHERS = ["_id", "label", "score", "topic", "_spans", "_text", "_bucket", "_row", "row", "tree", "n_tokens", "kept", "word", "_label", "draw"]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with a value in every column that could clash; made up for the test."""
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(60)) for _ in range(40)] + [None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in OTHERS))


@pytest.fixture(scope="module")
def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))


OPERATORS = {
    "line rules": (lambda d, _: line_rules.remove_common_lines(d), set()),
    "quality": (quality.score_quality, {"score"}),
    "toxicity": (toxicity.score_toxicity, {"score"}),
    "shards": (lambda d, _: sharding.shuffled(d), set()),
    "repeats": (lambda d, _: repeats.remove_repeats(d), set()),
    "one of each": (lambda d, _: minhash.one_of_each(d), set()),
    "topics": (lambda d, _: mixing.with_topics(d), {"topic", "n_tokens"}),
    "mix": (lambda d, _: mixing.mix(d.withColumn("n_tokens", F.lit(1)), {"source": 0.9}), {"kept", "n_tokens"}),
    "manifest": (lambda d, _: manifest.with_proofs(d.withColumn("leaf", manifest.digest(F.col("text"))), "lang", ["doc_id"]), set()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_keep_all_columns(docs, labels, name):
    operator, replaced = OPERATORS[name]
    kept = [c for c in OTHERS if c not in replaced]
    rows = operator(docs, labels).select("doc_id", *kept).collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in kept)


def test_operators_that_return_other_rows_ignore_them(docs):
    assert minhash.near_duplicates(docs).count() == 42
    assert phrases.collocations(docs).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_documents(spark, docs, labels, scratch_dir, name, stage):
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    out = stage(spark, docs, scratch_dir)
    assert out.dtypes == docs.dtypes
    assert all(r[c] == f"{c}{r.doc_id}" for r in out.collect() for c in OTHERS)
