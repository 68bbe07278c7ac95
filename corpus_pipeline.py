"""Prepare a training corpus from raw documents.

Documents of poor quality go, one document of each group of near-duplicates
stays, long strings that repeat across the rest are cut out, the mix of
sources, languages and topics is evened out, and what remains becomes token
ids. Every stage but the last returns the columns of ``documents``. Each
result is written to the cluster's shared folder and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.llm import bpe, minhash, mixing, quality, repeats
from gapfill.llm.columns import set_aside
from gapfill.llm.scratch import Scratch
from gapfill.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than good."""
    docs, back = set_aside(docs, "score")
    scored = quality.score_quality(docs, read_table(spark, sf_dir, "labels"))
    return back(scored.where("score >= 0.5").select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of texts that share 80 % of their five-word shingles: the one with the smallest id."""
    return minhash.one_of_each(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur twice; documents that lose all their text go."""
    docs, back = set_aside(docs, "kept_bytes", "n_removed", "n_spans")
    cut = repeats.remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, repeats.whole_characters(F.col("kept_bytes"))).otherwise(F.col("text")))
    cut = cut.where("n_removed = 0 or text <> ''").withColumn("n_chars", F.length("text").cast("long"))
    return back(cut.select(*docs.columns))


def even_out_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards a more even mix of sources, languages and their topics."""
    docs, back = set_aside(docs, "topic", "n_tokens", "weight", "probability", "kept")
    mixed = mixing.mix(mixing.with_topics(docs), {"source": 0.8, "lang": 0.8, "topic": 0.95}, within={"topic": "lang"})
    return back(mixed.where("kept").select(*docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    ids = bpe.encode(docs, bpe.read_ranks("byte_bpe_multi_50k.tiktoken"))
    return ids.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("mix", even_out_mix),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs
