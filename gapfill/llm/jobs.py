"""The corpus operators applied to stored tables.

Each job reads whole tables from ``<data_dir>/<name>.parquet`` and returns one
row per document, vector or record. Jobs that return digests (counts, hashes)
derive them from the operator's full output.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.llm import bpe, line_rules, manifest, minhash, mixing, neighbours, phrases, quality, repeats, sharding, toxicity, vectors
from gapfill.llm.scratch import Scratch
from gapfill.session import job_dir
from gapfill.sources.tables import read_table


def _part(parts: int) -> Column:
    """Which of ``parts`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _predicted(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality; a quarter of the labels is held out."""
    held_out = _part(4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return _predicted(quality.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels), held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic; a third of the labels is held out."""
    held_out = _part(3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return _predicted(toxicity.score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels), held_out)


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether quality rules keep it.

    The base rules reject texts of fewer than 50 words and texts of which more
    than half repeats; the rest must not be depleted of lines of its own.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("words", line_rules.words(F.col("text")))
    stats = line_rules.word_statistics(F.col("text"), F.col("words"))
    docs = line_rules.remove_common_lines(docs.withColumns(stats))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select("doc_id", *stats, failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"), "n_common_lines", "share_left")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    docs = minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
    return docs.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def _token_digests(ranks: bytes):
    """Decode each document's ids (column 1) and keep digests of both; in one step, so that a task needs one Python process."""

    def run(batches):
        for batch in bpe.decoder(ranks, 1)(batches):
            ids = [hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in batch.column(1)]
            decoded = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column(2)]
            columns = [batch.column(0), batch.column(1).value_lengths().cast(pa.int64()), pa.array(ids), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as byte-level BPE tokens and back, as digests of both."""
    ranks = bpe.read_ranks("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Written in between, so that encoding and decoding do not hold their tables in memory at once.
    ids = Scratch(spark, "encoded_documents").save(bpe.encode(docs, ranks).select("doc_id", "ids"), "ids")
    return ids.mapInArrow(_token_digests(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    docs = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards, write them, and list where each one stands."""
    path = job_dir(spark, "shards")
    sharding.write_shards(read_table(spark, data_dir, "documents"), path, shards=24)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of at least 0.93."""
    found = vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample all documents towards a more even mix of sources, languages and topics."""
    docs = mixing.with_topics(read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")).drop("text")
    return mixing.mix(docs, {"source": 0.8, "lang": 0.8, "topic": 0.95}, within={"topic": "lang"})


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in a Merkle manifest by language, tried on documents of which a seventh is altered."""
    docs = read_table(spark, data_dir, "documents")
    altered = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1)
    leaf = manifest.digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    found = manifest.digest(*(F.col(c) for c in ("doc_id", "source", "lang")), altered, F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(altered.isNotNull(), found).otherwise(leaf).alias("found"))
    proofs = manifest.with_folded(manifest.with_proofs(leaves, "lang", ["doc_id"]), "found")

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    return proofs.select(
        "doc_id",
        *(text(c).alias(c) for c in ("leaf", "subroot", "root")),
        F.sha2(text("witness"), 256).alias("proof_sha256"),
        text("folded_root").alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
