"""Shuffle a corpus that is larger than memory into shards, in two passes.

The first pass scatters records into buckets by a seeded hash, so that each
bucket fits into a task's memory. The second shuffles each bucket (Fisher and
Yates) and writes it to its place in the shards. Together they give every
order of the corpus the same chance (Rao, 1961; Sandelius, 1962). The order
depends on the seed and the records alone, so a task that runs again after a
lost executor writes the same rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gapfill.llm.columns import set_aside

BUCKET_BYTES = 32 << 20


def shuffled(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 24, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in random order: each row's ``shard`` and ``slot`` within it.

    Shards differ by one row at most and their slots have no gaps. Null ids
    and texts are values like any other. Existing columns stay; ones named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    docs, back = set_aside(docs.drop("shard", "slot"), "_spread", "_bucket", "_first")
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 8
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, -(-total // bucket_bytes))
    spread = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    docs = docs.withColumns({"_spread": spread, "_bucket": F.pmod(spread, F.lit(buckets))})

    # One row per bucket, so the running total is a small single task.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.groupBy("_bucket").agg(F.count("*").alias("n"))
    first = counts.select("_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    docs = docs.join(first, "_bucket").select(*docs.columns, "_first")

    out = StructType([*docs.schema[:-3], StructField("shard", LongType()), StructField("slot", LongType())])

    def shuffle(bucket: pa.Table) -> pa.Table:
        # Arrival order may differ when a task runs again; equal hashes belong to equal rows.
        bucket = bucket.take(pa.array(np.argsort(bucket["_spread"].to_numpy(), kind="stable")))
        rng = np.random.default_rng([seed, bucket["_bucket"][0].as_py()])
        bucket = bucket.take(pa.array(rng.permutation(len(bucket))))
        place = bucket["_first"].to_numpy() + np.arange(len(bucket))
        shard = place * shards // rows
        slot = place + (-shard * rows) // shards
        return bucket.drop_columns(["_spread", "_bucket", "_first"]).append_column("shard", pa.array(shard)).append_column("slot", pa.array(slot))

    return back(docs.groupBy("_bucket").applyInArrow(shuffle, out))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shuffled rows as one folder of Parquet files per shard."""
    shuffled(docs, **options).write.partitionBy("shard").parquet(path)
