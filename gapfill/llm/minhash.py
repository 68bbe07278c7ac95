"""Near-duplicate documents by one-permutation MinHash.

Each distinct shingle set gets one hash pass (one-permutation hashing, Li et
al. 2012); empty bins copy a bin chosen by a fixed random probe sequence
(optimal densification, Shrivastava 2017). Bands of the sketch are bucket
keys. Inside a bucket documents are compared with a few centres only, so the
pairs grow with the bucket and not with its square. The centres are the
members that meet the most others over all their buckets: near copies of one
original agree with it better than with each other. Most buckets are one
component after that. In the others, members of different components are
compared within tasks, in blocks of bounded size, so no link that could join
two components is lost and only likely links become rows.

Every link is confirmed on the full shingle sets. With the default sketch, a
pair at similarity 0.85 shares no bucket once in two million cases, one at 0.8
once in twenty thousand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfill.llm.columns import set_aside
from gapfill.llm.graph import components
from gapfill.llm.scratch import Scratch
from gapfill.llm.textbytes import chunks, list_array, mix, shingle_hashes, utf8

BANDS, ROWS = 25, 5
BINS = BANDS * ROWS
CENTRES = 4
#: Members of a bucket in one block; two blocks meet in a task.
BLOCK = 2000
#: Smallest hashes of a set that such a comparison looks at. Smaller sets are compared whole;
#: for larger ones the estimate is too low by more than the slack once in a million cases.
LOWEST, LOWEST_SLACK = 512, 0.08
#: Sketches of pairs at the threshold agree less than this share below it once in 100,000 cases.
SKETCH_SLACK = 0.15
PROBES = np.random.default_rng(20170603).integers(0, BINS, size=(64 * BINS, BINS))


def sketches(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The densified sketch, ``BINS`` minima, of each shingle set; zeros for empty sets.

    ``values`` are the sorted hashes of all sets, one set after another.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    bins = ((values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    at = owner * BINS + bins
    first = np.concatenate([[True], at[1:] != at[:-1]]) if len(at) else np.zeros(0, dtype=bool)
    out = np.zeros((len(counts), BINS), dtype=np.uint64)
    full = np.zeros(out.shape, dtype=bool)
    out.ravel()[at[first]] = values[first]
    full.ravel()[at[first]] = True
    row, bin_ = np.nonzero(~full & (counts > 0)[:, None])
    for probe in PROBES:
        if not len(row):
            break
        take = probe[bin_]
        hit = full[row, take]
        out[row[hit], bin_[hit]] = out[row[hit], take[hit]]
        row, bin_ = row[~hit], bin_[~hit]
    return out


def _sketch_batches(size: int):
    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for at, to, part, ends in chunks(data, offsets):
                values, counts = shingle_hashes(part, ends, size)
                sketch = sketches(values, counts)
                band = np.full((len(counts), BANDS), 1, dtype=np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
                for r in range(ROWS):
                    band = mix(band + sketch[:, r::ROWS])
                sums = np.zeros((2, len(values) + 1), dtype=np.uint64)
                np.cumsum(values, out=sums[0, 1:])
                np.cumsum(mix(values + np.uint64(1)), out=sums[1, 1:])
                ends = np.concatenate([[0], np.cumsum(counts)])
                a, b = (np.diff(s[ends]).view(np.int64) for s in sums)
                short = sketch.astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, to - at),
                        pa.array(counts),
                        pa.array(a),
                        pa.array(b),
                        list_array(band.view(np.int64)[counts > 0].ravel(), np.where(counts > 0, BANDS, 0)),
                        pa.array([x.tobytes() for x in short], pa.binary()),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return run


def _set_batches(size: int):
    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for at, to, part, ends in chunks(data, offsets):
                values, counts = shingle_hashes(part, ends, size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), list_array(values.view(np.int64), counts)], ["id", "shingles"])

    return run


def _alike(least: float):
    """Keep the pairs whose sketches agree well enough to be worth a full comparison."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint16).reshape(-1, BINS) for k in (2, 3))
                pairs = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"])
                yield pairs.filter(pa.array((a == b).mean(axis=1) >= least))

    return run


def _across(percent: int):
    """Pairs from different components that are likely links.

    A pair that meets in several buckets is compared in its first one only.
    """

    def run(rows: pa.Table) -> pa.Table:
        ids, band = rows["id"].to_numpy(), rows["band"][0].as_py()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint16).reshape(-1, BINS)
        _, part, members = np.unique(rows["component"].to_numpy(), return_inverse=True, return_counts=True)
        lowest = rows["lowest"].combine_chunks()
        size = lowest.value_lengths().to_numpy()
        values, code = np.unique(lowest.flatten().to_numpy().view(np.uint32), return_inverse=True)
        codes = np.full((len(ids), LOWEST), len(values))
        codes[np.arange(LOWEST) < size[:, None]] = code
        partial = rows["n_shingles"].to_numpy() > LOWEST
        cut = np.where(partial, codes[:, -1], len(values) - 1)
        known = np.zeros(len(values) + 1, dtype=bool)
        pairs = [np.zeros((2, 0), dtype=np.int64)]
        # Every such pair has an end outside the largest component.
        for i in np.flatnonzero(part != members.argmax()):
            equal = sketch == sketch[i]
            near = np.flatnonzero((np.count_nonzero(equal, axis=1) >= (percent / 100 - SKETCH_SLACK) * BINS) & (part != part[i]))
            near = near[equal[near].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band]
            # Both sets are complete up to the smaller of their cuts.
            top = np.minimum(cut[near], cut[i])
            known[codes[i, : size[i]]] = True
            below = codes[near] <= top[:, None]
            shared = np.count_nonzero(known[codes[near]] & below, axis=1)
            known[codes[i, : size[i]]] = False
            union = np.count_nonzero(below, axis=1) + np.searchsorted(codes[i], top, side="right") - shared
            slack = np.where(partial[near] | partial[i], 100 * LOWEST_SLACK, 0)
            other = ids[near[100 * shared >= (percent - slack) * union]]
            pairs.append(np.stack([np.minimum(other, ids[i]), np.maximum(other, ids[i])]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": a, "b": b})

    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each bucket out so that any two of them meet in a group of at most about two blocks."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.where((blocks == 1) | (F.col("own") != F.col("other")))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Each document's ``id``, ``n_shingles``, ``component`` and ``kept``.

    Two documents are linked if their sets of ``shingle``-word runs have
    ``100 * intersection >= percent * union``. ``component`` is the smallest
    id reachable over links; ``kept`` marks the document that has it as id.

    Ids are whole numbers. Documents without words are linked with nothing. Rows with equal ids give
    equal rows; a null id is never linked. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
    sketched = scratch.save(texts.mapInArrow(_sketch_batches(shingle), schema), "sketches")

    # Texts with one shingle set are one class; only its smallest id is compared.
    same = ["set_a", "set_b", "n_shingles"]
    known = sketched.where("n_shingles > 0 and id is not null")
    classes = scratch.save(known.groupBy(*same).agg(F.min("id").alias("class"), F.count("*").alias("n")), "classes")
    one = known.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    members = scratch.save(one.select("id", F.posexplode("bands").alias("band", "bucket")), "members")
    crowded = scratch.save(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "crowded")
    members = scratch.save(members.join(crowded, "bucket"), "met")
    rank = members.groupBy("id").agg(F.sum("n").alias("met"))
    members = scratch.save(members.join(rank, "id"), "ranked")
    scratch.drop("members", "crowded", "met")

    # Texts grow with the input, so they always meet the chosen ids in a shuffle join.
    met = members.select("id").distinct().hint("shuffle_hash")
    sketch = one.select("id", "sketch").join(met, "id", "left_semi")
    sketch = scratch.save(sketch, "met_sketches").hint("shuffle_hash")
    sets = texts.join(met, "id", "left_semi").mapInArrow(_set_batches(shingle), "id long, shingles array<long>")
    sets = scratch.save(sets.dropDuplicates(["id"]), "sets").hint("shuffle_hash")

    order = Window.partitionBy("bucket").orderBy(F.desc("met"), "id")
    centres = members.withColumn("at", F.row_number().over(order)).where(F.col("at") <= CENTRES)
    centres = scratch.save(centres.select("bucket", F.col("id").alias("centre")), "centres")
    pairs = members.join(centres, "bucket").where("id <> centre")
    pairs = pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    pairs = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    pairs = pairs.select("a", "b", "sketch_a", "sketch_b")
    pairs = scratch.save(pairs.mapInArrow(_alike(percent / 100 - SKETCH_SLACK), "a long, b long"), "pairs")
    joined = components(_confirmed(pairs, sets, percent), scratch)

    # Only links between members that are no centres are left, and only those between components matter.
    rest = members.where(F.col("n") > CENTRES + 1).select("bucket", "band", "id", "n")
    rest = rest.join(centres.toDF("bucket", "id"), ["bucket", "id"], "left_anti").join(joined, "id", "left")
    rest = scratch.save(rest.withColumn("component", F.coalesce("component", "id")), "rest")
    mixed = rest.groupBy("bucket").agg((F.min("component") < F.max("component")).alias("mixed")).where("mixed")
    rest = rest.join(mixed.select("bucket"), "bucket")
    lowest = F.transform(F.slice("shingles", 1, LOWEST), lambda x: F.shiftright(x, 32).cast("int"))
    lowest = sets.join(rest.select("id").distinct(), "id", "left_semi").select("id", F.size("shingles").alias("n_shingles"), lowest.alias("lowest"))
    rest = _in_blocks(rest.join(lowest, "id").join(sketch, "id"))
    pairs = rest.groupBy("bucket", "low", "high").applyInArrow(_across(percent), "a long, b long").distinct()
    bridges = scratch.save(_confirmed(scratch.save(pairs, "pairs"), sets, percent), "bridges")
    if not bridges.isEmpty():
        joined = components(joined.toDF("a", "b").unionByName(bridges), scratch)
    joined = joined.withColumnRenamed("id", "class")

    classes = classes.join(joined, "class", "left").select(*same, F.coalesce("component", "class").alias("component"))
    out = sketched.select("id", *same).join(classes, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return out.select("id", "n_shingles", component.alias("component"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    both = both.withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    return both.where(100 * F.col("shared") >= percent * union).select("a", "b")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Ids may be missing, repeat or be text: rows are told apart by all their values.
    """
    docs, back = set_aside(docs, "_row")
    row = F.xxhash64(*docs.columns)
    groups = near_duplicates(docs.select(row.alias("_row"), text_col), "_row", text_col, shingle, percent)
    groups = groups.select(F.col("id").alias("_row"), "component").distinct()
    ids = docs.select(row.alias("_row"), F.col(id_col).alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "_row"))
    kept = ids.join(groups, "_row").groupBy("component").agg(first.alias("first")).select("first._row")
    rows = docs.withColumn("_row", row).dropDuplicates(["_row"])
    return back(rows.join(kept, "_row", "left_semi").select(*docs.columns))
