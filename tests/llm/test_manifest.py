"""The Merkle manifest against trees built from whole lists."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gapfill.llm import manifest

SCHEMA = "doc_id long, lang string, text string, root string, tree string, place int"


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + 2]).encode()).hexdigest() for i in range(0, len(last), 2)])
    return levels


def made_up_rows(sizes: dict) -> list[tuple]:
    return [(i, lang, f"text {i}", "x", "y", 1) for lang, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 4}, {None: 3, "": 1, "en": 70, "é": 9, "de": 17}])
def test_roots_and_proofs_equal_plain_trees(spark, sizes):
    docs = spark.createDataFrame(made_up_rows(sizes), SCHEMA).repartition(3)
    leaves = docs.withColumn("leaf", manifest.digest(F.col("doc_id"), F.col("text")))
    proofs = manifest.with_proofs(leaves, "lang", ["doc_id"], block=4)
    assert {"doc_id", "lang", "text", "tree", "place", "leaf"} < set(proofs.columns)
    got = manifest.with_folded(proofs).collect()
    assert len(got) == sum(sizes.values())

    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    by_group = {g: sorted((r.doc_id, r.leaf.hex()) for r in got if r.lang == g) for g in order}
    subroots = {g: plain_levels([leaf for _, leaf in rows])[-1][0] for g, rows in by_group.items()}
    root = plain_levels([subroots[g] for g in order])[-1][0]
    for row in got:
        assert row.subroot.hex() == subroots[row.lang] and row.root.hex() == root
        assert row.folded_root == row.root and len(row.witness) == 32 * (len(row.path) - row.path.count("-"))
        assert manifest.fold(b"\0" * 32, row.witness, row.path) != row.root


def test_equal_rows_are_leaves_of_their_own(spark):
    leaves = spark.createDataFrame([(None, None)] * 5, "doc_id long, lang string").withColumn("leaf", manifest.digest(F.col("doc_id")))
    got = manifest.with_folded(manifest.with_proofs(leaves, "lang", ["doc_id"])).collect()
    assert len(got) == 5 and len({r.path for r in got}) == 5 and all(r.folded_root == r.root for r in got)
    assert manifest.with_proofs(leaves.where("false"), "lang", ["doc_id"]).collect() == []


def test_null_differs_from_its_sign(spark):
    row = spark.range(1).select(manifest.digest(F.lit(None)).alias("a"), manifest.digest(F.lit("-")).alias("b"), manifest.digest(F.lit("é")).alias("c")).first()
    assert (row.a, row.b, row.c) == tuple(sha256(x.encode()).digest() for x in ("-", "1:-", "2:é"))
