"""A Merkle manifest of a dataset, with a proof for every document.

The documents of a group are the leaves of a tree in a given order, and the
roots of all groups are the leaves of one more tree. Trees are built in aligned
blocks. A task appends its block's nodes one after another: each node carries a
partial witness, the digests that lead from it to the root of the subtree it
stands in, and whenever two subtrees close into one, the witnesses on either
side grow by the root of the other. The root of a finished block is then
appended to the next level in the same way, until one root is left. Witnesses of
blocks end where those of the next level begin, so a document's proof is found by
one join for each level, and no task ever sees more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from gapfill.llm.scratch import Scratch

#: Nodes that one task closes into one subtree; a power of two.
BLOCK = 4096
#: Where a sibling stands on the way to the root.
LEFT, RIGHT, ALONE = b"<", b">", b"-"


def digest(*values: Column) -> Column:
    """The SHA-256 of the values, each with its length in bytes; null differs from every text."""

    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(told, values)), 256))


def _joined(*digests: bytes) -> bytes:
    """The digest of nodes below, written as hexadecimal text."""
    return sha256("".join(d.hex() for d in digests).encode()).digest()


def append_all(digests: list[bytes], levels: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Append nodes to an empty subtree of ``levels`` levels and close it.

    Returns its root and, for each node, the siblings on its way up and where
    they stand; a node without a sibling is digested alone.
    """
    siblings = np.zeros((len(digests), levels, 32), dtype=np.uint8)
    sides = np.full((len(digests), levels), ALONE)
    open_: list[tuple[int, int, bytes]] = []  # level, first node, root: subtrees that wait for a sibling

    def close(at: int) -> None:
        level, middle, right = open_.pop()
        _, first, left = open_.pop()
        siblings[first:middle, level], sides[first:middle, level] = np.frombuffer(right, dtype=np.uint8), RIGHT
        siblings[middle:at, level], sides[middle:at, level] = np.frombuffer(left, dtype=np.uint8), LEFT
        open_.append((level + 1, first, _joined(left, right)))

    for at, node in enumerate(digests):
        open_.append((0, at, node))
        while len(open_) > 1 and open_[-1][0] == open_[-2][0]:
            close(at + 1)
    while len(open_) > 1 or open_[0][0] < levels:
        if len(open_) > 1 and open_[-1][0] == open_[-2][0]:
            close(len(digests))
        else:
            level, first, root = open_.pop()
            open_.append((level + 1, first, _joined(root)))
    return open_[0][2], siblings, sides


def _number(tree_at: int):
    """Each row's place among the rows of its tree within this task, whose rows are in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tree, next_ = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            places = np.zeros(batch.num_rows, dtype=np.int64)
            for k, name in enumerate(batch.column(tree_at).to_pylist()):
                if name != tree:
                    tree, next_ = name, 0
                places[k], next_ = next_, next_ + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(batch.num_rows, task, dtype=np.int64)), pa.array(places)], [*batch.schema.names, "task", "place"]
            )

    return run


def _placed(nodes: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` by ``order``, and the ``size`` of the tree."""
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    schema = StructType([*nodes.schema, StructField("task", LongType()), StructField("place", LongType())])
    nodes = scratch.save(ranges.mapInArrow(_number(nodes.columns.index("tree")), schema), "numbered")
    tree = Window.partitionBy("tree")  # one row for each task that holds a part of the tree
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = nodes.groupBy("tree", "task").agg(F.count("*").alias("n"))
    parts = parts.select("tree", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"), F.sum("n").over(tree).alias("size"))
    return nodes.join(parts, ["tree", "task"]).withColumn("place", F.col("place") + F.col("_before")).drop("task", "_before")


def _grow(most: int):
    """Close one block of up to ``most`` nodes."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = min(most.bit_length() - 1, (block["size"][0].as_py() - 1).bit_length())
        root, siblings, sides = append_all(block["digest"].to_pylist(), levels)
        witness = pa.array([s[t != ALONE].tobytes() for s, t in zip(siblings, sides)], pa.binary())
        path = pa.array([b"".join(t.tolist()).decode() for t in sides], pa.string())
        return block.append_column("root", pa.array([root] * len(block), pa.binary())).append_column("witness", witness).append_column("path", path)

    return run


def _tree_levels(nodes: DataFrame, scratch: Scratch, most: int) -> list[DataFrame]:
    """All levels of blocks, from the given nodes (tree, place, size, digest) up to the one block that holds a tree's root."""
    levels = []
    new = [StructField("root", BinaryType()), StructField("witness", BinaryType()), StructField("path", StringType())]
    while True:
        nodes = nodes.withColumn("block", F.floor(F.col("place") / most))
        grown = scratch.save(nodes.groupBy("tree", "block").applyInArrow(_grow(most), StructType([*nodes.schema, *new])), "blocks")
        levels.append(grown)
        if not grown.where(F.col("size") > most).head(1):
            return levels
        # Trees that are done go on as a single node, which needs no sibling.
        nodes = grown.groupBy("tree", F.col("block").alias("place")).agg(F.ceil(F.first("size") / most).alias("size"), F.first("root").alias("digest"))


def _with_roots(levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The lowest level with whole witnesses, and ``root`` as that of its tree.

    ``above`` continues each tree (``tree``, ``up_witness``, ``up_path``, ``top``).
    """
    top = levels[-1].drop("size")
    if above is not None:
        top = top.join(above, "tree")
        top = top.withColumns({"witness": F.concat("witness", "up_witness"), "path": F.concat("path", "up_path")}).drop("up_witness", "up_path")
    carried = ["root", "top"] if above is not None else ["root"]
    for level in reversed(levels[:-1]):
        upper = top.select("tree", F.col("place").alias("block"), F.col("witness").alias("_w"), F.col("path").alias("_p"), *carried)
        top = level.drop("size", "root").join(upper, ["tree", "block"])
        top = top.withColumns({"witness": F.concat("witness", "_w"), "path": F.concat("path", "_p")}).drop("_w", "_p")
    return top.drop("block")


def with_proofs(leaves: DataFrame, group_col: str, order: list[str], digest_col: str = "leaf", block: int = BLOCK) -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, ``witness`` and ``path``.

    The leaves of each group form a tree by ``order``; groups follow each other
    in byte order, null first. While a tree has several nodes, every two
    neighbours are digested together, and a last one alone. ``witness`` holds the
    siblings from the leaf to the root, ``path`` one sign for each step: ``<`` for
    a sibling to the left, ``>`` for one to the right and ``-`` for none.

    Existing columns stay; ones named like the new ones are replaced. Equal rows
    are leaves of their own. An empty table gives an empty result.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    names = [c for c in leaves.columns if c.lower() not in {"subroot", "root", "witness", "path"}]
    group = F.col(group_col).cast("string")
    nodes = leaves.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        F.col(digest_col).alias("digest"),
        *(F.col(c).alias(f"_o{k}") for k, c in enumerate(order)),
        F.struct(*names).alias("row"),
    )
    keys = [f"_o{k}" for k in range(len(order))]
    levels = _tree_levels(_placed(nodes, [*keys, "digest"], scratch).drop(*keys), scratch, block)
    trees = levels[-1].groupBy("tree").agg(F.first("root").alias("digest")).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    roots = _with_roots(_tree_levels(_placed(trees, ["group"], scratch), scratch, block))
    above = roots.select(F.col("group").alias("tree"), F.col("witness").alias("up_witness"), F.col("path").alias("up_path"), F.col("root").alias("top"))
    return _with_roots(levels, above).select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), "witness", "path")


def fold(leaf: bytes, witness: bytes, path: str) -> bytes:
    """The root that a leaf leads to by its proof."""
    at = 0
    for side in path:
        if side == "-":
            leaf = _joined(leaf)
            continue
        sibling = witness[at : at + 32]
        at += 32
        leaf = _joined(sibling, leaf) if side == "<" else _joined(leaf, sibling)
    return leaf


def with_folded(proofs: DataFrame, leaf_col: str = "leaf", folded_col: str = "folded_root") -> DataFrame:
    """``proofs`` with the root that ``leaf_col`` leads to; it equals ``root`` only for an unchanged document."""
    proofs = proofs.drop(folded_col)
    leaf, witness, path = (proofs.columns.index(c) for c in (leaf_col, "witness", "path"))

    def run(batches):
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in (leaf, witness, path)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([fold(*r) for r in rows], pa.binary())], [*batch.schema.names, folded_col])

    return proofs.mapInArrow(run, StructType([*proofs.schema, StructField(folded_col, BinaryType())]))
