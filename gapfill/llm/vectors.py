"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits a label's vectors again and again at the median of a random
projection, until a leaf holds few enough to compare them all. Vectors close
to a split go to both sides, and several trees with other projections catch
pairs that one tree has parted. Splits are fitted on a sample of each oversized
cell, inside tasks, and every vector is routed through them; the loop goes as
deep as the data needs.

Leaves only find which vectors belong together: they return one edge per linked
vector, never all pairs. A group larger than a leaf is split at random, so its
links are not counted there. All members of a component are compared with each
other afterwards, in blocks of bounded size, and return link counts only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfill.llm.graph import components
from gapfill.llm.line_rules import let
from gapfill.llm.scratch import Scratch

TREES = 12
LEAF_ROWS = 512
#: A large component is compared in up to so many blocks of about a leaf's size; beyond that the blocks grow, up to a limit.
BLOCKS, BLOCK_ROWS = 32, 4096
#: Rows of an oversized cell that its splits are fitted on, about.
FIT_ROWS = 2_000
LEVELS = 6
#: Share of the vectors on each side of a median that go to both sides.
SPILL = 0.06


def _direction(cell: int, node: int, size: int) -> np.ndarray:
    return np.random.default_rng([cell & (2**64 - 1), node]).standard_normal(size)


def _points(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _fit(cell: pa.Table) -> pa.Table:
    """Splits of one cell: the projections between which vectors go to both sides."""
    points = _points(cell["vector"])
    key, rows = cell["cell"][0].as_py(), cell["rows"][0].as_py()
    levels = min(LEVELS, int(np.ceil(np.log2(rows / LEAF_ROWS))))
    low, high = np.full(2**levels, np.inf), np.full(2**levels, np.inf)
    members = {1: np.arange(len(points))}
    for node in range(1, 2**levels):
        own = members.pop(node, np.zeros(0, dtype=np.int64))
        if len(own) < 8:
            continue  # nothing to learn: all of the cell's vectors stay on one side
        at = points[own] @ _direction(key, node, points.shape[1])
        low[node], high[node] = np.quantile(at, [0.5 - SPILL, 0.5 + SPILL])
        members[2 * node], members[2 * node + 1] = own[at <= high[node]], own[at > low[node]]
    return pa.table({"cell": [key], "low": [low.tolist()], "high": [high.tolist()]})


def _route(batches):
    """Send vectors of split cells to their new cells."""
    for batch in batches:
        cells = batch.column(0).to_numpy()
        for key in np.unique(cells):
            rows = np.flatnonzero(cells == key)
            part = batch.take(pa.array(rows))
            points = _points(part.column(2))
            low, high = (np.array(part.column(k)[0].as_py()) for k in (4, 5))
            own, node = np.arange(len(points)), np.ones(len(points), dtype=np.int64)
            while node[0] < len(low):
                at = np.zeros(len(own))
                for k in np.unique(node):
                    at[node == k] = points[own[node == k]] @ _direction(int(key), int(k), points.shape[1])
                left, right = at <= high[node], at > low[node]
                own, node = np.concatenate([own[left], own[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            leaf = np.array([hash((int(key), int(k))) for k in node], dtype=np.int64)
            out = part.take(pa.array(own))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *out.columns[1:4]], ["cell", "id", "vector", "n"])


def _units(column: pa.ChunkedArray) -> np.ndarray:
    points = _points(column)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _roots(least: float):
    def run(leaf: pa.Table) -> pa.Table:
        """The smallest id that each vector of one leaf reaches over links there."""
        leaf = leaf.sort_by("id")
        ids, points, pairs = leaf["id"].to_numpy(), _units(leaf["vector"]), []
        for at in range(0, len(ids), 1024):
            pairs.append(np.argwhere(points[at : at + 1024] @ points.T >= least) + [at, 0])
        one, other = np.concatenate(pairs).T
        root, last = np.arange(len(ids)), None
        while last is None or (root != last).any():
            last = root.copy()
            np.minimum.at(root, one, last[other])
            root = root[root]
        return pa.table({"id": ids, "root": ids[root]})

    return run


def _links(least: float):
    def run(rows: pa.Table) -> pa.Table:
        """Links within components: those inside one block, or those between two."""
        ids, n, component, own = (rows[k].to_numpy() for k in ("id", "n", "component", "own"))
        points, links = _units(rows["vector"]), np.zeros(len(ids), dtype=np.int64)
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        one, other = np.flatnonzero(own == low), np.flatnonzero(own == high)
        for at in range(0, len(one), 512):
            part = one[at : at + 512]
            near = (points[part] @ points[other].T >= least) & (component[part][:, None] == component[other])
            if low == high:
                near &= part[:, None] != other
            else:
                links[other] += n[part] @ near
            links[part] += near @ n[other]
        return pa.table({"id": ids, "links": links})

    return run


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``id`` and ``links`` of all ``members`` (id, vector, n, component), each compared with its whole component."""
    sizes = members.groupBy("component").agg(F.count("*").alias("rows")).where(F.col("rows") > LEAF_ROWS)
    blocks = F.greatest(F.least(F.ceil(F.col("rows") / LEAF_ROWS), F.lit(BLOCKS)), F.ceil(F.col("rows") / BLOCK_ROWS))
    dealt = members.join(F.broadcast(sizes), "component", "left").withColumn("blocks", F.coalesce(blocks, F.lit(1)).cast("int"))
    # Small components share tasks.
    tasks = members.count() // LEAF_ROWS + 1
    dealt = dealt.withColumn("task", F.when(F.col("rows").isNull(), F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component")))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "vector", "n", "component", "own", "task", F.size("vector").alias("size"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return dealt.groupBy("task", "size", "low", "high").applyInArrow(_links(least), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _direction_of(vector: Column) -> Column:
    """The vector at length 1, to 12 decimals."""

    def divided(values: Column, size: Column) -> Column:
        return let(size, lambda s: F.transform(values, lambda x: x / s))

    def length(values: Column) -> Column:
        return F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))

    scaled = divided(vector, F.array_max(F.transform(vector, F.abs)))
    return let(scaled, lambda v: F.transform(divided(v, length(v)), lambda x: F.round(x, 12)))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93) -> DataFrame:
    """Each vector's ``id``, ``n_links``, ``component`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``least``. Ids are whole numbers. ``component`` is the smallest id reachable over links;
    ``kept`` marks the vector that has it as id. Vectors that are null, empty,
    all zero or hold null or non-finite components, and those without a label,
    are linked with nothing. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "near_vectors")
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & usable
    vectors = scratch.save(vectors.withColumn("vector", F.when(usable, _direction_of(F.col("vector")))), "directions")
    good = vectors.where("vector is not null")

    # Vectors of one direction are one class, so that no leaf fills up with them.
    classes = scratch.save(good.groupBy("label", "vector").agg(F.min("id").alias("class"), F.count("*").alias("n")), "classes")
    trees = F.explode(F.transform(F.sequence(F.lit(1), F.lit(TREES)), lambda t: F.xxhash64("label", F.size("vector"), t)))
    leaves = scratch.save(classes.select(trees.alias("cell"), F.col("class").alias("id"), "vector", "n"), "leaves")
    before = None
    while True:
        large = scratch.save(leaves.groupBy("cell").agg(F.count("*").alias("rows")).where(F.col("rows") > LEAF_ROWS), "large")
        now = large.agg(F.max("rows")).first()[0]
        if now is None or before is not None and now >= before:
            break
        before = now
        met = leaves.join(large, "cell")
        sample = met.where(F.pmod(F.xxhash64("id", "cell"), F.greatest(F.lit(1), F.floor(F.col("rows") / FIT_ROWS))) == 0)
        splits = sample.select("cell", "vector", "rows").groupBy("cell").applyInArrow(_fit, "cell long, low array<double>, high array<double>")
        splits = scratch.save(splits, "splits")
        moved = leaves.join(splits, "cell").select("cell", "id", "vector", "n", "low", "high")
        moved = moved.mapInArrow(_route, "cell long, id long, vector array<double>, n long")
        leaves = scratch.save(leaves.join(splits, "cell", "left_anti").unionByName(moved), "leaves")

    found = scratch.save(leaves.groupBy("cell").applyInArrow(_roots(least), "id long, root long").where("id <> root"), "found")
    joined = scratch.save(components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch), "components")
    members = scratch.save(classes.withColumnRenamed("class", "id").join(joined, "id").select("id", "vector", "n", "component"), "members")
    links = _count_links(members, least)
    classes = classes.join(links.withColumnRenamed("id", "class"), "class", "left").join(joined.withColumnRenamed("id", "class"), "class", "left")
    classes = classes.select("label", "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component"))
    out = vectors.join(classes, ["label", "vector"], "left")
    component = F.coalesce("component", "id")
    return out.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
