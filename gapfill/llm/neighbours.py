"""Nearest neighbours by inner product, with a vantage-point tree for each shard.

One more coordinate gives all vectors of a shard the same length; the largest
inner product then is the smallest distance, so the triangle inequality holds
(Bachrach et al., 2014). A tree splits its vectors at the median distance to a
vantage point. Each query first goes straight down to one leaf, whose vectors
bound how far its neighbours can be. Then all queries go through the tree
together, past every node that the bound rules out.

The triangle inequality alone rules out little where vectors have many
dimensions. ``stretch`` multiplies the distance to the other side of a split: at
1 the search is exact, above 1 it skips sides that are unlikely to hold a
neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard and queries that meet them in one task, about; and the fewest shards.
SHARD_ROWS, QUERY_ROWS, SHARDS = 50_000, 10_000, 16
LEAF_ROWS = 128
STRETCH = 4.0


@dataclass
class _Node:
    rows: np.ndarray | None = None  # of a leaf
    point: int = 0  # row of the vantage point
    radius: float = 0.0
    inside: _Node | None = None
    outside: _Node | None = None


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Distances of ``points`` to the points in ``to``."""
    squares = (points**2).sum(axis=1)[:, None] + (to**2).sum(axis=1) - 2 * points @ to.T
    return np.sqrt(np.maximum(squares, 0))


def build(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> _Node:
    if len(rows) <= LEAF_ROWS:
        return _Node(rows)
    # The candidate that sees the others at the most different distances splits best.
    candidates, seen = rng.choice(rows, 8), rng.choice(rows, 64)
    point = int(candidates[_distances(points[seen], points[candidates]).std(axis=0).argmax()])
    away = _distances(points[rows], points[[point]])[:, 0]
    radius = float(np.median(away))
    inside = away <= radius
    if inside.all():
        return _Node(rows)
    return _Node(None, point, radius, build(points, rows[inside], rng), build(points, rows[~inside], rng))


class _Search:
    """The ``k`` nearest rows of all queries in one tree."""

    def __init__(self, points: np.ndarray, queries: np.ndarray, k: int, stretch: float):
        self.points, self.queries, self.stretch = points, queries, stretch
        self.best = np.full((len(queries), k), np.inf)
        self.rows = np.full((len(queries), k), -1)
        self.seen: dict[int, np.ndarray] = {}  # queries that a leaf has met on their way straight down

    def _meet(self, rows: np.ndarray, who: np.ndarray) -> None:
        k = self.best.shape[1]
        away = np.concatenate([self.best[who], _distances(self.queries[who], self.points[rows])], axis=1)
        known = np.concatenate([self.rows[who], np.broadcast_to(rows, (len(who), len(rows)))], axis=1)
        near = np.argpartition(away, k - 1, axis=1)[:, :k]
        self.best[who], self.rows[who] = np.take_along_axis(away, near, 1), np.take_along_axis(known, near, 1)

    def down(self, node: _Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.rows is not None:
            self._meet(node.rows, who)
            self.seen[id(node)] = who
            return
        inside = _distances(self.queries[who], self.points[[node.point]])[:, 0] <= node.radius
        self.down(node.inside, who[inside])
        self.down(node.outside, who[~inside])

    def through(self, node: _Node, who: np.ndarray) -> None:
        if node.rows is not None:
            who = np.setdiff1d(who, self.seen.get(id(node), who[:0]))
        if not len(who):
            return
        if node.rows is not None:
            self._meet(node.rows, who)
            return
        over = _distances(self.queries[who], self.points[[node.point]])[:, 0] - node.radius
        bound = self.best[who].max(axis=1)
        self.through(node.inside, who[self.stretch * over <= bound])
        self.through(node.outside, who[-self.stretch * over <= bound])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _nearest(k: int, stretch: float):
    def run(shard: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(shard) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        shard = shard.sort_by([("first", "ascending")])  # the tree must not depend on the order of arrival
        vectors, queries = _matrix(shard["vector"]), _matrix(asked["vector"])
        squares = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        tree = build(points, np.arange(len(points)), np.random.default_rng(0))
        search = _Search(points, np.column_stack([queries, np.zeros(len(queries))]), min(k, len(points)), stretch)
        search.down(tree, np.arange(len(queries)))
        search.through(tree, np.arange(len(queries)))
        query, at = np.nonzero(search.rows >= 0)
        row = search.rows[query, at]
        score = (queries[query] * vectors[row]).sum(axis=1)
        return pa.table({"query_id": asked["id"].take(pa.array(query)), "ids": shard["ids"].take(pa.array(row)).cast(pa.list_(pa.int64())), "score": score})

    return run


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, stretch: float = STRETCH
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the exact inner
    product in double precision; ties go to the smaller id. A query never finds
    rows with its own id. Vectors that are null, empty, all zero or hold null or
    non-finite components, and rows without an id, take no part; vectors only
    meet those of their own length. Other columns are ignored.
    """

    def read(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))

    # Of equal vectors only the smallest ids can be among the nearest, so that many copies are one row.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = read(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = distinct.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumns({"first": F.col("ids")[0], "size": F.size("vector")})
    asked = read(queries).withColumn("size", F.size("vector"))

    shards = max(SHARDS, -(-vectors.count() // SHARD_ROWS))
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    shard = F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int")
    left = distinct.select("size", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "first", "ids", "vector")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    right = asked.select("size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block.alias("block"), "id", "vector")
    meet = ["size", "shard", "block"]
    found = left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInArrow(_nearest(k + 1, stretch), "query_id long, ids array<long>, score double")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
