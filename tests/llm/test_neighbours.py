"""Nearest neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from gapfill.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


@pytest.fixture(scope="module")
def vectors():
    """Clusters of vectors of various lengths, with many copies of one and unusable rows; made up for the test."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 12))
    points = (centres[rng.integers(0, 30, 3000)] + 0.3 * rng.standard_normal((3000, 12))) * rng.uniform(0.5, 2, (3000, 1))
    points[100:200] = points[100]
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12, [1.0] * 5]
    return rows + [(3000 + i, x) for i, x in enumerate(odd)] + [(None, [1.0] * 12)]


def expected(rows, asked, k):
    good = [(i, np.array(x)) for i, x in rows if i is not None and i < 3000]
    ids, points = np.array([i for i, _ in good]), np.array([x for _, x in good])
    out = {}
    for q in asked:
        score = points @ points[q]
        best = [i for i in np.lexsort((ids, -score.round(9))) if ids[i] != q][:k]
        out[q] = ids[best].tolist()
    return out


def found(spark, rows, stretch, k=20):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    out = {}
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0"), k=k, stretch=stretch).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.id)
        assert r["rank"] == len(out[r.query_id])
    return out


def test_without_stretch_the_search_is_exact(spark, vectors):
    assert found(spark, vectors, 1.0) == expected(vectors, range(0, 3000, 100), 20)


def test_stretched_search_finds_nearly_all(spark, vectors):
    want, got = expected(vectors, range(0, 3000, 100), 20), found(spark, vectors, neighbours.STRETCH)
    assert np.mean([len({*want[q]} & {*got[q]}) / 20 for q in want]) > 0.95


def test_few_or_no_vectors(spark):
    assert found(spark, [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (100, [0.0, 1.0])], 1.0) == {0: [1, 100], 100: [0, 1]}
    table = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(table, table).collect() == []
