"""Merging what micro-batches have stored keeps every row, also when it is stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gapfill.streaming import segments

SCHEMA = "day string, n long, batch long"


def _batch(spark, k):
    """Two rows for each batch but every fifth, which is empty."""
    rows = [] if k % 5 == 4 else [("a", 1, k), ("b", 10, k)]
    return spark.createDataFrame(rows, SCHEMA)


def _expected(batches):
    return sorted((day, n, k) for k in batches if k % 5 != 4 for day, n in (("a", 1), ("b", 10)))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_every_batch_is_read_once_from_few_folders(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(segments, "FAN", 2)
    store = os.path.join(scratch_dir, "merged")
    assert _rows(segments.read_batches(spark, store, SCHEMA)) == []
    for k in range(17):
        segments.add_batch(_batch(spark, k), k, store, by=["day"])
        assert _rows(segments.read_batches(spark, store, SCHEMA)) == _expected(range(k + 1))
        assert _rows(segments.read_batches(spark, store, SCHEMA, before=k)) == _expected(range(k))
        assert _rows(segments.read_batch(spark, store, SCHEMA, k)) == _expected([k])
    assert len(segments._covering(segments._segments(spark, store), None)) == 2  # 16 + 1
    assert len(os.listdir(f"{store}/level=0")) == 4


def test_partial_results_are_combined(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(segments, "FAN", 2)
    store = os.path.join(scratch_dir, "combined")

    def combine(rows):
        return rows.groupBy("day").agg(F.sum("n").alias("n"), F.max("batch").alias("batch"))

    for k in range(4):
        segments.add_batch(_batch(spark, k), k, store, combine)
    assert _rows(segments.read_batches(spark, store, SCHEMA)) == [("a", 4, 3), ("b", 40, 3)]


@pytest.mark.parametrize("level", [0, 1, 2])
def test_a_stop_during_a_write_or_merge_loses_nothing(spark, scratch_dir, monkeypatch, level):
    monkeypatch.setattr(segments, "FAN", 2)
    store = os.path.join(scratch_dir, f"stopped{level}")
    for k in range(11):
        segments.add_batch(_batch(spark, k), k, store)
    write = segments._write

    def stopped(rows, store, at, number, by):
        if at != level:
            return write(rows, store, at, number, by)
        # The folder has been overwritten in part when the writer stops.
        rows.limit(1).write.mode("overwrite").parquet(f"{store}/level={at}/slot={number % 4}")
        raise InterruptedError

    monkeypatch.setattr(segments, "_write", stopped)
    with pytest.raises(InterruptedError):
        segments.add_batch(_batch(spark, 11), 11, store)
    assert _rows(segments.read_batches(spark, store, SCHEMA)) == _expected(range(12 if level else 11))
    monkeypatch.setattr(segments, "_write", write)
    for k in (11, 12):
        segments.add_batch(_batch(spark, k), k, store)
    assert _rows(segments.read_batches(spark, store, SCHEMA)) == _expected(range(13))


def test_a_gap_is_an_error(spark, scratch_dir):
    store = os.path.join(scratch_dir, "gap")
    segments.add_batch(_batch(spark, 1), 1, store)
    with pytest.raises(RuntimeError, match="lacks micro-batch 0"):
        segments.read_batches(spark, store, SCHEMA)
