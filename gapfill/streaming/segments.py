"""What the micro-batches of a stream have stored, merged while it runs.

Each micro-batch writes a segment of level 0. Every ``FAN`` segments in a row
are merged into one of the next level, so a store of n micro-batches is read
from at most ``FAN - 1`` folders per level, and a row is rewritten once per
level, of which there are about log(n) / log(``FAN``).

Segments take turns in ``2 * FAN`` slots per level. One is overwritten only long
after it was merged, so readers can finish and the number of folders stays
bounded. An empty file that names the segment is written last; a segment
without it does not count. A stop during a write or a merge therefore loses
nothing: the micro-batch runs again and writes the same segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapfill.sources.sinks import file_system

FAN = 8
_MARK = "_segment-"


def _segments(spark: SparkSession, store: str) -> dict[tuple[int, int], str]:
    """The folder of each complete segment, by level and number."""
    fs, marks = file_system(spark, f"{store}/level=*/slot=*/{_MARK}*")
    paths = [f.getPath() for f in fs.globStatus(marks) or []]
    level = [int(p.getParent().getParent().getName().removeprefix("level=")) for p in paths]
    return {(k, int(p.getName().removeprefix(_MARK))): p.getParent().toString() for k, p in zip(level, paths)}


def _covering(segments: dict[tuple[int, int], str], before: int | None) -> list[str]:
    """The fewest folders that hold each micro-batch before ``before``, by default all, once."""
    end = max(((number + 1) * FAN**level for level, number in segments), default=0) if before is None else before
    levels, at, folders = sorted({level for level, _ in segments}, reverse=True), 0, []
    while at < end:
        fitting = (k for k in levels if at % FAN**k == 0 and at + FAN**k <= end and (k, at // FAN**k) in segments)
        level = next(fitting, None)
        if level is None:
            raise RuntimeError(f"the store lacks micro-batch {at}; was it filled from another checkpoint?")
        folders.append(segments[level, at // FAN**level])
        at += FAN**level
    return folders


def _read(spark: SparkSession, store: str, schema: StructType | str, folders: list[str]) -> DataFrame:
    none = spark.createDataFrame([], schema)
    if not folders:
        return none
    return spark.read.schema(none.schema).option("basePath", store).parquet(*folders).select(*none.columns)


def _write(rows: DataFrame, store: str, level: int, number: int, by: Sequence[str]) -> None:
    folder = f"{store}/level={level}/slot={number % (2 * FAN)}"
    rows = rows.hint("rebalance", *by) if by else rows
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(folder)
    fs, mark = file_system(rows.sparkSession, f"{folder}/{_MARK}{number}")
    fs.create(mark, True).close()


def add_batch(rows: DataFrame, batch_id: int, store: str, combine: Callable[[DataFrame], DataFrame] | None = None, by: Sequence[str] = ()) -> None:
    """Store the rows of a micro-batch, in place of an earlier attempt, and merge segments that are due.

    ``combine`` condenses the rows of several micro-batches and keeps their
    columns; without it all rows stay. ``by`` partitions the files.
    """
    spark, schema = rows.sparkSession, rows.schema
    _write(rows, store, 0, batch_id, by)
    level = 1
    while (batch_id + 1) % FAN**level == 0:
        number, segments = (batch_id + 1) // FAN**level - 1, _segments(spark, store)
        merged = _read(spark, store, schema, [segments[level - 1, number * FAN + k] for k in range(FAN)])
        _write(combine(merged) if combine else merged, store, level, number, by)
        level += 1


def read_batches(spark: SparkSession, store: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """The rows of all micro-batches, or of those before one; no rows if none is stored yet."""
    return _read(spark, store, schema, _covering(_segments(spark, store), before))


def read_batch(spark: SparkSession, store: str, schema: StructType | str, batch_id: int) -> DataFrame:
    """The rows of one of the latest micro-batches."""
    return _read(spark, store, schema, [_segments(spark, store)[0, batch_id]])
