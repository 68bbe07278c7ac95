"""Writers and merged stores: reruns, batch order, reloads and read-back."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from gapfill.sources import sinks
from gapfill.sources import tables as T
from tests.conftest import data_root


def _small(name):
    return os.path.join(data_root(), name)


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_per_ticker_rerun_replaces_only_written_tickers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    a = spark.createDataFrame([("A", 1), ("B", 2)], "ticker string, date int")
    sinks.write_per_ticker(a, path, order_by=["date"])
    sinks.write_per_ticker(spark.createDataFrame([("A", 9)], "ticker string, date int"), path, order_by=["date"])
    got = _sorted_rows(spark.read.schema("date int, ticker string").parquet(path))
    assert got == [(2, "B"), (9, "A")]


def test_single_csv_is_one_sorted_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    df = spark.range(200).repartition(7).select(
        (F.lit(200) - F.col("id")).alias("date"), F.lit("T").alias("ticker")
    )
    sinks.write_single_csv(df, path, ["date", "ticker"])
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "date,ticker"
    assert [int(x.split(",")[0]) for x in lines[1:]] == list(range(1, 201))


def test_a_report_reads_back_as_written_and_replaces_the_last_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    rows = [("A.NS", "2024-12-27", 'R, "the" M\nand  Co ', 0.1 + 0.2), ("B.NS", "2024-12-26", "", None), ("C.NS", "2024-12-26", None, -0.0)]
    df = spark.createDataFrame(rows, "ticker string, date string, name string, x double").withColumn("at", F.to_timestamp_ntz(F.lit("2024-12-27 09:15:00")))
    sinks.stored_report(df.limit(1), path)
    assert sorted(map(str, sinks.stored_report(df, path).collect())) == sorted(map(str, df.collect()))
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
