"""Streams fed in several files, out of order and restarted midway, end
with the same tables as the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gapfill.operators import trades as TR
from gapfill.plans import inputs as I
from gapfill.plans import report
from gapfill.sources import tables as T
from gapfill.streaming import bars as SB
from gapfill.streaming import common
from gapfill.streaming import trades as ST
from tests.conftest import data_root


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in stored row order (arrival order)."""
    with_pos = df.withColumn("_pos", F.monotonically_increasing_id())
    n = with_pos.count()
    w = Window.orderBy("_pos")
    ranked = with_pos.withColumn("_i", F.row_number().over(w))
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        ranked.where((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_pos", "_i").coalesce(1).write.parquet(
            os.path.join(folder, f"part{k:03d}")
        )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_trade_streams_survive_restart(spark, scratch_dir):
    data = os.path.join(data_root(), "sf0.001")
    raw = T.read_table(spark, data, "trades")
    src = os.path.join(scratch_dir, "feed")
    _split(spark, raw, src, 4)
    feed_files = sorted(os.listdir(src))
    staged = os.path.join(scratch_dir, "arrivals")
    os.makedirs(staged)
    work = os.path.join(scratch_dir, "work")

    def run():
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(staged + "/*")
        ST.start_trade_bars(stream, f"{work}/bars", f"{work}/bars_ckpt")
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(staged + "/*")
        ST.start_trade_ingest(stream, f"{work}/trades", f"{work}/trades_ckpt")

    for f in feed_files[:2]:
        os.rename(os.path.join(src, f), os.path.join(staged, f))
    run()
    for f in feed_files[2:]:
        os.rename(os.path.join(src, f), os.path.join(staged, f))
    run()  # restart from the checkpoints with the rest of the feed

    expected_bars = TR.five_minute_bars(T.distinct_trades(raw))
    got_bars = ST.read_trade_bars(spark, f"{work}/bars").select(*expected_bars.columns)
    assert _rows(got_bars.drop("volume")) == _rows(expected_bars.drop("volume"))
    assert _rows(got_bars.select("ticker", "bar_ts", "volume")) == _rows(expected_bars.select("ticker", "bar_ts", "volume"))
    stored = ST.read_trade_store(spark, f"{work}/trades")
    assert stored.count() == T.distinct_trades(raw).count()


def test_alerts_pick_earliest_hit_whatever_the_arrival_order(spark, scratch_dir):
    data = os.path.join(data_root(), "sf0.001")
    raw = T.read_table(spark, data, "intraday_bars")
    src = os.path.join(scratch_dir, "bars")
    _split(spark, raw.orderBy(F.col("ts").desc()), src, 3)  # newest bars first
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    work = os.path.join(scratch_dir, "alerts")
    SB.start_gap_fill_alerts(stream, I.sessions(spark, data), f"{work}/log", f"{work}/ckpt")
    got = SB.read_alerts(spark, f"{work}/log").select("ticker", "date", "bar_ts", "bar_close")
    wins = report.gap_fill_report(spark, data).where("final_outcome = 'win'").select("ticker", "date", "bar_ts", "bar_close")
    assert _rows(got) == _rows(wins)


DAILY = "ticker string, date date, open double, high double, low double, close double, adj_close double, volume long"
INTRADAY = "ticker string, ts timestamp, open double, high double, low double, close double, volume long"
TRADES = "trade_id long, ticker string, ts timestamp, price double, qty long"


@pytest.fixture(scope="module")
def feed(spark):
    """A data folder whose tables came in six small files each, with copies and late rows; all made up for the test."""
    folder = tempfile.mkdtemp(prefix="gapfill-feed-")
    day, start = dt.date(2024, 12, 2), dt.datetime(2024, 12, 2, 4)
    tables = {
        "equity_list": ("symbol string, series string", [[("AAA", "EQ"), ("BBB", "EQ")]]),
        "company_records": ("fetch_id long, ticker string, fetched_at timestamp, payload string", [[(1, "AAA.NS", start, '{"sector": "Energy"}')]]),
        "daily_bars": (DAILY, [[("AAA.NS", day + dt.timedelta(n), *[100.0 + n] * 5, n) for n in (9 - k, 8 - k)] for k in range(6)]),
        "intraday_bars": (INTRADAY, [[(t, start + dt.timedelta(hours=9 * n), *[100.0 + n] * 4, n) for n in (9 - k, 8 - k) for t in ("AAA.NS", "ZZZ.NS")] for k in range(6)]),
        "trades": (TRADES, [[(n, "AAA.NS", start + dt.timedelta(hours=9 * n), 100.0 + n, n) for n in (9 - k, 8 - k)] for k in range(6)]),
    }
    for name, (schema, files) in tables.items():
        for rows in files:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(T.table_path(folder, name))
    return folder


def test_trades_of_a_bar_meet_before_they_are_aggregated(spark, feed):
    plan = ST._bar_partials(T.read_table(spark, feed, "trades"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange") == plan.rindex("Exchange")


def test_a_backlog_of_large_files_is_one_micro_batch(spark, scratch_dir):
    folder = f"{scratch_dir}/trades.parquet"
    os.makedirs(folder)
    for k in range(3):  # made-up trades, in files that a gap before the footer makes 100 MB long
        row = (k, "AAA.NS", dt.datetime(2024, 12, 2, 4), 100.0, 1)
        spark.createDataFrame([row], TRADES).coalesce(1).write.parquet(f"{scratch_dir}/{k}")
        data = next(Path(f"{scratch_dir}/{k}").glob("*.parquet")).read_bytes()
        footer = int.from_bytes(data[-8:-4], "little") + 8
        with open(f"{folder}/{k}.parquet", "wb") as large:
            large.write(data[:-footer])
            large.seek(100 << 20)
            large.write(data[-footer:])
    got = ST.stream_session_volume(spark, scratch_dir, f"{scratch_dir}/work")
    assert [(r.trades, r.volume, r.traded_value) for r in got.collect()] == [(3, 3, 300.0)]
    assert [f for f in os.listdir(f"{scratch_dir}/work/checkpoint/commits") if f.isdigit()] == ["0"]
