"""Inputs that once broke a job: empty lists, text behind JSON, long CSV fields, tables in folders, late trades."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gapfill.sources.company import payload_is_object, quarantined_records
from gapfill.sources.symbols import listed_tickers
from gapfill.streaming import bars, trades

EQUITY = "symbol string, series string"


def test_an_empty_equity_list_is_an_error(spark):
    with pytest.raises(ValueError, match="empty"):
        listed_tickers(spark.createDataFrame([], EQUITY))


def test_only_one_whole_object_is_a_valid_payload(spark):
    # Made-up payloads.
    cases = {'{"sector":"X"}': True, "{}": True, ' {"a":[1,{"b":2}]} ': True, '{"sector":"X"} junk': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, '{"a":1},"b":2': False, '{"a":1}}': False, '{"a":': False, "[1]": False, "": False}
    rows = spark.createDataFrame([(i, "T", None, p) for i, p in enumerate([*cases, None])], "fetch_id long, ticker string, fetched_at timestamp, payload string")
    got = {r.payload: r.ok for r in rows.select("payload", payload_is_object("payload").alias("ok")).collect()}
    assert got == cases | {None: False}
    assert {r.payload for r in quarantined_records(rows).collect()} == {p for p, ok in got.items() if not ok}


def made_up_trades(day: int) -> list[tuple]:
    at = dt.datetime(2024, 12, day, 5)
    return [(day * 1000 + i, "T.NS", at + dt.timedelta(seconds=i), 100.0 + i, 10) for i in range(300)]


@pytest.mark.parametrize("days", [[2, 3, 4, 5], [5, 4, 3, 2]])
def test_a_trade_folder_in_any_order_loses_nothing(spark, scratch_dir, days):
    for day in days:
        rows = made_up_trades(day) + made_up_trades(days[0])[:50]  # copies of earlier trades
        frame = spark.createDataFrame(rows, "trade_id long, ticker string, ts timestamp, price double, qty long")
        frame.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/trades.parquet")
    stored = trades.stream_ingest_trades(spark, scratch_dir, f"{scratch_dir}/ingest")
    assert stored.count() == stored.select("trade_id").distinct().count() == 1200
    assert trades.stream_trades_5min_bars(spark, scratch_dir, f"{scratch_dir}/bars").agg(F.sum("trades")).first()[0] == 1200
    assert trades.stream_session_volume(spark, scratch_dir, f"{scratch_dir}/volume").agg(F.sum("volume")).first()[0] == 12000


def test_batches_without_a_listed_ticker(spark, scratch_dir):
    frame = spark.createDataFrame([("Z.NS", dt.datetime(2024, 12, 2, 5), 1.0, 1.0, 1.0, 1.0, 1)], "ticker string, ts timestamp, open double, high double, low double, close double, volume long")
    for _ in range(2):
        frame.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/intraday_bars.parquet")
    spark.createDataFrame([("A", "EQ")], EQUITY).write.parquet(f"{scratch_dir}/equity_list.parquet")
    spark.createDataFrame([], "fetch_id long, ticker string, fetched_at timestamp, payload string").write.parquet(f"{scratch_dir}/company_records.parquet")
    assert bars.stream_intraday_enriched(spark, scratch_dir, f"{scratch_dir}/work").count() == 0
