"""Operator edge cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gapfill.functions.clock import local_date, local_time, parse_local_text, utc_text_to_local_text
from gapfill.operators import daily as D
from gapfill.operators import intraday as B
from gapfill.sources.symbols import listed_tickers

UTC = dt.timezone.utc


def _daily(spark, rows):
    return spark.createDataFrame(rows, "ticker string, date date, open double, close double, volume long")


def test_first_row_has_no_previous_close_and_tickers_do_not_mix(spark):
    rows = [("A", dt.date(2024, 1, 1), 10.0, 11.0, 1), ("B", dt.date(2024, 1, 2), 20.0, 21.0, 1)]
    out = {r.ticker: r for r in D.daily_features(_daily(spark, rows)).collect()}
    assert out["A"].prev_close is None and out["A"].gap_percent is None
    assert out["B"].prev_close is None


def test_previous_close_follows_dates_not_row_order(spark):
    rows = [("A", dt.date(2024, 1, 8), 95.0, 96.0, 1), ("A", dt.date(2024, 1, 5), 99.0, 100.0, 1)]
    monday = [r for r in D.daily_features(_daily(spark, rows)).collect() if r.date == dt.date(2024, 1, 8)][0]
    assert monday.prev_close == 100.0
    assert monday.gap_percent == pytest.approx(-5.0)
    assert monday.gap_target == pytest.approx(100.0 + 0.2 * (95.0 - 100.0))


def test_zero_previous_close_gives_null_gap(spark):
    rows = [("A", dt.date(2024, 1, 1), 1.0, 0.0, 1), ("A", dt.date(2024, 1, 2), 1.0, 1.0, 1)]
    second = [r for r in D.daily_features(_daily(spark, rows)).collect() if r.date == dt.date(2024, 1, 2)][0]
    assert second.gap_percent is None


def test_rolling_mean_skips_nulls(spark):
    rows = [("A", dt.date(2024, 1, d), 1.0, 1.0, v) for d, v in [(1, 10), (2, None), (3, 30)]]
    got = [r.avg_volume_30 for r in D.daily_features(_daily(spark, rows)).orderBy("date").collect()]
    assert got == [10.0, 10.0, 20.0]


def test_rolling_mean_uses_thirty_rows(spark):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, i + 1) for i in range(31)]
    got = [r.avg_volume_30 for r in D.daily_features(_daily(spark, rows)).orderBy("date").collect()]
    assert got[29] == 15.5 and got[30] == 16.5


def test_relative_volume_of_zero_mean_is_null(spark):
    rows = [("A", dt.date(2024, 1, 1), 1.0, 1.0, 0)]
    assert D.relative_volume(_daily(spark, rows)).collect()[0].relative_volume is None


def test_volume_null_audit_flags(spark):
    rows = [("A", dt.date(2024, 1, d), 1.0, 1.0, v) for d, v in [(1, None), (2, 10), (3, None)]]
    got = {r.date.day: (r.volume_missing, r.avg_missing) for r in D.volume_null_audit(_daily(spark, rows)).collect()}
    assert got == {1: (True, True), 3: (True, False)}


def test_volume_null_audit_requires_volume(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 1))], "ticker string, date date")
    with pytest.raises(ValueError, match="volume"):
        D.volume_null_audit(df)


def _bars(spark, rows):
    return spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, close double, volume long")


def _at(h, m, day=27):
    return (dt.datetime(2024, 12, day, h, m) - dt.timedelta(hours=5, minutes=30)).replace(tzinfo=UTC)


def test_local_time_and_date_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 27, 20, 0, tzinfo=UTC),)], "ts timestamp")
    r = df.select(local_time("ts").alias("t"), local_date("ts").alias("d")).collect()[0]
    assert r.t == dt.datetime(2024, 12, 28, 1, 30) and r.d == dt.date(2024, 12, 28)


def test_daylight_saving_gap_of_session_zone_does_not_move_times(spark):
    # 2024-03-10 02:30 does not exist in America/New_York, the tests' session zone.
    df = spark.createDataFrame([("2024-03-09 21:00:00",), ("junk",), ("2024-13-45 99:00:00",)], "t string")
    got = [r.l for r in df.select(utc_text_to_local_text("t").alias("l")).collect()]
    assert got == ["2024-03-10 02:30:00", None, None]


def test_stored_time_text_drops_offset(spark):
    df = spark.createDataFrame([("2024-12-27 09:15:00+00:00",), ("N/A",)], "t string")
    got = [r.p for r in df.select(parse_local_text("t").alias("p")).collect()]
    assert got == [dt.datetime(2024, 12, 27, 9, 15), None]


def test_listed_tickers_normalise_and_keep_awkward_symbols(spark):
    # Symbols made up for the test.
    rows = [("ABC", "EQ"), (" abc ", "BE"), ("NA", "EQ"), ("M&M", "EQ"), ("   ", "EQ"), ("", "EQ"), ("007", "EQ")]
    df = spark.createDataFrame(rows, "symbol string, series string")
    got = {r.ticker: r.series_count for r in listed_tickers(df).collect()}
    assert got == {"ABC.NS": 2, "NA.NS": 1, "M&M.NS": 1, "007.NS": 1}


def test_listed_tickers_require_symbol_column(spark):
    with pytest.raises(ValueError, match="symbol"):
        listed_tickers(spark.createDataFrame([("x",)], "name string"))


def test_rollups_take_first_open_and_last_known_close(spark):
    rows = [
        ("A", _at(9, 15), 10.0, 12.0, 9.0, 11.0, 5),
        ("A", _at(9, 20), 11.0, 13.0, 10.0, None, None),
        ("A", _at(9, 25), 12.0, 12.5, 8.0, None, 7),
    ]
    r = B.to_daily(_bars(spark, rows)).collect()[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.bars) == (10.0, 13.0, 8.0, 11.0, 12, 3)
    q = B.resample(_bars(spark, rows), 15).collect()[0]
    assert q.bucket_start == dt.datetime(2024, 12, 27, 9, 15) and q.bars == 3


def test_plans_use_no_python_functions(spark):
    from gapfill.plans import report

    import os
    from tests.conftest import data_root

    plan = report.gap_fill_report(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
