"""Missing data, repaired bars, order fills and nightly runs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gapfill.operators.coverage import repaired_bars, runs_without_data
from gapfill.operators.fills import order_fills
from gapfill.plans import nightly
from tests.conftest import data_root

DAY = dt.date(2024, 12, 2)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _days(*numbers):
    return [dt.date(2024, 12, n) for n in numbers]


def test_runs_cross_days_without_trading(spark):
    dates = spark.createDataFrame([(d,) for d in _days(2, 3, 6, 9, 10)], "date date")
    listed = spark.createDataFrame([("A", _days(1)[0]), ("B", _days(4)[0]), ("C", None), ("D", _days(20)[0])], "ticker string, listing_date date")
    usable = spark.createDataFrame([("A", d) for d in _days(2, 2, 9, 15)] + [("B", d) for d in _days(2, 6, 9, 10)] + [("X", DAY)], "ticker string, date date")
    expected = [("A", *_days(3, 6), 2), ("A", *_days(10, 10), 1), ("C", *_days(2, 10), 5)]
    assert _rows(runs_without_data(listed, usable, dates)) == sorted(expected, key=str)
    assert _rows(runs_without_data(listed, usable, dates.limit(0))) == []


def _at(text):
    return dt.datetime.combine(DAY, dt.time.fromisoformat(text))


def test_damaged_bars_come_from_trades_or_the_last_price(spark):
    schema = "ticker string, bar_ts timestamp_ntz, open double, high double, low double, close double, volume long"
    given = [
        ("A", _at("09:20"), 1.0, 2.0, 1.0, 2.0, None, 1),
        ("A", _at("09:25"), 5.0, 5.0, 5.0, 5.0, 9, 0),  # the bar of higher priority counts, though it is damaged
        ("A", _at("09:25"), None, 5.0, 5.0, 5.0, 9, 1),
        ("A", _at("15:30"), 7.0, 7.0, 7.0, 7.0, 7, 1),
        ("B", _at("15:30"), 7.0, 7.0, 7.0, 7.0, 7, 1),
    ]
    built = [("A", _at("09:25"), 3.0, 4.0, 3.0, 4.0, 6), ("A", _at("09:20"), 9.0, 9.0, 9.0, 9.0, 9)]
    rows = repaired_bars(spark.createDataFrame(given, f"{schema}, priority int"), spark.createDataFrame(built, schema)).orderBy("bar_ts").collect()
    assert len(rows) == 75 and {r.ticker for r in rows} == {"A"}
    assert rows[0].bar_ts == _at("09:15") and rows[-1].bar_ts == _at("15:25")
    assert [tuple(r)[2:] for r in rows[:4]] == [
        (None, None, None, None, None, "none"),
        (1.0, 2.0, 1.0, 2.0, None, "provider"),
        (3.0, 4.0, 3.0, 4.0, 6, "trades"),
        (4.0, 4.0, 4.0, 4.0, 0, "carried"),
    ]


def test_an_order_takes_its_share_of_each_trade(spark):
    utc = dt.datetime(2024, 12, 2, 3, 45, tzinfo=dt.timezone.utc)  # 09:15 at the exchange
    trades = [(k, "A", utc + dt.timedelta(seconds=s), p, q) for k, s, p, q in [
        (1, -1, 1.0, 999), (2, 0, 10.0, 5), (3, 61, 11.0, 0), (4, 62, 12.0, 10), (6, 63, 14.0, 50), (5, 63, 13.0, 3), (7, 300, 20.0, 100),
    ]]
    trades = spark.createDataFrame([*trades, (8, "B", utc, 3.0, 5)], "trade_id long, ticker string, ts timestamp, price double, qty long")
    sessions = spark.createDataFrame([("A", DAY, 40_000.0), ("B", DAY, 200_000.0), ("C", DAY, 1.0)], "ticker string, date date, open double")
    a, b = sorted(order_fills(sessions, trades).collect())
    # Two shares need 20 traded ones: 5, 10, 3, and 2 of the next 50.
    price = (5 * 10 + 10 * 12 + 3 * 13 + 2 * 14) / 20
    assert tuple(a) == ("A", DAY, 2, 2.0, price, _at("09:16:03"), price / 40_000)
    assert tuple(b) == ("B", DAY, 1, 0.5, 3.0, None, 3.0 / 200_000)


def test_nights_run_late_or_again_give_the_same_report(spark, scratch_dir):
    data, store = os.path.join(data_root(), "sf0.001"), os.path.join(scratch_dir, "nights")
    late = dt.date(2024, 12, 27)  # the night with the most outcomes
    nightly.run_nights(spark, data, store, [dt.date(2024, 12, 30), late])
    first = _rows(nightly.read_report(spark, store))
    assert any(r[1] == late for r in first)
    nightly.run_nights(spark, data, store, [late])
    assert _rows(nightly.read_report(spark, store)) == first
    whole = nightly.nightly_study_run(spark, data, store)  # goes on with the nights that are missing
    assert _rows(whole.where(F.col("date").isin(late, dt.date(2024, 12, 30)))) == first
