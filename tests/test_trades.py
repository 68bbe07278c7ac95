"""Trade operators on small hand-built feeds (trades made up for the test)."""

from __future__ import annotations

import datetime as dt

from gapfill.operators import trades as TR
from gapfill.sources.tables import distinct_trades

UTC = dt.timezone.utc


def _t(h, m, s=0, us=0):
    return (dt.datetime(2024, 12, 27, h, m, s, us) - dt.timedelta(hours=5, minutes=30)).replace(tzinfo=UTC)


def _trades(spark, rows):
    return spark.createDataFrame(rows, "trade_id long, ticker string, ts timestamp, price double, qty long")


def test_bar_ties_and_copies(spark):
    rows = [
        (2, "A", _t(9, 15), 10.0, 5),
        (1, "A", _t(9, 15), 11.0, 5),   # same time, smaller id: opens the bar
        (3, "A", _t(9, 19, 59, 999999), 12.0, 0),
        (4, "A", _t(9, 19, 59, 999999), 9.0, 1),   # same time, larger id: closes the bar
        (4, "A", _t(9, 19, 59, 999999), 9.0, 1),   # re-sent copy
        (5, "A", _t(9, 20), 13.0, 2),   # on the boundary: next bar
    ]
    bars = {r.bar_ts: r for r in TR.five_minute_bars(distinct_trades(_trades(spark, rows))).collect()}
    first = bars[dt.datetime(2024, 12, 27, 9, 15)]
    assert (first.open, first.high, first.low, first.close, first.volume, first.trades) == (11.0, 12.0, 9.0, 9.0, 11, 4)
    assert bars[dt.datetime(2024, 12, 27, 9, 20)].trades == 1


def test_sessions_from_bars_equal_daily_from_trades(spark):
    rows = [(i, "A", _t(9 + i % 5, (7 * i) % 60, i % 60), 100.0 + (i * 37 % 11), 1 + i % 4) for i in range(1, 200)]
    t = distinct_trades(_trades(spark, rows))
    direct = {r.date: (r.open, r.high, r.low, r.close, r.volume) for r in TR.daily_bars(t).collect()}
    rolled = {r.date: (r.open, r.high, r.low, r.close, r.volume) for r in TR.sessions_from_bars(TR.five_minute_bars(t)).collect()}
    assert direct == rolled
    early = TR.five_minute_bars(t).where("hour(bar_ts) < 12 or hour(bar_ts) = 12 and minute(bar_ts) < 30").count()
    assert sum(len(r.bars) for r in TR.sessions_from_bars(TR.five_minute_bars(t)).collect()) == early > 0


def test_vwap_null_when_no_volume(spark):
    r = TR.daily_bars(_trades(spark, [(1, "A", _t(10, 0), 5.0, 0)])).collect()[0]
    assert r.vwap is None


def test_duplicate_audit(spark):
    rows = [(1, "A", _t(10, 0), 5.0, 0), (1, "A", _t(10, 0), 5.0, 0), (2, "A", _t(10, 1), 5.0, 3)]
    r = TR.duplicate_audit(_trades(spark, rows)).collect()[0]
    assert (r.rows, r.distinct_trades, r.resent_copies, r.zero_qty) == (3, 2, 1, 1)
