"""Hand-worked report cases: one ticker per case, previous close on
2024-12-26, the open and the bars on 2024-12-27 (times local)."""

from __future__ import annotations

import datetime as dt

import pytest

from gapfill.operators import daily as D
from gapfill.operators import outcomes as O

NAN = float("nan")

# case: (previous close, open, [(local HH:MM, close), ...])
CASES = {
    "MIX": (100.0, 95.0, [("09:15", 96.0), ("09:20", 99.5), ("09:25", 101.0)]),
    "ALL": (100.0, 95.0, [("09:15", 99.5), ("09:20", 100.5)]),
    "LOSE": (100.0, 95.0, [("09:15", 96.0), ("09:20", 98.5), ("09:25", 97.0)]),
    "TIE": (100.0, 95.0, [("09:15", 98.0), ("09:20", 98.0)]),
    "TOUCH": (100.0, 95.0, [("09:15", 97.0), ("09:20", 99.0)]),
    "FLAT": (100.0, 95.0, [("09:15", 99.0)]),
    "LATE": (100.0, 95.0, [("12:25", 96.0), ("12:30", 105.0)]),
    "NULLHIT": (100.0, 95.0, [("09:15", None), ("09:20", 99.5)]),
    "NULLONLY": (100.0, 95.0, [("09:15", None)]),
    "F32": (100.0, 92.0, [("09:15", 95.0), ("09:20", 98.4)]),
    "EDGE": (100.0, 98.0, [("09:15", 98.5)]),
    "NUM": (110.0, 104.5, [("09:15", 99.5), ("09:20", 100.5)]),
    "SMALL": (100.0, 98.5, [("09:15", 101.0)]),
    "DEEP": (100.0, 91.0, [("09:15", 101.0)]),
    "NOBARS": (100.0, 95.0, []),
}

# Expected (outcome, local bar time) or None for no row.
DEFAULT = {
    "MIX": ("win", "09:20"), "ALL": ("win", "09:15"), "LOSE": ("lose", "09:20"), "TIE": ("lose", "09:15"),
    "TOUCH": ("lose", "09:20"), "FLAT": ("lose", "09:15"), "LATE": ("lose", "12:25"), "NULLHIT": ("win", "09:20"),
    "NULLONLY": None, "F32": ("lose", "09:20"), "EDGE": ("lose", "09:15"), "NUM": ("lose", "09:20"),
    "SMALL": None, "DEEP": None, "NOBARS": None,
}
COMPAT = {
    "MIX": ("Win", "09:20"), "ALL": None, "LOSE": ("lose", "09:20"), "TIE": ("lose", "09:15"),
    "TOUCH": ("lose", "09:15"), "FLAT": None, "LATE": ("lose", "12:25"), "NULLHIT": ("Win", "09:20"),
    "NULLONLY": None, "F32": None, "EDGE": ("lose", "09:15"), "NUM": ("lose", "09:20"),
    "SMALL": None, "DEEP": None, "NOBARS": None,
}


def _utc(day: dt.date, hhmm: str) -> dt.datetime:
    h, m = (int(x) for x in hhmm.split(":"))
    local = dt.datetime(day.year, day.month, day.day, h, m)
    return (local - dt.timedelta(hours=5, minutes=30)).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def joined(spark):
    d1, d2 = dt.date(2024, 12, 26), dt.date(2024, 12, 27)
    daily_rows, bar_rows = [], []
    for name, (prev, open_, bars) in CASES.items():
        t = f"{name}.NS"
        daily_rows += [(t, d1, prev, prev, 1000), (t, d2, open_, open_, 1000)]
        bar_rows += [(t, _utc(d2, hhmm), open_, close, 10) for hhmm, close in bars]
    daily = spark.createDataFrame(daily_rows, "ticker string, date date, open double, close double, volume long")
    bars = spark.createDataFrame(
        bar_rows, "ticker string, ts timestamp, open double, close double, volume long"
    )
    sessions = D.gap_screen(D.daily_features(daily))
    return O.join_session_bars(sessions, O.session_bars(bars))


def _result(df):
    out = {}
    for r in df.collect():
        out[r.ticker[:-3]] = (r.final_outcome, r.bar_ts.strftime("%H:%M"))
    return out


def test_default_rules(joined):
    got = _result(O.decide(joined))
    assert got == {k: v for k, v in DEFAULT.items() if v is not None}


def test_compat_rules(joined):
    got = _result(O.decide_compat(joined))
    assert got == {k: v for k, v in COMPAT.items() if v is not None}


def test_default_wins_equal_first_cross(joined):
    wins = {r.ticker: r.bar_ts for r in O.decide(joined).where("final_outcome = 'win'").collect()}
    cross = {r.ticker: r.bar_ts for r in O.first_cross(joined).collect()}
    assert wins == cross


def test_gap_boundaries_are_inclusive(joined):
    screened = {r.ticker[:-3]: r.gap_percent for r in joined.select("ticker", "gap_percent").distinct().collect()}
    assert screened["F32"] == -8.0 and screened["EDGE"] == -2.0
    assert "SMALL" not in screened and "DEEP" not in screened
