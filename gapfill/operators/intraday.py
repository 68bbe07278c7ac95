"""5-minute bar operators on the exchange's local clock: roll-ups, time-of-day
bands, per-session band highs and bar-to-bar gaps.

Sessions are (ticker, local date). Per-session windows partition by that key,
so a session's bars (at most a few dozen) are the largest unit of work and a
ticker with many sessions spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfill.config import SESSION_FIRST_BAR, SESSION_LAST_BAR
from gapfill.functions.clock import (
    local_bucket_start,
    local_date,
    local_micros_of_day,
    local_time,
    parse_time_of_day,
)
from gapfill.functions.prices import pct_change


def with_local_clock(bars: DataFrame) -> DataFrame:
    """Add bar_ts (local, zone-free), date (local session date) and tod
    (microseconds after local midnight)."""
    return bars.withColumns(
        {"bar_ts": local_time("ts"), "date": local_date("ts"), "tod": local_micros_of_day("ts")}
    )


def in_band(start: str, end: str, tod: str = "tod") -> Column:
    """Local time of day in [start, end], both ends inclusive."""
    return F.col(tod).between(F.lit(parse_time_of_day(start)), F.lit(parse_time_of_day(end)))


def regular(tod: str = "tod", first: str = SESSION_FIRST_BAR, last: str = SESSION_LAST_BAR) -> Column:
    """Bars starting in the regular session, first..last bar start."""
    return in_band(first, last, tod)


def between_times(bars: DataFrame, band_start: str = "12:00:00", band_end: str = "12:15:00") -> DataFrame:
    """Bars whose local time of day lies in the band, on any date."""
    return with_local_clock(bars).where(in_band(band_start, band_end)).select(
        "ticker", "bar_ts", "open", "high", "low", "close", "volume"
    )


def band_high(bars: DataFrame, band_start: str, band_end: str, name: str, keys=("ticker", "date")) -> DataFrame:
    """Attach to every bar the highest high of its session's bars in the band.

    ``keys=("ticker",)`` gives one value per ticker over the whole input
    instead of one per session.
    """
    local = with_local_clock(bars)
    w = Window.partitionBy(*keys)
    value = F.max(F.when(in_band(band_start, band_end), F.col("high"))).over(w)
    return local.select("ticker", "bar_ts", "high", value.alias(name))


def bar_gap_percent(bars: DataFrame) -> DataFrame:
    """Gap between each bar's open and the ticker's previous bar's close,
    continuing across session boundaries."""
    w = Window.partitionBy("ticker").orderBy("ts")
    return bars.select(
        "ticker",
        local_time("ts").alias("bar_ts"),
        "open",
        F.lag("close").over(w).alias("prev_bar_close"),
    ).withColumn("bar_gap_percent", pct_change("open", "prev_bar_close"))


def _last_non_null_close() -> Column:
    # max_by skips rows whose ordering value is NULL, so NULL closes never win.
    return F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts")))


def rollup(bars: DataFrame, key: Column, key_name: str) -> DataFrame:
    """OHLCV roll-up of bars by ticker and a derived key.

    open of the earliest bar, largest high, smallest low, close of the latest
    bar with a close, summed volume (NULL if all NULL) and distinct bars.
    min_by/max_by over a timestamp keep the aggregation hash-based and
    partial, so bars are combined in each task before the shuffle.
    """
    return bars.groupBy("ticker", key.alias(key_name)).agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        _last_non_null_close().alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    )


def to_daily(bars: DataFrame) -> DataFrame:
    """One daily bar per ticker and local session date, all bars included."""
    return rollup(bars, local_date("ts"), "date")


def resample(bars: DataFrame, minutes: int) -> DataFrame:
    """Bars of ``minutes`` on the local clock, buckets aligned to local midnight."""
    out = rollup(bars, local_bucket_start("ts", minutes), "bucket_start")
    return out


def session_open_close(bars: DataFrame) -> DataFrame:
    """Per session with a regular bar: first regular open and the close of the
    latest regular bar with a close (NULL if none)."""
    local = with_local_clock(bars).where(regular())
    return local.groupBy("ticker", "date").agg(
        F.min_by("open", "ts").alias("first_open"),
        _last_non_null_close().alias("last_close"),
    )


def overnight_gaps(bars: DataFrame) -> DataFrame:
    """First regular open of each session against the previous session's last
    regular close; each ticker's first session has no row."""
    s = session_open_close(bars)
    w = Window.partitionBy("ticker").orderBy("date")
    return (
        s.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_last_close", F.lag("last_close").over(w))
        .where(F.col("prev_date").isNotNull())
        .select(
            "ticker", "date", "prev_date", "first_open", "prev_last_close",
            pct_change("first_open", "prev_last_close").alias("overnight_gap_percent"),
        )
    )


def regular_session_bars(bars: DataFrame) -> DataFrame:
    """Per session, open/close/high/low of its regular bars (for reconciling)."""
    local = with_local_clock(bars).where(regular())
    return local.groupBy("ticker", "date").agg(
        F.min_by("open", "ts").alias("open_bars"),
        F.max_by("close", "ts").alias("close_bars"),
        F.max("high").alias("high_bars"),
        F.min("low").alias("low_bars"),
    )


def _differs(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) != F.col(b), F.lit(True))


def reconcile_daily(daily: DataFrame, bars: DataFrame) -> DataFrame:
    """Sessions where the daily bar disagrees with its own regular 5-minute bars."""
    agg = regular_session_bars(bars)
    joined = daily.select("ticker", "date", "open", "close", "high", "low").join(agg, ["ticker", "date"], "inner")
    flagged = joined.select(
        "ticker", "date", "open", "close", "high", "low",
        "open_bars", "close_bars", "high_bars", "low_bars",
        _differs("open", "open_bars").alias("open_diff"),
        _differs("close", "close_bars").alias("close_diff"),
        _differs("high", "high_bars").alias("high_diff"),
        _differs("low", "low_bars").alias("low_diff"),
    )
    return flagged.where(F.col("open_diff") | F.col("close_diff") | F.col("high_diff") | F.col("low_diff"))


def volume_so_far(bars: DataFrame) -> DataFrame:
    """Each bar's session volume so far and what the ticker's earlier sessions had traded by that time.

    Every session of a ticker gets a row for every time of day at which the
    ticker ever has a bar, so a session without a bar there still counts. That
    grid has sessions x times rows, about as many as there are bars, where
    pairing sessions would grow with their square.
    """
    local = with_local_clock(bars).select("ticker", "date", "tod", "bar_ts", "volume")
    grid = local.select("ticker", "date").distinct().join(local.select("ticker", "tod").distinct(), "ticker")
    grid = grid.join(local, ["ticker", "date", "tod"], "left")
    by_now = Window.partitionBy("ticker", "date").orderBy("tod").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumn("volume_so_far", F.coalesce(F.sum("volume").over(by_now), F.lit(0)))
    earlier = Window.partitionBy("ticker", "tod").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumns({"earlier_sessions": F.count("*").over(earlier), "usual_volume": F.avg("volume_so_far").over(earlier)})
    relative = F.when(F.col("usual_volume") != 0, F.col("volume_so_far") / F.col("usual_volume"))
    return grid.where("bar_ts is not null").select(
        "ticker", "bar_ts", "volume_so_far", "earlier_sessions", "usual_volume", relative.alias("relative_volume")
    )
