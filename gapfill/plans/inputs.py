"""Shared inputs of the jobs: cleaned tables and the derived tables several
jobs build on (listed tickers, daily features, screened sessions, company
attributes)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.config import AS_OF, CUTOFF, GAP_HIGH, GAP_LOW, LOOKBACK_MONTHS, REMAINING
from gapfill.functions.clock import local_midnight
from gapfill.operators import daily as D
from gapfill.operators import outcomes as O
from gapfill.sources import company as C
from gapfill.sources import tables as T
from gapfill.sources.symbols import listed_tickers, restrict_to_listed


def listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_tickers(T.read_table(spark, data_dir, "equity_list"))


def company(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.company_attributes(T.read_table(spark, data_dir, "company_records"))


def listed_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return restrict_to_listed(T.daily_bars(spark, data_dir), listed(spark, data_dir))


def features(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date = AS_OF,
    months: int = LOOKBACK_MONTHS,
    remaining: float = REMAINING,
) -> DataFrame:
    """Daily features of listed tickers over the trailing lookback.

    Both the listing and the lookback restrict the bars before any window
    runs, so the first kept row of a ticker has no previous close.
    """
    bars = D.lookback(listed_daily_bars(spark, data_dir), as_of, months)
    return D.daily_features(bars, remaining)


def sessions(
    spark: SparkSession,
    data_dir: str,
    lo: float = GAP_LOW,
    hi: float = GAP_HIGH,
    remaining: float = REMAINING,
) -> DataFrame:
    """Screened gap-down sessions of the default daily feature job."""
    return D.gap_screen(features(spark, data_dir, remaining=remaining), lo, hi)


def joined_bars(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, remaining: float = REMAINING) -> DataFrame:
    """Screened sessions with their pre-cutoff bars, NULL closes included.

    Only bars of the lookback are read, and only those of screened sessions
    are deduplicated.
    """
    before, last = D.lookback_dates()
    bars = T.with_nan_as_null(T.read_table(spark, data_dir, "intraday_bars"), T.BAR_PRICE_COLUMNS)
    bars = bars.where((F.col("ts") >= local_midnight(F.date_add(before, 1))) & (F.col("ts") < local_midnight(F.date_add(last, 1))))
    joined = O.join_session_bars(sessions(spark, data_dir, remaining=remaining), O.session_bars(bars, cutoff))
    return joined.dropDuplicates(["ticker", "bar_ts"])
