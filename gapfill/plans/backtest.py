"""Studies over the whole 5-minute history: a backtest of the gap-fill trade,
win rates by weekday, time to recovery, and a watchlist for each morning.

The history is the archive of earlier sessions and the recent bars together;
where both hold a bar, the recent one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.config import CUTOFF
from gapfill.operators import backtest as B
from gapfill.operators import forecast as R
from gapfill.operators import outcomes as O
from gapfill.plans.daily import GAP_DOWN_SESSIONS_SQL, gap_down_sessions
from gapfill.plans import sql
from gapfill.session import job_dir
from gapfill.sources import tables as T


def _history(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    """All bars before the cutoff; recent ones have the higher priority."""

    def bars(table: str, priority: int) -> DataFrame:
        raw = T.with_nan_as_null(T.read_table(spark, data_dir, table), T.BAR_PRICE_COLUMNS)
        return O.session_bars(raw, cutoff).select("ticker", "date", "bar_ts", "bar_close", F.lit(priority).alias("priority"))

    return bars("intraday_archive", 0).unionByName(bars("intraday_bars", 1))


def gap_fill_trades(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """One trade for every gap-down session with bars: open, sale time, sale price and return."""
    return B.session_trades(gap_down_sessions(spark, data_dir), _history(spark, data_dir, cutoff))


def gap_recovery_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """How much of its gap every gap-down session wins back by the cutoff, and what was forecast at 09:30."""
    return R.with_forecast(R.recoveries(gap_down_sessions(spark, data_dir), _history(spark, data_dir, cutoff)))


def gap_fill_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the list of trades and follow the capital over their dates.

    The list goes to ``out_dir``, by default a new folder under the session's
    checkpoint folder.
    """
    path = out_dir or job_dir(spark, "gap_fill_trades")
    trades = gap_fill_trades(spark, data_dir)
    trades.withColumnRenamed("bar_ts", "sale_time").write.parquet(path)
    return B.capital_by_date(spark.read.parquet(path))


def gap_fill_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of gap-down sessions by weekday."""
    return B.by_weekday(gap_fill_trades(spark, data_dir))


def gap_fill_time_to_target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from the open to the first hit, in quarter hours, by depth of the gap."""
    return B.time_to_target(gap_fill_trades(spark, data_dir))


def morning_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap-down session with the record of earlier ones, as known at its open."""
    return B.watchlist(gap_down_sessions(spark, data_dir), gap_fill_trades(spark, data_dir))


# Trades of all gap-down sessions; minutes run from 09:15 local time to the first hit.
_TRADES = f"""gap_down AS ({GAP_DOWN_SESSIONS_SQL}),
history AS (
  SELECT DISTINCT ticker, ts, {sql.nan_null('close')} FROM intraday_bars
  UNION ALL
  SELECT DISTINCT ticker, ts, {sql.nan_null('close')} FROM intraday_archive a
  WHERE NOT EXISTS (SELECT 1 FROM intraday_bars b WHERE b.ticker = a.ticker AND b.ts = a.ts)
),
trades AS (
  SELECT s.ticker, s.date, s.gap_percent, s.open,
         bool_or(h.close > s.gap_target) AS won,
         COALESCE(arg_min(h.close, h.ts) FILTER (h.close > s.gap_target), arg_max(h.close, h.ts)) / s.open - 1 AS ret,
         (min({sql.micros_of_day('h.ts')}) FILTER (h.close > s.gap_target) - 33300000000) / 60000000.0 AS minutes
  FROM gap_down s JOIN history h ON h.ticker = s.ticker AND CAST({sql.local_ts('h.ts')} AS DATE) = s.date
  WHERE h.close IS NOT NULL AND {sql.micros_of_day('h.ts')} < 45000000000
  GROUP BY s.ticker, s.date, s.gap_percent, s.open
)"""

# Capital after each date with trades.
GAP_FILL_BACKTEST_SQL = f"""WITH {_TRADES},
days AS (SELECT date, count(*) AS trades, count(*) FILTER (won) AS wins, avg(ret) AS mean_return FROM trades GROUP BY date),
grown AS (SELECT *, product(1 + mean_return) OVER (ORDER BY date) AS capital FROM days)
SELECT *, greatest(1.0::DOUBLE, max(capital) OVER (ORDER BY date)) AS peak_capital FROM grown"""

# Win rate per ISO weekday.
GAP_FILL_BY_WEEKDAY_SQL = f"""WITH {_TRADES}
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS sessions, count(*) FILTER (won) AS wins,
       count(*) FILTER (won) / count(*) AS win_rate
FROM trades GROUP BY 1"""

# First hits per gap depth and quarter hour.
GAP_FILL_TIME_TO_TARGET_SQL = f"""WITH {_TRADES},
placed AS (
  SELECT CAST(least(greatest(floor(gap_percent), -8), -3) AS INTEGER) AS bucket, CAST(floor(minutes / 15) * 15 AS INTEGER) AS m FROM trades
)
SELECT bucket, m AS minutes_from, count(*) AS hits,
       (SELECT count(*) FROM placed q WHERE q.bucket = p.bucket AND q.m <= p.m)
       / (SELECT count(*) FROM placed q WHERE q.bucket = p.bucket) AS reached_share
FROM placed p WHERE m IS NOT NULL GROUP BY bucket, m"""

# Gap-down sessions with the record of earlier dates.
MORNING_WATCHLIST_SQL = f"""WITH {_TRADES}
SELECT s.ticker, s.date, s.gap_percent, s.gap_target,
       (SELECT count(*) FROM gap_down g WHERE g.date = s.date) AS same_day,
       (SELECT count(*) FROM trades t WHERE t.ticker = s.ticker AND t.date < s.date) AS past_sessions,
       (SELECT count(*) FROM trades t WHERE t.ticker = s.ticker AND t.date < s.date AND t.won) AS past_wins,
       (SELECT avg(t.minutes) FROM trades t WHERE t.ticker = s.ticker AND t.date < s.date AND t.won) AS past_minutes,
       (SELECT count(*) FROM trades t WHERE t.date < s.date) AS market_sessions,
       (SELECT count(*) FROM trades t WHERE t.date < s.date AND t.won) AS market_wins
FROM gap_down s"""
