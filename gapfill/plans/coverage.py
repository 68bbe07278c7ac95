"""Jobs that find and fill what the downloaded bars lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.config import TICKER_SUFFIX
from gapfill.functions.clock import local_date, local_time
from gapfill.operators import coverage as C
from gapfill.operators import trades as TR
from gapfill.plans import sql
from gapfill.plans.trades import TRADES_TO_5MIN_BARS_SQL
from gapfill.session import job_dir
from gapfill.sources import tables as T
from gapfill.sources.symbols import normalise_symbol


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date ranges for which each listed ticker's daily ('1d') or 5-minute ('5m') bars must be fetched again.

    A date counts as a trading date if any ticker traded on it. 5-minute bars
    are only expected within the span of dates that the provider delivered.
    """
    symbols = T.read_table(spark, data_dir, "equity_list").select(normalise_symbol("symbol").alias("symbol"), "listing_date").where("symbol <> ''")
    listed = symbols.groupBy(F.concat("symbol", F.lit(TICKER_SUFFIX)).alias("ticker")).agg(F.min("listing_date").alias("listing_date"))
    daily = T.with_nan_as_null(T.read_table(spark, data_dir, "daily_bars"), ["open", "close"])
    dates = daily.where("volume > 0").select("date").distinct()
    bars = T.with_nan_as_null(T.read_table(spark, data_dir, "intraday_bars"), ["close"]).select("ticker", local_date("ts").alias("date"), "close")
    first, last = (bars.agg(f("date")).scalar() for f in (F.min, F.max))
    parts = {
        "1d": C.runs_without_data(listed, daily.where("open is not null and close is not null").select("ticker", "date"), dates),
        "5m": C.runs_without_data(listed, bars.where("close is not null").select("ticker", "date"), dates.where(F.col("date").between(first, last))),
    }
    one, other = (runs.select("ticker", F.lit(size).alias("bar_size"), "from_date", "to_date", "sessions") for size, runs in parts.items())
    return one.unionByName(other)


def repair_5min_bars(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Complete the 5-minute history from trades and earlier prices, store it by session date, and return the store."""

    def provider(table: str, priority: int) -> DataFrame:
        bars = T.with_nan_as_null(T.read_table(spark, data_dir, table), T.BAR_PRICE_COLUMNS)
        return bars.withColumns({"bar_ts": local_time("ts"), "priority": F.lit(priority)})

    bars = provider("intraday_archive", 0).unionByName(provider("intraday_bars", 1))
    repaired = C.repaired_bars(bars, TR.five_minute_bars(T.trades(spark, data_dir)))
    store = store or job_dir(spark, "repaired_5min_bars")
    by_date = repaired.withColumn("session_date", F.to_date("bar_ts")).hint("rebalance", F.col("session_date"))
    by_date.write.mode("overwrite").partitionBy("session_date").parquet(store)
    return spark.read.schema(repaired.schema).parquet(store).select(*repaired.columns)


def _runs_sql(size: str, usable: str, dates: str) -> str:
    return f"""SELECT ticker, '{size}' AS bar_size, min(date) AS from_date, max(date) AS to_date, count(*) AS sessions FROM (
  SELECT l.ticker, d.date, d.n - row_number() OVER (PARTITION BY l.ticker ORDER BY d.date) AS run
  FROM since l JOIN (SELECT date, row_number() OVER (ORDER BY date) AS n FROM {dates}) d
    ON l.listing_date IS NULL OR d.date >= l.listing_date
  WHERE NOT EXISTS (SELECT 1 FROM {usable} u WHERE u.ticker = l.ticker AND u.date = d.date))
GROUP BY ticker, run"""


# Runs of trading dates without usable daily or 5-minute bars, from a grid of tickers and dates.
REFETCH_PLAN_SQL = f"""WITH {sql.DAILY_CLEAN_CTE}, {sql.INTRADAY_CLEAN_CTE},
since AS (
  SELECT upper({sql.TRIM}) || '.NS' AS ticker, min(listing_date) AS listing_date
  FROM equity_list WHERE {sql.TRIM} <> '' GROUP BY 1
),
dates AS (SELECT DISTINCT date FROM daily WHERE volume > 0),
late_dates AS (SELECT date FROM dates WHERE date BETWEEN (SELECT min(date) FROM lbars) AND (SELECT max(date) FROM lbars)),
with_daily AS (SELECT DISTINCT ticker, date FROM daily WHERE open IS NOT NULL AND close IS NOT NULL),
with_bars AS (SELECT DISTINCT ticker, date FROM lbars WHERE close IS NOT NULL)
{_runs_sql('1d', 'with_daily', 'dates')}
UNION ALL
{_runs_sql('5m', 'with_bars', 'late_dates')}"""

# Every regular bar of every session: the provider's, one built from trades, or the last price.
REPAIR_5MIN_BARS_SQL = f"""WITH {sql.INTRADAY_CLEAN_CTE},
old AS (
  SELECT DISTINCT ticker, {sql.local_ts('ts')} AS bar_ts, {sql.nan_null('open')}, {sql.nan_null('high')},
         {sql.nan_null('low')}, {sql.nan_null('close')}, volume
  FROM intraday_archive a WHERE NOT EXISTS (SELECT 1 FROM intraday_bars b WHERE b.ticker = a.ticker AND b.ts = a.ts)
),
given AS (SELECT * FROM old UNION ALL SELECT ticker, bar_ts, open, high, low, close, volume FROM lbars),
built AS ({TRADES_TO_5MIN_BARS_SQL}),
slots AS (SELECT to_microseconds(33300000000 + 300000000 * n) AS start FROM range(75) r(n)),
days AS (
  SELECT DISTINCT ticker, CAST(bar_ts AS DATE) AS date
  FROM (SELECT ticker, bar_ts FROM given UNION ALL SELECT ticker, bar_ts FROM built)
  WHERE bar_ts - CAST(bar_ts AS DATE) IN (SELECT start FROM slots)
),
filled AS (
  SELECT d.ticker, d.date, d.date + s.start AS bar_ts, g.ticker IS NOT NULL AS is_given, b.ticker IS NOT NULL AS is_built,
         CASE WHEN g.ticker IS NOT NULL THEN g.open ELSE b.open END AS open,
         CASE WHEN g.ticker IS NOT NULL THEN g.high ELSE b.high END AS high,
         CASE WHEN g.ticker IS NOT NULL THEN g.low ELSE b.low END AS low,
         CASE WHEN g.ticker IS NOT NULL THEN g.close ELSE b.close END AS close,
         CASE WHEN g.ticker IS NOT NULL THEN g.volume ELSE b.volume END AS volume
  FROM days d CROSS JOIN slots s
  LEFT JOIN given g ON g.ticker = d.ticker AND g.bar_ts = d.date + s.start
    AND g.open IS NOT NULL AND g.high IS NOT NULL AND g.low IS NOT NULL AND g.close IS NOT NULL
  LEFT JOIN built b ON b.ticker = d.ticker AND b.bar_ts = d.date + s.start
),
carried AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker, date ORDER BY bar_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
  FROM filled
)
SELECT ticker, bar_ts,
       CASE WHEN is_given OR is_built THEN open ELSE last END AS open, CASE WHEN is_given OR is_built THEN high ELSE last END AS high,
       CASE WHEN is_given OR is_built THEN low ELSE last END AS low, CASE WHEN is_given OR is_built THEN close ELSE last END AS close,
       CASE WHEN is_given OR is_built THEN volume WHEN last IS NOT NULL THEN 0 END AS volume,
       CASE WHEN is_given THEN 'provider' WHEN is_built THEN 'trades' WHEN last IS NOT NULL THEN 'carried' ELSE 'none' END AS source
FROM carried"""
