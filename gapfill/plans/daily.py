"""Daily-bar jobs: features over the trailing lookback or all history,
screens, gap statistics and their stored forms."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapfill.config import AS_OF, GAP_HIGH, GAP_LOW, LOOKBACK_MONTHS, REMAINING, ROLLING_ROWS
from gapfill.operators import daily as D
from gapfill.plans import inputs as I
from gapfill.plans import sql
from gapfill.sources import tables as T


def daily_features(
    spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Previous close, gap, recovery target and 30-row mean volume of every
    listed ticker's sessions in the trailing lookback."""
    return I.features(spark, data_dir, as_of, months)


def daily_features_incremental(
    spark: SparkSession,
    data_dir: str,
    from_date: _dt.date = _dt.date(2024, 12, 17),
    to_date: _dt.date = _dt.date(2024, 12, 31),
    rows: int = ROLLING_ROWS,
) -> DataFrame:
    """Daily features for sessions from_date..to_date, equal to a full
    recomputation over each ticker's whole history.

    Only the history the windows can see is read: rows in the range plus each
    ticker's last ``rows - 1`` rows before it (a per-ticker top-k, which
    Spark plans as a window group limit before the shuffle).
    """
    bars = I.listed_daily_bars(spark, data_dir).where(F.col("date") <= F.lit(to_date))
    before = bars.where(F.col("date") < F.lit(from_date))
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    tail = before.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= rows - 1).drop("_k")
    window_rows = bars.where(F.col("date") >= F.lit(from_date)).unionByName(tail)
    feats = D.daily_features(window_rows, REMAINING, rows)
    return feats.where(F.col("date") >= F.lit(from_date))


def gap_down_sessions(spark: SparkSession, data_dir: str, lo: float = GAP_LOW, hi: float = GAP_HIGH) -> DataFrame:
    """Listed tickers' sessions over all history opening lo..hi percent down."""
    return D.gap_screen(D.daily_features(I.listed_daily_bars(spark, data_dir)), lo, hi)


def ex_dividend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers' ex-dividend sessions, whose price drop the screen may take for a gap-down."""
    return D.ex_dividend_gaps(I.listed_daily_bars(spark, data_dir))


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's volume relative to its rolling 30-row mean, all tickers."""
    return D.relative_volume(T.daily_bars(spark, data_dir))


def volume_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose volume or rolling mean volume is missing."""
    return D.volume_null_audit(T.daily_bars(spark, data_dir))


def gap_frequency_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each ticker gaps down 2% to 8%, and its deepest gap."""
    return D.gap_frequency(T.daily_bars(spark, data_dir))


def deepest_gaps_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each date, the k listed tickers with the deepest negative gaps.

    The per-date ranking is a top-k window; Spark keeps only k rows per date
    in each task before the shuffle.
    """
    gaps = D.with_gap_percent(I.listed_daily_bars(spark, data_dir)).where(F.col("gap_percent") < 0)
    w = Window.partitionBy("date").orderBy(F.col("gap_percent").asc(), F.col("ticker").asc())
    return (
        gaps.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", "rank", "ticker", "gap_percent", "prev_close", "open")
    )


def gap_down_breadth_by_sector(spark: SparkSession, data_dir: str, lo: float = GAP_LOW, hi: float = GAP_HIGH) -> DataFrame:
    """Per date and sector: listed tickers with a known gap and those 2-8% down."""
    gaps = D.with_gap_percent(I.listed_daily_bars(spark, data_dir)).where(F.col("gap_percent").isNotNull())
    sectors = I.company(spark, data_dir).select("ticker", "sector")
    return (
        gaps.join(sectors, "ticker", "left")
        .groupBy("date", "sector")
        .agg(
            F.count("*").alias("tickers"),
            F.count(F.when(D.gap_band("gap_percent", lo, hi), 1)).alias("gap_down_tickers"),
        )
        .withColumn("share", F.col("gap_down_tickers") / F.col("tickers"))
    )


QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_gap_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate gap quantiles per sector over all history and tickers.

    percentile_approx keeps a mergeable sketch per group, so the aggregate is
    computed partially in every task and a sector holding most rows costs no
    more than a small one. Its rank error is at most n / accuracy.
    """
    gaps = D.with_gap_percent(T.daily_bars(spark, data_dir)).where(F.col("gap_percent").isNotNull())
    sectors = I.company(spark, data_dir).select("ticker", "sector")
    q = F.percentile_approx("gap_percent", list(QUANTILES), accuracy)
    out = gaps.join(sectors, "ticker", "left").groupBy("sector").agg(F.count("*").alias("n"), q.alias("_q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return out.select("sector", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


_ALL = ",\n".join([sql.LISTED_TICKERS_CTE, sql.DAILY_CLEAN_CTE, sql.COMPANY_LATEST_CTE])

# Daily features of listed tickers over the lookback ending 2024-12-31.
DAILY_FEATURES_SQL = f"""WITH {_ALL}, {sql.features_cte()}
SELECT ticker, date, gap_percent, gap_target, prev_close, open, close, avg_volume_30 FROM features"""

# Features over all history, sessions 2024-12-17 to 2024-12-31.
DAILY_FEATURES_INCREMENTAL_SQL = f"""WITH {_ALL}, {sql.features_cte(lookback=False)}
SELECT ticker, date, gap_percent, gap_target, prev_close, open, close, avg_volume_30 FROM features
WHERE date BETWEEN DATE '2024-12-17' AND DATE '2024-12-31'"""

# Listed sessions over all history opening 2% to 8% down.
GAP_DOWN_SESSIONS_SQL = f"""WITH {_ALL}, {sql.features_cte(lookback=False)}
SELECT ticker, date, gap_percent, gap_target, prev_close, open, close, avg_volume_30 FROM features
WHERE gap_percent BETWEEN -8 AND -2"""

# volume / 30-row mean volume of every ticker and session.
RELATIVE_VOLUME_SQL = f"""WITH {_ALL}, {sql.features_cte(lookback=False, listed_only=False)}
SELECT ticker, date, volume, avg_volume_30,
       CASE WHEN avg_volume_30 = 0 THEN NULL ELSE volume / avg_volume_30 END AS relative_volume
FROM features"""

# Sessions with a missing volume or rolling mean.
VOLUME_NULL_AUDIT_SQL = f"""WITH {_ALL}, {sql.features_cte(lookback=False, listed_only=False)}
SELECT ticker, date, volume IS NULL AS volume_missing, avg_volume_30 IS NULL AS avg_missing
FROM features WHERE volume IS NULL OR avg_volume_30 IS NULL"""

# Gap-down frequency and deepest gap per ticker.
GAP_FREQUENCY_BY_TICKER_SQL = f"""WITH {_ALL}, {sql.features_cte(lookback=False, listed_only=False)}
SELECT ticker, count(*) AS gap_sessions,
       count(*) FILTER (WHERE gap_percent BETWEEN -8 AND -2) AS gap_down_sessions,
       count(*) FILTER (WHERE gap_percent BETWEEN -8 AND -2) / count(*) AS share,
       min(gap_percent) AS deepest_gap, arg_min(date, (gap_percent, date)) AS deepest_date
FROM features WHERE gap_percent IS NOT NULL GROUP BY ticker"""

# Ten deepest negative gaps of listed tickers per date.
DEEPEST_GAPS_PER_DAY_SQL = f"""WITH {_ALL}, {sql.features_cte(lookback=False)}
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, gap_percent, prev_close, open FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY gap_percent, ticker) AS rank
  FROM features WHERE gap_percent < 0) WHERE rank <= 10"""

# Per date and sector, listed tickers with a known gap and those 2-8% down.
GAP_DOWN_BREADTH_BY_SECTOR_SQL = f"""WITH {_ALL}, {sql.features_cte(lookback=False)}
SELECT f.date, c.sector, count(*) AS tickers,
       count(*) FILTER (WHERE gap_percent BETWEEN -8 AND -2) AS gap_down_tickers,
       count(*) FILTER (WHERE gap_percent BETWEEN -8 AND -2) / count(*) AS share
FROM features f LEFT JOIN company c ON f.ticker = c.ticker
WHERE gap_percent IS NOT NULL GROUP BY f.date, c.sector"""

# Listed tickers' features over all history (the streamed feature table).
DAILY_FEATURES_ALL_HISTORY_SQL = f"""WITH {_ALL}, {sql.features_cte(lookback=False)}
SELECT ticker, date, gap_percent, gap_target, prev_close, open, close, avg_volume_30 FROM features"""

# Sessions where adj_close / close changes, with the gap before and after taking that change off.
EX_DIVIDEND_GAPS_SQL = f"""WITH {_ALL},
f AS (
  SELECT *, CASE WHEN adj_close > 0 AND close > 0 THEN adj_close / close END AS factor
  FROM daily WHERE ticker IN (SELECT ticker FROM listed)
),
w AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         last_value(factor IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) / factor AS price_ratio
  FROM f
),
g AS (
  SELECT ticker, date, price_ratio, prev_close,
         CASE WHEN prev_close <> 0 THEN (open - prev_close) / prev_close * 100 END AS gap_percent,
         CASE WHEN prev_close <> 0 THEN (open - prev_close * price_ratio) / (prev_close * price_ratio) * 100 END AS own_gap_percent
  FROM w WHERE abs(price_ratio - 1) > 0.0001
)
SELECT *, COALESCE(gap_percent BETWEEN -8 AND -2, false) AS screened,
       COALESCE(own_gap_percent BETWEEN -8 AND -2, false) AS own_screened FROM g"""
