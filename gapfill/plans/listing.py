"""Jobs over the equity list and ticker coverage of the provider tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.operators import audits as A
from gapfill.plans import inputs as I
from gapfill.plans import sql
from gapfill.sources import company as C
from gapfill.sources import tables as T


def listed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider tickers the daily, intraday and report jobs process."""
    return I.listed(spark, data_dir)


def equity_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the stored equity list, one row per symbol text and issue."""
    return A.equity_list_issues(T.read_table(spark, data_dir, "equity_list"))


def _row_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("ticker").agg(F.count("*").alias(name))


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers without daily bars, without intraday bars, or both."""
    listed = I.listed(spark, data_dir).select("ticker")
    daily = T.read_table(spark, data_dir, "daily_bars").select("ticker").distinct().withColumn("_d", F.lit(True))
    intra = T.read_table(spark, data_dir, "intraday_bars").select("ticker").distinct().withColumn("_i", F.lit(True))
    return (
        listed.join(daily, "ticker", "left")
        .join(intra, "ticker", "left")
        .select(
            "ticker",
            F.col("_d").isNull().alias("no_daily"),
            F.col("_i").isNull().alias("no_intraday"),
        )
        .where(F.col("no_daily") | F.col("no_intraday"))
    )


def unlisted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with provider bars that are not on the equity list."""
    daily = _row_counts(T.read_table(spark, data_dir, "daily_bars"), "daily_rows")
    intra = _row_counts(T.read_table(spark, data_dir, "intraday_bars"), "intraday_rows")
    return (
        daily.join(intra, "ticker", "full")
        .join(I.listed(spark, data_dir).select("ticker"), "ticker", "left_anti")
        .select(
            "ticker",
            F.coalesce("daily_rows", F.lit(0)).alias("daily_rows"),
            F.coalesce("intraday_rows", F.lit(0)).alias("intraday_rows"),
        )
    )


def missing_company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers with intraday bars but no readable company record."""
    records = C.parse_company_records(T.read_table(spark, data_dir, "company_records"))
    per_ticker = records.groupBy("ticker").agg(
        F.count("*").alias("records"), F.max(F.col("valid").cast("int")).alias("_valid")
    )
    bars = _row_counts(T.read_table(spark, data_dir, "intraday_bars"), "bars")
    return (
        I.listed(spark, data_dir).select("ticker")
        .join(bars, "ticker", "inner")
        .join(per_ticker, "ticker", "left")
        .where(F.coalesce(F.col("_valid"), F.lit(0)) == 0)
        .select("ticker", F.coalesce("records", F.lit(0)).alias("records"), "bars")
    )


# Listed tickers from the equity list.
LISTED_TICKERS_SQL = f"""WITH {sql.LISTED_TICKERS_CTE} SELECT ticker, symbol, series_count FROM listed"""

# Listed tickers missing from either bar table.
MISSING_TICKERS_SQL = f"""WITH {sql.LISTED_TICKERS_CTE}
SELECT ticker, no_daily, no_intraday FROM (
  SELECT ticker,
         ticker NOT IN (SELECT ticker FROM daily_bars WHERE ticker IS NOT NULL) AS no_daily,
         ticker NOT IN (SELECT ticker FROM intraday_bars WHERE ticker IS NOT NULL) AS no_intraday
  FROM listed) WHERE no_daily OR no_intraday"""

# Tickers with bars that are not listed, with their row counts.
UNLISTED_TICKERS_SQL = f"""WITH {sql.LISTED_TICKERS_CTE},
d AS (SELECT ticker, count(*) AS n FROM daily_bars GROUP BY ticker),
i AS (SELECT ticker, count(*) AS n FROM intraday_bars GROUP BY ticker),
t AS (SELECT ticker FROM d UNION SELECT ticker FROM i)
SELECT t.ticker, COALESCE(d.n, 0) AS daily_rows, COALESCE(i.n, 0) AS intraday_rows
FROM t LEFT JOIN d ON t.ticker = d.ticker LEFT JOIN i ON t.ticker = i.ticker
WHERE t.ticker NOT IN (SELECT ticker FROM listed) OR t.ticker IS NULL"""

# Listed tickers with intraday bars and no valid company record.
MISSING_COMPANY_RECORDS_SQL = f"""WITH {sql.LISTED_TICKERS_CTE}, {sql.COMPANY_LATEST_CTE},
b AS (SELECT ticker, count(*) AS bars FROM intraday_bars GROUP BY ticker),
r AS (SELECT ticker, count(*) AS records FROM company_records GROUP BY ticker)
SELECT l.ticker, COALESCE(r.records, 0) AS records, b.bars
FROM listed l JOIN b ON l.ticker = b.ticker LEFT JOIN r ON l.ticker = r.ticker
WHERE l.ticker NOT IN (SELECT ticker FROM recs WHERE valid)"""

_TRIM = sql.TRIM

# Equity list problems per stored symbol text.
EQUITY_LIST_AUDIT_SQL = f"""WITH per_symbol AS (
  SELECT symbol, count(*) AS rows FROM equity_list GROUP BY symbol
),
rep AS (
  SELECT DISTINCT symbol FROM (
    SELECT symbol, count(*) AS n FROM equity_list
    GROUP BY symbol, company_name, series, listing_date, paid_up_value, market_lot, isin, face_value)
  WHERE n > 1
),
multi AS (
  SELECT upper({_TRIM}) AS norm FROM equity_list GROUP BY 1 HAVING count(DISTINCT series) > 1
),
issues AS (
  SELECT symbol, 'blank' AS issue FROM per_symbol WHERE {_TRIM} = ''
  UNION ALL SELECT symbol, 'untrimmed' FROM per_symbol WHERE {_TRIM} <> '' AND symbol <> {_TRIM}
  UNION ALL SELECT symbol, 'lower_case' FROM per_symbol WHERE {_TRIM} <> upper({_TRIM})
  UNION ALL SELECT symbol, 'repeated_row' FROM rep
  UNION ALL SELECT symbol, 'multi_series' FROM per_symbol WHERE upper({_TRIM}) IN (SELECT norm FROM multi)
)
SELECT i.symbol AS stored_symbol, i.issue, p.rows FROM issues i JOIN per_symbol p ON i.symbol = p.symbol"""
