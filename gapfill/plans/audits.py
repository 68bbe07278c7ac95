"""Data-quality audit jobs over the provider tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapfill.operators import audits as A
from gapfill.plans import sql
from gapfill.sources import company as C
from gapfill.sources import tables as T


def daily_bars_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker quality counts of the provider daily bars."""
    return A.daily_bars_quality(T.read_table(spark, data_dir, "daily_bars"))


def intraday_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and session: completeness and cleanliness of 5-minute bars."""
    return A.intraday_coverage(T.read_table(spark, data_dir, "intraday_bars"))


def company_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readability and missing attributes of every raw company record."""
    return C.company_payload_audit(T.read_table(spark, data_dir, "company_records"))


def _isnan_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}) OR lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


# Per-ticker quality counts of daily bars.
DAILY_BARS_QUALITY_AUDIT_SQL = f"""WITH d AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume, count(*) AS n
  FROM daily_bars GROUP BY ALL
)
SELECT ticker, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE {_isnan_sql('open')}) AS missing_open,
  count(*) FILTER (WHERE {_isnan_sql('close')}) AS missing_close,
  count(*) FILTER (WHERE volume IS NULL) AS null_volume,
  count(*) FILTER (WHERE volume = 0) AS zero_volume,
  count(*) FILTER (WHERE NOT ({_isnan_sql('open')} OR {_isnan_sql('high')} OR {_isnan_sql('low')} OR {_isnan_sql('close')})
                   AND (high < low OR open < low OR open > high OR close < low OR close > high)) AS bad_range,
  count(*) FILTER (WHERE NOT {_isnan_sql('close')} AND close <= 0) AS nonpositive_close,
  min(date) AS first_date, max(date) AS last_date
FROM d GROUP BY ticker"""

# Per ticker and session coverage of 5-minute bars on the regular grid.
INTRADAY_COVERAGE_AUDIT_SQL = f"""WITH d AS (
  SELECT ticker, ts, open, high, low, close, volume, count(*) AS n FROM intraday_bars GROUP BY ALL
),
t AS (
  SELECT *, CAST({sql.local_ts('ts')} AS DATE) AS date, {sql.micros_of_day('ts')} AS tod FROM d
),
g AS (
  SELECT *, (tod BETWEEN 33300000000 AND 55500000000 AND (tod - 33300000000) % 300000000 = 0) AS grid FROM t
)
SELECT ticker, date, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE grid) AS regular_bars, 75 - count(*) FILTER (WHERE grid) AS missing_bars,
  count(*) FILTER (WHERE NOT grid) AS extra_bars,
  count(*) FILTER (WHERE {_isnan_sql('close')}) AS null_close,
  count(*) FILTER (WHERE volume IS NULL) AS null_volume
FROM g GROUP BY ticker, date"""

# Readability and missing attributes of each company record.
COMPANY_PAYLOAD_AUDIT_SQL = """WITH r AS (
  SELECT fetch_id, ticker, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END AS valid
  FROM company_records
),
k AS (
  SELECT fetch_id, ticker, valid,
    CASE WHEN valid THEN json_keys(payload::JSON) END AS keys,
    CASE WHEN valid THEN list_filter(['marketCap', 'sector', 'shortName'],
         lambda x: json_extract_string(payload, '$.' || x) IS NULL) ELSE ['marketCap', 'sector', 'shortName'] END AS missing
  FROM r
)
SELECT fetch_id, ticker,
  CASE WHEN NOT valid THEN 'invalid' WHEN len(keys) = 0 THEN 'empty'
       WHEN len(missing) > 0 THEN 'partial' ELSE 'complete' END AS status,
  missing AS missing_keys
FROM k"""
