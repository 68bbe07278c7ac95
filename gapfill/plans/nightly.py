"""The study as it runs each evening: the day's outcomes join one stored report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.config import CUTOFF
from gapfill.functions.clock import local_date, local_midnight
from gapfill.operators import daily as D
from gapfill.operators import outcomes as O
from gapfill.plans import inputs as I
from gapfill.plans import sql
from gapfill.session import job_dir
from gapfill.sources import company as C
from gapfill.sources import tables as T
from gapfill.sources import versions

REPORT_SCHEMA = (
    "ticker string, date date, final_outcome string, gap_percent double, gap_target double, prev_close double, open double, "
    "close double, avg_volume_30 double, bar_time string, bar_open double, bar_close double, bar_volume long, market_cap long, "
    "sector string, company_name string, bar_ts timestamp_ntz"
)


def outcomes_of(spark: SparkSession, data_dir: str, night: _dt.date, cutoff: str = CUTOFF) -> DataFrame:
    """The report's rows of one date, from what was known that evening.

    Later bars and company records are left out, so the rows stay the same
    however much later the night is run.
    """
    sessions = D.gap_screen(I.features(spark, data_dir, as_of=night)).where(F.col("date") == F.lit(night))
    day, next_day = (local_midnight(F.lit(night + _dt.timedelta(days=k))) for k in (0, 1))
    bars = T.read_table(spark, data_dir, "intraday_bars").where((F.col("ts") >= day) & (F.col("ts") < next_day))
    joined = O.join_session_bars(sessions, O.session_bars(T.clean_intraday_bars(bars), cutoff))
    records = T.read_table(spark, data_dir, "company_records").where(F.col("fetched_at") < next_day)
    return O.report_columns(O.decide(joined), C.company_attributes(records))


def run_nights(spark: SparkSession, data_dir: str, store: str, nights: list[_dt.date]) -> None:
    """Put each night's rows into the stored report, in one step each, in place of that night's earlier ones."""
    for night in nights:
        versions.replace_dates(outcomes_of(spark, data_dir, night), store, night, night)


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored report of all nights so far."""
    return versions.read_dates(spark, store, spark.createDataFrame([], REPORT_SCHEMA).schema)


def nightly_study_run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run every night with 5-minute bars that the stored report lacks, and return the report.

    After a stop the job goes on with the nights that are missing. One that
    added no rows counts as missing and gives none again.
    """
    store = store or job_dir(spark, "nightly_report")
    days = T.read_table(spark, data_dir, "intraday_bars").select(local_date("ts").alias("date")).where("date is not null").distinct()
    stored = read_report(spark, store).select("date").distinct()
    run_nights(spark, data_dir, store, [r.date for r in days.join(stored, "date", "left_anti").orderBy("date").collect()])
    return read_report(spark, store)


# One night for each date with 5-minute bars: the lookback ends on that date, and company records are those fetched by then.
NIGHTLY_STUDY_RUN_SQL = f"""WITH {sql.LISTED_TICKERS_CTE}, {sql.DAILY_CLEAN_CTE}, {sql.INTRADAY_CLEAN_CTE}, {sql.COMPANY_LATEST_CTE},
nights AS (SELECT DISTINCT date AS night FROM lbars),
w AS (
  SELECT n.night, d.*, lag(close) OVER by_date AS prev_close,
         avg(volume) OVER (PARTITION BY n.night, ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS avg_volume_30
  FROM nights n JOIN daily d ON d.date <= n.night AND d.date > CAST(n.night - INTERVAL 3 MONTH AS DATE)
  WHERE ticker IN (SELECT ticker FROM listed)
  WINDOW by_date AS (PARTITION BY n.night, ticker ORDER BY date)
),
features AS (
  SELECT ticker, date, CASE WHEN prev_close <> 0 THEN (open - prev_close) / prev_close * 100 END AS gap_percent,
         prev_close + 0.2 * (open - prev_close) AS gap_target, prev_close, open, close, avg_volume_30
  FROM w WHERE date = night
),
{sql.SESSIONS_CTE}, {sql.JOINED_CTE},
decided AS (
  SELECT *, CASE WHEN bar_close > gap_target THEN 'win' ELSE 'lose' END AS final_outcome,
         row_number() OVER (PARTITION BY ticker, date ORDER BY (bar_close > gap_target) DESC,
             CASE WHEN bar_close > gap_target THEN NULL ELSE bar_close END DESC NULLS LAST, bar_ts) AS rk
  FROM joined WHERE bar_close IS NOT NULL
),
known AS (
  SELECT r.ticker, r.date, p.market_cap, p.sector, p.company_name,
         row_number() OVER (PARTITION BY r.ticker, r.date ORDER BY p.fetched_at DESC, p.fetch_id DESC) AS rk
  FROM decided r JOIN recs_parsed p ON p.ticker = r.ticker AND CAST({sql.local_ts('p.fetched_at')} AS DATE) <= r.date
  WHERE r.rk = 1
)
SELECT r.ticker, r.date, final_outcome, gap_percent, gap_target, prev_close, open, close, avg_volume_30,
       strftime(bar_ts, '%Y-%m-%d %H:%M:%S') AS bar_time, bar_open, bar_close, bar_volume,
       k.market_cap, k.sector, k.company_name, bar_ts
FROM decided r LEFT JOIN known k ON k.ticker = r.ticker AND k.date = r.date AND k.rk = 1
WHERE r.rk = 1"""
