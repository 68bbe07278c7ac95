"""Studies over the gap-fill report: win rates by sector, gap depth,
relative volume and ticker, and the parameter sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.operators import daily as D
from gapfill.operators import outcomes as O
from gapfill.operators import studies as S
from gapfill.plans import inputs as I
from gapfill.plans import sql
from gapfill.plans.report import GAP_FILL_REPORT_SQL, gap_fill_report
from gapfill.sources import tables as T

SWEEP_REMAINING = (0.1, 0.2, 0.3, 0.5)
SWEEP_CUTOFFS = ("11:30", "12:30", "13:30")


def gap_fill_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate and mean minutes to the first hit per company sector."""
    return S.by_sector(gap_fill_report(spark, data_dir))


def gap_fill_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per one-percent bucket of the opening gap."""
    return S.by_depth(gap_fill_report(spark, data_dir))


def gap_fill_by_relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate per bucket of the session's relative volume (all history)."""
    return S.by_relative_volume(gap_fill_report(spark, data_dir), D.relative_volume(T.daily_bars(spark, data_dir)))


def gap_fill_summary_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: report sessions, wins, win rate, mean gap, date span."""
    return S.by_ticker(gap_fill_report(spark, data_dir))


def gap_fill_parameter_sweep(spark: SparkSession, data_dir: str, remainings=SWEEP_REMAINING, cutoffs=SWEEP_CUTOFFS) -> DataFrame:
    """Sessions and wins over a grid of recovery fractions and cutoffs."""
    latest = max(cutoffs, key=lambda c: tuple(int(x) for x in c.split(":")))
    return S.parameter_sweep(I.joined_bars(spark, data_dir, cutoff=latest), remainings, cutoffs)


_REPORT = f"report AS ({GAP_FILL_REPORT_SQL})"

# Win rate and minutes to the first hit per sector.
GAP_FILL_BY_SECTOR_SQL = f"""WITH {_REPORT}
SELECT sector, count(*) AS sessions, count(*) FILTER (WHERE final_outcome = 'win') AS wins,
       count(*) FILTER (WHERE final_outcome = 'win') / count(*) AS win_rate,
       avg(CASE WHEN final_outcome = 'win'
           THEN (epoch_us(bar_ts) - epoch_us(date + INTERVAL 9 HOUR + INTERVAL 15 MINUTE)) / 60000000.0 END)
           AS avg_minutes_to_hit
FROM report GROUP BY sector"""

# Win rate per one-percent gap bucket.
GAP_FILL_BY_DEPTH_SQL = f"""WITH {_REPORT}, b AS (
  SELECT *, CAST(least(greatest(floor(gap_percent), -8), -3) AS INTEGER) AS bucket FROM report
)
SELECT bucket, count(*) AS sessions, count(*) FILTER (WHERE final_outcome = 'win') AS wins,
       count(*) FILTER (WHERE final_outcome = 'win') / count(*) AS win_rate, avg(gap_percent) AS avg_gap_percent
FROM b GROUP BY bucket"""

# Win rate per relative-volume bucket.
GAP_FILL_BY_RELATIVE_VOLUME_SQL = f"""WITH {_REPORT}, {sql.DAILY_CLEAN_CTE}, rv AS (
  SELECT ticker, date,
         volume / avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r0,
         avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS a
  FROM daily
), b AS (
  SELECT r.*, CASE WHEN rv.a = 0 OR rv.a IS NULL OR rv.r0 IS NULL THEN 'unknown' WHEN rv.r0 < 1 THEN 'lt1'
                   WHEN rv.r0 < 2 THEN '1to2' WHEN rv.r0 < 3 THEN '2to3' ELSE 'ge3' END AS rv_bucket
  FROM report r LEFT JOIN rv ON r.ticker = rv.ticker AND r.date = rv.date
)
SELECT rv_bucket, count(*) AS sessions, count(*) FILTER (WHERE final_outcome = 'win') AS wins,
       count(*) FILTER (WHERE final_outcome = 'win') / count(*) AS win_rate
FROM b GROUP BY rv_bucket"""

# Per-ticker summary of report rows.
GAP_FILL_SUMMARY_BY_TICKER_SQL = f"""WITH {_REPORT}
SELECT ticker, count(*) AS sessions, count(*) FILTER (WHERE final_outcome = 'win') AS wins,
       count(*) FILTER (WHERE final_outcome = 'win') / count(*) AS win_rate,
       avg(gap_percent) AS avg_gap_percent, min(date) AS first_date, max(date) AS last_date
FROM report GROUP BY ticker"""

# Sessions and wins over the grid of recovery fractions and cutoffs.
GAP_FILL_PARAMETER_SWEEP_SQL = f"""WITH {sql.LISTED_TICKERS_CTE}, {sql.DAILY_CLEAN_CTE}, {sql.INTRADAY_CLEAN_CTE},
{sql.features_cte()}, {sql.SESSIONS_CTE},
grid AS (
  SELECT r AS remaining, c AS cutoff, m AS micros
  FROM (VALUES (0.1), (0.2), (0.3), (0.5)) rr(r),
       (VALUES ('11:30', 41400000000), ('12:30', 45000000000), ('13:30', 48600000000)) cc(c, m)
),
sb AS (
  SELECT s.ticker, s.date, s.prev_close, s.open, b.close, b.tod
  FROM sessions s JOIN lbars b ON s.ticker = b.ticker AND s.date = b.date WHERE b.close IS NOT NULL
),
per AS (
  SELECT g.remaining, g.cutoff, sb.ticker, sb.date,
         bool_or(sb.tod < g.micros) AS has_bar,
         bool_or(sb.tod < g.micros AND sb.close > sb.prev_close + CAST(g.remaining AS DOUBLE) * (sb.open - sb.prev_close)) AS win
  FROM grid g, sb GROUP BY ALL
)
SELECT CAST(remaining AS DOUBLE) AS remaining, cutoff, count(*) FILTER (WHERE has_bar) AS sessions,
       count(*) FILTER (WHERE win) AS wins
FROM per GROUP BY remaining, cutoff"""
