"""The gap-fill report and the jobs built on its steps.

For every listed ticker's session that opened 2% to 8% below the previous
close (daily features over the trailing lookback), the report says whether a
5-minute bar closed above the recovery target before 12:30 local time, and
which bar decided it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.config import CUTOFF, REMAINING
from gapfill.operators import daily as D
from gapfill.operators import outcomes as O
from gapfill.plans import inputs as I
from gapfill.plans import sql
from gapfill.sources import tables as T
from gapfill.sources.symbols import restrict_to_listed


def gap_fill_report(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, remaining: float = REMAINING) -> DataFrame:
    """One row per screened session with a bar: outcome and deciding bar."""
    joined = I.joined_bars(spark, data_dir, cutoff, remaining)
    return O.report_columns(O.decide(joined), I.company(spark, data_dir))


def gap_fill_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report under the original script's selection rules."""
    joined = I.joined_bars(spark, data_dir)
    return O.report_columns(O.decide_compat(joined), I.company(spark, data_dir))


def first_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest pre-cutoff hit of every screened session that has one."""
    return O.first_cross(I.joined_bars(spark, data_dir))


def session_lookup(
    spark: SparkSession, data_dir: str, ticker: str = "QZ1HIT.NS", date: _dt.date = _dt.date(2024, 12, 27)
) -> DataFrame:
    """The joined pre-cutoff bars of one screened session, for inspection.

    The ticker and date filters are pushed below the joins and windows'
    partition key, so only that ticker's rows are read and windowed.
    """
    joined = I.joined_bars(spark, data_dir).where((F.col("ticker") == ticker) & (F.col("date") == F.lit(date)))
    return joined.select("ticker", "date", "gap_target", "bar_ts", "bar_open", "bar_close", "bar_volume")


def bars_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: screened sessions with joined bars, and joined bars."""
    return O.bars_per_ticker(I.joined_bars(spark, data_dir))


def gap_fill_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of each screened session by 32-bit label, to audit the compatibility report."""
    return O.stepwise_label_counts(I.joined_bars(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Row counts at each stage of the report: daily, screened, bars, joined.

    Daily rows and the bars of each session meet once, and all four counts come
    from that one table, so every input is scanned a single time. (Metrics
    observed while the report runs would count a task twice that had to run
    again.)
    """
    bars = O.session_bars(T.intraday_bars(spark, data_dir), cutoff).groupBy("ticker", "date").agg(F.count("*").alias("bars"))
    days = D.with_gap_percent(D.lookback(T.daily_bars(spark, data_dir))).select("ticker", "date", D.gap_band().alias("screened"), F.lit(True).alias("daily"))
    sessions = restrict_to_listed(days.join(bars, ["ticker", "date"], "full"), I.listed(spark, data_dir))
    counts = sessions.agg(
        F.count("daily").alias("daily"),
        F.count_if("screened").alias("screened"),
        F.coalesce(F.sum("bars"), F.lit(0)).alias("bars"),
        F.coalesce(F.sum(F.when(F.col("screened"), F.col("bars"))), F.lit(0)).alias("joined"),
    )
    return counts.unpivot([], ["daily", "screened", "bars", "joined"], "stage", "rows")


# The report: one row per session with a non-null pre-cutoff bar.
GAP_FILL_REPORT_SQL = f"""WITH {sql.REPORT_BASE},
ranked AS (
  SELECT *, bar_close > gap_target AS hit,
         row_number() OVER (PARTITION BY ticker, date ORDER BY (bar_close > gap_target) DESC,
             CASE WHEN bar_close > gap_target THEN NULL ELSE bar_close END DESC NULLS LAST, bar_ts) AS rk
  FROM joined WHERE bar_close IS NOT NULL
),
decided AS (
  SELECT *, CASE WHEN hit THEN 'win' ELSE 'lose' END AS final_outcome FROM ranked WHERE rk = 1
)
{sql.REPORT_SELECT}"""

# The report under the original script's rules: 32-bit hit test, all-hit
# sessions dropped, a close equal to the target never chosen.
GAP_FILL_REPORT_COMPAT_SQL = f"""WITH {sql.REPORT_BASE},
flagged AS (
  SELECT *, COALESCE(CAST(CAST(bar_close AS FLOAT) AS DOUBLE) > gap_target, false) AS hit32 FROM joined
),
labelled AS (
  SELECT *, bool_or(hit32) OVER (PARTITION BY ticker, date) AS any_hit,
            bool_and(hit32) OVER (PARTITION BY ticker, date) AS all_hit
  FROM flagged
),
candidates AS (
  SELECT * FROM labelled
  WHERE (any_hit AND NOT all_hit AND bar_close > gap_target) OR (NOT any_hit AND bar_close < gap_target)
),
decided AS (
  SELECT *, CASE WHEN any_hit THEN 'Win' ELSE 'lose' END AS final_outcome FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY
        CASE WHEN any_hit THEN bar_ts END ASC NULLS LAST, bar_close DESC, bar_ts) AS rk
    FROM candidates) WHERE rk = 1
)
{sql.REPORT_SELECT}"""

# Earliest hit of every session that has one.
FIRST_CROSS_SQL = f"""WITH {sql.REPORT_BASE}
SELECT ticker, date, gap_target, bar_ts, bar_close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY bar_ts) AS rk
  FROM joined WHERE bar_close > gap_target) WHERE rk = 1"""

# The joined bars of one session (defaults of the job).
SESSION_LOOKUP_SQL = f"""WITH {sql.REPORT_BASE}
SELECT ticker, date, gap_target, bar_ts, bar_open, bar_close, bar_volume
FROM joined WHERE ticker = 'QZ1HIT.NS' AND date = DATE '2024-12-27'"""

# Joined bars and sessions per ticker.
BARS_PER_TICKER_SQL = f"""WITH {sql.REPORT_BASE}
SELECT ticker, count(DISTINCT date) AS sessions, count(*) AS bars FROM joined GROUP BY ticker"""

# Bars per session and 32-bit label.
GAP_FILL_LABEL_COUNTS_SQL = f"""WITH {sql.REPORT_BASE}
SELECT ticker, date, CASE WHEN CAST(CAST(bar_close AS FLOAT) AS DOUBLE) > gap_target THEN 'win' ELSE 'lose' END AS outcome,
       count(*) AS count
FROM joined GROUP BY ALL"""

# Row counts of the report's stages.
STAGE_COUNTS_SQL = f"""WITH {sql.REPORT_BASE}
SELECT 'daily' AS stage, count(*) AS rows FROM features
UNION ALL SELECT 'screened', count(*) FROM sessions
UNION ALL SELECT 'bars', count(*) FROM lbars WHERE ticker IN (SELECT ticker FROM listed) AND tod < 45000000000
UNION ALL SELECT 'joined', count(*) FROM joined"""
