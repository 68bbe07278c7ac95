"""DuckDB statements of the shared steps, used as common table expressions.

Each job module composes these with its own final step into a complete
statement (the ``*_SQL`` constants beside the job) that states what the job
returns, so tests can compare the Spark plan with an independent engine over
the same Parquet tables, registered as views under their table names.
"""

# Local exchange time of a UTC instant: +05:30 as epoch microseconds.
OFFSET_MICROS = "19800000000"


def local_ts(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}) + {OFFSET_MICROS})"


def micros_of_day(ts: str) -> str:
    return f"((epoch_us({ts}) + {OFFSET_MICROS}) % 86400000000)"


def nan_null(c: str, alias: bool = True) -> str:
    # The text test also catches NaNs with a sign or payload bit set.
    expr = f"CASE WHEN isnan({c}) OR lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END"
    return f"{expr} AS {c}" if alias else expr


TRIM = r"regexp_replace(symbol, '^\s+|\s+$', '', 'g')"

LISTED_TICKERS_CTE = f"""listed AS (
  SELECT upper({TRIM}) || '.NS' AS ticker, upper({TRIM}) AS symbol,
         count(DISTINCT series) AS series_count
  FROM equity_list
  WHERE {TRIM} <> ''
  GROUP BY 1, 2
)"""

DAILY_CLEAN_CTE = f"""daily AS (
  SELECT DISTINCT ticker, date, {nan_null('open')}, {nan_null('high')}, {nan_null('low')},
         {nan_null('close')}, {nan_null('adj_close')}, volume
  FROM daily_bars
)"""

INTRADAY_CLEAN_CTE = f"""bars AS (
  SELECT DISTINCT ticker, ts, {nan_null('open')}, {nan_null('high')}, {nan_null('low')},
         {nan_null('close')}, volume
  FROM intraday_bars
),
lbars AS (
  SELECT ticker, ts, {local_ts('ts')} AS bar_ts, CAST({local_ts('ts')} AS DATE) AS date,
         {micros_of_day('ts')} AS tod, open, high, low, close, volume
  FROM bars
)"""

COMPANY_LATEST_CTE = """recs AS (
  SELECT fetch_id, ticker, fetched_at,
         CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END AS valid,
         payload
  FROM company_records
),
recs_parsed AS (
  SELECT fetch_id, ticker, fetched_at,
         COALESCE(TRY_CAST(json_extract_string(payload, '$.marketCap') AS BIGINT),
                  TRY_CAST(TRY_CAST(json_extract_string(payload, '$.marketCap') AS DOUBLE) AS BIGINT)) AS market_cap,
         json_extract_string(payload, '$.sector') AS sector,
         json_extract_string(payload, '$.shortName') AS company_name
  FROM recs WHERE valid
),
company AS (
  SELECT ticker, fetch_id, fetched_at, market_cap, sector, company_name FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) AS rk
    FROM recs_parsed) WHERE rk = 1
)"""


def features_cte(lookback: bool = True, listed_only: bool = True, remaining: str = "0.2") -> str:
    """Daily features; with lookback, rows after 2024-09-30 up to 2024-12-31."""
    conds = []
    if listed_only:
        conds.append("ticker IN (SELECT ticker FROM listed)")
    if lookback:
        conds.append("date > CAST(DATE '2024-12-31' - INTERVAL 3 MONTH AS DATE) AND date <= DATE '2024-12-31'")
    where = ("WHERE " + " AND ".join(conds)) if conds else ""
    return f"""feat_in AS (
  SELECT * FROM daily {where}
),
feat_w AS (
  SELECT ticker, date, open, high, low, close, volume,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS avg_volume_30
  FROM feat_in
),
features AS (
  SELECT ticker, date,
         CASE WHEN prev_close = 0 THEN NULL ELSE ((open - prev_close) / prev_close) * 100 END AS gap_percent,
         prev_close + {remaining} * (open - prev_close) AS gap_target,
         prev_close, open, close, avg_volume_30, volume
  FROM feat_w
)"""


SESSIONS_CTE = """sessions AS (
  SELECT ticker, date, gap_percent, gap_target, prev_close, open, close, avg_volume_30
  FROM features WHERE gap_percent BETWEEN -8 AND -2
)"""

JOINED_CTE = """joined AS (
  SELECT s.*, b.bar_ts, b.open AS bar_open, b.close AS bar_close, b.volume AS bar_volume
  FROM sessions s JOIN lbars b ON s.ticker = b.ticker AND s.date = b.date
  WHERE b.tod < 45000000000
)"""

REPORT_BASE = ",\n".join(
    [LISTED_TICKERS_CTE, DAILY_CLEAN_CTE, INTRADAY_CLEAN_CTE, COMPANY_LATEST_CTE, features_cte(), SESSIONS_CTE, JOINED_CTE]
)

REPORT_SELECT = """SELECT r.ticker, r.date, final_outcome, gap_percent, gap_target, prev_close, open, close,
       avg_volume_30, strftime(bar_ts, '%Y-%m-%d %H:%M:%S') AS bar_time, bar_open, bar_close, bar_volume,
       c.market_cap, c.sector, c.company_name, bar_ts
FROM decided r LEFT JOIN company c ON r.ticker = c.ticker"""
