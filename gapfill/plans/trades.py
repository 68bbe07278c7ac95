"""Jobs over individual trades: bars, the gap study from trades alone,
reconciliation with provider bars, duplicate audit and trade statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.config import CUTOFF, REMAINING
from gapfill.operators import daily as D
from gapfill.operators import fills
from gapfill.operators import outcomes as O
from gapfill.operators import trades as TR
from gapfill.plans import daily, sql
from gapfill.plans import inputs as I
from gapfill.sources import tables as T
from gapfill.sources.symbols import restrict_to_listed


def trades_to_5min_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute bars on the local clock from distinct trades."""
    return TR.five_minute_bars(T.trades(spark, data_dir))


def trades_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per ticker and local session date from distinct trades."""
    return TR.daily_bars(T.trades(spark, data_dir))


def gap_fill_report_from_trades(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, remaining: float = REMAINING
) -> DataFrame:
    """The whole gap-fill study from raw trades alone.

    Trades are reduced to 5-minute bars, and those to one row per session that
    carries its daily values and its morning bars. The bars are only unpacked
    for screened sessions. So the trade table, by far the largest, is scanned
    and deduplicated once. The report rules then apply unchanged.
    """
    bars = TR.five_minute_bars(restrict_to_listed(T.trades(spark, data_dir), I.listed(spark, data_dir)))
    days = D.with_daily_features(D.lookback(TR.sessions_from_bars(bars, cutoff)), remaining)
    joined = D.gap_screen(days).select(*D.FEATURE_COLUMNS, F.inline("bars"))
    return O.report_columns(O.decide(joined), I.company(spark, data_dir))


def gap_buy_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a gap-down session could really be bought at its open, going by the trades that followed."""
    return fills.order_fills(daily.gap_down_sessions(spark, data_dir).where("open > 0"), T.trades(spark, data_dir))


def trades_bars_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-built 5-minute bars against the provider's 5-minute bars."""
    return TR.reconcile_bars(TR.five_minute_bars(T.trades(spark, data_dir)), T.intraday_bars(spark, data_dir))


def duplicate_trades_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent copies and zero-quantity trades per ticker and session."""
    return TR.duplicate_audit(T.read_table(spark, data_dir, "trades"))


def top_traded_tickers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each session date, the k tickers with the largest traded value."""
    return TR.top_traded(TR.session_trade_totals(T.trades(spark, data_dir)), k)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per ticker."""
    return TR.size_quantiles(T.trades(spark, data_dir))


def approx_distinct_traded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers traded per session, exact trade count."""
    return TR.distinct_tickers_per_day(T.trades(spark, data_dir))


_TRADES_CTE = f"""dt AS (
  SELECT DISTINCT trade_id, ticker, ts, price, qty FROM trades
),
lt AS (
  SELECT *, {sql.local_ts('ts')} AS lts, CAST({sql.local_ts('ts')} AS DATE) AS date FROM dt
)"""

# 5-minute bars from distinct trades.
TRADES_TO_5MIN_BARS_SQL = f"""WITH {_TRADES_CTE}
SELECT ticker, time_bucket(INTERVAL 5 MINUTE, lts) AS bar_ts,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, sum(qty)::BIGINT AS volume, count(*) AS trades
FROM lt GROUP BY ticker, time_bucket(INTERVAL 5 MINUTE, lts)"""

# Daily bars with VWAP from distinct trades.
TRADES_TO_DAILY_BARS_SQL = f"""WITH {_TRADES_CTE}
SELECT ticker, date,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, sum(qty)::BIGINT AS volume, count(*) AS trades,
       CASE WHEN sum(qty) = 0 THEN NULL ELSE sum(price * qty) / sum(qty) END AS vwap
FROM lt GROUP BY ticker, date"""

# Re-sent copies and zero-quantity trades per ticker and session.
DUPLICATE_TRADES_AUDIT_SQL = f"""WITH t AS (
  SELECT ticker, CAST({sql.local_ts('ts')} AS DATE) AS date, trade_id, count(*) AS n, max(qty) AS qty
  FROM trades GROUP BY 1, 2, 3
)
SELECT ticker, date, sum(n)::BIGINT AS rows, count(*) AS distinct_trades,
       (sum(n) - count(*))::BIGINT AS resent_copies, count(*) FILTER (WHERE qty = 0) AS zero_qty
FROM t GROUP BY ticker, date"""

# Ten tickers by traded value per session date.
TOP_TRADED_TICKERS_SQL = f"""WITH {_TRADES_CTE}, v AS (
  SELECT ticker, date, sum(price * qty) AS traded_value, count(*) AS trades FROM lt GROUP BY ticker, date
)
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, traded_value, trades FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY traded_value DESC, ticker) AS rank FROM v
) WHERE rank <= 10"""

# Trade-built bars against provider bars.
TRADES_BARS_RECONCILE_SQL = f"""WITH {_TRADES_CTE}, {sql.INTRADAY_CLEAN_CTE}, tb AS (
  SELECT ticker, time_bucket(INTERVAL 5 MINUTE, lts) AS bar_ts, max(price) AS high, min(price) AS low,
         sum(qty)::BIGINT AS volume
  FROM lt GROUP BY 1, 2
)
SELECT COALESCE(t.ticker, p.ticker) AS ticker, COALESCE(t.bar_ts, p.bar_ts) AS bar_ts,
       t.ticker IS NOT NULL AS in_trades, p.ticker IS NOT NULL AS in_bars,
       t.volume AS trade_volume, p.volume AS bar_volume,
       CASE WHEN t.ticker IS NOT NULL AND p.ticker IS NOT NULL THEN (t.high > p.high OR t.low < p.low) END AS price_outside
FROM tb t FULL JOIN lbars p ON t.ticker = p.ticker AND t.bar_ts = p.bar_ts"""

_TRADE_DAILY_FOR_REPORT = f"""{_TRADES_CTE},
tbars AS (
  SELECT ticker, time_bucket(INTERVAL 5 MINUTE, lts) AS bar_ts,
         arg_min(price, (ts, trade_id)) AS open, arg_max(price, (ts, trade_id)) AS close,
         max(price) AS high, min(price) AS low, sum(qty)::BIGINT AS volume
  FROM lt WHERE ticker IN (SELECT ticker FROM listed) GROUP BY 1, 2
),
daily AS (
  SELECT ticker, CAST(bar_ts AS DATE) AS date, arg_min(open, bar_ts) AS open,
         arg_max(close, bar_ts) AS close, max(high) AS high, min(low) AS low, sum(volume) AS volume
  FROM tbars GROUP BY 1, 2
),
lbars AS (
  SELECT ticker, bar_ts, CAST(bar_ts AS DATE) AS date,
         epoch_us(bar_ts) % 86400000000 AS tod, open, close, volume FROM tbars
)"""

# The gap-fill report from trade-built bars.
GAP_FILL_REPORT_FROM_TRADES_SQL = f"""WITH {sql.LISTED_TICKERS_CTE}, {sql.COMPANY_LATEST_CTE},
{_TRADE_DAILY_FOR_REPORT}, {sql.features_cte()}, {sql.SESSIONS_CTE}, {sql.JOINED_CTE},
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

# Orders for 100,000 at the open of each gap-down session, filled by a tenth of each trade.
GAP_BUY_FILLS_SQL = f"""WITH {sql.LISTED_TICKERS_CTE}, {sql.DAILY_CLEAN_CTE}, {sql.features_cte(lookback=False)}, {sql.SESSIONS_CTE},
{_TRADES_CTE},
t AS (
  SELECT s.ticker, s.date, s.open, greatest(1, floor(100000 / s.open))::BIGINT AS order_qty, lts, price, qty,
         sum(qty) OVER (PARTITION BY s.ticker, s.date ORDER BY ts, trade_id ROWS UNBOUNDED PRECEDING) AS traded
  FROM sessions s JOIN lt ON lt.ticker = s.ticker AND lt.date = s.date
  WHERE s.open > 0 AND qty > 0 AND NOT isnan(price) AND lts >= lt.date + INTERVAL 555 MINUTE AND lts < lt.date + INTERVAL 750 MINUTE
),
f AS (SELECT *, greatest(0, least(qty, 10 * order_qty - (traded - qty))) AS taken FROM t)
SELECT ticker, date, order_qty, sum(taken)::DOUBLE / 10 AS filled_qty, sum(price * taken) / sum(taken) AS fill_price,
       min(lts) FILTER (WHERE traded >= 10 * order_qty) AS filled_at, sum(price * taken) / sum(taken) / open AS price_to_open
FROM f GROUP BY ticker, date, open, order_qty"""
