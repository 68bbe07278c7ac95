"""Bars and statistics built from individual trades.

Trades are first reduced to one row per trade_id. That shuffle is keyed on
trade_id, so even a ticker holding a large share of all trades is spread
evenly; every later aggregation is partial (combined in each task before its
shuffle) and moves at most one row per group and task.

Within a bar, trades are ordered by time and then trade_id. The two are
packed into one exact decimal key, which keeps min_by/max_by on Spark's
hash aggregation (a struct key would force a sort-based aggregation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfill.config import BAR_MINUTES, CUTOFF
from gapfill.functions.clock import local_bucket_start, local_date, local_time, ntz_micros_of_day, parse_time_of_day


def trade_order() -> Column:
    """Exact (ts, trade_id) ordering as one decimal(38,0):
    epoch micros * 10^20 + trade_id."""
    scale = F.expr("CAST('100000000000000000000' AS DECIMAL(38,0))")
    return F.unix_micros("ts").cast("decimal(38,0)") * scale + F.col("trade_id").cast("decimal(38,0)")


def trade_bars(trades: DataFrame, key: Column, key_name: str, with_value: bool = False) -> DataFrame:
    """OHLC, volume and trade count of distinct trades per ticker and key."""
    order = trade_order()
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count("*").alias("trades"),
    ]
    if with_value:
        aggs.append(F.sum(F.col("price") * F.col("qty")).alias("value"))
    return trades.groupBy("ticker", key.alias(key_name)).agg(*aggs)


def five_minute_bars(trades: DataFrame, minutes: int = BAR_MINUTES) -> DataFrame:
    """Bars of distinct trades on the local clock; a trade exactly on a
    boundary starts the new bar."""
    return trade_bars(trades, local_bucket_start("ts", minutes), "bar_ts")


def daily_bars(trades: DataFrame) -> DataFrame:
    """One bar per ticker and local session date, with its VWAP."""
    bars = trade_bars(trades, local_date("ts"), "date", with_value=True)
    return bars.withColumn("vwap", F.try_divide(F.col("value"), F.col("volume").cast("double"))).drop("value")


def sessions_from_bars(bars: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row per session: its daily bar, and its bars before the cutoff as a list.

    The bars partition each session's trades in time order, so the first
    bar's open and the last bar's close are the session's first and last
    trades. Whoever needs both kinds of bars has them after one shuffle; a
    session has a few dozen bars, so the list is short.
    """
    early = ntz_micros_of_day("bar_ts") < F.lit(parse_time_of_day(cutoff))
    bar = F.struct("bar_ts", F.col("open").alias("bar_open"), F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"))
    return bars.groupBy("ticker", F.to_date("bar_ts").alias("date")).agg(
        F.min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.collect_list(F.when(early, bar)).alias("bars"),
    )


def session_trade_totals(trades: DataFrame) -> DataFrame:
    """Per ticker and session: traded value and distinct trades."""
    return trades.groupBy("ticker", local_date("ts").alias("date")).agg(
        F.sum(F.col("price") * F.col("qty")).alias("traded_value"),
        F.count("*").alias("trades"),
    )


def top_traded(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers with the largest traded value per date (ties by ticker)."""
    w = Window.partitionBy("date").orderBy(F.col("traded_value").desc(), F.col("ticker").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", "rank", "ticker", "traded_value", "trades")
    )


def duplicate_audit(raw_trades: DataFrame) -> DataFrame:
    """Per ticker and session: rows, distinct trades, re-sent copies and
    distinct trades with quantity 0.

    Copies are first counted per trade_id (a shuffle keyed on trade_id), then
    summed per session from one row per trade.
    """
    per_trade = raw_trades.groupBy("ticker", local_date("ts").alias("date"), "trade_id").agg(
        F.count("*").alias("_n"), F.max("qty").alias("_qty")
    )
    return per_trade.groupBy("ticker", "date").agg(
        F.sum("_n").alias("rows"),
        F.count("*").alias("distinct_trades"),
        (F.sum("_n") - F.count("*")).alias("resent_copies"),
        F.count(F.when(F.col("_qty") == 0, 1)).alias("zero_qty"),
    )


def size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: distinct trades and approximate q50, q90, q99 of qty.

    percentile_approx merges per-task sketches, so a ticker with a large
    share of all trades is summarised in every task before the shuffle.
    """
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return trades.groupBy("ticker").agg(F.count("*").alias("trades"), q.alias("_q")).select(
        "ticker", "trades", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def distinct_tickers_per_day(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per session date: exact distinct trades and approximate distinct tickers
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return trades.groupBy(local_date("ts").alias("date")).agg(
        F.count("*").alias("trades"), F.approx_count_distinct("ticker", rsd).alias("tickers")
    )


def reconcile_bars(trade_bars_: DataFrame, provider: DataFrame) -> DataFrame:
    """Full outer comparison of trade-built and provider 5-minute bars."""
    t = trade_bars_.select(
        "ticker", "bar_ts", F.lit(True).alias("_t"), F.col("volume").alias("trade_volume"),
        F.col("high").alias("_th"), F.col("low").alias("_tl"),
    )
    p = provider.select(
        "ticker", local_time("ts").alias("bar_ts"), F.lit(True).alias("_p"), F.col("volume").alias("bar_volume"),
        F.col("high").alias("_ph"), F.col("low").alias("_pl"),
    )
    j = t.join(p, ["ticker", "bar_ts"], "full")
    both = F.col("_t").isNotNull() & F.col("_p").isNotNull()
    outside = (F.col("_th") > F.col("_ph")) | (F.col("_tl") < F.col("_pl"))
    return j.select(
        "ticker",
        "bar_ts",
        F.col("_t").isNotNull().alias("in_trades"),
        F.col("_p").isNotNull().alias("in_bars"),
        "trade_volume",
        "bar_volume",
        F.when(both, outside).alias("price_outside"),
    )
