"""Gap-down sessions as trades: bought at the open, sold on recovery or at the cutoff.

A trade is won if a bar before the cutoff closes strictly above the session's
recovery target. All windows over dates without a partition key run on one row
per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfill.operators.outcomes import SESSION
from gapfill.operators.studies import depth_bucket, minutes_from_open

_EARLIER = (Window.unboundedPreceding, -1)


def session_trades(sessions: DataFrame, bars: DataFrame) -> DataFrame:
    """One trade per session that has a bar with a close.

    ``bars`` hold ticker, date, bar_ts, bar_close and ``priority``; of bars
    with one start the highest priority counts. Only bars of the given
    sessions are deduplicated.
    """
    keys = [*SESSION, "gap_percent", "gap_target", "open"]
    joined = sessions.select(*keys).join(bars, SESSION)
    joined = joined.groupBy(*keys, "bar_ts").agg(F.max_by("bar_close", "priority").alias("bar_close")).where("bar_close is not null")
    bar = F.struct("bar_ts", "bar_close")
    sold = joined.groupBy(*keys).agg(F.min(F.when(F.col("bar_close") > F.col("gap_target"), bar)).alias("hit"), F.max(bar).alias("last"))
    sale = F.coalesce("hit", "last")
    return sold.select(
        *keys,
        F.col("hit").isNotNull().alias("won"),
        sale["bar_ts"].alias("bar_ts"),
        sale["bar_close"].alias("sale_price"),
        (sale["bar_close"] / F.col("open") - 1).alias("return"),
    )


def capital_by_date(trades: DataFrame) -> DataFrame:
    """Trades, wins and mean return of each date, and the capital that follows them."""
    days = trades.groupBy("date").agg(
        F.count("*").alias("trades"), F.count_if("won").alias("wins"), F.avg("return").alias("mean_return")
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("capital", F.product(1 + F.col("mean_return")).over(so_far))
    return days.withColumn("peak_capital", F.greatest(F.lit(1.0), F.max("capital").over(so_far)))


def by_weekday(trades: DataFrame) -> DataFrame:
    """Win rate per weekday, 1 for Monday to 7 for Sunday."""
    days = trades.groupBy((F.weekday("date") + 1).alias("weekday")).agg(F.count("*").alias("sessions"), F.count_if("won").alias("wins"))
    return days.withColumn("win_rate", F.col("wins") / F.col("sessions"))


def time_to_target(trades: DataFrame, minutes: int = 15) -> DataFrame:
    """Per depth bucket: hits by time since the open, and the share of sessions hit so far."""
    start = F.when(F.col("won"), F.floor(minutes_from_open() / minutes) * minutes).cast("int")
    bins = trades.groupBy(depth_bucket().alias("bucket"), start.alias("minutes_from")).agg(F.count("*").alias("hits"))
    bucket = Window.partitionBy("bucket")
    so_far = bucket.orderBy(F.asc_nulls_last("minutes_from")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("hits").over(so_far) / F.sum("hits").over(bucket)
    return bins.withColumn("reached_share", share).where("minutes_from is not null")


def watchlist(sessions: DataFrame, trades: DataFrame) -> DataFrame:
    """Each gap-down session with what earlier dates tell about its ticker and the market."""
    past = trades.select(*SESSION, F.col("won"), F.when(F.col("won"), minutes_from_open()).alias("minutes"))
    rows = sessions.select(*SESSION, "gap_percent", "gap_target").join(past, SESSION, "left")

    days = rows.groupBy("date").agg(F.count("*").alias("same_day"), F.count("won").alias("n"), F.count_if("won").alias("w"))
    before = Window.orderBy("date").rowsBetween(*_EARLIER)
    days = days.select(
        "date",
        "same_day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("market_sessions"),
        F.coalesce(F.sum("w").over(before), F.lit(0)).alias("market_wins"),
    )
    own = Window.partitionBy("ticker").orderBy("date").rowsBetween(*_EARLIER)
    rows = rows.withColumns(
        {"past_sessions": F.count("won").over(own), "past_wins": F.count("minutes").over(own), "past_minutes": F.avg("minutes").over(own)}
    )
    return rows.join(days, "date").select(
        *SESSION, "gap_percent", "gap_target", "same_day", "past_sessions", "past_wins", "past_minutes", "market_sessions", "market_wins"
    )
