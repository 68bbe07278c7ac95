"""How an order at the open would have been filled from the trades that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfill.config import CUTOFF, SESSION_FIRST_BAR
from gapfill.functions.clock import MICROS_PER_MINUTE, local_date, local_micros_of_day, local_time, parse_time_of_day


def order_fills(sessions: DataFrame, trades: DataFrame, amount: int = 100_000, share: int = 10, cutoff: str = CUTOFF) -> DataFrame:
    """Buy about ``amount`` worth of each session's ticker from its trades between the open and the cutoff.

    The order takes one part in ``share`` of each distinct trade's quantity until
    it is filled. ``sessions`` has ticker, date and open, above 0.

    Trades are summed by minute first. Only the minute in which an order is
    completed is looked at trade by trade, so a much-traded session is never
    sorted as a whole.
    """
    order = F.greatest(F.lit(1), F.floor(amount / F.col("open"))).cast("long")
    orders = sessions.select("ticker", "date", "open", order.alias("order_qty"))
    time = local_micros_of_day("ts")
    hours = (time >= parse_time_of_day(SESSION_FIRST_BAR)) & (time < parse_time_of_day(cutoff))
    trades = trades.where((F.col("qty") > 0) & F.col("price").isNotNull() & ~F.isnan("price") & hours)
    trades = trades.select("ticker", local_date("ts").alias("date"), F.floor(time / MICROS_PER_MINUTE).alias("minute"), "ts", "trade_id", "price", "qty")
    trades = trades.join(orders, ["ticker", "date"])

    need, session = F.col("order_qty") * share, ["ticker", "date", "open", "order_qty"]
    minutes = trades.groupBy(*session, "minute").agg(F.sum("qty").alias("shares"), F.sum(F.col("price") * F.col("qty")).alias("value"))
    traded = F.sum("shares").over(Window.partitionBy("ticker", "date").orderBy("minute"))
    minutes = minutes.withColumn("before", traded - F.col("shares")).where(F.col("before") < need)
    completed = F.col("before") + F.col("shares") >= need
    whole = minutes.where(~completed).select(*session, "shares", "value", F.lit(None).cast("timestamp_ntz").alias("filled_at"))

    last = trades.join(minutes.where(completed).select("ticker", "date", "minute", "before"), ["ticker", "date", "minute"])
    traded = F.sum("qty").over(Window.partitionBy("ticker", "date", "minute").orderBy("ts", "trade_id").rowsBetween(Window.unboundedPreceding, 0))
    last = last.withColumn("traded", F.col("before") + traded)
    taken = F.least(F.col("qty"), need - (F.col("traded") - F.col("qty")))
    last = last.withColumn("taken", taken).where("taken > 0")
    last = last.select(*session, F.col("taken").alias("shares"), (F.col("price") * F.col("taken")).alias("value"), F.when(F.col("traded") >= need, local_time("ts")).alias("filled_at"))

    fills = whole.unionByName(last).groupBy(*session).agg(F.sum("shares").alias("shares"), F.sum("value").alias("value"), F.min("filled_at").alias("filled_at"))
    price = F.col("value") / F.col("shares")
    return fills.select(
        "ticker", "date", "order_qty", (F.col("shares") / share).alias("filled_qty"), price.alias("fill_price"), "filled_at", (price / F.col("open")).alias("price_to_open")
    )
