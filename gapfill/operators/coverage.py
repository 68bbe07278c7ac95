"""What the downloaded bars lack, and how to fill it in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfill.config import BAR_MINUTES, SESSION_FIRST_BAR, SESSION_LAST_BAR
from gapfill.functions.clock import MICROS_PER_DAY, MICROS_PER_MINUTE, micros_to_ntz, ntz_micros_of_day, parse_time_of_day

_PRICES = ("open", "high", "low", "close")


def runs_without_data(listed: DataFrame, usable: DataFrame, dates: DataFrame) -> DataFrame:
    """Each ticker's longest unbroken runs of ``dates`` that ``usable`` lacks.

    ``listed`` has ``ticker`` and ``listing_date``; earlier dates are not
    missed, and without a listing date all are needed. ``usable`` has
    ``ticker`` and ``date``. Dates are numbered, and a run is a jump between
    the numbers that a ticker has, so no table of tickers by dates is made.
    """
    calendar = dates.agg(F.array_sort(F.collect_set("date"))).scalar()
    tickers = listed.select("ticker", "listing_date", calendar.alias("dates"))
    tickers = tickers.select("ticker", F.size(F.filter("dates", lambda d: d < F.col("listing_date"))).alias("skipped"), F.size("dates").alias("all"))
    ends = tickers.select("ticker", F.explode(F.array("skipped", F.col("all") + 1)).alias("n"))
    known = usable.distinct().select("ticker", F.array_position(calendar, F.col("date")).cast("int").alias("n")).join(tickers, "ticker")
    known = known.where(F.col("n") > F.col("skipped")).select("ticker", "n")
    before = F.lag("n").over(Window.partitionBy("ticker").orderBy("n"))
    runs = ends.unionByName(known).withColumn("before", before).where(F.col("n") - F.col("before") > 1)
    runs = runs.select("ticker", "n", "before", calendar.alias("dates"))
    return runs.select(
        "ticker",
        F.get("dates", F.col("before")).alias("from_date"),
        F.get("dates", F.col("n") - 2).alias("to_date"),
        (F.col("n") - F.col("before") - 1).cast("long").alias("sessions"),
    )


def _slot(bar_ts: str = "bar_ts") -> Column:
    """The number of the regular bar that starts at this local time, from 0; NULL for other times."""
    first, last, step = parse_time_of_day(SESSION_FIRST_BAR), parse_time_of_day(SESSION_LAST_BAR), BAR_MINUTES * MICROS_PER_MINUTE
    time = ntz_micros_of_day(bar_ts)
    return F.when(time.between(first, last) & ((time - first) % step == 0), ((time - first) / step).cast("int"))


def repaired_bars(provider: DataFrame, from_trades: DataFrame) -> DataFrame:
    """Every regular bar of every session that has one, with its ``source``.

    ``provider`` bars have a ``priority``: of bars for the same time the one
    with the highest counts. A bar that lacks a price gives way to the one built
    from trades ('trades'). Where there is neither, the last close is carried on
    with no volume ('carried'), or all values are NULL ('none').

    A session has a few dozen bars, so they travel together as one list, and
    one shuffle serves choosing, filling in and carrying on.
    """
    columns = ["ticker", "bar_ts", *_PRICES, "volume"]
    bars = provider.select(*columns, "priority").unionByName(from_trades.select(*columns, F.lit(-1).alias("priority")))
    bars = bars.select("ticker", F.to_date("bar_ts").alias("date"), _slot().alias("slot"), "priority", F.struct(*_PRICES, "volume").alias("bar"))
    bars = bars.where("slot is not null").repartition("ticker", "date")
    given = F.max_by("bar", F.when(F.col("priority") >= 0, F.col("priority")))
    slots = bars.groupBy("ticker", "date", "slot").agg(given.alias("given"), F.max_by("bar", F.when(F.col("priority") < 0, 1)).alias("built"))
    whole = F.lit(True)
    for price in _PRICES:
        whole = whole & F.col(f"given.{price}").isNotNull()
    source = F.when(whole, "provider").when(F.col("built").isNotNull(), "trades")
    chosen = F.struct("slot", source.alias("source"), F.when(whole, F.col("given")).otherwise(F.col("built")).alias("bar"))

    sessions = slots.groupBy("ticker", "date").agg(F.map_from_entries(F.collect_list(F.struct("slot", chosen.alias("chosen")))).alias("known"))
    n = (parse_time_of_day(SESSION_LAST_BAR) - parse_time_of_day(SESSION_FIRST_BAR)) // (BAR_MINUTES * MICROS_PER_MINUTE)
    rows = sessions.select("ticker", "date", "known", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("slot"))
    rows = rows.select("ticker", "date", "slot", F.try_element_at("known", "slot").alias("c")).select("ticker", "date", "slot", "c.source", "c.bar")
    earlier = Window.partitionBy("ticker", "date").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("source").isNotNull(), F.col("bar.close")), ignorenulls=True).over(earlier)
    rows = rows.withColumn("last", last)
    start = F.unix_date("date").cast("long") * MICROS_PER_DAY + parse_time_of_day(SESSION_FIRST_BAR) + F.col("slot").cast("long") * F.lit(BAR_MINUTES * MICROS_PER_MINUTE)
    known = F.col("source").isNotNull()
    return rows.select(
        "ticker",
        micros_to_ntz(start).alias("bar_ts"),
        *(F.when(known, F.col(f"bar.{p}")).otherwise(F.col("last")).alias(p) for p in _PRICES),
        F.when(known, F.col("bar.volume")).when(F.col("last").isNotNull(), 0).alias("volume"),
        F.coalesce("source", F.when(F.col("last").isNotNull(), "carried").otherwise("none")).alias("source"),
    )
