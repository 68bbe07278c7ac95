"""How much of its opening gap a session will win back, forecast early in the day.

A session has already won back some of its gap by the time of the forecast, and
it can only add to that. The forecast is what it has so far plus the median of
what similar earlier sessions still added. Sessions are similar if the gap won
back by the last close lies in the same band. Medians are not moved by the few
sessions that run far past their previous close, and they do not depend on the
order of the rows, so equal inputs give equal forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfill.functions.clock import ntz_micros_of_day, parse_time_of_day
from gapfill.operators.outcomes import SESSION

#: Width of a band of the gap won back so far, and the outermost bands.
BAND, LOWEST, HIGHEST = 0.1, -15, 15
#: Training sessions that a band needs for a median of its own.
MIN_SESSIONS = 20


def _won_back(price: Column) -> Column:
    return F.try_divide(price - F.col("open"), F.col("prev_close") - F.col("open"))


def recoveries(sessions: DataFrame, bars: DataFrame, known_at: str = "09:30") -> DataFrame:
    """Each session with a bar: ``recovered`` in the end, ``best`` and ``last`` as known at ``known_at``.

    ``bars`` hold ticker, date, bar_ts, bar_close and ``priority``; of bars with
    one start the highest priority counts. Without an early bar, nothing is
    won back yet.
    """
    keys = [*SESSION, "open", "prev_close"]
    joined = sessions.select(*keys).join(bars, SESSION)
    joined = joined.groupBy(*keys, "bar_ts").agg(F.max_by("bar_close", "priority").alias("close")).where("close is not null")
    early = F.when(ntz_micros_of_day("bar_ts") < F.lit(parse_time_of_day(known_at)), F.col("close"))
    found = joined.groupBy(*keys).agg(F.max("close").alias("high"), F.max(early).alias("early_high"), F.max_by(early, F.when(early.isNotNull(), F.col("bar_ts"))).alias("early_last"))
    return found.select(
        *SESSION,
        _won_back(F.col("high")).alias("recovered"),
        F.coalesce(_won_back(F.col("early_high")), F.lit(0.0)).alias("best"),
        F.coalesce(_won_back(F.col("early_last")), F.lit(0.0)).alias("last"),
    )


def with_forecast(sessions: DataFrame, last_dates: int = 20) -> DataFrame:
    """``sessions`` with ``held_out`` and ``forecast``.

    Sessions on the last ``last_dates`` dates are held out and teach nothing; no
    date is if there are no more than that.
    """
    dates = sessions.select("date").distinct()
    order = Window.orderBy(F.desc("date"))  # one row per date
    dates = dates.select("date", F.row_number().over(order).alias("_r"), F.count("*").over(Window.partitionBy()).alias("_n"))
    held = dates.select("date", ((F.col("_r") <= last_dates) & (F.col("_n") > last_dates)).alias("held_out"))
    band = F.least(F.greatest(F.floor(F.col("last") / BAND), F.lit(LOWEST)), F.lit(HIGHEST))
    rows = sessions.join(held, "date").withColumn("band", band)

    # Rounded, so that a median keeps few distinct values however many sessions there are.
    added = F.round(F.least(F.col("recovered") - F.col("best"), F.lit(100.0)), 3)
    taught = rows.where(~F.col("held_out") & added.isNotNull()).select("band", added.alias("added"))
    medians = taught.rollup("band").agg(F.median("added").alias("median"), F.count("*").alias("n"), F.grouping("band").alias("all"))
    overall = medians.where("all = 1").select(F.col("median").alias("overall"))
    own = medians.where((F.col("all") == 0) & (F.col("n") >= MIN_SESSIONS)).select("band", "median")
    rows = rows.join(own, "band", "left").join(overall, F.lit(True), "left")  # one row
    return rows.select(*SESSION, "recovered", "held_out", (F.col("best") + F.coalesce("median", "overall", F.lit(0.0))).alias("forecast"))
