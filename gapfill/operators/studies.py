"""Summaries of gap-fill report rows: win rates by sector, depth, relative
volume and ticker, and a sweep of the report's parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfill.config import SESSION_FIRST_BAR
from gapfill.functions.clock import MICROS_PER_MINUTE, ntz_micros, ntz_micros_of_day, parse_time_of_day, format_time_of_day
from gapfill.functions.prices import recovery_target


def _wins() -> Column:
    return F.count(F.when(F.col("final_outcome") == "win", 1))


def win_rate(report: DataFrame, *keys) -> DataFrame:
    """sessions, wins and win_rate of report rows per key."""
    return report.groupBy(*keys).agg(F.count("*").alias("sessions"), _wins().alias("wins")).withColumn(
        "win_rate", F.col("wins") / F.col("sessions")
    )


def minutes_from_open(first_bar: str = SESSION_FIRST_BAR) -> Column:
    """Minutes from the session's first bar start (local) to bar_ts."""
    open_micros = F.unix_date("date").cast("long") * 86_400_000_000 + F.lit(parse_time_of_day(first_bar))
    return (ntz_micros("bar_ts") - open_micros) / F.lit(float(MICROS_PER_MINUTE))


def by_sector(report: DataFrame) -> DataFrame:
    """Win rate and mean minutes from the open to the first hit, per sector."""
    hit_minutes = F.when(F.col("final_outcome") == "win", minutes_from_open())
    return report.groupBy("sector").agg(
        F.count("*").alias("sessions"),
        _wins().alias("wins"),
        F.avg(hit_minutes).alias("avg_minutes_to_hit"),
    ).select("sector", "sessions", "wins", (F.col("wins") / F.col("sessions")).alias("win_rate"), "avg_minutes_to_hit")


def depth_bucket(gap: str = "gap_percent", lo: int = -8, top: int = -3) -> Column:
    """One-percent bucket b with b <= gap < b + 1, kept within lo..top (a gap
    of exactly the band's upper end joins the top bucket)."""
    return F.least(F.greatest(F.floor(F.col(gap)), F.lit(lo)), F.lit(top)).cast("int")


def by_depth(report: DataFrame) -> DataFrame:
    rated = report.withColumn("bucket", depth_bucket())
    return rated.groupBy("bucket").agg(
        F.count("*").alias("sessions"), _wins().alias("wins"), F.avg("gap_percent").alias("avg_gap_percent")
    ).select("bucket", "sessions", "wins", (F.col("wins") / F.col("sessions")).alias("win_rate"), "avg_gap_percent")


def rv_bucket(rv: str = "relative_volume") -> Column:
    c = F.col(rv)
    return (
        F.when(c.isNull(), "unknown")
        .when(c < 1, "lt1")
        .when(c < 2, "1to2")
        .when(c < 3, "2to3")
        .otherwise("ge3")
    )


def by_relative_volume(report: DataFrame, rel_volume: DataFrame) -> DataFrame:
    joined = report.join(rel_volume.select("ticker", "date", "relative_volume"), ["ticker", "date"], "left")
    return win_rate(joined.withColumn("rv_bucket", rv_bucket()), "rv_bucket").select(
        "rv_bucket", "sessions", "wins", "win_rate"
    )


def by_ticker(report: DataFrame) -> DataFrame:
    return report.groupBy("ticker").agg(
        F.count("*").alias("sessions"),
        _wins().alias("wins"),
        F.avg("gap_percent").alias("avg_gap_percent"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        "ticker", "sessions", "wins", (F.col("wins") / F.col("sessions")).alias("win_rate"),
        "avg_gap_percent", "first_date", "last_date",
    )


def parameter_sweep(joined: DataFrame, remainings, cutoffs) -> DataFrame:
    """Sessions with a bar and winning sessions for every (remaining, cutoff).

    ``joined`` pairs screened sessions with their bars up to the latest
    cutoff. Each session is reduced to one row of flags by conditional
    aggregates (one per cutoff and per combination), so the grid never
    multiplies the bars; the flags are then summed and unpivoted.
    """
    bars = joined.where(F.col("bar_close").isNotNull()).withColumn("_tod", ntz_micros_of_day("bar_ts"))
    cut = {c: parse_time_of_day(c) for c in cutoffs}
    flags = []
    for c, micros in cut.items():
        flags.append(F.max((F.col("_tod") < micros).cast("int")).alias(f"has_{micros}"))
        for i, r in enumerate(remainings):
            target = recovery_target("prev_close", "open", r)
            hit = (F.col("_tod") < micros) & (F.col("bar_close") > target)
            flags.append(F.max(hit.cast("int")).alias(f"win_{i}_{micros}"))
    per_session = bars.groupBy("ticker", "date").agg(*flags)
    totals = per_session.agg(*[F.sum(c).alias(c) for c in per_session.columns if c not in ("ticker", "date")])
    rows = []
    for c, micros in cut.items():
        for i, r in enumerate(remainings):
            rows.append(
                F.struct(
                    F.lit(float(r)).alias("remaining"),
                    F.lit(format_time_of_day(micros)).alias("cutoff"),
                    F.coalesce(F.col(f"has_{micros}"), F.lit(0)).cast("long").alias("sessions"),
                    F.coalesce(F.col(f"win_{i}_{micros}"), F.lit(0)).cast("long").alias("wins"),
                )
            )
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
