"""Gap-fill outcomes: pair screened sessions with their pre-cutoff 5-minute
bars and decide each session with one ranking window.

A *hit* is a bar whose close is strictly above the session's gap_target.
A session is won when any bar before the cutoff is a hit; its deciding bar
is the earliest hit. Otherwise it is lost and the deciding bar is the one
with the highest close, the earliest on ties.

The compatibility mode keeps the original report script's selection rules:
hits are tested on the close rounded to a 32-bit float, sessions where every
bar is a hit give no row, mixed sessions are labelled 'Win' and keep the
earliest bar whose double close exceeds the target, and lost sessions keep
the highest double close strictly below the target (a close equal to the
target is never chosen).

Both modes rank inside one window partitioned by (ticker, date), the key the
bar join is already partitioned on, so deciding costs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfill.config import CUTOFF
from gapfill.functions.clock import (
    local_date,
    local_micros_of_day,
    local_time,
    ntz_micros_of_day,
    ntz_text,
    parse_time_of_day,
)

SESSION = ["ticker", "date"]

REPORT_COLUMNS = (
    "ticker", "date", "final_outcome", "gap_percent", "gap_target", "prev_close",
    "open", "close", "avg_volume_30", "bar_time", "bar_open", "bar_close",
    "bar_volume", "market_cap", "sector", "company_name", "bar_ts",
)


def session_bars(intraday: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """5-minute bars on the local clock, starting strictly before the cutoff.

    Columns: ticker, date (local session date), bar_ts (local, zone-free),
    bar_open, bar_close, bar_volume. NULL closes are kept.
    """
    return intraday.where(local_micros_of_day("ts") < F.lit(parse_time_of_day(cutoff))).select(
        "ticker",
        local_date("ts").alias("date"),
        local_time("ts").alias("bar_ts"),
        F.col("open").alias("bar_open"),
        F.col("close").alias("bar_close"),
        F.col("volume").alias("bar_volume"),
    )


def local_session_bars(bars: DataFrame, cutoff: str = CUTOFF, keep=()) -> DataFrame:
    """As session_bars, for bars already stamped with a local bar_ts;
    ``keep`` names extra bar columns to carry along."""
    return bars.where(ntz_micros_of_day("bar_ts") < F.lit(parse_time_of_day(cutoff))).select(
        "ticker",
        F.to_date("bar_ts").alias("date"),
        "bar_ts",
        F.col("open").alias("bar_open"),
        F.col("close").alias("bar_close"),
        F.col("volume").alias("bar_volume"),
        *keep,
    )


def join_session_bars(sessions: DataFrame, bars: DataFrame) -> DataFrame:
    """Each screened session with its bars on the session date (inner join)."""
    return sessions.join(bars, SESSION, "inner")


def _top_one(df: DataFrame, *order: Column) -> DataFrame:
    """The first row of each session by ``order`` (a per-group top-1 that
    Spark plans as a window group limit)."""
    w = Window.partitionBy(*SESSION).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def decide(joined: DataFrame) -> DataFrame:
    """One row per session with a non-null bar: 'win' and its earliest hit,
    otherwise 'lose' and its highest close (earliest on ties)."""
    bars = joined.where(F.col("bar_close").isNotNull())
    hit = F.col("bar_close") > F.col("gap_target")
    ranked = bars.withColumn("_hit", hit)
    best = _top_one(
        ranked,
        F.col("_hit").desc(),
        F.when(~F.col("_hit"), F.col("bar_close")).desc_nulls_last(),
        F.col("bar_ts").asc(),
    )
    return best.withColumn("final_outcome", F.when(F.col("_hit"), "win").otherwise("lose")).drop("_hit")


def float32_hit(close: str = "bar_close", target: str = "gap_target") -> Column:
    """Close rounded to a 32-bit float exceeds the target; NULL close is no hit."""
    return F.coalesce(F.col(close).cast("float").cast("double") > F.col(target), F.lit(False))


def decide_compat(joined: DataFrame) -> DataFrame:
    """The original script's selection rules (see the module notes)."""
    w = Window.partitionBy(*SESSION)
    hit32 = float32_hit()
    labelled = joined.withColumn("_any", F.max(hit32).over(w)).withColumn("_all", F.min(hit32).over(w))
    above = F.col("bar_close") > F.col("gap_target")
    below = F.col("bar_close") < F.col("gap_target")
    mixed = F.col("_any") & ~F.col("_all")
    none = ~F.col("_any")
    candidates = labelled.where((mixed & above) | (none & below))
    best = _top_one(
        candidates,
        F.when(F.col("_any"), F.col("bar_ts")).asc_nulls_last(),
        F.col("bar_close").desc(),
        F.col("bar_ts").asc(),
    )
    return best.withColumn("final_outcome", F.when(F.col("_any"), "Win").otherwise("lose")).drop("_any", "_all")


def report_columns(decided: DataFrame, company: DataFrame) -> DataFrame:
    """The 17 report columns, company attributes joined by ticker (left)."""
    return decided.join(company, "ticker", "left").select(
        "ticker", "date", "final_outcome", "gap_percent", "gap_target", "prev_close",
        "open", "close", "avg_volume_30",
        ntz_text("bar_ts").alias("bar_time"),
        "bar_open", "bar_close", "bar_volume", "market_cap", "sector", "company_name", "bar_ts",
    )


def report_columns_from_bars(decided: DataFrame) -> DataFrame:
    """The 17 report columns when the deciding bar carries company attributes."""
    return decided.select(
        "ticker", "date", "final_outcome", "gap_percent", "gap_target", "prev_close",
        "open", "close", "avg_volume_30",
        ntz_text("bar_ts").alias("bar_time"),
        "bar_open", "bar_close", "bar_volume", "market_cap", "sector", "company_name", "bar_ts",
    )


def first_cross(joined: DataFrame) -> DataFrame:
    """Earliest hit of every session with at least one, however many of its
    bars are hits."""
    hits = joined.where(F.col("bar_close") > F.col("gap_target"))
    return _top_one(hits, F.col("bar_ts").asc()).select("ticker", "date", "gap_target", "bar_ts", "bar_close")


def stepwise_label_counts(joined: DataFrame) -> DataFrame:
    """Bars per session and label, labels as in compatibility mode ('win'/'lose')."""
    return joined.withColumn("outcome", F.when(float32_hit(), "win").otherwise("lose")).groupBy(
        *SESSION, "outcome"
    ).count()


def bars_per_ticker(joined: DataFrame) -> DataFrame:
    """Per ticker: sessions with joined bars and the number of joined bars."""
    return joined.groupBy("ticker").agg(
        F.count_distinct("date").alias("sessions"), F.count("*").alias("bars")
    )
