"""Daily-bar operators: previous close, opening gap, recovery target and
rolling volume, computed for every ticker at once with one window per ticker.

All windows partition by ticker and order by date, so the result never
depends on the order rows are stored in; the previous close is the close of
the previous row however many calendar days back it lies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfill.config import AS_OF, GAP_HIGH, GAP_LOW, LOOKBACK_MONTHS, REMAINING, ROLLING_ROWS
from gapfill.functions.prices import pct_change, recovery_target, safe_ratio

FEATURE_COLUMNS = (
    "ticker", "date", "gap_percent", "gap_target", "prev_close",
    "open", "close", "avg_volume_30",
)


def by_ticker(order_col: str = "date") -> Window:
    return Window.partitionBy("ticker").orderBy(order_col)


def lookback_dates(as_of: _dt.date = AS_OF, months: int = LOOKBACK_MONTHS) -> tuple[Column, Column]:
    """The date before the lookback and its last date."""
    return F.add_months(F.lit(as_of), -months), F.lit(as_of)


def lookback(df: DataFrame, as_of: _dt.date = AS_OF, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Rows with as_of moved back ``months`` calendar months < date <= as_of."""
    before, last = lookback_dates(as_of, months)
    return df.where((F.col("date") > before) & (F.col("date") <= last))


def rolling_mean_volume(rows: int = ROLLING_ROWS) -> Column:
    """Mean of the non-null volumes of this row and up to rows-1 before it."""
    return F.avg("volume").over(by_ticker().rowsBetween(-(rows - 1), 0))


def with_daily_features(bars: DataFrame, remaining: float = REMAINING, rows: int = ROLLING_ROWS) -> DataFrame:
    """Add prev_close, gap_percent, gap_target and avg_volume_30 to clean bars.

    The lag and the rolling mean share one window specification, so Spark
    plans a single exchange, sort and window pass for both.
    """
    w = by_ticker()
    return (
        bars.withColumn("prev_close", F.lag("close").over(w))
        .withColumn("avg_volume_30", rolling_mean_volume(rows))
        .withColumn("gap_percent", pct_change("open", "prev_close"))
        .withColumn("gap_target", recovery_target("prev_close", "open", remaining))
    )


def select_features(df: DataFrame) -> DataFrame:
    """The eight stored daily feature columns, in their stored order."""
    return df.select(*FEATURE_COLUMNS)


def daily_features(bars: DataFrame, remaining: float = REMAINING, rows: int = ROLLING_ROWS) -> DataFrame:
    return select_features(with_daily_features(bars, remaining, rows))


def gap_band(gap_col: str = "gap_percent", lo: float = GAP_LOW, hi: float = GAP_HIGH) -> Column:
    """lo <= gap <= hi, both ends inclusive; a NULL gap never passes."""
    return F.col(gap_col).between(F.lit(float(lo)), F.lit(float(hi)))


def gap_screen(features: DataFrame, lo: float = GAP_LOW, hi: float = GAP_HIGH) -> DataFrame:
    return features.where(gap_band("gap_percent", lo, hi))


def with_gap_percent(bars: DataFrame) -> DataFrame:
    """prev_close and gap_percent only, for the studies over all history."""
    w = by_ticker()
    return bars.withColumn("prev_close", F.lag("close").over(w)).withColumn(
        "gap_percent", pct_change("open", "prev_close")
    )


def relative_volume(bars: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """volume / avg_volume_30; NULL when either is NULL or the mean is 0."""
    return bars.select(
        "ticker", "date", "volume", rolling_mean_volume(rows).alias("avg_volume_30")
    ).withColumn("relative_volume", safe_ratio("volume", "avg_volume_30"))


def volume_null_audit(bars: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Sessions where volume or its rolling mean is missing.

    Fails, naming the column, when the input has no volume column.
    """
    if "volume" not in bars.columns:
        raise ValueError("input is missing required column(s): volume")
    return (
        bars.select("ticker", "date", "volume", rolling_mean_volume(rows).alias("avg_volume_30"))
        .select(
            "ticker",
            "date",
            F.col("volume").isNull().alias("volume_missing"),
            F.col("avg_volume_30").isNull().alias("avg_missing"),
        )
        .where(F.col("volume_missing") | F.col("avg_missing"))
    )


def gap_frequency(bars: DataFrame, lo: float = GAP_LOW, hi: float = GAP_HIGH) -> DataFrame:
    """Per ticker: non-null gaps, gaps in the band, their share, and the
    deepest gap with its earliest date."""
    gaps = with_gap_percent(bars).where(F.col("gap_percent").isNotNull())
    # min_by over (gap, date) picks the earliest date among equal deepest gaps.
    order = F.struct(F.col("gap_percent"), F.col("date"))
    return gaps.groupBy("ticker").agg(
        F.count("*").alias("gap_sessions"),
        F.count(F.when(gap_band("gap_percent", lo, hi), 1)).alias("gap_down_sessions"),
        F.min("gap_percent").alias("deepest_gap"),
        F.min(order)["date"].alias("deepest_date"),
    ).select(
        "ticker",
        "gap_sessions",
        "gap_down_sessions",
        (F.col("gap_down_sessions") / F.col("gap_sessions")).alias("share"),
        "deepest_gap",
        "deepest_date",
    )


def ex_dividend_gaps(bars: DataFrame, least: float = 0.0001) -> DataFrame:
    """Sessions before which a dividend or split was taken off the price, with their gap as quoted and without it.

    The adjusted close divided by the close changes on such dates only;
    ``price_ratio`` is that change. ``own_gap_percent`` compares the open with
    the previous close after taking the dividend off. All columns share one
    window order, so bars are shuffled and sorted once.
    """
    factor = F.when((F.col("adj_close") > 0) & (F.col("close") > 0), F.col("adj_close") / F.col("close"))
    earlier = F.last("factor", ignorenulls=True).over(by_ticker().rowsBetween(Window.unboundedPreceding, -1))
    rows = with_gap_percent(bars.withColumn("factor", factor)).withColumn("price_ratio", earlier / F.col("factor"))
    rows = rows.where(F.abs(F.col("price_ratio") - 1) > least)
    rows = rows.withColumn("own_gap_percent", pct_change("open", F.col("prev_close") * F.col("price_ratio")))
    screens = {"screened": "gap_percent", "own_screened": "own_gap_percent"}
    return rows.select(
        "ticker", "date", "price_ratio", "prev_close", "gap_percent", "own_gap_percent",
        *(F.coalesce(gap_band(gap), F.lit(False)).alias(name) for name, gap in screens.items()),
    )
