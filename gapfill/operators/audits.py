"""Data-quality audits of the raw provider and listing tables.

Each audit counts over the whole table with one or two aggregations; rows
with repeats are grouped on all columns, which Spark treats NaN-equal and
NULL-equal, so a repeated dirty row still counts as a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfill.config import BAR_MINUTES, SESSION_FIRST_BAR, SESSION_LAST_BAR
from gapfill.functions.clock import MICROS_PER_MINUTE, local_date, local_micros_of_day, parse_time_of_day
from gapfill.sources.symbols import normalise_symbol


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def _distinct_with_counts(df: DataFrame) -> DataFrame:
    """Distinct rows, each with the number of stored copies as ``_n``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("_n"))


def daily_bars_quality(daily_bars: DataFrame) -> DataFrame:
    """Per ticker: rows, repeats, missing prices and volumes, impossible ranges."""
    d = _distinct_with_counts(daily_bars)
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    present = ~(_missing("open") | _missing("high") | _missing("low") | _missing("close"))
    bad = present & ((h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h))
    return d.groupBy("ticker").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count("*")).alias("repeated_rows"),
        F.count(F.when(_missing("open"), 1)).alias("missing_open"),
        F.count(F.when(_missing("close"), 1)).alias("missing_close"),
        F.count(F.when(F.col("volume").isNull(), 1)).alias("null_volume"),
        F.count(F.when(F.col("volume") == 0, 1)).alias("zero_volume"),
        F.count(F.when(bad, 1)).alias("bad_range"),
        F.count(F.when(~F.isnan(c) & (c <= 0), 1)).alias("nonpositive_close"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def intraday_coverage(intraday_bars: DataFrame) -> DataFrame:
    """Per ticker and local session: rows, repeats, regular and missing bars on
    the 09:15-15:25 five-minute grid, off-grid bars, NULL closes and volumes."""
    d = _distinct_with_counts(intraday_bars)
    tod = local_micros_of_day("ts")
    first, last = parse_time_of_day(SESSION_FIRST_BAR), parse_time_of_day(SESSION_LAST_BAR)
    step = BAR_MINUTES * MICROS_PER_MINUTE
    expected = (last - first) // step + 1
    on_grid = tod.between(first, last) & (F.pmod(tod - F.lit(first), F.lit(step)) == 0)
    return (
        d.withColumn("date", local_date("ts"))
        .withColumn("_grid", on_grid)
        .groupBy("ticker", "date")
        .agg(
            F.sum("_n").alias("rows"),
            (F.sum("_n") - F.count("*")).alias("repeated_rows"),
            F.count(F.when(F.col("_grid"), 1)).alias("regular_bars"),
            F.count(F.when(~F.col("_grid"), 1)).alias("extra_bars"),
            F.count(F.when(_missing("close"), 1)).alias("null_close"),
            F.count(F.when(F.col("volume").isNull(), 1)).alias("null_volume"),
        )
        .select(
            "ticker", "date", "rows", "repeated_rows", "regular_bars",
            (F.lit(expected) - F.col("regular_bars")).alias("missing_bars"),
            "extra_bars", "null_close", "null_volume",
        )
    )


def equity_list_issues(equity_list: DataFrame) -> DataFrame:
    """One row per stored symbol text and issue: blank, untrimmed, lower_case,
    repeated_row or multi_series; rows is the stored symbol's row count."""
    trimmed = F.regexp_replace(F.col("symbol"), r"^\s+|\s+$", "")
    per_symbol = equity_list.groupBy("symbol").agg(F.count("*").alias("rows"))
    repeated = (
        equity_list.groupBy(*equity_list.columns)
        .count()
        .where(F.col("count") > 1)
        .select("symbol")
        .distinct()
        .withColumn("_repeat", F.lit(True))
    )
    multi = (
        equity_list.groupBy(normalise_symbol("symbol").alias("_norm"))
        .agg((F.count_distinct("series") > 1).alias("_multi"))
    )
    flagged = (
        per_symbol.join(repeated, "symbol", "left")
        .withColumn("_norm", normalise_symbol("symbol"))
        .join(multi, "_norm", "left")
        .withColumn("_trim", trimmed)
    )
    blank = F.col("_trim") == ""
    issues = F.array(
        F.when(blank, F.lit("blank")),
        F.when(~blank & (F.col("symbol") != F.col("_trim")), F.lit("untrimmed")),
        F.when(F.col("_trim") != F.upper(F.col("_trim")), F.lit("lower_case")),
        F.when(F.coalesce(F.col("_repeat"), F.lit(False)), F.lit("repeated_row")),
        F.when(F.coalesce(F.col("_multi"), F.lit(False)), F.lit("multi_series")),
    )
    return (
        flagged.select(F.col("symbol").alias("stored_symbol"), F.explode(issues).alias("issue"), "rows")
        .where(F.col("issue").isNotNull())
    )
