"""The exchange's equity list turned into provider tickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfill.config import TICKER_SUFFIX


def normalise_symbol(c) -> Column:
    """Symbol trimmed of surrounding white space and upper-cased."""
    x = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(x.cast("string"), r"^\s+|\s+$", ""))


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail early, naming the column, when an input lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input is missing required column(s): {', '.join(missing)}")


def listed_tickers(equity_list: DataFrame, suffix: str = TICKER_SUFFIX) -> DataFrame:
    """One row per provider ticker on the equity list.

    Symbols are trimmed and upper-cased; blank symbols are dropped, while
    valid but awkward ones such as 'NA', 'M&R' or '007' are kept. A symbol
    listed in several series or rows gives one ticker; series_count is its
    number of distinct non-null series.

    An empty list is an error: it means a failed download, not an exchange
    without shares. Columns: ticker, symbol, series_count.
    """
    require_columns(equity_list, "symbol")
    if equity_list.isEmpty():
        raise ValueError("the equity list is empty; jobs restricted to listed tickers would return nothing")
    series = F.col("series") if "series" in equity_list.columns else F.lit(None).cast("string")
    return (
        equity_list.select(normalise_symbol("symbol").alias("symbol"), series.alias("series"))
        .where(F.col("symbol") != "")
        .groupBy("symbol")
        .agg(F.count_distinct("series").alias("series_count"))
        .select(F.concat(F.col("symbol"), F.lit(suffix)).alias("ticker"), "symbol", "series_count")
    )


def restrict_to_listed(df: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ticker is listed (exact text match).

    A left-semi join: the listed side is one row per ticker, so Spark
    broadcasts it whenever its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    return df.join(listed.select("ticker"), "ticker", "left_semi")
