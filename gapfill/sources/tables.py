"""Readers and cleaners for the stored market tables.

Tables are Parquet files named after the table inside one data folder
(``<data_dir>/<name>.parquet``); the folder may be any Hadoop path.
The cleaners apply the shared rules of every job: identical repeated rows
count once and NaN prices become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapfill.functions.prices import nan_to_null

DAILY_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_PRICE_COLUMNS = ("open", "high", "low", "close")

DAILY_BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume")
INTRADAY_BAR_COLUMNS = ("ticker", "ts", "open", "high", "low", "close", "volume")
TRADE_COLUMNS = ("trade_id", "ticker", "ts", "price", "qty")
EQUITY_LIST_COLUMNS = (
    "symbol", "company_name", "series", "listing_date",
    "paid_up_value", "market_lot", "isin", "face_value",
)
COMPANY_RECORD_COLUMNS = ("fetch_id", "ticker", "fetched_at", "payload")
CSV_LINE_COLUMNS = ("path", "line_no", "line")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def with_nan_as_null(df: DataFrame, columns) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def clean_daily_bars(daily_bars: DataFrame) -> DataFrame:
    """Provider daily bars with NaN prices as NULL and one row per (ticker, date).

    Rows sharing a key are exact repeats, so keeping any one of them keeps
    the distinct rows. The rows are hash-partitioned by ticker first: that
    one shuffle serves both the deduplication and the per-ticker windows
    that follow, instead of one shuffle for each. A ticker's daily history is
    bounded by its trading days, so no task gets an outsized share.
    """
    return with_nan_as_null(daily_bars, DAILY_PRICE_COLUMNS).repartition("ticker").dropDuplicates(["ticker", "date"])


def clean_intraday_bars(intraday_bars: DataFrame) -> DataFrame:
    """Provider 5-minute bars with NaN prices as NULL and one row per (ticker, ts)."""
    return with_nan_as_null(intraday_bars, BAR_PRICE_COLUMNS).dropDuplicates(["ticker", "ts"])


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id; re-sent copies are exact repeats of the original.

    Grouping on the whole row keeps the deduplication a hash aggregate (no
    sort of the trade table) whose shuffle key includes trade_id, so even a
    ticker holding a large share of all trades spreads evenly over tasks.
    """
    return trades.select(*TRADE_COLUMNS).distinct()


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_daily_bars(read_table(spark, data_dir, "daily_bars"))


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_intraday_bars(read_table(spark, data_dir, "intraday_bars"))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_trades(read_table(spark, data_dir, "trades"))
