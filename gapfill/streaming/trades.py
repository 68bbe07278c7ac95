"""Streaming jobs over the live trade feed.

Trades arrive late, copies are sent again, and a backfill may deliver its
files in any order. No time limit could tell a late trade from a copy, so each
micro-batch keeps the trades that earlier ones have not stored, looked up in
the session dates and the range of ids it touches. No trade is ever dropped for
being late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.functions.clock import local_bucket_start, local_date, local_time
from gapfill.operators.trades import trade_order
from gapfill.session import job_dir
from gapfill.streaming.common import run_until_caught_up, table_stream
from gapfill.streaming.segments import add_batch, read_batch, read_batches

TRADE_SCHEMA = "trade_id long, ticker string, ts timestamp, price double, qty long, session_date date"


# Ingest ---------------------------------------------------------------------

def start_trade_ingest(trades: DataFrame, store: str, checkpoint: str, then: Callable[[DataFrame, int], None] | None = None) -> None:
    """Store each distinct trade once, partitioned by session date within segments of micro-batches.

    ``then`` gets the trades that a micro-batch has added. A replayed
    micro-batch overwrites what it stored and finds the same new trades.
    """
    spark = trades.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = ["trade_id", "ticker", "ts", "price", "qty"]
        # A batch touches a few dates; as literals they prune the stored partitions.
        dates = batch.groupBy(local_date("ts").alias("date")).agg(F.min("trade_id").alias("first"), F.max("trade_id").alias("last"))
        touched = dates.agg(F.collect_set("date").alias("dates"), F.min("first").alias("first"), F.max("last").alias("last")).first()
        earlier = read_batches(spark, store, TRADE_SCHEMA, before=batch_id).where(F.col("session_date").isin(touched.dates))
        earlier = earlier.where(F.col("trade_id").between(touched.first, touched.last)).select("trade_id")
        # One shuffle by id serves both the distinct rows and the lookup.
        new = batch.select(*columns).repartition("trade_id").distinct().withColumn("session_date", local_date("ts"))
        add_batch(new.join(earlier, "trade_id", "left_anti"), batch_id, store, by=["session_date"])
        if then:
            then(read_batch(spark, store, TRADE_SCHEMA, batch_id), batch_id)

    run_until_caught_up(trades.writeStream.foreachBatch(write), checkpoint)


def read_trade_store(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, store, TRADE_SCHEMA)


def stream_ingest_trades(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Load the trade feed as a stream into the trade table and return it."""
    work = work or job_dir(spark, "stream_ingest_trades")
    start_trade_ingest(table_stream(spark, data_dir, "trades"), f"{work}/trades", f"{work}/checkpoint")
    return read_trade_store(spark, f"{work}/trades")


# 5-minute bars --------------------------------------------------------------

PARTIAL_BAR_SCHEMA = (
    "ticker string, bar_ts timestamp_ntz, open_key decimal(38,0), open double, high double, low double, "
    "close_key decimal(38,0), close double, volume long, trades long"
)


def _bar_partials(batch: DataFrame) -> DataFrame:
    """Partial bars of one micro-batch of distinct trades, with the ordering
    keys of their first and last trade so partials can be combined.

    Stored trades lie in no order, so a task rarely has two of one bar. They are
    therefore brought together before they are aggregated, not after.
    """
    order = trade_order()
    trades = batch.withColumn("bar_ts", local_bucket_start("ts", 5)).repartition("ticker", "bar_ts")
    return trades.groupBy("ticker", "bar_ts").agg(
        F.min(order).alias("open_key"),
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(order).alias("close_key"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count("*").alias("trades"),
    )


def _combined_bars(partials: DataFrame) -> DataFrame:
    """One partial bar for all of a bar's partials."""
    return partials.groupBy("ticker", "bar_ts").agg(
        F.min("open_key").alias("open_key"),
        F.min_by("open", "open_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("close_key").alias("close_key"),
        F.max_by("close", "close_key").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
    )


def start_trade_bars(trades: DataFrame, partials: str, checkpoint: str) -> None:
    """Maintain 5-minute bar partials; each micro-batch adds the partials of
    its new trades, so late trades update bars already written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(_bar_partials(batch), batch_id, partials, _combined_bars)

    start_trade_ingest(trades, f"{partials}_trades", checkpoint, write)


def read_trade_bars(spark: SparkSession, partials: str) -> DataFrame:
    """Current bars: the partials of all micro-batches combined per bar."""
    return _combined_bars(read_batches(spark, partials, PARTIAL_BAR_SCHEMA)).drop("open_key", "close_key")


def stream_trades_5min_bars(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """5-minute bars maintained from the trade feed as a stream."""
    work = work or job_dir(spark, "stream_trades_5min_bars")
    start_trade_bars(table_stream(spark, data_dir, "trades"), f"{work}/partials", f"{work}/checkpoint")
    return read_trade_bars(spark, f"{work}/partials")


# Session volume -------------------------------------------------------------

SESSION_SCHEMA = "ticker string, date date, trades long, volume long, traded_value double, _last timestamp"


def _combined_sessions(partials: DataFrame) -> DataFrame:
    return partials.groupBy("ticker", "date").agg(
        F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"),
        F.sum("traded_value").alias("traded_value"),
        F.max("_last").alias("_last"),
    )


def start_session_volume(trades: DataFrame, partials: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("ticker", local_date("ts").alias("date")).agg(
            F.count("*").alias("trades"),
            F.sum("qty").alias("volume"),
            F.sum(F.col("price") * F.col("qty")).alias("traded_value"),
            F.max("ts").alias("_last"),
        )
        add_batch(part, batch_id, partials, _combined_sessions)

    start_trade_ingest(trades, f"{partials}_trades", checkpoint, write)


def read_session_volume(spark: SparkSession, partials: str) -> DataFrame:
    sessions = _combined_sessions(read_batches(spark, partials, SESSION_SCHEMA))
    return sessions.select("ticker", "date", "trades", "volume", "traded_value", local_time("_last").alias("last_trade_ts"))


def stream_session_volume(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running volume, value and trade count per ticker and session."""
    work = work or job_dir(spark, "stream_session_volume")
    start_session_volume(table_stream(spark, data_dir, "trades"), f"{work}/partials", f"{work}/checkpoint")
    return read_session_volume(spark, f"{work}/partials")


_DISTINCT_TRADES = "dt AS (SELECT DISTINCT trade_id, ticker, ts, price, qty FROM trades)"

# Every distinct trade once, with its local session date.
STREAM_INGEST_TRADES_SQL = f"""WITH {_DISTINCT_TRADES}
SELECT trade_id, ticker, ts, price, qty, CAST(make_timestamp(epoch_us(ts) + 19800000000) AS DATE) AS session_date
FROM dt"""

# Trades, volume, value and last trade time per ticker and session.
STREAM_SESSION_VOLUME_SQL = f"""WITH {_DISTINCT_TRADES}
SELECT ticker, CAST(make_timestamp(epoch_us(ts) + 19800000000) AS DATE) AS date, count(*) AS trades,
       sum(qty)::BIGINT AS volume, sum(price * qty) AS traded_value,
       make_timestamp(max(epoch_us(ts)) + 19800000000) AS last_trade_ts
FROM dt GROUP BY 1, 2"""
