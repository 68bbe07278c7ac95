"""Streaming jobs over arriving provider bars.

Provider bars of a ticker can arrive days after later bars of other
tickers, so a watermark cannot bound their lateness. These jobs therefore
keep no event-time state: each micro-batch is merged into a stored table
keyed by the bar, with an anti-join against what is already stored in the
session dates it touches. A replayed micro-batch finds its rows already
stored and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfill.config import CUTOFF
from gapfill.functions.clock import local_date, local_time
from gapfill.operators import daily as D
from gapfill.operators import outcomes as O
from gapfill.plans import inputs as I
from gapfill.session import job_dir
from gapfill.sources import sinks
from gapfill.sources import tables as T
from gapfill.sources.symbols import restrict_to_listed
from gapfill.streaming.common import read_store, run_until_caught_up, table_stream
from gapfill.streaming.segments import add_batch, read_batches


def _not_stored(spark: SparkSession, bars: DataFrame, store: str) -> DataFrame:
    """The bars whose (ticker, bar_ts) is not stored yet, once each (bars sharing a key are identical).

    They are looked up among the stored bars of their tickers and session
    dates. Both are short lists, however many bars there are.
    """
    key, new = ["ticker", "bar_ts"], bars.dropDuplicates(["ticker", "bar_ts"])
    if not sinks._exists(spark, store):
        return new
    dates = [r.session_date for r in bars.select("session_date").distinct().collect()]
    stored = read_store(spark, store, bars.schema).where(F.col("session_date").isin(dates)).select(*key)
    stored = stored.join(F.broadcast(bars.select("ticker").distinct()), "ticker", "left_semi")
    return new.join(stored, key, "left_anti")


# Enriched bars --------------------------------------------------------------

ENRICHED_SCHEMA = (
    "ticker string, bar_ts timestamp_ntz, open double, close double, volume long, "
    "market_cap long, sector string, company_name string"
)


def start_enriched_bars(spark: SparkSession, bars: DataFrame, listed: DataFrame, company: DataFrame, store: str, checkpoint: str) -> None:
    """Append listed tickers' new bars on the local clock with company attributes."""

    def write(batch: DataFrame, batch_id: int) -> None:
        clean = T.with_nan_as_null(restrict_to_listed(batch, listed), T.BAR_PRICE_COLUMNS)
        local = clean.select("ticker", local_time("ts").alias("bar_ts"), "open", "close", "volume")
        new = _not_stored(spark, local.withColumn("session_date", F.to_date("bar_ts")), store)
        out = new.join(F.broadcast(company), "ticker", "left").hint("rebalance", F.col("session_date"))
        out.write.mode("append").partitionBy("session_date").parquet(store)

    run_until_caught_up(bars.writeStream.foreachBatch(write), checkpoint)


def stream_intraday_enriched(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Enriched local bars maintained from the bar feed as a stream."""
    work = work or job_dir(spark, "stream_intraday_enriched")
    start_enriched_bars(
        spark, table_stream(spark, data_dir, "intraday_bars"), I.listed(spark, data_dir), I.company(spark, data_dir),
        f"{work}/bars", f"{work}/checkpoint",
    )
    return read_store(spark, f"{work}/bars", ENRICHED_SCHEMA)


# Gap-fill alerts ------------------------------------------------------------

ALERT_SCHEMA = "ticker string, date date, gap_percent double, gap_target double, bar_ts timestamp_ntz, bar_close double"


def _earliest_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("ticker", "date").agg(
        F.first("gap_percent").alias("gap_percent"),
        F.first("gap_target").alias("gap_target"),
        F.min("bar_ts").alias("bar_ts"),
        F.min_by("bar_close", "bar_ts").alias("bar_close"),
    )


def start_gap_fill_alerts(bars: DataFrame, sessions: DataFrame, log: str, checkpoint: str, cutoff: str = CUTOFF) -> None:
    """Log, per micro-batch, each screened session's earliest hit among the
    batch's bars; the current alert of a session is its earliest logged hit,
    so an earlier hit arriving later corrects it and repeats change nothing."""
    keep = sessions.select("ticker", "date", "gap_percent", "gap_target")

    def write(batch: DataFrame, batch_id: int) -> None:
        b = O.session_bars(T.with_nan_as_null(batch, T.BAR_PRICE_COLUMNS), cutoff).where(F.col("bar_close").isNotNull())
        hits = O.join_session_bars(keep, b).where(F.col("bar_close") > F.col("gap_target"))
        add_batch(_earliest_hits(hits), batch_id, log, _earliest_hits)

    run_until_caught_up(bars.writeStream.foreachBatch(write), checkpoint)


def read_alerts(spark: SparkSession, log: str) -> DataFrame:
    return _earliest_hits(read_batches(spark, log, ALERT_SCHEMA))


def stream_gap_fill_alerts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Gap-fill alerts from the 5-minute bar feed against the screened sessions."""
    work = work or job_dir(spark, "stream_gap_fill_alerts")
    sessions = I.sessions(spark, data_dir)
    start_gap_fill_alerts(table_stream(spark, data_dir, "intraday_bars"), sessions, f"{work}/alerts", f"{work}/checkpoint")
    return read_alerts(spark, f"{work}/alerts")


# Daily features -------------------------------------------------------------

FEATURE_BUCKETS = 64


def start_daily_features(spark: SparkSession, bars: DataFrame, listed: DataFrame, work: str, checkpoint: str) -> None:
    """Merge arriving daily bars into the bar store and recompute the stored
    features of every ticker bucket they touch, so a late row also corrects
    the later rows it affects."""
    from gapfill.plans.stores import merge_daily_bars

    bar_store, feat_store = f"{work}/bars", f"{work}/features"

    def bucket(col):
        return F.pmod(F.xxhash64(col), F.lit(FEATURE_BUCKETS)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        listed_batch = restrict_to_listed(batch, listed)
        merge_daily_bars(spark, listed_batch, bar_store)
        touched = listed_batch.select(bucket(F.col("ticker")).alias("bucket")).distinct()
        stored = read_store(spark, bar_store, listed_batch.schema).withColumn("bucket", bucket(F.col("ticker")))
        feats = D.daily_features(stored.join(touched, "bucket", "left_semi")).withColumn("bucket", bucket(F.col("ticker")))
        staging = f"{feat_store}_staging/{batch_id}"
        feats.write.mode("overwrite").partitionBy("bucket").parquet(staging)
        (
            read_store(spark, staging, feats.schema)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(feat_store)
        )

    run_until_caught_up(bars.writeStream.foreachBatch(write), checkpoint)


def stream_daily_features(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Daily features over all history kept current from the daily bar feed."""
    work = work or job_dir(spark, "stream_daily_features")
    start_daily_features(spark, table_stream(spark, data_dir, "daily_bars"), I.listed(spark, data_dir), work, f"{work}/checkpoint")
    schema = D.daily_features(T.read_table(spark, data_dir, "daily_bars")).schema
    return read_store(spark, f"{work}/features", schema).select(*D.FEATURE_COLUMNS)


def _alerts_sql() -> str:
    from gapfill.plans import sql

    return f"""WITH {sql.REPORT_BASE}
SELECT ticker, date, gap_percent, gap_target, bar_ts, bar_close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY bar_ts) AS rk
  FROM joined WHERE bar_close > gap_target) WHERE rk = 1"""


# The earliest hit of each screened session (the report's win rows).
STREAM_GAP_FILL_ALERTS_SQL = _alerts_sql()
