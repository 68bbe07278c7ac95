"""gapfill: opening-gap studies of exchange-traded equities on Apache Spark.

The library turns raw market tables (the exchange's equity list, provider
daily and 5-minute bars, individual trades and raw company records) into
daily gap features, 5-minute bar studies and a gap-fill report that says,
for every session opening 2% to 8% below the previous close, whether a
5-minute bar closed above the recovery target before the cutoff.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, joins, aggregates and windows, so Catalyst plans the work
and it runs on all tickers at once.

Layout:

- ``functions``: column expressions (exchange clock, price arithmetic).
- ``sources``: readers, cleaners and writers for the stored tables.
- ``operators``: DataFrame operators (features, bars, outcomes, audits).
- ``plans``: end-to-end jobs of ``(spark, data_dir)`` that read the tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
