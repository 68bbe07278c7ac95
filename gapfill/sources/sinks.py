"""Writers for the stored forms of the jobs' results.

- per-ticker stores: one ``ticker=<value>`` folder per ticker, rows sorted
  inside it; an overwrite replaces only the tickers being written
  (dynamic partition overwrite), so a rerun for some tickers leaves the
  others untouched;
- single headed CSV: one part file in a given order, for small reports;
- CSV snapshots: a headed CSV folder that reads back to the same rows,
  spaces, quotes and nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of reports: doubled quotes inside quoted fields, no trimming,
# NULL written as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Snapshots must read back exactly, so NULL and the empty string differ:
# NULL is written as \N and the empty string as "".
SNAPSHOT_OPTIONS = dict(CSV_OPTIONS, nullValue="\\N", emptyValue='""')


def write_per_ticker(df: DataFrame, path: str, order_by=("date",), fmt: str = "parquet") -> None:
    """One folder per ticker, rows sorted by ``order_by`` inside it.

    Each ticker's rows go to one task (hash-partitioned on ticker), so its
    folder holds one file in order. Only the tickers present in ``df`` are
    replaced.
    """
    (
        df.repartition("ticker")
        .sortWithinPartitions("ticker", *order_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .format(fmt)
        .save(path)
    )


def read_per_ticker(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a per-ticker store back with a declared schema, so a ticker such
    as '007.NS' stays a string."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.names)


def stored_per_ticker(df: DataFrame, path: str, order_by=("date",)) -> DataFrame:
    """Write a per-ticker store and return all that it holds now."""
    write_per_ticker(df, path, order_by)
    return read_per_ticker(df.sparkSession, path, df.schema)


def stored_report(df: DataFrame, path: str) -> DataFrame:
    """Replace a report with one headed CSV file sorted by date, then ticker, and return it as read back."""
    write_single_csv(df, path, ["date", "ticker"])
    return read_single_csv(df.sparkSession, path, df.schema)


def write_single_csv(df: DataFrame, path: str, order_by) -> None:
    """Replace ``path`` with one headed CSV part file sorted by ``order_by``.

    The global sort runs in parallel; only the final write of the sorted,
    small result is a single task.
    """
    df.orderBy(*order_by).coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_single_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read such a file back: an empty field is NULL, a quoted empty one is empty text, and texts may hold line ends."""
    empty = "\x01"  # the reader would take quoted empty text for NULL, too
    df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", emptyValue=empty).csv(path)
    return df.replace(empty, "")


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Replace the whole snapshot folder with the rows of ``df`` as headed CSV."""
    df.write.mode("overwrite").options(**SNAPSHOT_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by these writers with a declared schema.

    enforceSchema is off so a header that does not match the schema fails
    instead of silently shifting columns.
    """
    opts = dict(SNAPSHOT_OPTIONS)
    opts.pop("emptyValue")
    return spark.read.schema(schema).options(**opts).option("enforceSchema", "false").csv(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def merge_into_partitioned(spark: SparkSession, batch: DataFrame, store: str, key, partition_col: str) -> None:
    """Merge ``batch`` into a Parquet table partitioned by ``partition_col``.

    Rows that share a key are identical, so the merge adds the rows whose key
    is not stored yet and never touches stored files. A load that stops midway
    loses nothing; running it again adds what is missing. Only partitions that
    the batch touches are looked up, and a large one is written by many tasks.
    """
    new = batch.dropDuplicates(list(key))
    if _exists(spark, store):
        stored = spark.read.schema(batch.schema).parquet(store)  # a first load that stopped may have left an empty folder
        touched = batch.select(partition_col).distinct()
        known = stored.join(touched, partition_col, "left_semi").select(*key)
        new = new.join(known, list(key), "left_anti").select(*batch.columns)
    new.hint("rebalance", F.col(partition_col)).write.mode("append").partitionBy(partition_col).parquet(store)
