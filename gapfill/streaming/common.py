"""Building blocks of the streaming jobs.

Sources are folders of Parquet files read as a stream in the order in which
the files arrived. A micro-batch takes files up to a total size: a backlog of
many small files is caught up with in few steps, and one of any size in steps
that fit the cluster.
Sinks are exactly-once: a micro-batch replayed after a failure either replaces
what it wrote before, or finds its rows stored and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapfill.sources.sinks import _exists
from gapfill.sources.tables import read_table, table_path

#: Size of the new files that a micro-batch takes together; a larger file comes alone.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One stored table of a data folder read as a stream, be it a file or a folder of files."""
    stream = spark.readStream.schema(read_table(spark, data_dir, table).schema).option("maxBytesPerTrigger", BATCH_BYTES)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream.parquet(path.toString())
    return stream.option("pathGlobFilter", path.getName()).parquet(data_dir)  # a stream's source is always a folder


def read_store(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream has stored so far; no rows if it has written none yet."""
    none = spark.createDataFrame([], schema)
    if not _exists(spark, path):
        return none
    return spark.read.schema(none.schema).parquet(path).select(*none.columns)  # without partition columns not asked for


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
