"""A stored table of which single dates can be replaced in one step.

A load writes the rows of each date into a folder of its own, next to those of
earlier loads. A version is one small file that names the folder of every date.
A load shows only once its version is in place, and readers keep to the version
they began with. So a load that stops at any point changes nothing, and running
it again gives the same table. Folders that no version names any more stay until
someone clears them.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapfill.sources.sinks import file_system


def _latest(spark: SparkSession, store: str) -> tuple[int, dict[str, str]]:
    """The number of the latest version, 0 without one, and its folder for each date."""
    fs, versions = file_system(spark, f"{store}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(versions)] if fs.exists(versions) else []
    last = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0] != "."), default=0)
    if not last:
        return 0, {}
    return last, json.loads(spark.read.text(f"{store}/versions/{last:09d}.json", wholetext=True).first()[0])


def replace_dates(rows: DataFrame, store: str, first: _dt.date, last: _dt.date, date_col: str = "date") -> None:
    """Let ``rows`` take the place of all stored rows from ``first`` to ``last``, both inclusive.

    Other dates keep their files. A date in the range without new rows ends up
    empty. Rows outside the range are an error, as is a load that another one
    has overtaken.
    """
    spark = rows.sparkSession
    load = f"rows/{uuid.uuid4().hex}"
    number, folders = _latest(spark, store)
    rows = rows.withColumn("_day", F.col(date_col).cast("string"))
    rows.hint("rebalance", F.col("_day")).write.partitionBy("_day").parquet(f"{store}/{load}")

    fs, written = file_system(spark, f"{store}/{load}")
    days = [f.getPath().getName().removeprefix("_day=") for f in fs.listStatus(written) if f.isDirectory()]
    if outside := [d for d in days if not str(first) <= d <= str(last)]:
        raise ValueError(f"rows outside {first} to {last}: {', '.join(sorted(outside)[:5])}")
    folders = {d: f for d, f in folders.items() if not str(first) <= d <= str(last)} | {d: f"{load}/_day={d}" for d in days}
    _publish(spark, store, number + 1, folders)


def _publish(spark: SparkSession, store: str, number: int, folders: dict[str, str]) -> None:
    """Make a version visible: a file is written under another name and then moved in one step."""
    fs, target = file_system(spark, f"{store}/versions/{number:09d}.json")
    draft = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/versions/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(json.dumps(folders, sort_keys=True).encode())
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another load has published version {number} of {store}; run this one again")


def read_dates(spark: SparkSession, store: str, schema: StructType, first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """The stored rows from ``first`` to ``last``; only the folders of those dates are read."""
    low, high = str(first or _dt.date.min), str(last or _dt.date.max)
    paths = [f"{store}/{folder}" for day, folder in sorted(_latest(spark, store)[1].items()) if low <= day <= high]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
