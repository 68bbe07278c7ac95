"""Intermediate tables in the cluster's shared folder.

A saved table cuts the lineage: a lost executor costs the current step only.
Tables live under ``spark.checkpoint.dir``, which every executor reaches; a
``Scratch`` deletes only folders it has written itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapfill.session import job_dir


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = job_dir(spark, job)
        self._written: dict[str, int] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back with the same columns."""
        turn = self._written.get(name, 0) + 1
        self._written[name] = turn
        path = f"{self.root}/{name}-{turn}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete saved tables that no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}-{self._written[name]}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
