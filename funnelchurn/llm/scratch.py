"""Intermediate tables on shared storage.

A job of several stages writes what later stages read more than once. The files lie below the
folder that ``spark.checkpoint.dir`` names, so a lost executor costs only the tasks it ran.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from funnelchurn.session import work_path


class Scratch:
    """Parquet tables of one run, in a folder of their own that this object creates."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = work_path(spark, "scratch", uuid.uuid4().hex)
        self._made: dict[str, str] = {}

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a scan of the written files."""
        path = f"{self.root}/{name}-{len(self._made)}"
        df.write.parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no later stage and no returned frame reads."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._made[name])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
