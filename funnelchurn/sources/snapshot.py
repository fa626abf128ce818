"""Versioned table and model snapshots on shared storage.

Each publish writes a new ``v=<version>`` folder below ``<root>/<name>``. Spark's file commit
protocol writes ``_SUCCESS`` only after every task's output is committed, and readers take the
newest version that has it, so a rerun replaces the visible table atomically and a failed run is
never seen. Old versions are left in place for the operator's retention policy; nothing is deleted.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mark_committed(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, posixpath.join(folder, SUCCESS))
    fs.create(p, True).close()


def latest_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Newest committed version folder of ``<root>/<name>``, or None."""
    base = posixpath.join(root, name)
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(p)
         if s.isDirectory() and s.getPath().getName().startswith("v=")),
        reverse=True)
    for v in versions:
        folder = posixpath.join(base, v)
        if exists(spark, posixpath.join(folder, SUCCESS)):
            return folder
    return None


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None
                  ) -> str:
    """Write ``df`` as a new committed Parquet version of ``<root>/<name>``; return its folder."""
    folder = posixpath.join(root, name, f"v={new_version()}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of a published table."""
    folder = latest_version_path(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(folder)


def publish_and_reload(df: DataFrame, root: str, name: str,
                       partition_by: list[str] | None = None) -> DataFrame:
    """Publish, then read the committed version back: the result's lineage starts at the files."""
    folder = publish_table(df, root, name, partition_by)
    return df.sparkSession.read.parquet(folder)


def publish_folder(spark: SparkSession, root: str, name: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new version folder, commit it and return it."""
    folder = posixpath.join(root, name, f"v={new_version()}")
    write(folder)
    mark_committed(spark, folder)
    return folder


def load_model(spark: SparkSession, root: str, name: str, loader):
    """Load the newest committed model version with ``loader`` (e.g. ``PipelineModel.load``)."""
    folder = latest_version_path(spark, root, name)
    if folder is None:
        return None
    return loader(folder)
