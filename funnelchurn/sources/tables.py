"""Scans of the raw tables with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from funnelchurn.sources.csv import csv_scan
from funnelchurn.sources.schemas import SCHEMAS
from funnelchurn.sources.snapshot import exists


def _nullable(schema: T.StructType) -> T.StructType:
    # Parquet readers reject a non-null declaration the file does not carry, and the
    # "never null" promises are data properties, not storage ones: read everything nullable.
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the declared schema of ``name``.

    A folder without that file may hold ``<name>.csv`` instead, a file or folder of files with a
    header row; blank and ``NA`` fields are null.
    """
    path = posixpath.join(tables_dir, f"{name}.parquet")
    text = posixpath.join(tables_dir, f"{name}.csv")
    schema = SCHEMAS.get(name)
    if not exists(spark, path) and exists(spark, text):
        return csv_scan(spark, text, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_nullable(schema))
    return reader.parquet(path)
