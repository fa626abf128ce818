"""CSV scan with spreadsheet-export semantics: fields are trimmed, blank and ``NA`` are null. Column types
come from a schema or are inferred after that normalisation (Spark's own inference would keep a numeric
column holding " " or "NA" as text)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelchurn.functions.expressions import ANY_NUMBER, PLAIN_NUMBER, stripped

INTEGER = r"^[+-]?[0-9]+$"
IDENTIFIER = r"^[+-]?0[0-9]+$"
DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
WITHOUT_OFFSET = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9:.]+$"
BOOLEAN_TEXT = ["TRUE", "FALSE", "true", "false", "True", "False"]


def _normalized(raw: DataFrame, na_values: Sequence[str]) -> DataFrame:
    out = []
    for c in raw.columns:
        t = stripped(F.col(f"`{c}`"))
        out.append(F.when((t == "") | t.isin(list(na_values)), F.lit(None)).otherwise(t).alias(c))
    return raw.select(*out)


def _typed(col: str, dtype: T.DataType):
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.StringType):
        return c.alias(col)
    if isinstance(dtype, T.BooleanType):
        return F.when(F.lower(c) == "true", True).when(F.lower(c) == "false", False).alias(col)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(c.rlike(INTEGER), c.try_cast(dtype)).alias(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(c.rlike(ANY_NUMBER), c.try_cast(dtype)).alias(col)
    if isinstance(dtype, T.TimestampType):
        utc = F.when(c.rlike(DAY), F.concat(c, F.lit("T00:00:00Z"))).when(
            c.rlike(WITHOUT_OFFSET), F.concat(c, F.lit("Z"))).otherwise(c)
        return utc.try_cast(dtype).alias(col)
    return c.try_cast(dtype).alias(col)


def infer_types(df: DataFrame) -> dict[str, T.DataType]:
    """One aggregate over all columns: a column is integer, double or boolean when every
    non-null value has that form, else text. Digits that a number wouldn't keep, such as leading
    zeros or more than fit 64 bits, make a column text: it holds identifiers."""
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"n{i}"), F.count_if(col.rlike(INTEGER) & col.try_cast("bigint").isNotNull()).alias(f"i{i}"),
                 F.count_if(col.rlike(IDENTIFIER) | (
                     col.rlike(INTEGER) & col.try_cast("bigint").isNull())).alias(f"k{i}"),
                 F.count_if(col.rlike(PLAIN_NUMBER)).alias(f"d{i}"),
                 F.count_if(col.isin(BOOLEAN_TEXT)).alias(f"b{i}")]
    r = df.agg(*aggs).first()
    types: dict[str, T.DataType] = {}
    for i, c in enumerate(df.columns):
        n = r[f"n{i}"]
        if n == 0 or r[f"k{i}"]:
            types[c] = T.StringType()
        elif r[f"i{i}"] == n:
            types[c] = T.LongType()
        elif r[f"d{i}"] == n:
            types[c] = T.DoubleType()
        elif r[f"b{i}"] == n:
            types[c] = T.BooleanType()
        else:
            types[c] = T.StringType()
    return types


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             na_values: Sequence[str] = ("NA",), line_breaks: bool = True) -> DataFrame:
    """Read a CSV file, or a folder of them, with a header row in each.

    Fields may be quoted and then hold commas, line breaks and doubled quotes. Each field is read as
    text, trimmed, and made null if blank or ``NA``. With ``schema`` the result has its columns, found by
    name, whatever values they hold; a value that doesn't fit its type, and a column that isn't there,
    is null. Times without an offset are in UTC. Without ``schema``, types are inferred from the
    normalised text.

    One task reads each file, as only the start of a file tells which line breaks are quoted: write large
    exports as several files. If no field holds line breaks, ``line_breaks=False`` splits large files.
    """
    raw = spark.read.options(header=True, inferSchema=False, escape='"',
                             multiLine=line_breaks).csv(path)
    norm = _normalized(raw, na_values)
    if schema is None:
        types = infer_types(norm)
        return norm.select(*[_typed(c, types[c]) for c in norm.columns])
    return norm.select(*[_typed(f.name, f.dataType) if f.name in norm.columns
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
