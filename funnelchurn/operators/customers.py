"""Customer export cleaning: collapse repeats, quarantine conflicting IDs, normalise, fill charges,
and the factor encoding of the text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelchurn.functions.expressions import canonical_choice, parse_plain_number, trim_to_null
from funnelchurn.operators.quantiles import median_value

CUSTOMER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
    "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
]
NUMERIC_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges"]
# Canonical spellings of the contract terms.
CONTRACT_TERMS = ["Month-to-month", "One year", "Two year"]


def distinct_rows_per_id(raw: DataFrame, key: str = "customerID") -> DataFrame:
    """Per ID: raw row count, number of distinct rows (all columns as stored, nulls equal), and
    one of those rows. Exact repeats collapse in a map-side combined aggregate first, so a key
    with many identical copies never builds a large group."""
    cols = raw.columns
    copies = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    others = [c for c in cols if c != key]
    return (copies.groupBy(key)
                  .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                       F.max(F.struct(*others)).alias("_row")))


def quarantined_customers(raw: DataFrame, key: str = "customerID") -> DataFrame:
    """IDs with two or more distinct rows after exact repeats collapse."""
    per_id = distinct_rows_per_id(raw, key)
    return per_id.where(F.col("n_distinct") >= 2).select(
        key, F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))


def normalize_customers(rows: DataFrame) -> DataFrame:
    """Trim text (empty to null), spell contracts canonically, recode the senior flag and read
    total charges as a number (anything but a plain number becomes null)."""
    out = []
    for f in rows.schema.fields:
        c = f.name
        if c == "Contract":
            out.append(canonical_choice(c, CONTRACT_TERMS).alias(c))
        elif c == "SeniorCitizen":
            s = F.col(c)
            out.append(F.when(s == 1, "Yes").when(s.isNotNull(), "No").alias(c))
        elif c == "TotalCharges":
            out.append(parse_plain_number(c).alias(c))
        elif isinstance(f.dataType, T.StringType):
            out.append(trim_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def clean_customers(raw: DataFrame, key: str = "customerID",
                    fill_from: DataFrame | None = None) -> DataFrame:
    """One row per ID with exactly one distinct row, normalised, with null ``TotalCharges``
    filled by the exact median of the non-null values of the output rows (or of ``fill_from``)."""
    per_id = distinct_rows_per_id(raw, key)
    others = [c for c in raw.columns if c != key]
    kept = per_id.where(F.col("n_distinct") == 1).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in others])
    norm = normalize_customers(kept).select(*raw.columns)
    median = median_value(fill_from if fill_from is not None else norm, "TotalCharges")
    return norm.withColumn("TotalCharges",
                           F.coalesce("TotalCharges", median.select("median").scalar()))


def text_columns(df: DataFrame, exclude: Sequence[str] = ("customerID",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def category_levels(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, level, level_index)``: distinct non-null values per column, ordered by
    lower-cased text then text, indexed from 0. One unpivoted scan covers every column; the
    window runs over distinct levels only."""
    columns = list(columns) if columns is not None else text_columns(df)
    long = df.select(*columns).unpivot([], columns, "column_name", "level")
    levels = long.where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.lower("level"), F.col("level"))
    return levels.select("column_name", "level",
                         (F.row_number().over(w) - 1).cast("int").alias("level_index"))


def dummy_encoding(df: DataFrame, levels: DataFrame, key: str = "customerID") -> DataFrame:
    """Long indicator form: per (row, predictor, non-baseline level) the value 1.0 or 0.0; null
    when the row's value is null. Baseline is level_index 0. The level table has one
    row for each distinct value of the predictors."""
    columns = sorted({r[0] for r in levels.select("column_name").distinct().collect()})
    columns = [c for c in columns if c in df.columns]
    long = df.select(key, *columns).unpivot([key], columns, "predictor", "value_text")
    non_base = (levels.where(F.col("level_index") > 0)
                      .select(F.col("column_name").alias("predictor"), "level"))
    j = long.join(non_base, "predictor")
    return j.select(key, "predictor", "level",
                    F.when(F.col("value_text").isNull(), F.lit(None).cast("double"))
                     .when(F.col("value_text") == F.col("level"), F.lit(1.0))
                     .otherwise(F.lit(0.0)).alias("value"))
