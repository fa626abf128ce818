"""Exact order statistics computed from value counts.

Spark's ``percentile`` keeps every value of a group in one aggregation buffer, so a group holding a
third of all rows would land in one task. Here rows are first reduced to ``(group, value, count)``
with a partial (map-side) aggregate; the window that accumulates ranks then runs over distinct
values only. Its size is bounded by the value domain of the column (months of tenure, cents of a
charge, days between two dates), not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """``(group..., value, cnt)`` over the non-null values."""
    return (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt")))


def ranked_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add ``hi_rank`` (rank of the last copy of the value), ``lo_rank`` and the group size ``n``."""
    by_value = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    return (counts
            .withColumn("hi_rank", F.sum("cnt").over(by_value))
            .withColumn("lo_rank", F.col("hi_rank") - F.col("cnt") + 1)
            .withColumn("n", F.sum("cnt").over(whole)))


def value_at_rank(rank: Column, value_col: str) -> Column:
    """Aggregate expression: the value whose rank range covers ``rank`` (1-based)."""
    return F.max(F.when((F.col("lo_rank") <= rank) & (F.col("hi_rank") >= rank),
                        F.col(value_col).cast("double")))


def values_at_positions(ranked: DataFrame, group_cols: Sequence[str], value_col: str,
                        positions: dict[str, Column]) -> DataFrame:
    """Per group, the value at each fractional 1-based sorted position, interpolating linearly
    between neighbours. ``positions`` maps an output name to an expression over ``n``."""
    cols = []
    staged = ranked
    for name, pos in positions.items():
        staged = (staged.withColumn(f"_{name}_pos", pos)
                        .withColumn(f"_{name}_lo", F.floor(F.col(f"_{name}_pos")))
                        .withColumn(f"_{name}_hi", F.ceil(F.col(f"_{name}_pos"))))
    for name in positions:
        lo = value_at_rank(F.col(f"_{name}_lo"), value_col).alias(f"_{name}_vlo")
        hi = value_at_rank(F.col(f"_{name}_hi"), value_col).alias(f"_{name}_vhi")
        frac = F.max(F.col(f"_{name}_pos") - F.col(f"_{name}_lo")).alias(f"_{name}_frac")
        cols += [lo, hi, frac]
    agg = staged.groupBy(*group_cols).agg(F.max("n").alias("n"), *cols)
    out = [F.col(c) for c in group_cols] + [F.col("n")]
    for name in positions:
        vlo, vhi, frac = F.col(f"_{name}_vlo"), F.col(f"_{name}_vhi"), F.col(f"_{name}_frac")
        out.append(F.when(frac == 0, vlo).otherwise(vlo + frac * (vhi - vlo)).alias(name))
    return agg.select(*out)


def linear_quantile_position(p: float) -> Column:
    """Sorted position ``1 + p (n - 1)`` of the linearly interpolated quantile."""
    return F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles per group (``n`` included), from value counts."""
    ranked = ranked_counts(value_counts(df, group_cols, value_col), group_cols, value_col)
    return values_at_positions(ranked, group_cols, value_col,
                               {k: linear_quantile_position(p) for k, p in probs.items()})


def median_value(df: DataFrame, value_col: str) -> DataFrame:
    """One-row frame ``(median)`` of the non-null values; null when there are none."""
    q = exact_quantiles(df.withColumn("_g", F.lit(0)), ["_g"], value_col, {"median": 0.5})
    # A global aggregate keeps one row even when there are no values at all.
    return q.agg(F.max("median").alias("median"))
