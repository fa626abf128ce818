"""Profiles of a cleaned table: numeric and categorical summaries, missing cells, shares,
correlations, box plots, the dashboard aggregates and a glimpse.

Every profile starts with one aggregation over the data (partial aggregation per task) and
finishes on aggregated rows, whose count is bounded by the number of columns and levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelchurn.functions.expressions import percent_label, stripped
from funnelchurn.operators.quantiles import (exact_quantiles, ranked_counts, value_counts,
                                             values_at_positions)

ALL = "All"


def summary_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: min, linear-interpolated quartiles, mean, max and null count."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    base = long.groupBy("column_name").agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"))
    q = exact_quantiles(long, ["column_name"], "value",
                        {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return base.join(q, "column_name", "left").select(
        "column_name", "min", "q1", "median", "mean", "q3", "max", "nulls")


def summary_categorical(df: DataFrame, columns: Sequence[str], max_levels: int = 7,
                        other: str = "(Other)") -> DataFrame:
    """Counts per level; beyond ``max_levels`` levels the most frequent ``max_levels - 1`` keep
    a row and the rest pool into ``other``. Nulls add a row with a null level.

    Only the leading levels of each column are ranked (``row_number() <= k`` becomes a
    per-partition ``WindowGroupLimit``); the pooled row is the column total minus those, so a
    column with very many distinct values never sits in one window partition.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "level")
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    present = counts.where(F.col("level").isNotNull())
    stats = present.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"),
                                                F.sum("n").alias("total"))
    keep = max_levels - 1
    by_freq = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("level"))
    leading = (present.withColumn("rn", F.row_number().over(by_freq))
                      .where(F.col("rn") <= max_levels).drop("rn"))
    j = leading.join(stats, "column_name")
    few = j.where(F.col("k") <= max_levels).select("column_name", "level", "n")
    ranked = (j.where(F.col("k") > max_levels)
               .withColumn("rn", F.row_number().over(by_freq)).where(F.col("rn") <= keep))
    top = ranked.select("column_name", "level", "n")
    pooled = ranked.groupBy("column_name").agg(
        (F.max("total") - F.sum("n")).alias("n")).select(
        "column_name", F.lit(other).alias("level"), "n")
    nulls = counts.where(F.col("level").isNull())
    return (few.unionByName(top).unionByName(pooled).unionByName(nulls)
               .select("column_name", "level", F.col("n").cast("bigint").alias("n")))


def missing_cell_count(df: DataFrame, text_markers: bool = False) -> Column:
    """Aggregate expression: null cells over all columns and rows. With ``text_markers`` a string
    cell that is empty, white space only, or ``NA`` also counts."""
    terms = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = c.isNull()
        if text_markers and isinstance(f.dataType, T.StringType):
            cond = cond | (stripped(c) == "") | (c == "NA")
        terms.append(F.count_if(cond))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("bigint")


def missing_cells(stages: dict[str, tuple[DataFrame, bool]]) -> DataFrame:
    """One ``(stage, rows, missing)`` row per named table."""
    parts = [df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"),
                    missing_cell_count(df, markers).alias("missing"))
             for name, (df, markers) in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def share_by_attribute(df: DataFrame, attributes: Sequence[str], outcome: str = "Churn"
                       ) -> DataFrame:
    """Outcome share within each level of each attribute; a null level is a group."""
    long = df.select(outcome, *[F.col(a).cast("string").alias(a) for a in attributes]).unpivot(
        [outcome], list(attributes), "attribute", "level")
    counts = long.groupBy("attribute", "level", outcome).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("attribute", "level")
    return counts.select("attribute", "level", F.col(outcome).alias("churn"), "n",
                         (F.col("n") / F.sum("n").over(w)).alias("share"))


def segment_proportions(df: DataFrame, equals: dict[str, str], outcome: str = "Churn",
                        labels: Sequence[str] = ("No", "Yes")) -> DataFrame:
    """Outcome counts and shares inside a segment; every label present, shares null when the
    segment is empty. Rows with a null outcome are ignored."""
    cond = F.lit(True)
    for k, v in equals.items():
        cond = cond & (F.col(k) == v)
    seg = df.where(cond)
    agg = seg.agg(F.count(outcome).alias("_total"),
                  *[F.count_if(F.col(outcome) == lab).alias(f"_n{i}") for i, lab in enumerate(labels)])
    rows = F.array(*[F.struct(F.lit(lab).alias("churn"), F.col(f"_n{i}").cast("bigint").alias("n"))
                     for i, lab in enumerate(labels)])
    return agg.select(F.inline(rows), "_total").select(
        "churn", "n", F.try_divide(F.col("n").cast("double"), F.col("_total")).alias("share"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair in one aggregate. A null in either column anywhere makes
    the pair's r null, as does a constant column."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)]
    aggs += [F.stddev_samp(F.col(c).cast("double")).alias(f"_sd_{i}") for i, c in enumerate(columns)]
    pairs = list(product(range(len(columns)), repeat=2))
    # corr() raises on a zero variance under ANSI mode; the guarded quotient gives null instead.
    aggs += [F.try_divide(F.covar_samp(F.col(columns[i]).cast("double"),
                                       F.col(columns[j]).cast("double")),
                          F.stddev_samp(F.col(columns[i]).cast("double"))
                          * F.stddev_samp(F.col(columns[j]).cast("double")))
             .alias(f"_r_{i}_{j}") for i, j in pairs]
    one = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        bad = ((F.col(f"_null_{i}") > 0) | (F.col(f"_null_{j}") > 0)
               | F.col(f"_sd_{i}").isNull() | F.col(f"_sd_{j}").isNull()
               | (F.col(f"_sd_{i}") == 0) | (F.col(f"_sd_{j}") == 0)
               | F.isnan(F.col(f"_r_{i}_{j}")))
        r = F.when(~bad, F.lit(1.0) if i == j else F.col(f"_r_{i}_{j}"))
        rows.append(F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"),
                             r.cast("double").alias("r")))
    return one.select(F.inline(F.array(*rows)))


def tukey_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Box-plot statistics per group with Tukey hinges at sorted positions d and n + 1 - d,
    d = floor((n + 3) / 2) / 2; whiskers are the most extreme values inside 1.5 hinge spreads."""
    counts = value_counts(df.where(F.col(by).isNotNull()), [by], value)
    ranked = ranked_counts(counts, [by], value)
    d = F.floor((F.col("n") + 3) / 2) / F.lit(2.0)
    hinges = values_at_positions(ranked, [by], value, {
        "lower_hinge": d,
        "median": (F.col("n") + 1) / F.lit(2.0),
        "upper_hinge": F.col("n") + 1 - d,
    })
    spread = F.col("upper_hinge") - F.col("lower_hinge")
    fences = (hinges.withColumn("lower_fence", F.col("lower_hinge") - 1.5 * spread)
                    .withColumn("upper_fence", F.col("upper_hinge") + 1.5 * spread))
    v = F.col(value).cast("double")
    j = counts.join(fences, by)
    ends = j.groupBy(by).agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("lower_fence")) | (v > F.col("upper_fence")),
                                F.col("cnt"))), F.lit(0)).cast("bigint").alias("outliers"))
    return fences.join(ends, by)


def boxplot_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    s = tukey_stats(df, value, by)
    return s.select(F.col(by).alias("churn"), F.col("n").cast("bigint").alias("n"),
                    "lower_whisker", "lower_hinge", "median", "upper_hinge", "upper_whisker",
                    "outliers")


def boxplot_outliers(df: DataFrame, value: str, by: str, key: str) -> DataFrame:
    """Rows whose value lies outside their group's fences. The fence table has one row per
    group."""
    fences = tukey_stats(df, value, by).select(by, "lower_fence", "upper_fence")
    j = df.where(F.col(value).isNotNull()).join(fences, by)
    v = F.col(value)
    return j.where((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).select(
        key, F.col(by).alias("churn"), value)


def label_counts(df: DataFrame, outcome: str = "Churn") -> DataFrame:
    counts = df.groupBy(outcome).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col(outcome).alias("churn"), "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def rate_by_band(df: DataFrame, outcome: str = "Churn", positive: str = "Yes") -> DataFrame:
    """Churn rate by contract and yearly tenure band (tenure // 12)."""
    band = F.floor(F.col("tenure") / 12).cast("int")
    g = df.groupBy(F.col("Contract").alias("contract"), band.alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(outcome) == positive).alias("churned"))
    return g.select("contract", "tenure_band", "n", F.col("churned").cast("bigint"),
                    (F.col("churned") / F.col("n")).alias("rate")).withColumn(
        "label", percent_label("rate"))


def filter_optional(df: DataFrame, choices: dict[str, str], wildcard: str = ALL) -> DataFrame:
    """Equality filters on the given columns, skipping any set to ``wildcard``; only the active
    predicates reach the plan (and the Parquet scan)."""
    out = df
    for c, v in choices.items():
        if v != wildcard:
            out = out.where(F.col(c) == v)
    return out


def filtered_overview(df: DataFrame, filters: dict[str, tuple[str, Sequence[str]]],
                      views: dict[str, str | None], outcome: str = "Churn",
                      wildcard: str = ALL) -> DataFrame:
    """Dashboard aggregates for every filter state at once.

    ``filters`` maps an output column to ``(data column, allowed values)``; each state picks
    ``wildcard`` or one allowed value per filter. ``views`` maps a view name to the column that
    gives its level (None for the outcome-only view). One aggregation over the data gives counts
    per combination of filter columns, level columns and outcome; each of those rows then joins
    the (at most 2^k) states it passes, and the views are summed from there.
    """
    level_cols = sorted({c for c in views.values() if c is not None})
    data_cols = [c for c, _ in filters.values()]
    key_cols = list(dict.fromkeys(data_cols + level_cols))
    base = df.groupBy(*key_cols, outcome).agg(F.count(F.lit(1)).alias("_n"))
    expanded = base
    for out_col, (data_col, allowed) in filters.items():
        own = F.when(F.col(data_col).isin(list(allowed)), F.col(data_col))
        expanded = expanded.withColumn(
            out_col, F.explode(F.filter(F.array(F.lit(wildcard), own), lambda x: x.isNotNull())))
    state_cols = list(filters)
    parts = []
    for view, level_col in views.items():
        level = F.col(level_col).cast("string") if level_col else F.lit(None).cast("string")
        g = expanded.groupBy(*state_cols, level.alias("level"), F.col(outcome).alias("churn")).agg(
            F.sum("_n").alias("n"))
        denom = Window.partitionBy(*state_cols, "level")
        parts.append(g.select(*state_cols, F.lit(view).alias("view"), "level", "churn",
                              F.col("n").cast("bigint").alias("n"),
                              (F.col("n") / F.sum("n").over(denom)).alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``(column_name, p, value)`` from mergeable quantile sketches; each value occurs in the
    column and its rank is within about n / accuracy of the exact one."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    q = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select("column_name", F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))))


def glimpse(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Row count, and per column its position, type and first ``n`` values (as text, ordered by
    ``key``). The first rows come from a top-k (``TakeOrderedAndProject``), not a full sort."""
    fields = df.schema.fields
    first = df.orderBy(F.col(key).asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col(key).asc_nulls_first())
    texts = first.select(F.row_number().over(w).alias("_rn"),
                         *[F.col(f.name).cast("string").alias(f.name) for f in fields])
    long = texts.unpivot(["_rn"], [f.name for f in fields], "column_name", "value")
    vals = long.groupBy("column_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rn", "value"))),
                    lambda s: s["value"]).alias("first_values"))
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string")
    rows = df.agg(F.count(F.lit(1))).scalar()
    return (meta.join(vals, "column_name", "left").withColumn("rows", rows)
                .select("position", "column_name", "data_type", "rows", "first_values"))
