"""Tests of association and the conversion regression.

Every test starts from counts that one Spark aggregation produces; the count tables are bounded by
the number of levels, not by rows. Monte Carlo replicates are drawn on the executors, and the regression is fitted on aggregated cells with weights,
which has the same likelihood as the row-level fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchurn.functions import distributions as dist
from funnelchurn.functions.random_tables import log_factorial, table_scores
from funnelchurn.operators.funnel import attribute_levels
from funnelchurn.operators.leads import DEAL_ATTRIBUTES
from funnelchurn.session import checkpoint_root

_ALMOST_ONE = 1.0 + 64 * np.finfo(float).eps
#: Replicates drawn together, from one seed.
_TABLES_PER_DRAW = 250


def contingency_tables(view: DataFrame, row: str = "origin",
                       attributes: Sequence[str] = DEAL_ATTRIBUTES) -> DataFrame:
    """``(attribute, origin, level, n)`` over rows where both are present, including zero cells
    of the cross product of the origins and levels seen for that attribute."""
    long = attribute_levels(view.where(F.col(row).isNotNull()), attributes, keep=[row])
    counts = long.groupBy("attribute", row, "level").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select("attribute", row).distinct()
    cols = counts.select("attribute", "level").distinct()
    grid = rows.join(cols, "attribute")
    return (grid.join(counts, ["attribute", row, "level"], "left")
                .select("attribute", row, "level",
                        F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _tables(cells: DataFrame, row: str) -> dict[str, np.ndarray]:
    """Collect count tables (bounded by levels) as dense matrices keyed by attribute."""
    data: dict[str, dict] = {}
    for r in cells.collect():
        t = data.setdefault(r["attribute"], {"rows": {}, "cols": {}, "cells": []})
        t["rows"].setdefault(r[row], len(t["rows"]))
        t["cols"].setdefault(r["level"], len(t["cols"]))
        t["cells"].append((r[row], r["level"], r["n"]))
    out = {}
    for a, t in data.items():
        m = np.zeros((len(t["rows"]), len(t["cols"])), dtype=np.int64)
        for rv, cv, n in t["cells"]:
            m[t["rows"][rv], t["cols"][cv]] = n
        out[a] = m
    return out


def _with_empty(tables: dict[str, np.ndarray], attributes: Sequence[str]) -> dict[str, np.ndarray]:
    """``tables``, with an empty one for each attribute that has no complete case."""
    return {a: np.zeros((0, 0), np.int64) for a in attributes} | tables


def fisher_monte_carlo(spark: SparkSession, cells: DataFrame, row: str = "origin",
                       replicates: int = 2000, seed: int = 123, attributes: Sequence[str] = ()
                       ) -> DataFrame:
    """Monte Carlo Fisher test per attribute: T = -sum(ln n_ij!) and
    p = (1 + #{replicates with T_b <= T_obs}) / (B + 1), the replicates drawn uniformly among
    tables with the observed margins. Each of ``attributes`` has a row, even without any case."""
    tables = _with_empty(_tables(cells, row), attributes)
    names = sorted(tables)
    meta = {}
    for i, a in enumerate(names):
        m = tables[a]
        m = m[m.sum(axis=1) > 0][:, m.sum(axis=0) > 0]
        meta[i] = (m.sum(axis=1), m.sum(axis=0), -float(log_factorial(m).sum()), m.shape)
    ok = [i for i, (_, _, _, shape) in meta.items() if shape[0] >= 2 and shape[1] >= 2]
    bc = spark.sparkContext.broadcast({i: meta[i] for i in ok})
    draws = -(-replicates // _TABLES_PER_DRAW)

    def draw(batches):
        info = bc.value
        for pdf in batches:
            hits = []
            for one in pdf["id"].to_numpy():
                a, b = divmod(int(one), draws)
                row_tot, col_tot, t_obs, _ = info[ok[a]]
                size = min(_TABLES_PER_DRAW, replicates - b * _TABLES_PER_DRAW)
                scores = table_scores(np.random.default_rng([seed, ok[a], b]), row_tot, col_tot, size)
                hits.append((ok[a], int((-scores <= t_obs / _ALMOST_ONE).sum())))
            yield pd.DataFrame(hits, columns=["attr", "hits"])

    counts = {}
    if ok:
        res = spark.range(0, len(ok) * draws, numPartitions=len(ok) * draws).mapInPandas(
            draw, "attr int, hits long").groupBy("attr").agg(F.sum("hits").alias("hits"))
        counts = {r.attr: r.hits for r in res.collect()}
    out = []
    for i, a in enumerate(names):
        shape = meta[i][3]
        n = int(tables[a].sum())
        if i in counts:
            out.append((a, n, int(shape[0]), int(shape[1]), replicates,
                        (1 + counts[i]) / (replicates + 1), "ok"))
        else:
            out.append((a, n, int(shape[0]), int(shape[1]), replicates, None, "degenerate"))
    return spark.createDataFrame(
        out, "attribute string, n bigint, rows int, cols int, replicates int, p_value double, "
             "status string")


def chi_square_tests(spark: SparkSession, cells: DataFrame, row: str = "origin",
                     attributes: Sequence[str] = ()) -> DataFrame:
    """Pearson chi-square test of independence per attribute, no continuity correction. Each of
    ``attributes`` has a row, even without any case."""
    out = []
    for a, m in sorted(_with_empty(_tables(cells, row), attributes).items()):
        m = m[m.sum(axis=1) > 0][:, m.sum(axis=0) > 0].astype(float)
        n = int(m.sum())
        if m.shape[0] < 2 or m.shape[1] < 2:
            out.append((a, n, None, None, None))
            continue
        expected = np.outer(m.sum(axis=1), m.sum(axis=0)) / m.sum()
        stat = float(((m - expected) ** 2 / expected).sum())
        df = (m.shape[0] - 1) * (m.shape[1] - 1)
        out.append((a, n, stat, df, dist.chi2_sf(stat, df)))
    return spark.createDataFrame(out, "attribute string, n bigint, statistic double, df int, "
                                      "p_value double")


def flag_tables(view: DataFrame, flags: Sequence[str], outcome: str = "converted") -> DataFrame:
    """Per flag the 2x2 cells of flag (true, false) by outcome (1, 0), non-null flags only."""
    aggs = []
    for f in flags:
        c, y = F.col(f), F.col(outcome) == 1
        aggs += [F.count_if(c & y).alias(f"{f}__tc"), F.count_if(c & ~y).alias(f"{f}__tl"),
                 F.count_if(~c & y).alias(f"{f}__fc"), F.count_if(~c & ~y).alias(f"{f}__fl")]
    one = view.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("flag"),
                              F.col(f"{f}__tc").cast("bigint").alias("true_converted"),
                              F.col(f"{f}__tl").cast("bigint").alias("true_lost"),
                              F.col(f"{f}__fc").cast("bigint").alias("false_converted"),
                              F.col(f"{f}__fl").cast("bigint").alias("false_lost"))
                     for f in flags])
    return one.select(F.inline(rows))


def flag_exact_tests(spark: SparkSession, tables: DataFrame) -> DataFrame:
    out = [(r.flag, r.true_converted, r.true_lost, r.false_converted, r.false_lost,
            dist.fisher_exact_2x2(r.true_converted, r.true_lost, r.false_converted, r.false_lost))
           for r in tables.collect()]
    return spark.createDataFrame(out, "flag string, true_converted bigint, true_lost bigint, "
                                      "false_converted bigint, false_lost bigint, p_value double")


def flag_odds_ratios(spark: SparkSession, tables: DataFrame) -> DataFrame:
    out = []
    for r in tables.collect():
        est, lo, hi = dist.conditional_odds_ratio(r.true_converted, r.true_lost,
                                                  r.false_converted, r.false_lost)
        out.append((r.flag, None if math.isnan(est) else est, lo, hi))
    return spark.createDataFrame(out, "flag string, odds_ratio double, lower double, upper double")


def logistic_regression(spark: SparkSession, view: DataFrame, outcome: str,
                        predictors: Sequence[str], max_iter: int = 25, tol: float = 1e-8
                        ) -> DataFrame:
    """Unpenalised logistic regression over complete cases, fitted on aggregated cells.

    Each predictor is indicator-coded with its first level (lower-cased text, then text) as
    baseline. Returns term, estimate, standard error, z, two-sided p and a status: 'ok',
    'constant_response' (every case has the same outcome; no estimates), 'separated' (the
    term's level has a single outcome, so its estimate diverges) or 'aliased' (earlier terms
    already determine this one, so it has no estimate of its own).
    """
    cases = view.select(outcome, *predictors).dropna()
    cells = cases.groupBy(*predictors).agg(
        F.sum(F.col(outcome)).cast("double").alias("_y1"),
        F.count(F.lit(1)).cast("double").alias("_n"))
    # The cell table is read once per predictor and by every solver iteration: materialise it
    # (reliably, in the shared checkpoint folder) instead of recomputing it from the raw tables.
    checkpoint_root(spark)
    cells = cells.checkpoint(eager=True)
    level_rows = {}
    for p in predictors:
        lv = (cells.groupBy(F.col(p).alias("level"))
                   .agg(F.sum("_y1").alias("y1"), F.sum("_n").alias("n"))
                   .orderBy(F.lower("level"), "level").collect())
        level_rows[p] = [(r.level, r.y1, r.n) for r in lv]
    totals = cells.agg(F.sum("_y1").alias("y1"), F.sum("_n").alias("n")).first()
    terms = ["(Intercept)"] + [f"{p}={lv}" for p in predictors for lv, _, _ in level_rows[p][1:]]
    y1, n = (totals.y1 or 0.0), (totals.n or 0.0)
    schema = ("term string, estimate double, std_error double, z double, p_value double, "
              "status string")
    if n == 0 or y1 == 0 or y1 == n:
        return spark.createDataFrame([(t, None, None, None, None, "constant_response")
                                      for t in terms], schema)
    separated = {f"{p}={lv}" for p in predictors for lv, a, b in level_rows[p][1:]
                 if a == 0 or a == b}
    ind_cols, names = [], []
    for p in predictors:
        for i, (lv, _, _) in enumerate(level_rows[p][1:]):
            ind_cols.append((F.col(p) == F.lit(lv)).cast("double").alias(f"_x{len(names)}"))
            names.append(f"{p}={lv}")
    if not names:
        p = y1 / n
        estimate, error = math.log(p / (1 - p)), 1 / math.sqrt(n * p * (1 - p))
        z = estimate / error
        return spark.createDataFrame(
            [(terms[0], estimate, error, z, 2 * dist.normal_sf(abs(z)), "ok")], schema)
    wide = cells.select("_y1", "_n", *ind_cols)
    xs = [f"_x{i}" for i in range(len(names))]
    kept = _independent(VectorAssembler(inputCols=xs, outputCol="_all").transform(wide), "_all")
    pos = wide.select(*xs, F.lit(1.0).alias("_label"), F.col("_y1").alias("_w"))
    neg = wide.select(*xs, F.lit(0.0).alias("_label"), (F.col("_n") - F.col("_y1")).alias("_w"))
    long = VectorAssembler(inputCols=[xs[i] for i in kept], outputCol="_features").transform(
        pos.unionByName(neg).where(F.col("_w") > 0))
    model = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_features", labelCol="_label",
        weightCol="_w", maxIter=max_iter, tol=tol, regParam=0.0).fit(long)
    s = model.summary
    # The summary lists the intercept last.
    fitted = list(zip([*model.coefficients, model.intercept], s.coefficientStandardErrors,
                      s.tValues, s.pValues))
    by_term = dict(zip([*(names[i] for i in kept), terms[0]], fitted))
    rows = [(t, *map(float, by_term[t]), "separated" if t in separated else "ok")
            if t in by_term else (t, None, None, None, None, "aliased") for t in terms]
    return spark.createDataFrame(rows, schema)


def _independent(cells: DataFrame, features: str) -> list[int]:
    """Columns that aren't a linear combination of a constant and the columns before them."""
    r = Correlation.corr(cells, features).first()[0].toArray()
    kept: list[int] = []
    for i in range(len(r)):
        on = r[np.ix_(kept, kept)]
        if 1.0 - r[i, kept] @ np.linalg.solve(on, r[kept, i]) > 1e-8:
            kept.append(i)
    return kept
