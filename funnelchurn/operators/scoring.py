"""Probabilities for rows of the training table itself, from models that never saw them.

Rows are dealt into folds by a hash of their key. Each fold is scored by a logistic regression of the other
folds, so no row's own outcome reaches its score, while every row gets one. With all predictors as
indicators or plain numbers, mean probabilities match the observed shares for each level.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelchurn.sources import snapshot

#: Buckets for predictors and their levels; two of a few hundred levels hardly ever share one.
HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class FoldModels:
    """One model for each fold, fitted on all others."""

    key: str
    seed: int
    hasher: FeatureHasher
    models: tuple[LogisticRegressionModel, ...]

    def probability(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the probability of the positive outcome, by the model of each row's fold."""
        out = self.hasher.transform(rows.withColumn("_fold", fold(self.key, len(self.models), self.seed)))
        for i, model in enumerate(self.models):
            scored = model.copy().setProbabilityCol(f"_p{i}").setRawPredictionCol("").setPredictionCol("")
            out = scored.transform(out)
        chosen = [F.when(F.col("_fold") == i, vector_to_array(f"_p{i}")[1]) for i in range(len(self.models))]
        return out.select(*rows.columns, F.coalesce(*chosen).alias(name))


def fold(key: str, folds: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), folds).cast("int")


def fit_folds(rows: DataFrame, key: str, outcome: Column, predictors: Sequence[str], root: str,
              folds: int = 5, seed: int = 123, max_rows: int = 2_000_000) -> FoldModels:
    """Fit the models of ``FoldModels.probability`` on rows with an outcome (true or false).

    Text predictors count by level, numbers by value; a missing one counts as none. Rows that agree in
    fold, outcome and predictors are one weighted row. Beyond ``max_rows`` rows about that many are drawn
    by key for the fit. Two light rows without predictors, one for each outcome, keep the fit defined on
    tables with one outcome or no rows. The weighted rows are written below ``root``.
    """
    drawn = rows.where(outcome.isNotNull())
    total = drawn.count()
    if total > max_rows:
        drawn = drawn.where(F.pmod(F.xxhash64(F.lit(f"{seed}:sample"), F.col(key)), total) < max_rows)
    cells = drawn.groupBy(fold(key, folds, seed).alias("_fold"), outcome.cast("double").alias("_outcome"),
                          *predictors).agg(F.count("*").cast("double").alias("_weight"))
    prior = rows.sparkSession.range(2).select(
        F.lit(-1).alias("_fold"), F.col("id").cast("double").alias("_outcome"), F.lit(0.5).alias("_weight"))
    hasher = FeatureHasher(inputCols=list(predictors), outputCol="_features", numFeatures=HASH_BUCKETS)
    table = snapshot.publish_and_reload(cells.unionByName(prior, allowMissingColumns=True), root, "fold_cells")
    features = hasher.transform(table).select("_fold", "_outcome", "_weight", "_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="_outcome", weightCol="_weight",
                                    regParam=1e-4, elasticNetParam=0.0, maxIter=50)
    with ThreadPoolExecutor(folds) as pool:
        models = pool.map(lambda i: regression.fit(features.where(F.col("_fold") != i)), range(folds))
    return FoldModels(key, seed, hasher, tuple(models))


def with_position(rows: DataFrame, order: Sequence[Column], root: str, name: str = "position") -> DataFrame:
    """``rows`` with their place in ``order``, from 1 without gaps.

    The rows are sorted across all tasks and written below ``root``; each keeps its task and its place in
    there. Only the sizes of the sorted parts, one row each, meet in one task.
    """
    # The id holds the number of the task above 33 bits that count its rows.
    written = snapshot.publish_and_reload(
        rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), root, "sorted_rows")
    placed = written.select(F.shiftright("_at", 33).alias("_part"), F.col("_at").bitwiseAND((1 << 33) - 1)
                            .alias("_at"), *rows.columns)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    return placed.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part").select(
        (F.col("_before") + F.col("_at") + 1).cast("int").alias(name), *rows.columns)
