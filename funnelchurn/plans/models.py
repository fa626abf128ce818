"""Churn model jobs: split, folds, the forest training job and everything scored by its model.

The training job publishes the fitted pipeline and the test-set predictions under the session's
checkpoint folder, keyed by the input folder and the forest settings. Jobs that need "the saved
model" load the newest committed version and only train when none exists yet.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import fsum

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchurn.operators import customers as cu
from funnelchurn.operators import evaluation as ev
from funnelchurn.operators import forest as fo
from funnelchurn.operators import sampling as sa
from funnelchurn.plans.churn import cleaned_customers
from funnelchurn.session import table_fingerprint, work_path
from funnelchurn.sources import snapshot

KEY = "customerID"
LABEL = "Churn"
POSITIVE, NEGATIVE = "Yes", "No"
TRAIN_SHARE = 0.75
SEED = 123
FOLDS = 5
# Candidates for the number of predictors tried per split in the tuning search.
MTRY_GRID = [2, 4, 6, 8, 10]
TUNING = fo.ForestSettings(trees=200, mtry=4, min_node=5, seed=SEED)
TRAINING = fo.ForestSettings(trees=500, mtry=4, seed=SEED)


def predictor_columns(df: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """(all predictors in table order, categorical ones, numeric ones)."""
    cats = [c for c in cu.text_columns(df) if c != LABEL]
    nums = [c for c in cu.numeric_columns(df)]
    preds = [c for c in df.columns if c in cats or c in nums]
    return preds, cats, nums


def collect_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Ordered levels per column; bounded by the distinct values of the predictors."""
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in cu.category_levels(df, columns).orderBy("column_name", "level_index").collect():
        levels[r.column_name].append(r.level)
    return levels


def split_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned customers with their split. They are written first, as ranking them reads them twice."""
    root = work_path(spark, "churn_split", table_fingerprint(tables_dir))
    clean = snapshot.publish_and_reload(cleaned_customers(spark, tables_dir), root, "customers")
    return sa.stratified_split(clean, LABEL, KEY, TRAIN_SHARE, SEED)


def churn_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_customers(spark, tables_dir).select(KEY, F.col(LABEL).alias("churn"), "split")


def training_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "churn_split", table_fingerprint(tables_dir))
    train = snapshot.publish_and_reload(
        split_customers(spark, tables_dir).where(F.col("split") == "train").drop("split"), root, "training")
    return sa.stratified_folds(train, LABEL, KEY, FOLDS, SEED)


def churn_cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_folds(spark, tables_dir).select(KEY, F.col(LABEL).alias("churn"), "fold")


def _root(spark: SparkSession, tables_dir: str, settings: fo.ForestSettings) -> str:
    return work_path(spark, "churn_model", table_fingerprint(tables_dir, settings))


def churn_forest_training_job(spark: SparkSession, tables_dir: str,
                              settings: fo.ForestSettings = TRAINING) -> DataFrame:
    """Split, fit on the training rows only, save the model (with its category encoding),
    write test-set predictions with customerID, and return the test metrics."""
    root = _root(spark, tables_dir, settings)
    preds, cats, nums = predictor_columns(cleaned_customers(spark, tables_dir))
    with ThreadPoolExecutor(1) as pool:
        leaves = pool.submit(fo.single_leaves, spark, len(preds), settings)
        split = snapshot.publish_and_reload(split_customers(spark, tables_dir), root, "modelling_rows")
        levels = collect_levels(split, cats)
        train = split.where(F.col("split") == "train")
        folder = snapshot.publish_folder(spark, root, "forest", lambda new: fo.save_forest(
            train, levels, cats, nums, LABEL, POSITIVE, settings, key=KEY, folder=new, leaves=leaves))
    test = split.where(F.col("split") == "test")
    scored = fo.score_votes(fo.load_feature_stages(spark, folder), test, [KEY, F.col(LABEL).alias("actual")], POSITIVE, NEGATIVE,
                            model_dir=folder)
    predictions = snapshot.publish_and_reload(scored, root, "test_predictions")
    return training_metrics(split, predictions)


def training_metrics(split: DataFrame, predictions: DataFrame) -> DataFrame:
    counts = split.agg(F.count_if(F.col("split") == "train").cast("double").alias("n_train"),
                       F.count_if(F.col("split") == "test").cast("double").alias("n_test"))
    m = ev.confusion_metrics(predictions).where(
        F.col("metric").isin("accuracy", "sensitivity", "specificity"))
    auc = ev.roc_auc(predictions).select(F.lit("auc").alias("metric"),
                                         F.col("auc").alias("value"))
    n = counts.select(F.inline(F.array(
        F.struct(F.lit("n_train").alias("metric"), F.col("n_train").alias("value")),
        F.struct(F.lit("n_test").alias("metric"), F.col("n_test").alias("value")))))
    return n.unionByName(m).unionByName(auc)


def saved_model_folder(spark: SparkSession, tables_dir: str,
                       settings: fo.ForestSettings = TRAINING) -> str:
    """Folder of the newest saved model; trains once when no model or test predictions exist."""
    root = _root(spark, tables_dir, settings)
    folder = snapshot.latest_version_path(spark, root, "forest")
    if folder is None or snapshot.latest_version_path(spark, root, "test_predictions") is None:
        churn_forest_training_job(spark, tables_dir, settings)
        folder = snapshot.latest_version_path(spark, root, "forest")
    return folder


def saved_forest(spark: SparkSession, tables_dir: str, settings: fo.ForestSettings = TRAINING
                 ) -> tuple[PipelineModel, str, DataFrame]:
    """The newest saved model (forest included), its folder and its test predictions."""
    folder = saved_model_folder(spark, tables_dir, settings)
    root = _root(spark, tables_dir, settings)
    return (fo.load_pipeline(folder), folder,
            snapshot.read_published(spark, root, "test_predictions"))


def saved_scorer(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """Feature stages of the newest saved model and its folder: enough to score by tree votes,
    without deserialising the forest on the driver."""
    folder = saved_model_folder(spark, tables_dir)
    return fo.load_feature_stages(spark, folder), folder


def churn_forest_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_forest_training_job(spark, tables_dir)


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved_model_folder(spark, tables_dir)
    return snapshot.read_published(spark, _root(spark, tables_dir, TRAINING), "test_predictions")


def churn_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(test_predictions(spark, tables_dir))


def churn_confusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_metrics(test_predictions(spark, tables_dir))


def churn_confusion_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_tests(test_predictions(spark, tables_dir))


def churn_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_curve(test_predictions(spark, tables_dir))


def churn_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(test_predictions(spark, tables_dir))


def churn_predict_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, folder = saved_scorer(spark, tables_dir)
    return fo.score_votes(model, cleaned_customers(spark, tables_dir), [KEY], POSITIVE, NEGATIVE,
                          model_dir=folder)


def churn_predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_predict_scores(spark, tables_dir).select(KEY, "predicted")


def churn_predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_predict_scores(spark, tables_dir).select(KEY, "p_yes")


def churn_forest_gini_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = saved_model_folder(spark, tables_dir)
    _, cats, nums = predictor_columns(cleaned_customers(spark, tables_dir))
    # Feature order in the assembled vector: categorical indexes first, then numeric columns.
    return fo.saved_gini_importance(spark, folder, cats + nums)


def churn_forest_permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, folder = saved_scorer(spark, tables_dir)
    root = _root(spark, tables_dir, TRAINING)
    rows = snapshot.read_published(spark, root, "modelling_rows")
    test = rows.where(F.col("split") == "test").drop("split")
    preds, _, _ = predictor_columns(test)
    return fo.permutation_importance(model, test, KEY, LABEL, preds, SEED, POSITIVE, NEGATIVE,
                                     model_dir=folder)


def _fold_rows(spark: SparkSession, tables_dir: str, settings: fo.ForestSettings) -> DataFrame:
    root = _root(spark, tables_dir, settings)
    return snapshot.publish_and_reload(training_folds(spark, tables_dir), root, "fold_rows")


def churn_forest_out_of_fold_error(spark: SparkSession, tables_dir: str,
                                   settings: fo.ForestSettings = TRAINING) -> DataFrame:
    rows = _fold_rows(spark, tables_dir, settings)
    _, cats, nums = predictor_columns(rows.drop("fold"))
    levels = collect_levels(rows, cats)
    pred = fo.out_of_fold_predictions(rows, list(range(FOLDS)), KEY, LABEL, levels, cats, nums,
                                      settings, POSITIVE, NEGATIVE)
    root = _root(spark, tables_dir, settings)
    pred = snapshot.publish_and_reload(pred, root, "out_of_fold_predictions")
    return fo.error_by_class(pred, LABEL, (NEGATIVE, POSITIVE))


def best_candidate(accuracies: dict[int, list[float]]) -> int:
    """The candidate with the highest mean accuracy, the smallest one if several are equal but for
    rounding."""
    means = {m: fsum(values) / len(values) for m, values in accuracies.items()}
    return min(m for m, mean in means.items() if mean > max(means.values()) - 1e-9)


def churn_forest_tuning(spark: SparkSession, tables_dir: str,
                        settings: fo.ForestSettings = TUNING,
                        grid: list[int] = MTRY_GRID, parallelism: int = 5) -> DataFrame:
    """Five-fold search over predictors per split; indicator-coded categoricals. Per candidate:
    mean and SD of held-out accuracy and kappa; the best mean accuracy (fewer predictors on a tie)
    is refitted on all training rows and saved."""
    rows = _fold_rows(spark, tables_dir, settings)
    _, cats, nums = predictor_columns(rows.drop("fold"))
    levels = collect_levels(rows, cats)

    def one(task):
        mtry, fold = task
        s = fo.with_settings(settings, mtry=mtry)
        scorer = fo.fit_scorer(rows.where(F.col("fold") != fold), levels, cats, nums, LABEL, POSITIVE,
                               s, indicator_coding=True, key=KEY)
        held = fo.with_votes(*scorer, rows.where(F.col("fold") == fold),
                             [F.col(LABEL).alias("actual")], POSITIVE, NEGATIVE)
        metrics = {r.metric: r.value for r in ev.confusion_metrics(held).collect()}
        return mtry, fold, metrics["accuracy"], metrics["kappa"]

    tasks = [(m, f) for m in grid for f in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, tasks))
    per_fold = spark.createDataFrame(results, "mtry int, fold int, accuracy double, kappa double")
    summary = per_fold.groupBy("mtry").agg(
        F.avg("accuracy").alias("accuracy_mean"), F.stddev_samp("accuracy").alias("accuracy_sd"),
        F.avg("kappa").alias("kappa_mean"), F.stddev_samp("kappa").alias("kappa_sd"))
    best_mtry = best_candidate({m: [r[2] for r in results if r[0] == m] for m in grid})
    snapshot.publish_folder(spark, _root(spark, tables_dir, settings), "tuned_forest", lambda new: fo.save_forest(
        rows, levels, cats, nums, LABEL, POSITIVE, fo.with_settings(settings, mtry=best_mtry),
        indicator_coding=True, key=KEY, folder=new))
    return summary.withColumn("selected", F.col("mtry") == best_mtry).select(
        "mtry", "accuracy_mean", "accuracy_sd", "kappa_mean", "kappa_sd", "selected")



def what_if_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    from funnelchurn.sources.tables import read_table

    return read_table(spark, tables_dir, "churn_scenarios")


def churn_what_if_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests as full profiles; rejected ones go to a quarantine table with a reason."""
    from funnelchurn.operators import scenarios as sc

    root = work_path(spark, "what_if", table_fingerprint(tables_dir))
    requests = what_if_requests(spark, tables_dir)
    snapshot.publish_table(sc.rejected_scenarios(requests), root, "rejected_scenarios")
    return sc.what_if_profiles(requests)


def churn_what_if_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if requests refused by validation, with the reason."""
    from funnelchurn.operators import scenarios as sc

    return sc.rejected_scenarios(what_if_requests(spark, tables_dir))


def score_profiles(model: PipelineModel, profiles: DataFrame, model_dir: str | None = None
                   ) -> DataFrame:
    from funnelchurn.operators import scenarios as sc

    scored = fo.score_votes(model, profiles, ["scenario_id"], POSITIVE, NEGATIVE, model_dir)
    return scored.select("scenario_id", "p_yes", sc.churn_label("p_yes").alias("label"))


def churn_what_if_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved forest (no refit), score every valid profile and publish the scores
    keyed by scenario_id; returns the published scores."""
    model, folder = saved_scorer(spark, tables_dir)
    profiles = churn_what_if_profiles(spark, tables_dir)
    root = work_path(spark, "what_if", table_fingerprint(tables_dir))
    return snapshot.publish_and_reload(score_profiles(model, profiles, folder), root,
                                       "what_if_scores")


def churn_forest_oob_error(spark: SparkSession, tables_dir: str,
                           settings: fo.ForestSettings = TRAINING) -> DataFrame:
    """Out-of-bag error of the training forest, overall and per class.

    MLlib does not expose the rows each tree was grown on, so the forest's trees are grown in ten
    seeded sub-forests with known samples (see ``forest.out_of_bag_predictions``); each training
    row is classified by the majority vote of the trees that never saw it.
    """
    root = _root(spark, tables_dir, settings)
    split = snapshot.publish_and_reload(split_customers(spark, tables_dir), root, "oob_rows")
    train = split.where(F.col("split") == "train").drop("split")
    _, cats, nums = predictor_columns(train)
    levels = collect_levels(train, cats)
    pred = fo.out_of_bag_predictions(train, KEY, LABEL, levels, cats, nums, settings,
                                     positive=POSITIVE, negative=NEGATIVE)
    pred = snapshot.publish_and_reload(pred, root, "out_of_bag_predictions")
    return fo.error_by_class(pred, LABEL, (NEGATIVE, POSITIVE))
