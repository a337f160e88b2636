"""Classifier families compared on the same folds, by accuracy and by log loss."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.models import zoo
from keelson.models.boosting import fit_boosted
from keelson.models.forests import grow_fold_forests, score_folds
from keelson.models.frame import standardize
from keelson.models.neighbors import NeighbourIndex
from keelson.models.tree_growth import TreeSettings
from keelson.models.validation import with_folds
from keelson.plans.passenger_encoding import ORDINAL_FEATURES as FEATURES
from keelson.plans.passenger_ensembles import frames
from keelson.session import stored

PARALLEL_FITS = 5
PREDICTION = ["fold", "PassengerId", "prob_survived", "Survived"]

# Given the passengers with their fold and the number of folds: a prediction of
# every passenger by a model fitted on the other folds, and the seconds of fitting.
Family = Callable[[DataFrame, int], tuple[DataFrame, float]]


def fold_by_fold(fit_predict: Callable, scaled: bool = False) -> Family:
    """One model per fold, fitted side by side.  ``fit_predict`` fits when it is
    called and leaves the scoring to the DataFrame that it returns."""
    def predicted(folded: DataFrame, k: int) -> tuple[DataFrame, float]:
        def one(fold: int) -> tuple[DataFrame, float]:
            part, start = folded.where(F.col("fold") != fold), time.perf_counter()
            rows = standardize(folded, FEATURES, part) if scaled else folded
            result = fit_predict(rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold), FEATURES)
            return result.withColumn("fold", F.lit(fold)).select(*PREDICTION), time.perf_counter() - start
        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            results = list(pool.map(one, range(k)))
        return reduce(DataFrame.unionByName, (r for r, _ in results)), sum(s for _, s in results)
    return predicted


def neighbours(votes: int = 5) -> Family:
    """Fitting is building the index of training vectors."""
    def predicted(folded: DataFrame, k: int) -> tuple[DataFrame, float]:
        def one(fold: int) -> tuple[DataFrame, float]:
            start = time.perf_counter()
            index = NeighbourIndex(folded.where(F.col("fold") != fold), FEATURES, votes)
            seconds = time.perf_counter() - start
            result = index.vote(folded.where(F.col("fold") == fold))
            return result.select(F.lit(fold).alias("fold"), "PassengerId",
                                 (F.col("votes") / votes).alias("prob_survived"), "Survived"), seconds
        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            results = list(pool.map(one, range(k)))
        return reduce(DataFrame.unionByName, (r for r, _ in results)), sum(s for _, s in results)
    return predicted


def forest(settings: TreeSettings, trees: int = 10) -> Family:
    """The forests of all folds, grown together."""
    def predicted(folded: DataFrame, k: int) -> tuple[DataFrame, float]:
        start = time.perf_counter()
        grown = grow_fold_forests(folded, FEATURES, k, trees, settings)
        seconds = time.perf_counter() - start
        rows = score_folds(folded, grown, FEATURES).drop("Survived").withColumnRenamed("predicted", "Survived")
        return rows.select(*PREDICTION), seconds
    return predicted


def boosted(rounds: int, stumps: bool = False) -> Family:
    """The boosted trees of all folds, grown together."""
    def predicted(folded: DataFrame, k: int) -> tuple[DataFrame, float]:
        start = time.perf_counter()
        model = fit_boosted(folded, FEATURES, rounds, stumps=stumps, folds=k)
        seconds = time.perf_counter() - start
        return model.predict(folded, "fold", ["fold", "PassengerId"]), seconds
    return predicted


FAMILIES: dict[str, Family] = {
    "lr": fold_by_fold(zoo.logistic(1.0)),
    "knn": neighbours(),
    "linear_svc": fold_by_fold(zoo.linear_svm(1.0)),
    "rbf_svc": fold_by_fold(zoo.kernel_svm(c=1.0, kernel="rbf", gamma=2.0, probability=False)),
    "dt": fold_by_fold(zoo.tree(None)),
    "rf": forest(TreeSettings()),
    "et": forest(TreeSettings(bootstrap=False, random_splits=True)),
    "ab": boosted(50, stumps=True),
    "gbc": boosted(100),
    "gnb": fold_by_fold(zoo.gaussian_nb()),
    # FamilySize is a sum of two other features, so covariances need a small ridge.
    "lda": fold_by_fold(zoo.lda(ridge=1e-6), scaled=True),
    "qda": fold_by_fold(zoo.qda(ridge=1e-6), scaled=True),
}
WITHOUT_PROBABILITIES = {"linear_svc", "rbf_svc"}


def held_out_predictions(folded: DataFrame, families: dict[str, Family], k: int) -> tuple[DataFrame, dict[str, float]]:
    """(model, fold, id, probability, predicted, Survived) of every family, and
    each family's fitting seconds.

    Families run side by side, so their seconds include waiting for each other."""
    def one(item: tuple[str, Family]) -> tuple[DataFrame, float]:
        name, family = item
        rows, seconds = family(folded, k)
        rows = rows.withColumnRenamed("Survived", "predicted").join(folded.select("PassengerId", "Survived"), "PassengerId")
        return stored(rows.withColumn("model", F.lit(name)), f"held-out-{name}"), seconds

    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(one, families.items()))
    return reduce(DataFrame.unionByName, (r for r, _ in results)), {n: s for n, (_, s) in zip(families, results)}


def _folded(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    rows = with_folds(frames(spark, data_dir)[0], k).select("PassengerId", "Survived", "fold", *FEATURES)
    return stored(rows, "folded-passengers").cache()


def model_comparison(spark: SparkSession, data_dir: str, k: int = 5,
                     families: dict[str, Family] | None = None) -> DataFrame:
    """Fold accuracies of twelve families on shared stratified folds, ranked by median."""
    predictions, seconds = held_out_predictions(_folded(spark, data_dir, k), families or FAMILIES, k)
    right = F.avg((F.col("predicted") == F.col("Survived")).cast("double"))
    folds = predictions.groupBy("model", "fold").agg(right.alias("accuracy"))
    times = F.create_map(*(F.lit(v) for item in seconds.items() for v in item))
    table = folds.groupBy("model").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy"),
        F.median("accuracy").alias("median_accuracy")).withColumn("fit_seconds", times[F.col("model")])
    rank = F.row_number().over(Window.orderBy(F.desc("median_accuracy"), "model"))  # one row per family
    return table.withColumn("rank", rank)


def log_loss_comparison(spark: SparkSession, data_dir: str, k: int = 5,
                        families: dict[str, Family] | None = None) -> DataFrame:
    """Log loss per fold of the ten families that give probabilities, ranked by its mean."""
    families = families or {n: f for n, f in FAMILIES.items() if n not in WITHOUT_PROBABILITIES}
    predictions, _ = held_out_predictions(_folded(spark, data_dir, k), families, k)
    # 1 - p is clipped itself, as it would round to 0 or 1 otherwise.
    chance = F.when(F.col("Survived") == 1, F.col("prob_survived")).otherwise(1 - F.col("prob_survived"))
    loss = -F.log(F.least(F.greatest(chance, F.lit(1e-15)), F.lit(1 - 1e-15)))
    folds = predictions.groupBy("model", "fold").agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"))
    models = folds.groupBy("model").agg(F.avg("log_loss").alias("mean_log_loss"),
                                        F.stddev_pop("log_loss").alias("std_log_loss"))
    rank = F.row_number().over(Window.orderBy("mean_log_loss", "model"))
    return folds.join(models.withColumn("rank", rank), "model") \
        .select("model", "fold", "rows", "log_loss", "mean_log_loss", "std_log_loss", "rank")
