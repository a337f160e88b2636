"""Forest searches: the grid, nested cross-validation, feature subsets and a
random search of the forest + logistic soft vote."""

from __future__ import annotations

import itertools
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.models import learners, search
from keelson.models.forests import Cut, Forest, grow_forests, labelled_sample, score_forests
from keelson.models.frame import assemble
from keelson.models.tree_growth import TreeSettings
from keelson.models.validation import with_folds
from keelson.plans.passenger_encoding import ORDINAL_FEATURES
from keelson.plans.passenger_ensembles import frames
from keelson.session import path_exists, scratch_path
from keelson.sources.manifests import all_passengers, read_table

PARALLEL_SEARCHES = 3  # the small jobs of one search fill the gaps of another


def grid_rows(spark: SparkSession, data_dir: str) -> list[dict]:
    """The candidate settings (a fixed, small table)."""
    return [r.asDict() for r in read_table(spark, data_dir, "forest_grid").orderBy("candidate_id").collect()]


def results_table(spark: SparkSession, scored: list[dict]) -> DataFrame:
    rows = [(int(c["candidate_id"]), c["criterion"], int(c["min_samples_leaf"]), int(c["min_samples_split"]),
             int(c["n_estimators"]), float(c["mean_accuracy"]), float(c["std_accuracy"])) for c in scored]
    df = spark.createDataFrame(rows, "candidate_id bigint, criterion string, min_samples_leaf int, "
                                     "min_samples_split int, n_estimators int, mean_accuracy double, "
                                     "std_accuracy double")
    rank = F.row_number().over(Window.orderBy(F.desc("mean_accuracy"), F.asc("candidate_id")))
    return df.withColumn("rank", rank.cast("int"))


def forest_grid_search(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 1,
                       model_path: str | None = None) -> DataFrame:
    """Every grid candidate scored by k-fold stratified accuracy and ranked;
    the best is refitted on all training passengers and saved."""
    tr = frames(spark, data_dir)[0].cache()
    scored = search.score_grid(with_folds(tr, k).cache(), ORDINAL_FEATURES, grid_rows(spark, data_dir), k, seed=seed)
    search.refit(tr, ORDINAL_FEATURES, search.best_candidate(scored), seed, model_path)
    return results_table(spark, scored)


def nested_cross_validation(spark: SparkSession, data_dir: str, outer: int = 10, inner: int = 3,
                            seed: int = 1, store: str | None = None, refit_rows: int = 5_000) -> DataFrame:
    """Held-out accuracy of the whole search: an inner grid search per outer fold,
    whose best candidate is refitted on about ``refit_rows`` labelled rows.

    Each finished outer fold is a table of its own under ``store``; a run that
    finds some there goes on with the others."""
    store = store or scratch_path(spark, "nested-folds")
    tr, _ = frames(spark, data_dir)
    folded = with_folds(tr, outer, name="outer").cache()
    grid = grid_rows(spark, data_dir)

    def search_fold(f: int) -> None:
        part = with_folds(folded.where(F.col("outer") != f), inner).cache()
        best = search.best_candidate(search.score_grid(part, ORDINAL_FEATURES, grid, inner, seed=seed))
        held = folded.where(F.col("outer") == f)
        model = search.refit(part, ORDINAL_FEATURES, best, seed, limit=refit_rows)
        predicted = model.predict(held, [F.col("Survived").alias("label")])
        right = F.avg((F.col("label") == F.col("Survived")).cast("double"))
        predicted.agg(F.lit(f).alias("fold"), F.count(F.lit(1)).alias("rows"),
                      F.lit(int(best["candidate_id"])).cast("long").alias("candidate_id"), right.alias("accuracy")) \
            .write.parquet(paths[f])
        part.unpersist()

    paths = [f"{store}/outer-{f}" for f in range(outer)]
    missing = [f for f, path in enumerate(paths) if not path_exists(spark, f"{path}/_SUCCESS")]
    with ThreadPoolExecutor(max_workers=PARALLEL_SEARCHES) as pool:
        list(pool.map(search_fold, missing))
    return spark.read.parquet(*paths)


PORT = ["Embarked_C", "Embarked_S"]
AGE_CLASSES = ["AgeClass_1", "AgeClass_3"]
OUTER_CLASSES = ["Pclass_1", "Pclass_3"]
DECKS = [f"Cabin_Letter_{deck}" for deck in "ABCDEFn"]
FARE_FAMILY_SEX = ["Fare", "FamilySize", "Sex"]

# Named feature subsets, from two features to fifteen.
FEATURE_SUBSETS = {
    "fare_name_sex_class": ["Fare", "Name_Len", "Sex", *OUTER_CLASSES],
    "age_sex": ["Age", "Sex"],
    "age_sex_class": ["Age", "Sex", "Pclass_1", "Pclass_2"],
    "age_sex_class_family": ["Age", "Sex", "Pclass_1", "Pclass_2", "FamilySize"],
    "age_sex_class_family_fare": ["Age", "Sex", "Pclass_1", "Pclass_2", "FamilySize", "Fare"],
    "fare_sex": ["Fare", "Sex"],
    "fare_sex_age": ["Fare", "Sex", "Age"],
    "fare_sex_family": FARE_FAMILY_SEX,
    "fare_sex_age_family": [*FARE_FAMILY_SEX, "Age"],
    "family_class_23": [*FARE_FAMILY_SEX, "Pclass_2", "Pclass_3"],
    "family_class_13": [*FARE_FAMILY_SEX, *OUTER_CLASSES],
    "family_class_12": [*FARE_FAMILY_SEX, "Pclass_1", "Pclass_2"],
    "family_class_13_age": [*FARE_FAMILY_SEX, *OUTER_CLASSES, "Age"],
    "family_class_13_age_classes": [*FARE_FAMILY_SEX, *OUTER_CLASSES, *AGE_CLASSES],
    "family_class_13_port": [*FARE_FAMILY_SEX, *OUTER_CLASSES, *PORT],
    "port_deck": [*FARE_FAMILY_SEX, *OUTER_CLASSES, *PORT, *DECKS],
    "port_deck_age": [*FARE_FAMILY_SEX, *OUTER_CLASSES, *PORT, *DECKS, "Age"],
    "port_deck_age_classes": [*FARE_FAMILY_SEX, *OUTER_CLASSES, *PORT, *DECKS, *AGE_CLASSES],
    "port_deck_ticket": [*FARE_FAMILY_SEX, *OUTER_CLASSES, *PORT, *DECKS, "Ticket_Len"],
}


def subset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal features of the training passengers with name length and 0/1
    flags for class, port, deck letter (n: no cabin) and age."""
    tr, _ = frames(spark, data_dir)
    raw = all_passengers(spark, data_dir).where(F.col("split") == "train").select(
        "PassengerId", F.length("Name").alias("Name_Len"), F.col("Embarked").alias("port"),
        F.coalesce(F.substring("Cabin", 1, 1), F.lit("n")).alias("deck"))

    def flag(condition):
        return F.coalesce(condition, F.lit(False)).cast("double")
    return tr.join(raw, "PassengerId").withColumns(
        {f"Pclass_{c}": flag(F.col("Pclass") == c) for c in (1, 2, 3)}
        | {f"Embarked_{p}": flag(F.col("port") == p) for p in "CS"}
        | {f"Cabin_Letter_{d}": flag(F.col("deck") == d) for d in "ABCDEFn"}
        | {"AgeClass_1": flag(F.col("Age") <= 7), "AgeClass_3": flag(F.col("Age") > 16)})


def feature_set_comparison(spark: SparkSession, data_dir: str, subsets: dict | None = None,
                           seed: int = 1) -> DataFrame:
    """Per subset: grid search on 3 folds, then 10-fold accuracy of the best."""
    subsets = subsets or FEATURE_SUBSETS
    tr = subset_features(spark, data_dir).cache()
    three, ten = with_folds(tr, 3).cache(), with_folds(tr, 10).cache()
    grid = grid_rows(spark, data_dir)

    def compare(item: tuple[str, list[str]]) -> tuple:
        name, features = item
        best = search.best_candidate(search.score_grid(three, features, grid, 3, seed=seed))
        scored = search.score_grid(ten, features, [best], 10, seed=seed)[0]
        return name, sorted(features), int(best["candidate_id"]), scored["mean_accuracy"], scored["std_accuracy"]

    with ThreadPoolExecutor(max_workers=PARALLEL_SEARCHES) as pool:
        rows = list(pool.map(compare, subsets.items()))
    return spark.createDataFrame(rows, "subset string, features array<string>, best_candidate bigint, "
                                       "mean_accuracy double, std_accuracy double")


# -- random search -------------------------------------------------------------

# The parameter space of the soft-voting forest + logistic ensemble: forest
# sizes, features per split, minimum samples to split, depths, and ten
# log-spaced inverse penalties from 1 to 10,000.
RANDOM_SPACE = {
    "rf_trees": [5, 10, 50, 100, 300],
    "rf_features": [3, 5, 10, 15, 20],
    "rf_min_split": [3, 5, 10, 20],
    "rf_depth": [3, 5, 10, 20],
    "lr_c": [10.0 ** (4 * i / 9) for i in range(10)],
}


def draw_combinations(space: dict[str, list], n_draws: int, seed: int) -> list[dict]:
    """``n_draws`` distinct points of the space, drawn without replacement."""
    points = list(itertools.product(*space.values()))
    picked = random.Random(seed).sample(range(len(points)), min(n_draws, len(points)))
    return [{"draw": d + 1, **dict(zip(space, points[i]))} for d, i in enumerate(picked)]


def random_search(spark: SparkSession, data_dir: str, n_draws: int = 100, k: int = 5, seed: int = 1) -> DataFrame:
    """Score ``n_draws`` random settings of the forest + logistic soft vote by
    k-fold stratified accuracy and rank them.

    Forest sizes, depths and split minima are cuts of one forest per number of
    features and fold; there is one logistic fit per penalty and fold.  Both
    give every held-out passenger an array of probabilities, which are joined."""
    draws = draw_combinations(RANDOM_SPACE, n_draws, seed)
    tr, _ = frames(spark, data_dir)
    folded = with_folds(tr, k).select("PassengerId", "Survived", "fold", *ORDINAL_FEATURES).cache()
    widths = sorted({min(d["rf_features"], len(ORDINAL_FEATURES)) for d in draws})
    cuts = sorted({(d["rf_trees"], d["rf_min_split"], d["rf_depth"]) for d in draws})
    penalties = sorted({d["lr_c"] for d in draws})

    sample = labelled_sample(folded, ORDINAL_FEATURES, extra=["fold"], limit=search.SEARCH_ROWS * k // (k - 1))
    forests = [Forest(max(RANDOM_SPACE["rf_trees"]), TreeSettings(max_features=width, seed=seed),
                      np.flatnonzero(sample["fold"] != f)) for f in range(k) for width in widths]
    base = scratch_path(spark, "random-search")
    grow_forests(spark, sample, ORDINAL_FEATURES, forests).write.parquet(f"{base}/trees")
    first = F.col("fold") * len(widths)
    asked = folded.withColumn("forest", F.explode(F.sequence(first, first + len(widths) - 1)))
    by_forest = score_forests(asked, spark.read.parquet(f"{base}/trees"), ORDINAL_FEATURES, ["Survived"],
                              [Cut(*c) for c in cuts])

    vectors = assemble(folded, ORDINAL_FEATURES).withColumn("label", F.col("Survived").cast("double")).cache()
    sizes = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}

    def by_logistic(fold: int) -> DataFrame:
        part, held = vectors.where(F.col("fold") != fold), vectors.where(F.col("fold") == fold)
        for i, c in enumerate(penalties):
            model = learners.logistic(sum(sizes.values()) - sizes[fold], c).fit(part)
            model.setProbabilityCol(f"p{i}").setRawPredictionCol(f"r{i}").setPredictionCol(f"y{i}")
            held = model.transform(held).withColumn(f"p{i}", learners.class1_probability(f"p{i}")).drop(f"r{i}", f"y{i}")
        return held.select("PassengerId", "fold", F.array(*(f"p{i}" for i in range(len(penalties)))).alias("logistic"))

    with ThreadPoolExecutor(max_workers=k) as pool:
        logistic = reduce(DataFrame.unionByName, pool.map(by_logistic, sorted(sizes)))
    voted = by_forest.join(logistic, "PassengerId")
    accuracy = []
    for d in draws:
        place = widths.index(min(d["rf_features"], len(ORDINAL_FEATURES)))
        forest = F.col("probabilities")[cuts.index((d["rf_trees"], d["rf_min_split"], d["rf_depth"]))]
        vote = (forest + F.col("logistic")[penalties.index(d["lr_c"])]) / 2 > 0.5
        accuracy.append(F.avg(F.when(F.col("forest") % len(widths) == place,
                                     (vote.cast("int") == F.col("Survived")).cast("double"))))
    folds = voted.groupBy("fold").agg(F.array(*accuracy).alias("accuracy")).collect()
    means = np.mean([row.accuracy for row in folds], axis=0)
    rows = [(*d.values(), float(m)) for d, m in zip(draws, means)]
    rank = F.row_number().over(Window.orderBy(F.desc("mean_accuracy"), F.asc("draw")))
    return spark.createDataFrame(rows, "draw int, rf_trees int, rf_features int, rf_min_split int, rf_depth int, "
                                       "lr_c double, mean_accuracy double").withColumn("rank", rank.cast("int"))
