"""Seeded forests: grown in parallel tasks, kept as a table, scored on all rows.

A forest is fitted on at most about ``FIT_ROWS`` labelled rows, chosen by a hash
of their id; everything it scores is scored in full.  That bound also limits
what a task holds and the size of a fitted model, so a forest is broadcast to
score a table.  Where many forests score the same rows, as in a search, each is
broadcast on its own, a few at a time, and no row is shuffled.

The same seed and rows give the same trees, whatever the partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keelson.models.tree_growth import Bins, Nodes, TreeSettings, draws, grow_trees
from keelson.session import scratch_path, stored

T = TypeVar("T")
KEY = "PassengerId"
FIT_ROWS = 20_000
TREES_PER_TASK = 100
TREE_ROWS_PER_TASK = 200_000  # a task's memory grows with its trees times their rows
ROWS_PER_BLOCK = 200_000
FORESTS_AT_ONCE = 4
ROWS_PER_PART = 50_000
ROWS_AT_ONCE = 10_000
BLOCKS_PER_CORE = 3
TREES = ("forest int, first_tree int, root array<int>, feature array<int>, threshold array<double>, "
         "left array<int>, depth array<int>, counts array<float>, importance array<double>")


@dataclass(frozen=True)
class Forest:
    """A forest to grow: on which rows and features of the sample, and how."""
    trees: int = 100
    settings: TreeSettings = TreeSettings()
    rows: np.ndarray | None = field(default=None, compare=False)
    features: Sequence[int] | None = None


@dataclass(frozen=True)
class Cut:
    """A smaller forest read from a grown one: its first trees, cut back."""
    trees: int | None = None
    min_samples_split: int = 2
    max_depth: int = 60


def labelled_sample(rows: DataFrame, features: list[str], label: str = "Survived", extra: Sequence[str] = (),
                    limit: int = FIT_ROWS) -> pd.DataFrame:
    """All rows, or about ``limit`` of them if there are more, sorted by id."""
    n = rows.count()
    if n > limit:
        rows = rows.where(F.pmod(F.xxhash64(KEY), F.lit(1 << 32)) < int(limit / n * (1 << 32)))
    return rows.select(KEY, F.col(label).alias("label"), *extra, *(F.col(f).cast("double").alias(f) for f in features)) \
        .toPandas().sort_values(KEY, ignore_index=True)


def grow_forests(spark: SparkSession, sample: pd.DataFrame, features: list[str], forests: list[Forest],
                 classes: int = 2, trees_per_task: int = TREES_PER_TASK) -> DataFrame:
    """One row per stretch of trees; ``forest`` is the place in ``forests``."""
    trees_per_task = max(1, min(trees_per_task, TREE_ROWS_PER_TASK // max(len(sample), 1)))
    tasks = [(i, first, min(first + trees_per_task, forest.trees))
             for first in range(0, max(f.trees for f in forests), trees_per_task)
             for i, forest in enumerate(forests) if first < forest.trees]
    shared = spark.sparkContext.broadcast(
        (sample[features].to_numpy(float), sample["label"].to_numpy(int), sample[KEY].to_numpy(), forests, tasks))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, y, keys, forests, tasks = shared.value
        for batch in batches:
            for task in batch["id"]:
                i, first, last = tasks[task]
                forest = forests[i]
                rows = slice(None) if forest.rows is None else forest.rows
                columns = np.arange(x.shape[1]) if forest.features is None else np.array(forest.features)
                part = x[rows][:, columns]
                nodes = grow_trees(part, y[rows], keys[rows], range(first, last), forest.settings, classes, Bins(part))
                importance = np.zeros(x.shape[1])
                importance[columns] = nodes.importances(len(columns), forest.settings.criterion).sum(axis=0)
                used = np.where(nodes.feature >= 0, columns[nodes.feature], -1)
                yield pd.DataFrame([(i, first, nodes.root, used, nodes.threshold, nodes.left, nodes.depth,
                                     nodes.counts.ravel(), importance)],
                                   columns=[f.split()[0] for f in TREES.split(", ")])

    slices = min(len(tasks), 16 * spark.sparkContext.defaultParallelism)
    return spark.range(0, len(tasks), 1, slices).mapInPandas(grow, TREES)


def _nodes(row) -> Nodes:
    counts = np.asarray(row.counts, np.float32).reshape(-1, len(row.feature))
    return Nodes(*(np.asarray(a) for a in (row.root, row.feature, row.threshold, row.left, row.depth)), counts)


def _vote(x: np.ndarray, chunks: list[tuple[int, Nodes]], cuts: Sequence[Cut]) -> np.ndarray:
    """Class-1 probability of every row (first axis) by each cut of one forest, given as
    (first tree, nodes) in the order of its trees."""
    probabilities = np.full((len(x), len(cuts)), np.nan)
    limits = sorted({(cut.min_samples_split, cut.max_depth) for cut in cuts})
    total = np.zeros((len(cuts), len(x)))
    for first_tree, nodes in chunks:
        values = {limit: nodes.values(*limit)[1].astype(np.float32) for limit in limits}
        last = first_tree + len(nodes.root)
        for start in range(0, len(x), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            leaves = nodes.leaves(x[part])
            for limit in limits:
                votes = values[limit][leaves]
                every = votes.sum(axis=0, dtype=float)
                for j, cut in enumerate(cuts):
                    if (cut.min_samples_split, cut.max_depth) != limit:
                        continue
                    if cut.trees is None or cut.trees >= last:
                        total[j, part] += every
                    elif cut.trees > first_tree:
                        total[j, part] += votes[:cut.trees - first_tree].sum(axis=0, dtype=float)
        for j, cut in enumerate(cuts):
            if cut.trees is None or cut.trees > first_tree:
                probabilities[:, j] = total[j] / min(cut.trees or last, last)
    return probabilities


def block_count(rows: int, groups: int, cores: int) -> int:
    """Into how many blocks each of ``groups`` is cut."""
    return max(1, math.ceil(rows / groups / ROWS_PER_BLOCK), math.ceil(BLOCKS_PER_CORE * cores / groups))


def _each_forest(rows: DataFrame, trees: DataFrame, owner: str, per_owner: int, schema: str,
                 score: Callable[[int, list[tuple[int, Nodes]], pd.DataFrame], pd.DataFrame],
                 finish: Callable[[int, DataFrame], T]) -> list[T]:
    """``finish(forest, scored)`` for each forest, where ``scored`` holds ``score(forest, nodes, part)``
    of the rows it owns: those whose column ``owner`` holds the forest's number, divided by ``per_owner``.

    The rows stay where they are.  Every executor gets a copy of the forest, in memory and as a file for
    its Python workers, so only a few forests are out at a time: ``finish`` has to run the
    job, and the copies are removed after it."""
    context = rows.sparkSession.sparkContext
    forests = sorted(row.forest for row in trees.select("forest").distinct().collect())
    at_once = min(FORESTS_AT_ONCE, len(forests))
    blocks = block_count(rows.count() * per_owner // len(forests) * at_once, at_once, context.defaultParallelism)

    def by_one(forest: int) -> T:
        own = trees.where(F.col("forest") == forest).drop("importance").toPandas().sort_values("first_tree")
        shared = context.broadcast([(chunk.first_tree, _nodes(chunk)) for chunk in own.itertuples()])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in _joined(batches):
                yield score(forest, shared.value, part)

        try:
            return finish(forest, rows.where(F.col(owner) == forest // per_owner).coalesce(blocks)
                          .mapInPandas(run, schema))
        finally:
            shared.destroy()

    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(by_one, forests))


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in larger parts, since a forest is prepared anew for each."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= ROWS_PER_PART:
            yield pd.concat(waiting, ignore_index=True)
            waiting, size = [], 0
    if size:
        yield pd.concat(waiting, ignore_index=True)


def _inputs(features: list[str]) -> tuple[list[str], list[Column]]:
    names = [f"x{i}" for i in range(len(features))]
    return names, [F.col(f).cast("double").alias(name) for f, name in zip(features, names)]


def score_forests(rows: DataFrame, trees: DataFrame, features: list[str], keep: Sequence[str] = (),
                  cuts: Sequence[Cut] = (Cut(),)) -> DataFrame:
    """(forest, id, ``keep``, probabilities): each row's class-1 probability by
    the forest that its column ``forest`` names, once per cut; stored."""
    keep, (names, inputs) = [KEY, *keep], _inputs(features)
    rows = rows.select("forest", *keep, *inputs)

    def score(forest: int, nodes: list[tuple[int, Nodes]], part: pd.DataFrame) -> pd.DataFrame:
        result = part[["forest", *keep]].copy()
        result["probabilities"] = list(_vote(part[names].to_numpy(float), nodes, cuts))
        return result

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select("forest", *keep).schema)
    path = scratch_path(rows.sparkSession, "scored-rows")

    def store(forest: int, scored: DataFrame) -> str:
        scored.write.parquet(f"{path}/{forest}")
        return f"{path}/{forest}"

    return rows.sparkSession.read.parquet(
        *_each_forest(rows, trees, "forest", 1, f"{kept}, probabilities array<double>", score, store))


def forest_hits(rows: DataFrame, trees: DataFrame, features: list[str], per_fold: int,
                cuts: Sequence[Cut], fold: str = "fold", label: str = "Survived") -> list[Row]:
    """(forest, rows, hits): how many rows of its fold each forest scores, and how many of
    them each cut predicts rightly.  Fold f owns the forests from f * ``per_fold`` on."""
    names, inputs = _inputs(features)
    rows = rows.where(F.col(label).isNotNull()).select(F.col(fold).cast("int").alias("fold"),
                                                       F.col(label).alias("label"), *inputs)

    def count(forest: int, nodes: list[tuple[int, Nodes]], part: pd.DataFrame) -> pd.DataFrame:
        x, y = part[names].to_numpy(float), part["label"].to_numpy()
        hits = ((_vote(x, nodes, cuts) > 0.5) == y[:, None]).sum(axis=0)
        return pd.DataFrame([(len(x), hits)], columns=["rows", "hits"])

    sums = F.array(*(F.sum(F.col("hits")[j]) for j in range(len(cuts))))

    def total(forest: int, hits: DataFrame) -> Row:
        return hits.agg(F.lit(forest).alias("forest"), F.sum("rows").alias("rows"), sums.alias("hits")).first()

    counted = _each_forest(rows, trees, "fold", per_fold, "rows long, hits array<long>", count, total)
    return [row for row in counted if row.rows]


class ForestModel:
    """A fitted forest, held as its table of trees."""

    def __init__(self, trees: pd.DataFrame, features: list[str], settings: TreeSettings):
        self.trees, self.features, self.settings = trees.sort_values("first_tree"), list(features), settings
        total = np.sum([np.asarray(i) for i in trees["importance"]], axis=0)
        self.importances = total / total.sum() if total.sum() else total

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str], trees: int = 100, settings: TreeSettings = TreeSettings(),
            label: str = "Survived", classes: int = 2, limit: int = FIT_ROWS, path: str | None = None) -> ForestModel:
        """Fit on ``rows``; the model is saved under ``path`` and read back."""
        spark = rows.sparkSession
        sample = labelled_sample(rows, features, label, limit=limit)
        grown = grow_forests(spark, sample, features, [Forest(trees, settings)], classes, trees_per_task=10)
        path = path or scratch_path(spark, "forest")
        grown.withColumns({"features": F.array(*map(F.lit, features)), "seed": F.lit(settings.seed),
                           "bootstrap": F.lit(settings.bootstrap)}).write.parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        table = spark.read.parquet(path).toPandas()
        first = table.iloc[0]
        return cls(table, list(first.features), replace(TreeSettings(), seed=int(first.seed),
                                                        bootstrap=bool(first.bootstrap)))

    def _columns(self) -> list[Column]:
        return [F.col(f"`{f}`").cast("double") for f in self.features]

    def probabilities(self, df: DataFrame) -> Column:
        """The class shares of every row, as an array."""
        shared = df.sparkSession.sparkContext.broadcast([_nodes(row) for row in self.trees.itertuples()])

        @F.pandas_udf("array<double>")
        def predict(*columns: pd.Series) -> pd.Series:
            x = np.stack([c.to_numpy(float) for c in columns], axis=1)
            shares = sum(nodes.values()[:, nodes.leaves(x)].sum(axis=1) for nodes in shared.value)
            return pd.Series(list((shares / sum(len(n.root) for n in shared.value)).T))

        return predict(*self._columns())

    def predict(self, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
        """``keep``, ``prob_survived`` and ``Survived``, 1 where that exceeds a half."""
        return df.select(*keep, self.probabilities(df)[1].alias("prob_survived")) \
            .withColumn("Survived", (F.col("prob_survived") > 0.5).cast("int"))

    def out_of_bag(self, df: DataFrame) -> DataFrame:
        """(id, oob_trees, oob_prob): the votes of the trees whose sample lacks a row."""
        shared = df.sparkSession.sparkContext.broadcast([_nodes(row) for row in self.trees.itertuples()])
        settings = self.settings

        @F.pandas_udf("struct<oob_trees:int,oob_prob:double>")
        def vote(key: pd.Series, *columns: pd.Series) -> pd.DataFrame:
            x, keys = np.stack([c.to_numpy(float) for c in columns], axis=1), key.to_numpy()
            trees, total, first = np.zeros(len(x), int), np.zeros(len(x)), 0
            for nodes in shared.value:
                out = np.stack([draws(keys, first + i, settings) == 0 for i in range(len(nodes.root))])
                trees += out.sum(axis=0)
                total += (nodes.values()[1][nodes.leaves(x)] * out).sum(axis=0)
                first += len(nodes.root)
            prob = pd.Series(np.where(trees > 0, total / np.maximum(trees, 1), np.nan)).astype(object)
            return pd.DataFrame({"oob_trees": trees, "oob_prob": prob.where(trees > 0, None)})

        return df.select(KEY, vote(F.col(KEY), *self._columns()).alias("v")).select(KEY, "v.*")


def grow_fold_forests(rows: DataFrame, features: list[str], k: int, trees: int = 100,
                      settings: TreeSettings = TreeSettings(), fold: str = "fold", limit: int = FIT_ROWS) -> DataFrame:
    """The stored trees of k forests; forest f is fitted on all folds but f."""
    sample = labelled_sample(rows, features, extra=[fold], limit=limit)
    forests = [Forest(trees, settings, np.flatnonzero(sample[fold] != f)) for f in range(k)]
    return stored(grow_forests(rows.sparkSession, sample, features, forests), "fold-forests")


def score_folds(rows: DataFrame, trees: DataFrame, features: list[str], fold: str = "fold") -> DataFrame:
    """(fold, id, Survived, prob_survived, predicted): every row scored by the forest of its fold."""
    scored = score_forests(rows.withColumn("forest", F.col(fold).cast("int")), trees, features, ["Survived"])
    prob = F.col("probabilities")[0]
    return scored.select(F.col("forest").alias("fold"), KEY, "Survived", prob.alias("prob_survived"),
                         (prob > 0.5).cast("int").alias("predicted"))


def fold_forests(rows: DataFrame, features: list[str], k: int, trees: int = 100,
                 settings: TreeSettings = TreeSettings(), fold: str = "fold", limit: int = FIT_ROWS) -> DataFrame:
    """As ``score_folds``, by forests grown for it."""
    return score_folds(rows, grow_fold_forests(rows, features, k, trees, settings, fold, limit), features, fold)
