"""Forests against single trees grown row by row, and their promises."""

import numpy as np
import pandas as pd
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F

from keelson.models.forests import (
    FORESTS_AT_ONCE, Cut, Forest, ForestModel, block_count, fold_forests, forest_hits, grow_forests, score_forests,
)
from keelson.models.tree_growth import TreeSettings, grow_trees, uniform

FEATURES = ["a", "b", "c"]
RNG = np.random.default_rng(5)
X = np.column_stack([RNG.integers(0, 4, 600), RNG.exponential(9, 600).round(1), RNG.integers(0, 2, 600)]).astype(float)
Y = ((X[:, 0] + X[:, 2] + RNG.random(600) * 2) > 2.5).astype(int)


@pytest.fixture(scope="module")
def rows(spark):
    table = pd.DataFrame(X, columns=FEATURES).assign(PassengerId=np.arange(600) * 3, Survived=Y)
    return spark.createDataFrame(table)


def impurity(y, criterion):
    p = np.bincount(y, minlength=2) / len(y)
    return 1 - (p ** 2).sum() if criterion == "gini" else -sum(q * np.log2(q) for q in p if q)


def plain_tree(x, y, s, depth=0):
    """Shares of class 1 for all rows of ``x``, by trying every threshold."""
    if len(y) < s.min_samples_split or len(set(y)) == 1 or depth == s.max_depth:
        return np.full(len(y), y.mean())
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            left = x[:, f] <= cut
            if min(left.sum(), (~left).sum()) < s.min_samples_leaf:
                continue
            after = sum(m.sum() * impurity(y[m], s.criterion) for m in (left, ~left))
            if best is None or after < best[0] - 1e-9:
                best = (after, left)
    if best is None:
        return np.full(len(y), y.mean())
    out = np.empty(len(y))
    for side in (best[1], ~best[1]):
        out[side] = plain_tree(x[side], y[side], s, depth + 1)
    return out


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
@pytest.mark.parametrize("leaf, split, depth", [(1, 2, 60), (5, 2, 60), (1, 20, 60), (3, 9, 4)])
def test_one_tree_equals_a_plain_search(criterion, leaf, split, depth):
    # Distinct gains almost everywhere, so that ties between features don't matter.
    x = np.column_stack([X[:, 0] + X[:, 1] / 100, X[:, 1] + X[:, 2] / 50])
    s = TreeSettings(criterion, leaf, split, 2, depth, bootstrap=False)
    nodes = grow_trees(x, Y, np.arange(600), range(1), s)
    got = nodes.values()[1][nodes.leaves(x)[0]]
    assert np.mean(np.abs(got - plain_tree(x, Y, s)) < 1e-9) > 0.97


def test_cut_trees_equal_trees_grown_with_the_limits():
    full = grow_trees(X, Y, np.arange(600), range(8), TreeSettings())
    for split, depth in [(2, 60), (10, 60), (2, 3), (16, 5)]:
        own = grow_trees(X, Y, np.arange(600), range(8), TreeSettings(min_samples_split=split, max_depth=depth))
        assert np.array_equal(full.values(split, depth)[:, full.leaves(X)], own.values()[:, own.leaves(X)])


def test_random_splits_are_drawn_within_the_node():
    s = TreeSettings(random_splits=True, bootstrap=False, seed=3)
    nodes = grow_trees(X, Y, np.arange(600), range(400), s)
    inner = nodes.feature[nodes.root] == 1
    cuts = nodes.threshold[nodes.root][inner]
    assert len(np.unique(cuts)) == len(cuts) and cuts.min() >= X[:, 1].min() and cuts.max() < X[:, 1].max()
    for tree in range(20):  # each child's thresholds lie between the values that reach it
        reached = X.copy(), np.full(600, nodes.root[tree])
        for _ in range(4):
            for node in np.unique(reached[1]):
                f = nodes.feature[node]
                if f >= 0:
                    values = X[reached[1] == node, f]
                    assert values.min() <= nodes.threshold[node] < values.max()
            at = reached[1]
            go = nodes.feature[at] >= 0
            at[go] = (nodes.left[at] + (X[np.arange(600), nodes.feature[at]] > nodes.threshold[at]))[go]
    assert 0.45 < uniform(3, np.arange(10_000)).mean() < 0.55


def test_partitions_do_not_matter_and_saved_models_repeat(spark, rows, tmp_path):
    runs = []
    for n in (4, 7):
        path = f"{tmp_path}/{n}"
        model = ForestModel.fit(rows.repartition(n), FEATURES, 30, path=path)
        runs.append({tuple(r) for r in model.predict(rows.repartition(n)).collect()})
        assert {tuple(r) for r in ForestModel.load(spark, path).predict(rows).collect()} == runs[-1]
    assert runs[0] == runs[1] and len(runs[0]) == 600
    assert model.importances.sum() == pytest.approx(1) and model.importances.argmax() == 0


def test_cuts_and_folds(spark, rows):
    sample = rows.toPandas().rename(columns={"Survived": "label"})
    few = np.arange(0, 600, 2)
    forests = [Forest(60, TreeSettings(), few), Forest(20, TreeSettings(), few), Forest(60, features=[0, 2])]
    trees = grow_forests(spark, sample, FEATURES, forests, trees_per_task=25)
    both = rows.withColumn("forest", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    got = {(r.forest, r.PassengerId): r.probabilities
           for r in score_forests(both, trees, FEATURES, cuts=[Cut(), Cut(20), Cut(30, 10)]).collect()}
    assert len(got) == 1800
    assert all(got[0, k][1] == pytest.approx(got[1, k][0]) for k in sample.PassengerId)
    used = {f for r in trees.where("forest = 2").collect() for f in r.feature}
    assert used == {-1, 0, 2}
    scored = fold_forests(rows.withColumn("fold", F.col("PassengerId") % 3 * 0 + F.col("PassengerId") / 3 % 3), FEATURES, 3, 30)
    assert scored.count() == 600 and scored.where("predicted = Survived").count() > 400


def test_out_of_bag_votes(rows):
    votes = ForestModel.fit(rows, FEATURES, 100).out_of_bag(rows).toPandas()
    assert len(votes) == 600 and abs(votes.oob_trees.mean() - 36.8) < 1.5
    assert votes.oob_prob.between(0, 1).all()


def test_more_classes_and_a_single_class(rows):
    decks = rows.withColumn("deck", F.col("a").cast("int"))
    model = ForestModel.fit(decks, FEATURES, 20, label="deck", classes=4)
    shares = decks.select("deck", model.probabilities(decks).alias("p")).toPandas()
    assert (np.stack(shares.p).argmax(axis=1) == shares.deck).all()
    assert {r.Survived for r in ForestModel.fit(rows.where("Survived = 1"), FEATURES, 5).predict(rows).collect()} == {1}


def test_few_copies_of_a_forest_are_sent_out():
    assert block_count(15_000, 10, 8) * 10 >= 8  # enough tasks for all cores
    assert block_count(1_500_000, 10, 12) <= 4
    assert block_count(15_000_000, 10, 12) <= 8


def test_no_row_or_tree_is_shuffled_to_be_scored(spark, rows):
    sample = rows.toPandas().rename(columns={"Survived": "label"})
    trees = grow_forests(spark, sample, FEATURES, [Forest(10), Forest(20)]).cache()
    folded = rows.withColumn("forest", F.col("PassengerId") % 2).withColumn("fold", F.col("forest"))
    scored = score_forests(folded, trees, FEATURES)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 600 and scored.rdd.getNumPartitions() >= 4
    hits = {r.forest: (r.rows, r.hits) for r in forest_hits(folded, trees, FEATURES, 1, [Cut(), Cut(5)])}
    right = folded.join(scored.select("PassengerId", "probabilities"), "PassengerId") \
        .where((F.col("probabilities")[0] > 0.5) == (F.col("Survived") == 1)).groupBy("fold").count().collect()
    assert {f: (n, h[0]) for f, (n, h) in hits.items()} == {r.fold: (300, r["count"]) for r in right}


def test_few_forests_are_out_at_once_and_none_is_left(spark, rows, monkeypatch):
    sample = rows.toPandas().rename(columns={"Survived": "label"})
    trees = grow_forests(spark, sample, FEATURES, [Forest(2)] * 12).cache()
    out, most = set(), []
    send, destroy = SparkContext.broadcast, Broadcast.destroy

    def sent(context, value):
        forest = send(context, value)
        out.add(forest)
        most.append(len(out))
        return forest

    def destroyed(forest, blocking=False):
        destroy(forest, blocking)
        out.discard(forest)

    monkeypatch.setattr(SparkContext, "broadcast", sent)
    monkeypatch.setattr(Broadcast, "destroy", destroyed)
    folded = rows.withColumn("forest", F.col("PassengerId") % 12).withColumn("fold", F.col("forest"))
    assert sum(r.rows for r in forest_hits(folded, trees, FEATURES, 1, [Cut()])) == 600
    assert score_forests(folded, trees, FEATURES).count() == 600
    assert len(most) == 24 and max(most) <= FORESTS_AT_ONCE and not out
