"""Families compared on shared folds: shares of right answers and log loss
against plain Python, on the predictions of two quick families."""

import math
import statistics

import pytest

from keelson.plans import model_comparison as mc

QUICK = {"gnb": mc.FAMILIES["gnb"], "ab": mc.boosted(12, stumps=True)}


@pytest.fixture(scope="module")
def small_dir(sf_dir):
    return sf_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def predictions(spark, small_dir):
    rows, _ = mc.held_out_predictions(mc._folded(spark, small_dir, 5), QUICK, 5)
    return rows.collect()


def by_fold(predictions, model, value):
    folds = {}
    for r in predictions:
        if r.model == model:
            folds.setdefault(r.fold, []).append(value(r))
    return [statistics.fmean(folds[f]) for f in sorted(folds)]


def test_accuracy(spark, small_dir, predictions):
    rows = mc.model_comparison(spark, small_dir, families=QUICK).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2]
    assert [(-r.median_accuracy, r.model) for r in rows] == sorted((-r.median_accuracy, r.model) for r in rows)
    for r in rows:
        folds = by_fold(predictions, r.model, lambda p: p.predicted == p.Survived)
        assert len(folds) == 5 and r.fit_seconds > 0
        assert r.median_accuracy == pytest.approx(statistics.median(folds))
        assert r.mean_accuracy == pytest.approx(statistics.fmean(folds))
        assert r.std_accuracy == pytest.approx(statistics.pstdev(folds))


def test_log_loss(spark, small_dir, predictions):
    def loss(p):
        chance = p.prob_survived if p.Survived else 1 - p.prob_survived
        return -math.log(min(max(chance, 1e-15), 1 - 1e-15))

    rows = mc.log_loss_comparison(spark, small_dir, families=QUICK).orderBy("rank", "fold").collect()
    assert [(r["rank"], r.fold) for r in rows] == [(rank, fold) for rank in (1, 2) for fold in range(5)]
    assert rows[0].mean_log_loss <= rows[5].mean_log_loss
    for model in QUICK:
        folds = by_fold(predictions, model, loss)
        mine = [r for r in rows if r.model == model]
        assert [r.log_loss for r in mine] == pytest.approx(folds)
        assert mine[0].mean_log_loss == pytest.approx(statistics.fmean(folds))
        assert mine[0].std_log_loss == pytest.approx(statistics.pstdev(folds))
