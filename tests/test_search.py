"""Grid search: cut forests against forests grown for each candidate, and resuming."""

import pytest

from keelson.models import search
from keelson.plans import passenger_tuning as pt

GRID = [{"candidate_id": i, "criterion": c, "min_samples_leaf": leaf, "min_samples_split": split, "n_estimators": n}
        for i, (c, leaf, split, n) in enumerate([("gini", 1, 2, 20), ("gini", 1, 16, 8), ("entropy", 5, 12, 20)], 1)]


@pytest.fixture()
def small_dir(sf_dir):
    return sf_dir.replace("sf0.01", "sf0.001")


def test_nested_validation_resumes(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(pt, "grid_rows", lambda *_: GRID[:2])
    store = f"{tmp_path}/folds"
    first = sorted(map(tuple, pt.nested_cross_validation(spark, small_dir, 3, 2, store=store).collect()))
    assert [r[0] for r in first] == [0, 1, 2] and all(0.5 < r[3] <= 1 and r[2] in (1, 2) for r in first)

    def fail(*_, **__):
        raise AssertionError("a finished fold was searched again")
    monkeypatch.setattr(search, "score_grid", fail)
    assert sorted(map(tuple, pt.nested_cross_validation(spark, small_dir, 3, 2, store=store).collect())) == first


def test_feature_subsets_exist_and_are_named_once(spark, small_dir):
    columns = set(pt.subset_features(spark, small_dir).columns)
    assert len(pt.FEATURE_SUBSETS) == 19 == len({frozenset(s) for s in pt.FEATURE_SUBSETS.values()})
    assert all(set(subset) <= columns for subset in pt.FEATURE_SUBSETS.values())
