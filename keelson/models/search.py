"""Forest grid search: each forest is grown once and read at every size.

Candidates that differ only in ``n_estimators`` and ``min_samples_split`` are
cuts of the same forest, so a grid needs one forest per criterion, leaf size
and fold, with as many trees as its largest candidate.  Forests grow to full
depth on about ``SEARCH_ROWS`` labelled rows per fit; every held-out row is
scored.
"""

from __future__ import annotations

import statistics
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.models.forests import FIT_ROWS, Cut, Forest, ForestModel, forest_hits, grow_forests, labelled_sample
from keelson.models.tree_growth import TreeSettings

SEARCH_ROWS = 1_000


def tree_settings(candidate: dict, seed: int = 1) -> TreeSettings:
    return TreeSettings(candidate["criterion"], int(candidate["min_samples_leaf"]),
                        int(candidate["min_samples_split"]), seed=seed)


def held_out_accuracies(rows: DataFrame, features: list[str], settings: Sequence[TreeSettings], trees: int,
                        cuts: Sequence[Cut], k: int, fold: str = "fold",
                        fit_rows: int = SEARCH_ROWS) -> np.ndarray:
    """Accuracy on each held-out fold, by setting, cut and fold.

    ``fold`` numbers the folds from 0; rows without one take no part."""
    spark, rows = rows.sparkSession, rows.where(F.col(fold).isNotNull())
    sample = labelled_sample(rows, features, extra=[fold], limit=fit_rows * k // (k - 1))
    forests = [Forest(trees, s, np.flatnonzero(sample[fold] != f)) for f in range(k) for s in settings]
    trees = grow_forests(spark, sample, features, forests).persist()
    result = np.full((len(settings), len(cuts), k), np.nan)
    for row in forest_hits(rows, trees, features, len(settings), cuts, fold):
        result[row.forest % len(settings), :, row.forest // len(settings)] = np.array(row.hits) / row.rows
    trees.unpersist()
    return result


def score_grid(rows: DataFrame, features: list[str], grid: list[dict], k: int, fold: str = "fold", seed: int = 1,
               fit_rows: int = SEARCH_ROWS) -> list[dict]:
    """Every candidate with its k fold accuracies, their mean and population std."""
    settings = sorted({(c["criterion"], int(c["min_samples_leaf"])) for c in grid})
    cuts = sorted({(int(c["n_estimators"]), int(c["min_samples_split"])) for c in grid})
    accuracy = held_out_accuracies(rows, features, [TreeSettings(*s, seed=seed) for s in settings],
                                   max(n for n, _ in cuts), [Cut(*c) for c in cuts], k, fold, fit_rows)
    scored = []
    for c in grid:
        folds = accuracy[settings.index((c["criterion"], int(c["min_samples_leaf"]))),
                         cuts.index((int(c["n_estimators"]), int(c["min_samples_split"])))].tolist()
        scored.append({**c, "fold_accuracies": folds, "mean_accuracy": statistics.fmean(folds),
                       "std_accuracy": statistics.pstdev(folds)})
    return scored


def best_candidate(scored: list[dict]) -> dict:
    """Highest mean accuracy; ties to the lowest candidate id."""
    return min(scored, key=lambda c: (-c["mean_accuracy"], c["candidate_id"]))


def refit(train: DataFrame, features: list[str], candidate: dict, seed: int = 1, path: str | None = None,
          limit: int = FIT_ROWS) -> ForestModel:
    """The candidate's forest on the training rows, saved under ``path``."""
    return ForestModel.fit(train, features, int(candidate["n_estimators"]), tree_settings(candidate, seed),
                           limit=limit, path=path)
