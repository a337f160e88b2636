"""Gaussian classifiers and projections fitted in closed form.

Class counts, means and second moments are one distributed aggregate; only
d x d summaries reach the driver (d = number of features), where numpy
solves the small linear algebra.  Scores are then plain column arithmetic,
so scoring stays inside whole-stage code.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moments(df: DataFrame, features: list[str], label: str | None = None):
    """Per class (or overall): n, mean vector and scatter matrix sum((x-m)(x-m)').

    Uses the numerically stable ``covar_pop`` aggregate for every pair."""
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(f)).alias(f"m{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(F.col(features[i]), F.col(features[j])).alias(f"c{i}_{j}")
             for i in range(d) for j in range(i, d)]
    grouped = df.groupBy(label).agg(*aggs) if label else df.agg(*aggs)
    out = {}
    for row in grouped.collect():
        n = row["n"]
        mean = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
        out[row[label] if label else None] = (n, mean, cov * n)
    return out


def linear_form(w: np.ndarray, features: list[str], b: float = 0.0) -> Column:
    expr = F.lit(float(b))
    for wi, f in zip(w, features):
        expr = expr + F.lit(float(wi)) * F.col(f)
    return expr


def quadratic_form(a: np.ndarray, m: np.ndarray, features: list[str]) -> Column:
    """(x - m)' A (x - m) as column arithmetic."""
    diffs = [F.col(f) - F.lit(float(mi)) for f, mi in zip(features, m)]
    expr = F.lit(0.0)
    d = len(features)
    for i in range(d):
        for j in range(d):
            if a[i, j] != 0.0:
                expr = expr + F.lit(float(a[i, j])) * diffs[i] * diffs[j]
    return expr


def _two_class_output(s0: Column, s1: Column) -> tuple[Column, Column]:
    """prob = exp(s1) / (exp(s0) + exp(s1)) computed stably; label 1 when s1 > s0."""
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1))
    return prob, (s1 > s0).cast("int")


def _ridged(cov: np.ndarray, ridge: float) -> np.ndarray:
    """Covariance plus ``ridge`` on the diagonal (0 keeps the plain estimate);
    makes collinear features usable."""
    return cov + ridge * np.eye(len(cov))


def lda_scores(train: DataFrame, features: list[str], label: str = "Survived", ridge: float = 0.0):
    """Shared-covariance Gaussian classes; returns (prob, pred) Columns."""
    m = moments(train, features, label)
    if set(m) != {0, 1}:
        raise ValueError("both classes must be present to fit a discriminant")
    n = sum(v[0] for v in m.values())
    pooled = _ridged((m[0][2] + m[1][2]) / (n - 2), ridge)
    if np.linalg.matrix_rank(pooled) < len(features):
        raise ValueError("pooled covariance is singular")
    inv = np.linalg.inv(pooled)
    scores = {}
    for c in (0, 1):
        nc, mc, _ = m[c]
        w = inv @ mc
        scores[c] = linear_form(w, features, -0.5 * mc @ inv @ mc + np.log(nc / n))
    return _two_class_output(scores[0], scores[1])


def qda_scores(train: DataFrame, features: list[str], label: str = "Survived", ridge: float = 0.0):
    """Per-class covariance Gaussian classes; returns (prob, pred) Columns."""
    m = moments(train, features, label)
    if set(m) != {0, 1}:
        raise ValueError("both classes must be present to fit a discriminant")
    n = sum(v[0] for v in m.values())
    scores = {}
    for c in (0, 1):
        nc, mc, sc = m[c]
        if nc < 2:
            raise ValueError("each class needs at least two rows")
        cov = _ridged(sc / (nc - 1), ridge)
        if np.linalg.matrix_rank(cov) < len(features):
            raise ValueError(f"covariance of class {c} is singular")
        sign, logdet = np.linalg.slogdet(cov)
        inv = np.linalg.inv(cov)
        scores[c] = F.lit(float(np.log(nc / n) - 0.5 * logdet)) - 0.5 * quadratic_form(inv, mc, features)
    return _two_class_output(scores[0], scores[1])


def gaussian_nb_scores(train: DataFrame, features: list[str], label: str = "Survived"):
    """Independent Gaussians per class with variance smoothing 1e-9 * the
    largest overall population variance; returns (prob, pred) Columns."""
    rows = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.array(*map(F.avg, features)).alias("mean"),
                                    F.array(*map(F.var_pop, features)).alias("var")).collect()
    m = {r[label]: (r["n"], np.array(r["mean"], float), np.array(r["var"], float)) for r in rows}
    n = sum(v[0] for v in m.values())
    centre = sum(nc * mc for nc, mc, _ in m.values()) / max(n, 1)
    overall = sum(nc * (vc + (mc - centre) ** 2) for nc, mc, vc in m.values()) / max(n, 1)
    smoothing = 1e-9 * float(np.max(overall))
    scores = {}
    for c in sorted(m):
        nc, mc, vc = m[c]
        var = vc + smoothing
        expr = F.lit(float(np.log(nc / n) - 0.5 * np.sum(np.log(2 * np.pi * var))))
        for f, mu, v in zip(features, mc, var):
            expr = expr - (F.col(f) - F.lit(float(mu))) ** 2 / F.lit(float(2 * v))
        scores[c] = expr
    if set(scores) != {0, 1}:
        raise ValueError("both classes must be present")
    return _two_class_output(scores[0], scores[1])


def principal_axes(fit: DataFrame, features: list[str], k: int = 2) -> np.ndarray:
    """Top-k unit eigenvectors of the covariance of ``fit`` (rows are axes),
    each signed so its largest-magnitude loading is positive."""
    n, _, scatter = moments(fit, features)[None]
    vals, vecs = np.linalg.eigh(scatter / n)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order].T
    for a in axes:
        i = int(np.argmax(np.abs(a) - 1e-12 * np.arange(len(a))))
        if a[i] < 0:
            a *= -1
    return axes


def fisher_direction(fit: DataFrame, features: list[str], label: str = "Survived"):
    """Sw^-1 (m1 - m0), scaled to unit pooled within-class variance and signed
    so class 1 has the larger mean; None when undefined."""
    m = moments(fit, features, label)
    if set(m) != {0, 1}:
        return None
    sw = m[0][2] + m[1][2]
    if np.linalg.matrix_rank(sw) < len(features):
        return None
    w = np.linalg.solve(sw, m[1][1] - m[0][1])
    n = m[0][0] + m[1][0]
    var = float(w @ sw @ w) / (n - 2)
    if var <= 0:
        return None
    w = w / np.sqrt(var)
    if w @ (m[1][1] - m[0][1]) < 0:
        w = -w
    return w
