"""Closed-form models against brute-force numpy fits of the same rows."""

import numpy as np
import pandas as pd
import pytest

from keelson.plans import passenger_models as pm
from keelson.plans.passenger_encoding import FEATURES_ORDINAL_SQL, ORDINAL_FEATURES


def _frame(con, sql):
    return con.sql(sql).df()


def _discriminant(con):
    df = con.sql("""
        WITH p AS (SELECT DISTINCT * EXCLUDE (Survived), Survived, 'train' AS split FROM passenger_train
                   UNION ALL SELECT DISTINCT *, NULL AS Survived, 'test' AS split FROM passenger_test)
        SELECT PassengerId, split, Survived, CAST(Pclass AS DOUBLE) Pclass,
               CASE Sex WHEN 'male' THEN 0.0 WHEN 'female' THEN 1.0 END AS Sex, Age,
               CAST(SibSp AS DOUBLE) SibSp, CAST(Parch AS DOUBLE) Parch, Fare FROM p""").df()
    tr = df[df.split == "train"]
    df["Age"] = df["Age"].fillna(tr["Age"].mean())
    df["Fare"] = df["Fare"].fillna(tr["Fare"].mean())
    return df


def _compare(got, want_prob, test_ids):
    got = got.toPandas().set_index("PassengerId").loc[test_ids]
    assert np.allclose(got["prob_survived"].to_numpy(), want_prob, atol=1e-6)
    assert (got["Survived"].to_numpy() == (want_prob > 0.5).astype(int)).mean() > 0.999


def test_lda_matches_numpy(spark, sf_dir, con_cache):
    from tests.oracle import duck
    con = con_cache.setdefault(sf_dir, duck(sf_dir))
    df = _discriminant(con)
    f = pm.DISCRIMINANT_FEATURES
    tr, te = df[df.split == "train"], df[df.split == "test"]
    x, y = tr[f].to_numpy(float), tr["Survived"].to_numpy()
    means = [x[y == c].mean(0) for c in (0, 1)]
    s = sum(((x[y == c] - means[c]).T @ (x[y == c] - means[c])) for c in (0, 1)) / (len(x) - 2)
    inv = np.linalg.inv(s)
    xt = te[f].to_numpy(float)
    sc = [xt @ inv @ means[c] - 0.5 * means[c] @ inv @ means[c] + np.log((y == c).mean()) for c in (0, 1)]
    prob = 1 / (1 + np.exp(sc[0] - sc[1]))
    _compare(pm.lda_classify(spark, sf_dir), prob, te["PassengerId"].to_numpy())


def test_qda_matches_numpy(spark, sf_dir, con_cache):
    from tests.oracle import duck
    con = con_cache.setdefault(sf_dir, duck(sf_dir))
    df = _discriminant(con)
    f = pm.DISCRIMINANT_FEATURES
    tr, te = df[df.split == "train"], df[df.split == "test"]
    x, y = tr[f].to_numpy(float), tr["Survived"].to_numpy()
    xt = te[f].to_numpy(float)
    sc = []
    for c in (0, 1):
        xc = x[y == c]
        m, cov = xc.mean(0), np.cov(xc, rowvar=False)
        inv = np.linalg.inv(cov)
        d = xt - m
        sc.append(np.log((y == c).mean()) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", d, inv, d))
    prob = 1 / (1 + np.exp(sc[0] - sc[1]))
    _compare(pm.qda_classify(spark, sf_dir), prob, te["PassengerId"].to_numpy())


def test_gaussian_nb_matches_numpy(spark, sf_dir, con_cache):
    from tests.oracle import duck
    con = con_cache.setdefault(sf_dir, duck(sf_dir))
    df = con.sql(FEATURES_ORDINAL_SQL).df()
    tr, te = df[df.split == "train"], df[df.split == "test"]
    x, y = tr[ORDINAL_FEATURES].to_numpy(float), tr["Survived"].to_numpy()
    xt = te[ORDINAL_FEATURES].to_numpy(float)
    eps = 1e-9 * x.var(0).max()
    sc = []
    for c in (0, 1):
        xc = x[y == c]
        m, v = xc.mean(0), xc.var(0) + eps
        sc.append(np.log((y == c).mean()) - 0.5 * np.log(2 * np.pi * v).sum() - ((xt - m) ** 2 / (2 * v)).sum(1))
    prob = 1 / (1 + np.exp(sc[0] - sc[1]))
    _compare(pm.gaussian_nb(spark, sf_dir), prob, te["PassengerId"].to_numpy())


def test_pca_properties(spark, sf_dir):
    out = pm.pca_projection(spark, sf_dir)
    fit = out.where("split = 'train' AND pc1 IS NOT NULL").toPandas()
    assert abs(fit.pc1.mean()) < 1e-9 and abs(fit.pc2.mean()) < 1e-9
    assert abs(np.corrcoef(fit.pc1, fit.pc2)[0, 1]) < 1e-9
    assert fit.pc1.var() >= fit.pc2.var()


def test_fisher_properties(spark, sf_dir):
    out = pm.fisher_projection(spark, sf_dir).toPandas()
    assert out.LD1.notna().sum() > 0
