"""Classifiers and projections fitted on distinct training passengers and
applied to every distinct test passenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import codes
from keelson.models import closed_form
from keelson.models.frame import ordinal_frame, standardize
from keelson.operators.scale import fitted_row
from keelson.plans.passenger_encoding import ORDINAL_FEATURES
from keelson.sources.manifests import all_passengers

DISCRIMINANT_FEATURES = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"]
PCA_FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare"]


def _train():
    return F.col("split") == F.lit("train")


def discriminant_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, sex code, age, siblings, parents and fare; missing age and fare
    take the training mean."""
    df = all_passengers(spark, data_dir).withColumn("Sex", codes.sex_code("Sex"))
    s = fitted_row(df.where(_train()).agg(F.avg("Age").alias("Age"), F.avg("Fare").alias("Fare")))
    df = df.withColumns({"Age": F.coalesce("Age", s["Age"]), "Fare": F.coalesce("Fare", s["Fare"])})
    return df.withColumns({c: F.col(c).cast("double") for c in DISCRIMINANT_FEATURES})


def _score(df: DataFrame, prob, pred) -> DataFrame:
    return df.where(~_train()).select("PassengerId", prob.alias("prob_survived"), pred.alias("Survived"))


def lda_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-covariance Gaussian classifier in closed form."""
    df = discriminant_frame(spark, data_dir)
    prob, pred = closed_form.lda_scores(df.where(_train()), DISCRIMINANT_FEATURES)
    return _score(df, prob, pred)


def qda_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class covariance Gaussian classifier in closed form."""
    df = discriminant_frame(spark, data_dir)
    prob, pred = closed_form.qda_scores(df.where(_train()), DISCRIMINANT_FEATURES)
    return _score(df, prob, pred)


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent-Gaussian classifier on the ordinal features."""
    df = ordinal_frame(spark, data_dir)
    prob, pred = closed_form.gaussian_nb_scores(df.where(_train()), ORDINAL_FEATURES)
    return _score(df, prob, pred)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of standardised numeric features."""
    df = all_passengers(spark, data_dir).withColumns({c: F.col(c).cast("double") for c in PCA_FEATURES})
    complete = F.lit(True)
    for c in PCA_FEATURES:
        complete = complete & F.col(c).isNotNull()
    fit = df.where(_train() & complete)
    z = standardize(df, PCA_FEATURES, fit)
    axes = closed_form.principal_axes(z.where(_train() & complete), PCA_FEATURES, 2)
    return z.select("PassengerId", "split", closed_form.linear_form(axes[0], PCA_FEATURES).alias("pc1"),
                    closed_form.linear_form(axes[1], PCA_FEATURES).alias("pc2"))


def fisher_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised age and fare replaced by their Fisher discriminant LD1."""
    cols = ["Age", "Fare"]
    df = all_passengers(spark, data_dir)
    fit = df.where(_train() & F.col("Age").isNotNull() & F.col("Fare").isNotNull())
    z = standardize(df, cols, fit)
    w = closed_form.fisher_direction(z.where(_train() & F.col("Age").isNotNull() & F.col("Fare").isNotNull()),
                                     cols)
    ld1 = F.lit(None).cast("double") if w is None else closed_form.linear_form(w, cols)
    return z.select("PassengerId", "split", ld1.alias("LD1"))
