"""Classifiers and their evaluation on Spark: MLlib estimators, closed-form
models from distributed aggregates, neighbour votes and boosting loops."""
